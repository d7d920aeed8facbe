import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tallyrec.limits import HOT_KEY_ROWS
from tallyrec.operators.skew import find_hot_keys, skew_join
from tallyrec.session import session_settings
from tests.support import LOW_LIMITS_CONFIG, assert_rows, table


@pytest.fixture
def facts(spark):
    return table(
        spark,
        [(1 if n % 3 == 0 else None if n % 50 == 1 else n, n) for n in range(900)],
        "key int, n int",
    )


def test_find_hot_keys_returns_keys_with_salt_counts(facts, cramped):
    assert_rows(find_hot_keys(facts, ["key"]), [(1, 15)])
    assert find_hot_keys(facts, ["n"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, facts, cramped, how):
    lookup_df = table(
        spark,
        [(1, "one"), (1, "uno"), (2, "two"), (None, "none")],
        "key int, name string",
    )
    assert_rows(
        skew_join(facts, lookup_df, "key", how), facts.join(lookup_df, "key", how)
    )


def test_skew_join_handles_hot_keys_on_both_sides(spark, facts, cramped):
    right_df = table(
        spark, [(1 if n < 30 else 2, n) for n in range(100)], "key int, m int"
    )
    assert_rows(
        skew_join(facts, right_df, "key", both_sides=True), facts.join(right_df, "key")
    )


def test_hot_key_is_spread_across_partitions(spark, facts, cramped):
    lookup_df = table(spark, [(1, "one")], "key int, name string")
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert (
            skew_join(facts, lookup_df, "key")
            .select(spark_partition_id())
            .distinct()
            .count()
            >= 4
        )


def test_rejects_join_types_that_would_duplicate_unmatched_rows(facts):
    with pytest.raises(ValueError):
        skew_join(facts, facts, "key", "full")


def test_identical_rows_in_small_files_are_detected_as_skew_and_salted(spark, tmp_path):
    spark.range(0, 40_000, numPartitions=8).select(lit(1).alias("key")).write.parquet(
        f"{tmp_path}/same"
    )
    skewed_df = spark.read.parquet(f"{tmp_path}/same")
    lookup_df = table(spark, [(1, "one")], "key int, name string")
    settings = LOW_LIMITS_CONFIG | {
        HOT_KEY_ROWS.key: 5_000,
        "spark.sql.adaptive.enabled": False,
    }
    with session_settings(spark, settings):
        assert (
            skew_join(skewed_df, lookup_df, "key")
            .select(spark_partition_id())
            .distinct()
            .count()
            >= 3
        )
