from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tallyrec.scratch import CHECKPOINT_SETTING, materialize, scratch_scope
from tallyrec.sources.stored import KEY_BUCKETS, KeyedTable, StoredTable, SummedTable
from tests.support import assert_rows, table

SCHEMA = "word string, n bigint"


def test_append_is_idempotent_per_label_and_supports_time_travel(spark, tmp_path):
    words = StoredTable(spark, str(tmp_path), SCHEMA)
    assert_rows(words.read(), [])
    words.append(table(spark, [("a", 1)], SCHEMA), 0)
    words.append(table(spark, [("b", 2)], SCHEMA), 1)
    reopened = StoredTable(spark, str(tmp_path), SCHEMA)
    reopened.append(table(spark, [("b", 2)], SCHEMA), 1)
    assert_rows(reopened.read(), [("a", 1), ("b", 2)])
    assert_rows(reopened.read(before=1), [("a", 1)])


def test_failed_write_is_not_committed_and_can_be_retried(spark, tmp_path):
    words = StoredTable(spark, str(tmp_path), SCHEMA)
    with pytest.raises(PySparkException):
        words.append(
            spark.range(4).select(
                lit("a").alias("word"), (1 / (col("id") - 3)).alias("n")
            ),
            "load",
        )
    reopened = StoredTable(spark, str(tmp_path), SCHEMA)
    assert reopened.is_new
    reopened.append(table(spark, [("a", 1)], SCHEMA), "load")
    assert_rows(reopened.read(), [("a", 1)])


@pytest.mark.parametrize("compact_after", [2, 32])
def test_keyed_table_inserts_updates_and_deletes(spark, tmp_path, compact_after):
    words = KeyedTable(spark, str(tmp_path), SCHEMA, ["word"], compact_after)
    words.upsert(table(spark, [("a", 1), ("b", 1), (None, 1)], SCHEMA), 0)
    words.upsert(
        table(spark, [("a", None), ("c", 2)], SCHEMA),
        1,
        delete=table(spark, [("b", 0)], SCHEMA),
    )
    words.upsert(
        table(spark, [(None, 3)], SCHEMA), 2, delete=table(spark, [("c", 0)], SCHEMA)
    )
    assert_rows(words.read(before=2), [("a", None), ("c", 2), (None, 1)])
    words.upsert(table(spark, [("b", 4)], SCHEMA), 3)
    assert_rows(words.read(), [("a", None), ("b", 4), (None, 3)])
    assert_rows(
        words.lookup(table(spark, [("b",), ("b",), ("c",)], "word string")), [("b", 4)]
    )


def test_summed_table_accumulates_across_compactions(spark, tmp_path):
    words = SummedTable(spark, str(tmp_path), SCHEMA, ["word"], compact_after=2)
    for label in (0, 1, 2, 2, 3):
        words.add(table(spark, [("a", 1), ("a", 10), ("b", None)], SCHEMA), label)
    assert_rows(words.read(), [("a", 44), ("b", None)])


def test_run_deletes_only_its_own_superseded_commits(spark, tmp_path):
    StoredTable(spark, str(tmp_path), SCHEMA).replace(
        table(spark, [("a", 0)], SCHEMA), 0
    )
    state = StoredTable(spark, str(tmp_path), SCHEMA)
    state.replace(table(spark, [("a", 0)], SCHEMA), "named-load")
    for label in range(1, 5):
        state.replace(table(spark, [("a", label)], SCHEMA), label)
    assert sorted(
        commit_dir.name.split(".")[1] for commit_dir in tmp_path.iterdir()
    ) == ["0", "3", "4", "named-load"]
    assert_rows(StoredTable(spark, str(tmp_path), SCHEMA).read(), [("a", 4)])


def test_superseded_commits_from_earlier_runs_are_listed_but_not_read_or_deleted(
    spark, tmp_path
):
    for label in range(6):
        StoredTable(spark, str(tmp_path), SCHEMA).replace(
            table(spark, [("a", label)], SCHEMA), label
        )
    state = StoredTable(spark, str(tmp_path), SCHEMA)
    assert [Path(path).name.split(".")[1] for path in state.superseded()] == [
        "0",
        "1",
        "2",
        "3",
    ]
    assert len(state._commits) == 2 and len(list(tmp_path.iterdir())) == 6
    assert_rows(state.read(before=5), [("a", 4)])


def test_compaction_bounds_directory_count_across_appends_and_restarts(spark, tmp_path):
    for label in range(100):
        if label % 30 == 0:
            stored_table = StoredTable(spark, str(tmp_path), "id bigint")
        stored_table.append(spark.range(label, label + 1, numPartitions=1), label)
        assert len(stored_table._commits) <= 25
        if label in (8, 64):
            reopened = StoredTable(spark, str(tmp_path), "id bigint")
            assert reopened.has(label) and reopened.read(before=label).count() == label
    assert_rows(stored_table.read(), [(number,) for number in range(100)])
    assert len(list(tmp_path.iterdir())) - len(stored_table.superseded()) == 9
    assert len(stored_table.superseded()) < 20


def test_single_key_lookup_reads_one_bucket(spark, tmp_path):
    words = KeyedTable(spark, str(tmp_path), SCHEMA, ["word"])
    words.replace(table(spark, [(f"w{n}", n) for n in range(200)], SCHEMA), "history")
    result = words.lookup(table(spark, [("w7",)], "word string"))
    assert_rows(result, [("w7", 7)])
    assert (
        len(result.inputFiles()) == 1 and len(words.read().inputFiles()) == KEY_BUCKETS
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(3)))
        assert scoped_file.exists()
    assert unscoped_file.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
    assert unscoped_file.exists() and not scoped_file.exists()
