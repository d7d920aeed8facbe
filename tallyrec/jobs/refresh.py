"""Stored tables that are initialised from historical data and then updated incrementally with each new export.

An export is identified by its ``label``, by default a fingerprint of its content. Updates are idempotent: reapplying
an export changes nothing and returns the same report, so a failed run is safe to retry.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from tallyrec.operators.durations import (
    DAILY_KEYS,
    compute_changed_totals,
    daily_totals,
    with_running_duration,
)
from tallyrec.operators.ratings import (
    RATING_KEYS,
    deduplicate_ratings,
    is_valid_rating,
    get_rating_upserts,
)
from tallyrec.operators.similarity import (
    ITEMS,
    find_nearest_neighbours,
    refresh_neighbours,
)
from tallyrec.scratch import materialize
from tallyrec.session import small_tasks
from tallyrec.sources.lines import (
    OK,
    select_valid_records,
    parse_duration_lines,
    parse_rating_lines,
    rejected,
)
from tallyrec.sources.stored import KeyedTable, StoredTable
from tallyrec.sources.tables import SCHEMAS

HISTORY_LABEL = "history"

_REJECTED_SCHEMA = "line_id bigint, status string, line string"


def fingerprint(df: DataFrame) -> str:
    """Return an order-independent content hash of the rows, including duplicates."""
    count, hash_sum = df.agg(
        F.count("*"), F.sum(xxhash64(*df.columns).cast("decimal(38, 0)"))
    ).first()
    return f"{count}-{int(hash_sum or 0) % 2**64:016x}"


def _initialize_table(table: KeyedTable, df: DataFrame) -> None:
    if not table.is_new and not table.has(HISTORY_LABEL):
        raise ValueError(
            f"{table.path} already holds exports; history must be stored first"
        )
    table.replace(df, HISTORY_LABEL)


class CurrentRatings:
    """One rating per user and item in ``<folder>/ratings``, and malformed lines in ``<folder>/rejected``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, f"{folder}/ratings", SCHEMAS["ratings"], RATING_KEYS
        )
        self.rejected = StoredTable(spark, f"{folder}/rejected", _REJECTED_SCHEMA)

    def start_from(self, ratings_df: DataFrame) -> None:
        _initialize_table(self.table, deduplicate_ratings(ratings_df))

    def merge(self, lines_df: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert the latest rating per user and item. Ties go to the highest rating, then to the stored row.

        Returns the changed rows, with ``outcome`` 'inserted' or 'updated'.
        """
        label = label or fingerprint(lines_df.select("line"))
        parsed_df = parse_rating_lines(lines_df)
        changes_df = materialize(
            get_rating_upserts(
                self.table.read(before=label),
                deduplicate_ratings(select_valid_records(parsed_df)),
            )
        )
        self.rejected.append(rejected(parsed_df), label)
        self.table.upsert(changes_df, label)
        outcome = when(col("old_rating").isNull(), "inserted").otherwise("updated")
        return changes_df.withColumn("outcome", outcome).drop("old_rating")


class DurationTotals:
    """Daily and running totals per product code in ``<folder>/totals``, and invalid lines in ``<folder>/rejected``."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            "pcode bigint, event_day date, day_duration bigint, running_duration bigint"
        )
        self.table = KeyedTable(spark, f"{folder}/totals", schema, DAILY_KEYS)
        self.rejected = StoredTable(spark, f"{folder}/rejected", _REJECTED_SCHEMA)

    def start_from(self, usage_df: DataFrame) -> None:
        with small_tasks(self.table.spark, usage_df.count()):
            _initialize_table(self.table, with_running_duration(daily_totals(usage_df)))

    def merge(self, lines_df: DataFrame, label: str | None = None) -> DataFrame:
        """Add duration lines to the totals. Returns the changed rows, with ``outcome`` 'inserted' or 'updated'."""
        label = label or fingerprint(lines_df.select("line"))
        is_missing_date = (col("status") == OK) & col("event_day").isNull()
        status = when(is_missing_date, "bad_date").otherwise(col("status"))
        parsed_df = parse_duration_lines(lines_df).withColumn("status", status)
        with small_tasks(self.table.spark, self.table.stored_rows() + lines_df.count()):
            changes_df = materialize(
                compute_changed_totals(
                    self.table.read(before=label),
                    daily_totals(select_valid_records(parsed_df)),
                )
            )
            self.rejected.append(rejected(parsed_df), label)
            self.table.upsert(changes_df, label)
        return changes_df


class ItemNeighbours:
    """Each item's ``k`` nearest neighbours in ``<folder>/neighbours``."""

    _LINK = [ITEMS.id, ITEMS.other]

    def __init__(self, spark: SparkSession, folder: str, k: int = 10):
        schema = "item_id bigint, item_v bigint, cosine double, rank int"
        self.table = KeyedTable(spark, f"{folder}/neighbours", schema, self._LINK)
        self.k = k

    def start_from(self, ratings_df: DataFrame) -> None:
        if not self.table.has(HISTORY_LABEL):
            _initialize_table(
                self.table,
                find_nearest_neighbours(
                    materialize(deduplicate_ratings(ratings_df)), ITEMS, self.k
                ),
            )

    def refresh(
        self, ratings_df: DataFrame, new_ratings_df: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Incrementally update the table to match a full rebuild from ``ratings_df``.

        ``new_ratings_df`` is the subset of ``ratings_df`` that the table does not yet reflect.
        Returns every old or new neighbour pair with ``old_rank``, ``new_rank`` and the new ``cosine``.
        """
        label = label or fingerprint(new_ratings_df)
        old_df = self.table.read(before=label)
        if not self.table.has(label):
            deduplicated_df = materialize(deduplicate_ratings(ratings_df))
            refreshed_df = materialize(
                refresh_neighbours(
                    deduplicated_df,
                    ITEMS,
                    self.k,
                    old_df,
                    new_ratings_df.filter(is_valid_rating()),
                )
            )
            changes_df = refreshed_df.join(old_df, self.table.columns, "left_anti")
            self.table.upsert(
                changes_df,
                label,
                delete=old_df.join(refreshed_df, self._LINK, "left_anti"),
            )
        new_df = self.table.read().withColumnRenamed("rank", "new_rank")
        comparison_df = old_df.select(*self._LINK, col("rank").alias("old_rank")).join(
            new_df, self._LINK, "full"
        )
        return comparison_df.select(*self._LINK, "old_rank", "new_rank", "cosine")
