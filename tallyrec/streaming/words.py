"""Word counts over line streams of ``received_at`` and ``line``."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, sequence

from tallyrec.functions.clock import batch_number, batch_start
from tallyrec.functions.text import Splitter, split_at_spaces, split_at_tabs
from tallyrec.operators.ranking import top_k
from tallyrec.operators.sketches import prune_counters
from tallyrec.operators.tokens import PUNCTUATION, drop_blacklisted, tokenize
from tallyrec.session import run_concurrently
from tallyrec.sources.stored import KeyedTable, StoredTable, SummedTable
from tallyrec.streaming.job import AggregationJob, StreamJob


class BatchWordCounts(StreamJob):
    """Counts words per batch interval, excluding blacklisted words.

    Each micro-batch adds its counts to the table, so the job is stateless and never drops late data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        batch_seconds: int = 5,
        blacklist: Collection[str] = PUNCTUATION,
        split: Splitter = split_at_tabs,
    ):
        super().__init__(spark, folder, batch_seconds=batch_seconds)
        self.batch_seconds = batch_seconds
        self.blacklist = blacklist
        self.split = split
        schema = "batch_start timestamp, word string, n bigint"
        self.counts = SummedTable(
            spark, f"{folder}/counts", schema, ["batch_start", "word"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        start = batch_start(
            batch_number(col("received_at"), self.batch_seconds), self.batch_seconds
        )
        return drop_blacklisted(
            tokenize(stream.select(start.alias("batch_start"), "line"), self.split),
            self.blacklist,
        )

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.add(batch_df.withColumn("n", lit(1)), batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class TrendingWords(StreamJob):
    """For each non-empty batch interval, ranks the ``top`` words over a sliding window of the last ``span`` intervals.

    Input must be ordered by ``received_at``. State holds the word counts of the latest ``span`` intervals.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        batch_seconds: int = 5,
        span: int = 4,
        top: int = 10,
        blacklist: Collection[str] = PUNCTUATION,
        split: Splitter = split_at_tabs,
    ):
        super().__init__(spark, folder, batch_seconds=batch_seconds, span=span)
        self.batch_seconds = batch_seconds
        self.span = span
        self.top = top
        self.blacklist = blacklist
        self.split = split
        self.recent = StoredTable(
            spark, f"{folder}/recent", "batch bigint, word string, n bigint"
        )
        schema = "batch_start timestamp, rank int, word string, n bigint"
        self.rankings = KeyedTable(
            spark, f"{folder}/rankings", schema, ["batch_start", "rank"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            batch_number(col("received_at"), self.batch_seconds).alias("batch"), "line"
        )

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        interval = col("batch")
        latest_interval = batch_df.agg(F.max("batch")).first()[0]
        if latest_interval is None:
            return
        words = drop_blacklisted(tokenize(batch_df, self.split), self.blacklist).select(
            interval, "word", lit(1).alias("n")
        )
        counts = (
            words.unionByName(self.recent.read(before=batch_id))
            .groupBy(interval, "word")
            .agg(F.sum("n").alias("n"))
        )
        counts = self._computed_once(counts)
        windowed = counts.withColumn(
            "batch", explode(sequence(interval, interval + self.span - 1))
        )
        window_counts = windowed.groupBy(interval, "word").agg(F.sum("n").alias("n"))
        ranked = top_k(window_counts, "batch", [desc("n"), "word"], self.top).join(
            batch_df.select(interval).distinct(), "batch"
        )
        ranked = ranked.withColumn(
            "batch_start", batch_start(interval, self.batch_seconds)
        )
        run_concurrently(
            self.spark,
            lambda: self.rankings.upsert(ranked, batch_id),
            lambda: self.recent.replace(
                counts.filter(interval > latest_interval - self.span), batch_id
            ),
        )

    def result(self) -> DataFrame:
        """Return ``batch_start``, ``rank``, ``word`` and ``n``."""
        return self.rankings.read()


class WordTotals(AggregationJob):
    """Maintains a table of each word's all-time ``total`` and ``last_seen`` timestamp."""

    def __init__(
        self, spark: SparkSession, folder: str, split: Splitter = split_at_spaces
    ):
        super().__init__(spark, folder)
        self.split = split
        self.table = KeyedTable(
            spark,
            f"{folder}/totals",
            "word string, total bigint, last_seen timestamp",
            ["word"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        by_word = tokenize(stream, self.split).groupBy("word")
        return by_word.agg(
            count("*").alias("total"), F.max("received_at").alias("last_seen")
        )


class HeavyWords(StreamJob):
    """Finds words with a relative frequency of at least ``1 / one_in``, using a fixed number of counters.

    There are no false negatives, no word below 75% of the threshold is reported, and ``estimate`` undercounts by at
    most 25% of the threshold. These bounds are deterministic.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        one_in: int = 1_000,
        split: Splitter = split_at_spaces,
    ):
        super().__init__(spark, folder, one_in=one_in)
        self.one_in, self.split = one_in, split
        # The row with a null word holds the total token count.
        self.counters = StoredTable(
            spark, f"{folder}/counters", "word string, n bigint"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return tokenize(stream, self.split).select("word", lit(1).alias("n"))

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        state_df = self.counters.read(before=batch_id)
        is_total = col("word").isNull()
        sum_n = F.sum("n").alias("n")
        counters = prune_counters(
            state_df.filter(~is_total).unionByName(batch_df).groupBy("word").agg(sum_n),
            4 * self.one_in,
        )
        total = state_df.filter(is_total).unionByName(batch_df).agg(sum_n)
        self.counters.replace(
            counters.unionByName(total, allowMissingColumns=True), batch_id
        )

    def result(self) -> DataFrame:
        """Return ``word``, ``estimate`` and the exact ``n_tokens`` of the whole stream."""
        state_df = self.counters.read()
        n_tokens = lit(state_df.agg(F.max("n")).first()[0]).cast("bigint")
        heavy_hitters = state_df.dropna(subset="word").filter(
            col("n") >= 0.75 * n_tokens / self.one_in
        )
        return heavy_hitters.select(
            "word", col("n").alias("estimate"), n_tokens.alias("n_tokens")
        )
