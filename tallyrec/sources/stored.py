"""Parquet tables updated through labelled commits, so that writes are atomic and idempotent.

Each commit is a new subdirectory that becomes visible once Spark writes its ``_SUCCESS`` marker. Nothing is
overwritten. A commit whose label already exists is skipped, and ``read(before=label)`` returns the snapshot preceding
that commit. Together these give retried batch loads and micro-batches exactly-once semantics. A table supports one
writer at a time.

Commits of similar size are compacted as they accumulate, so both the number of directories per read and the number of
rewrites per row grow logarithmically. A run deletes superseded directories only if it wrote them. Those from earlier
runs are never deleted; ``superseded`` lists them for external cleanup.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from tallyrec import files
from tallyrec.functions.numeric import hash_bucket

# A micro-batch ID (only the latest can be retried) or the name of a batch load (which can be retried at any time).
Label = int | str

KEY_BUCKETS = 16

_MERGED = "_merged"
_FOLDER = re.compile(
    r"(?P<number>\d+)\.(?P<label>[\w-]+)\.(?:(?P<part>part)|full|from(?P<first>\d+))\.\w+"
)


@dataclass(frozen=True)
class _Commit:
    """A directory covering all commits from ``first`` to ``number``, inclusive."""

    first: int
    number: int
    label: str
    path: str

    @property
    def is_load(self) -> bool:
        return not (self.label.isdigit() or self.label == _MERGED)


class StoredTable:
    """A table supporting append and replace. An instance sees commits made before it was opened, plus its own.

    :param compact_after: the number of similarly sized commits to compact into one.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, compact_after: int = 8
    ):
        if compact_after < 2:
            raise ValueError("it takes at least two commits to merge any")
        self.spark, self.path = spark, path
        self._schema = StructType.fromDDL(schema)
        self._compact_after = compact_after
        self._own = files.ManagedDirectories(spark)
        self._commits = self._on_storage()
        self._forget_superseded()

    @property
    def is_new(self) -> bool:
        """Whether the table has no commits yet."""
        return not self._commits

    def has(self, label: Label) -> bool:
        return bool(self._labelled(label))

    def read(self, before: Label | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding the commit labelled ``before`` if that commit exists."""
        return self._scan([commit.path for commit in self._visible(before)])

    def stored_rows(self) -> int:
        """Count the rows that a read scans, including outdated versions."""
        return self._scan([commit.path for commit in self._visible()]).count()

    def written_by(self, label: Label) -> DataFrame:
        """Return the rows written by a batch load or by the latest micro-batch."""
        return self._scan([commit.path for commit in self._labelled(label)])

    def append(self, df: DataFrame, label: Label) -> None:
        self._commit(df, label, is_full=False)

    def replace(self, df: DataFrame, label: Label) -> None:
        self._commit(df, label, is_full=True)

    def superseded(self) -> list[str]:
        """List the obsolete directories left by earlier runs, which will not be read again."""
        return [
            c.path
            for c in self._on_storage()
            if c not in self._commits and c.number < self._next_number()
        ]

    def _on_storage(self) -> list[_Commit]:
        names = (
            marker.split("/")[-2]
            for marker in files.glob(self.spark, f"{self.path}/*/_SUCCESS")
        )
        return [
            self._commit_at(f"{self.path}/{name}")
            for name in names
            if _FOLDER.fullmatch(name)
        ]

    def _commit_at(self, path: str) -> _Commit:
        match = _FOLDER.fullmatch(path.rpartition("/")[2])
        number = int(match["number"])
        return _Commit(
            number if match["part"] else int(match["first"] or 0),
            number,
            match["label"],
            path,
        )

    def _labelled(self, label: Label | None) -> list[_Commit]:
        return [
            commit
            for commit in self._commits
            if label is not None and commit.label == str(label)
        ][:1]

    def _next_number(self) -> int:
        return max((commit.number + 1 for commit in self._commits), default=0)

    def _visible(self, before: Label | None = None) -> list[_Commit]:
        """Return the minimal list of commits that make up the snapshot, oldest first."""
        end = next(
            (commit.number for commit in self._labelled(before)), self._next_number()
        )
        widest_by_number = {
            commit.number: commit
            for commit in sorted(self._commits, key=lambda commit: -commit.first)
        }
        commits = []
        while end - 1 in widest_by_number:
            commits.append(widest_by_number[end - 1])
            end = commits[-1].first
        return commits[::-1]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        df = self.spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )
        return df if paths else df.limit(0)

    def _combined(self, df: DataFrame, is_full: bool) -> DataFrame:
        """Reduce the rows of several commits to a minimal equivalent set. The base class returns them unchanged."""
        return df

    def _writer(self, df: DataFrame, is_incremental: bool) -> DataFrameWriter:
        return df.write

    def _commit(self, df: DataFrame, label: Label, is_full: bool) -> None:
        if (
            not re.fullmatch(r"[^\W_][\w-]*", str(label))
            or isinstance(label, str)
            and label.isdigit()
        ):
            raise ValueError(
                f"a load's label is a name of letters, digits, '_' and '-', and no bare number: {label!r}"
            )
        if self.has(label):
            return
        while not is_full and (to_compact := self._due_for_merging()):
            compacted_df = self._combined(
                self._scan([commit.path for commit in to_compact]),
                to_compact[0].first == 0,
            )
            self._write(
                compacted_df,
                to_compact[-1].number,
                _MERGED,
                f"from{to_compact[0].first}",
            )
        self._write(df, self._next_number(), str(label), "full" if is_full else "part")
        self._forget_superseded()

    def _due_for_merging(self) -> list[_Commit]:
        candidates = self._visible()[-self._compact_after :]
        spans = [commit.number - commit.first for commit in candidates]
        return (
            candidates
            if len(candidates) == self._compact_after and spans[0] <= spans[-1]
            else []
        )

    def _write(self, df: DataFrame, number: int, label: str, kind: str) -> None:
        path = self._own.new(f"{self.path}/{number:010d}.{label}.{kind}.")
        typed_df = df.select(
            *[col(field.name).cast(field.dataType) for field in self._schema]
        )
        self._writer(typed_df, kind == "part").parquet(path)
        if not files.exists(self.spark, f"{path}/_SUCCESS"):
            raise OSError(
                "stored tables need mapreduce.fileoutputcommitter.marksuccessfuljobs to be on"
            )
        self._commits.append(self._commit_at(path))

    def _forget_superseded(self) -> None:
        """Prune superseded commits, keeping batch loads, the latest commit and the previous snapshot.

        Readers may still be scanning the previous snapshot.
        """
        latest_number = self._next_number() - 1
        covered_from = float("inf")
        for commit in sorted(
            self._commits, key=lambda commit: (-commit.number, commit.first)
        ):
            if commit.number >= covered_from and not commit.is_load:
                self._commits.remove(commit)
                self._own.remove(commit.path)
            elif commit.number + (commit.label == _MERGED) < latest_number:
                covered_from = min(covered_from, commit.first)


class SummedTable(StoredTable):
    """A table of sums per key. Each commit stores only increments, so adding does not need to read current totals."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 8,
    ):
        super().__init__(spark, path, schema, compact_after)
        self.keys = list(keys)

    def read(self, before: Label | None = None) -> DataFrame:
        return self._combined(super().read(before))

    def add(self, increments_df: DataFrame, label: Label) -> None:
        """Add ``increments_df``, which may contain duplicate keys, to the sums."""
        self.append(self._combined(increments_df), label)

    def _combined(self, df: DataFrame, is_full: bool = False) -> DataFrame:
        agg_exprs = [
            F.sum(name).alias(name)
            for name in self._schema.names
            if name not in self.keys
        ]
        return df.groupBy(*self.keys).agg(*agg_exprs).select(*self._schema.names)


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key. Commits store only changes; reads return each key's latest version.

    Compacted and full commits are partitioned by ``bucket``, so that lookups can prune partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 8,
    ):
        super().__init__(
            spark, path, f"{schema}, _commit bigint, _deleted boolean", compact_after
        )
        self.keys = list(keys)
        self.columns = self._schema.names[:-2]

    @property
    def bucket(self) -> Column:
        """The hash bucket of a row's first key column."""
        return hash_bucket(
            KEY_BUCKETS, col(self.keys[0]).cast(self._schema[self.keys[0]].dataType)
        )

    def read(self, before: Label | None = None) -> DataFrame:
        return self._current(super().read(before), len(self._visible(before)))

    def lookup(self, keys_df: DataFrame, before: Label | None = None) -> DataFrame:
        """Return rows matching ``keys_df``, which has the first key column or its ``bucket``, plus any other keys."""
        commits = self._visible(before)
        dirs_per_commit = [
            files.glob(self.spark, f"{commit.path}/bucket=*") for commit in commits
        ]
        paths = [
            commit.path
            for commit, bucket_dirs in zip(commits, dirs_per_commit)
            if not bucket_dirs
        ]
        if any(dirs_per_commit):
            buckets = (
                keys_df.select("bucket" if "bucket" in keys_df.columns else self.bucket)
                .distinct()
                .collect()
            )
            suffixes = tuple(f"/bucket={bucket_id}" for (bucket_id,) in buckets)
            paths += [
                path
                for bucket_dirs in dirs_per_commit
                for path in bucket_dirs
                if path.endswith(suffixes)
            ]
        versions_df = self._scan(paths).withColumn("bucket", self.bucket)
        return self._current(
            versions_df.join(keys_df.distinct(), keys_df.columns, "left_semi"),
            len(commits),
        )

    def written_by(self, label: Label) -> DataFrame:
        return self._current(super().written_by(label), 1)

    def append(self, df: DataFrame, label: Label) -> None:
        self.upsert(df, label)

    def replace(self, df: DataFrame, label: Label) -> None:
        super().replace(self._stamped(df, deleted=False), label)

    def upsert(
        self, df: DataFrame, label: Label, delete: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete the keys in ``delete`` in one commit. Keys must be unique across both inputs."""
        changes_df = self._stamped(df.select(*self.columns), deleted=False)
        if delete is not None:
            tombstones_df = self._stamped(delete.select(*self.keys), deleted=True)
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        super().append(changes_df, label)

    def _stamped(self, df: DataFrame, deleted: bool) -> DataFrame:
        return df.withColumns(
            {"_commit": lit(self._next_number()), "_deleted": lit(deleted)}
        )

    def _current(self, versions_df: DataFrame, n_commits: int) -> DataFrame:
        latest_df = (
            self._combined(versions_df, is_full=False) if n_commits > 1 else versions_df
        )
        return latest_df.filter(~col("_deleted")).select(*self.columns)

    def _combined(self, df: DataFrame, is_full: bool) -> DataFrame:
        agg_exprs = [
            max_by(name, "_commit").alias(name)
            for name in self._schema.names
            if name not in self.keys
        ]
        latest_df = df.groupBy(*self.keys).agg(*agg_exprs)
        return latest_df.filter(~col("_deleted")) if is_full else latest_df

    def _writer(self, df: DataFrame, is_incremental: bool) -> DataFrameWriter:
        if is_incremental:
            return df.write
        return (
            df.withColumn("bucket", self.bucket)
            .hint("rebalance", "bucket")
            .write.partitionBy("bucket")
        )
