"""Intermediate tables in the cluster's shared checkpoint directory.

Results reused by several steps are materialized there as Parquet. This truncates their lineage, protects them from
executor loss, and gives the optimizer accurate size statistics. Each application uses its own subdirectory, which
is removed when the application exits.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyrec import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_dirs: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_scope: ContextVar[files.ManagedDirectories | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    with _lock:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if sc.getCheckpointDir() is None:
            if configured_dir is None and sc.master.split("[")[0] != "local":
                raise ValueError(
                    f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(
                configured_dir
                or _create_temp_dir(spark, Path(tempfile.gettempdir()).as_uri())
            )
        return configured_dir or sc.getCheckpointDir()


def _create_temp_dir(spark: SparkSession, parent_dir: str) -> str:
    temp_dir = f"{parent_dir}/tallyrec-{uuid.uuid4().hex}"
    files.create_directory(spark, temp_dir, temporary=True)
    return temp_dir


def _get_application_dir(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark).rstrip("/")
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _lock:
        if key not in _application_dirs:
            _application_dirs[key] = _create_temp_dir(spark, checkpoint_dir)
        return _application_dirs[key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application or current scratch scope exits."""
    managed_dirs = _scope.get() or files.ManagedDirectories(spark)
    return managed_dirs.new(f"{_get_application_dir(spark)}/{prefix}-")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in a ``with`` block on exit, so they don't accumulate in long-running jobs."""
    managed_dirs = files.ManagedDirectories(spark)
    token = _scope.set(managed_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        managed_dirs.remove_all()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back with ``spark``, which defaults to the DataFrame's session."""
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
