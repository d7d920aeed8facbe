"""Directory operations on any Hadoop-compatible file system (HDFS, object storage or local disk)."""

import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def create_directory(spark: SparkSession, path: str, temporary: bool = False) -> None:
    """Create a directory. If ``temporary`` is set, delete it when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")
    if temporary:
        fs.deleteOnExit(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")


class ManagedDirectories:
    """Generates unique directory paths and restricts deletion to those paths."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: set[str] = set()

    def new(self, prefix: str) -> str:
        path = f"{prefix}{uuid.uuid4().hex}"
        self._paths.add(path)
        return path

    def remove(self, path: str) -> bool:
        """Delete ``path`` if it was generated by :meth:`new`. Return whether the path was tracked."""
        if path not in self._paths:
            return False
        fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
        fs.delete(hadoop_path, True)
        self._paths.remove(path)
        return True

    def remove_all(self) -> None:
        for path in sorted(self._paths):
            self.remove(path)
