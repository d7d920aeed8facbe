"""Column helpers and Arrow utilities for passing text to Python UDFs in size-bounded slices."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyrec import files
from tallyrec.scratch import get_checkpoint_dir
from tallyrec.session import session_settings

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Processing a slice allocates intermediate arrays tens of times its size.
ARROW_SLICE_BYTES = 1 << 20

# Per-text operations are no faster with larger slices, so use smaller ones to reduce peak memory.
_LARGE_TEXT_BYTES = ARROW_SLICE_BYTES // 4

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

LOW_MEMORY_READ_CONF = {
    "parquet.hadoop.vectored.io.enabled": "false",
    "parquet.read.allocation.size": str(256 << 10),
}


def set_arrow_batch_limit(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to the size of two slices, unless a limit is already configured.

    A task holds several off-heap copies of each batch, and Spark's default allows text batches of up to 64 MB.
    """
    spark.conf.set(ARROW_BATCH_BYTES_KEY, _get_max_batch_bytes(spark))


def arrow_batch_limit(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply the limit from :func:`set_arrow_batch_limit` only to jobs that run inside a ``with`` block."""
    return session_settings(spark, {ARROW_BATCH_BYTES_KEY: _get_max_batch_bytes(spark)})


def _get_max_batch_bytes(spark: SparkSession) -> str:
    return spark.conf.get(ARROW_BATCH_BYTES_KEY, None) or str(2 * ARROW_SLICE_BYTES)


def low_memory_reads(spark: SparkSession) -> AbstractContextManager[None]:
    """Use low-memory Parquet read settings inside a ``with`` block if scratch tables are on a mounted file system.

    On such file systems, each vectored read thread retains an off-heap buffer as large as the column chunk it fetched.
    Other storage backends keep vectored reads, and settings already configured on the session are not overridden.
    """
    is_mounted = files.qualify_path(spark, get_checkpoint_dir(spark)).startswith(
        "file:"
    )
    configured_keys = {key.removeprefix("spark.hadoop.") for key in spark.conf.getAll}
    return session_settings(
        spark,
        {
            key: value
            for key, value in LOW_MEMORY_READ_CONF.items()
            if is_mounted and key not in configured_keys
        },
    )


def release_memory() -> None:
    """Release unused Arrow memory at the end of a task, so idle workers don't hold it through later stages."""
    pa.default_memory_pool().release_unused()


def sanitize_text(column: Column | str) -> Column:
    """Replace nulls with empty strings and malformed UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Generate a column name that doesn't collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}_{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field to ``df`` as a top-level column, replacing any column with the same name."""
    temp_name = unique_column_name(df, "record")
    df = df.withColumn(temp_name, struct_col)
    return df.withColumns(
        {field: col(temp_name)[field] for field in df.schema[temp_name].dataType.names}
    ).drop(temp_name)


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it per array element."""
    return transform(array(value), lambda x: func(x))[0]


def slice_by_size(sizes: pa.Array, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size exceeds ``limit`` by at most their last row."""
    sizes = sizes.fill_null(0).to_numpy().astype(np.int64) + 1
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def slice_texts_by_size(
    texts: pa.Array, limit: int = ARROW_SLICE_BYTES
) -> Iterator[slice]:
    """Return slices of about ``limit`` bytes each, without splitting individual texts."""
    return slice_by_size(pc.binary_length(texts), limit)


def map_texts(
    text_col: str,
    return_type: pa.DataType,
    mapper_factory: Callable[[], Callable[[pa.Array], pa.Array]],
) -> Column:
    """Apply an Arrow UDF to a text column, one slice of whole texts at a time. Nulls are passed as empty strings.

    :param mapper_factory: called once per task to create the function that maps a slice to its results.
    """

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        map_slice = mapper_factory()
        for texts in batches:
            for row_slice in slice_texts_by_size(texts, _LARGE_TEXT_BYTES):
                yield map_slice(texts[row_slice])
        release_memory()

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate the call in each filter on its result.
    return arrow_udf(map_batches, from_arrow_type(return_type)).asNondeterministic()(
        sanitize_text(text_col)
    )
