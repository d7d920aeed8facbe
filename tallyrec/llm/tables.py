"""Readers for a corpus's Parquet tables and the pretrained vocabulary."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyrec.llm.bpe import BpeModel
from tallyrec.operators.skew import estimate_size_bytes
from tallyrec.session import get_task_slots

# Below this size per task slot, a table rarely has enough row groups to keep every slot busy.
_SMALL_TABLE_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``: ``documents``, ``pages``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table across all task slots. Tiny and large tables are returned without a shuffle."""
    size_bytes = estimate_size_bytes(df)
    slots = get_task_slots(df.sparkSession)
    return (
        df.repartition(slots)
        if _SMALL_TABLE_BYTES < size_bytes < _SMALL_TABLE_BYTES * slots
        else df
    )


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` of each document labelled as high quality."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(col("quality") == 1)
        .select("doc_id")
    )


def load_pretrained_vocabulary(tokenizer_dir: str | None = None) -> BpeModel:
    """Load the 50,256-token byte-level BPE vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return BpeModel.from_file(
        os.path.join(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"
        )
    )
