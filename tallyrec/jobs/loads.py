"""Load parsed text lines into a typed table and quarantine invalid records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyrec.sources.lines import OK, select_valid_records, rejected


def write_parquet_dir(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back. Fails if the directory already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_lines(parsed_df: DataFrame, output: str) -> DataFrame:
    """Write valid records to ``<output>/accepted`` and invalid ones to ``<output>/rejected``.

    Returns the written records, one row per input line, with their id, status and typed values.
    """
    valid_df = write_parquet_dir(
        select_valid_records(parsed_df), f"{output}/accepted"
    ).withColumn("status", lit(OK))
    rejected_df = write_parquet_dir(rejected(parsed_df), f"{output}/rejected")
    return valid_df.unionByName(rejected_df, allowMissingColumns=True).select(
        *parsed_df.drop("line").columns
    )
