"""Readers for the input tables, each a ``TABLE.parquet`` file or directory in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lotledger import schema

INPUT_SCHEMAS = {
    "portal_records": schema.PORTAL_RECORDS,
    "export_files": schema.DOWNLOADS,
    "raw_contracts": schema.RAW_ROWS,
    "raw_reloads": schema.RELOADED_ROWS,
    "awarded_lots": schema.AWARDED_LOTS,
    "company_searches": schema.SEARCHES,
    "page_selections": schema.SELECTIONS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_validated_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at ``path`` as the table ``name``; fail if a column is missing."""
    df = spark.read.parquet(path)
    required_cols = INPUT_SCHEMAS[name].names
    schema.require_columns(df, required_cols)
    return df.select(*required_cols)


def stream_files(
    spark: SparkSession, path: str, name: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files that arrive at ``path`` as a stream of the table ``name``.

    A backlog is processed in micro-batches of ``bytes_per_batch``, by default 1 GiB per core.
    """
    max_bytes = bytes_per_batch or spark.sparkContext.defaultParallelism * 2**30
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_bytes
    )
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in ``data_dir`` as a stream."""
    # File streams require a directory or glob. The braces make a glob, so a single file works too.
    return stream_files(spark, f"{data_dir}/{{{name}.parquet}}", name)
