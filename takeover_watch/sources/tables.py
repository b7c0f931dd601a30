"""Stored inputs: one Parquet dataset per table name under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the table ``name`` stored under ``base``; filters and projections push into the scan."""
    return spark.read.parquet(table_path(base, name))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the stored table ``name`` as a stream of its files (same schema as the batch read).

    A table stored as a folder is streamed as that folder; a table stored as a
    single file is streamed from its parent folder, filtered to that file name.
    New files added later are picked up by later micro-batches.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(read_table(spark, base, name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base.rstrip("/"))
