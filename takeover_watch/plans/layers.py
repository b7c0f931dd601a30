"""Layer namespaces and their tables: create, write by day, describe, compact, purge, drop.

Each layer is a database at its own location; its table is a managed Parquet
table partitioned by day, so one day can be replaced or removed without
touching the others and day filters prune partitions at read time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from takeover_watch.schemas import BRONZE_SCHEMA, GOLD_SCHEMA, SILVER_SCHEMA
from takeover_watch.workspace import new_name

# Target size of a data file.
TARGET_FILE_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class LayerNames:
    """Database and table names of the three layers, and the folder they live in."""

    root: str
    bronze_db: str
    silver_db: str
    gold_db: str
    bronze_table: str = "logins"
    silver_table: str = "clean_logins"
    gold_table: str = "account_days"

    @property
    def bronze(self) -> str:
        return f"{self.bronze_db}.{self.bronze_table}"

    @property
    def silver(self) -> str:
        return f"{self.silver_db}.{self.silver_table}"

    @property
    def gold(self) -> str:
        return f"{self.gold_db}.{self.gold_table}"

    def location(self, db: str) -> str:
        return f"{self.root}/{db}"

    @property
    def bronze_path(self) -> str:
        return f"{self.location(self.bronze_db)}/{self.bronze_table}"


def unique_layers(root: str) -> LayerNames:
    """Layer names private to one run, so runs sharing a session do not collide."""
    return LayerNames(root=root, bronze_db=new_name("bronze"), silver_db=new_name("silver"),
                      gold_db=new_name("gold"))


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_layer(spark: SparkSession, db: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")


def create_table(spark: SparkSession, table: str, schema: T.StructType,
                 partition_by: str | Sequence[str] = (), location: str | None = None) -> None:
    """Create a Parquet table with a fixed schema if it does not exist."""
    columns = [partition_by] if isinstance(partition_by, str) else partition_by
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in columns)})" if columns else ""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(schema)}) USING parquet{parts}{loc}")


def create_bronze(spark: SparkSession, names: LayerNames) -> None:
    """Bronze is an external table over the stream sink's folder, partitioned by event day.

    The day partitions let each daily silver run read only its own day. The
    stream owns the folder; batch readers of stream output read it by path,
    which honours the sink's commit log.
    """
    create_layer(spark, names.bronze_db, names.location(names.bronze_db))
    create_table(spark, names.bronze, BRONZE_SCHEMA, partition_by="dat_ref", location=names.bronze_path)


def create_silver(spark: SparkSession, names: LayerNames) -> None:
    create_layer(spark, names.silver_db, names.location(names.silver_db))
    create_table(spark, names.silver, SILVER_SCHEMA, partition_by="DAT_REF")


def create_gold(spark: SparkSession, names: LayerNames) -> None:
    create_layer(spark, names.gold_db, names.location(names.gold_db))
    create_table(spark, names.gold, GOLD_SCHEMA, partition_by="DAT_REF")


def create_all_layers(spark: SparkSession, names: LayerNames) -> None:
    create_bronze(spark, names)
    create_silver(spark, names)
    create_gold(spark, names)


def _columns(spark: SparkSession, table: str) -> list[str]:
    return spark.table(table).columns


def literal(value: str | None) -> str:
    """A string, or NULL, as SQL text."""
    if value is None:
        return "NULL"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def replace_day(spark: SparkSession, table: str, df: DataFrame, day: str | None,
                day_column: str = "DAT_REF", within: Sequence[str] = ()) -> None:
    """Replace one day partition with ``df``'s rows (all of that day); other days are spared.

    A static partition overwrite clears the day even when ``df`` is empty, so a
    rerun of a day always leaves exactly that run's rows. ``within`` names further
    partition columns below the day's.
    """
    cols = [c for c in _columns(spark, table) if c != day_column]
    view = new_name("day_rows")
    # Rebalance lets adaptive execution cut the day into files of the advisory size.
    df.select(*cols).hint("rebalance").createOrReplaceTempView(view)
    try:
        parts = ", ".join([f"`{day_column}` = {literal(day)}", *[f"`{c}`" for c in within]])
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({parts}) "
                  f"SELECT {', '.join(f'`{c}`' for c in cols)} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def partitions(spark: SparkSession, table: str) -> list[dict[str, str]]:
    """The values of each partition by column; the list is as long as the history."""
    rows = spark.sql(f"SHOW PARTITIONS {table}").collect()
    return [{column: unquote(value) for column, value in (part.split("=", 1) for part in row[0].split("/"))}
            for row in rows]


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def clear_partition(spark: SparkSession, table: str, values: dict[str, str | None]) -> None:
    """Remove all rows and files of one partition, named by all its columns; external tables lose them too."""
    view = new_name("no_rows")
    columns = [f"`{c}`" for c in _columns(spark, table) if c not in values]
    spark.createDataFrame([], spark.table(table).schema).createOrReplaceTempView(view)
    try:
        parts = ", ".join(f"`{column}` = {literal(value)}" for column, value in values.items())
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({parts}) SELECT {', '.join(columns)} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def replace_days(spark: SparkSession, table: str, df: DataFrame, day_column: str = "DAT_REF",
                 rebalance: bool = True, file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Replace every partition present in ``df``; those absent from ``df`` are spared.

    Each day is written as files of about ``file_bytes``.
    """
    settings = {"spark.sql.sources.partitionOverwriteMode": "dynamic",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(file_bytes)}
    previous = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        # Rebalance by day: files of the advisory size, a big day split over several tasks.
        rows = df.select(*_columns(spark, table))
        if rebalance:
            rows = rows.hint("rebalance", day_column)
        rows.write.insertInto(table, overwrite=True)
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


def append_rows(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Append rows; a rerun appends again, so rows repeat (kept as an option next to replacing days)."""
    df.select(*_columns(spark, table)).write.insertInto(table, overwrite=False)


def read_layer(spark: SparkSession, table: str) -> DataFrame:
    """Current rows of a layer table, after refreshing its file listing.

    The bronze folder grows under a running stream; refreshing first makes a
    batch reader see every committed micro-batch.
    """
    spark.catalog.refreshTable(table)
    return spark.table(table)


def table_location(spark: SparkSession, table: str) -> str:
    row = (spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
           .where(F.col("col_name") == "Location").first())
    return row["data_type"]


def data_files(spark: SparkSession, location: str) -> DataFrame:
    """Data files under a table folder with their sizes, empty files included.

    Lists the folder with the binary-file source, selecting only path and
    length, so file contents are never read. Metadata, checksum, staging and
    stream-log files are not data files.
    """
    listing = (spark.read.format("binaryFile")
               .option("recursiveFileLookup", True)
               .option("pathGlobFilter", "*.parquet")
               .load(location)
               .select("path", "length"))
    return listing.where(~F.col("path").rlike(r"/(_|\.)[^/]*/"))


def table_detail(spark: SparkSession, table: str, day_column: str = "DAT_REF") -> DataFrame:
    """One row: table name, data files, their total size, rows and day partitions."""
    spark.catalog.refreshTable(table)
    files = data_files(spark, table_location(spark, table)).agg(
        F.count("*").alias("num_files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("size_in_bytes")).first()
    return spark.table(table).agg(
        F.lit(table).alias("table_name"),
        F.lit(files["num_files"]).cast("long").alias("num_files"),
        F.lit(files["size_in_bytes"]).cast("long").alias("size_in_bytes"),
        F.count("*").alias("num_rows"),
        F.count_distinct(F.col(day_column)).alias("partitions"))


def drop_layers(spark: SparkSession, databases: Sequence[str]) -> None:
    """Drop each named database with its tables, in order; a missing name raises and stops."""
    if isinstance(databases, str):
        raise TypeError("pass an explicit list of database names")
    for db in databases:
        spark.sql(f"DROP DATABASE {db} CASCADE")


def existing_layers(spark: SparkSession, databases: Sequence[str]) -> list[str]:
    present = {row[0] for row in spark.sql("SHOW DATABASES").collect()}
    return [db for db in databases if db in present]
