"""Table upkeep on day-partitioned layer tables: upsert, purge, compaction, erasure of accounts.

All rewrite whole day partitions and nothing else, so a job's work and
its risk are limited to the days it touches. New rows are always stored
before a partition is overwritten, because a table
cannot be overwritten from a plan that is still reading it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, functions as F

from takeover_watch.plans.layers import (
    TARGET_FILE_BYTES, LayerNames, clear_partition, data_files, literal, partition_columns, partitions, read_layer,
    replace_days, table_detail, table_location,
)
from takeover_watch.workspace import delete_folder, passing_tables, shared_root

# Folder value of the partition whose day is NULL.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def upsert_rows(spark: SparkSession, table: str, updates: DataFrame, key: str = "UID",
                day_column: str = "DAT_REF") -> None:
    """Merge ``updates`` into a day-partitioned table on (key, day), NULL keys matching NULL keys.

    Matched rows take the update, unmatched updates are inserted, other rows
    stay. Only the days present in ``updates`` are rewritten; merging the same
    rows again leaves the table unchanged.
    """
    cols = spark.table(table).columns
    with passing_tables(spark, "upsert") as keep:
        fresh = keep(updates.select(*cols))
        days = [r[0] for r in fresh.select(day_column).distinct().collect()]
        current = read_layer(spark, table).where(F.col(day_column).isin(days))  # reads these partitions only
        kept = current.alias("o").join(
            fresh.alias("u"),
            (F.col(f"o.{day_column}") == F.col(f"u.{day_column}")) & F.col(f"o.{key}").eqNullSafe(F.col(f"u.{key}")),
            "left_anti")
        replace_days(spark, table, keep(kept.select(*cols).unionByName(fresh)))


def purge_days_before(spark: SparkSession, table: str, as_of: str, retention_days: int,
                      day_column: str = "DAT_REF") -> list[str]:
    """Drop the day partitions older than the retention window; returns the dropped days.

    A day is kept when it is on or after ``as_of`` minus ``retention_days - 1``
    days. Days are compared as dates; a partition value that is not a valid
    ``yyyy-MM-dd`` date is never dropped. The table may have further partition
    columns. The files of dropped partitions are deleted.
    """
    first_kept = dt.date.fromisoformat(as_of) - dt.timedelta(days=retention_days - 1)
    old = [p for p in partitions(spark, table) if _is_date_before(p[day_column], first_kept)]
    if old:
        if not spark.catalog.getTable(table).tableType == "MANAGED":
            for values in old:
                clear_partition(spark, table, values)
        specs = ", ".join(f"PARTITION ({', '.join(f'`{c}` = {literal(v)}' for c, v in values.items())})" for values in old)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
    spark.catalog.refreshTable(table)
    return sorted({values[day_column] for values in old})


def _is_date_before(day: str, limit: dt.date) -> bool:
    """True when ``day`` is a valid yyyy-MM-dd date before ``limit``; other text never is."""
    if len(day) != 10:
        return False
    try:
        return dt.date.fromisoformat(day) < limit
    except ValueError:
        return False


def day_sizes(spark: SparkSession, table: str, day_column: str = "DAT_REF") -> DataFrame:
    """Bytes and data files per day partition, from the file listing (contents are not read)."""
    files = data_files(spark, table_location(spark, table))
    day = F.regexp_extract(F.col("path"), rf"/{day_column}=([^/]*)/", 1)
    return files.groupBy(F.url_decode(day).alias(day_column)).agg(
        F.sum("length").alias("bytes"), F.count(F.lit(1)).alias("files"))


def compact_days(spark: SparkSession, table: str, day_column: str = "DAT_REF",
                 target_file_bytes: int = TARGET_FILE_BYTES) -> str | None:
    """Rewrite the days with more files than ``size / target`` into about that many, rows unchanged.

    Steps: stage those days into a fresh folder, spreading each day over its
    target number of files by a hash of the row (deterministic, so a retried
    task writes the same files); check the staged row count per day against
    the table; overwrite the table's days from the staged copy; check again.
    The staged copy is removed only after the swap succeeded, so a failed run
    leaves it in place for inspection or a retry. Returns the staging folder, or
    None if no day had too many files.
    """
    cols = spark.table(table).columns
    files = F.greatest(F.lit(1), F.ceil(F.col("bytes") / F.lit(target_file_bytes))).cast("int")
    crowded = (day_sizes(spark, table, day_column).withColumn("_files", files)
               .where(F.col("files") > F.col("_files")).select(day_column, "_files").collect())  # one row per day
    if not crowded:
        return None
    targets = spark.createDataFrame(crowded, f"`{day_column}` string, _files int")
    n_days, total_files = len(crowded), sum(r["_files"] for r in crowded)

    def current() -> DataFrame:
        return read_layer(spark, table).where(
            F.coalesce(F.col(day_column), F.lit(NO_DAY)).isin([r[day_column] for r in crowded]))

    source = current()
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.col("_files"))
    staging = f"{shared_root(spark)}/staging/{table.replace('.', '_')}-{uuid.uuid4().hex[:12]}"
    (source.join(targets, day_column, "left")
     .withColumn("_files", F.coalesce(F.col("_files"), F.lit(1)))
     .withColumn("_salt", salt)
     .repartition(max(total_files, n_days), day_column, "_salt")
     .drop("_files", "_salt")
     .write.partitionBy(day_column).parquet(staging))
    schema = source.schema
    staged = spark.read.schema(schema).parquet(staging).select(*cols)

    def counts(df: DataFrame) -> DataFrame:
        return df.groupBy(day_column).agg(F.count(F.lit(1)).alias("n"))

    def differences(a: DataFrame, b: DataFrame) -> int:
        return (counts(a).alias("a").join(counts(b).alias("b"), day_column, "full")
                .where(~F.col("a.n").eqNullSafe(F.col("b.n"))).count())

    if differences(source, staged) != 0:
        raise RuntimeError(f"staged copy of {table} differs in row counts; kept at {staging}")
    replace_days(spark, table, staged, day_column, file_bytes=target_file_bytes)
    if differences(current(), staged) != 0:
        raise RuntimeError(f"compacted {table} differs from its staged copy; kept at {staging}")
    delete_folder(spark, staging)
    return staging


def compact_table(spark: SparkSession, table: str, day_column: str = "DAT_REF",
                  target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact a day-partitioned table and report its detail before and after (two rows, ``stage`` first)."""
    before = table_detail(spark, table, day_column).first()
    compact_days(spark, table, day_column, target_file_bytes)
    after = table_detail(spark, table, day_column).first()
    rows = [("before", *before), ("after", *after)]
    return spark.createDataFrame(rows, "stage string, table_name string, num_files long, size_in_bytes long, "
                                       "num_rows long, partitions long")


def _erase_rows(spark: SparkSession, keep: Callable[[DataFrame], DataFrame], table: str, account: str, day: str,
                asked: DataFrame) -> list[tuple]:
    """Remove the asked accounts from one table; per day that lost rows: day, accounts, removed and remaining rows."""
    c = F.col
    rows, parts = read_layer(spark, table), partition_columns(spark, table)
    found = keep(rows.join(asked, rows[account] == asked["uid"], "left_semi")
                 .groupBy(*parts, c(account).alias("erased_account")).agg(F.count(F.lit(1)).alias("removed")))
    lost = found.groupBy(day).agg(F.count_distinct("erased_account"), F.sum("removed")).collect()  # one row per day
    if not lost:
        return []
    touched = F.coalesce(c(day), F.lit(NO_DAY)).isin([NO_DAY if r[0] is None else r[0] for r in lost])
    left = {tuple(r[p] for p in parts): r["count"] for r in rows.where(touched).groupBy(*parts).count().collect()}
    removed = {tuple(r[p] for p in parts): r["removed"] for r in
               found.groupBy(*parts).agg(F.sum("removed").alias("removed")).collect()}  # one row per partition
    for place, n in removed.items():
        left[place] -= n
    rewritten = [place for place in removed if left[place]]
    if rewritten:
        places = F.broadcast(spark.createDataFrame(rewritten, found.select(*parts).schema).toDF(*[f"_{p}" for p in parts]))
        here = reduce(and_, [rows[p].eqNullSafe(places[f"_{p}"]) for p in parts])
        others = (rows.where(touched).join(places, here, "left_semi")
                  .join(asked, rows[account] == asked["uid"], "left_anti").select(*rows.columns))
        replace_days(spark, table, keep(others), day)
    for place in removed:
        if not left[place]:
            clear_partition(spark, table, dict(zip(parts, place)))
    remaining = Counter()
    for place, n in left.items():
        remaining[place[parts.index(day)]] += n
    return [(r[0], r[1], r[2], remaining[r[0]]) for r in lost]


def erase_accounts(spark: SparkSession, names: LayerNames, accounts: DataFrame) -> DataFrame:
    """Remove every row of the accounts (column ``uid``, hashed) from bronze, silver and gold.

    Only partitions that hold such rows are rewritten, whatever columns the tables are
    partitioned by; rows without an account stay. A run that failed midway can be
    repeated: what is gone already is not reported again. One row per layer and day that
    lost rows.
    """
    report = []
    with passing_tables(spark, "erasure") as keep:
        asked = keep(accounts.select("uid").where("uid IS NOT NULL").distinct())
        # Gold first: it is made from silver, and silver from bronze.
        for layer, table, account, day in (("gold", names.gold, "UID", "DAT_REF"), ("silver", names.silver, "UID", "DAT_REF"),
                                           ("bronze", names.bronze, "uid", "dat_ref")):
            report += [(layer, *row) for row in _erase_rows(spark, keep, table, account, day, asked)]
    return spark.createDataFrame(report, "layer string, DAT_REF string, accounts long, removed_rows long, remaining_rows long")
