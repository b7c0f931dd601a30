"""Bronze to silver: deduplicate, drop rows without a time, type, label, rename.

Deduplication runs on all bronze columns before any lossy conversion, so
events that differ only in milliseconds or in an unknown error code stay two
rows in silver. Filters on the day and on the time run before the shuffle of
the deduplication; both are row-local, so the result is the same and less
data moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from takeover_watch.config import API_LABELS, ENDPOINT_LABELS, ERROR_LABELS
from takeover_watch.functions.epoch import epoch_millis, event_time
from takeover_watch.functions.identifiers import packed, unpacked
from takeover_watch.functions.labels import label_error, label_feature, strict_boolean
from takeover_watch.operators.matching import mark_touched
from takeover_watch.schemas import BRONZE_COLUMNS, PSEUDONYMIZED_FIELDS, SILVER_COLUMNS


def filter_day(df: DataFrame, day: str, column: str = "dat_ref") -> DataFrame:
    """Rows of one day; on a day-partitioned table this prunes partitions."""
    return df.where(F.col(column) == F.lit(day))


def filter_present(df: DataFrame, column: str = "timestamp") -> DataFrame:
    """Drop rows whose column is NULL or exactly ``''`` (no trimming)."""
    c = F.col(column)
    return df.where(c.isNotNull() & (c != F.lit("")))


def dedup_events(bronze: DataFrame) -> DataFrame:
    """Rows equal on all bronze columns become one."""
    return bronze.select(*BRONZE_COLUMNS).distinct()


def conform_columns(bronze: DataFrame) -> DataFrame:
    """Type, label and rename bronze columns into the silver schema."""
    c = F.col
    return bronze.select(
        c("imei").alias("IMEI"), c("mac").alias("MAC"), c("network").alias("NETWORK"),
        c("client_ip").alias("IP"), c("latitude").alias("LATITUDE"),
        c("longitude").alias("LONGITUDE"), c("uid").alias("UID"), c("password").alias("PASSWORD"),
        strict_boolean(c("transaction")).alias("TRANSACTION"),
        label_feature(c("api"), API_LABELS).alias("FEATURE"),
        label_feature(c("endpoint"), ENDPOINT_LABELS).alias("FEATURE_FLOW"),
        c("os").alias("OPERAT_SYSTEM"), c("phone_brand").alias("PHONE_BRAND"),
        c("app_version").alias("APP_VERSION"),
        label_error(c("error"), ERROR_LABELS).alias("ERROR_INF"),
        c("dat_ref").alias("DAT_REF"),
        event_time(epoch_millis(c("timestamp"))).alias("DT_EVENT"),
    )


def _dated(bronze: DataFrame) -> DataFrame:
    """The rows that silver keeps, their hashes in half their length."""
    dated = filter_present(bronze.where(F.col("dat_ref").isNotNull()))
    return dated.withColumns({name: packed(F.col(name)) for name in PSEUDONYMIZED_FIELDS})


def _conformed(rows: DataFrame, by_day: bool) -> DataFrame:
    if by_day:
        rows = rows.hint("rebalance", "dat_ref")
    events = rows.withColumns({name: unpacked(F.col(name)) for name in PSEUDONYMIZED_FIELDS})
    return conform_columns(events).select(*SILVER_COLUMNS)


def clean_events(bronze: DataFrame, by_day: bool = False) -> DataFrame:
    """Silver rows of every dated bronze row; each day cleaned as its own daily run would.

    Hashes move in half their length. With ``by_day`` the rows are laid out for a table
    partitioned by day, which then needs no further rebalancing.
    """
    return _conformed(dedup_events(_dated(bronze)), by_day)


def added_events(bronze: DataFrame, night: str) -> DataFrame:
    """What ``night`` adds to the silver rows of the nights before it (column ``run_day``), laid out by day.

    Of the earlier rows only those that may equal one of the night's are moved.
    """
    new, old = (bronze.where(condition) for condition in (F.col("run_day") == night, F.col("run_day") < night))
    again = mark_touched(old, new, BRONZE_COLUMNS).where("touched").drop("touched")
    first = (_dated(new.unionByName(again)).groupBy(*BRONZE_COLUMNS).agg(F.min("run_day").alias("first"))
             .where(F.col("first") == night).drop("first"))
    return _conformed(first, by_day=True)


def clean_day(bronze: DataFrame, day: str) -> DataFrame:
    """Silver rows of one day."""
    return clean_events(filter_day(bronze, day))
