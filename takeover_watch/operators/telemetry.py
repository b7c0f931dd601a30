"""Broker telemetry: message throughput, peak load and consumer backlog.

The metric export repeats samples and delivers them out of time order, so
every report first drops rows identical in all columns and never relies on
row order. All reports are groupings keyed by time bucket or minute; the one
running total (the backlog) is computed per entity and day and chained across
days, so the busiest shared entity never lands in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from takeover_watch.functions.epoch import MICROS_PER_DAY, bucket_start, floor_div, utc_day
from takeover_watch.operators.sequences import running_total

# Metric names of the broker export, matched exactly.
INCOMING_REQUESTS = "IncomingRequests"
INCOMING_MESSAGES = "IncomingMessages"
OUTGOING_MESSAGES = "OutgoingMessages"
THROUGHPUT_METRICS = (INCOMING_REQUESTS, INCOMING_MESSAGES, OUTGOING_MESSAGES)

# Default reporting range of the throughput report, [start, end) in UTC.
DEFAULT_RANGE = (dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc),
                 dt.datetime(2024, 11, 15, tzinfo=dt.timezone.utc))


def _epoch_micros(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    delta = t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def distinct_samples(metrics: DataFrame, names) -> DataFrame:
    """Samples of the named metrics, each distinct row once."""
    return metrics.where(F.col("metric").isin(*names)).distinct()


def message_throughput(metrics: DataFrame, bucket_seconds: int = 300,
                       time_range: tuple[dt.datetime, dt.datetime] = DEFAULT_RANGE,
                       entity: str | None = None) -> DataFrame:
    """Totals of requests, messages in and messages out per aligned time bucket."""
    start, end = (F.timestamp_micros(F.lit(_epoch_micros(t))) for t in time_range)
    at = F.col("sample_at")  # compared as it is stored, so the range reaches the scan
    rows = metrics.where(F.col("metric").isin(*THROUGHPUT_METRICS) & (at >= start) & (at < end))
    if entity is not None:
        rows = rows.where(F.col("entity") == F.lit(entity))
    return (rows.distinct()
            .groupBy(bucket_start(F.col("sample_at"), bucket_seconds).alias("bucket_start"), "metric")
            .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("samples")))


def broker_peak_load(metrics: DataFrame) -> DataFrame:
    """Per UTC day and entity: the busiest minute of incoming messages, its total and the day's total."""
    c = F.col
    minutes = (distinct_samples(metrics, [INCOMING_MESSAGES]).where(c("value").isNotNull())
               .groupBy("entity", "sample_at").agg(F.sum("value").alias("minute_total")))
    # Largest total first; on ties the earliest minute (largest negated time).
    best = F.max(F.struct(c("minute_total"), (-F.unix_micros(c("sample_at"))).alias("neg_at"),
                          c("sample_at")))
    per_day = (minutes.groupBy(utc_day(c("sample_at")).alias("day"), "entity")
               .agg(best.alias("peak"), F.sum("minute_total").alias("day_total"),
                    F.count(F.lit(1)).alias("minutes")))
    return per_day.select("day", "entity", c("peak.sample_at").alias("peak_minute"),
                          c("peak.minute_total").alias("peak_value"), "day_total", "minutes")


def consumer_backlog(metrics: DataFrame) -> DataFrame:
    """Per entity and minute: messages in, messages out and the running backlog (in minus out)."""
    c = F.col
    value = F.coalesce(c("value"), F.lit(0.0))
    minutes = (distinct_samples(metrics, [INCOMING_MESSAGES, OUTGOING_MESSAGES])
               .groupBy("entity", "sample_at")
               .agg(F.sum(F.when(c("metric") == INCOMING_MESSAGES, value).otherwise(0.0)).alias("incoming"),
                    F.sum(F.when(c("metric") == OUTGOING_MESSAGES, value).otherwise(0.0)).alias("outgoing"))
               .withColumn("net", c("incoming") - c("outgoing"))
               .withColumn("day", floor_div(F.unix_micros(c("sample_at")), MICROS_PER_DAY)))
    out = running_total(minutes, ["entity"], "sample_at", "net", "day", "backlog")
    return out.select("entity", "sample_at", "incoming", "outgoing", "backlog")
