"""Ingestion monitoring: messages, distinct messages and payload bytes per minute of arrival.

The stream remembers the messages of each hour with their number of copies. A micro-batch
adds its rows to the hours that it touches and delivers their closed minutes anew, so a
message that comes late corrects its minute. A minute is closed once messages arrive that
are ten minutes past its end. The minutes still open when a finite capture ends are
delivered from that same memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import DataStreamWriter

from takeover_watch.functions.epoch import bucket_start, floor_div
from takeover_watch.streaming.grouped_state import GroupedState, group_name
from takeover_watch.workspace import subfolders

MESSAGE_KEY = ("topic", "partition_id", "msg_offset")
COUNT_COLUMNS = ("window_start", "window_end", "messages", "distinct_messages", "bytes", "partitions")
COUNTS = "window_start timestamp, window_end timestamp, messages long, distinct_messages long, bytes long, partitions long"
STATE = "window_start timestamp, topic string, partition_id int, msg_offset long, copies long, bytes long"
#: The one group under which the latest arrival is remembered.
LATEST = "latest"
MINUTE, HOUR = 60, 3_600


def minute_messages(messages: DataFrame) -> DataFrame:
    """Each message of each minute of arrival with its copies and their total size."""
    size = F.coalesce(F.octet_length("body"), F.lit(0)).cast("long")
    return (messages.where("enqueued_at IS NOT NULL")
            .groupBy(bucket_start(F.col("enqueued_at"), MINUTE).alias("window_start"), *MESSAGE_KEY)
            .agg(F.count(F.lit(1)).alias("copies"), F.sum(size).alias("bytes")))


def minute_counts(remembered: DataFrame) -> DataFrame:
    """One row per minute of whole minutes of messages."""
    # First by partition, so that a busy minute is added up by several tasks.
    parts = remembered.groupBy("window_start", "partition_id").agg(
        F.sum("copies").alias("messages"), F.count(F.lit(1)).alias("distinct_messages"), F.sum("bytes").alias("bytes"))
    return parts.groupBy("window_start").agg(
        F.sum("messages").alias("messages"), F.sum("distinct_messages").alias("distinct_messages"),
        F.sum("bytes").alias("bytes"), F.count("partition_id").alias("partitions")).select(
        "window_start", F.timestamp_seconds(F.unix_seconds("window_start") + MINUTE).alias("window_end"),
        "messages", "distinct_messages", "bytes", "partitions")


def _hour(column: str = "window_start"):
    return floor_div(F.unix_seconds(column), HOUR).cast("string")


class MinuteCounts:
    """Delivers the minutes of a message stream to ``path``, one folder per hour, from state under ``state_path``."""

    def __init__(self, path: str, state_path: str, wait_minutes: int = 10) -> None:
        self.path = path
        self.wait = wait_minutes * MINUTE
        self.messages = GroupedState(f"{state_path}/messages", STATE)
        self.progress = GroupedState(f"{state_path}/progress", "arrived long")

    def _open_hours(self, latest: int) -> set[str]:
        """Hours with minutes that were still open when the latest arrival was in second ``latest``."""
        return {str(h) for h in range((latest - self.wait - MINUTE) // HOUR, latest // HOUR + 1)}

    def _deliver(self, counts: DataFrame) -> None:
        (counts.withColumn("hour", group_name(_hour())).hint("rebalance", "hour").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("hour").parquet(self.path))

    def _latest(self, spark: SparkSession, batch_id: int) -> int | None:
        return self.progress.before(spark, batch_id, {LATEST}).agg(F.max("arrived")).first()[0]

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` function; repeating a batch delivers the same minutes."""
        spark = batch.sparkSession
        arrived = {r["hour"]: r["last"] for r in batch.where("enqueued_at IS NOT NULL").groupBy(
            _hour("enqueued_at").alias("hour")).agg(F.max(F.unix_seconds("enqueued_at")).alias("last")).collect()}
        if not arrived:  # one entry per hour
            return
        before = self._latest(spark, batch_id)
        latest = max(*arrived.values(), before if before is not None else min(arrived.values()))
        # Hours that were open before may have closed by now, even if no message of theirs came.
        hours = set(arrived) | (self._open_hours(before) if before is not None else set())
        merged = (self.messages.before(spark, batch_id, hours).unionByName(minute_messages(batch))
                  .groupBy("window_start", *MESSAGE_KEY).agg(F.sum("copies").alias("copies"), F.sum("bytes").alias("bytes")))
        counts = minute_counts(self.messages.replace(merged, batch_id, _hour(), hours))
        self._deliver(counts.where(F.unix_seconds("window_end") + self.wait <= latest))
        self.progress.replace(spark.createDataFrame([(latest,)], "arrived long"), batch_id, F.lit(LATEST), {LATEST})

    def finish(self, spark: SparkSession) -> None:
        """Deliver the minutes still open, once a finite capture has ended."""
        end = 2 ** 62  # after every batch
        latest = self._latest(spark, end)
        if latest is not None:
            self._deliver(minute_counts(self.messages.before(spark, end, self._open_hours(latest))))

    def delivered(self, spark: SparkSession) -> DataFrame:
        """All minutes delivered so far."""
        if not subfolders(spark, self.path):
            return spark.createDataFrame([], COUNTS)
        return spark.read.schema(COUNTS).parquet(self.path).select(*COUNT_COLUMNS)


def minute_counts_writer(messages: DataFrame, counts: MinuteCounts, checkpoint: str) -> DataStreamWriter:
    return messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(counts.add)
