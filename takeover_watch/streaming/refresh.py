"""Incremental refresh: new broker messages rebuild silver and gold for the days they touch.

The broker stream is processed with ``foreachBatch``. Each micro-batch writes
its bronze rows to a folder named after the batch id (overwriting it, so a
retried batch never adds rows twice), then finds the event days present in
those rows, late days included, and replaces exactly those days of silver and
gold, recomputed from all bronze rows of the days. Other days are not
rewritten. Offsets are checkpointed, so rerunning with nothing new does
nothing, and rerunning a batch rewrites the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from takeover_watch.config import DEFAULT_THRESHOLDS, RiskThresholds
from takeover_watch.operators.bronze import bronze_from_messages
from takeover_watch.operators.gold import gold_from_silver
from takeover_watch.operators.silver import clean_events
from takeover_watch.plans import layers as L
from takeover_watch.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA

BATCHED_BRONZE_SCHEMA = T.StructType(BRONZE_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])


def read_batched_bronze(spark: SparkSession, path: str) -> DataFrame:
    """All bronze rows written by the refresh batches under ``path``."""
    return spark.read.schema(BATCHED_BRONZE_SCHEMA).parquet(path).select(*BRONZE_COLUMNS)


def refresh_days(spark: SparkSession, names: L.LayerNames, bronze: DataFrame, days: DataFrame,
                 t: RiskThresholds = DEFAULT_THRESHOLDS) -> None:
    """Replace the given days of silver and gold from ``bronze``; other days stay."""
    L.create_silver(spark, names)
    L.create_gold(spark, names)
    wanted = [r["dat_ref"] for r in days.select("dat_ref").distinct().collect()]  # so that only their partitions are read
    L.replace_days(spark, names.silver, clean_events(bronze.where(F.col("dat_ref").isin(wanted))))
    silver = L.read_layer(spark, names.silver).where(F.col("DAT_REF").isin(wanted))
    L.replace_days(spark, names.gold, gold_from_silver(silver, t))


def refresh_batch(names: L.LayerNames, bronze_path: str, secret: str,
                  payload_col: str = "body") -> Callable[[DataFrame, int], None]:
    def run(messages: DataFrame, batch_id: int) -> None:
        spark = messages.sparkSession
        rows = bronze_from_messages(messages, secret, payload_col)
        rows.write.mode("overwrite").partitionBy("dat_ref").parquet(f"{bronze_path}/batch_id={batch_id}")
        written = spark.read.schema(BRONZE_SCHEMA).parquet(f"{bronze_path}/batch_id={batch_id}")
        touched = written.where(F.col("dat_ref").isNotNull()).select("dat_ref").distinct()
        refresh_days(spark, names, read_batched_bronze(spark, bronze_path), touched)

    return run


def refresh_writer(messages: DataFrame, names: L.LayerNames, bronze_path: str, checkpoint: str,
                   secret: str, payload_col: str = "body") -> DataStreamWriter:
    return (messages.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(refresh_batch(names, bronze_path, secret, payload_col)))
