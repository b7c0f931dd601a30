"""Takeover alerts from a silver stream, computed micro-batch by micro-batch with Spark only.

The alert time of an account-day is the earliest second at which its rows up
to that second break a rule. Each micro-batch (``foreachBatch``):

1. drops rows of account-days that already alerted (anti join with the
   alerted keys of earlier batches), so a busy account costs nothing after
   its alert;
2. adds the pending rows that earlier batches kept for the touched
   account-days. A day that has not alerted has at most 50 rows in total
   (more would break the attempts rule), so pending rows stay few;
3. finds each account-day's first alert with groupings and one window over
   the day's distinct seconds (at most 86,400 rows per account-day, however
   busy the account): rows per second, the second each device, password and
   place is first seen, then running counts per second;
4. writes the alerts and the alerted keys, and keeps the rows of the days
   that did not alert as pending.

Everything a batch writes goes to folders named after its batch id and is
overwritten on a retry, and a batch reads only the state of earlier batches,
so a retried or restarted batch produces the same result and no alert is
written twice. State lies in one folder per day, and a batch lists and reads
only the folders of its own days, so its cost does not grow with the age of the
stream. No row is ever too late while its day's folder exists; the storage's
own expiry rules may remove folders of days that can no longer arrive.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from takeover_watch.config import DEFAULT_THRESHOLDS, RiskThresholds
from takeover_watch.operators.alerting import KEY, alert_inputs, first_alerts

ALERT_COLUMNS = ("UID", "DAT_REF", "alert_at", "attempts_at_alert", "rules")
#: Folder name for the state of rows without a day.
NO_DAY = "none"
PENDING_SCHEMA = T.StructType([
    T.StructField("UID", T.StringType()), T.StructField("DAT_REF", T.StringType()),
    T.StructField("sec", T.LongType()), T.StructField("tx_device", T.StringType()),
    T.StructField("password", T.StringType()), T.StructField("place", T.StringType()),
    T.StructField("batch", T.LongType())])
ALERTED_SCHEMA = T.StructType([
    T.StructField("UID", T.StringType()), T.StructField("DAT_REF", T.StringType()),
    T.StructField("batch", T.LongType())])
ALERT_SCHEMA = T.StructType([
    T.StructField("UID", T.StringType()), T.StructField("DAT_REF", T.StringType()),
    T.StructField("alert_at", T.TimestampType()), T.StructField("attempts_at_alert", T.IntegerType()),
    T.StructField("rules", T.ArrayType(T.StringType())), T.StructField("batch", T.LongType())])


def _earlier(spark: SparkSession, path: str, schema: T.StructType, batch_id: int, days: list[str]) -> DataFrame:
    """State of the given days written by batches before ``batch_id``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    folders = {day or NO_DAY for day in days}
    # Spark writes special characters of a partition value as %XX.
    wanted = [f"{path}/{name}" for name in names if unquote(name.removeprefix("day=")) in folders]
    if not wanted:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", path).parquet(*wanted)
            .where((F.col("batch") < F.lit(batch_id)) & F.col("DAT_REF").isin(days)).select(*schema.names))


def _keep(state: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's state by day; a retry replaces what the first try wrote."""
    day = F.when(F.col("DAT_REF") != "", F.col("DAT_REF")).otherwise(NO_DAY)
    (state.hint("rebalance", "DAT_REF")
     .withColumns({"day": day, "batch": F.lit(batch_id).cast("long")})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "batch").parquet(path))


def alert_batch(state: str, alerts_path: str,
                t: RiskThresholds = DEFAULT_THRESHOLDS) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function; ``state`` holds the alerted keys and pending rows."""
    alerted_path, pending_path = f"{state}/alerted", f"{state}/pending"

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        c = F.col
        days = [r["DAT_REF"] for r in batch.select("DAT_REF").distinct().collect()]  # one entry per day, not per row
        rows = alert_inputs(batch)
        done = _earlier(spark, alerted_path, ALERTED_SCHEMA, batch_id, days).select(*KEY)
        fresh = rows.join(done, list(KEY), "left_anti").persist()
        try:
            touched = fresh.select(*KEY).distinct()
            pending = (_earlier(spark, pending_path, PENDING_SCHEMA, batch_id, days).drop("batch")
                       .join(touched, list(KEY), "left_semi").join(done, list(KEY), "left_anti"))
            alerts = first_alerts(pending.unionByName(fresh), t)
            alerts.write.mode("overwrite").parquet(f"{alerts_path}/batch={batch_id}")
            written = spark.read.schema(_data(ALERT_SCHEMA)).parquet(f"{alerts_path}/batch={batch_id}")
            _keep(written.select(*KEY), alerted_path, batch_id)
            # Rows of account-days that did not alert stay pending (at most 50 each).
            _keep(fresh.join(written.select(*KEY), list(KEY), "left_anti"), pending_path, batch_id)
        finally:
            fresh.unpersist()

    return run


def _data(schema: T.StructType) -> T.StructType:
    """The stored columns of a state schema (``batch`` comes from the folder name)."""
    return T.StructType([f for f in schema.fields if f.name != "batch"])


def alert_table_writer(silver: DataFrame, state: str, alerts_path: str, checkpoint: str) -> DataStreamWriter:
    """The alert stream; a stream without any rows leaves an empty alert table."""
    (silver.sparkSession.createDataFrame([], _data(ALERT_SCHEMA))
     .write.mode("ignore").parquet(f"{alerts_path}/batch=-1"))
    return (silver.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(alert_batch(state, alerts_path)))


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    return spark.read.schema(ALERT_SCHEMA).parquet(alerts_path).select(*ALERT_COLUMNS)
