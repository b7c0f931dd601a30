"""Per-account daily risk features kept current while silver rows stream in.

Distinct counts need the values seen so far, so the stream remembers for each day how
often every account had every value: a device, carrier, password, transaction device,
app version or pair of coordinates. Repeated values add nothing to that state. A
micro-batch adds its rows to the days that it touches, counts those days anew and
replaces them in gold. Each row counts in its own day however late it comes, and a row
dated far ahead changes no other day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.streaming import DataStreamWriter

from takeover_watch.config import DEFAULT_THRESHOLDS, SUCCESS_LABEL, RiskThresholds
from takeover_watch.operators.gold import gold_rules, risk_flag
from takeover_watch.plans.layers import replace_days
from takeover_watch.schemas import GOLD_COLUMNS
from takeover_watch.streaming.grouped_state import NO_GROUP, GroupedState

#: Kinds of counted facts and the gold column of each; the first two count rows, the others distinct values.
KINDS = {"attempt": "ATTEMPT_ACCESS", "success": "SUCCESS_ACCESS", "device": "DEVICES", "network": "NETWORKS",
         "password": "PASSWORDS", "transaction": "TRANSACTIONS_DEVICES", "version": "APP_VERSIONS", "place": "LOCATIONS"}
ROW_KINDS = ("attempt", "success")
STATE = "UID string, DAT_REF string, kind string, value string, rows long"


def day_facts(silver: DataFrame) -> DataFrame:
    """How many rows of each account and day have each fact."""
    c = F.col
    pair = F.when(c("LATITUDE").isNotNull() & c("LONGITUDE").isNotNull(), F.to_json(F.array("LATITUDE", "LONGITUDE")))
    values = {"attempt": F.lit(""), "success": F.when(c("ERROR_INF") == SUCCESS_LABEL, ""), "device": c("IMEI"),
              "network": c("NETWORK"), "password": c("PASSWORD"), "transaction": F.when(c("TRANSACTION"), c("IMEI")),
              "version": c("APP_VERSION"), "place": pair}
    facts = F.array(*[F.struct(F.lit(k).alias("kind"), v.alias("value")) for k, v in values.items()])
    return (silver.select("UID", "DAT_REF", F.explode(facts).alias("f")).where("f.value IS NOT NULL")
            .groupBy("UID", "DAT_REF", "f.kind", "f.value").agg(F.count(F.lit(1)).alias("rows")))


def features_of(facts: DataFrame, t: RiskThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Gold rows of whole days of facts."""
    def total(kind: str) -> Column:
        seen = F.col("rows") if kind in ROW_KINDS else F.lit(1)
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, seen)), F.lit(0)).cast("int")

    counts = facts.groupBy("UID", "DAT_REF").agg(*[total(k).alias(column) for k, column in KINDS.items()])
    return counts.withColumn("RISK_FLAG", risk_flag(gold_rules(t))).select(*GOLD_COLUMNS)


def features_batch(state_path: str, gold_table: str,
                   t: RiskThresholds = DEFAULT_THRESHOLDS) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function; repeating a batch gives the same gold."""
    state = GroupedState(state_path, STATE)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        days = {r["DAT_REF"] or NO_GROUP for r in batch.select("DAT_REF").distinct().collect()}  # one entry per day
        merged = (state.before(spark, batch_id, days).unionByName(day_facts(batch))
                  .groupBy("UID", "DAT_REF", "kind", "value").agg(F.sum("rows").alias("rows")))
        replace_days(spark, gold_table, features_of(state.replace(merged, batch_id, F.col("DAT_REF"), days), t))

    return run


def features_writer(silver: DataFrame, gold_table: str, state_path: str, checkpoint: str) -> DataStreamWriter:
    return (silver.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(features_batch(state_path, gold_table)))
