"""The nightly run: new messages into lasting layers, and the days they touch brought up to date.

Bronze keeps each night's rows in a partition of their own, so a night that failed
midway is simply run again and replaces what it had written. The number of messages
read is noted last. A night for which more messages have come since then, as after a
run in the middle of the day, is run again with those that follow it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from takeover_watch.config import DEFAULT_THRESHOLDS, RiskThresholds
from takeover_watch.functions.epoch import utc_day
from takeover_watch.functions.identifiers import packed, unpacked
from takeover_watch.operators.bronze import bronze_from_messages
from takeover_watch.operators.gold import GROUP_KEYS, gold_from_stored, gold_rules, risk_flag
from takeover_watch.operators.matching import mark_touched
from takeover_watch.operators.silver import added_events, clean_events
from takeover_watch.operators.upkeep import day_sizes
from takeover_watch.plans import layers as L
from takeover_watch.plans.history import record_states, states
from takeover_watch.schemas import BRONZE_SCHEMA, GOLD_COLUMNS
from takeover_watch.sources.tables import read_table
from takeover_watch.workspace import new_run_folder, passing_tables

NIGHT = T.StructField("run_day", T.StringType())
LOG_SCHEMA = T.StructType([
    T.StructField("DAT_REF", T.StringType()), T.StructField("appended_rows", T.LongType()),
    T.StructField("silver_rows", T.LongType()), T.StructField("accounts", T.LongType()),
    T.StructField("flagged", T.LongType()), NIGHT])

READ_SCHEMA = T.StructType([T.StructField("messages", T.LongType()), NIGHT])
#: Silver files of a day, besides those of full size, from which on the day is rebuilt.
MOST_FILES = 8


def _log_table(names: L.LayerNames) -> str:
    return f"{names.gold_db}.runs"


def _read_table(names: L.LayerNames) -> str:
    return f"{names.gold_db}.messages_read"


def create_nightly_layers(spark: SparkSession, names: L.LayerNames) -> None:
    """Create what is missing: bronze by night and event day, silver, gold, the run log and the notes of what was read."""
    L.create_layer(spark, names.bronze_db, names.location(names.bronze_db))
    L.create_table(spark, names.bronze, T.StructType([*BRONZE_SCHEMA.fields, NIGHT]), partition_by=("run_day", "dat_ref"))
    L.create_silver(spark, names)
    L.create_gold(spark, names)
    L.create_table(spark, _log_table(names), LOG_SCHEMA, partition_by="run_day")
    L.create_table(spark, _read_table(names), READ_SCHEMA, partition_by="run_day")


def _days_to_rebuild(spark: SparkSession, names: L.LayerNames, days: list[str]) -> list[str]:
    """Those of the days that silver or gold lack, or whose additions have piled up in many silver files."""
    gold = {p["DAT_REF"] for p in L.partitions(spark, names.gold)}
    sizes = {r["DAT_REF"]: r for r in day_sizes(spark, names.silver).where(F.col("DAT_REF").isin(days)).collect()}  # one row per day
    return [day for day in days if day not in gold or day not in sizes
            or sizes[day]["files"] >= MOST_FILES + sizes[day]["bytes"] // L.TARGET_FILE_BYTES]


def _refresh_gold(spark: SparkSession, names: L.LayerNames, new: DataFrame, days: list[str], rebuilt: list[str],
                  thresholds: RiskThresholds) -> None:
    """Replace the days in gold: accounts of the ``new`` rows and whole ``rebuilt`` days are counted, the others kept."""
    c = F.col
    whole = c("DAT_REF").isin(rebuilt)
    touched = new.select(c("uid").alias("UID"), c("dat_ref").alias("DAT_REF"))

    def rows(table: str) -> DataFrame:
        return mark_touched(L.read_layer(spark, table).where(c("DAT_REF").isin(days)), touched, GROUP_KEYS)

    counted = gold_from_stored(rows(names.silver).where(whole | c("touched")), thresholds)
    kept = rows(names.gold).where(~whole & ~c("touched")).withColumn("RISK_FLAG", risk_flag(gold_rules(thresholds)))
    with passing_tables(spark, "gold-days") as keep:
        # Accounts move and wait in half their length.
        gold = keep(counted.unionByName(kept.select(*GOLD_COLUMNS)).withColumn("UID", packed(c("UID")))
                    .hint("rebalance", "DAT_REF"))
        L.replace_days(spark, names.gold, gold.withColumn("UID", unpacked(c("UID"))), rebalance=False)


def run_night(spark: SparkSession, messages: DataFrame, names: L.LayerNames, night: str, secret: str,
              payload_col: str = "body", thresholds: RiskThresholds = DEFAULT_THRESHOLDS) -> list[str]:
    """One night: append the messages that arrived on ``night`` (UTC), bring the days they touch up to date and log them.

    Returns those days.

    Silver takes in the events it lacks, and gold counts the accounts they belong to. A day
    is rebuilt from all of bronze, in files of full size, when it is new or its additions
    have piled up, and whenever this night or a later one was begun before.
    """
    c = F.col
    start = int(dt.datetime.fromisoformat(f"{night}T00:00:00+00:00").timestamp())
    arrived = messages.where((c("enqueued_at") >= F.timestamp_seconds(F.lit(start)))
                             & (c("enqueued_at") < F.timestamp_seconds(F.lit(start + 86_400))))
    again = any(p["run_day"] >= night for p in L.partitions(spark, names.bronze))
    L.replace_day(spark, names.bronze, bronze_from_messages(arrived, secret, payload_col), night, "run_day", ["dat_ref"])
    bronze = L.read_layer(spark, names.bronze).where(c("run_day") <= night)
    appended = (bronze.where((c("run_day") == night) & c("dat_ref").isNotNull())
                .groupBy(c("dat_ref").alias("DAT_REF")).agg(F.count(F.lit(1)).alias("appended_rows")).collect())
    days = [r["DAT_REF"] for r in appended]  # one entry per day
    if days:
        rebuilt = days if again else _days_to_rebuild(spark, names, days)
        if rebuilt:
            L.replace_days(spark, names.silver, clean_events(bronze.where(c("dat_ref").isin(rebuilt)), by_day=True),
                           rebalance=False)
        others = [day for day in days if day not in rebuilt]
        if others:
            L.append_rows(spark, names.silver, added_events(bronze.where(c("dat_ref").isin(others)), night))
        _refresh_gold(spark, names, bronze.where((c("run_day") == night) & c("dat_ref").isin(days)), days, rebuilt, thresholds)
    counts = L.read_layer(spark, names.gold).where(c("DAT_REF").isin(days)).groupBy("DAT_REF").agg(
        F.sum("ATTEMPT_ACCESS").alias("silver_rows"), F.count(F.lit(1)).alias("accounts"),
        F.sum("RISK_FLAG").alias("flagged"))
    log = spark.createDataFrame(appended, "DAT_REF string, appended_rows long").join(F.broadcast(counts), "DAT_REF")
    L.replace_day(spark, _log_table(names), log, night, "run_day")
    return days


def run_nights(spark: SparkSession, messages: DataFrame, names: L.LayerNames, secret: str, payload_col: str = "body",
               thresholds: RiskThresholds = DEFAULT_THRESHOLDS, history: bool = False) -> DataFrame:
    """Run every night with messages that were not read yet, and those after it, in order; returns the whole log.

    With ``history`` each night also records what it changed in gold (see ``plans/history.py``).

    ``messages`` must hold such a night whole. Nights of which messages have expired
    since they were read stay as they are.
    """
    create_nightly_layers(spark, names)
    read = {r["run_day"]: r["messages"] for r in L.read_layer(spark, _read_table(names)).collect()}  # one row per night
    present = {r["night"]: r["count"] for r in messages.where("enqueued_at IS NOT NULL")
               .groupBy(utc_day(F.col("enqueued_at")).alias("night")).count().collect()}
    first = min((night for night, n in present.items() if n > read.get(night, 0)), default=None)
    nights = [night for night in sorted(present) if first is not None and night >= first]
    for night in nights:  # should this run fail, all of them are still to do
        if night in read:
            L.clear_partition(spark, _read_table(names), {"run_day": night})
    for night in nights:
        days = run_night(spark, messages, names, night, secret, payload_col, thresholds)
        if history:
            record_states(spark, names, days, night)
        L.replace_day(spark, _read_table(names), spark.createDataFrame([(present[night],)], "messages long"), night, "run_day")
    return L.read_layer(spark, _log_table(names)).select("run_day", *[f.name for f in LOG_SCHEMA if f != NIGHT])


def nightly_layers_run(spark: SparkSession, base: str, secret: str,
                       names: L.LayerNames | None = None) -> DataFrame:
    """All nights of the stored messages on one set of layers (``names``, or layers of its own)."""
    names = names or L.unique_layers(new_run_folder(spark, "nightly"))
    return run_nights(spark, read_table(spark, base, "login_messages"), names, secret)


def gold_history(spark: SparkSession, base: str, secret: str, names: L.LayerNames | None = None) -> DataFrame:
    """Every state that each gold row has had, one run for each night of the stored messages."""
    names = names or L.unique_layers(new_run_folder(spark, "history"))
    run_nights(spark, read_table(spark, base, "login_messages"), names, secret, history=True)
    return states(spark, names)
