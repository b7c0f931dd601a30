"""The first moment an account-day meets the risk rule, computed with Spark groupings.

An account-day alerts at the earliest second at which its rows up to that
second break a rule. The computation needs no per-row state: rows per second,
the second each transaction device, password and place is first seen, then
running counts over the day's distinct seconds (at most 86,400 rows per
window, however busy the account).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from takeover_watch.config import DEFAULT_THRESHOLDS, RULE_NAMES, RiskThresholds

KEY = ("UID", "DAT_REF")


def alert_inputs(silver: DataFrame) -> DataFrame:
    """The columns the rules need, one row per silver row of a known account."""
    c = F.col
    place = F.when(c("LATITUDE").isNotNull() & c("LONGITUDE").isNotNull(),
                   F.to_json(F.array(c("LATITUDE"), c("LONGITUDE"))))
    return (silver.where(c("UID").isNotNull())
            .select("UID", "DAT_REF", F.unix_seconds(c("DT_EVENT")).alias("sec"),
                    F.when(c("TRANSACTION"), c("IMEI")).alias("tx_device"),
                    c("PASSWORD").alias("password"), place.alias("place")))


def first_alerts(rows: DataFrame, t: RiskThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per account-day of ``rows``: the first second its rows up to it break a rule, with counts and rules."""
    c = F.col
    per_second = rows.groupBy(*KEY, "sec").agg(F.count(F.lit(1)).alias("n"))
    firsts = None
    for kind in ("tx_device", "password", "place"):
        seen = (rows.where(c(kind).isNotNull()).groupBy(*KEY, kind).agg(F.min("sec").alias("sec"))
                .groupBy(*KEY, "sec").agg(F.count(F.lit(1)).alias(f"new_{kind}")))
        firsts = seen if firsts is None else firsts.join(seen, [*KEY, "sec"], "full")
    counts = per_second.join(firsts, [*KEY, "sec"], "left").na.fill(0)
    w = Window.partitionBy(*KEY).orderBy("sec").rowsBetween(Window.unboundedPreceding, 0)
    running = counts.select(
        *KEY, "sec",
        F.sum("n").over(w).alias("attempts"),
        F.sum("new_tx_device").over(w).alias("tx_devices"),
        F.sum("new_password").over(w).alias("passwords"),
        F.sum("new_place").over(w).alias("places"))
    rules = [c("attempts") > t.attempts, c("tx_devices") > t.transaction_devices,
             c("passwords") > t.passwords, c("places") > t.locations]
    fired = F.array_compact(F.array(*[F.when(r, F.lit(name)) for name, r in zip(RULE_NAMES, rules)]))
    hits = running.where(rules[0] | rules[1] | rules[2] | rules[3]).select(
        *KEY, F.struct(c("sec"), c("attempts").cast("int").alias("attempts"), fired.alias("rules")).alias("h"))
    return (hits.groupBy(*KEY).agg(F.min("h").alias("h"))
            .select(*KEY, F.timestamp_seconds(c("h.sec")).alias("alert_at"),
                    c("h.attempts").alias("attempts_at_alert"), c("h.rules").alias("rules")))
