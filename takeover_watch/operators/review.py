"""Reviewing takeover reports: what was known by then, how long alerts wait, what to look at next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from takeover_watch.config import DEFAULT_THRESHOLDS, SUCCESS_LABEL, RiskThresholds
from takeover_watch.functions.epoch import utc_day
from takeover_watch.operators.alerting import alert_inputs, first_alerts
from takeover_watch.operators.gold import gold_from_silver
from takeover_watch.operators.sequences import running_state

REPORT = ("case_id", "uid", "dat_ref", "reported_at")


def account_state_at_report(silver: DataFrame, cases: DataFrame, t: RiskThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """One row per takeover report: what the account's logins up to that moment had shown.

    Logins are first reduced to what can change an answer: a count per second, the second
    each device was first seen and the second each day first broke a rule. Reports take their
    place among these, and what was known by then is carried along the account's timeline, so
    an account with many logins and many reports costs no more than their sum.
    """
    c = F.col
    reports = cases.select(*REPORT).distinct()
    rows = silver.join(reports.select(c("uid").alias("UID")).distinct(), "UID", "left_semi")
    seconds = rows.where("DT_EVENT IS NOT NULL").groupBy("UID", c("DT_EVENT").alias("at")).agg(
        F.count(F.lit(1)).alias("logins"), F.min("IMEI").alias("device"),
        F.max(c("ERROR_INF") == SUCCESS_LABEL).alias("success"))
    devices = (rows.where("IMEI IS NOT NULL").groupBy("UID", "IMEI").agg(F.min("DT_EVENT").alias("at"))
               .groupBy("UID", "at").agg(F.count(F.lit(1)).alias("devices")))
    flags = (first_alerts(alert_inputs(rows), t).groupBy("UID", c("alert_at").alias("at"))
             .agg(F.count(F.lit(1)).alias("flagged_days")))
    facts = seconds.join(devices, ["UID", "at"], "left").join(flags, ["UID", "at"], "left").select(
        "UID", "at", "logins", "devices", "flagged_days", c("at").alias("last_login_at"),
        F.when(c("success"), c("at")).alias("last_success_at"),
        F.when(c("device").isNotNull(), F.struct("at", "device")).alias("last"), F.lit(False).alias("is_report"))
    asked = reports.select(c("uid").alias("UID"), c("reported_at").alias("at"), "case_id", "dat_ref",
                           F.lit(True).alias("is_report"))
    # A report comes after the logins of its own second.
    timeline = facts.unionByName(asked, allowMissingColumns=True).withColumn("day", utc_day(c("at")))
    known = running_state(timeline, ["UID"], ["at", "is_report"], "day", ["logins", "devices", "flagged_days"],
                          ["last_login_at", "last_success_at", "last"])
    return known.where("is_report").select(
        "case_id", c("UID").alias("uid"), "dat_ref", c("at").alias("reported_at"), "logins", "devices", "last_login_at",
        "last_success_at", c("last.device").alias("last_device"), "flagged_days")


def time_to_report(silver: DataFrame, cases: DataFrame, t: RiskThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Share of alerts still unreported after each number of hours, alerts without a report included.

    An alert begins when its account-day first breaks a rule and ends with the first report
    of that account and day. One without a report is followed until the latest report of all,
    and leaves the alerts at risk from then on (the Kaplan-Meier estimate).
    """
    c = F.col
    reported = cases.groupBy(c("uid").alias("UID"), c("dat_ref").alias("DAT_REF")).agg(F.min("reported_at").alias("ended"))
    until = cases.agg(F.max("reported_at").alias("until")).scalar()
    alerts = (first_alerts(alert_inputs(silver), t).join(reported, ["UID", "DAT_REF"], "left")
              .withColumn("end", F.coalesce("ended", until)).where("alert_at <= end"))
    hours = F.expr("(unix_micros(end) - unix_micros(alert_at)) div 3600000000")
    durations = alerts.groupBy(hours.alias("hours")).agg(F.count(F.lit(1)).alias("n"), F.count("ended").alias("reports"))
    # One row per duration in hours from here on, however many alerts there are.
    longest_first = Window.orderBy(c("hours").desc())
    shortest_first = Window.orderBy("hours")
    return (durations.withColumn("at_risk", F.sum("n").over(longest_first)).where("reports > 0")
            .select("hours", "at_risk", "reports",
                    F.product(1 - c("reports") / c("at_risk")).over(shortest_first).alias("open_share")))


def cases_to_review(silver: DataFrame, cases: DataFrame, k: int = 200, seed: int = 42,
                    t: RiskThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """``k`` account-days without a case, drawn by priority sampling: UID, DAT_REF, weight, probability.

    ``weight`` says how close the day came to breaking a rule. Dividing any quantity of the
    drawn rows by ``probability`` and adding up estimates its total over all such days. The
    draw depends on the seed and each row's key only, not on the order of the rows.
    """
    c = F.col
    free = gold_from_silver(silver.where("UID IS NOT NULL"), t).join(
        cases.select(c("uid").alias("UID"), c("dat_ref").alias("DAT_REF")), ["UID", "DAT_REF"], "left_anti")
    weight = F.greatest(c("ATTEMPT_ACCESS") / t.attempts, c("TRANSACTIONS_DEVICES") / t.transaction_devices,
                        c("PASSWORDS") / t.passwords, c("LOCATIONS") / t.locations)
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "UID", "DAT_REF"), 11) + 1) / F.lit(2.0 ** 53)
    first = (free.select("UID", "DAT_REF", weight.alias("weight"), (weight / draw).alias("priority"))
             .orderBy(c("priority").desc(), "UID", "DAT_REF").limit(k + 1))  # only these rows leave their tasks
    ranked = first.withColumn("place", F.row_number().over(Window.orderBy(c("priority").desc(), "UID", "DAT_REF")))
    not_drawn = F.max(F.when(c("place") == k + 1, c("priority"))).over(Window.partitionBy())
    return (ranked.withColumn("limit", not_drawn).where(c("place") <= k)
            .select("UID", "DAT_REF", "weight", F.coalesce(F.least(F.lit(1.0), c("weight") / c("limit")), F.lit(1.0))
                    .alias("probability")))
