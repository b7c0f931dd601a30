"""Confirmed and cleared takeover reports, and how the rule flag compares with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from takeover_watch.config import DEFAULT_THRESHOLDS, RULE_NAMES, RiskThresholds
from takeover_watch.operators.features import account_day_features, feature_rules, with_flag
from takeover_watch.operators.alerting import alert_inputs, first_alerts


def latest_case_versions(cases: DataFrame) -> DataFrame:
    """The current row of every case: latest ``reported_at``, then confirmed, channel, note (NULL first).

    A case has a handful of versions, so the window over one case is tiny.
    """
    c = F.col
    w = Window.partitionBy("case_id").orderBy(
        c("reported_at").desc(), c("confirmed").desc(), c("channel").asc(), c("note").asc_nulls_first())
    return (cases.withColumn("rn", F.row_number().over(w))
            .withColumn("versions", F.count(F.lit(1)).over(Window.partitionBy("case_id")).cast("int"))
            .where(c("rn") == 1).drop("rn"))


def latest_reports(cases: DataFrame) -> DataFrame:
    """The rows of every case that no later report follows; several if they were recorded at the same time."""
    last = cases.groupBy("case_id").agg(F.max("reported_at").alias("reported_at"))
    return cases.join(last, ["case_id", "reported_at"], "left_semi")


def labelled_pairs(cases: DataFrame) -> DataFrame:
    """(uid, dat_ref) pairs named by current verdicts, positive if any verdict confirms a takeover."""
    verdicts = latest_case_versions(cases)
    return verdicts.groupBy("uid", "dat_ref").agg(
        (F.max("confirmed") == 1).alias("positive"))


def rule_precision_vs_cases(silver: DataFrame, cases: DataFrame,
                            t: RiskThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per day of the labelled pairs: counts, precision and recall of the rule flag."""
    c = F.col
    pairs = labelled_pairs(cases)
    keys = pairs.select(c("uid").alias("UID"), c("dat_ref").alias("DAT_REF"))
    relevant = silver.join(keys, ["UID", "DAT_REF"], "left_semi")
    flags = (with_flag(account_day_features(relevant), t)
             .select(c("UID").alias("uid"), c("DAT_REF").alias("dat_ref"), "flagged"))
    scored = (pairs.join(flags, ["uid", "dat_ref"], "left")
              .withColumn("flagged", F.coalesce(c("flagged"), F.lit(False))))
    per_day = scored.groupBy("dat_ref").agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count_if("positive").alias("positives"),
        F.count_if(c("positive") & c("flagged")).alias("flagged_positives"),
        F.count_if(~c("positive") & c("flagged")).alias("flagged_negatives"))
    flagged_total = c("flagged_positives") + c("flagged_negatives")
    return per_day.select(
        "dat_ref", "labelled", "positives", "flagged_positives", "flagged_negatives",
        F.when(flagged_total > 0, c("flagged_positives") / flagged_total).alias("precision"),
        F.when(c("positives") > 0, c("flagged_positives") / c("positives")).alias("recall"))



def rule_precision_by_rule(silver: DataFrame, cases: DataFrame,
                           t: RiskThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per day of the labelled pairs and per rule: how each of the four rules alone scores against cases.

    Same labelled pairs as ``rule_precision_vs_cases``; a pair without silver
    rows fires no rule. Each pair is expanded to its four rules (a fixed
    generator, not a join), so every (day, rule) row is one grouping.
    """
    c = F.col
    pairs = labelled_pairs(cases)
    keys = pairs.select(c("uid").alias("UID"), c("dat_ref").alias("DAT_REF"))
    relevant = silver.join(keys, ["UID", "DAT_REF"], "left_semi")
    f = account_day_features(relevant)
    fired = f.select(c("UID").alias("uid"), c("DAT_REF").alias("dat_ref"),
                     F.array(*feature_rules(t)).alias("fired"))
    names = F.array(*[F.lit(n) for n in RULE_NAMES])
    per_rule = (pairs.join(fired, ["uid", "dat_ref"], "left")
                .select("dat_ref", "positive",
                        F.posexplode(names).alias("rule_order", "rule"), "fired")
                .withColumn("hit", F.coalesce(c("fired")[c("rule_order")], F.lit(False))))
    per_day = per_rule.groupBy("dat_ref", "rule_order", "rule").agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count_if("positive").alias("positives"),
        F.count_if(c("positive") & c("hit")).alias("flagged_positives"),
        F.count_if(~c("positive") & c("hit")).alias("flagged_negatives"))
    flagged_total = c("flagged_positives") + c("flagged_negatives")
    return per_day.select(
        "dat_ref", "rule", "labelled", "positives", "flagged_positives", "flagged_negatives",
        F.when(flagged_total > 0, c("flagged_positives") / flagged_total).alias("precision"),
        F.when(c("positives") > 0, c("flagged_positives") / c("positives")).alias("recall"))


def alert_case_lead_time(silver: DataFrame, cases: DataFrame,
                         t: RiskThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per confirmed case: when its account-day first met the risk rule and how long before the report.

    The alert time is the one the streaming alerts give (earliest second whose
    rows so far break a rule), computed here over all of silver. ``lead_hours``
    is the report time minus the alert time; both are NULL when the day never
    met the rule.
    """
    c = F.col
    confirmed = latest_case_versions(cases).where(c("confirmed") == 1)
    keys = confirmed.select(c("uid").alias("UID"), c("dat_ref").alias("DAT_REF")).distinct()
    rows = alert_inputs(silver.join(keys, ["UID", "DAT_REF"], "left_semi"))
    alerts = first_alerts(rows, t).select(c("UID").alias("uid"), c("DAT_REF").alias("dat_ref"), "alert_at")
    lead = (F.unix_micros(c("reported_at")) - F.unix_micros(c("alert_at"))) / 3_600_000_000.0
    return (confirmed.join(alerts, ["uid", "dat_ref"], "left")
            .select("case_id", "uid", "dat_ref", "reported_at", "alert_at", lead.alias("lead_hours")))


def device_reuse_after_takeover(silver: DataFrame, cases: DataFrame) -> DataFrame:
    """Devices of confirmed takeover days that later log into other accounts (attacker equipment).

    For each confirmed (uid, day) and each device in that day's silver rows:
    the other accounts that used the device on a later day, the first such day
    and those logins. Devices with no later use by another account are left out.

    Every device gets one list with a summary per day, so a victim meets one row
    per device however many accounts and logins share it. An account counts on the
    last day it used the device; the victim's own share is taken off.
    """
    c = F.col
    confirmed = (latest_case_versions(cases).where(c("confirmed") == 1)
                 .select(c("uid").alias("UID"), c("dat_ref").alias("DAT_REF")).distinct())
    used = (silver.where(c("UID").isNotNull() & c("IMEI").isNotNull())
            .groupBy("IMEI", "UID", "DAT_REF").agg(F.count(F.lit(1)).alias("n")))
    own = used.groupBy("IMEI", "UID").agg(F.max("DAT_REF").alias("last"),
                                          F.collect_list(F.struct("DAT_REF", "n")).alias("own"))
    totals = used.groupBy("IMEI", "DAT_REF").agg(
        F.sum("n").alias("n"), F.min("UID").alias("low"), F.max("UID").alias("high"))
    ended = own.groupBy("IMEI", c("last").alias("DAT_REF")).agg(F.count(F.lit(1)).alias("ended"))
    devices = (totals.join(ended, ["IMEI", "DAT_REF"], "left").groupBy("IMEI")
               .agg(F.collect_list(F.struct("DAT_REF", "n", "low", "high", "ended")).alias("days")))
    taken = used.join(confirmed, ["UID", "DAT_REF"], "left_semi").select("IMEI", "UID", c("DAT_REF").alias("day"))

    def later(days: str) -> Column:
        return F.filter(days, lambda d: d["DAT_REF"] > c("day"))

    def total(days: Column, field: str) -> Column:
        return F.aggregate(days, F.lit(0).cast("long"), lambda a, d: a + F.coalesce(d[field], F.lit(0)))

    by_others = F.filter(later("days"), lambda d: (d["low"] != c("UID")) | (d["high"] != c("UID")))
    return (taken.join(own, ["IMEI", "UID"]).join(devices, "IMEI").select(
                c("UID").alias("victim"), c("day").alias("takeover_day"), "IMEI",
                (total(later("days"), "ended") - (c("last") > c("day")).cast("long")).alias("other_accounts"),
                F.array_min(F.transform(by_others, lambda d: d["DAT_REF"])).alias("first_reuse_day"),
                (total(later("days"), "n") - total(later("own"), "n")).alias("reuse_logins"))
            .where(c("other_accounts") > 0))
