"""Daily reports over silver for analysts and dashboards.

Every report is a grouping over silver or over the per account-day features.
Groupings that could concentrate on one key (a day, an hour) only ever see
pre-aggregated rows by the time they reach that key: partial aggregation runs
before each shuffle, and per-day rankings are cut to their top rows inside
hash buckets of the account before one final ranking per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from takeover_watch.config import (
    DEFAULT_THRESHOLDS, SUCCESS_LABEL, UNKNOWN_USER_LABEL, WRONG_PASSWORD_LABEL, RiskThresholds,
)
from takeover_watch.functions.epoch import utc_hour_start
from takeover_watch.operators.features import account_day_features, feature_rules, with_flag

FAILURE_LABELS = (WRONG_PASSWORD_LABEL, UNKNOWN_USER_LABEL)


def _eq(col: str, value: str):
    return F.coalesce(F.col(col) == F.lit(value), F.lit(False))


def app_version_mix(silver: DataFrame) -> DataFrame:
    """Per day and app version: logins, users, share of the day's logins, users on 2+ versions."""
    rows = silver.select("DAT_REF", "UID", "APP_VERSION")
    groups = rows.groupBy("DAT_REF", "APP_VERSION").agg(
        F.count(F.lit(1)).alias("logins"), F.count_distinct("UID").alias("users"))
    day = Window.partitionBy("DAT_REF")
    groups = groups.withColumn("login_share", F.col("logins") / F.sum("logins").over(day))
    multi = (rows.where(F.col("UID").isNotNull() & F.col("APP_VERSION").isNotNull())
             .groupBy("DAT_REF", "UID").agg(F.count_distinct("APP_VERSION").alias("versions"))
             .where(F.col("versions") >= 2).select("DAT_REF", "UID"))
    multi_users = (rows.where(F.col("UID").isNotNull()).distinct()
                   .join(multi, ["DAT_REF", "UID"], "left_semi")
                   .groupBy("DAT_REF", "APP_VERSION").agg(F.count(F.lit(1)).alias("multi")))
    g, m = groups.alias("g"), multi_users.alias("m")
    joined = g.join(m, (F.col("g.DAT_REF") == F.col("m.DAT_REF"))
                    & F.col("g.APP_VERSION").eqNullSafe(F.col("m.APP_VERSION")), "left")
    return joined.select(
        F.col("g.DAT_REF").alias("DAT_REF"), F.col("g.APP_VERSION").alias("APP_VERSION"),
        F.col("g.logins").alias("logins"), F.col("g.users").alias("users"),
        F.col("g.login_share").alias("login_share"),
        F.coalesce(F.col("m.multi"), F.lit(0)).cast("long").alias("multi_version_users"))


def error_rate_by_segment(silver: DataFrame) -> DataFrame:
    """Failure counts and rate per day, carrier and app version (exact text groups)."""
    agg = silver.groupBy("DAT_REF", "NETWORK", "APP_VERSION").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(_eq("ERROR_INF", WRONG_PASSWORD_LABEL)).alias("wrong_password"),
        F.count_if(_eq("ERROR_INF", UNKNOWN_USER_LABEL)).alias("unknown_user"),
        F.count_if(F.col("ERROR_INF").isNull()).alias("unlabelled"))
    return agg.withColumn(
        "failure_rate", (F.col("wrong_password") + F.col("unknown_user")) / F.col("attempts"))


def hourly_login_volume(silver: DataFrame) -> DataFrame:
    """Logins, successes, users, devices and the busiest account's share per UTC hour."""
    rows = silver.select(utc_hour_start(F.col("DT_EVENT")).alias("hour_start"),
                         "UID", "IMEI", "ERROR_INF")
    totals = rows.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("logins"),
        F.count_if(_eq("ERROR_INF", SUCCESS_LABEL)).alias("successes"),
        F.count_distinct("UID").alias("users"),
        F.count_distinct("IMEI").alias("devices"))
    busiest = (rows.where(F.col("UID").isNotNull())
               .groupBy("hour_start", "UID").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("hour_start").agg(F.max("n").alias("top_rows")))
    return (totals.join(busiest, "hour_start", "left")
            .select("hour_start", "logins", "successes", "users", "devices",
                    (F.col("top_rows") / F.col("logins")).alias("hot_share")))


def daily_risk_summary(silver: DataFrame, t: RiskThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """One dashboard line per day: groups, attempts, successes, flagged groups, hits per rule."""
    f = account_day_features(silver)
    r_att, r_dev, r_pw, r_loc = feature_rules(t)
    return f.groupBy("DAT_REF").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("attempts").cast("long").alias("attempts"),
        F.sum("successes").cast("long").alias("successes"),
        F.count_if(r_att | r_dev | r_pw | r_loc).alias("flagged"),
        F.count_if(r_att).alias("hits_attempts"),
        F.count_if(r_dev).alias("hits_devices"),
        F.count_if(r_pw).alias("hits_passwords"),
        F.count_if(r_loc).alias("hits_locations"),
        F.coalesce(F.sum(F.when(F.col("UID").isNull(), F.col("attempts"))), F.lit(0))
        .cast("long").alias("null_uid_attempts"))


def risk_rules_fired(silver: DataFrame, t: RiskThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Each account-day re-scored with the given thresholds, with one column per rule."""
    f = account_day_features(silver)
    r_att, r_dev, r_pw, r_loc = feature_rules(t)
    return f.select(
        "UID", "DAT_REF",
        F.col("attempts").cast("int").alias("attempts"),
        F.col("transaction_devices").cast("int").alias("transaction_devices"),
        F.col("passwords").cast("int").alias("passwords"),
        F.col("locations").cast("int").alias("locations"),
        r_att.alias("rule_attempts"), r_dev.alias("rule_devices"),
        r_pw.alias("rule_passwords"), r_loc.alias("rule_locations"),
        F.when(r_att | r_dev | r_pw | r_loc, 1).otherwise(0).cast("int").alias("RISK_FLAG"))


def flagged_accounts_report(silver: DataFrame, t: RiskThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Flagged account-days with their features, the rules that fired and first/last login."""
    f = with_flag(account_day_features(silver), t).where(F.col("flagged"))
    return f.select(
        "DAT_REF", "UID",
        F.col("attempts").cast("int").alias("ATTEMPT_ACCESS"),
        F.col("successes").cast("int").alias("SUCCESS_ACCESS"),
        F.col("devices").cast("int").alias("DEVICES"),
        F.col("passwords").cast("int").alias("PASSWORDS"),
        F.col("transaction_devices").cast("int").alias("TRANSACTIONS_DEVICES"),
        F.col("locations").cast("int").alias("LOCATIONS"),
        "rules", "first_seen", "last_seen")


# Threshold grid of the what-if sweep.
SWEEP_ATTEMPTS = (20, 30, 40, 50)
SWEEP_DEVICES = (2, 3, 4)
SWEEP_PASSWORDS = (2, 3, 4)


def threshold_sweep(silver: DataFrame, attempts=SWEEP_ATTEMPTS, devices=SWEEP_DEVICES,
                    passwords=SWEEP_PASSWORDS, locations: int = 100) -> DataFrame:
    """Flagged groups per day under every grid point, computed in one pass over the features.

    Each grid point is one conditional count of the same aggregation, then the
    counts are unpivoted to one row per grid point; no join with the grid.
    """
    f = account_day_features(silver)
    c = F.col
    points = [(a, d, p) for a in attempts for d in devices for p in passwords]
    counts = [
        F.count_if((c("attempts") > a) | (c("transaction_devices") > d) | (c("passwords") > p)
                   | (c("locations") > locations)).alias(f"f_{i}")
        for i, (a, d, p) in enumerate(points)
    ]
    per_day = f.groupBy("DAT_REF").agg(F.count(F.lit(1)).alias("groups"), *counts)
    grid = F.array(*[
        F.struct(F.lit(a).alias("attempts_threshold"), F.lit(d).alias("devices_threshold"),
                 F.lit(p).alias("passwords_threshold"), c(f"f_{i}").alias("flagged"))
        for i, (a, d, p) in enumerate(points)
    ])
    return (per_day.select("DAT_REF", "groups", F.inline(grid))
            .select("DAT_REF", "attempts_threshold", "devices_threshold", "passwords_threshold",
                    "flagged", "groups"))


def top_attempt_accounts(silver: DataFrame, k: int = 10, buckets: int = 64) -> DataFrame:
    """The k accounts with most attempts per day (ties by UID), ranked 1..k.

    A day holds every account of that day, so ranking a day in one task does
    not scale. Accounts are first cut to their top k inside hash buckets of the
    UID (exact: the global top k of a day is within the union of bucket top k's),
    then the few survivors per day are ranked.
    """
    c = F.col
    per_account = (silver.where(c("UID").isNotNull())
                   .groupBy("DAT_REF", "UID").agg(
                       F.count(F.lit(1)).alias("attempts"),
                       F.count_if(c("ERROR_INF").isin(*FAILURE_LABELS)).alias("failures"),
                       F.count_distinct("IMEI").alias("devices")))
    order = [c("attempts").desc(), c("UID").asc()]
    bucket = F.pmod(F.xxhash64("UID"), F.lit(buckets))
    in_bucket = Window.partitionBy("DAT_REF", "bucket").orderBy(*order)
    survivors = (per_account.withColumn("bucket", bucket)
                 .withColumn("r", F.row_number().over(in_bucket)).where(c("r") <= k))
    per_day = Window.partitionBy("DAT_REF").orderBy(*order)
    return (survivors.withColumn("rank", F.row_number().over(per_day)).where(c("rank") <= k)
            .select("DAT_REF", c("rank").cast("int").alias("rank"), "UID", "attempts", "failures",
                    "devices"))


def user_flag_history(silver: DataFrame, t: RiskThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per account: active and flagged days, first and last flagged day, total attempts."""
    f = with_flag(account_day_features(silver.where(F.col("UID").isNotNull())), t)
    return f.groupBy("UID").agg(
        F.count(F.lit(1)).cast("int").alias("active_days"),
        F.count_if("flagged").cast("int").alias("flagged_days"),
        F.min(F.when(F.col("flagged"), F.col("DAT_REF"))).alias("first_flagged"),
        F.max(F.when(F.col("flagged"), F.col("DAT_REF"))).alias("last_flagged"),
        F.sum("attempts").cast("long").alias("attempts"))


def consecutive_flag_days(silver: DataFrame, t: RiskThresholds = DEFAULT_THRESHOLDS,
                          min_days: int = 2) -> DataFrame:
    """Runs of flagged consecutive calendar days per account, of at least ``min_days`` days.

    Gaps and islands: within an account's flagged days in date order, the date
    minus the row number is constant along a run. An account has at most one
    row per day, so each window holds a bounded number of rows.
    """
    c = F.col
    flagged = (with_flag(account_day_features(silver.where(c("UID").isNotNull())), t)
               .where(c("flagged"))
               .select("UID", "DAT_REF", F.try_to_date(c("DAT_REF"), "yyyy-MM-dd").alias("d"))
               .where(c("d").isNotNull()))
    w = Window.partitionBy("UID").orderBy("d")
    runs = flagged.withColumn("run", F.date_sub(c("d"), F.row_number().over(w)))
    return (runs.groupBy("UID", "run").agg(
                F.min("DAT_REF").alias("first_day"), F.max("DAT_REF").alias("last_day"),
                F.count(F.lit(1)).cast("int").alias("days"))
            .where(c("days") >= min_days)
            .select("UID", "first_day", "last_day", "days"))


def shared_devices(silver: DataFrame, min_accounts: int = 3) -> DataFrame:
    """Devices used by at least ``min_accounts`` accounts on one day."""
    c = F.col
    return (silver.where(c("IMEI").isNotNull() & c("UID").isNotNull())
            .groupBy("DAT_REF", "IMEI").agg(
                F.count_distinct("UID").alias("accounts"),
                F.count(F.lit(1)).alias("attempts"),
                F.count_if(_eq("ERROR_INF", SUCCESS_LABEL)).alias("successes"),
                F.count_distinct("NETWORK").alias("networks"))
            .where(c("accounts") >= min_accounts))


def shared_ips(silver: DataFrame, min_accounts: int = 3) -> DataFrame:
    """Client addresses that log into at least ``min_accounts`` accounts on one day."""
    c = F.col
    return (silver.where(c("IP").isNotNull() & c("UID").isNotNull())
            .groupBy("DAT_REF", "IP").agg(
                F.count_distinct("UID").alias("accounts"),
                F.count(F.lit(1)).alias("attempts"),
                F.count_if(c("ERROR_INF").isin(*FAILURE_LABELS)).alias("failures"),
                F.count_distinct("IMEI").alias("devices"))
            .where(c("accounts") >= min_accounts))


def attempts_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day: accounts, approximate p50/p90/p99 of attempts per account, exact maximum.

    ``percentile_approx`` keeps a bounded sketch per day and returns values of
    the data; with accuracy 10000 the rank error is at most 1/10000 of the accounts.
    """
    per_account = (silver.where(F.col("UID").isNotNull())
                   .groupBy("DAT_REF", "UID").agg(F.count(F.lit(1)).alias("x")))
    q = F.percentile_approx("x", [0.5, 0.9, 0.99], accuracy)
    return (per_account.groupBy("DAT_REF").agg(
                F.count(F.lit(1)).alias("accounts"), q.alias("q"), F.max("x").alias("max_attempts"))
            .select("DAT_REF", "accounts",
                    F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"),
                    F.col("q")[2].cast("long").alias("p99"),
                    F.col("max_attempts").cast("long").alias("max_attempts")))


def approx_daily_active_users(silver: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per day: estimated distinct accounts (HLL sketch, mergeable, order-independent), exact rows.

    The sketch keeps exact hash lists for small days and 2^k registers for
    large ones (relative standard error about 1.04 / 2^(k/2), 0.8 % at k=14).
    """
    return silver.groupBy("DAT_REF").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("UID", lg_config_k)).cast("long").alias("active_users"),
        F.count(F.lit(1)).alias("logins"))


def heavy_hitter_accounts(bronze: DataFrame, k: int = 100) -> DataFrame:
    """The k accounts with most bronze rows, ranked by count then uid.

    Counting is one aggregation with map-side combining; the top k is taken per
    partition and merged (``TakeOrderedAndProject``), so no task holds more than
    k candidates. Counts are exact, which satisfies any heavy-hitter error bound.
    """
    counts = (bronze.where(F.col("uid").isNotNull())
              .groupBy("uid").agg(F.count(F.lit(1)).alias("estimate")))
    top = counts.orderBy(F.col("estimate").desc(), F.col("uid").asc()).limit(k)
    w = Window.orderBy(F.col("estimate").desc(), F.col("uid").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "uid", "estimate")


def approx_user_day_features(silver: DataFrame, t: RiskThresholds = DEFAULT_THRESHOLDS,
                             lg_config_k: int = 14) -> DataFrame:
    """Per account-day: exact attempts and successes, HLL estimates of the distinct counts.

    Each distinct count is an HLL sketch (exact while small, about 0.8 % relative
    standard error at k=14), so an attacked account costs a fixed-size buffer
    instead of the exact distinct aggregation's extra shuffle. The flag is
    computed from the estimates.
    """
    c = F.col

    def est(x):
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(x, lg_config_k)), F.lit(0))

    # A coordinate pair as one unambiguous text value; NULL unless both sides are present.
    pair = F.when(c("LATITUDE").isNotNull() & c("LONGITUDE").isNotNull(),
                  F.to_json(F.array(c("LATITUDE"), c("LONGITUDE"))))
    f = silver.groupBy("UID", "DAT_REF").agg(
        F.count(F.lit(1)).cast("int").alias("ATTEMPT_ACCESS"),
        F.count_if(_eq("ERROR_INF", SUCCESS_LABEL)).cast("int").alias("SUCCESS_ACCESS"),
        est(c("IMEI")).cast("int").alias("DEVICES"),
        est(c("PASSWORD")).cast("int").alias("PASSWORDS"),
        est(F.when(c("TRANSACTION"), c("IMEI"))).cast("int").alias("TRANSACTIONS_DEVICES"),
        est(pair).cast("int").alias("LOCATIONS"))
    flag = ((c("ATTEMPT_ACCESS") > t.attempts) | (c("TRANSACTIONS_DEVICES") > t.transaction_devices)
            | (c("PASSWORDS") > t.passwords) | (c("LOCATIONS") > t.locations))
    return f.select("UID", "DAT_REF", "ATTEMPT_ACCESS", "SUCCESS_ACCESS", "DEVICES", "PASSWORDS",
                    "TRANSACTIONS_DEVICES", "LOCATIONS",
                    F.when(flag, 1).otherwise(0).cast("int").alias("RISK_FLAG"))


def device_profile_mismatch(silver: DataFrame, phones: DataFrame, max_lookup_rows: int = 10_000) -> DataFrame:
    """Per day, brand and OS: logins and accounts whose (brand, OS) pair is not a known phone model.

    A phone brand reporting an operating system it never ships with points to
    spoofed or emulated device data. Pairs compare exactly with the phone
    lookup (case and spaces matter); rows missing either value are skipped.
    The lookup is size-checked before it is broadcast.
    """
    c = F.col
    n = phones.limit(max_lookup_rows + 1).count()
    if n > max_lookup_rows:
        raise ValueError(f"phone lookup has more than {max_lookup_rows} rows")
    known = F.broadcast(phones.select(c("brand").alias("PHONE_BRAND"), c("os_version").alias("OPERAT_SYSTEM"))
                        .where(c("PHONE_BRAND").isNotNull() & c("OPERAT_SYSTEM").isNotNull()).distinct())
    rows = silver.where(c("PHONE_BRAND").isNotNull() & c("OPERAT_SYSTEM").isNotNull())
    unknown = rows.join(known, ["PHONE_BRAND", "OPERAT_SYSTEM"], "left_anti")
    return unknown.groupBy("DAT_REF", "PHONE_BRAND", "OPERAT_SYSTEM").agg(
        F.count(F.lit(1)).alias("logins"), F.count_distinct("UID").alias("accounts"))
