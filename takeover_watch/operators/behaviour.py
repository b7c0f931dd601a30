"""Behavioural takeover signals over silver: new devices, failure bursts,
success after failures, impossible travel and seven-day rolling features.

Each signal is computed with groupings, joins on (account, value) keys, or
windows bounded by a chunk of time (see ``sequences``). Rows are first
collapsed to one per account and second (or account and value), so even an
account holding a large share of all logins spreads over many tasks and no
window holds more than a few thousand rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from takeover_watch.config import RiskThresholds, DEFAULT_THRESHOLDS, SUCCESS_LABEL, WRONG_PASSWORD_LABEL
from takeover_watch.functions.epoch import floor_div
from takeover_watch.functions.geo import haversine_km, parse_coordinate
from takeover_watch.schemas import GOLD_COUNT_COLUMNS
from takeover_watch.operators.gold import gold_rules, risk_flag, user_day_features
from takeover_watch.operators.sequences import (
    previous_in_order, running_max_before, running_total, trailing_sum,
)

SECONDS_PER_DAY = 86_400


def _is(col: str, value: str):
    return F.coalesce(F.col(col) == F.lit(value), F.lit(False))


def first_seen_values(rows: DataFrame, value: str, names: tuple[str, str, str, str]) -> DataFrame:
    """Per account and day: distinct ``value``s, those never seen for the account on an earlier
    day, the day's rows with such a new value, and the successful ones among them.

    Rows need UID, DAT_REF, ERROR_INF and ``value``, all non-NULL but ERROR_INF.
    Everything is grouped by (account, value) or (account, day), never ordered.
    """
    c = F.col
    per_value_day = rows.groupBy("UID", value, "DAT_REF").agg(
        F.count(F.lit(1)).alias("logins"),
        F.count_if(_is("ERROR_INF", SUCCESS_LABEL)).alias("successes"))
    first_day = per_value_day.groupBy("UID", value).agg(F.min("DAT_REF").alias("first_day"))
    marked = (per_value_day.join(first_day, ["UID", value])
              .withColumn("is_new", c("DAT_REF") == c("first_day")))
    distinct, new, new_logins, new_successes = names
    return marked.groupBy("UID", "DAT_REF").agg(
        F.count(F.lit(1)).cast("int").alias(distinct),
        F.count_if("is_new").cast("int").alias(new),
        F.sum(F.when(c("is_new"), c("logins")).otherwise(0)).cast("long").alias(new_logins),
        F.sum(F.when(c("is_new"), c("successes")).otherwise(0)).cast("long").alias(new_successes))


def new_device_logins(silver: DataFrame) -> DataFrame:
    """Per account and day: devices, devices never seen on an earlier day, and their logins."""
    c = F.col
    rows = silver.where(c("UID").isNotNull() & c("IMEI").isNotNull())
    return first_seen_values(rows, "IMEI", ("devices", "new_devices", "new_device_logins",
                                            "new_device_successes"))


def _seconds(ts: str):
    return F.unix_seconds(F.col(ts))


def failed_login_bursts(silver: DataFrame, span_seconds: int = 600, minimum: int = 5) -> DataFrame:
    """Account-days with at least ``minimum`` wrong-password attempts within ``span_seconds``.

    The burst count of a failure at second t is the account's failures in
    [t - span, t], so it may include failures of the previous day.
    """
    c = F.col
    failures = (silver.where(c("UID").isNotNull() & _is("ERROR_INF", WRONG_PASSWORD_LABEL))
                .select("UID", "DAT_REF", _seconds("DT_EVENT").alias("sec")))
    per_second = failures.groupBy("UID", "sec").agg(F.count(F.lit(1)).alias("n"))
    bursts = trailing_sum(per_second, ["UID"], "sec", "n", span_seconds, True, "burst")
    per_row = (failures.groupBy("UID", "DAT_REF", "sec").agg(F.count(F.lit(1)).alias("n"))
               .join(bursts.select("UID", "sec", "burst"), ["UID", "sec"]))
    hit = c("burst") >= minimum
    return (per_row.groupBy("UID", "DAT_REF").agg(
                F.max("burst").cast("int").alias("max_burst"),
                F.min(F.when(hit, c("sec"))).alias("first_sec"),
                F.sum("n").cast("long").alias("failures"))
            .where(c("max_burst") >= minimum)
            .select("UID", "DAT_REF", "max_burst",
                    F.timestamp_seconds(c("first_sec")).alias("first_burst_at"), "failures"))


def success_after_failures(silver: DataFrame, span_seconds: int = 1800, minimum: int = 3) -> DataFrame:
    """Successful logins preceded by at least ``minimum`` wrong passwords in the last ``span_seconds``.

    The span is [t - span, t): failures in the same second as the success do
    not count. ``seen_device`` tells whether the success's device is among
    those failures. Repeated success rows give repeated output rows.
    """
    c = F.col
    rows = silver.where(c("UID").isNotNull()).select(
        "UID", "DAT_REF", "IMEI", "ERROR_INF", _seconds("DT_EVENT").alias("sec"))
    failures = rows.where(_is("ERROR_INF", WRONG_PASSWORD_LABEL))
    successes = (rows.where(_is("ERROR_INF", SUCCESS_LABEL))
                 .groupBy("UID", "DAT_REF", "sec", "IMEI").agg(F.count(F.lit(1)).alias("copies")))

    # Failures per account in the span before each success second.
    fail_per_second = failures.groupBy("UID", "sec").agg(F.count(F.lit(1)).alias("n"))
    success_seconds = successes.select("UID", "sec").distinct().withColumn("n", F.lit(0).cast("long"))
    probe = fail_per_second.withColumn("is_probe", F.lit(False)).unionByName(
        success_seconds.withColumn("is_probe", F.lit(True)))
    probe = probe.groupBy("UID", "sec").agg(F.sum("n").alias("n"), F.max("is_probe").alias("is_probe"))
    before = (trailing_sum(probe, ["UID"], "sec", "n", span_seconds, False, "failures_before")
              .where(c("is_probe")).select("UID", "sec", "failures_before"))

    # The same count restricted to the success's device.
    dev_fail = (failures.where(c("IMEI").isNotNull())
                .groupBy("UID", "IMEI", "sec").agg(F.count(F.lit(1)).alias("n")))
    dev_probe_keys = (successes.where(c("IMEI").isNotNull()).select("UID", "IMEI", "sec").distinct()
                      .withColumn("n", F.lit(0).cast("long")))
    dev_probe = (dev_fail.withColumn("is_probe", F.lit(False))
                 .unionByName(dev_probe_keys.withColumn("is_probe", F.lit(True)))
                 .groupBy("UID", "IMEI", "sec")
                 .agg(F.sum("n").alias("n"), F.max("is_probe").alias("is_probe")))
    same_device = (trailing_sum(dev_probe, ["UID", "IMEI"], "sec", "n", span_seconds, False, "dev_failures")
                   .where(c("is_probe")).select("UID", "IMEI", "sec", "dev_failures"))

    scored = (successes.join(before, ["UID", "sec"])
              .where(c("failures_before") >= minimum)
              .join(same_device, ["UID", "IMEI", "sec"], "left"))
    repeated = scored.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), c("copies").cast("int"))))
    return repeated.select(
        "UID", "DAT_REF", F.timestamp_seconds(c("sec")).alias("success_at"),
        c("failures_before").cast("int").alias("failures_before"), "IMEI",
        F.coalesce(c("dev_failures") > 0, F.lit(False)).alias("seen_device"))


def impossible_travel(silver: DataFrame, max_speed_kmh: float = 900.0) -> DataFrame:
    """Consecutive located logins of one account implying a speed above ``max_speed_kmh``.

    One point per account and second (smallest latitude, then longitude).
    Consecutive points are paired inside UTC days, and the first point of a
    day is paired with the last point of the account's previous active day.
    """
    c = F.col
    located = (silver.where(c("UID").isNotNull())
               .select("UID", _seconds("DT_EVENT").alias("sec"),
                       parse_coordinate(c("LATITUDE"), 90.0).alias("lat"),
                       parse_coordinate(c("LONGITUDE"), 180.0).alias("lon"))
               .where(c("lat").isNotNull() & c("lon").isNotNull()))
    points = (located.groupBy("UID", "sec").agg(F.min(F.struct("lat", "lon")).alias("p"))
              .select("UID", "sec", c("p.lat").alias("lat"), c("p.lon").alias("lon")))
    paired = previous_in_order(points, ["UID"], "sec", ["lat", "lon"],
                               floor_div(c("sec"), SECONDS_PER_DAY))
    dist = haversine_km(c("prev_lat"), c("prev_lon"), c("lat"), c("lon"))
    hours = (c("sec") - c("prev_sec")) / 3600.0
    return (paired.where(c("prev_sec").isNotNull())
            .select("UID", F.timestamp_seconds(c("prev_sec")).alias("from_at"),
                    F.timestamp_seconds(c("sec")).alias("to_at"), dist.alias("distance_km"),
                    (dist / hours).alias("speed_kmh"))
            .where(c("speed_kmh") > max_speed_kmh))


def user_rolling_7day_features(silver: DataFrame, days: int = 7) -> DataFrame:
    """Per account and active day D: features over the account's rows of days D-6..D.

    Every (account, day, value) fact is copied forward to the ``days`` calendar
    days whose window holds it, then counted per target day; distinct counts
    stay exact and nothing is ordered per account.
    """
    c = F.col
    rows = silver.where(c("UID").isNotNull())
    daily = rows.groupBy("UID", "DAT_REF").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(_is("ERROR_INF", SUCCESS_LABEL)).alias("successes"))
    parsed = F.try_to_date(c("DAT_REF"), "yyyy-MM-dd")
    # Target days: D..D+days-1 for a valid date; an unparsable day only itself.
    targets = F.when(parsed.isNull(), F.array(c("DAT_REF"))).otherwise(
        F.transform(F.sequence(F.lit(0), F.lit(days - 1)),
                    lambda i: F.date_add(parsed, i).cast("string")))
    spread_daily = daily.select("UID", F.explode(targets).alias("TARGET"), "attempts", "successes")
    sums = spread_daily.groupBy("UID", "TARGET").agg(
        F.sum("attempts").cast("long").alias("attempts_7d"),
        F.sum("successes").cast("long").alias("successes_7d"),
        F.count(F.lit(1)).cast("int").alias("active_days_7d"))
    facts = (rows.select("UID", "DAT_REF", F.explode(F.array(
                F.struct(F.lit("d").alias("kind"), c("IMEI").alias("value")),
                F.struct(F.lit("p").alias("kind"), c("PASSWORD").alias("value")),
                F.struct(F.lit("n").alias("kind"), c("NETWORK").alias("value")))).alias("f"))
             .select("UID", "DAT_REF", c("f.kind").alias("kind"), c("f.value").alias("value"))
             .where(c("value").isNotNull()).distinct())
    spread_facts = (facts.select("UID", F.explode(targets).alias("TARGET"), "kind", "value").distinct())
    distincts = spread_facts.groupBy("UID", "TARGET").agg(
        F.count_if(c("kind") == "d").cast("long").alias("devices_7d"),
        F.count_if(c("kind") == "p").cast("long").alias("passwords_7d"),
        F.count_if(c("kind") == "n").cast("long").alias("networks_7d"))
    active = daily.select("UID", c("DAT_REF").alias("TARGET"))
    out = (active.join(sums, ["UID", "TARGET"])
           .join(distincts, ["UID", "TARGET"], "left"))
    return out.select(
        "UID", c("TARGET").alias("DAT_REF"), "attempts_7d", "successes_7d",
        F.coalesce(c("devices_7d"), F.lit(0)).cast("long").alias("devices_7d"),
        F.coalesce(c("passwords_7d"), F.lit(0)).cast("long").alias("passwords_7d"),
        F.coalesce(c("networks_7d"), F.lit(0)).cast("long").alias("networks_7d"),
        "active_days_7d")


# App version text the downgrade check understands: three dot-separated numbers.
VERSION_TEXT = r"^[0-9]{1,9}\.[0-9]{1,9}\.[0-9]{1,9}$"


def version_key(text):
    """array<int> of a ``major.minor.patch`` version, NULL for other text; arrays order like versions."""
    return F.when(text.rlike(VERSION_TEXT),
                  F.transform(F.split(text, r"\."), lambda p: p.cast("int")))


def _version_text(v):
    return F.array_join(F.transform(v, lambda p: p.cast("string")), ".")


def version_downgrade_logins(silver: DataFrame) -> DataFrame:
    """Per account and day: logins with an app version older than one the account used before.

    A login is downgraded when its version is lower than the highest version
    the account used in any earlier second (versions compare part by part as
    numbers). ``version_before`` is that highest version at the day's first
    downgrade and ``version_after`` the lowest version logged in with then.
    The running maximum is chunked by day, so no window holds an account's
    whole history.
    """
    c = F.col
    rows = (silver.where(c("UID").isNotNull())
            .select("UID", "DAT_REF", _seconds("DT_EVENT").alias("sec"), version_key(c("APP_VERSION")).alias("v"))
            .where(c("v").isNotNull()))
    per_second = (rows.groupBy("UID", "sec").agg(F.max("v").alias("vmax"))
                  .withColumn("day", floor_div(c("sec"), SECONDS_PER_DAY)))
    best = running_max_before(per_second, ["UID"], "sec", "vmax", "day", "before").select("UID", "sec", "before")
    down = rows.join(best, ["UID", "sec"]).where(c("v") < c("before"))
    first = F.min(F.struct(c("sec"), c("v"), c("before")))
    return (down.groupBy("UID", "DAT_REF")
            .agg(F.count(F.lit(1)).alias("downgraded_logins"), first.alias("f"))
            .select("UID", "DAT_REF", "downgraded_logins",
                    F.timestamp_seconds(c("f.sec")).alias("first_downgrade_at"),
                    _version_text(c("f.before")).alias("version_before"),
                    _version_text(c("f.v")).alias("version_after")))


def password_spray_sources(silver: DataFrame, min_accounts: int = 3) -> DataFrame:
    """Client addresses trying one password on several accounts within one UTC hour (credential spraying).

    Equal raw passwords hash equally, so one hash across many accounts from
    one address is the spraying pattern. One row per (day, hour, IP, password
    hash) with at least ``min_accounts`` distinct accounts: accounts, attempts
    and wrong-password attempts.
    """
    c = F.col
    rows = silver.where(c("IP").isNotNull() & c("PASSWORD").isNotNull() & c("UID").isNotNull())
    hour = F.timestamp_seconds(floor_div(_seconds("DT_EVENT"), 3600) * 3600)
    return (rows.groupBy("DAT_REF", hour.alias("hour_start"), "IP", "PASSWORD").agg(
                F.count_distinct("UID").alias("accounts"),
                F.count(F.lit(1)).alias("attempts"),
                F.count_if(_is("ERROR_INF", WRONG_PASSWORD_LABEL)).alias("wrong_passwords"))
            .where(c("accounts") >= min_accounts))


def carrier_switch_logins(silver: DataFrame, max_gap_seconds: int = 600) -> DataFrame:
    """Consecutive logins of one account on different carriers at most ``max_gap_seconds`` apart.

    One carrier per account and second (the smallest, when rows share a
    second); logins without a carrier are skipped. A change of carrier within
    minutes suggests the number moved to another SIM.
    """
    c = F.col
    points = (silver.where(c("UID").isNotNull() & c("NETWORK").isNotNull())
              .groupBy("UID", _seconds("DT_EVENT").alias("sec")).agg(F.min("NETWORK").alias("network")))
    paired = previous_in_order(points, ["UID"], "sec", ["network"], floor_div(c("sec"), SECONDS_PER_DAY))
    return (paired.where(c("prev_sec").isNotNull() & (c("prev_network") != c("network"))
                         & (c("sec") - c("prev_sec") <= max_gap_seconds))
            .select("UID", F.timestamp_seconds(c("prev_sec")).alias("from_at"),
                    F.timestamp_seconds(c("sec")).alias("to_at"),
                    c("prev_network").alias("from_network"), c("network").alias("to_network")))


def numbered_sessions(rows: DataFrame, account: str, idle_seconds: int) -> DataFrame:
    """(account, sec, session): the session number of every login second of an account.

    Session starts are found from the previous login second (chunked by day) and
    numbered with a chunked running count. ``rows`` holds the non-NULL column
    ``account`` and the login second ``sec``.
    """
    c = F.col
    day = floor_div(c("sec"), SECONDS_PER_DAY)
    starts = (previous_in_order(rows.select(account, "sec").distinct(), [account], "sec", [], day)
              .withColumn("start", (c("prev_sec").isNull() | (c("sec") - c("prev_sec") > idle_seconds)).cast("long"))
              .withColumn("day", day))
    return running_total(starts, [account], "sec", "start", "day", "session").select(account, "sec", "session")


def login_sessions(silver: DataFrame, idle_seconds: int = 1800) -> DataFrame:
    """Each account's logins grouped into sessions that end after ``idle_seconds`` without a login.

    Each session is one grouping: start, end, logins, distinct devices and addresses, wrong passwords.
    """
    c = F.col
    rows = silver.where(c("UID").isNotNull()).withColumn("sec", _seconds("DT_EVENT"))
    numbered = numbered_sessions(rows, "UID", idle_seconds)
    return (rows.join(numbered, ["UID", "sec"]).groupBy("UID", "session").agg(
                F.timestamp_seconds(F.min("sec")).alias("session_start"),
                F.timestamp_seconds(F.max("sec")).alias("session_end"),
                F.count(F.lit(1)).alias("logins"),
                F.count_distinct("IMEI").alias("devices"),
                F.count_distinct("IP").alias("addresses"),
                F.count_if(_is("ERROR_INF", WRONG_PASSWORD_LABEL)).alias("wrong_passwords"))
            .select("UID", "session", "session_start", "session_end", "logins", "devices", "addresses",
                    "wrong_passwords"))


def session_risk_flags(logins: DataFrame, idle_seconds: int = 1800, t: RiskThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The daily risk counts and flag for each login session, so attacks across midnight stay whole.

    A session ends after ``idle_seconds`` without a login of the account. Rows
    without an account count as one account.
    """
    c = F.col
    account = F.coalesce(F.concat(F.lit("="), c("UID")), F.lit(""))  # joins need a value
    rows = logins.withColumn("sec", _seconds("DT_EVENT")).withColumn("account", account)
    numbered = numbered_sessions(rows, "account", idle_seconds)
    spans = numbered.groupBy("account", "session").agg(F.timestamp_seconds(F.min("sec")).alias("session_start"),
                                                       F.timestamp_seconds(F.max("sec")).alias("session_end"))
    counts = user_day_features(rows.join(numbered, ["account", "sec"]), ("account", "session", "UID"))
    return (counts.withColumn("RISK_FLAG", risk_flag(gold_rules(t))).join(spans, ["account", "session"])
            .select("UID", "session_start", "session_end", *GOLD_COUNT_COLUMNS))


def new_device_success_rate(silver: DataFrame) -> DataFrame:
    """Per day, how often logins from devices new to the account succeed, and how often known ones do.

    A device is new to an account for the whole first day on which the account uses it.
    """
    c = F.col
    per_day = (silver.where(c("UID").isNotNull() & c("IMEI").isNotNull()).groupBy("UID", "IMEI", "DAT_REF")
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(_is("ERROR_INF", SUCCESS_LABEL)).alias("ok")))
    new = c("DAT_REF") == F.min("DAT_REF").over(Window.partitionBy("UID", "IMEI"))  # one row per day
    sums = per_day.withColumn("new", new).groupBy("DAT_REF").agg(*[
        F.coalesce(F.sum(F.when(which, c(v))), F.lit(0)).alias(f"{kind}_{name}")
        for kind, which in (("new", c("new")), ("known", ~c("new"))) for v, name in (("n", "logins"), ("ok", "successes"))])
    rate = lambda kind: F.try_divide(c(f"{kind}_successes"), c(f"{kind}_logins")).alias(f"{kind}_success_rate")
    return sums.select("DAT_REF", "new_logins", "new_successes", rate("new"),
                       "known_logins", "known_successes", rate("known"))
