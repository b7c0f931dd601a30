"""Takeover warning signs per account and day, and each device's right to make transactions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from takeover_watch.functions.epoch import floor_div
from takeover_watch.operators.behaviour import SECONDS_PER_DAY, failed_login_bursts, first_seen_values
from takeover_watch.operators.places import nearest_city
from takeover_watch.operators.sequences import previous_in_order

DAY_KEY = ("UID", "DAT_REF")


def device_transaction_state(silver: DataFrame) -> DataFrame:
    """Per account and device: whether it may make transactions now, since when, and how often that changed.

    Rows of one second count as enabled if any of them is.
    """
    c = F.col
    states = (silver.where(c("UID").isNotNull() & c("IMEI").isNotNull() & c("TRANSACTION").isNotNull())
              .groupBy("UID", "IMEI", F.unix_seconds("DT_EVENT").alias("sec"))
              .agg(F.bool_or("TRANSACTION").alias("enabled")))
    paired = previous_in_order(states, ["UID", "IMEI"], "sec", ["enabled"], floor_div(c("sec"), SECONDS_PER_DAY))
    changed = c("prev_enabled") != c("enabled")
    return paired.groupBy("UID", "IMEI").agg(
        F.max_by("enabled", "sec").alias("enabled"),
        F.timestamp_seconds(F.max(F.when(c("prev_sec").isNull() | changed, c("sec")))).alias("since"),
        F.timestamp_seconds(F.max("sec")).alias("last_seen"),
        F.count_if(changed).cast("int").alias("changes"))


def unusual_device_logins(silver: DataFrame) -> DataFrame:
    """Per account and day: logins from another device than the account's usual one.

    The usual device has the most logins over all earlier days; several may tie.
    Without an earlier device the count is NULL. A device's logins so far only
    grow, so the highest count of all devices before a day is the running maximum
    of the counts reached on earlier days: no day is compared with every device.
    """
    c = F.col
    day = F.count("IMEI").alias("n")
    so_far = Window.partitionBy("UID", "IMEI").orderBy("DAT_REF").rowsBetween(Window.unboundedPreceding, 0)
    used = (silver.where(c("IMEI").isNotNull()).groupBy("UID", "IMEI", "DAT_REF").agg(day)
            .withColumn("reached", F.sum("n").over(so_far)))
    # An account on ever-new devices has few different counts, so these rows stay few.
    by_count = used.groupBy(*DAY_KEY, (c("reached") - c("n")).alias("before")).agg(
        F.sum("n").alias("n"), F.max("reached").alias("reached"))
    earlier_days = Window.partitionBy("UID").orderBy("DAT_REF").rowsBetween(Window.unboundedPreceding, -1)
    usual = (silver.select(*DAY_KEY).distinct()
             .join(by_count.groupBy(*DAY_KEY).agg(F.max("reached").alias("reached")), list(DAY_KEY), "left")
             .select(*DAY_KEY, F.max("reached").over(earlier_days).alias("usual")))
    other = F.sum(F.when(c("before") < c("usual"), c("n")).otherwise(0))
    return (usual.join(by_count, list(DAY_KEY), "left").groupBy(*DAY_KEY, "usual").agg(other.alias("n"))
            .select(*DAY_KEY, F.when(c("usual").isNotNull(), c("n")).alias("unusual_device_logins")))


def takeover_warning_signs(silver: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per account and day with every warning sign as a count, for analysts and models."""
    c = F.col
    rows = silver.where(c("UID").isNotNull())
    versions = rows.groupBy(*DAY_KEY).agg(F.count_distinct("OPERAT_SYSTEM").alias("os_versions"),
                                          F.count_distinct("APP_VERSION").alias("app_versions"))
    devices = first_seen_values(rows.where(c("IMEI").isNotNull()), "IMEI", ("devices", "new_devices", "n", "ok"))
    places = nearest_city(rows, cities, *DAY_KEY).groupBy(*DAY_KEY).agg(F.count_distinct("city_name").alias("cities"))
    bursts = failed_login_bursts(rows, minimum=1)
    parts = (devices.select(*DAY_KEY, "new_devices"), unusual_device_logins(rows), places,
             bursts.select(*DAY_KEY, "max_burst"))
    signs = reduce(lambda a, b: a.join(b, list(DAY_KEY), "left"), parts, versions)
    count = lambda name: F.coalesce(c(name), F.lit(0))
    return signs.select(*DAY_KEY, count("new_devices").cast("int").alias("new_devices"), "unusual_device_logins",
                        count("cities").cast("int").alias("cities"), c("os_versions").cast("int").alias("os_versions"),
                        c("app_versions").cast("int").alias("app_versions"),
                        count("max_burst").cast("long").alias("failure_burst"))
