"""Silver to gold: per-account daily login features and the rule-based risk flag.

All counts come from one grouping on (UID, DAT_REF). The six exact distinct
counts plan as one ``Expand`` followed by two aggregations: the first shuffle
is keyed on the group *and* the counted value, so a hot account's rows spread
over many tasks, and the second shuffle carries at most one partial row per
group and task. Approximate counts would move accounts across thresholds, so
the daily features stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from takeover_watch.config import DEFAULT_THRESHOLDS, SUCCESS_LABEL, RiskThresholds
from takeover_watch.functions.identifiers import packed, unpacked
from takeover_watch.functions.labels import rules_fired
from takeover_watch.schemas import GOLD_COLUMNS

GROUP_KEYS = ("UID", "DAT_REF")
FEATURE_INPUTS = ("UID", "DAT_REF", "ERROR_INF", "IMEI", "NETWORK", "PASSWORD", "TRANSACTION",
                  "APP_VERSION", "LATITUDE", "LONGITUDE")


def is_success(error_label: Column) -> Column:
    return F.coalesce(error_label == F.lit(SUCCESS_LABEL), F.lit(False))


def transaction_device(df_transaction: Column, imei: Column) -> Column:
    """IMEI of a row whose device is enabled for transactions, else NULL."""
    return F.when(df_transaction, imei)


def user_day_features(silver: DataFrame, keys: tuple[str, ...] = GROUP_KEYS) -> DataFrame:
    """The eight gold counts per group, as 32-bit integers; NULL keys form their own group."""
    c = F.col
    return (silver.select(*dict.fromkeys((*keys, *FEATURE_INPUTS)))
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).cast("int").alias("ATTEMPT_ACCESS"),
                 F.count_if(is_success(c("ERROR_INF"))).cast("int").alias("SUCCESS_ACCESS"),
                 F.count_distinct(c("IMEI")).cast("int").alias("DEVICES"),
                 F.count_distinct(c("NETWORK")).cast("int").alias("NETWORKS"),
                 F.count_distinct(c("PASSWORD")).cast("int").alias("PASSWORDS"),
                 F.count_distinct(transaction_device(c("TRANSACTION"), c("IMEI")))
                 .cast("int").alias("TRANSACTIONS_DEVICES"),
                 F.count_distinct(c("APP_VERSION")).cast("int").alias("APP_VERSIONS"),
                 F.count_distinct(c("LATITUDE"), c("LONGITUDE")).cast("int").alias("LOCATIONS")))


def rule_columns(attempts: Column, transaction_devices: Column, passwords: Column,
                 locations: Column, t: RiskThresholds = DEFAULT_THRESHOLDS) -> list[Column]:
    """The four rules, each true when its count is strictly above its threshold."""
    return [attempts > t.attempts, transaction_devices > t.transaction_devices,
            passwords > t.passwords, locations > t.locations]


def gold_rules(t: RiskThresholds = DEFAULT_THRESHOLDS) -> list[Column]:
    c = F.col
    return rule_columns(c("ATTEMPT_ACCESS"), c("TRANSACTIONS_DEVICES"), c("PASSWORDS"),
                        c("LOCATIONS"), t)


def risk_flag(rules: list[Column]) -> Column:
    """1 when any rule fires, else 0."""
    any_rule = rules[0]
    for r in rules[1:]:
        any_rule = any_rule | r
    return F.when(any_rule, F.lit(1)).otherwise(F.lit(0)).cast("int")


def gold_from_silver(silver: DataFrame, thresholds: RiskThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Gold rows (one per UID and day) in the gold table's column order."""
    features = user_day_features(silver)
    return (features.withColumn("RISK_FLAG", risk_flag(gold_rules(thresholds)))
            .select(*GOLD_COLUMNS))


def gold_from_stored(silver: DataFrame, thresholds: RiskThresholds = DEFAULT_THRESHOLDS,
                     most: int = 200_000) -> DataFrame:
    """The rows of ``gold_from_silver`` for a stored table, which is read three times and moved once.

    An account-day of up to ``most`` rows is counted where its rows meet, from its sets of
    values. Larger ones are spread over many tasks. They are found by a hash of the account
    and day: should a small one share it, it is counted with them.
    """
    c = F.col
    rows = silver.select(*FEATURE_INPUTS, F.xxhash64(*GROUP_KEYS).alias("key"))
    large = F.broadcast(rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(c("n") > most).select("key"))

    def different(value: Column) -> Column:
        return F.size(F.collect_set(value)).cast("int")

    place = F.when(c("LATITUDE").isNotNull() & c("LONGITUDE").isNotNull(), F.struct("LATITUDE", "LONGITUDE"))
    device = packed(c("IMEI"))
    counted = (rows.join(large, "key", "left_anti").groupBy(packed(c("UID")).alias("account"), "DAT_REF").agg(
        F.count(F.lit(1)).cast("int").alias("ATTEMPT_ACCESS"),
        F.count_if(is_success(c("ERROR_INF"))).cast("int").alias("SUCCESS_ACCESS"),
        different(device).alias("DEVICES"), different(c("NETWORK")).alias("NETWORKS"),
        different(packed(c("PASSWORD"))).alias("PASSWORDS"),
        different(transaction_device(c("TRANSACTION"), device)).alias("TRANSACTIONS_DEVICES"),
        different(c("APP_VERSION")).alias("APP_VERSIONS"), different(place).alias("LOCATIONS"))
        .withColumn("UID", unpacked(c("account"))).withColumn("RISK_FLAG", risk_flag(gold_rules(thresholds))))
    return counted.select(*GOLD_COLUMNS).unionByName(
        gold_from_silver(rows.join(large, "key", "left_semi"), thresholds))


def gold_for_day(silver: DataFrame, day: str,
                 thresholds: RiskThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    return gold_from_silver(silver.where(F.col("DAT_REF") == F.lit(day)), thresholds)


def rules_array(t: RiskThresholds = DEFAULT_THRESHOLDS) -> Column:
    """Names of the rules that fired, in the order attempts, transaction_devices, passwords, locations."""
    return rules_fired(*gold_rules(t))
