"""Per account-day rule inputs shared by the reports.

Reports select only the columns they need; Catalyst prunes the unused
aggregates, so a report that needs no device count does not pay for one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from takeover_watch.config import DEFAULT_THRESHOLDS, RiskThresholds
from takeover_watch.operators.gold import is_success, risk_flag, rule_columns, transaction_device
from takeover_watch.functions.labels import rules_fired


def account_day_features(silver: DataFrame) -> DataFrame:
    """attempts, successes, devices, networks, passwords, transaction_devices,
    app_versions, locations, first_seen and last_seen per (UID, DAT_REF); NULL UID is a group."""
    c = F.col
    return silver.groupBy("UID", "DAT_REF").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(is_success(c("ERROR_INF"))).alias("successes"),
        F.count_distinct(c("IMEI")).alias("devices"),
        F.count_distinct(c("NETWORK")).alias("networks"),
        F.count_distinct(c("PASSWORD")).alias("passwords"),
        F.count_distinct(transaction_device(c("TRANSACTION"), c("IMEI"))).alias("transaction_devices"),
        F.count_distinct(c("APP_VERSION")).alias("app_versions"),
        F.count_distinct(c("LATITUDE"), c("LONGITUDE")).alias("locations"),
        F.min("DT_EVENT").alias("first_seen"),
        F.max("DT_EVENT").alias("last_seen"),
    )


def feature_rules(t: RiskThresholds = DEFAULT_THRESHOLDS) -> list[Column]:
    c = F.col
    return rule_columns(c("attempts"), c("transaction_devices"), c("passwords"), c("locations"), t)


def with_flag(features: DataFrame, t: RiskThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Adds ``flagged`` (boolean) and ``rules`` (names of the rules that fired)."""
    rules = feature_rules(t)
    return (features.withColumn("flagged", risk_flag(rules) == 1)
            .withColumn("rules", rules_fired(*rules)))
