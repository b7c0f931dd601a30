"""The layer jobs: bronze ingest in batch, silver and gold by day, end to end.

Each job writes its layer tables in a fresh run folder under the shared root
and returns the rows read back from the table it wrote, so the caller sees
exactly what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from takeover_watch.config import DEFAULT_DAY, DEFAULT_THRESHOLDS, RiskThresholds
from takeover_watch.operators.bronze import bronze_from_messages
from takeover_watch.operators.gold import gold_for_day, gold_from_silver
from takeover_watch.operators.silver import clean_day, clean_events
from takeover_watch.plans import layers as L
from takeover_watch.schemas import GOLD_COLUMNS, SILVER_COLUMNS
from takeover_watch.sources.tables import read_table
from takeover_watch.workspace import new_run_folder


# ---------------------------------------------------------------- building blocks

def ingest_bronze_batch(spark: SparkSession, messages: DataFrame, names: L.LayerNames,
                        secret: str, payload_col: str = "body") -> None:
    """Append the bronze rows of a stored batch of messages to the bronze table."""
    L.create_bronze(spark, names)
    rows = bronze_from_messages(messages, secret, payload_col).hint("rebalance", "dat_ref")
    L.append_rows(spark, names.bronze, rows)


def silver_day_job(spark: SparkSession, names: L.LayerNames, day: str, append: bool = False) -> None:
    """Replace (or, on request, append) one day of silver from bronze."""
    L.create_silver(spark, names)
    bronze = L.read_layer(spark, names.bronze)
    rows = clean_day(bronze, day)
    if append:
        L.append_rows(spark, names.silver, rows)
    else:
        L.replace_day(spark, names.silver, rows, day)


def silver_days_job(spark: SparkSession, names: L.LayerNames, bronze: DataFrame | None = None) -> None:
    """Rebuild every day present in ``bronze`` (default: the bronze table), each day replaced on its own."""
    L.create_silver(spark, names)
    src = bronze if bronze is not None else L.read_layer(spark, names.bronze)
    L.replace_days(spark, names.silver, clean_events(src))


def gold_day_job(spark: SparkSession, names: L.LayerNames, day: str,
                 thresholds: RiskThresholds = DEFAULT_THRESHOLDS) -> None:
    """Replace one day of gold from silver."""
    L.create_gold(spark, names)
    silver = L.read_layer(spark, names.silver)
    L.replace_day(spark, names.gold, gold_for_day(silver, day, thresholds), day)


def gold_days_job(spark: SparkSession, names: L.LayerNames, silver: DataFrame | None = None,
                  thresholds: RiskThresholds = DEFAULT_THRESHOLDS) -> None:
    """Rebuild gold for every day present in ``silver`` (default: the silver table)."""
    L.create_gold(spark, names)
    src = silver if silver is not None else L.read_layer(spark, names.silver)
    L.replace_days(spark, names.gold, gold_from_silver(src, thresholds))


# ---------------------------------------------------------------- jobs over stored tables

def bronze_ingest_batch(spark: SparkSession, base: str, secret: str) -> DataFrame:
    """Backfill bronze from a stored copy of broker messages, in one batch."""
    names = L.unique_layers(new_run_folder(spark, "bronze-batch"))
    ingest_bronze_batch(spark, read_table(spark, base, "login_messages"), names, secret)
    return L.read_layer(spark, names.bronze)


def silver_clean_day(spark: SparkSession, base: str, day: str = DEFAULT_DAY) -> DataFrame:
    """One day of silver from the bronze table ``login_access_bronze``."""
    names = L.unique_layers(new_run_folder(spark, "silver-day"))
    L.create_silver(spark, names)
    bronze = read_table(spark, base, "login_access_bronze")
    L.replace_day(spark, names.silver, clean_day(bronze, day), day)
    return L.read_layer(spark, names.silver).select(*SILVER_COLUMNS)


def silver_clean_all_days(spark: SparkSession, base: str) -> DataFrame:
    """Silver for every dated day of ``login_access_bronze``."""
    names = L.unique_layers(new_run_folder(spark, "silver-all"))
    silver_days_job(spark, names, read_table(spark, base, "login_access_bronze"))
    return L.read_layer(spark, names.silver).select(*SILVER_COLUMNS)


def gold_user_risk_day(spark: SparkSession, base: str, day: str = DEFAULT_DAY,
                       thresholds: RiskThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """One day of gold from ``login_access_silver``."""
    names = L.unique_layers(new_run_folder(spark, "gold-day"))
    L.create_gold(spark, names)
    silver = read_table(spark, base, "login_access_silver")
    L.replace_day(spark, names.gold, gold_for_day(silver, day, thresholds), day)
    return L.read_layer(spark, names.gold).select(*GOLD_COLUMNS)


def gold_user_risk_all_days(spark: SparkSession, base: str,
                            thresholds: RiskThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Gold for every day of ``login_access_silver``, written partitioned by day."""
    names = L.unique_layers(new_run_folder(spark, "gold-all"))
    gold_days_job(spark, names, read_table(spark, base, "login_access_silver"), thresholds)
    return L.read_layer(spark, names.gold).select(*GOLD_COLUMNS)


def daily_risk_run(spark: SparkSession, base: str, day: str = DEFAULT_DAY,
                   thresholds: RiskThresholds = DEFAULT_THRESHOLDS,
                   names: L.LayerNames | None = None) -> DataFrame:
    """The daily batch: one bronze day to silver to gold, both layers written, the day's gold returned.

    With ``names`` the day is replaced in those lasting layers and other days stay;
    without it the run gets layers of its own.
    """
    names = names or L.unique_layers(new_run_folder(spark, "daily-run"))
    L.create_silver(spark, names)
    L.create_gold(spark, names)
    bronze = read_table(spark, base, "login_access_bronze")
    L.replace_day(spark, names.silver, clean_day(bronze, day), day)
    silver = L.read_layer(spark, names.silver)
    L.replace_day(spark, names.gold, gold_for_day(silver, day, thresholds), day)
    return L.read_layer(spark, names.gold).where(F.col("DAT_REF") == day).select(*GOLD_COLUMNS)


def messages_to_gold(spark: SparkSession, base: str, secret: str,
                     thresholds: RiskThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """End to end over stored messages: bronze, silver and gold for every event day."""
    names = L.unique_layers(new_run_folder(spark, "messages-to-gold"))
    ingest_bronze_batch(spark, read_table(spark, base, "login_messages"), names, secret)
    silver_days_job(spark, names)
    gold_days_job(spark, names, thresholds=thresholds)
    return L.read_layer(spark, names.gold).select(*GOLD_COLUMNS)


def messages_to_gold_in_memory(messages: DataFrame, secret: str,
                               thresholds: RiskThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The same computation as ``messages_to_gold`` as one plan, with no table writes."""
    bronze = bronze_from_messages(messages, secret)
    return gold_from_silver(clean_events(bronze), thresholds)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the stored tables (registered as views under their
# names) that state what the jobs above return; the tests compare both.

_SILVER_SELECT = r"""
SELECT imei AS IMEI, mac AS MAC, network AS NETWORK, client_ip AS IP,
       latitude AS LATITUDE, longitude AS LONGITUDE, uid AS UID, password AS PASSWORD,
       CASE WHEN "transaction" = 'true' THEN true WHEN "transaction" = 'false' THEN false END AS TRANSACTION,
       CASE WHEN api = 'login-authentication' THEN 'Login' ELSE api END AS FEATURE,
       CASE WHEN endpoint = 'v1/login' THEN 'Login com senha' ELSE endpoint END AS FEATURE_FLOW,
       os AS OPERAT_SYSTEM, phone_brand AS PHONE_BRAND, app_version AS APP_VERSION,
       CASE error WHEN '0' THEN 'Oper. com Sucesso' WHEN 'INCORRECT_PASS' THEN 'Senha incorreta'
                  WHEN 'USER_NOT_FOUND' THEN 'Usuário não encontrado' END AS ERROR_INF,
       dat_ref AS DAT_REF,
       to_timestamp(floor(TRY_CAST(regexp_extract("timestamp", '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS BIGINT) / 1000.0)) AS DT_EVENT
FROM (SELECT DISTINCT * FROM login_access_bronze
      WHERE dat_ref IS NOT NULL AND "timestamp" IS NOT NULL AND "timestamp" <> '' {day_filter})
"""

SILVER_CLEAN_DAY_SQL = _SILVER_SELECT.format(day_filter="AND dat_ref = '2024-11-01'")
SILVER_CLEAN_ALL_DAYS_SQL = _SILVER_SELECT.format(day_filter="")

_GOLD_SELECT = r"""
WITH f AS (
  SELECT UID, DAT_REF,
         count(*) AS a, count(*) FILTER (WHERE ERROR_INF = 'Oper. com Sucesso') AS s,
         count(DISTINCT IMEI) AS d, count(DISTINCT NETWORK) AS n, count(DISTINCT PASSWORD) AS p,
         count(DISTINCT IMEI) FILTER (WHERE TRANSACTION) AS t, count(DISTINCT APP_VERSION) AS v,
         count(DISTINCT (LATITUDE, LONGITUDE)) FILTER (WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL) AS l
  FROM {source} GROUP BY UID, DAT_REF)
SELECT UID, CAST(a AS INTEGER) AS ATTEMPT_ACCESS, CAST(s AS INTEGER) AS SUCCESS_ACCESS,
       CAST(d AS INTEGER) AS DEVICES, CAST(n AS INTEGER) AS NETWORKS, CAST(p AS INTEGER) AS PASSWORDS,
       CAST(t AS INTEGER) AS TRANSACTIONS_DEVICES, CAST(v AS INTEGER) AS APP_VERSIONS,
       CAST(l AS INTEGER) AS LOCATIONS,
       CAST(CASE WHEN a > 50 OR t > 4 OR p > 4 OR l > 100 THEN 1 ELSE 0 END AS INTEGER) AS RISK_FLAG,
       DAT_REF
FROM f
"""

GOLD_USER_RISK_DAY_SQL = _GOLD_SELECT.format(
    source="(SELECT * FROM login_access_silver WHERE DAT_REF = '2024-11-01')")
GOLD_USER_RISK_ALL_DAYS_SQL = _GOLD_SELECT.format(source="login_access_silver")
DAILY_RISK_RUN_SQL = _GOLD_SELECT.format(
    source="(" + _SILVER_SELECT.format(day_filter="AND dat_ref = '2024-11-01'") + ")")
