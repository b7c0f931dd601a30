"""Investigation jobs over the stored tables: who is close to known takeovers, what reports missed, what to review.

The DuckDB statements state the same results where SQL can; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from takeover_watch.operators import levels, links, returning, review, steps
from takeover_watch.plans.layers import create_layer
from takeover_watch.plans.streams import STREAMING_RISK_ALERTS_SQL
from takeover_watch.sources.tables import read_table
from takeover_watch.workspace import new_name, new_run_folder


def _logins_and_cases(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "login_access_silver"), read_table(spark, base, "takeover_cases")


def risk_near_cases(spark: SparkSession, base: str) -> DataFrame:
    """How closely shared devices and addresses tie each account to confirmed takeovers."""
    return links.risk_near_cases(*_logins_and_cases(spark, base))


def overlapping_device_sets(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of accounts that use largely the same devices, so perhaps one person behind both."""
    return links.overlapping_device_sets(read_table(spark, base, "login_access_silver"))


def returning_accounts(spark: SparkSession, base: str) -> DataFrame:
    """How many accounts of one day come back on another, from a stored summary of each day."""
    database = new_name("summaries")
    create_layer(spark, database, f"{new_run_folder(spark, 'returning')}/{database}")
    returning.add_day_summaries(spark, read_table(spark, base, "login_access_silver"), f"{database}.days")
    return returning.returning_accounts(spark, f"{database}.days")


def account_state_at_report(spark: SparkSession, base: str) -> DataFrame:
    """What was known of an account when each takeover was reported, to audit verdicts."""
    return review.account_state_at_report(*_logins_and_cases(spark, base))


def time_to_report(spark: SparkSession, base: str) -> DataFrame:
    """How long alerts stay unreported, to judge how much time early warnings give."""
    return review.time_to_report(*_logins_and_cases(spark, base))


def cases_to_review(spark: SparkSession, base: str) -> DataFrame:
    """A sample of account-days for analysts whose findings can be scaled up to all."""
    return review.cases_to_review(*_logins_and_cases(spark, base))


def error_rate_changes(spark: SparkSession, base: str) -> DataFrame:
    """When each carrier's failure rate moved to another level, as in an outage or an attack."""
    return levels.error_rate_changes(read_table(spark, base, "login_access_silver"))


def steps_before_takeover(spark: SparkSession, base: str) -> DataFrame:
    """Orders of events typical of confirmed takeovers, and how rare they are on cleared days."""
    return steps.steps_before_takeover(*_logins_and_cases(spark, base))


OVERLAPPING_DEVICE_SETS_SQL = """
WITH s AS (SELECT DISTINCT UID, IMEI FROM login_access_silver WHERE UID IS NOT NULL AND IMEI IS NOT NULL),
z AS (SELECT UID, count(*) AS n FROM s GROUP BY UID),
p AS (SELECT a.UID AS uid_a, b.UID AS uid_b, count(*) AS shared FROM s a JOIN s b ON a.IMEI = b.IMEI AND a.UID < b.UID
      GROUP BY ALL)
SELECT uid_a, uid_b, a.n AS devices_a, b.n AS devices_b, shared, shared / (a.n + b.n - shared) AS overlap
FROM p JOIN z a ON a.UID = uid_a JOIN z b ON b.UID = uid_b WHERE shared / (a.n + b.n - shared) >= 0.5
"""

ACCOUNT_STATE_AT_REPORT_SQL = """
WITH r AS (SELECT DISTINCT case_id, uid, dat_ref, reported_at FROM takeover_cases),
k AS (SELECT r.*, s.* EXCLUDE (UID, DAT_REF), s.DAT_REF AS day FROM r JOIN login_access_silver s
      ON s.UID = r.uid AND s.DT_EVENT <= r.reported_at),
d AS (SELECT case_id, uid, dat_ref, reported_at, count(*) FILTER (WHERE flagged) AS flagged_days FROM (
        SELECT case_id, uid, dat_ref, reported_at, day,
               count(*) > 50 OR count(DISTINCT IMEI) FILTER (WHERE TRANSACTION) > 4 OR count(DISTINCT PASSWORD) > 4
               OR count(DISTINCT (LATITUDE, LONGITUDE)) FILTER (WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL) > 100
               AS flagged FROM k GROUP BY ALL) GROUP BY ALL),
g AS (SELECT case_id, uid, dat_ref, reported_at, count(*) AS logins, count(DISTINCT IMEI) AS devices,
             max(DT_EVENT) AS last_login_at, max(DT_EVENT) FILTER (WHERE ERROR_INF = 'Oper. com Sucesso') AS last_success_at,
             first(IMEI ORDER BY DT_EVENT DESC, IMEI) FILTER (WHERE IMEI IS NOT NULL) AS last_device FROM k GROUP BY ALL)
SELECT case_id, uid, dat_ref, reported_at, coalesce(logins, 0), coalesce(devices, 0), last_login_at, last_success_at,
       last_device, coalesce(flagged_days, 0)
FROM r LEFT JOIN g USING (case_id, uid, dat_ref, reported_at) LEFT JOIN d USING (case_id, uid, dat_ref, reported_at)
"""

TIME_TO_REPORT_SQL = """
WITH alerts AS (""" + STREAMING_RISK_ALERTS_SQL + """),
e AS (SELECT uid, dat_ref, min(reported_at) AS ended FROM takeover_cases GROUP BY ALL),
a AS (SELECT CAST(floor((epoch_us(coalesce(ended, (SELECT max(reported_at) FROM takeover_cases))) - epoch_us(alert_at))
                        / 3600000000) AS BIGINT) AS hours, ended IS NOT NULL AS reported
      FROM alerts LEFT JOIN e ON e.uid = alerts.UID AND e.dat_ref = alerts.DAT_REF
      WHERE alert_at <= coalesce(ended, (SELECT max(reported_at) FROM takeover_cases))),
h AS (SELECT hours, count(*) FILTER (WHERE reported) AS reports,
             (SELECT count(*) FROM a x WHERE x.hours >= a.hours) AS at_risk FROM a GROUP BY hours)
SELECT hours, at_risk, reports, product(1 - reports / at_risk) OVER (ORDER BY hours) AS open_share FROM h WHERE reports > 0
"""
