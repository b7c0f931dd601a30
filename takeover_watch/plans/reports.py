"""Report jobs over the stored silver, bronze and case tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from takeover_watch.operators import cases as C
from takeover_watch.operators import reports as R
from takeover_watch.sources.tables import read_table


def _silver(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "login_access_silver")


def app_version_mix(spark: SparkSession, base: str) -> DataFrame:
    return R.app_version_mix(_silver(spark, base))


def error_rate_by_segment(spark: SparkSession, base: str) -> DataFrame:
    return R.error_rate_by_segment(_silver(spark, base))


def hourly_login_volume(spark: SparkSession, base: str) -> DataFrame:
    return R.hourly_login_volume(_silver(spark, base))


def daily_risk_summary(spark: SparkSession, base: str) -> DataFrame:
    return R.daily_risk_summary(_silver(spark, base))


def risk_rules_fired(spark: SparkSession, base: str) -> DataFrame:
    return R.risk_rules_fired(_silver(spark, base))


def flagged_accounts_report(spark: SparkSession, base: str) -> DataFrame:
    return R.flagged_accounts_report(_silver(spark, base))


def threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    return R.threshold_sweep(_silver(spark, base))


def top_attempt_accounts(spark: SparkSession, base: str) -> DataFrame:
    return R.top_attempt_accounts(_silver(spark, base))


def user_flag_history(spark: SparkSession, base: str) -> DataFrame:
    return R.user_flag_history(_silver(spark, base))


def consecutive_flag_days(spark: SparkSession, base: str) -> DataFrame:
    return R.consecutive_flag_days(_silver(spark, base))


def shared_devices(spark: SparkSession, base: str) -> DataFrame:
    return R.shared_devices(_silver(spark, base))


def shared_ips(spark: SparkSession, base: str) -> DataFrame:
    return R.shared_ips(_silver(spark, base))


def attempts_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return R.attempts_quantiles(_silver(spark, base))


def approx_daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    return R.approx_daily_active_users(_silver(spark, base))


def heavy_hitter_accounts(spark: SparkSession, base: str) -> DataFrame:
    return R.heavy_hitter_accounts(read_table(spark, base, "login_access_bronze"))


def takeover_case_latest(spark: SparkSession, base: str) -> DataFrame:
    out = C.latest_case_versions(read_table(spark, base, "takeover_cases"))
    return out.select("case_id", "uid", "dat_ref", "confirmed", "reported_at", "channel", "note",
                      "versions")


def rule_precision_vs_cases(spark: SparkSession, base: str) -> DataFrame:
    return C.rule_precision_vs_cases(_silver(spark, base), read_table(spark, base, "takeover_cases"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_FEATURES = """
WITH f AS (
  SELECT UID, DAT_REF, count(*) AS a,
         count(*) FILTER (WHERE ERROR_INF = 'Oper. com Sucesso') AS s,
         count(DISTINCT IMEI) AS d, count(DISTINCT PASSWORD) AS p,
         count(DISTINCT IMEI) FILTER (WHERE TRANSACTION) AS t,
         count(DISTINCT (LATITUDE, LONGITUDE)) FILTER (WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL) AS l,
         min(DT_EVENT) AS first_seen, max(DT_EVENT) AS last_seen
  FROM login_access_silver GROUP BY UID, DAT_REF),
ff AS (SELECT *, (a > 50 OR t > 4 OR p > 4 OR l > 100) AS flagged FROM f)
"""

APP_VERSION_MIX_SQL = """
WITH g AS (SELECT DAT_REF, APP_VERSION, count(*) AS logins, count(DISTINCT UID) AS users
           FROM login_access_silver GROUP BY DAT_REF, APP_VERSION),
d AS (SELECT DAT_REF, count(*) AS n FROM login_access_silver GROUP BY DAT_REF),
m AS (SELECT DAT_REF, UID FROM login_access_silver
      WHERE UID IS NOT NULL AND APP_VERSION IS NOT NULL
      GROUP BY DAT_REF, UID HAVING count(DISTINCT APP_VERSION) >= 2),
mv AS (SELECT s.DAT_REF, s.APP_VERSION, count(DISTINCT s.UID) AS mu
       FROM login_access_silver s JOIN m ON s.DAT_REF = m.DAT_REF AND s.UID = m.UID
       GROUP BY s.DAT_REF, s.APP_VERSION)
SELECT g.DAT_REF, g.APP_VERSION, g.logins, g.users, g.logins / d.n AS login_share,
       coalesce(mv.mu, 0) AS multi_version_users
FROM g JOIN d ON g.DAT_REF = d.DAT_REF
LEFT JOIN mv ON mv.DAT_REF = g.DAT_REF AND mv.APP_VERSION IS NOT DISTINCT FROM g.APP_VERSION
"""

ERROR_RATE_BY_SEGMENT_SQL = """
SELECT DAT_REF, NETWORK, APP_VERSION, count(*) AS attempts,
       count(*) FILTER (WHERE ERROR_INF = 'Senha incorreta') AS wrong_password,
       count(*) FILTER (WHERE ERROR_INF = 'Usuário não encontrado') AS unknown_user,
       count(*) FILTER (WHERE ERROR_INF IS NULL) AS unlabelled,
       (count(*) FILTER (WHERE ERROR_INF IN ('Senha incorreta', 'Usuário não encontrado'))) / count(*) AS failure_rate
FROM login_access_silver GROUP BY DAT_REF, NETWORK, APP_VERSION
"""

HOURLY_LOGIN_VOLUME_SQL = """
WITH r AS (SELECT time_bucket(INTERVAL 1 HOUR, DT_EVENT) AS hour_start, * FROM login_access_silver),
t AS (SELECT hour_start, count(*) AS logins,
             count(*) FILTER (WHERE ERROR_INF = 'Oper. com Sucesso') AS successes,
             count(DISTINCT UID) AS users, count(DISTINCT IMEI) AS devices
      FROM r GROUP BY hour_start),
u AS (SELECT hour_start, max(n) AS top_rows
      FROM (SELECT hour_start, UID, count(*) AS n FROM r WHERE UID IS NOT NULL GROUP BY hour_start, UID)
      GROUP BY hour_start)
SELECT t.hour_start, logins, successes, users, devices, top_rows / logins AS hot_share
FROM t LEFT JOIN u ON t.hour_start = u.hour_start
"""

DAILY_RISK_SUMMARY_SQL = _FEATURES + """
SELECT DAT_REF, count(*) AS users, CAST(sum(a) AS BIGINT) AS attempts, CAST(sum(s) AS BIGINT) AS successes,
       count(*) FILTER (WHERE flagged) AS flagged,
       count(*) FILTER (WHERE a > 50) AS hits_attempts, count(*) FILTER (WHERE t > 4) AS hits_devices,
       count(*) FILTER (WHERE p > 4) AS hits_passwords, count(*) FILTER (WHERE l > 100) AS hits_locations,
       CAST(coalesce(sum(a) FILTER (WHERE UID IS NULL), 0) AS BIGINT) AS null_uid_attempts
FROM ff GROUP BY DAT_REF
"""

RISK_RULES_FIRED_SQL = _FEATURES + """
SELECT UID, DAT_REF, CAST(a AS INTEGER) AS attempts, CAST(t AS INTEGER) AS transaction_devices,
       CAST(p AS INTEGER) AS passwords, CAST(l AS INTEGER) AS locations,
       a > 50 AS rule_attempts, t > 4 AS rule_devices, p > 4 AS rule_passwords, l > 100 AS rule_locations,
       CAST(CASE WHEN flagged THEN 1 ELSE 0 END AS INTEGER) AS RISK_FLAG
FROM ff
"""

FLAGGED_ACCOUNTS_REPORT_SQL = _FEATURES + """
SELECT DAT_REF, UID, CAST(a AS INTEGER) AS ATTEMPT_ACCESS, CAST(s AS INTEGER) AS SUCCESS_ACCESS,
       CAST(d AS INTEGER) AS DEVICES, CAST(p AS INTEGER) AS PASSWORDS,
       CAST(t AS INTEGER) AS TRANSACTIONS_DEVICES, CAST(l AS INTEGER) AS LOCATIONS,
       list_filter([CASE WHEN a > 50 THEN 'attempts' END, CASE WHEN t > 4 THEN 'transaction_devices' END,
                    CASE WHEN p > 4 THEN 'passwords' END, CASE WHEN l > 100 THEN 'locations' END],
                   lambda x: x IS NOT NULL) AS rules,
       first_seen, last_seen
FROM ff WHERE flagged
"""

THRESHOLD_SWEEP_SQL = _FEATURES + """
, grid AS (SELECT a_t, d_t, p_t FROM (VALUES (20), (30), (40), (50)) AS x(a_t),
                                   (VALUES (2), (3), (4)) AS y(d_t), (VALUES (2), (3), (4)) AS z(p_t))
SELECT DAT_REF, CAST(a_t AS INTEGER) AS attempts_threshold, CAST(d_t AS INTEGER) AS devices_threshold,
       CAST(p_t AS INTEGER) AS passwords_threshold,
       count(*) FILTER (WHERE a > a_t OR t > d_t OR p > p_t OR l > 100) AS flagged, count(*) AS groups
FROM ff, grid GROUP BY DAT_REF, a_t, d_t, p_t
"""

TOP_ATTEMPT_ACCOUNTS_SQL = """
WITH g AS (SELECT DAT_REF, UID, count(*) AS attempts,
                  count(*) FILTER (WHERE ERROR_INF IN ('Senha incorreta', 'Usuário não encontrado')) AS failures,
                  count(DISTINCT IMEI) AS devices
           FROM login_access_silver WHERE UID IS NOT NULL GROUP BY DAT_REF, UID),
r AS (SELECT *, row_number() OVER (PARTITION BY DAT_REF ORDER BY attempts DESC, UID ASC) AS rnk FROM g)
SELECT DAT_REF, CAST(rnk AS INTEGER) AS rank, UID, attempts, failures, devices FROM r WHERE rnk <= 10
"""

USER_FLAG_HISTORY_SQL = _FEATURES + """
SELECT UID, CAST(count(*) AS INTEGER) AS active_days, CAST(count(*) FILTER (WHERE flagged) AS INTEGER) AS flagged_days,
       min(DAT_REF) FILTER (WHERE flagged) AS first_flagged, max(DAT_REF) FILTER (WHERE flagged) AS last_flagged,
       CAST(sum(a) AS BIGINT) AS attempts
FROM ff WHERE UID IS NOT NULL GROUP BY UID
"""

CONSECUTIVE_FLAG_DAYS_SQL = _FEATURES + """
, fl AS (SELECT UID, DAT_REF, CAST(DAT_REF AS DATE) AS d FROM ff WHERE flagged AND UID IS NOT NULL),
runs AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY UID ORDER BY d) AS INTEGER) AS grp FROM fl)
SELECT UID, min(DAT_REF) AS first_day, max(DAT_REF) AS last_day, CAST(count(*) AS INTEGER) AS days
FROM runs GROUP BY UID, grp HAVING count(*) >= 2
"""

SHARED_DEVICES_SQL = """
SELECT DAT_REF, IMEI, count(DISTINCT UID) AS accounts, count(*) AS attempts,
       count(*) FILTER (WHERE ERROR_INF = 'Oper. com Sucesso') AS successes, count(DISTINCT NETWORK) AS networks
FROM login_access_silver WHERE IMEI IS NOT NULL AND UID IS NOT NULL
GROUP BY DAT_REF, IMEI HAVING count(DISTINCT UID) >= 3
"""

SHARED_IPS_SQL = """
SELECT DAT_REF, IP, count(DISTINCT UID) AS accounts, count(*) AS attempts,
       count(*) FILTER (WHERE ERROR_INF IN ('Senha incorreta', 'Usuário não encontrado')) AS failures,
       count(DISTINCT IMEI) AS devices
FROM login_access_silver WHERE IP IS NOT NULL AND UID IS NOT NULL
GROUP BY DAT_REF, IP HAVING count(DISTINCT UID) >= 3
"""

TAKEOVER_CASE_LATEST_SQL = """
SELECT case_id, uid, dat_ref, confirmed, reported_at, channel, note, CAST(versions AS INTEGER) AS versions
FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY reported_at DESC, confirmed DESC,
                                   channel ASC, note ASC NULLS FIRST) AS rn,
             count(*) OVER (PARTITION BY case_id) AS versions
      FROM takeover_cases)
WHERE rn = 1
"""

RULE_PRECISION_VS_CASES_SQL = """
WITH v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY reported_at DESC,
                                                       confirmed DESC) AS rn FROM takeover_cases) WHERE rn = 1),
pairs AS (SELECT uid, dat_ref, max(confirmed) = 1 AS positive FROM v GROUP BY uid, dat_ref),
f AS (SELECT UID, DAT_REF, count(*) AS a, count(DISTINCT PASSWORD) AS p,
             count(DISTINCT IMEI) FILTER (WHERE TRANSACTION) AS t,
             count(DISTINCT (LATITUDE, LONGITUDE)) FILTER (WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL) AS l
      FROM login_access_silver GROUP BY UID, DAT_REF),
s AS (SELECT pairs.*, coalesce(a > 50 OR t > 4 OR p > 4 OR l > 100, false) AS flagged
      FROM pairs LEFT JOIN f ON f.UID = pairs.uid AND f.DAT_REF = pairs.dat_ref),
d AS (SELECT dat_ref, count(*) AS labelled, count(*) FILTER (WHERE positive) AS positives,
             count(*) FILTER (WHERE positive AND flagged) AS flagged_positives,
             count(*) FILTER (WHERE NOT positive AND flagged) AS flagged_negatives
      FROM s GROUP BY dat_ref)
SELECT *, CASE WHEN flagged_positives + flagged_negatives > 0
               THEN flagged_positives / (flagged_positives + flagged_negatives) END AS precision,
          CASE WHEN positives > 0 THEN flagged_positives / positives END AS recall
FROM d
"""

DEVICE_PROFILE_MISMATCH_SQL = """
SELECT s.DAT_REF, s.PHONE_BRAND, s.OPERAT_SYSTEM, count(*) AS logins, count(DISTINCT s.UID) AS accounts
FROM login_access_silver s
WHERE s.PHONE_BRAND IS NOT NULL AND s.OPERAT_SYSTEM IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM phone_models p WHERE p.brand = s.PHONE_BRAND AND p.os_version = s.OPERAT_SYSTEM)
GROUP BY s.DAT_REF, s.PHONE_BRAND, s.OPERAT_SYSTEM
"""


def device_profile_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return R.device_profile_mismatch(_silver(spark, base), read_table(spark, base, "phone_models"))


RULE_PRECISION_BY_RULE_SQL = """
WITH v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY reported_at DESC,
                                                       confirmed DESC, channel ASC, note ASC NULLS FIRST) AS rn
                          FROM takeover_cases) WHERE rn = 1),
pairs AS (SELECT uid, dat_ref, max(confirmed) = 1 AS positive FROM v GROUP BY uid, dat_ref),
f AS (SELECT UID, DAT_REF, count(*) AS a, count(DISTINCT PASSWORD) AS p,
             count(DISTINCT IMEI) FILTER (WHERE TRANSACTION) AS t,
             count(DISTINCT (LATITUDE, LONGITUDE)) FILTER (WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL) AS l
      FROM login_access_silver GROUP BY UID, DAT_REF),
s AS (SELECT pairs.*, coalesce(a > 50, false) AS r1, coalesce(t > 4, false) AS r2,
             coalesce(p > 4, false) AS r3, coalesce(l > 100, false) AS r4
      FROM pairs LEFT JOIN f ON f.UID = pairs.uid AND f.DAT_REF = pairs.dat_ref),
r AS (SELECT dat_ref, positive, 'attempts' AS rule, r1 AS hit FROM s
      UNION ALL SELECT dat_ref, positive, 'transaction_devices', r2 FROM s
      UNION ALL SELECT dat_ref, positive, 'passwords', r3 FROM s
      UNION ALL SELECT dat_ref, positive, 'locations', r4 FROM s),
d AS (SELECT dat_ref, rule, count(*) AS labelled, count(*) FILTER (WHERE positive) AS positives,
             count(*) FILTER (WHERE positive AND hit) AS flagged_positives,
             count(*) FILTER (WHERE NOT positive AND hit) AS flagged_negatives
      FROM r GROUP BY dat_ref, rule)
SELECT *, CASE WHEN flagged_positives + flagged_negatives > 0
               THEN flagged_positives / (flagged_positives + flagged_negatives) END AS precision,
          CASE WHEN positives > 0 THEN flagged_positives / positives END AS recall
FROM d
"""


def rule_precision_by_rule(spark: SparkSession, base: str) -> DataFrame:
    return C.rule_precision_by_rule(_silver(spark, base), read_table(spark, base, "takeover_cases"))


def alert_case_lead_time(spark: SparkSession, base: str) -> DataFrame:
    return C.alert_case_lead_time(_silver(spark, base), read_table(spark, base, "takeover_cases"))


DEVICE_REUSE_AFTER_TAKEOVER_SQL = """
WITH v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY reported_at DESC,
                                                       confirmed DESC, channel ASC, note ASC NULLS FIRST) AS rn
                          FROM takeover_cases) WHERE rn = 1 AND confirmed = 1),
r AS (SELECT UID, DAT_REF, IMEI FROM login_access_silver WHERE UID IS NOT NULL AND IMEI IS NOT NULL),
taken AS (SELECT DISTINCT r.UID AS victim, r.DAT_REF AS takeover_day, r.IMEI
          FROM r JOIN (SELECT DISTINCT uid, dat_ref FROM v) p ON r.UID = p.uid AND r.DAT_REF = p.dat_ref)
SELECT t.victim, t.takeover_day, t.IMEI, count(DISTINCT r.UID) AS other_accounts,
       min(r.DAT_REF) AS first_reuse_day, count(*) AS reuse_logins
FROM taken t JOIN r ON r.IMEI = t.IMEI AND r.UID <> t.victim AND r.DAT_REF > t.takeover_day
GROUP BY t.victim, t.takeover_day, t.IMEI
"""


def device_reuse_after_takeover(spark: SparkSession, base: str) -> DataFrame:
    return C.device_reuse_after_takeover(_silver(spark, base), read_table(spark, base, "takeover_cases"))
