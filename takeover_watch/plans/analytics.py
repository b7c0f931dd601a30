"""Analytics jobs over the stored tables: behaviour signals, places, rings, broker telemetry, audits.

Each function takes ``(spark, base)``, ``base`` being the folder holding the
stored tables, and returns its report as a DataFrame. The SQL constants below
state the same reports in DuckDB over the same tables (registered as views
under their names); the tests compare both.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from takeover_watch.operators import audit as A
from takeover_watch.operators import behaviour as B
from takeover_watch.operators import places as PL
from takeover_watch.operators import reports as R
from takeover_watch.operators import rings as RG
from takeover_watch.operators import scoring as S
from takeover_watch.operators import signs as SG
from takeover_watch.operators import telemetry as T
from takeover_watch.sources.tables import read_table
from takeover_watch.workspace import new_run_folder, owner_only_folder, restrict_to_owner


def _silver(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "login_access_silver")


def new_device_logins(spark: SparkSession, base: str) -> DataFrame:
    return B.new_device_logins(_silver(spark, base))


def failed_login_bursts(spark: SparkSession, base: str) -> DataFrame:
    return B.failed_login_bursts(_silver(spark, base))


def success_after_failures(spark: SparkSession, base: str) -> DataFrame:
    return B.success_after_failures(_silver(spark, base))


def version_downgrade_logins(spark: SparkSession, base: str) -> DataFrame:
    return B.version_downgrade_logins(_silver(spark, base))


def password_spray_sources(spark: SparkSession, base: str) -> DataFrame:
    return B.password_spray_sources(_silver(spark, base))


def carrier_switch_logins(spark: SparkSession, base: str) -> DataFrame:
    return B.carrier_switch_logins(_silver(spark, base))


def login_sessions(spark: SparkSession, base: str) -> DataFrame:
    return B.login_sessions(_silver(spark, base))


def session_risk_flags(spark: SparkSession, base: str) -> DataFrame:
    """Risk flags per login session over the daily and the overnight logins."""
    return B.session_risk_flags(_silver(spark, base).unionByName(read_table(spark, base, "login_access_overnight")))


def new_device_success_rate(spark: SparkSession, base: str) -> DataFrame:
    """Whether logins from unfamiliar devices succeed more or less often than others, per day."""
    return B.new_device_success_rate(_silver(spark, base))


def takeover_warning_signs(spark: SparkSession, base: str) -> DataFrame:
    """Every warning sign of a takeover as a count, per account and day."""
    return SG.takeover_warning_signs(_silver(spark, base), read_table(spark, base, "city_clusters"))


def device_transaction_state(spark: SparkSession, base: str) -> DataFrame:
    """Which devices of an account may make transactions now, and since when."""
    return SG.device_transaction_state(_silver(spark, base))


def lost_message_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Broker offsets never stored: messages that expired before they were read."""
    return A.lost_message_ranges(read_table(spark, base, "login_messages"))


def impossible_travel(spark: SparkSession, base: str) -> DataFrame:
    return B.impossible_travel(_silver(spark, base))


def user_rolling_7day_features(spark: SparkSession, base: str) -> DataFrame:
    return B.user_rolling_7day_features(_silver(spark, base))


def approx_user_day_features(spark: SparkSession, base: str) -> DataFrame:
    return R.approx_user_day_features(_silver(spark, base))


def login_city_counts(spark: SparkSession, base: str) -> DataFrame:
    return PL.login_city_counts(_silver(spark, base), read_table(spark, base, "city_clusters"))


def unfamiliar_city_logins(spark: SparkSession, base: str) -> DataFrame:
    return PL.unfamiliar_city_logins(_silver(spark, base), read_table(spark, base, "city_clusters"))


def flagged_day_timeline(spark: SparkSession, base: str) -> DataFrame:
    return PL.flagged_day_timeline(_silver(spark, base), read_table(spark, base, "city_clusters"))


def location_clusters(spark: SparkSession, base: str) -> DataFrame:
    return PL.location_clusters(_silver(spark, base), read_table(spark, base, "city_clusters"))


def device_account_components(spark: SparkSession, base: str) -> DataFrame:
    return RG.device_account_components(_silver(spark, base))


def address_account_components(spark: SparkSession, base: str) -> DataFrame:
    return RG.address_account_components(_silver(spark, base))


def message_throughput(spark: SparkSession, base: str) -> DataFrame:
    return T.message_throughput(read_table(spark, base, "broker_metrics"))


def broker_peak_load(spark: SparkSession, base: str) -> DataFrame:
    return T.broker_peak_load(read_table(spark, base, "broker_metrics"))


def consumer_backlog(spark: SparkSession, base: str) -> DataFrame:
    return T.consumer_backlog(read_table(spark, base, "broker_metrics"))


def payload_parse_audit(spark: SparkSession, base: str) -> DataFrame:
    return A.payload_parse_audit(read_table(spark, base, "login_messages"))


def payload_schema_drift(spark: SparkSession, base: str) -> DataFrame:
    return A.payload_schema_drift(read_table(spark, base, "login_messages"))


def late_arrivals_report(spark: SparkSession, base: str) -> DataFrame:
    return A.late_arrivals_report(read_table(spark, base, "login_messages"))


def ingest_latency_profile(spark: SparkSession, base: str) -> DataFrame:
    return A.ingest_latency_profile(read_table(spark, base, "login_messages"))


def bronze_duplicate_report(spark: SparkSession, base: str) -> DataFrame:
    return A.bronze_duplicate_report(read_table(spark, base, "login_access_bronze"))


def data_quality_profile(spark: SparkSession, base: str) -> DataFrame:
    return A.data_quality_profile(read_table(spark, base, "login_access_bronze"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DISTINCT_METRICS = "(SELECT DISTINCT * FROM broker_metrics WHERE metric IN ({names}))"

MESSAGE_THROUGHPUT_SQL = """
SELECT to_timestamp((epoch_us(sample_at) // 300000000) * 300) AS bucket_start, metric,
       sum(value) AS total, count(*) AS samples
FROM (SELECT DISTINCT * FROM broker_metrics
      WHERE metric IN ('IncomingRequests', 'IncomingMessages', 'OutgoingMessages')
        AND sample_at >= TIMESTAMPTZ '2024-11-01 00:00:00+00' AND sample_at < TIMESTAMPTZ '2024-11-15 00:00:00+00')
GROUP BY 1, 2
"""

BROKER_PEAK_LOAD_SQL = """
WITH m AS (SELECT entity, sample_at, sum(value) AS t
           FROM """ + _DISTINCT_METRICS.format(names="'IncomingMessages'") + """
           WHERE value IS NOT NULL GROUP BY entity, sample_at)
SELECT strftime(sample_at, '%Y-%m-%d') AS day, entity,
       first(sample_at ORDER BY t DESC, sample_at ASC) AS peak_minute, max(t) AS peak_value,
       sum(t) AS day_total, count(*) AS minutes
FROM m GROUP BY 1, 2
"""

CONSUMER_BACKLOG_SQL = """
WITH m AS (SELECT entity, sample_at,
                  sum(CASE WHEN metric = 'IncomingMessages' THEN coalesce(value, 0) ELSE 0 END) AS incoming,
                  sum(CASE WHEN metric = 'OutgoingMessages' THEN coalesce(value, 0) ELSE 0 END) AS outgoing
           FROM """ + _DISTINCT_METRICS.format(names="'IncomingMessages', 'OutgoingMessages'") + """
           GROUP BY entity, sample_at)
SELECT entity, sample_at, incoming, outgoing,
       sum(incoming - outgoing) OVER (PARTITION BY entity ORDER BY sample_at ROWS UNBOUNDED PRECEDING) AS backlog
FROM m
"""

NEW_DEVICE_LOGINS_SQL = """
WITH r AS (SELECT * FROM login_access_silver WHERE UID IS NOT NULL AND IMEI IS NOT NULL),
fd AS (SELECT UID, IMEI, min(DAT_REF) AS first_day FROM r GROUP BY UID, IMEI)
SELECT r.UID, r.DAT_REF, CAST(count(DISTINCT r.IMEI) AS INTEGER) AS devices,
       CAST(count(DISTINCT r.IMEI) FILTER (WHERE r.DAT_REF = fd.first_day) AS INTEGER) AS new_devices,
       count(*) FILTER (WHERE r.DAT_REF = fd.first_day) AS new_device_logins,
       count(*) FILTER (WHERE r.DAT_REF = fd.first_day AND r.ERROR_INF = 'Oper. com Sucesso') AS new_device_successes
FROM r JOIN fd ON r.UID = fd.UID AND r.IMEI = fd.IMEI
GROUP BY r.UID, r.DAT_REF
"""

FAILED_LOGIN_BURSTS_SQL = """
WITH f AS (SELECT UID, DAT_REF, epoch(DT_EVENT) AS s FROM login_access_silver
           WHERE UID IS NOT NULL AND ERROR_INF = 'Senha incorreta'),
b AS (SELECT *, count(*) OVER (PARTITION BY UID ORDER BY s RANGE BETWEEN 600 PRECEDING AND CURRENT ROW) AS burst
      FROM f)
SELECT UID, DAT_REF, CAST(max(burst) AS INTEGER) AS max_burst,
       to_timestamp(min(s) FILTER (WHERE burst >= 5)) AS first_burst_at, count(*) AS failures
FROM b GROUP BY UID, DAT_REF HAVING max(burst) >= 5
"""

SUCCESS_AFTER_FAILURES_SQL = """
WITH r AS (SELECT UID, DAT_REF, IMEI, ERROR_INF, epoch(DT_EVENT) AS s FROM login_access_silver
           WHERE UID IS NOT NULL),
su AS (SELECT * FROM r WHERE ERROR_INF = 'Oper. com Sucesso'),
fa AS (SELECT * FROM r WHERE ERROR_INF = 'Senha incorreta'),
x AS (SELECT su.UID, su.DAT_REF, su.s, su.IMEI,
             (SELECT count(*) FROM fa WHERE fa.UID = su.UID AND fa.s >= su.s - 1800 AND fa.s < su.s) AS n,
             (SELECT bool_or(fa.IMEI = su.IMEI) FROM fa
              WHERE fa.UID = su.UID AND fa.s >= su.s - 1800 AND fa.s < su.s) AS seen
      FROM su)
SELECT UID, DAT_REF, to_timestamp(s) AS success_at, CAST(n AS INTEGER) AS failures_before, IMEI,
       coalesce(seen, false) AS seen_device
FROM x WHERE n >= 3
"""

_LOCATED = r"""
SELECT *, TRY_CAST(regexp_extract(LATITUDE, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) AS lat,
          TRY_CAST(regexp_extract(LONGITUDE, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) AS lon
FROM login_access_silver
WHERE regexp_full_match(LATITUDE, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
  AND regexp_full_match(LONGITUDE, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
"""


def _haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (f"2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) "
            f"+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))")


IMPOSSIBLE_TRAVEL_SQL = """
WITH l AS (SELECT * FROM (""" + _LOCATED + """) WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND UID IS NOT NULL),
p AS (SELECT UID, DT_EVENT, lat, lon FROM (
        SELECT *, row_number() OVER (PARTITION BY UID, DT_EVENT ORDER BY lat, lon) AS rn FROM l) WHERE rn = 1),
q AS (SELECT UID, DT_EVENT AS to_at, lat, lon,
             lag(DT_EVENT) OVER w AS from_at, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
      FROM p WINDOW w AS (PARTITION BY UID ORDER BY DT_EVENT)),
d AS (SELECT UID, from_at, to_at, """ + _haversine("plat", "plon", "lat", "lon") + """ AS distance_km,
             (epoch(to_at) - epoch(from_at)) / 3600.0 AS hours
      FROM q WHERE from_at IS NOT NULL)
SELECT UID, from_at, to_at, distance_km, distance_km / hours AS speed_kmh FROM d WHERE distance_km / hours > 900
"""

USER_ROLLING_7DAY_FEATURES_SQL = """
WITH r AS (SELECT *, CAST(DAT_REF AS DATE) AS d FROM login_access_silver WHERE UID IS NOT NULL),
a AS (SELECT DISTINCT UID, DAT_REF, d FROM r)
SELECT a.UID, a.DAT_REF, count(*) AS attempts_7d,
       count(*) FILTER (WHERE r.ERROR_INF = 'Oper. com Sucesso') AS successes_7d,
       count(DISTINCT r.IMEI) AS devices_7d, count(DISTINCT r.PASSWORD) AS passwords_7d,
       count(DISTINCT r.NETWORK) AS networks_7d, CAST(count(DISTINCT r.DAT_REF) AS INTEGER) AS active_days_7d
FROM a JOIN r ON r.UID = a.UID AND r.d BETWEEN a.d - 6 AND a.d
GROUP BY a.UID, a.DAT_REF
"""

LOGIN_CITY_COUNTS_SQL = """
WITH l AS (SELECT row_number() OVER () AS rid, * FROM (""" + _LOCATED + """) WHERE abs(lat) <= 90 AND abs(lon) <= 180),
d AS (SELECT l.rid, l.DAT_REF, l.UID, c.city_name, c.std_dev,
             """ + _haversine("l.lat", "l.lon", "c.lat", "c.lon") + """ AS dist
      FROM l CROSS JOIN city_clusters c),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY dist, city_name) AS rn FROM d)
      WHERE rn = 1)
SELECT DAT_REF, city_name, count(*) AS logins, count(DISTINCT UID) AS users, avg(dist) AS mean_distance_km,
       count(*) FILTER (WHERE dist > 3 * std_dev * 111.195) AS outside_3sd
FROM b GROUP BY DAT_REF, city_name
"""

UNFAMILIAR_CITY_LOGINS_SQL = """
WITH l AS (SELECT row_number() OVER () AS rid, * FROM (""" + _LOCATED + """)
           WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND UID IS NOT NULL),
d AS (SELECT l.rid, l.UID, l.DAT_REF, l.ERROR_INF, c.city_name,
             """ + _haversine("l.lat", "l.lon", "c.lat", "c.lon") + """ AS dist
      FROM l CROSS JOIN city_clusters c),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY dist, city_name) AS rn FROM d)
      WHERE rn = 1),
fd AS (SELECT UID, city_name, min(DAT_REF) AS first_day FROM r GROUP BY UID, city_name)
SELECT r.UID, r.DAT_REF, CAST(count(DISTINCT r.city_name) AS INTEGER) AS cities,
       CAST(count(DISTINCT r.city_name) FILTER (WHERE r.DAT_REF = fd.first_day) AS INTEGER) AS new_cities,
       count(*) FILTER (WHERE r.DAT_REF = fd.first_day) AS new_city_logins,
       count(*) FILTER (WHERE r.DAT_REF = fd.first_day AND r.ERROR_INF = 'Oper. com Sucesso') AS new_city_successes
FROM r JOIN fd ON r.UID = fd.UID AND r.city_name = fd.city_name
GROUP BY r.UID, r.DAT_REF
"""

VERSION_DOWNGRADE_LOGINS_SQL = r"""
WITH r AS (SELECT UID, DAT_REF, epoch(DT_EVENT) AS s,
                  list_transform(string_split(APP_VERSION, '.'), lambda x: CAST(x AS INTEGER)) AS v
           FROM login_access_silver
           WHERE UID IS NOT NULL AND regexp_full_match(APP_VERSION, '[0-9]{1,9}\.[0-9]{1,9}\.[0-9]{1,9}')),
p AS (SELECT UID, s, max(v) AS vmax FROM r GROUP BY UID, s),
b AS (SELECT UID, s, max(vmax) OVER (PARTITION BY UID ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS before FROM p),
d AS (SELECT r.*, b.before FROM r JOIN b ON r.UID = b.UID AND r.s = b.s WHERE r.v < b.before)
SELECT UID, DAT_REF, count(*) AS downgraded_logins, to_timestamp(min(s)) AS first_downgrade_at,
       array_to_string(first(before ORDER BY s, v), '.') AS version_before,
       array_to_string(first(v ORDER BY s, v), '.') AS version_after
FROM d GROUP BY UID, DAT_REF
"""

PASSWORD_SPRAY_SOURCES_SQL = """
SELECT DAT_REF, to_timestamp((epoch(DT_EVENT)::BIGINT // 3600) * 3600) AS hour_start, IP, PASSWORD,
       count(DISTINCT UID) AS accounts, count(*) AS attempts,
       count(*) FILTER (WHERE ERROR_INF = 'Senha incorreta') AS wrong_passwords
FROM login_access_silver
WHERE IP IS NOT NULL AND PASSWORD IS NOT NULL AND UID IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT UID) >= 3
"""

CARRIER_SWITCH_LOGINS_SQL = """
WITH p AS (SELECT UID, epoch(DT_EVENT) AS s, min(NETWORK) AS network FROM login_access_silver
           WHERE UID IS NOT NULL AND NETWORK IS NOT NULL GROUP BY UID, s),
q AS (SELECT *, lag(s) OVER w AS ps, lag(network) OVER w AS pn FROM p WINDOW w AS (PARTITION BY UID ORDER BY s))
SELECT UID, to_timestamp(ps) AS from_at, to_timestamp(s) AS to_at, pn AS from_network, network AS to_network
FROM q WHERE ps IS NOT NULL AND pn <> network AND s - ps <= 600
"""

LOGIN_SESSIONS_SQL = """
WITH r AS (SELECT *, epoch(DT_EVENT) AS s FROM login_access_silver WHERE UID IS NOT NULL),
secs AS (SELECT DISTINCT UID, s FROM r),
st AS (SELECT UID, s, CASE WHEN lag(s) OVER (PARTITION BY UID ORDER BY s) IS NULL
                            OR s - lag(s) OVER (PARTITION BY UID ORDER BY s) > 1800 THEN 1 ELSE 0 END AS start
       FROM secs),
num AS (SELECT UID, s, sum(start) OVER (PARTITION BY UID ORDER BY s ROWS UNBOUNDED PRECEDING) AS session FROM st)
SELECT r.UID, CAST(num.session AS BIGINT) AS session, to_timestamp(min(r.s)) AS session_start,
       to_timestamp(max(r.s)) AS session_end, count(*) AS logins, count(DISTINCT r.IMEI) AS devices,
       count(DISTINCT r.IP) AS addresses, count(*) FILTER (WHERE r.ERROR_INF = 'Senha incorreta') AS wrong_passwords
FROM r JOIN num ON r.UID = num.UID AND r.s = num.s
GROUP BY r.UID, num.session
"""

DEVICE_ACCOUNT_COMPONENTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT UID, IMEI FROM login_access_silver WHERE UID IS NOT NULL AND IMEI IS NOT NULL),
adj AS (SELECT DISTINCT a.UID AS u, b.UID AS v FROM e a JOIN e b ON a.IMEI = b.IMEI),
reach(u, v) AS (SELECT u, v FROM adj UNION SELECT reach.u, adj.v FROM reach JOIN adj ON reach.v = adj.u),
comp AS (SELECT u AS UID, min(v) AS component FROM reach GROUP BY u),
sz AS (SELECT component, count(*) AS accounts FROM comp GROUP BY component),
dv AS (SELECT comp.component, count(DISTINCT e.IMEI) AS devices FROM comp JOIN e ON e.UID = comp.UID
       GROUP BY comp.component)
SELECT comp.UID, comp.component, sz.accounts, dv.devices
FROM comp JOIN sz USING (component) JOIN dv USING (component) WHERE sz.accounts >= 2
"""

FLAGGED_DAY_TIMELINE_SQL = """
WITH f AS (SELECT UID, DAT_REF, count(*) AS a, count(DISTINCT PASSWORD) AS p,
                  count(DISTINCT IMEI) FILTER (WHERE TRANSACTION) AS t,
                  count(DISTINCT (LATITUDE, LONGITUDE)) FILTER (WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL) AS l
           FROM login_access_silver WHERE UID IS NOT NULL GROUP BY UID, DAT_REF),
fl AS (SELECT UID, DAT_REF FROM f WHERE a > 50 OR t > 4 OR p > 4 OR l > 100),
r AS (SELECT s.* FROM login_access_silver s JOIN fl ON s.UID = fl.UID AND s.DAT_REF = fl.DAT_REF),
lr AS (SELECT row_number() OVER () AS rid, * FROM (""" + _LOCATED.replace("FROM login_access_silver", "FROM r") + """)
       WHERE abs(lat) <= 90 AND abs(lon) <= 180),
ld AS (SELECT lr.rid, lr.UID, lr.DAT_REF, lr.DT_EVENT, c.city_name,
              """ + _haversine("lr.lat", "lr.lon", "c.lat", "c.lon") + """ AS dist
       FROM lr CROSS JOIN city_clusters c),
lc AS (SELECT UID, DAT_REF, DT_EVENT, city_name AS value, 'city' AS attribute
       FROM (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY dist, city_name) AS rn FROM ld) WHERE rn = 1),
v AS (SELECT UID, DAT_REF, DT_EVENT, IMEI AS value, 'device' AS attribute FROM r
      UNION ALL SELECT UID, DAT_REF, DT_EVENT, IP, 'address' FROM r
      UNION ALL SELECT * FROM lc),
ps AS (SELECT UID, DAT_REF, attribute, DT_EVENT, min(value) AS value FROM v WHERE value IS NOT NULL
       GROUP BY UID, DAT_REF, attribute, DT_EVENT),
q AS (SELECT *, lag(value) OVER (PARTITION BY UID, DAT_REF, attribute ORDER BY DT_EVENT) AS previous FROM ps)
SELECT UID, DAT_REF, DT_EVENT AS changed_at, attribute, previous, value AS current
FROM q WHERE previous IS NOT NULL AND previous <> value
"""

ADDRESS_ACCOUNT_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT UID, 'd:' || IMEI AS node FROM login_access_silver WHERE UID IS NOT NULL AND IMEI IS NOT NULL
  UNION
  SELECT DISTINCT UID, 'a:' || IP FROM login_access_silver WHERE UID IS NOT NULL AND IP IS NOT NULL),
adj AS (SELECT DISTINCT a.UID AS u, b.UID AS v FROM e a JOIN e b ON a.node = b.node),
reach(u, v) AS (SELECT u, v FROM adj UNION SELECT reach.u, adj.v FROM reach JOIN adj ON reach.v = adj.u),
comp AS (SELECT u AS UID, min(v) AS component FROM reach GROUP BY u),
sz AS (SELECT component, count(*) AS accounts FROM comp GROUP BY component),
ln AS (SELECT comp.component,
              count(DISTINCT e.node) FILTER (WHERE e.node LIKE 'd:%') AS devices,
              count(DISTINCT e.node) FILTER (WHERE e.node LIKE 'a:%') AS addresses
       FROM comp JOIN e ON e.UID = comp.UID GROUP BY comp.component)
SELECT comp.UID, comp.component, sz.accounts, ln.devices, ln.addresses
FROM comp JOIN sz USING (component) JOIN ln USING (component) WHERE sz.accounts >= 2
"""

BRONZE_DUPLICATE_REPORT_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM login_access_bronze GROUP BY ALL),
v AS (SELECT imei, mac, network, client_ip, latitude, longitude, uid, password, "transaction", api, endpoint,
             os, phone_brand, app_version, error, dat_ref, sum(n) AS rows, count(*) AS variants,
             sum(CASE WHEN "timestamp" IS NULL OR "timestamp" = '' THEN n ELSE 0 END) AS null_ts
      FROM d GROUP BY ALL)
SELECT dat_ref, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(variants) AS BIGINT) AS distinct_rows,
       CAST(sum(rows) - sum(variants) AS BIGINT) AS exact_copies,
       CAST(sum(CASE WHEN variants >= 2 THEN variants ELSE 0 END) AS BIGINT) AS near_copy_rows,
       CAST(sum(null_ts) AS BIGINT) AS null_timestamp
FROM v GROUP BY dat_ref
"""


def takeover_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Scores of every account-day; the model, its features and held-out AUC are saved in a run folder."""
    scores, model, auc = S.takeover_scores(_silver(spark, base), read_table(spark, base, "takeover_cases"))
    run = new_run_folder(spark, "takeover-model")
    model.write().save(f"{run}/model")
    summary = {"features": list(S.FEATURES), "held_out_auc": auc, "split_day": "2024-11-11"}
    spark.createDataFrame([(json.dumps(summary),)], "value string").write.text(f"{run}/summary")
    return scores


def login_anomaly_scores(spark: SparkSession, base: str) -> DataFrame:
    return S.anomaly_scores(_silver(spark, base))


def quarantine_bad_messages(spark: SparkSession, base: str) -> DataFrame:
    """Messages that yield no bronze row, written to an owner-only quarantine folder and returned.

    The folder lives outside the layer namespaces, so no layer job reads it;
    its bodies may hold passwords, hence the permissions.
    """
    folder = f"{owner_only_folder(spark, new_run_folder(spark, 'quarantine'))}/messages"
    A.quarantine_bad_messages(read_table(spark, base, "login_messages")).write.parquet(folder)
    restrict_to_owner(spark, folder)
    return spark.read.parquet(folder)


SESSION_RISK_FLAGS_SQL = """
WITH r AS (SELECT *, epoch(DT_EVENT) AS s FROM (SELECT * FROM login_access_silver
                                                UNION ALL BY NAME SELECT * FROM login_access_overnight)),
st AS (SELECT *, CASE WHEN s - lag(s) OVER (PARTITION BY UID ORDER BY s) <= 1800 THEN 0 ELSE 1 END AS start FROM r),
num AS (SELECT *, sum(start) OVER (PARTITION BY UID ORDER BY s, start DESC ROWS UNBOUNDED PRECEDING) AS session FROM st),
f AS (SELECT UID, to_timestamp(min(s)) AS session_start, to_timestamp(max(s)) AS session_end,
             count(*) AS a, count(*) FILTER (WHERE ERROR_INF = 'Oper. com Sucesso') AS ok,
             count(DISTINCT IMEI) AS d, count(DISTINCT NETWORK) AS n, count(DISTINCT PASSWORD) AS p,
             count(DISTINCT IMEI) FILTER (WHERE TRANSACTION) AS t, count(DISTINCT APP_VERSION) AS v,
             count(DISTINCT (LATITUDE, LONGITUDE)) FILTER (WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL) AS l
      FROM num GROUP BY UID, session)
SELECT UID, session_start, session_end, a, ok, d, n, p, t, v, l,
       CASE WHEN a > 50 OR t > 4 OR p > 4 OR l > 100 THEN 1 ELSE 0 END AS RISK_FLAG
FROM f
"""

NEW_DEVICE_SUCCESS_RATE_SQL = """
WITH r AS (SELECT DAT_REF, DAT_REF = min(DAT_REF) OVER (PARTITION BY UID, IMEI) AS new,
                  coalesce(ERROR_INF = 'Oper. com Sucesso', false) AS ok
           FROM login_access_silver WHERE UID IS NOT NULL AND IMEI IS NOT NULL),
n AS (SELECT DAT_REF, count(*) FILTER (WHERE new) AS a, count(*) FILTER (WHERE new AND ok) AS b,
             count(*) FILTER (WHERE NOT new) AS c, count(*) FILTER (WHERE NOT new AND ok) AS d FROM r GROUP BY DAT_REF)
SELECT DAT_REF, a, b, b / nullif(a, 0), c, d, d / nullif(c, 0) FROM n
"""

DEVICE_TRANSACTION_STATE_SQL = """
WITH p AS (SELECT UID, IMEI, DT_EVENT AS t, bool_or(TRANSACTION) AS e FROM login_access_silver
           WHERE UID IS NOT NULL AND IMEI IS NOT NULL AND TRANSACTION IS NOT NULL GROUP BY ALL),
q AS (SELECT *, lag(e) OVER (PARTITION BY UID, IMEI ORDER BY t) AS before FROM p)
SELECT UID, IMEI, arg_max(e, t), max(t) FILTER (WHERE before IS NULL OR before <> e), max(t),
       count(*) FILTER (WHERE before <> e)
FROM q GROUP BY UID, IMEI
"""

LOST_MESSAGE_RANGES_SQL = """
WITH m AS (SELECT DISTINCT topic, partition_id, msg_offset AS b, enqueued_at FROM login_messages),
g AS (SELECT *, lag(b) OVER w AS a, lag(enqueued_at) OVER w AS stored_before FROM m
      WINDOW w AS (PARTITION BY topic, partition_id ORDER BY b))
SELECT topic, partition_id, a + 1, b - 1, b - a - 1, stored_before, enqueued_at FROM g WHERE b - a > 1
"""

TAKEOVER_WARNING_SIGNS_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, * FROM login_access_silver WHERE UID IS NOT NULL),
days AS (SELECT UID, DAT_REF, count(DISTINCT OPERAT_SYSTEM) AS os, count(DISTINCT APP_VERSION) AS app FROM r GROUP BY ALL),
used AS (SELECT UID, DAT_REF, IMEI, count(*) AS n FROM r WHERE IMEI IS NOT NULL GROUP BY ALL),
past AS (SELECT d.UID, d.DAT_REF, u.IMEI, sum(u.n) AS n FROM days d JOIN used u ON u.UID = d.UID AND u.DAT_REF < d.DAT_REF
         GROUP BY ALL),
usual AS (SELECT UID, DAT_REF, list(IMEI) AS devices
          FROM (SELECT *, rank() OVER (PARTITION BY UID, DAT_REF ORDER BY n DESC) AS k FROM past) WHERE k = 1 GROUP BY ALL),
dev AS (SELECT d.UID, d.DAT_REF, count(u.IMEI) FILTER (WHERE p.IMEI IS NULL) AS fresh,
               CASE WHEN any_value(s.devices) IS NOT NULL
                    THEN coalesce(sum(u.n) FILTER (WHERE NOT list_contains(s.devices, u.IMEI)), 0) END AS unusual
        FROM days d LEFT JOIN used u USING (UID, DAT_REF) LEFT JOIN past p USING (UID, DAT_REF, IMEI)
        LEFT JOIN usual s ON s.UID = d.UID AND s.DAT_REF = d.DAT_REF GROUP BY ALL),
l AS (SELECT * FROM (""" + _LOCATED.replace("FROM login_access_silver", "FROM r") + """) WHERE abs(lat) <= 90 AND abs(lon) <= 180),
c AS (SELECT l.UID, l.DAT_REF, arg_min(c.city_name, (""" + _haversine("l.lat", "l.lon", "c.lat", "c.lon") + """, c.city_name)) AS city
      FROM l CROSS JOIN city_clusters c GROUP BY l.rid, l.UID, l.DAT_REF),
cities AS (SELECT UID, DAT_REF, count(DISTINCT city) AS n FROM c GROUP BY ALL),
f AS (SELECT UID, DAT_REF, count(*) OVER (PARTITION BY UID ORDER BY epoch(DT_EVENT)
             RANGE BETWEEN 600 PRECEDING AND CURRENT ROW) AS n FROM r WHERE ERROR_INF = 'Senha incorreta'),
b AS (SELECT UID, DAT_REF, max(n) AS n FROM f GROUP BY ALL)
SELECT d.UID, d.DAT_REF, dev.fresh, CAST(dev.unusual AS BIGINT), coalesce(cities.n, 0), d.os, d.app, coalesce(b.n, 0)
FROM days d JOIN dev USING (UID, DAT_REF) LEFT JOIN cities USING (UID, DAT_REF) LEFT JOIN b USING (UID, DAT_REF)
"""
