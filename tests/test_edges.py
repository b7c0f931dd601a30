"""Edge cases on small rows built here, checked against brute-force Python versions."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from takeover_watch.functions.geo import haversine_km
from takeover_watch.operators import audit as A
from takeover_watch.operators import behaviour as B
from takeover_watch.operators import places as PL
from takeover_watch.operators import reports as R
from takeover_watch.operators.bronze import raw_events
from takeover_watch.operators.quantiles import nearest_rank_percentiles
from takeover_watch.sources.tables import read_table
from tests.helpers import rows_of, spark_rows

UTC = dt.timezone.utc
WRONG, OK = "Senha incorreta", "Oper. com Sucesso"
DAY0 = dt.datetime(2024, 11, 1, tzinfo=UTC)


def made_up_logins(spark, seed=5, n=400):
    """Invented login rows: three accounts (one busy), times bunched at span and day boundaries."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        uid = rng.choice(["hot", "hot", "hot", "a", "b", None])
        base = rng.choice([600 * rng.randint(0, 200), 1800 * rng.randint(0, 60), 86_400])
        t = DAY0 + dt.timedelta(seconds=base + rng.randint(-40, 40))
        err = rng.choice([WRONG, WRONG, OK, "Usuário não encontrado", None])
        imei = rng.choice(["d1", "d2", "d3", None])
        lat = rng.choice(["-23.5", " -22.9 ", "abc", None, "91", "-3.1", "10"])
        lon = rng.choice(["-46.6", "-43.2", "181", None, "-60.0", "-46.6 "])
        rows.append((uid, t.strftime("%Y-%m-%d"), t, err, imei, lat, lon))
    rows += rows[:20]  # repeated rows
    return spark.createDataFrame(
        rows, "UID string, DAT_REF string, DT_EVENT timestamp, ERROR_INF string, IMEI string, "
              "LATITUDE string, LONGITUDE string")


def _secs(ts):
    return int(ts.replace(tzinfo=UTC).timestamp()) if ts.tzinfo is None else int(ts.timestamp())


def test_failed_login_bursts_brute_force(spark):
    df = made_up_logins(spark)
    rows = [r for r in df.collect() if r.UID is not None and r.ERROR_INF == WRONG]
    by_uid = {}
    for r in rows:
        by_uid.setdefault(r.UID, []).append(_secs(r.DT_EVENT))
    out = {}
    for r in rows:
        s = _secs(r.DT_EVENT)
        burst = sum(1 for x in by_uid[r.UID] if s - 600 <= x <= s)
        g = out.setdefault((r.UID, r.DAT_REF), {"max": 0, "first": None, "n": 0})
        g["max"] = max(g["max"], burst)
        g["n"] += 1
        if burst >= 5 and (g["first"] is None or s < g["first"]):
            g["first"] = s
    want = [(u, d, g["max"], dt.datetime.fromtimestamp(g["first"], UTC).replace(tzinfo=None), g["n"])
            for (u, d), g in out.items() if g["max"] >= 5]
    assert want
    assert spark_rows(B.failed_login_bursts(df)) == rows_of(want)


def test_success_after_failures_brute_force(spark):
    df = made_up_logins(spark, seed=9)
    rows = [r for r in df.collect() if r.UID is not None]
    fails = [r for r in rows if r.ERROR_INF == WRONG]
    want = []
    for r in rows:
        if r.ERROR_INF != OK:
            continue
        s = _secs(r.DT_EVENT)
        window = [f for f in fails if f.UID == r.UID and s - 1800 <= _secs(f.DT_EVENT) < s]
        if len(window) >= 3:
            seen = r.IMEI is not None and any(f.IMEI == r.IMEI for f in window)
            want.append((r.UID, r.DAT_REF, r.DT_EVENT.replace(tzinfo=None), len(window), r.IMEI, seen))
    assert want
    assert spark_rows(B.success_after_failures(df)) == rows_of(want)


def _coord(text, limit):
    if text is None:
        return None
    try:
        v = float(text.strip())
    except ValueError:
        return None
    return v if abs(v) <= limit and not math.isnan(v) else None


def test_impossible_travel_brute_force(spark):
    df = made_up_logins(spark, seed=3)
    pts = {}
    for r in df.collect():
        lat, lon = _coord(r.LATITUDE, 90), _coord(r.LONGITUDE, 180)
        if r.UID is None or lat is None or lon is None:
            continue
        key = (r.UID, _secs(r.DT_EVENT))
        pts[key] = min(pts.get(key, (lat, lon)), (lat, lon))
    want = []
    for uid in {u for u, _ in pts}:
        seq = sorted((s, p) for (u, s), p in pts.items() if u == uid)
        for (s0, p0), (s1, p1) in zip(seq, seq[1:]):
            p0r, p1r = [math.radians(x) for x in p0], [math.radians(x) for x in p1]
            a = (math.sin((p1r[0] - p0r[0]) / 2) ** 2
                 + math.cos(p0r[0]) * math.cos(p1r[0]) * math.sin((p1r[1] - p0r[1]) / 2) ** 2)
            d = 2 * 6371.0 * math.asin(min(1.0, math.sqrt(a)))
            speed = d / ((s1 - s0) / 3600)
            if speed > 900:
                want.append((uid, dt.datetime.fromtimestamp(s0, UTC).replace(tzinfo=None),
                             dt.datetime.fromtimestamp(s1, UTC).replace(tzinfo=None), d, speed))
    assert want
    got = spark_rows(B.impossible_travel(df))
    want = rows_of(want)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3] and abs(g[3] - w[3]) < 1e-6 and abs(g[4] - w[4]) <= 1e-6 * w[4]


def test_haversine_known_distance(spark):
    d = spark.range(1).select(haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0))).first()[0]
    assert abs(d - 111.19492664) < 1e-6


@pytest.mark.parametrize("accuracy", [10, 100, 10_000])
def test_nearest_rank_percentiles_brute_force(spark, accuracy):
    rng = np.random.default_rng(1)
    rows = []
    for g in range(4):
        n = [1, 7, 500, 3000][g]
        values = rng.integers(0, [3, 50, 1000, 20][g], size=n)
        rows += [(g, float(v)) for v in values]
    rows.append((4, None))
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r.g: (r.p50, r.p95) for r in
           nearest_rank_percentiles(df, ["g"], "x", [0.5, 0.95], ["p50", "p95"], accuracy).collect()}
    for g in range(4):
        xs = sorted(x for k, x in rows if k == g)
        want = tuple(xs[max(1, math.ceil(q * len(xs))) - 1] for q in (0.5, 0.95))
        assert got[g] == want
    assert 4 not in got


BODIES = [  # made-up payloads covering every parse outcome
    (None, "null", 0), (b"", "empty", 0), (b" \n\t", "empty", 0), (b"null", "no_events", 0),
    (b"[]", "no_events", 0), (b"{}", "ok", 1), (b"[null]", "ok", 1), (b'[{"uid":"1"},{"uid":"2"}]', "ok", 2),
    (b'[{"uid":"1"}, 5]', "mixed", 0), (b'[{"uid":"1"}, "x"]', "mixed", 0), (b"[[{}]]", "mixed", 0),
    (b'{"uid": "1"', "invalid", 0), (b"not json", "invalid", 0), (b'{"uid": 5, "dat_ref": "x"}', "ok", 1),
    (b'[{"uid":"1"}, null]', "ok", 2), (b"5", "invalid", 0), (b'{"uid":"1"},"y":2', "invalid", 0),
    (b'{"uid":"1"},{"uid":"2"}', "invalid", 0), (b'{"uid":"1"}, "end":1', "invalid", 0), (b'{"uid":"1"}]', "invalid", 0),
    (b'{"uid":"1"}}', "invalid", 0), (b'{"uid":"1"} \n', "ok", 1), (b'[{"uid":"1"}],[]', "invalid", 0), (b"{},", "invalid", 0),
]


def _messages(spark, bodies):
    t0 = dt.datetime(2024, 11, 2, 3, tzinfo=UTC)
    rows = [(i, 0, "login-events", None, b, t0 + dt.timedelta(minutes=i)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "msg_offset long, partition_id int, topic string, msg_key binary, "
                                       "body binary, enqueued_at timestamp")


def test_payload_statuses(spark):
    msgs = _messages(spark, [b for b, _, _ in BODIES])
    got = {r.msg_offset: (r.status, r.events, r.copies) for r in A.payload_parse_audit(msgs).collect()}
    for i, (_, status, events) in enumerate(BODIES):
        assert got[i] == (status, events, 1), BODIES[i]
    bronze_rows = raw_events(msgs).count()
    assert bronze_rows == sum(e for _, _, e in BODIES)
    quarantined = {r.msg_offset: r.reason for r in A.quarantine_bad_messages(msgs).collect()}
    assert quarantined == {i: s for i, (_, s, _) in enumerate(BODIES) if s != "ok"}


def test_schema_drift_counts_extra_and_missing_keys(spark):
    # Payloads made up for the test: one complete event, one with drifted keys.
    full = '{"imei":"1","mac":"m","network":"TIM","client_ip":"1.1.1.1","latitude":"1","longitude":"2",' \
           '"uid":"u","password":"p","transaction":"true","api":"a","endpoint":"e","os":"o",' \
           '"phone_brand":"b","app_version":"1.0.0","error":"0","timestamp":"1"}'
    partial = '{"uid":"u","Imei":"x","dat_ref":"2024-11-01","error":null}'
    bodies = [full.encode(), f"[{full},{partial}]".encode(), b"[{}, 5]", b"junk"]
    got = {(r.key, r.kind): r.elements for r in A.payload_schema_drift(_messages(spark, bodies)).collect()}
    assert got[("dat_ref", "extra")] == 1 and got[("Imei", "extra")] == 1
    assert got[("imei", "missing")] == 2  # the partial object and {}
    assert got[("error", "missing")] == 1  # present with null in the partial object
    assert ("uid", "missing") in got and got[("uid", "missing")] == 1


def test_late_arrivals_and_latency_brute_force(spark, odd):
    import re
    msgs = read_table(spark, odd, "login_messages")
    events = raw_events(msgs, keep=["enqueued_at"]).select("enqueued_at", "timestamp").collect()
    plain = re.compile(r"^\s*([+-]?\d+)(\.\d*)?\s*$")
    dated, latencies = {}, {}
    for r in events:
        m = plain.match(r.timestamp or "")
        if not m:
            continue
        ms = int(m.group(1))
        arrival = r.enqueued_at.replace(tzinfo=UTC)
        arr_us = (arrival - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(microseconds=1)
        hour = arr_us // 3_600_000_000
        latencies.setdefault(hour, []).append((arr_us - ms * 1000) / 1e6)
        if -62135596800000 <= ms <= 253402300799999:
            d = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
            day = f"{d.year:04d}-{d.month:02d}-{d.day:02d}"
            late = arrival.strftime("%Y-%m-%d") > day
            dated.setdefault(day, []).append((late, (arr_us - ms * 1000) / 3.6e9, arrival))
    got = {r.event_day: r for r in A.late_arrivals_report(msgs).collect()}
    assert set(got) == set(dated)
    for day, evs in dated.items():
        r = got[day]
        late = [d for is_late, d, _ in evs if is_late]
        assert (r.events, r.late_events, r.rerun) == (len(evs), len(late), bool(late))
        assert (r.max_delay_hours is None) if not late else abs(r.max_delay_hours - max(late)) < 1e-6
        assert r.last_arrival.replace(tzinfo=UTC) == max(a for _, _, a in evs)
    prof = {int(r.arrival_hour.replace(tzinfo=UTC).timestamp()) // 3600: r
            for r in A.ingest_latency_profile(msgs).collect()}
    assert set(prof) == set(latencies)
    for hour, xs in latencies.items():
        xs = sorted(xs)
        r = prof[hour]
        assert r.events == len(xs) and r.late_events == sum(x > 86400 for x in xs)
        assert math.isclose(r.max_latency_seconds, xs[-1], rel_tol=1e-9, abs_tol=1e-6)
        for q, v in ((0.5, r.p50_seconds), (0.95, r.p95_seconds)):
            assert math.isclose(v, xs[max(1, math.ceil(q * len(xs))) - 1], rel_tol=1e-9, abs_tol=1e-6)


def test_data_quality_profile_brute_force(spark, odd):
    import re
    bronze = read_table(spark, odd, "login_access_bronze")
    pdf = bronze.toPandas()
    hex64 = re.compile(r"^[0-9a-f]{64}$")
    octet = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
    ipv4 = re.compile(rf"^{octet}(\.{octet}){{3}}$")
    dec = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")

    def date_ok(v):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            return False
        try:
            dt.date.fromisoformat(v)
            return True
        except ValueError:
            return False

    rules = {
        "imei": hex64.match, "mac": hex64.match, "uid": hex64.match, "password": hex64.match,
        "network": lambda v: v in ("VIVO", "TIM", "CLARO", "OI"), "client_ip": ipv4.match,
        "latitude": lambda v: bool(dec.match(v)) and abs(float(v)) <= 90,
        "longitude": lambda v: bool(dec.match(v)) and abs(float(v)) <= 180,
        "transaction": lambda v: v in ("true", "false"), "api": lambda v: v == "login-authentication",
        "endpoint": lambda v: v == "v1/login", "app_version": re.compile(r"^[0-9]+\.[0-9]+\.[0-9]+$").match,
        "error": lambda v: v in ("0", "INCORRECT_PASS", "USER_NOT_FOUND"),
        "timestamp": re.compile(r"^[+-]?[0-9]+(\.[0-9]*)?$").match, "dat_ref": date_ok,
    }
    got = {r.column_name: r for r in A.data_quality_profile(bronze).collect()}
    assert len(got) == 17
    for col in pdf.columns:
        vals = [v for v in pdf[col] if v is not None]
        blank = [v for v in vals if v.strip(" ") == ""]
        rule = rules.get(col, lambda v: True)
        invalid = [v for v in vals if v.strip(" ") != "" and not rule(v)]
        r = got[col]
        assert (r.rows, r.nulls, r.blanks, r.padded, r.invalid, r.distinct_values) == (
            len(pdf), len(pdf) - len(vals), len(blank),
            sum(1 for v in vals if v.startswith(" ") or v.endswith(" ")), len(invalid), len(set(vals))), col


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_approx_features_within_bounds(spark, scale, request):
    from takeover_watch.operators.gold import gold_from_silver
    silver = read_table(spark, request.getfixturevalue(scale), "login_access_silver")
    exact = {(r.UID, r.DAT_REF): r for r in gold_from_silver(silver).collect()}
    got = R.approx_user_day_features(silver).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[(r.UID, r.DAT_REF)]
        assert r.ATTEMPT_ACCESS == e.ATTEMPT_ACCESS and r.SUCCESS_ACCESS == e.SUCCESS_ACCESS
        for col in ("DEVICES", "PASSWORDS", "TRANSACTIONS_DEVICES", "LOCATIONS"):
            assert abs(r[col] - e[col]) <= max(1, 0.05 * e[col]), col


def test_location_clusters_laws(spark, medium):
    silver = read_table(spark, medium, "login_access_silver")
    cities = read_table(spark, medium, "city_clusters")
    out = PL.location_clusters(silver, cities).collect()
    pts = PL.located_logins(silver).select("lat", "lon").toPandas().to_numpy()
    centres = np.array([[r.lat, r.lon] for r in sorted(out, key=lambda r: r.cluster_id)])
    city = np.array([[r.lat, r.lon] for r in cities.orderBy("city_name").collect()])
    assert len(out) == len(city) and sum(r.points for r in out) == len(pts)
    d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    nearest = d.argmin(axis=1)
    for r in out:
        mine = pts[nearest == r.cluster_id]
        assert len(mine) == r.points
        if len(mine):
            assert np.abs(mine.mean(axis=0) - [r.lat, r.lon]).max() < 1e-6
    dc = ((pts[:, None, :] - city[None, :, :]) ** 2).sum(axis=2).min(axis=1)
    assert d.min(axis=1).sum() <= dc.sum() + 1e-9


def test_quarantine_folder_is_private_and_complete(spark, odd):
    import os
    import stat

    from takeover_watch.plans import analytics
    got = analytics.quarantine_bad_messages(spark, odd)
    msgs = read_table(spark, odd, "login_messages")
    audit = A.payload_parse_audit(msgs)
    bad_keys = audit.where(F.col("status") != "ok")
    want = msgs.join(bad_keys.select("topic", "partition_id", "msg_offset"),
                     ["topic", "partition_id", "msg_offset"], "left_semi").count()
    assert got.count() == want > 0
    path = got.inputFiles()[0].replace("file://", "").replace("file:", "")
    folder = os.path.dirname(path)
    assert stat.S_IMODE(os.stat(folder).st_mode) == 0o700
    assert stat.S_IMODE(os.stat(path).st_mode) == 0o600


def test_password_spray_sources_brute_force(spark):
    # Invented logins: one address trying one password hash on many accounts, plus noise.
    rng = random.Random(2)
    rows = []
    for i in range(300):
        ip = rng.choice(["10.0.0.1", "10.0.0.2", None])
        pw = rng.choice(["h1", "h2", None])
        uid = rng.choice([f"u{j}" for j in range(8)] + [None])
        t = DAY0 + dt.timedelta(seconds=rng.randint(0, 3 * 3600))
        rows.append((uid, t.strftime("%Y-%m-%d"), t, ip, pw, rng.choice([WRONG, OK])))
    df = spark.createDataFrame(rows, "UID string, DAT_REF string, DT_EVENT timestamp, IP string, "
                                     "PASSWORD string, ERROR_INF string")
    groups = {}
    for uid, day, t, ip, pw, err in rows:
        if uid is None or ip is None or pw is None:
            continue
        hour = t.replace(minute=0, second=0, microsecond=0, tzinfo=None)
        g = groups.setdefault((day, hour, ip, pw), [set(), 0, 0])
        g[0].add(uid)
        g[1] += 1
        g[2] += err == WRONG
    want = [(d, h, ip, pw, len(u), n, f) for (d, h, ip, pw), (u, n, f) in groups.items() if len(u) >= 3]
    assert want
    assert spark_rows(B.password_spray_sources(df)) == rows_of(want)
