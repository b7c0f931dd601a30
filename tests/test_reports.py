import pytest

from takeover_watch.plans import reports as P
from tests.helpers import assert_same, duck

CASES = [
    ("app_version_mix", P.APP_VERSION_MIX_SQL),
    ("error_rate_by_segment", P.ERROR_RATE_BY_SEGMENT_SQL),
    ("hourly_login_volume", P.HOURLY_LOGIN_VOLUME_SQL),
    ("daily_risk_summary", P.DAILY_RISK_SUMMARY_SQL),
    ("risk_rules_fired", P.RISK_RULES_FIRED_SQL),
    ("flagged_accounts_report", P.FLAGGED_ACCOUNTS_REPORT_SQL),
    ("threshold_sweep", P.THRESHOLD_SWEEP_SQL),
    ("top_attempt_accounts", P.TOP_ATTEMPT_ACCOUNTS_SQL),
    ("user_flag_history", P.USER_FLAG_HISTORY_SQL),
    ("consecutive_flag_days", P.CONSECUTIVE_FLAG_DAYS_SQL),
    ("shared_devices", P.SHARED_DEVICES_SQL),
    ("shared_ips", P.SHARED_IPS_SQL),
    ("takeover_case_latest", P.TAKEOVER_CASE_LATEST_SQL),
    ("rule_precision_vs_cases", P.RULE_PRECISION_VS_CASES_SQL),
    ("device_profile_mismatch", P.DEVICE_PROFILE_MISMATCH_SQL),
    ("rule_precision_by_rule", P.RULE_PRECISION_BY_RULE_SQL),
    ("device_reuse_after_takeover", P.DEVICE_REUSE_AFTER_TAKEOVER_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, medium, name, sql):
    assert_same(getattr(P, name)(spark, medium), duck(medium), sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(P, name)(spark, odd), duck(odd), sql)


def test_threshold_sweep_is_monotone(spark, medium):
    rows = P.threshold_sweep(spark, medium).collect()
    by_key = {(r.DAT_REF, r.attempts_threshold, r.devices_threshold, r.passwords_threshold): r.flagged
              for r in rows}
    for (day, a, d, p), n in by_key.items():
        for other in [(day, a + 10, d, p), (day, a, d + 1, p), (day, a, d, p + 1)]:
            if other in by_key:
                assert by_key[other] <= n


def test_attempts_quantiles_rank_bounds(spark, medium):
    con = duck(medium)
    xs = {}
    for day, x in con.execute("SELECT DAT_REF, count(*) FROM login_access_silver WHERE UID IS NOT NULL "
                              "GROUP BY DAT_REF, UID").fetchall():
        xs.setdefault(day, []).append(x)
    for r in P.attempts_quantiles(spark, medium).collect():
        vals = sorted(xs[r.DAT_REF])
        n = len(vals)
        assert r.accounts == n and r.max_attempts == vals[-1]
        assert r.p50 <= r.p90 <= r.p99 <= r.max_attempts
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_approx_daily_active_users_within_bound(spark, medium):
    exact = dict(duck(medium).execute(
        "SELECT DAT_REF, count(DISTINCT UID) FROM login_access_silver GROUP BY DAT_REF").fetchall())
    for r in P.approx_daily_active_users(spark, medium).collect():
        want = exact[r.DAT_REF]
        if want < 100:
            assert r.active_users == want
        else:
            assert abs(r.active_users - want) <= 0.05 * want


def test_heavy_hitters_cover_frequent_accounts(spark, medium):
    con = duck(medium)
    n = con.execute("SELECT count(*) FROM login_access_bronze").fetchall()[0][0]
    counts = dict(con.execute("SELECT uid, count(*) FROM login_access_bronze WHERE uid IS NOT NULL "
                              "GROUP BY uid").fetchall())
    rows = P.heavy_hitter_accounts(spark, medium).collect()
    assert len(rows) <= 100
    got = {r.uid: r.estimate for r in rows}
    for uid, cnt in counts.items():
        if cnt > 0.01 * n:
            assert uid in got
    for uid, est in got.items():
        assert counts[uid] <= est <= counts[uid] + 0.001 * n
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
