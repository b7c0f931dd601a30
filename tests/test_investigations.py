"""Investigation jobs against SQL and plain versions. All accounts and devices are made up."""

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from takeover_watch.operators import links, returning, review
from takeover_watch.operators.gold import gold_from_silver
from takeover_watch.operators.levels import error_rate_changes
from takeover_watch.operators.steps import steps_before_takeover
from takeover_watch.plans import investigations as I
from takeover_watch.plans import layers as L
from takeover_watch.sources.tables import read_table
from takeover_watch.workspace import new_name, new_run_folder
from tests.helpers import assert_same, duck, spark_rows

STATED = {
    "overlapping_device_sets": (I.overlapping_device_sets, I.OVERLAPPING_DEVICE_SETS_SQL),
    "account_state_at_report": (I.account_state_at_report, I.ACCOUNT_STATE_AT_REPORT_SQL),
    "time_to_report": (I.time_to_report, I.TIME_TO_REPORT_SQL),
}


@pytest.mark.parametrize("name", STATED)
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_jobs_match_sql(spark, scale, name, request):
    base = request.getfixturevalue(scale)
    job, sql = STATED[name]
    got = job(spark, base)
    assert_same(got, duck(base), sql)


def test_reports_of_a_busy_account_do_not_meet_all_its_logins(spark):
    n = 3000
    silver = spark.range(n).selectExpr(
        "'busy' AS UID", "'2024-11-0' || (1 + id div 1500) AS DAT_REF", "'Oper. com Sucesso' AS ERROR_INF", "'d' || (id % 7) AS IMEI",
        "false AS TRANSACTION", "'p' AS PASSWORD", "'1' AS LATITUDE", "'2' AS LONGITUDE", "timestamp_seconds(1730419200 + id * 57) AS DT_EVENT")
    cases = spark.range(n).selectExpr("id AS case_id", "'busy' AS uid", "'2024-11-01' AS dat_ref",
                                      "timestamp_seconds(1730419200 + id * 57 + id % 2 * 0.5) AS reported_at")
    states = review.account_state_at_report(silver, cases)
    joins = [line for line in states._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert joins and not [line for line in joins if "<=" in line or ">=" in line]
    for r in states.collect():
        assert (r["logins"], r["devices"]) == (r["case_id"] + 1, min(r["case_id"] + 1, 7))
        assert r["last_device"] == f"d{r['case_id'] % 7}"


def _silver(spark, rows):
    return spark.createDataFrame(rows, "UID string, IMEI string, IP string")


def plain_walk(rows, starts, restart):
    """Long-run shares by following the walker step by step."""
    around = defaultdict(set)
    for uid, *items in rows:
        for kind, item in zip("di", items):
            if uid is not None and item is not None:
                around["u", uid].add((kind, item))
                around[kind, item].add(("u", uid))
    starts = [("u", s) for s in starts if ("u", s) in around]
    at = {s: 1 / len(starts) for s in starts}
    for _ in range(400):
        after = defaultdict(float)
        for s in starts:
            after[s] += restart / len(starts)
        for place, share in at.items():
            for other in around[place]:
                after[other] += (1 - restart) * share / len(around[place])
        at = after
    return {uid: share for (kind, uid), share in at.items() if kind == "u"}


def test_risk_equals_following_the_walker(spark):
    draw = random.Random(2)
    rows = [(f"u{draw.randrange(40)}", f"x{draw.randrange(60)}", f"x{draw.randrange(60)}") for _ in range(70)]
    rows += [(f"c{i}", f"l{i}", f"l{i + 1}") for i in range(12)] + [(f"c{i + 1}", f"l{i + 1}", None) for i in range(12)]  # a long chain
    rows += [("alone", "own", None), ("bare", None, None), (None, "x1", "x2"), rows[0]]
    cases = spark.createDataFrame(
        [(1, "u1", 1, 1), (2, "u2", 1, 1), (2, "u2", 0, 2), (3, "u3", 0, 1), (3, "u3", 1, 2), (4, "c0", 1, 1), (5, "bare", 1, 1),
         (6, "gone", 1, 1)], "case_id long, uid string, confirmed int, at long").withColumn("reported_at", F.timestamp_seconds("at"))
    want = plain_walk(rows, ["u1", "u3", "c0"], 0.3)
    got = {r["UID"]: r for r in links.risk_near_cases(_silver(spark, rows), cases).collect()}
    assert set(got) == {r[0] for r in rows} - {None}
    for uid, row in got.items():
        assert row["score"] == pytest.approx(want.get(uid, 0), rel=0.01)
        assert row["is_start"] == (uid in ("u1", "u3", "c0") and uid in want)
    assert sum(r["score"] for r in got.values()) == pytest.approx(1 / 1.7, rel=0.01)
    nobody = links.risk_near_cases(_silver(spark, rows), cases.where("case_id = 6")).collect()
    assert len(nobody) == len(got) and all(r["score"] == 0 for r in nobody)


@pytest.mark.parametrize("least", [0.3, 0.5, 0.8, 1.0])
def test_overlaps_equal_comparing_all_accounts(spark, least):
    draw = random.Random(7)
    sets = {f"u{i}": {f"d{int(draw.paretovariate(.6)) % 40}" for _ in range(draw.randint(1, 9))} for i in range(60)}
    sets["busy"] = {f"new{i}" for i in range(300)} | {"d1", "d2"}
    rows = [(u, d, None) for u, s in sets.items() for d in s]
    want = {(a, b, len(x & y)) for a, x in sets.items() for b, y in sets.items() if a < b and len(x & y) / len(x | y) >= least}
    got = links.overlapping_device_sets(_silver(spark, rows + rows[:50]), least).collect()
    assert {(r["uid_a"], r["uid_b"], r["shared"]) for r in got} == want and len(got) == len(want)


def test_summaries_add_up_to_periods(spark):
    days = {"1": range(0, 30_000), "2": range(20_000, 50_000), "3": range(90_000, 90_010), "4": []}
    silver = spark.createDataFrame([(d, str(i)) for d, s in days.items() for i in s] + [("4", None)], "DAT_REF string, UID string")
    database = new_name("summaries")
    L.create_layer(spark, database, f"{new_run_folder(spark, 'summaries')}/{database}")
    table = f"{database}.days"
    returning.add_day_summaries(spark, silver.where("DAT_REF < '3'"), table)
    returning.add_day_summaries(spark, silver.where("DAT_REF >= '3'").union(silver.where("DAT_REF >= '3'")), table)
    for row in returning.returning_accounts(spark, table).collect():
        a, b = set(days[row["first_day"]]), set(days[row["second_day"]])
        for estimate, true, whole in ((row["first_accounts"], len(a), len(a)), (row["second_accounts"], len(b), len(b)),
                                      (row["both_accounts"], len(a & b), len(a | b))):
            assert abs(estimate - true) <= 0.03 * whole
    two = returning.compare_periods(L.read_layer(spark, table), ["1", "2"], ["2", "3"]).first()
    assert [round(v / 1000) for v in two] == pytest.approx([50, 30, 30], abs=1.5)


def test_returning_accounts_within_bounds(spark, medium):
    silver = read_table(spark, medium, "login_access_silver")
    seen = defaultdict(set)
    for r in silver.where("UID IS NOT NULL").select("DAT_REF", "UID").distinct().collect():
        seen[r[0]].add(r[1])
    rows = I.returning_accounts(spark, medium).collect()
    assert len(rows) == len(seen) * (len(seen) - 1) // 2
    for a, b, n, m, both in rows:
        assert abs(n - len(seen[a])) <= .03 * n and abs(m - len(seen[b])) <= .03 * m
        assert abs(both - len(seen[a] & seen[b])) <= .03 * len(seen[a] | seen[b])


def test_review_sample_scales_up(spark, medium):
    silver, cases = read_table(spark, medium, "login_access_silver"), read_table(spark, medium, "takeover_cases")
    free = gold_from_silver(silver.where("UID IS NOT NULL")).join(
        cases.select(F.col("uid").alias("UID"), F.col("dat_ref").alias("DAT_REF")), ["UID", "DAT_REF"], "left_anti").collect()
    totals = []
    for seed in range(5):
        drawn = review.cases_to_review(silver, cases, seed=seed).collect()
        assert len(drawn) == 200 and all(0 < r["probability"] <= 1 for r in drawn)
        totals.append(sum(1 / r["probability"] for r in drawn))
    assert sum(totals) / 5 == pytest.approx(len(free), rel=0.15)
    weight = sum(max(r.ATTEMPT_ACCESS / 50, r.TRANSACTIONS_DEVICES / 4, r.PASSWORDS / 4, r.LOCATIONS / 100) for r in free)
    assert sum(r["weight"] / r["probability"] for r in drawn) == pytest.approx(weight, rel=0.3)
    assert spark_rows(review.cases_to_review(silver.repartition(7), cases, seed=4)) == spark_rows(
        review.cases_to_review(silver, cases, seed=4))
    everything = review.cases_to_review(silver, cases, k=10 ** 6)
    assert everything.count() == len(free) and everything.where("probability < 1").isEmpty()


def plain_levels(hours):
    """The best cut of (logins, failures) per hour, by trying all of them."""
    total = sum(n for n, _ in hours)

    def worth(part):
        n, f = (sum(x) for x in zip(*part))
        return (f * math.log(f / n) if f else 0) + ((n - f) * math.log(1 - f / n) if f < n else 0) - math.log(total)

    cuts = [c for k in range(len(hours)) for c in combinations(range(1, len(hours)), k)]
    value = {c: sum(worth(hours[i:j]) for i, j in zip((0, *c), (*c, len(hours)))) for c in cuts}
    best = max(value.values())
    return min((len(c), c) for c in cuts if value[c] > best - 1e-9)[1]


def test_levels_equal_trying_all_cuts(spark):
    draw, rows, want = random.Random(4), [], {}
    for carrier in range(25):
        rates = [draw.choice([0.1, 0.5, 0.9])] * 4 + [draw.choice([0.1, 0.5, 0.9])] * 5
        hours = [(n, sum(draw.random() < r for _ in range(n))) for r in rates for n in [draw.randint(1, 12)]]
        want[f"CARRIER {carrier}"] = plain_levels(hours)
        for h, (n, f) in enumerate(hours):
            rows += [(f" carrier {carrier}\t", 7200 * h + i, "Senha incorreta" if i < f else None) for i in range(n)]
    rows += [(None, 0, None), (" ", 0, None)]
    silver = spark.createDataFrame(rows, "NETWORK string, s long, ERROR_INF string").withColumn("DT_EVENT", F.timestamp_seconds("s"))
    got = defaultdict(list)
    for r in error_rate_changes(silver).orderBy("from_hour").select("carrier", F.unix_seconds("from_hour").alias("s")).collect():
        got[r["carrier"]].append(r["s"] // 7200)
    assert {c: tuple(v[1:]) for c, v in got.items()} == want


def test_levels_add_up_to_all_logins(spark, medium):
    rows = I.error_rate_changes(spark, medium).collect()
    silver = read_table(spark, medium, "login_access_silver")
    assert sum(r["logins"] for r in rows) == silver.where("trim(NETWORK) != ''").count()


def plain_steps(silver, cases, longest, least):
    last = {c: max(r["reported_at"] for r in cases if r["case_id"] == c) for c in {r["case_id"] for r in cases}}
    by_uid, verdict = defaultdict(list), {}
    for r in silver:
        by_uid[r["UID"]].append(r)
    for r in cases:
        if r["reported_at"] == last[r["case_id"]] and any(s["DAT_REF"] == r["dat_ref"] for s in by_uid.get(r["uid"], [])):
            key = (r["uid"], r["dat_ref"])
            verdict[key] = verdict.get(key, False) or r["confirmed"] == 1
    found = {}
    for uid, day in verdict:
        signs = defaultdict(set)
        for r in by_uid[uid]:
            if r["DAT_REF"] != day:
                continue
            earlier = [e for e in by_uid[uid] if e["DT_EVENT"] < r["DT_EVENT"]]
            for sign, column in (("new_device", "IMEI"), ("new_address", "IP"), ("new_version", "APP_VERSION")):
                if earlier and r[column] is not None and all(e[column] != r[column] for e in earlier):
                    signs[sign].add(r["DT_EVENT"])
            for sign, label in (("wrong_password", "Senha incorreta"), ("success", "Oper. com Sucesso")):
                if r["ERROR_INF"] == label:
                    signs[sign].add(r["DT_EVENT"])
        ends = {(): None}
        for _ in range(longest):
            ends |= {(*o, s): min(later) for o, at in ends.items() for s, times in signs.items()
                     for later in [[t for t in times if at is None or t > at]] if later}
        found[uid, day] = {o for o in ends if len(o) > 1}
    yes, no = ([k for k in verdict if verdict[k] == side] for side in (True, False))
    out = set()
    for order in set().union(*found.values()):
        a, b = (sum(order in found[k] for k in side) for side in (yes, no))
        if a and a / len(yes) >= least:
            out.add((" > ".join(order), a, b, round(a / len(yes), 6), round(b / len(no), 6) if no else None))
    return out


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_steps_equal_a_plain_version(spark, scale, request):
    base = request.getfixturevalue(scale)
    silver, cases = (read_table(spark, base, t) for t in ("login_access_silver", "takeover_cases"))
    uids = {r["uid"] for r in cases.collect()}
    want = plain_steps([r for r in silver.collect() if r["UID"] in uids], cases.collect(), 3, 0.2)
    assert set(spark_rows(steps_before_takeover(silver, cases, longest=3))) == want and want
