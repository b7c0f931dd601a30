"""Physical plans: filters and column pruning reach the scan, no pair-producing joins, no row-at-a-time Python."""

import pytest

from takeover_watch.operators import audit as A
from takeover_watch.operators import behaviour as B
from takeover_watch.operators import places as PL
from takeover_watch.operators import reports as R
from takeover_watch.operators import telemetry as T
from takeover_watch.operators.bronze import bronze_from_messages
from takeover_watch.operators.gold import gold_for_day, gold_from_silver
from takeover_watch.operators.silver import clean_day
from takeover_watch.sources.tables import read_table

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
from tests.helpers import STORED_SECRET


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_and_columns_reach_the_silver_scan(spark, small):
    plan = plan_of(gold_for_day(read_table(spark, small, "login_access_silver"), "2024-11-01"))
    assert "EqualTo(DAT_REF,2024-11-01)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    for unused in ("MAC", "IP", "FEATURE", "PHONE_BRAND", "OPERAT_SYSTEM"):
        assert f"{unused}#" not in scan
    assert plan.count("Exchange") == 2  # the two shuffles of the exact distinct counts


def test_day_filter_reaches_the_bronze_scan(spark, small):
    plan = plan_of(clean_day(read_table(spark, small, "login_access_bronze"), "2024-11-01"))
    assert "EqualTo(dat_ref,2024-11-01)" in plan
    assert plan.count("Exchange") == 1  # the deduplication


def test_bronze_is_a_single_stage(spark, small):
    plan = plan_of(bronze_from_messages(read_table(spark, small, "login_messages"), STORED_SECRET))
    assert "Exchange" not in plan and "Generate" in plan


def _operators(spark, base):
    silver = read_table(spark, base, "login_access_silver")
    bronze = read_table(spark, base, "login_access_bronze")
    messages = read_table(spark, base, "login_messages")
    metrics = read_table(spark, base, "broker_metrics")
    cities = read_table(spark, base, "city_clusters")
    return {
        "gold": gold_from_silver(silver),
        "bursts": B.failed_login_bursts(silver),
        "success_after": B.success_after_failures(silver),
        "travel": B.impossible_travel(silver),
        "rolling": B.user_rolling_7day_features(silver),
        "new_devices": B.new_device_logins(silver),
        "downgrades": B.version_downgrade_logins(silver),
        "cities": PL.login_city_counts(silver, cities),
        "top": R.top_attempt_accounts(silver),
        "backlog": T.consumer_backlog(metrics),
        "peak": T.broker_peak_load(metrics),
        "audit": A.payload_parse_audit(messages),
        "drift": A.payload_schema_drift(messages),
        "quality": A.data_quality_profile(bronze),
        "duplicates": A.bronze_duplicate_report(bronze),
    }


OPERATORS = ["gold", "bursts", "success_after", "travel", "rolling", "new_devices", "downgrades", "cities",
             "top", "backlog", "peak", "audit", "drift", "quality", "duplicates"]


@pytest.mark.parametrize("name", OPERATORS)
def test_no_pairs_and_no_row_python(spark, small, name):
    plan = plan_of(_operators(spark, small)[name])
    for bad in FORBIDDEN:
        assert bad not in plan, (name, bad)
