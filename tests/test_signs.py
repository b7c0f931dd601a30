"""Warning signs, transaction devices and lost messages. All identifiers are made up."""

import pytest
from pyspark.sql import functions as F

from takeover_watch.operators.audit import lost_message_ranges
from takeover_watch.operators.places import parse_coordinate
from takeover_watch.operators.signs import device_transaction_state, unusual_device_logins
from takeover_watch.plans import analytics, reports
from tests.helpers import assert_same, duck, spark_rows

JOBS = {
    "takeover_warning_signs": (analytics.takeover_warning_signs, analytics.TAKEOVER_WARNING_SIGNS_SQL),
    "device_transaction_state": (analytics.device_transaction_state, analytics.DEVICE_TRANSACTION_STATE_SQL),
    "lost_message_ranges": (analytics.lost_message_ranges, analytics.LOST_MESSAGE_RANGES_SQL),
    "device_reuse_after_takeover": (reports.device_reuse_after_takeover, reports.DEVICE_REUSE_AFTER_TAKEOVER_SQL),
}


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_jobs_match_sql(spark, scale, name, request):
    base = request.getfixturevalue(scale)
    job, sql = JOBS[name]
    assert_same(job(spark, base), duck(base), sql)


def test_usual_device_changes_with_its_logins(spark):
    logins = [("1", "a")] * 2 + [("2", "b")] * 3 + [("3", "a"), ("3", "b"), ("3", None)] + [("4", "a")] * 2 + [("5", None)]
    rows = spark.createDataFrame([("u", day, device) for day, device in logins], "UID string, DAT_REF string, IMEI string")
    # Day 2: only a is known. Day 3: b leads by 3 to 2. Day 4: b leads by 4 to 3.
    assert spark_rows(unusual_device_logins(rows)) == [("u", "1", None), ("u", "2", 3), ("u", "3", 1), ("u", "4", 2), ("u", "5", 0)]


def test_device_state_across_days(spark):
    steps = [(0, True), (0, False), (90_000, True), (180_000, False), (180_001, True), (400_000, True)]
    rows = spark.createDataFrame([("u", "d", s, e) for s, e in steps], "UID string, IMEI string, s long, TRANSACTION boolean")
    state = device_transaction_state(rows.withColumn("DT_EVENT", F.timestamp_seconds("s"))).select(
        "enabled", F.unix_seconds("since"), F.unix_seconds("last_seen"), "changes").first()
    assert tuple(state) == (True, 180_001, 400_000, 2)


def test_gaps_wider_than_a_chunk(spark):
    offsets = [5, 5, 6, 9, 1000]
    rows = spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition_id int, msg_offset long")
    gaps = lost_message_ranges(rows.withColumn("enqueued_at", F.current_timestamp()), chunk=10)
    assert [(r["first_missing"], r["last_missing"], r["missing"]) for r in gaps.orderBy("first_missing").collect()] == [
        (7, 8, 2), (10, 999, 990)]


def test_coordinates_with_exponents(spark):
    rows = spark.createDataFrame([("1.0E-5",), (" -9.5 ",), ("9e1",), ("1e",), ("91",)], "t string")
    assert [r[0] for r in rows.select(parse_coordinate(F.col("t"), 90.0)).collect()] == [1e-5, -9.5, 90.0, None, None]
