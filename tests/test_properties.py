"""Property tests: parsing against Python, windows against brute force, redelivery and partitioning."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from takeover_watch.functions.epoch import epoch_millis, event_day, event_time
from takeover_watch.functions.identifiers import packed, unpacked
from takeover_watch.operators.gold import gold_from_silver, gold_from_stored
from takeover_watch.operators.sequences import running_total, trailing_sum
from takeover_watch.operators.silver import clean_events
from takeover_watch.sources.tables import read_table
from tests.helpers import spark_rows

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
PLAIN = re.compile(r"^\s*([+-]?\d+)(\.\d*)?\s*$")


def expected_day(text):
    m = PLAIN.match(text) if text is not None else None
    if not m:
        return None
    ms = int(m.group(1))
    if not -62135596800000 <= ms <= 253402300799999:
        return None
    d = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
    return f"{d.year:04d}-{d.month:02d}-{d.day:02d}"  # yyyy-MM-dd, years below 1000 zero-padded


timestamps = st.one_of(
    st.integers(-70_000_000_000_000, 260_000_000_000_000).map(str),
    st.integers(1_700_000_000_000, 1_800_000_000_000).map(lambda v: f"{v}.0"),
    st.integers(0, 10 ** 13).map(lambda v: f"  {v}.25 "),
    st.sampled_from(["", " ", "n/a", "1e12", "99999999999999999999", "-0", "+17", "12.", ".5", "1730537664000.0x"]),
    st.none(),
)


@SETTINGS
@given(st.lists(timestamps, min_size=1, max_size=30))
def test_event_day_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    ms = epoch_millis(F.col("t"))
    got = [r[0] for r in df.select(event_day(ms)).collect()]
    assert got == [expected_day(t) for t in texts]
    times = [r[0] for r in df.select(event_time(ms)).collect()]
    for t, ts in zip(texts, times):
        if expected_day(t) is None:
            assert ts is None
        else:
            seconds = int(PLAIN.match(t).group(1)) // 1000
            assert ts.replace(tzinfo=dt.timezone.utc) == EPOCH + dt.timedelta(seconds=seconds)


points = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 5000), st.integers(1, 3)),
                  min_size=1, max_size=60)


@SETTINGS
@given(points, st.sampled_from([7, 60, 600]), st.booleans())
def test_trailing_sum_matches_brute_force(spark, rows, span, same_second):
    per_key = {}
    for k, s, w in rows:
        per_key[(k, s)] = per_key.get((k, s), 0) + w
    df = spark.createDataFrame([(k, s, w) for (k, s), w in per_key.items()], "k string, s long, w long")
    got = {(r.k, r.s): r.total for r in trailing_sum(df, ["k"], "s", "w", span, same_second, "total").collect()}
    for (k, s), _ in per_key.items():
        want = sum(w for (k2, s2), w in per_key.items()
                   if k2 == k and s - span <= s2 and (s2 <= s if same_second else s2 < s))
        assert got[(k, s)] == want


@SETTINGS
@given(points)
def test_running_total_matches_brute_force(spark, rows):
    per_key = {}
    for k, s, w in rows:
        per_key[(k, s)] = per_key.get((k, s), 0) + w
    df = spark.createDataFrame([(k, s, w, s // 1000) for (k, s), w in per_key.items()],
                               "k string, s long, w long, chunk long")
    got = {(r.k, r.s): r.total for r in running_total(df, ["k"], "s", "w", "chunk", "total").collect()}
    for (k, s) in per_key:
        assert got[(k, s)] == sum(w for (k2, s2), w in per_key.items() if k2 == k and s2 <= s)


def test_redelivery_and_partitioning_leave_gold_unchanged(spark, medium):
    bronze = read_table(spark, medium, "login_access_bronze")
    gold = spark_rows(gold_from_silver(clean_events(bronze)))
    redelivered = bronze.unionByName(bronze)  # every event delivered twice
    assert spark_rows(gold_from_silver(clean_events(redelivered))) == gold
    assert spark_rows(gold_from_silver(clean_events(bronze.repartition(13)))) == gold


def test_stored_days_are_counted_alike_however_large(spark, medium):
    silver = read_table(spark, medium, "login_access_silver")
    want = spark_rows(gold_from_silver(silver))
    assert spark_rows(gold_from_stored(silver)) == want
    assert spark_rows(gold_from_stored(silver, most=3)) == want


def test_packed_text_comes_back(spark):
    texts = ["ab" * 32, "AB" * 32, "ab" * 31, "ab" * 32 + "\n", "\x01", "", "é", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", packed(F.col("t")).alias("p"))
    assert all(r["t"] == r["back"] for r in rows.select("t", unpacked(F.col("p")).alias("back")).collect())
    assert rows.select("p").distinct().count() == len(texts)
    assert rows.selectExpr("min(length(p)) FILTER (WHERE length(t) = 64)").first()[0] == 33
