"""Session risk, new devices, lasting layers, and what bronze stores for known messages. All identifiers are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from takeover_watch.operators.audit import ingest_latency_profile, payload_parse_audit
from takeover_watch.operators.bronze import bronze_from_messages
from takeover_watch.operators.rings import account_components
from takeover_watch.plans import analytics, core
from takeover_watch.plans import layers as L
from takeover_watch.workspace import new_run_folder
from tests.helpers import assert_same, duck, spark_rows


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_new_reports_match_sql(spark, scale, request):
    base = request.getfixturevalue(scale)
    assert_same(analytics.session_risk_flags(spark, base), duck(base), analytics.SESSION_RISK_FLAGS_SQL)
    assert_same(analytics.new_device_success_rate(spark, base), duck(base), analytics.NEW_DEVICE_SUCCESS_RATE_SQL)


def test_daily_runs_share_lasting_layers(spark, small):
    names = L.unique_layers(new_run_folder(spark, "lasting"))
    first = spark_rows(core.daily_risk_run(spark, small, "2024-11-01", names=names))
    second = spark_rows(core.daily_risk_run(spark, small, "2024-11-02", names=names))
    assert spark_rows(core.daily_risk_run(spark, small, "2024-11-01", names=names)) == first
    assert len(spark_rows(L.read_layer(spark, names.gold))) == len(first) + len(second)


def _messages(spark, bodies):
    rows = [(k, 0, "t", b) for k, b in enumerate(bodies)]
    return (spark.createDataFrame(rows, "msg_offset long, partition_id int, topic string, body string")
            .withColumn("body", F.col("body").cast("binary")).withColumn("enqueued_at", F.timestamp_seconds(F.lit(1730419200))))


def test_bronze_stores_known_values(spark):
    body = '{"uid":"u1","imei":null,"latitude":-9.9740,"timestamp":"1730419200000.0","dat_ref":"1999-01-01","UID":"x"}'
    row = bronze_from_messages(_messages(spark, [body]), "test-pepper").first()
    assert row["uid"] == hashlib.sha256(b"u1test-pepper").hexdigest()
    assert (row["imei"], row["latitude"], row["dat_ref"]) == (None, "-9.974", "2024-11-01")


def test_audit_counts_what_bronze_stores(spark):
    bodies = ["{'uid':'1'}", "NaN", '{"uid":"1"} junk', '{"uid":"1","uid":"2"}', '[{"uid":"1"},{"uid":"2"}]', "[null]", "{}", "[]",
              "null", "", " ", None, '[{"uid":"1"}, 5]', '{"uid":', '{"uid":"1"}, {"uid":"2"}', '{"uid":NaN}']
    messages = _messages(spark, bodies)
    stored = {r["msg_offset"]: r["count"] for r in
              bronze_from_messages(messages, "s", keep=["msg_offset"]).groupBy("msg_offset").count().collect()}
    audit = {r["msg_offset"]: r for r in payload_parse_audit(messages).collect()}
    assert {k: r["events"] for k, r in audit.items() if r["events"]} == stored == {3: 1, 4: 2, 5: 1, 6: 1}
    assert {k for k, r in audit.items() if r["status"] == "ok"} == set(stored)


def test_timestamps_of_any_length_count(spark):
    times = ["1" * n for n in (13, 24, 25, 36, 39, 60)]
    messages = _messages(spark, [f'{{"timestamp":"{t}"}}' for t in times])
    assert ingest_latency_profile(messages).first()["events"] == len(times)


def test_long_chains_of_accounts_form_one_ring(spark):
    edges = [(f"a{k:04}", f"d{k + j}") for k in range(400) for j in (0, 1)]
    labels = account_components(spark.createDataFrame(edges, "UID string, IMEI string"))
    assert {r["label"] for r in labels.collect()} == {"a0000"}


def test_secret_stays_out_of_plans(spark):
    bronze = bronze_from_messages(_messages(spark, ['{"uid":"1"}']), "very-secret-pepper")
    bronze.collect()
    assert "very-secret-pepper" not in bronze._jdf.queryExecution().toString()
