import os

from pyspark.sql import functions as F

from takeover_watch.operators import scoring as S
from takeover_watch.sources.tables import read_table
from tests.conftest import data_dir


def test_classifier_ranks_held_out_cases(spark):
    base = data_dir("sf0.1")
    silver, cases = read_table(spark, base, "login_access_silver"), read_table(spark, base, "takeover_cases")
    scores, _, auc = S.takeover_scores(silver, cases)
    labels = S.case_labels(cases).where(F.col("DAT_REF") >= "2024-11-11")
    counts = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    if counts.get(1.0, 0) >= 20 and counts.get(0.0, 0) >= 20:
        assert auc is not None and auc >= 0.75
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    active = S.activity(silver).select("UID", "DAT_REF")
    expected = active.unionByName(labels.select("UID", "DAT_REF")).distinct().count()
    assert scores.count() == expected
    assert scores.select("UID", "DAT_REF").distinct().count() == expected


def test_classifier_is_repeatable(spark, small):
    silver, cases = read_table(spark, small, "login_access_silver"), read_table(spark, small, "takeover_cases")
    a = S.takeover_scores(silver, cases)[0]
    b = S.takeover_scores(silver.repartition(3), cases)[0]
    joined = a.alias("a").join(b.alias("b"), ["UID", "DAT_REF"])
    assert joined.count() == a.count()
    assert joined.where(F.abs(F.col("a.score") - F.col("b.score")) > 1e-6).count() == 0


def test_anomaly_scores_single_out_busy_accounts(spark, medium):
    silver = read_table(spark, medium, "login_access_silver")
    out = S.anomaly_scores(silver)
    assert out.where(F.col("score") < 0).count() == 0
    assert out.count() == silver.where(F.col("UID").isNotNull()).select("UID", "DAT_REF").distinct().count()
    busiest = out.orderBy(F.col("attempts").desc()).first()
    quiet = out.where(F.col("attempts") == 1).where(F.col("devices") == 1).first()
    assert busiest.score > 3 and quiet.score == 0.0
    assert os.environ["TEST_DATA_DIR"]
