"""Storage behaviour of the layer tables: reruns, other days, append mode, upkeep operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from takeover_watch.operators.upkeep import compact_days, purge_days_before, upsert_rows
from takeover_watch.plans import core
from takeover_watch.plans import layers as L
from takeover_watch.schemas import GOLD_COLUMNS
from takeover_watch.sources.tables import read_table
from takeover_watch.workspace import new_run_folder
from tests.helpers import spark_rows


def _day_counts(spark, table):
    return {r[0]: r[1] for r in L.read_layer(spark, table).groupBy("DAT_REF").count().collect()}


def test_silver_rerun_changes_nothing_and_spares_other_days(spark, small):
    names = L.unique_layers(new_run_folder(spark, "rerun"))
    bronze = read_table(spark, small, "login_access_bronze")
    L.create_bronze(spark, names)
    bronze.write.insertInto(names.bronze)
    core.silver_day_job(spark, names, "2024-11-01")
    core.silver_day_job(spark, names, "2024-11-02")
    first = _day_counts(spark, names.silver)
    core.silver_day_job(spark, names, "2024-11-01")
    assert _day_counts(spark, names.silver) == first and set(first) == {"2024-11-01", "2024-11-02"}
    core.silver_day_job(spark, names, "2024-11-01", append=True)
    doubled = _day_counts(spark, names.silver)
    assert doubled["2024-11-01"] == 2 * first["2024-11-01"] and doubled["2024-11-02"] == first["2024-11-02"]
    core.gold_day_job(spark, names, "2024-11-02")
    gold = spark_rows(L.read_layer(spark, names.gold).select(*GOLD_COLUMNS))
    core.gold_day_job(spark, names, "2024-11-02")
    assert spark_rows(L.read_layer(spark, names.gold).select(*GOLD_COLUMNS)) == gold


def test_empty_day_clears_its_partition(spark, small):
    names = L.unique_layers(new_run_folder(spark, "empty-day"))
    L.create_gold(spark, names)
    silver = read_table(spark, small, "login_access_silver")
    from takeover_watch.operators.gold import gold_from_silver
    L.replace_days(spark, names.gold, gold_from_silver(silver))
    before = _day_counts(spark, names.gold)
    L.replace_day(spark, names.gold, gold_from_silver(silver.limit(0)), "2024-11-03")
    after = _day_counts(spark, names.gold)
    assert "2024-11-03" not in after and all(after[d] == before[d] for d in after)


def _made_up_gold(spark):
    # Invented gold rows, including a NULL account and an unparsable day.
    rows = [("u1", 1, "2024-11-01"), ("u2", 2, "2024-11-01"), (None, 3, "2024-11-01"),
            ("u1", 4, "2024-11-05"), ("u3", 5, "not-a-day"), ("u4", 6, "2024-10-20")]
    df = spark.createDataFrame(rows, "UID string, n int, DAT_REF string")
    cols = [F.col("UID")] + [F.col("n").alias(c) for c in GOLD_COLUMNS[1:-1]] + [F.col("DAT_REF")]
    return df.select(*cols)


def test_upsert_replaces_matches_keeps_the_rest_and_is_idempotent(spark):
    names = L.unique_layers(new_run_folder(spark, "upsert"))
    L.create_gold(spark, names)
    L.replace_days(spark, names.gold, _made_up_gold(spark))
    upd = spark.createDataFrame([(None, 30, "2024-11-01"), ("u9", 9, "2024-11-01"), ("u1", 40, "2024-11-05")],
                                "UID string, n int, DAT_REF string")
    upd = upd.select(F.col("UID"), *[F.col("n").alias(c) for c in GOLD_COLUMNS[1:-1]], F.col("DAT_REF"))
    upsert_rows(spark, names.gold, upd)
    once = spark_rows(L.read_layer(spark, names.gold).select("UID", "ATTEMPT_ACCESS", "DAT_REF"))
    upsert_rows(spark, names.gold, upd)
    twice = spark_rows(L.read_layer(spark, names.gold).select("UID", "ATTEMPT_ACCESS", "DAT_REF"))
    assert once == twice
    assert sorted(once, key=str) == sorted([("u1", 1, "2024-11-01"), ("u2", 2, "2024-11-01"), (None, 30, "2024-11-01"),
                                            ("u9", 9, "2024-11-01"), ("u1", 40, "2024-11-05"),
                                            ("u3", 5, "not-a-day"), ("u4", 6, "2024-10-20")], key=str)


def test_purge_drops_old_days_only(spark):
    names = L.unique_layers(new_run_folder(spark, "purge"))
    L.create_gold(spark, names)
    L.replace_days(spark, names.gold, _made_up_gold(spark))
    dropped = purge_days_before(spark, names.gold, "2024-11-07", 7)
    assert dropped == ["2024-10-20"]
    assert set(_day_counts(spark, names.gold)) == {"2024-11-01", "2024-11-05", "not-a-day"}
    assert purge_days_before(spark, names.gold, "2024-11-07", 7) == []


def test_compaction_keeps_the_multiset(spark, small):
    names = L.unique_layers(new_run_folder(spark, "compact"))
    L.create_gold(spark, names)
    gold = _made_up_gold(spark).unionByName(_made_up_gold(spark)).repartition(6)
    L.replace_days(spark, names.gold, gold, rebalance=False)
    before = spark_rows(L.read_layer(spark, names.gold).select(*GOLD_COLUMNS))
    compact_days(spark, names.gold)
    assert spark_rows(L.read_layer(spark, names.gold).select(*GOLD_COLUMNS)) == before
    assert L.table_detail(spark, names.gold).first().num_files == 4


def test_drop_layers_needs_a_list(spark):
    with pytest.raises(TypeError):
        L.drop_layers(spark, "some_layer")
    assert dt.date(2024, 11, 1)
