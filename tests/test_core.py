from takeover_watch.plans import core
from tests.helpers import assert_same, duck


def test_silver_clean_day_matches_sql(spark, medium):
    assert_same(core.silver_clean_day(spark, medium), duck(medium), core.SILVER_CLEAN_DAY_SQL)


def test_silver_clean_all_days_matches_sql(spark, medium):
    assert_same(core.silver_clean_all_days(spark, medium), duck(medium),
                core.SILVER_CLEAN_ALL_DAYS_SQL)


def test_gold_day_matches_sql(spark, medium):
    assert_same(core.gold_user_risk_day(spark, medium), duck(medium), core.GOLD_USER_RISK_DAY_SQL)


def test_gold_all_days_matches_sql(spark, medium):
    assert_same(core.gold_user_risk_all_days(spark, medium), duck(medium),
                core.GOLD_USER_RISK_ALL_DAYS_SQL)


def test_daily_risk_run_matches_sql(spark, medium):
    assert_same(core.daily_risk_run(spark, medium), duck(medium), core.DAILY_RISK_RUN_SQL)


def test_gold_laws(spark, medium):
    from pyspark.sql import functions as F
    gold = core.gold_user_risk_all_days(spark, medium)
    bad = gold.where(
        (F.col("SUCCESS_ACCESS") > F.col("ATTEMPT_ACCESS"))
        | (F.col("DEVICES") > F.col("ATTEMPT_ACCESS"))
        | (F.col("TRANSACTIONS_DEVICES") > F.col("DEVICES"))
        | (F.col("LOCATIONS") > F.col("ATTEMPT_ACCESS")))
    assert bad.count() == 0
    silver_rows = spark.read.parquet(f"{medium}/login_access_silver.parquet").count()
    assert gold.agg(F.sum("ATTEMPT_ACCESS")).first()[0] == silver_rows


def test_odd_tables_run(spark, odd):
    assert core.gold_user_risk_all_days(spark, odd).count() > 0
    assert core.silver_clean_all_days(spark, odd).count() > 0
