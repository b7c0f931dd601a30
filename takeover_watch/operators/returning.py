"""Accounts that come back, estimated from one small summary per day.

A summary is a theta sketch: a sample of hashed account ids from which the size of
unions and intersections can be estimated. Its size is bounded however many accounts
log in, and summaries of single days can be merged into those of longer periods.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from takeover_watch.plans.layers import create_table, read_layer, replace_days

#: Hashes kept in a summary, as a power of two: 512 KB at most and errors of about 0.4%.
SIZE_POWER = 16
SUMMARY = "accounts binary, DAT_REF string"


def day_summaries(silver: DataFrame) -> DataFrame:
    """DAT_REF and the summary of its accounts; a day without known accounts has an empty one."""
    return silver.groupBy("DAT_REF").agg(F.theta_sketch_agg("UID", SIZE_POWER).alias("accounts"))


def add_day_summaries(spark: SparkSession, silver: DataFrame, table: str) -> None:
    """Store the summaries of the days present in ``silver``; those of other days stay."""
    create_table(spark, table, spark.createDataFrame([], SUMMARY).schema, partition_by="DAT_REF")
    replace_days(spark, table, day_summaries(silver))


def _both(first: Column, second: Column) -> list[Column]:
    """Estimates for two summaries: accounts in each, and in both, which can't exceed either."""
    size_a, size_b = F.theta_sketch_estimate(first), F.theta_sketch_estimate(second)
    both = F.greatest(F.lit(0), F.least(F.theta_sketch_estimate(F.theta_intersection(first, second)), size_a, size_b))
    return [size_a.cast("long").alias("first_accounts"), size_b.cast("long").alias("second_accounts"),
            both.cast("long").alias("both_accounts")]


def compare_periods(summaries: DataFrame, first: Sequence[str], second: Sequence[str]) -> DataFrame:
    """One row: estimated accounts of two sets of days and of both, from the summaries alone."""
    def merged(days: Sequence[str], name: str) -> DataFrame:
        return summaries.where(F.col("DAT_REF").isin(list(days))).agg(F.theta_union_agg("accounts", SIZE_POWER).alias(name))

    return merged(first, "a").select("a", merged(second, "b").scalar().alias("b")).select(*_both(F.col("a"), F.col("b")))


def returning_accounts(spark: SparkSession, table: str) -> DataFrame:
    """For each pair of stored days: estimated accounts of each day and of both."""
    summaries = read_layer(spark, table)
    days = sorted(r[0] for r in summaries.select("DAT_REF").where("DAT_REF IS NOT NULL").collect())
    pairs = spark.createDataFrame(list(combinations(days, 2)), "first_day string, second_day string")
    a, b = summaries.toDF("a", "first_day"), summaries.toDF("b", "second_day")
    return pairs.join(a, "first_day").join(b, "second_day").select("first_day", "second_day", *_both(F.col("a"), F.col("b")))
