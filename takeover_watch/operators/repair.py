"""Find the days whose stored silver or gold no longer matches bronze, and rebuild only those.

Rows are compared by two 64-bit hashes over all their columns, so one narrow shuffle
shows for each day which stored rows are surplus and which are missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from takeover_watch.config import DEFAULT_THRESHOLDS, RiskThresholds
from takeover_watch.operators.gold import gold_from_stored
from takeover_watch.operators.silver import clean_events
from takeover_watch.plans import layers as L
from takeover_watch.workspace import passing_tables

REPORT = "layer string, DAT_REF string, stored_rows long, right_rows long, surplus_rows long, missing_rows long"


def differing_days(stored: DataFrame, right: DataFrame) -> DataFrame:
    """Per day whose rows differ, order aside: stored and right rows, surplus and missing ones."""
    c = F.col

    def hashed(rows: DataFrame, side: int) -> DataFrame:
        whole = F.to_json(F.struct(*[c(name) for name in right.columns]), {"ignoreNullFields": "false"})
        return rows.select("DAT_REF", F.xxhash64(whole).alias("a"), F.xxhash64(F.lit("second"), whole).alias("b"),
                           F.lit(side).alias("stored"), F.lit(1 - side).alias("right"))

    rows = hashed(stored, 1).unionByName(hashed(right, 0)).groupBy("DAT_REF", "a", "b").agg(
        F.sum("stored").alias("stored"), F.sum("right").alias("right"))
    return (rows.groupBy("DAT_REF").agg(
        F.sum("stored").alias("stored_rows"), F.sum("right").alias("right_rows"),
        F.sum(F.greatest(c("stored") - c("right"), F.lit(0))).alias("surplus_rows"),
        F.sum(F.greatest(c("right") - c("stored"), F.lit(0))).alias("missing_rows"))
        .where("surplus_rows + missing_rows > 0"))


def _repair(spark: SparkSession, table: str, right: DataFrame) -> list[tuple]:
    """Replace the differing days of one table; returns the report on them."""
    wrong = differing_days(L.read_layer(spark, table).select(*right.columns), right).collect()  # one row per day
    gone = [r["DAT_REF"] for r in wrong if not r["right_rows"]]
    rebuilt = [r["DAT_REF"] for r in wrong if r["right_rows"]]
    if rebuilt:
        L.replace_days(spark, table, right.where(F.col("DAT_REF").isin(rebuilt)))
    for day in gone:
        L.clear_partition(spark, table, {"DAT_REF": day})
    return [tuple(r) for r in wrong]


def repair_layers(spark: SparkSession, bronze: DataFrame, names: L.LayerNames,
                  thresholds: RiskThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Compare silver with ``bronze`` and gold with the right silver; replace the days that differ.

    One row per layer and day replaced. Running it again, also after a failure midway,
    finds only what is still wrong.
    """
    L.create_silver(spark, names)
    L.create_gold(spark, names)
    with passing_tables(spark, "repair") as keep:
        silver = _repair(spark, names.silver, keep(clean_events(bronze)))
        gold = _repair(spark, names.gold, keep(gold_from_stored(L.read_layer(spark, names.silver), thresholds)))
    return spark.createDataFrame([("silver", *r) for r in silver] + [("gold", *r) for r in gold], REPORT)
