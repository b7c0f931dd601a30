"""Every state that the gold rows have had, so that auditors can see what gold said on any date.

Each run adds the rows it changed, in a partition of its own. A state holds from the run
that first gave it to the run that gave the next one, so adding a state closes the one before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from takeover_watch.functions.identifiers import packed, unpacked
from takeover_watch.plans import layers as L
from takeover_watch.schemas import GOLD_COLUMNS, GOLD_SCHEMA
from takeover_watch.workspace import passing_tables

CHANGES_SCHEMA = T.StructType([*GOLD_SCHEMA.fields, T.StructField("valid_from", T.StringType())])
COUNTS = [c for c in GOLD_COLUMNS if c not in ("UID", "DAT_REF")]


def _table(names: L.LayerNames) -> str:
    return f"{names.gold_db}.history"


def record_states(spark: SparkSession, names: L.LayerNames, days: Sequence[str], run_day: str) -> None:
    """Compare the given days of gold with their last states and add what is new; a row that has gone gets NULL counts.

    What this run recorded before is replaced and later runs are not looked at, so a run can be repeated.
    """
    L.create_table(spark, _table(names), CHANGES_SCHEMA, partition_by="valid_from")
    if not days:
        return
    c = F.col
    past = L.read_layer(spark, _table(names)).where(c("valid_from") < run_day)
    gold = L.read_layer(spark, names.gold).withColumn("valid_from", F.lit(run_day))
    rows = past.unionByName(gold).where(c("DAT_REF").isin(list(days)))
    is_new, counts = c("valid_from") == run_day, F.struct(*COUNTS)
    none = F.struct(*[F.lit(None).cast("int").alias(k) for k in COUNTS])
    compared = rows.groupBy(packed(c("UID")).alias("account"), "DAT_REF").agg(
        F.coalesce(F.max_by(counts, F.when(~is_new, c("valid_from"))), none).alias("old"),
        F.coalesce(F.max(F.when(is_new, counts)), none).alias("new"))
    changed = compared.where(~c("old").eqNullSafe(c("new"))).select(unpacked(c("account")).alias("UID"), "DAT_REF", "new.*")
    with passing_tables(spark, "gold-history") as keep:
        L.replace_day(spark, _table(names), keep(changed), run_day, "valid_from")


def states(spark: SparkSession, names: L.LayerNames) -> DataFrame:
    """All states; those without ``valid_to`` are gold as it stands."""
    runs = Window.partitionBy("UID", "DAT_REF").orderBy("valid_from")
    return (L.read_layer(spark, _table(names)).withColumn("valid_to", F.lead("valid_from").over(runs))
            .where("ATTEMPT_ACCESS IS NOT NULL").select(*GOLD_COLUMNS, "valid_from", "valid_to"))
