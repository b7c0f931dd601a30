"""Exact nearest-rank percentiles per group without sorting a whole group in one task.

The nearest-rank percentile q of n values is the smallest value L with at
least ceil(q n) values <= L. Sorting each group in one task does not scale
when one group (a busy hour) holds a large share of the rows, so the answer is
found in three grouped passes:

1. ``percentile_approx`` (a bounded sketch per group) brackets the answer
   between the approximate percentiles q - e and q + e, e being twice the
   sketch's rank error;
2. one aggregation counts the values below the bracket;
3. only the distinct values inside the bracket (a small share of the group)
   are ordered to find the exact rank.

A group whose bracket misses the answer (not expected from the sketch's
guarantee) is answered by ordering all of its distinct values, so the result
is always exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window, functions as F

from takeover_watch.workspace import ensure_checkpoint_dir

SKETCH_ACCURACY = 10_000


def _rank_target(n, q: float):
    """ceil(q * n) computed exactly on longs, at least 1."""
    frac = Fraction(str(q))
    num, den = frac.numerator, frac.denominator
    r = F.call_function("div", n * F.lit(num) + F.lit(den - 1), F.lit(den))
    return F.greatest(r, F.lit(1))


def nearest_rank_percentiles(df: DataFrame, keys: Sequence[str], value: str,
                             quantiles: Sequence[float], names: Sequence[str],
                             accuracy: int = SKETCH_ACCURACY, materialize: bool = True) -> DataFrame:
    """One row per group: ``keys`` and one column per quantile, named by ``names``.

    NULL values are ignored; a group with no non-NULL value gets no row.
    ``materialize=False`` skips checkpointing the input (for an input that is
    already a checkpoint or cheap to recompute).
    """
    keys = list(keys)
    c = F.col
    ensure_checkpoint_dir(df.sparkSession)
    # The passes below all start from these few columns; checkpointing them
    # computes the (possibly costly) input once and cuts the lineage.
    rows = df.where(c(value).isNotNull()).select(*keys, c(value).alias("_x"))
    if materialize:
        rows = rows.checkpoint()
    counts = rows.groupBy(*keys, "_x").agg(F.count(F.lit(1)).alias("_n"))
    eps = 2.0 / accuracy
    probes = []
    for q in quantiles:
        probes += [max(0.0, q - eps), min(1.0, q + eps)]
    sketch = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_total"),
        F.percentile_approx("_x", probes, accuracy).alias("_p"))
    bounds = sketch.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(i).alias("_qi"), _rank_target(c("_total"), q).alias("_r"),
                 c("_p")[2 * i].alias("_lo"), c("_p")[2 * i + 1].alias("_hi"))
        for i, q in enumerate(quantiles)])).alias("_b")).select(*keys, "_b.*")

    def locate(candidates: DataFrame) -> DataFrame:
        """Exact answer per (group, quantile) from below-bracket counts and bracket values."""
        below = candidates.groupBy(*keys, "_qi").agg(
            F.sum(F.when(c("_x") < c("_lo"), c("_n")).otherwise(0)).alias("_below"))
        band = candidates.where((c("_lo").isNull() | (c("_x") >= c("_lo")))
                                & (c("_hi").isNull() | (c("_x") <= c("_hi"))))
        w = Window.partitionBy(*keys, "_qi").orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
        ranked = (band.join(below, [*keys, "_qi"])
                  .withColumn("_cum", c("_below") + F.sum("_n").over(w)))
        # A bracket starting above the answer (below >= r) finds nothing and falls back.
        hit = (c("_cum") >= c("_r")) & (c("_below") < c("_r"))
        return ranked.where(hit).groupBy(*keys, "_qi").agg(F.min("_x").alias("_v"))

    joined = counts.join(bounds, keys)
    found = locate(joined)
    missed = bounds.join(found, [*keys, "_qi"], "left_anti").select(*keys, "_qi", "_r")
    # Unbounded bracket (NULL bounds) for the groups the sketch missed.
    unbounded = (missed.withColumn("_lo", F.lit(None).cast(counts.schema["_x"].dataType))
                 .withColumn("_hi", F.lit(None).cast(counts.schema["_x"].dataType)))
    fallback = locate(counts.join(unbounded, keys))
    answers = found.unionByName(fallback)
    return (answers.groupBy(*keys)
            .agg(*[F.max(F.when(c("_qi") == i, c("_v"))).alias(name) for i, name in enumerate(names)]))
