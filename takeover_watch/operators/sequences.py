"""Order-dependent computations that stay parallel when one key is hot.

A window partitioned by an account or an entity alone puts every row of that
key into one task, and one account can hold a large share of all logins. The
helpers here cut each key's timeline into fixed chunks of time, so a window
never spans more than one chunk (plus, for trailing windows, the chunk before
it), and carry what crosses a chunk boundary through a small per-chunk summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from takeover_watch.functions.epoch import floor_div


def running_total(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str,
                  chunk_col: str, out_col: str) -> DataFrame:
    """Adds ``out_col``: the sum of ``value_col`` over the key's rows up to and including this one.

    Rows are ordered by ``order_col`` (unique within a key). ``chunk_col`` must be
    non-decreasing in ``order_col`` (for example the day of a timestamp). Each
    chunk is summed on its own, and the totals of earlier chunks come from one
    small row per chunk, so no task sees more than one chunk of one key.
    """
    keys = list(keys)
    c = F.col
    within = Window.partitionBy(*keys, chunk_col).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = df.withColumn("_local", F.sum(value_col).over(within))
    chunk_sums = df.groupBy(*keys, chunk_col).agg(F.sum(value_col).alias("_chunk_sum"))
    before = Window.partitionBy(*keys).orderBy(chunk_col).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = chunk_sums.select(
        *keys, chunk_col,
        F.coalesce(F.sum("_chunk_sum").over(before), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, [*keys, chunk_col], "left")
    return joined.withColumn(out_col, c("_local") + c("_offset")).drop("_local", "_offset")


def trailing_sum(points: DataFrame, keys: Sequence[str], second_col: str, weight_col: str,
                 span: int, include_same_second: bool, out_col: str) -> DataFrame:
    """Adds ``out_col``: the key's total ``weight_col`` with seconds in a trailing span.

    The span is ``[s - span, s]`` when ``include_same_second`` is true and
    ``[s - span, s)`` otherwise, ``s`` being the row's ``second_col`` (a long).
    ``points`` should hold one row per key and second (pre-aggregated), so each
    window holds at most two chunks of ``span`` seconds whatever the key's volume.

    Every row is also copied into the next chunk as context: a window at second
    ``s`` of chunk ``k`` reaches back at most ``span`` seconds, into chunk ``k - 1``.
    """
    keys = list(keys)
    c = F.col
    chunk = floor_div(c(second_col), span)
    own = points.withColumn("_chunk", chunk).withColumn("_own", F.lit(True))
    context = (points.select(*keys, second_col, weight_col)
               .withColumn("_chunk", chunk + 1).withColumn("_own", F.lit(False)))
    upper = 0 if include_same_second else -1
    w = Window.partitionBy(*keys, "_chunk").orderBy(second_col).rangeBetween(-span, upper)
    both = own.unionByName(context, allowMissingColumns=True)
    summed = both.withColumn(out_col, F.coalesce(F.sum(weight_col).over(w), F.lit(0)))
    return summed.where(c("_own")).drop("_chunk", "_own")


def previous_in_order(points: DataFrame, keys: Sequence[str], order_col: str,
                      carry: Sequence[str], chunk: Column, prefix: str = "prev_") -> DataFrame:
    """Adds ``prev_<col>`` for ``order_col`` and each ``carry`` column: the key's previous row.

    ``order_col`` must be unique within a key and ``chunk`` non-decreasing in it.
    Inside a chunk the previous row comes from ``lag``; the first row of a chunk
    takes the last row of the nearest earlier chunk of the same key, found over
    one summary row per chunk.
    """
    keys = list(keys)
    cols = [order_col, *carry]
    c = F.col
    with_chunk = points.withColumn("_chunk", chunk)
    w = Window.partitionBy(*keys, "_chunk").orderBy(order_col)
    lagged = with_chunk.select("*", *[F.lag(x).over(w).alias(prefix + x) for x in cols])
    last = with_chunk.groupBy(*keys, "_chunk").agg(
        F.max(F.struct(*[c(x) for x in cols])).alias("_last"))
    over_chunks = Window.partitionBy(*keys).orderBy("_chunk")
    prev_last = last.select(*keys, "_chunk", F.lag("_last").over(over_chunks).alias("_prev_last"))
    joined = lagged.join(prev_last, [*keys, "_chunk"], "left")
    first_in_chunk = c(prefix + order_col).isNull()
    return joined.select(
        *[c(x) for x in with_chunk.columns if x != "_chunk"],
        *[F.when(first_in_chunk, c("_prev_last")[x]).otherwise(c(prefix + x)).alias(prefix + x)
          for x in cols])


def running_max_before(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str,
                       chunk_col: str, out_col: str) -> DataFrame:
    """Adds ``out_col``: the largest ``value_col`` over the key's earlier rows (NULL for the first).

    Same chunking as ``running_total``: a window inside each chunk, plus the
    maximum of all earlier chunks from one summary row per chunk.
    """
    keys = list(keys)
    c = F.col
    within = Window.partitionBy(*keys, chunk_col).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    local = df.withColumn("_local", F.max(value_col).over(within))
    chunk_max = df.groupBy(*keys, chunk_col).agg(F.max(value_col).alias("_chunk_max"))
    before = Window.partitionBy(*keys).orderBy(chunk_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunk_max.select(*keys, chunk_col, F.max("_chunk_max").over(before).alias("_earlier"))
    joined = local.join(offsets, [*keys, chunk_col], "left")
    return joined.withColumn(out_col, F.greatest(c("_local"), c("_earlier"))).drop("_local", "_earlier")


def running_state(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], chunk_col: str,
                  sums: Sequence[str], peaks: Sequence[str]) -> DataFrame:
    """``df`` with each column replaced by its state after the row: the key's total so far, or its largest value so far.

    Same chunking as ``running_total``, for several columns at once. Rows are ordered by
    ``order_cols``, of which ``chunk_col`` must be a non-decreasing function. Keys and chunks
    that are NULL have no earlier chunks.
    """
    keys = list(keys)
    c = F.col
    columns = {name: F.sum for name in sums} | {name: F.max for name in peaks}
    within = Window.partitionBy(*keys, chunk_col).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy(chunk_col).rowsBetween(Window.unboundedPreceding, -1)
    chunks = df.groupBy(*keys, chunk_col).agg(*[f(name).alias(name) for name, f in columns.items()])
    earlier = chunks.select(*keys, chunk_col, *[f(name).over(before).alias(f"_{name}") for name, f in columns.items()])
    local = df.withColumns({name: f(name).over(within) for name, f in columns.items()})
    zero = F.lit(0)
    return local.join(earlier, [*keys, chunk_col], "left").withColumns(
        {name: F.coalesce(name, zero) + F.coalesce(f"_{name}", zero) for name in sums}
        | {name: F.greatest(name, f"_{name}") for name in peaks}).drop(*[f"_{name}" for name in columns])
