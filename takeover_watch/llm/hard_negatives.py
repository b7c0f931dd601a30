"""Hard negatives for contrastive training: vectors close to an anchor that have another label.

Each vector is cut into segments, of which only the mean and the deviation (the length of
what remains after the mean is taken off) are compared at first. For one segment the inner
product lies within the product of the deviations around the product of the means times
the segment's length. Few long segments rule out a part of the pairs, more and shorter ones
a further part, and only the rest are scored exactly.

Anchors are a fixed set of queries; they are sent to the rows in blocks of bounded size,
and every task keeps only its best rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from takeover_watch.workspace import new_run_folder, stored

#: Components are scored as whole numbers of this fraction, so that sums are exact.
SCALE = 256
#: Anchors sent to the tasks at a time, and rows compared with them at once.
ANCHOR_BLOCK = 4_096
ROW_BLOCK = 1_024
#: Segments of each vector, from coarse to fine.
SEGMENTS = (1, 4, 16)
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def usable(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id, label and the scaled vector ``v`` of the rows that can take part, one for each vec_id."""
    vector = vectors["embedding"]
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    rows = vectors.where(vectors["vec_id"].isNotNull() & vectors["label"].isNotNull() & sound).select(
        vectors["vec_id"].alias("vec_id"), vectors["label"].alias("label"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"))
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("r")).select("vec_id", "r.label", "r.v")


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector, cut or filled with zeros to ``width``."""
    lists = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.diff(lists.offsets.to_numpy())
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(len(lists), width)
    out = np.zeros((len(lists), width))
    for row, part in zip(out, np.split(flat, np.cumsum(sizes)[:-1]) if len(lists) else []):
        row[:len(part)] = part[:width]
    return out


def summary(m: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Means, each times the root of its segment's length, and deviations of all vectors."""
    bounds = np.unique(np.linspace(0, m.shape[1], segments + 1).astype(int))
    starts, lengths = bounds[:-1], np.diff(bounds)
    if not len(starts):
        return np.zeros((len(m), 0)), np.zeros((len(m), 0))
    means = np.add.reduceat(m, starts, axis=1) / lengths
    rest = m - np.repeat(means, lengths, axis=1)
    return means * np.sqrt(lengths), np.sqrt(np.add.reduceat(rest * rest, starts, axis=1))


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers; those too large for doubles are added as integers."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if largest < 2 ** 53:
        return a @ b.T
    return a.astype(np.int64) @ b.astype(np.int64).T


@dataclass
class Anchors:
    """A block of queries. Each has several searches: the best rows with a score from ``low`` to ``high``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    keep: int


class Best:
    """The best rows found so far for every search of every anchor."""

    def __init__(self, anchors: Anchors) -> None:
        self.keep = anchors.keep
        # A row is taken if it scores more than ``floor``, or as much with a smaller id than ``last``.
        self.floor = anchors.low - 1
        self.last = np.full(anchors.low.shape, np.iinfo(np.int64).min)
        self.search = self.ids = np.zeros(0, np.int64)
        self.scores = np.zeros(0)

    def add(self, search: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        search, scores, ids = (np.concatenate(p) for p in
                               ((self.search, search), (self.scores, scores), (self.ids, ids)))
        order = np.lexsort((ids, -scores, search))
        search = search[order]
        place = np.arange(len(search)) - np.searchsorted(search, search)
        last, full = order[place == self.keep - 1], search[place == self.keep - 1]
        self.floor.flat[full], self.last.flat[full] = scores[last], ids[last]
        kept = order[place < self.keep]
        self.search, self.scores, self.ids = search[place < self.keep], scores[kept], ids[kept]


def search_block(anchors: Anchors, summaries: list, best: Best, ids: np.ndarray, labels: np.ndarray,
                 vectors: np.ndarray) -> None:
    """Compare some rows with all anchors: segments from coarse to fine, then exact scores of what is left."""
    rows, queries = np.arange(len(ids)), np.arange(len(anchors.ids))
    possible = (labels[:, None] == anchors.labels) == anchors.same_label
    least, most = best.floor.min(axis=1), anchors.high.max(axis=1)
    for (query_means, query_deviations), segments in zip(summaries, SEGMENTS):
        means, deviations = summary(vectors[rows], segments)
        middle, reach = means @ query_means[queries].T, deviations @ query_deviations[queries].T
        possible &= (middle + reach > least[queries] - 0.5) & (middle - reach < most[queries] + 0.5)
        r, q = possible.any(axis=1), possible.any(axis=0)
        rows, queries, possible = rows[r], queries[q], possible[np.ix_(r, q)]
    if not len(rows):
        return
    scores = exact_scores(vectors[rows], anchors.vectors[queries])
    row_ids = ids[rows][:, None]
    possible &= row_ids != anchors.ids[queries]
    searches = anchors.low.shape[1]
    for k in range(searches):
        floor, last = best.floor[queries, k], best.last[queries, k]
        better = (scores > floor) | ((scores == floor) & (row_ids < last))
        r, q = np.nonzero(possible & better & (scores <= anchors.high[queries, k]))
        best.add(queries[q] * searches + k, scores[r, q].astype(float), ids[rows[r]])


def best_rows(rows: DataFrame, anchors: Anchors) -> DataFrame:
    """anchor (its place in the block), search, vec_id, score, rank: the best rows of each search."""
    sent = rows.sparkSession.sparkContext.broadcast(anchors)  # at most ANCHOR_BLOCK vectors

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = sent.value
        best, size = Best(block), 64  # the first rows are few, as all of them may be taken
        summaries = [summary(block.vectors, s) for s in SEGMENTS]
        for batch in batches:
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
            vectors, at = matrix(batch.column("v"), block.vectors.shape[1]), 0
            while at < len(ids):
                part = slice(at, at + size)
                search_block(block, summaries, best, ids[part], labels[part], vectors[part])
                at, size = at + size, min(2 * size, ROW_BLOCK)
        anchor, search = np.divmod(best.search, block.low.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(search), pa.array(best.ids.astype(np.int64)),
                                          pa.array(best.scores.astype(np.int64))],
                                         ["anchor", "search", "vec_id", "score"])

    order = Window.partitionBy("anchor", "search").orderBy(F.desc("score"), "vec_id")
    return (rows.mapInArrow(run, "anchor long, search long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= anchors.keep))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """For every anchor and each of its positives, the closest rows of other labels within a band of scores.

    A row's score is its inner product with the anchor, components scaled and rounded down.
    Positives are the ``positives`` best other rows of the anchor's label. Negatives of a
    positive score from ``low_percent`` to ``high_percent`` of it; the best ``negatives`` are
    returned, by falling score, ties by smaller vec_id. ``is_anchor`` is a condition on vec_id.

    Rows with a null id, label or vector, or with a null or infinite component or NaN take
    no part. Of rows with the same vec_id the one with the smallest label and vector counts.
    Vectors are compared over the anchors' longest width, missing components being zero. An
    anchor without positives has no rows, and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    spread = spark.sparkContext.defaultParallelism
    rows = stored(usable(vectors).repartition(spread, "vec_id"), "vectors")
    queries = rows.where(is_anchor)
    blocks = -(-queries.count() // ANCHOR_BLOCK)
    folder = new_run_folder(spark, "hard-negatives")
    spark.createDataFrame([], RESULT).write.parquet(folder)
    for block in range(blocks):
        found = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if not found.num_rows:
            continue
        ids, labels = (found.column(c).to_numpy() for c in ("vec_id", "label"))
        width = max(len(v) for v in found.column("v"))
        query_vectors = matrix(found.column("v"), width)
        anything = np.full((len(ids), 1), np.inf)
        close = best_rows(rows, Anchors(ids, labels, query_vectors, -anything, anything, True, positives)).toArrow()
        # At most ``positives`` rows for each anchor of the block; a search without one matches nothing.
        low, high = np.full((len(ids), positives), np.inf), np.full((len(ids), positives), -np.inf)
        place = (close.column("anchor").to_numpy(), close.column("rank").to_numpy() - 1)
        score = close.column("score").to_numpy()
        low[place], high[place] = -(-score * low_percent // 100), score * high_percent // 100
        taken = best_rows(rows, Anchors(ids, labels, query_vectors, low, high, False, negatives))
        names = spark.createDataFrame(pa.table({
            "anchor": place[0], "search": place[1].astype(np.int64), "anchor_id": ids[place[0]],
            "positive_id": close.column("vec_id"), "positive_score": score}))
        (taken.join(F.broadcast(names), ["anchor", "search"])
         .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score")).write.mode("append").parquet(folder))
    return spark.read.schema(RESULT).parquet(folder)
