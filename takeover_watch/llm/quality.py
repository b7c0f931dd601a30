"""A quality score for documents, learned from labelled ones.

Each text is reduced to a few statistics of its characters and words. Random
Fourier features turn a linear model over them into an approximation of one with
a Gaussian kernel. Every task sums its part of the normal equations, Spark adds the
parts, and the ridge solution scores all documents. Labelled rows kept out of that
fit then calibrate the scores: an isotonic curve makes them rates of good documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from takeover_watch.llm.documents import text_key, whole_text, without_documents
from takeover_watch.workspace import stored

FEATURES = 192
#: Width of the kernel, in standard deviations of the statistics.
WIDTH = 3.0
RIDGE = 1.0
#: Steps of the calibration curve.
STEPS = 200

#: Byte values whose share of a text is a statistic: upper case, digits, letters outside ASCII.
_GROUPS = (range(65, 91), range(48, 58), range(128, 256))
#: Signs that get a share each: ! # $ % & * | < > { } = . , and the line end.
_SIGNS = tuple(b"!#$%&*|<>{}=.,\n")
STATISTICS = len(_GROUPS) + len(_SIGNS) + 6


def text_statistics(text: str) -> list[float]:
    """What the score depends on; all zero for an empty text."""
    raw = np.frombuffer(text.encode(), np.uint8)
    words = text.split()
    if not words:
        return [0.0] * STATISTICS
    seen = np.bincount(raw, minlength=256)
    lines = text.split("\n")
    repeats = sum(map(str.__eq__, words, words[1:]))
    shares = [seen[list(g)].sum() for g in _GROUPS] + [seen[b] for b in _SIGNS]
    return [*(np.sqrt(np.array(shares) / len(raw))), repeats / len(words),
            len(set(words)) / len(words) ** 0.8, 1 - len(set(lines)) / len(lines),
            len(text) / len(words) / 10, np.log1p(len(words)) / 10, np.log1p(max(map(len, words))) / 10]


def _statistics(docs: DataFrame) -> DataFrame:
    """doc_id, text_key and the statistics of every document."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array([text_statistics(t) for t in batch.column("text").to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), x],
                                             ["doc_id", "text_key", "x"])

    text = whole_text(docs)
    rows = docs.select(docs["doc_id"].alias("doc_id"), text_key(text).alias("text_key"), text.alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(measure, f"doc_id {kind}, text_key long, x array<double>")


class Model:
    """Standardised statistics, their Fourier features, a ridge solution and a calibration curve."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray) -> None:
        draw = np.random.default_rng(7)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1.0)
        self.directions = draw.normal(size=(STATISTICS, FEATURES)) / WIDTH
        self.phases = draw.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.curve = (np.array([0.0]), np.array([0.5]))

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.spread, -10, 10)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(x), 1))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(x), *self.curve), 0.0, 1.0)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), float).reshape(len(column), STATISTICS)


def _normal_equations(rows: DataFrame, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Z'Z and Z'y over all rows; only cells of that fixed-size matrix leave a task."""
    size = FEATURES + 1

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            z = model.features(_matrix(batch.column("x")))
            total += z.T @ np.column_stack([z, batch.column("y").to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "part"])

    cells = np.zeros(size * (size + 1))
    for row in (rows.select("x", "y").mapInArrow(sums, "cell long, part double")
                .groupBy("cell").agg(F.sum("part").alias("total")).collect()):
        cells[row["cell"]] = row["total"]
    both = cells.reshape(size, size + 1)
    return both[:, :size], both[:, size]


def isotonic(weight: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``mean``: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for w, m in zip(weight, mean):
        pools.append([w, m, 1])
        while len(pools) > 1 and pools[-2][1] >= pools[-1][1]:
            w2, m2, n2 = pools.pop()
            w1, m1, n1 = pools.pop()
            pools.append([w1 + w2, (w1 * m1 + w2 * m2) / (w1 + w2), n1 + n2])
    return np.concatenate([np.full(n, m) for _, m, n in pools])


def _scored(rows: DataFrame, score, columns: list[str]) -> DataFrame:
    """The named columns and ``score``, a numpy function of the statistics ``x``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns),
                                              pa.array(score(_matrix(batch.column("x"))))], [*columns, "score"])

    kinds = dict(rows.dtypes)
    return rows.select(*columns, "x").mapInArrow(run, ", ".join(f"{c} {kinds[c]}" for c in columns) + ", score double")


def fit(labelled: DataFrame) -> Model:
    """A model from rows (x, y, calibrates): all of them count, none is sampled.

    Without labelled rows every document scores one half.
    """
    moments = labelled.select(F.posexplode("x").alias("k", "v")).groupBy("k").agg(
        F.avg("v").alias("mean"), F.stddev_pop("v").alias("spread")).collect()
    if not moments:
        return Model(np.zeros(STATISTICS), np.ones(STATISTICS))
    by_place = {r["k"]: (r["mean"], r["spread"]) for r in moments}
    mean, spread = np.array([by_place[k] for k in range(STATISTICS)]).T
    model = Model(mean, spread)
    gram, right = _normal_equations(labelled.where("NOT calibrates"), model)
    model.weights = np.linalg.solve(gram + RIDGE * np.eye(len(gram)), right)
    # Scores of labelled rows lie about 0 and 1; each step of the curve is one group.
    step = F.floor(F.greatest(F.lit(-0.5), F.least(F.lit(1.5), F.col("score"))) * (STEPS / 2))
    groups = (_scored(labelled.where("calibrates"), model.raw, ["y"]).groupBy(step.alias("step"))
              .agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("at"), F.avg("y").alias("rate"))
              .orderBy("step").collect())
    if groups:
        n, at, rate = np.array([(g["n"], g["at"], g["rate"]) for g in groups]).T
        model.curve = (at, isotonic(n, rate))
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: Column | None = None,
                   threshold: float = 0.3) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1), predicted (score >= threshold), text_key.

    ``held_out`` says which documents no label is learned from (by default those
    whose crc32 of the id leaves no remainder by 5). Null texts are empty and score
    like empty ones; null labels and ids without a document are ignored; of repeated
    labels each counts; an empty table gives an empty result.
    """
    if held_out is None:
        held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    measured = stored(_statistics(docs), "text-statistics")
    known = labels.where(labels["quality"].isNotNull()).select(
        labels["doc_id"].alias("doc_id"), labels["quality"].cast("double").alias("y"))
    labelled = stored(measured.where(~F.coalesce(held_out, F.lit(False))).join(known, "doc_id")
                      .select("x", "y", (F.xxhash64("doc_id") % 4 == 0).alias("calibrates")), "labelled-statistics")
    model = fit(labelled)
    return _scored(measured, model.score, ["doc_id", "text_key"]).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"), "text_key")


def drop_poor_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not rejected, with all their columns."""
    poor = quality_scores(docs, labels).where("predicted = 0")
    return without_documents(docs, poor.select(F.col("doc_id").alias("key_id"), F.col("text_key").alias("key_text"))
                             .distinct())
