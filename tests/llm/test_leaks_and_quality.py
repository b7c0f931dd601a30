"""Benchmark leaks, quality scores and the whole corpus pipeline."""

import random
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from takeover_watch.llm.benchmark_leaks import MASKS, WINDOW, benchmark_leaks, drop_benchmark_leaks
from takeover_watch.llm.quality import drop_poor_documents, isotonic, quality_scores
from takeover_watch.sources.tables import read_table
from tests.llm.conftest import ODD_ROWS, documents


def _benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_three_changed_words_leave_a_seed():
    span = max(k for m in MASKS for k in m) + 1
    for changed in combinations(range(WINDOW), 3):
        assert any(not {s + k for k in mask} & set(changed) for mask in MASKS for s in range(WINDOW - span + 1))


@pytest.mark.parametrize("pass_bytes", [8 << 20, 300])
def test_leaks_survive_changed_words(spark, pass_bytes):
    rng = random.Random(2)
    words = [f"w{k}" for k in range(500)]
    items = {i: rng.choices(words, k=rng.randrange(15, 60)) for i in range(12)}
    rows, leaks = [], set()
    for d in range(150):
        text = rng.choices(words, k=200)
        if d % 3 == 0:
            i = rng.randrange(12)
            passage = items[i][:]
            for k in range(0, len(passage), 6):  # every sixth word is another one
                passage[k] = "changed"
            text[50:50] = passage
            leaks.add((d, i))
        elif d % 3 == 1:
            text[50:50] = items[rng.randrange(12)][:9]  # too little to be a leak
        rows.append((d, " ".join(text).title() + "!"))
    docs, bench = documents(spark, rows), _benchmark(spark, [(i, " ".join(w)) for i, w in items.items()])
    found = benchmark_leaks(docs, bench, pass_bytes=pass_bytes)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == leaks
    assert {r["doc_id"] for r in drop_benchmark_leaks(docs, bench).collect()} == {d for d, _ in rows} - {d for d, _ in leaks}


def test_short_items_are_found_when_copied_exactly(spark):
    docs = documents(spark, [(1, "x " * 300 + "Who wrote the Iliad? Homer."), (2, "Who wrote the long Iliad?"), (3, "iliad"),
                             (4, "one two three four five six seven eight")])
    bench = _benchmark(spark, [(1, "who wrote the Iliad"), (2, "Iliad"), (3, "One two three four five six seven eight"), (4, "?!")])
    found = {(r["doc_id"], r["item_id"], r["first_word"], r["last_word"]) for r in benchmark_leaks(docs, bench).collect()}
    assert found == {(1, 1, 300, 303), (1, 2, 303, 303), (2, 2, 4, 4), (3, 2, 0, 0), (4, 3, 0, 7)}


def test_leaks_odd_rows(spark, odd_documents, no_documents):
    bench = _benchmark(spark, [(1, None), (2, ""), (3, "too short"), (None, "word " * 20), (4, "word " * 20)])
    found = benchmark_leaks(odd_documents, bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(6, None), (6, 4)}
    kept = drop_benchmark_leaks(odd_documents, bench)
    assert kept.columns == odd_documents.columns and kept.count() == len(ODD_ROWS) - 1
    assert benchmark_leaks(no_documents, bench).count() == 0
    assert benchmark_leaks(odd_documents, bench.limit(0)).count() == 0


def test_isotonic_pools_what_falls():
    assert isotonic(np.array([1, 1, 2]), np.array([0.0, 1.0, 0.25])).tolist() == pytest.approx([0.0, 0.5, 0.5])
    assert isotonic(np.ones(3), np.array([0.1, 0.2, 0.3])).tolist() == pytest.approx([0.1, 0.2, 0.3])


def test_quality_on_held_out_documents(spark, medium):
    docs, labels = read_table(spark, medium, "documents"), read_table(spark, medium, "labels")
    scores = quality_scores(docs, labels).toPandas()
    assert len(scores) == docs.count() and scores.score.between(0, 1).all()
    known = scores.merge(labels.toPandas(), on="doc_id")
    known = known[known.held_out]
    assert (known.predicted == known.quality).mean() >= 0.95
    assert (known[known.quality == 1].predicted == 1).mean() >= 0.98


def test_quality_odd_rows(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, None), (4, 1), (4, 1), (6, 0), (None, 0), (77, 1)], "doc_id long, quality int")
    rows = quality_scores(odd_documents, labels).collect()
    assert len(rows) == len(ODD_ROWS) and all(0 <= r["score"] <= 1 for r in rows)
    assert {r["score"] for r in quality_scores(odd_documents, labels.limit(0)).collect()} == {0.5}
    assert drop_poor_documents(odd_documents, labels).columns == odd_documents.columns
    assert quality_scores(no_documents, labels).count() == 0


def test_pipeline_keeps_clean_documents_once(spark, small):
    docs = read_table(spark, small, "documents")
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["quality", "exact duplicates", "near duplicates", "benchmark leaks", "token ids"]
    out = corpus_pipeline.run(spark, small).toPandas()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert out.doc_id.is_unique and out.decoded.is_unique
    assert all(texts[i] == t for i, t in zip(out.doc_id, out.decoded))
    labels = {r["doc_id"]: r["quality"] for r in read_table(spark, small, "labels").collect()}
    kept = [labels[i] for i in out.doc_id if i in labels]
    assert np.mean(kept) > 0.95


def test_pipeline_stages_take_odd_rows(spark, small, odd_documents, no_documents):
    for docs in (odd_documents, no_documents):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, small)
            assert kept.columns == docs.columns
            assert kept.count() <= docs.count()
        assert corpus_pipeline.STAGES[-1][1](spark, docs, small).count() == docs.count()
