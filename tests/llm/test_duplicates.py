"""Exact and near duplicates against brute-force versions over small tables."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from takeover_watch.llm import near_duplicates as near_duplicates_module
from takeover_watch.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from takeover_watch.llm.near_duplicates import (choose_parts, components, drop_near_duplicates, near_duplicates,
                                                spanning_links)
from takeover_watch.llm.queries import DUPLICATE_DOCUMENTS_SQL, duplicate_documents
from tests.helpers import assert_same, duck
from tests.llm.conftest import ODD_ROWS, documents


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_exact_groups_match_sql(spark, scale, request):
    folder = request.getfixturevalue(scale)
    con = duck(folder)
    con.execute(f"CREATE OR REPLACE VIEW documents AS SELECT DISTINCT * FROM read_parquet('{folder}/documents.parquet')")
    if scale == "small":
        assert_same(duplicate_documents(spark, folder), con, DUPLICATE_DOCUMENTS_SQL)
    else:
        got = duplicate_documents(spark, folder).toPandas()
        assert (got.groupby("text_sha256").kept.sum() == 1).all()


def test_exact_odd_rows(odd_documents, no_documents):
    rows = exact_duplicates(odd_documents).collect()
    assert len(rows) == len(ODD_ROWS)
    groups = {}
    for r in rows:
        groups.setdefault(r["text_sha256"], []).append(r)
    for group in groups.values():
        assert sum(r["kept"] for r in group) == 1
        assert {r["group_size"] for r in group} == {len(group)}
        assert {r["keep_id"] for r in group} == {max((r["doc_id"] for r in group if r["doc_id"]), default=None)}
    kept = drop_exact_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    texts = [r["text"] or "" for r in kept.collect()]
    assert sorted(texts) == sorted({t or "" for _, t in ODD_ROWS})
    assert exact_duplicates(no_documents).count() == drop_exact_duplicates(no_documents).count() == 0


def test_frequent_texts_are_settled_like_rare_ones(spark):
    rng = random.Random(3)
    rows = [(i, "hot" if i % 3 == 0 else f"text {rng.randrange(400)}") for i in range(3_000)]
    keep = {}
    for i, t in rows:
        keep[t] = max(i, keep.get(t, 0))
    got = exact_duplicates(documents(spark, rows), frequent=2, tracked=8).collect()
    assert {r["doc_id"]: r["keep_id"] for r in got} == {i: keep[t] for i, t in rows}


def _fingerprint(text, shingle):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    pieces = [b" ".join(words[k:k + shingle]) for k in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxh64_intdigest(p, 42) for p in pieces]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(marks, distance):
    """Smallest id reachable for each (id, fingerprint), by repeated comparison of all pairs."""
    root = {i: i for i, _ in marks}
    changed = True
    while changed:
        changed = False
        for (i, a), (j, b) in combinations(marks, 2):
            if (a ^ b).bit_count() <= distance and root[i] != root[j]:
                root[i] = root[j] = min(root[i], root[j])
                changed = True
    return root


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    rows = []
    for i in range(120):
        if rows and rng.random() < 0.6:  # a copy with a word or two changed
            text = rng.choice(rows)[1].split()
            for _ in range(rng.randrange(3)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((i, " ".join(text)))
        else:
            rows.append((i, " ".join(rng.choices(words, k=rng.randrange(3, 250)))))
    marks = [(i, _fingerprint(t, 4)) for i, t in rows]
    want = _groups(marks, 4)
    got = near_duplicates(documents(spark, rows)).collect()
    assert {r["doc_id"]: int(r["fingerprint"], 16) for r in got} == dict(marks)
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    left = {r["doc_id"] for r in drop_near_duplicates(documents(spark, rows)).collect()}
    assert left == set(want.values())


def test_near_duplicates_odd_rows(odd_documents, no_documents):
    rows = near_duplicates(odd_documents).collect()
    assert len(rows) == len(ODD_ROWS)
    empty = [r for r in rows if r["doc_id"] in (1, 2, 3)]
    assert {(r["fingerprint"], r["component_id"]) for r in empty} == {("0" * 16, 1)}
    kept = drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == sorted({r["component_id"] or 0 for r in rows})
    assert near_duplicates(no_documents).count() == drop_near_duplicates(no_documents).count() == 0


@pytest.mark.parametrize("n", [1, 10_000, 10**7, 10**9])
def test_no_close_pair_escapes_the_parts(n):
    rng = np.random.default_rng(n)
    half = np.full((64, 64), n / 4)
    np.fill_diagonal(half, n / 2)
    parts = choose_parts(n, half, 4)
    for _ in range(2_000):
        differing = set(rng.choice(64, 4, replace=False).tolist())
        assert any(len(differing & set(group)) <= 2 * radius for group, radius in parts)


def test_spanning_links_connect_without_all_pairs():
    centre = np.int64(-(2**62) + 12345)
    flips = [0, *(np.int64(1) << np.int64(k) for k in range(63)), *(np.int64(3) << np.int64(k) for k in range(61))]
    marks = np.array([centre ^ f for f in flips] + [~centre], np.int64)
    links = [pair for a, b in spanning_links(marks, 4) for pair in zip(a.tolist(), b.tolist())]
    assert len(links) == len(marks) - 2  # a forest: the far one stays alone
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 4 for a, b in links)


def test_components_of_a_long_chain(spark):
    chain = [(k, k + 1) for k in range(0, 300)] + [(1000, 1001), (1001, 1000), (5, 5)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(1, 301)} | {1001: 1000}


def test_large_groups_are_split_without_losing_links(spark, monkeypatch):
    """Fingerprints that agree in their upper half, as from a long template, fall into one group at first."""
    monkeypatch.setattr(near_duplicates_module, "LARGE", 200)
    rng = np.random.default_rng(6)
    centres = rng.integers(0, 2**31, 700)
    marks = np.unique(np.concatenate([centres, *[centres ^ (1 << rng.integers(0, 31, 700)) ^ (1 << rng.integers(0, 31, 700))
                                                 for _ in range(3)]])).astype(np.int64) | (5 << 40)
    keyed = spark.createDataFrame([(0, 5, int(m)) for m in marks], "part int, key long, fingerprint long")
    groups = near_duplicates_module.split_large_groups(keyed, 4)
    assert groups.groupBy("part", "key").count().agg(F.max("count")).first()[0] <= 200

    def roots(keyed):
        links = near_duplicates_module._links(keyed, 4)
        return {r["node"]: r["root"] for r in components(links).collect()}

    assert roots(groups) == roots(keyed) and len(roots(keyed)) > 1_000
