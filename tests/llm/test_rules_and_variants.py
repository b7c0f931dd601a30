"""Weighed quality rules, misspelt words and hard negatives against plain versions on small tables."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from takeover_watch.llm.hard_negatives import hard_negatives
from takeover_watch.llm.quality_rules import judge_quality
from takeover_watch.llm.spelling_variants import long_words, spelling_variants

from .conftest import ODD_ROWS, documents

WORD = re.compile(r"[^ \t\n\x0b\x0c\r]+")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = defaultdict(list)
    for i in range(len(words) - 4):
        windows[tuple(words[i:i + 5])].append(i)
    covered = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
            n < 10 or 100 * len(covered) > 20 * n)


def test_counts_equal_a_plain_version(spark):
    draw = random.Random(5)
    texts = ["".join(draw.choices(["a", "b", " ", "\n", "\t", " ", "é#", "$ ", "\r\n", "\U0001F600"], k=draw.randrange(90)))
             for _ in range(300)] + [t for _, t in ODD_ROWS]
    got = judge_quality(documents(spark, list(enumerate(texts)))).collect()
    assert {r["doc_id"]: tuple(r[c] for c in COUNTS) for r in got} == {i: plain_counts(t) for i, t in enumerate(texts)}
    assert not any(r["kept"] and r["base_failed"] for r in got)


def test_one_doubtful_figure_rejects_no_text_but_junk_goes(spark):
    draw = random.Random(3)
    good = [" ".join("".join(draw.choices("aeionrst", k=draw.randint(2, 9))) for _ in range(200)) for _ in range(80)]
    doubtful = [t.replace(" ", " 12345678 ") for t in good[:3]]  # tables of numbers, all else in order
    junk = [t.upper().replace(" ", "!! ") + " ###" * 60 for t in good[:20]]
    rows = judge_quality(documents(spark, list(enumerate(good + doubtful + junk)))).collect()
    kept = [r["kept"] for r in sorted(rows, key=lambda r: r["doc_id"])]
    assert kept == [True] * 83 + [False] * 20


def test_rules_accept_odd_and_empty_tables(odd_documents, no_documents):
    assert judge_quality(odd_documents).count() == len(ODD_ROWS)
    assert judge_quality(no_documents).count() == 0


def near(a, b):
    """Exactly one letter added, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def plain_variants(words):
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= 7).items() if c >= 2}
    beside = {w: [v for v in n if near(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(beside[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), n[w], len(beside[w]), n.get(form[w])) for w in n}


def test_variants_equal_comparing_all_words(spark):
    draw = random.Random(11)
    words = []
    for _ in range(60):
        word = "".join(draw.choices("abeéÿ", k=draw.randint(7, 11)))
        words += [word] * draw.choice([2, 30, 400])
        for _ in range(6):  # made-up typing errors, some of them changed twice
            k = draw.randrange(len(word))
            wrong = word[:k] + draw.choice(["", "a", "bb", "éa", "z"]) + word[k + 1:]
            words += [wrong] * draw.choice([1, 2, 3, 25])
            word = draw.choice([word, wrong])
    words += ["aaaaaaa"] * 200 + ["aaaaaaaa"] * 20 + ["aaaaaaab"] * 2 + [None, "", "short"]
    got = spelling_variants(spark.createDataFrame([(w,) for w in words], "word string"))
    assert {tuple(r) for r in got.select("word", "form", "root", "n", "n_near", "form_n").collect()} == plain_variants(words)
    assert got.count() == len(plain_variants(words))


def test_words_are_whole_runs_of_letters(spark, no_documents, odd_documents):
    docs = documents(spark, [(1, "Straßenbahn's ÜBERMUT x2abcdefg_hijklmnop ΑΒΓΔΕΖΗΘ Ÿabcdefgh"), (2, None)])
    assert [r["word"] for r in long_words(docs).collect()] == ["straßenbahn", "Übermut", "abcdefg", "hijklmnop", "abcdefgh"]
    assert spelling_variants(long_words(no_documents)).count() == 0
    assert spelling_variants(long_words(odd_documents)).count() == 0


def plain_negatives(rows):
    sound = {i: (label, [int(256 * x // 1) for x in v]) for i, v, label in rows
             if i is not None and label is not None and v is not None
             and all(x is not None and abs(x) < float("inf") for x in v)}
    out = set()
    for a in (i for i in sound if i % 10 == 0):
        scored = sorted((-sum(x * y for x, y in zip(sound[a][1], v)), i) for i, (_, v) in sound.items() if i != a)
        same = [(s, i) for s, i in scored if sound[i][0] == sound[a][0]][:5]
        for ps, p in same:
            band = [(s, i) for s, i in scored if sound[i][0] != sound[a][0] and -30 * ps <= -100 * s <= -90 * ps][:10]
            out |= {(a, p, k + 1, i, -ps, -s) for k, (s, i) in enumerate(band)}
    return out


@pytest.mark.parametrize("copies", [0, 150])
def test_negatives_equal_scoring_all_pairs(spark, copies):
    draw = random.Random(copies)
    centres = [[draw.gauss(0, .3) for _ in range(21)] for _ in range(4)]
    rows = [(i, [c + draw.gauss(0, .2) for c in centres[i % 4]], (i // 3) % 4) for i in range(400)]
    rows += [(1000 + i, rows[7][1], i % 3) for i in range(copies)]  # one vector very often, hence many ties
    rows += [(410, None, 1), (420, [float("nan")] * 21, 1), (430, [None] * 21, 1), (440, rows[0][1], None),
             (450, [float("inf")] * 21, 1), (460, [0.0] * 21, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)
    got = hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in got.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                                         "negative_score").collect()} == plain_negatives(rows)
    assert got.count() == len(plain_negatives(rows))


def test_negatives_of_small_and_empty_tables(spark):
    kind = "vec_id long, embedding array<float>, label int, v string, search string"
    assert hard_negatives(spark.createDataFrame([], kind), F.col("vec_id") % 10 == 0).count() == 0
    lone = spark.createDataFrame([(10, [1.0], 1, "x", "x"), (10, [1.0], 1, "x", "x"), (11, [], 2, "x", "x")], kind)
    assert hard_negatives(lone, F.col("vec_id") % 10 == 0).count() == 0
