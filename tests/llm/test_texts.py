"""Tokenisers, page extraction and the language model against libraries and brute force."""

import hashlib
import math
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from takeover_watch.llm import language_model
from takeover_watch.llm.byte_pairs import BytePairs, encode_documents, tokenize_documents
from takeover_watch.llm.language_model import score_documents
from takeover_watch.llm.main_text import extract_main_text, main_text
from takeover_watch.llm.token_counts import counter, token_counts, whole_tokens
from tests.llm.conftest import ODD_ROWS, documents

WORD_PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_PAIRS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(1)
    pieces = [*"abcXYZ 012'\"<|>\n\t\x00\x1c\x85\xa0 ​ΣσςİIıßéÉ中文字٣Ⅷ½\U0001F600́", "<|endoftext|>",
              "<|startoftext|>", "aaaaaaa", "'s", "'LL", " the", "   ", " of"]
    return ["".join(rng.choice(pieces) for _ in range(rng.randrange(15))) for _ in range(8_000)]


def test_token_counts_match_the_library(spark, odd_texts, odd_documents, no_documents):
    library = Tokenizer.from_file(WORD_PIECES)
    count = counter(WORD_PIECES)
    for text in odd_texts:
        assert count(text) == len(library.encode(text, add_special_tokens=False).ids), text
    rows = {r["doc_id"]: r for r in token_counts(odd_documents, WORD_PIECES, limit=10).collect()}
    assert rows[1]["n_tokens"] == rows[1]["n_bytes"] == 0 and rows[6]["n_tokens"] == 60_000 and rows[6]["over_limit"]
    assert not rows[4]["over_limit"]
    assert token_counts(no_documents, WORD_PIECES).count() == 0


def test_whole_tokens_are_proven():
    library = Tokenizer.from_file(WORD_PIECES)
    whole = whole_tokens(library)
    assert len(whole) > 30_000 and "the" in whole
    assert all(len(library.encode(w, add_special_tokens=False).ids) == 1 for w in sorted(whole) if w.isascii() and w.isalpha())


def test_byte_pairs_match_the_library_and_round_trip(spark, odd_texts, odd_documents, no_documents):
    library, own = Tokenizer.from_file(BYTE_PAIRS), BytePairs(BYTE_PAIRS)
    for text, ids in zip(odd_texts, own.encode(odd_texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, text
        assert own.decode(ids) == library.decode(want, skip_special_tokens=False) == text
    assert own.decode(np.array([want[0] for want in [own._first[[0xC3]]]], "<u4").tobytes()) == "�"
    texts = dict(ODD_ROWS)
    for r in encode_documents(odd_documents, BYTE_PAIRS).collect():
        text = texts[r["doc_id"]] or ""
        want = library.encode(text, add_special_tokens=False).ids
        assert r["n_tokens"] == len(want)
        assert r["ids_sha256"] == hashlib.sha256(np.array(want, "<u4").tobytes()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert {r["doc_id"]: r["decoded"] for r in tokenize_documents(odd_documents, BYTE_PAIRS).collect()} == {
        i: t or "" for i, t in ODD_ROWS}
    assert encode_documents(no_documents, BYTE_PAIRS).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p {}</style><script>var a = "</p><p>no";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href=/a>Menu entry</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
%s<div id="comments"><p>First! A long comment of a reader, longer than any paragraph of the article itself, to be sure.</p></div>
<aside>Elsewhere</aside><form><label>Search</label><input></form><footer>&copy; Someone</footer></body></html>"""


def test_main_text():
    article = "<h1>Title &amp;  more</h1><p>First <b>bold</b>\n word.<p>Tom &#38; J&eacute;r&ocirc;me<br>again<!-- no --></p><p>Ok.</p>"
    want = "Title & more\nFirst bold word.\nTom & Jérôme again\nOk."
    assert main_text(PAGE % f"<article>{article}</article>") == want
    assert main_text((PAGE % f"<article>{article}</article>").split("<aside>")[0]) == want  # cut off
    assert main_text(PAGE % f'<div class="story">{article}</div>') == want
    assert main_text(PAGE % "") == main_text("") == main_text("<p>") == ""
    assert main_text("Only a line of text") == "Only a line of text"
    assert main_text("<article><header><h1>Head</h1></header><p>Body</p><div class='share'>Tell</div></article>") == "Head\nBody"


def test_main_text_is_where_the_long_lines_are():
    long = [f"Paragraph {k} of the story, with " + "many words that tell what happened, " * 6 + "and an end." for k in range(6)]
    story = "".join(f"<p>{t}</p>" for t in long)
    assert main_text(PAGE % f"<article><p>Read this too</p></article><div>{story}</div>") == "\n".join(long)
    lines = [*long[:3], "Yes.", "No.", "Why?", "So.", "Oh.", *long[3:], "The end."]
    blocks = "".join(f"<div>{t}</div>" for t in lines)
    assert main_text(PAGE % f"<div>{blocks}</div>") == "\n".join(lines)
    assert main_text(PAGE % blocks).startswith("\n".join(lines[:-1]))  # no element tells whose the last line is
    assert main_text(PAGE % f"<main><h1>Head</h1><div>{story}</div><p>Bye</p></main>") == "\n".join(["Head", *long, "Bye"])


@pytest.mark.parametrize("name", ["layout has-sidebar", "no-sidebar", "with-ads", "share-enabled", "sidebar", "comments-page"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_wrappers_with_misleading_names_keep_the_article(name, tag):
    story = "".join(f"<p>Sentence {k} of a story that goes on for quite a while.</p>" for k in range(30))
    sidebar = '<div class="sidebar"><p>Read this as well, and much more of it</p></div>'
    got = main_text(f'<nav>Home</nav><div class="{name}">{sidebar}<{tag}>{story}</{tag}>{sidebar}</div><footer>End</footer>')
    assert got.split("\n") == [f"Sentence {k} of a story that goes on for quite a while." for k in range(30)]


def test_long_comments_stay_out():
    story = "<p>The whole story is told in this one sentence, which is not short.</p>" * 2
    comments = '<ul class="comments">' + "<li><article class='comment'>I have a lot to say about this story.</article></li>" * 30 + "</ul>"
    for page in (f"<article>{story}</article>{comments}", f"<div>{story}</div>{comments}"):
        assert "lot to say" not in main_text(page) and "whole story" in main_text(page)


def test_unmatched_tags_take_linear_time():
    begin = time.perf_counter()
    assert main_text("<div>" * 1_000 + "<b>" * 50_000 + "<p>Text</p>" + "</i></section>" * 100_000) == "Text"
    assert time.perf_counter() - begin < 10


def test_extract_odd_pages(spark):
    rows = [(1, None, None), (2, "u", ""), (2, "u", ""), (None, "v", "<p>a" * 20_000), (3, "w", "<" * 5_000 + "&" * 5_000)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = extract_main_text(pages).collect()
    assert len(got) == len(rows) and all(r["n_chars"] == len(r["text"]) for r in got)
    assert {r["text"] for r in got if r["page_id"] in (1, 2)} == {""}
    assert extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("most", [language_model.MOST, 40])  # words with vectors: all frequent ones, or the most frequent
def test_language_model_counts_and_gain(spark, monkeypatch, most):
    monkeypatch.setattr(language_model, "MOST", most)
    monkeypatch.setattr(language_model, "FREQUENT", 80)  # so that most words are looked up by the join
    rng = random.Random(8)
    follow = {k: [f"w{(k * 7 + j) % 120}" for j in range(3)] for k in range(120)}

    def text():
        words = ["w1"]
        while rng.random() < 0.97:
            words.append(rng.choice(follow[int(words[-1][1:])]))
        return " ".join(words) + rng.choice(["", " É\xa0x", f" rare{rng.random()}"])

    rows = [(i, text()) for i in range(400)] + [(900, None), (901, ""), (902, "A\x0bb\x1cC")]
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in rows}
    held = {i for i in tokens if zlib.crc32(str(i).encode()) % 5 == 1}
    counts = Counter(w for i, ws in tokens.items() if i not in held for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    got = {r["doc_id"]: r for r in score_documents(documents(spark, rows)).collect()}
    for i, ws in tokens.items():
        r = got[i]
        want = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in ws)
        assert r["base_score"] == pytest.approx(want)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            i in held, len(ws), sum(counts[w] > 0 for w in ws), total)
    assert sum(got[i]["score"] for i in held) > sum(got[i]["base_score"] for i in held)


def test_language_model_is_normalised():
    draw, n = np.random.default_rng(1), language_model.SHARED + 50
    model = language_model.Network(draw.dirichlet(np.ones(n)))
    model.learn(draw.integers(0, n, (3, 20_000)), draw)
    model.finish()
    for first, second in draw.integers(0, n, (200, 2)):
        every = np.stack([np.full(n, first), np.full(n, second), np.arange(n)])
        assert (10.0 ** model.log_probabilities(every)).sum() == pytest.approx(1, abs=1e-4)


def test_repeated_contexts_are_normalised_once(monkeypatch):
    draw, n = np.random.default_rng(2), language_model.SHARED + 50
    model = language_model.Network(draw.dirichlet(np.ones(n)))
    model.learn(draw.integers(0, n, (3, 20_000)), draw)
    model.finish()
    tokens, totals, summed = draw.integers(0, n, (3, 40)), language_model._log_totals, []
    monkeypatch.setattr(language_model, "_log_totals", lambda c, v: summed.append(len(c)) or totals(c, v))
    once = model.log_probabilities(tokens)
    assert sum(summed) <= 2 * 40
    summed.clear()
    assert model.log_probabilities(np.tile(tokens, 500)) == pytest.approx(np.tile(once, 500), abs=1e-5)
    assert sum(summed) <= 2 * 40


def test_totals_of_extreme_contexts():
    contexts, vectors = np.array([[1], [200], [-200]], np.float32), np.array([[1], [2], [1.5]], np.float32)
    logs = (contexts @ vectors.T).astype(float)
    assert language_model._log_totals(contexts, vectors) == pytest.approx(np.logaddexp.reduce(logs, axis=1), rel=1e-6)


def test_lessons_hold_whole_texts(monkeypatch):
    monkeypatch.setattr(language_model, "TOGETHER", 5)
    end = language_model.END
    classes = np.array([1, end, 2, 3, end, 4, end, end, *range(9), end, 5, end])
    got = [lesson.tolist() for lesson in language_model._lessons(classes)]
    assert got == [[1, end, 2, 3, end], [4, end, end, *range(9), end], [5, end]]


def test_vocabulary_reads_words_between_white_space():
    texts = ["", " the  cat ", "The\x0bDOG\x1cÉ\n", "\t\n", "cat\xa0cat a", "the"]
    known = ["the", "cat", "a"]
    vocabulary = language_model.Vocabulary(pa.array(known), np.array([9, 5, 2]), 1)
    got = vocabulary.read(pa.array(texts))
    words = [[w.decode() for w in t.encode().lower().split()] for t in texts]
    assert got.words.to_pylist() == [w for ws in words for w in ws]
    assert got.text.tolist() == [k for k, ws in enumerate(words) for _ in ws]
    assert got.at.tolist() == [known.index(w) if w in known else -1 for ws in words for w in ws]
    assert got.classes.tolist() == [c for ws in words for c in [
        language_model.SHARED if w == "the" else w.encode()[-1] % language_model.ENDINGS for w in ws] + [language_model.END]]
    begins = np.flatnonzero(np.concatenate([[True], got.classes[:-1] == language_model.END]))
    assert (language_model.contexts(got.classes)[:2, begins] == language_model.END).all()


def test_sums_of_extreme_ratios_are_exact():
    logs = np.array([[0, 0], [300, 299], [-500, -500], [1, -900]], np.float32)
    assert language_model._log_total(logs) == pytest.approx(np.logaddexp(*logs.T.astype(float)), rel=1e-6)


@pytest.mark.parametrize("first, least", [
    (language_model.FIRST, 0.8),  # one task learns, many times over
    (10_000, 0.4),  # several tasks go on after it, each reading its texts once
])
def test_context_tells_apart_words_of_one_ending(spark, monkeypatch, first, least):
    monkeypatch.setattr(language_model, "FIRST", first)
    monkeypatch.setattr(language_model, "REPEATS", 20)
    rng = random.Random(3)
    topics = [[f"{t}{k}x" for k in range(100)] for t in "abcd"]
    rows = [(i, " ".join(rng.choices(topics[i // 7 % 4], k=100))) for i in range(1_500)]
    held = [r for r in score_documents(documents(spark, rows)).collect() if r["held_out"]]
    gain = sum(r["score"] - r["base_score"] for r in held) / sum(r["n_tokens"] for r in held)
    assert gain > least * math.log10(4)  # all there is to know: the topic


def test_language_model_odd_rows(odd_documents, no_documents):
    rows = score_documents(odd_documents).collect()
    assert len(rows) == len(ODD_ROWS) and all(math.isfinite(r["score"]) for r in rows)
    assert score_documents(no_documents).count() == 0
