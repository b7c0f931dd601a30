"""Benchmark passages inside training documents, found in spite of changed words.

Spaced seeds: a fixed mask hashes some of the words at a position and ignores
the others, so a changed word only spoils the seeds that look at it. Seeds of the
benchmark items meet the seeds of every position of every document; around each
hit the document is laid over the item and the equal words are counted. An item
shorter than a seed is looked up whole among the runs of as many words.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, functions as F

from takeover_watch.llm.documents import text_key, whole_text, without_documents
from takeover_watch.workspace import stored

#: Word offsets that each seed looks at. Of any 15 words with up to three changed,
#: at least one of these seeds is left whole.
MASKS = ((0, 1, 2, 3, 7), (0, 3, 4, 6, 8))
#: Words that must lie over one another, and the share of them that must be equal.
WINDOW = 15
SIMILARITY = 0.8
#: Item text that one pass over the documents broadcasts; a larger benchmark takes several passes.
PASS_BYTES = 8 * 1024 * 1024
#: Words that a piece of a document moves on by.
PIECE = 256


def words(text: Column) -> Column:
    """Lower-case words: runs of letters and digits; no words for a text without any."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    return F.filter(F.split(plain, " "), lambda w: w != "")


def _seeds(rows: DataFrame, masks: tuple[tuple[int, ...], ...]) -> DataFrame:
    """One row per position (``at``) of ``words`` and mask, with its hash (``seed``)."""
    used = sorted({k for m in masks for k in m})
    span = used[-1] + 1
    n = F.greatest(F.size("words") - F.lit(span - 1), F.lit(0))
    shifted = [F.slice("words", F.lit(k + 1), n).alias(f"w{k}") for k in used]
    keep = rows.columns
    at = rows.select(*keep, F.posexplode(F.arrays_zip(*shifted)).alias("at", "near"))
    hashes = [F.xxhash64(F.lit(i), *[F.col(f"near.w{k}") for k in m]) for i, m in enumerate(masks)]
    return at.select(*keep, "at", F.explode(F.array(*hashes)).alias("seed"))


def _pieces(rows: DataFrame, window: int) -> DataFrame:
    """Documents cut into pieces of bounded length (``first``: where one begins), so hits copy little.

    Pieces overlap, so every run of ``window`` words lies whole in one of them.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(PIECE))
    return (rows.select("*", F.size("words").alias("all"), F.explode(F.transform(starts, lambda s: F.struct(
                s.alias("first"), F.slice("words", s + 1, F.lit(PIECE + 2 * window)).alias("words")))).alias("piece"))
            .select("doc_id", "text_key", "all", "piece.first", "piece.words"))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, masks: tuple[tuple[int, ...], ...] = MASKS,
                    window: int = WINDOW, similarity: float = SIMILARITY,
                    pass_bytes: int = PASS_BYTES) -> DataFrame:
    """One row per document and benchmark item it holds: doc_id, item_id, first_word, last_word, text_key.

    A leak is a run of ``window`` words (the whole item, if that is shorter) laid over a
    benchmark item in which at least the share ``similarity`` of the words is equal.
    Case and punctuation do not matter. Items shorter than a seed are found when copied
    exactly, and changed words can hide one that is only a little longer. Null texts
    are empty; empty tables and items without words give no rows; repeated documents are one, and equal items are
    reported under each of their ids.
    """
    span = max(k for m in masks for k in m) + 1
    items = stored(benchmark.select(F.monotonically_increasing_id().alias("item"), benchmark["item_id"].alias("item_id"),
                                    words(whole_text(benchmark)).alias("item_words"))
                   .where(F.size("item_words") > 0), "benchmark-items")
    n_words = F.size("item_words")
    totals = items.agg(F.sum(F.length(F.array_join("item_words", " "))).alias("n"),
                       F.collect_set(F.when(n_words < span, n_words)).alias("short")).first()
    passes = max(1, ceil((totals["n"] or 0) / pass_bytes))
    text = whole_text(docs)
    rows = docs.select(docs["doc_id"].alias("doc_id"), text_key(text).alias("text_key"), words(text).alias("words"))
    pieces = _pieces(rows, window)
    length = f"least({window}, size(item_words))"
    # Every run of that length over the item which holds the seed; one of them has to agree well enough.
    agrees = F.expr(f"""exists(
        sequence(greatest(at_item + {span} - {length}, 0), least(at_item, size(item_words) - {length})),
        s -> aggregate(sequence(0, {length} - 1), 0,
                       (n, k) -> n + if(get(words, at - at_item + s + k) = get(item_words, s + k), 1, 0))
             >= ceil({similarity} * {length}))""")
    same = F.expr("slice(words, at + 1, size(item_words)) = item_words")
    searches = [(masks, n_words >= span, agrees)] + [
        ((tuple(range(n)),), n_words == n, same) for n in sorted(totals["short"])]
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == k) if passes > 1 else items
        for looks, chosen, equal in searches:
            some = part.where(chosen)
            seeds = _seeds(some.select("item", F.col("item_words").alias("words")), looks).select(
                "item", F.col("at").alias("at_item"), "seed")
            hits = (_seeds(pieces, looks).join(F.broadcast(seeds), "seed").join(F.broadcast(some), "item").where(equal)
                    .select("doc_id", "text_key", "item_id", (F.col("first") + F.col("at") - F.col("at_item")).alias("start"),
                            n_words.alias("n"), "all"))
            found = hits if found is None else found.unionByName(hits)
    return found.groupBy("doc_id", "text_key", "item_id").agg(
        F.min(F.greatest("start", F.lit(0))).alias("first_word"),
        F.max(F.least(F.col("start") + F.col("n"), F.col("all")) - 1).alias("last_word"),
    ).select("doc_id", "item_id", "first_word", "last_word", "text_key")


def drop_benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    leaks = benchmark_leaks(docs, benchmark)
    return without_documents(docs, leaks.select(F.col("doc_id").alias("key_id"), F.col("text_key").alias("key_text"))
                             .distinct())
