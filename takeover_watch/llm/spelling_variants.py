"""Words that are probably misspellings of a much more frequent word one letter away.

Comparing all words with each other is out of the question, so each word gets a few
signatures that any word one letter away shares with it, and only words that meet in a
signature are compared. A word is seen as a multiset of letters, that is as a binary
vector with one place for "first e", "second e" and so on. One replaced letter changes
two places, one added letter changes one. The places are dealt into parts; a signature
is what remains of the vector when as many parts as may differ are left out, so for one
choice of parts two near words agree exactly.

Replaced letters leave the length and the halves of a word in place, hence words of
equal length use the letters of each half. All signatures hold the length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from takeover_watch.llm.documents import whole_text
from takeover_watch.workspace import stored

#: Shortest word considered, in code points.
SHORTEST = 7
LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Parts of the vector for words of equal length (two may differ) and for an added letter (one may).
PARTS_REPLACED, PARTS_ADDED = 5, 4


def long_words(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """doc_id and each word of the whole text, A-Z in lower case, as often as it occurs."""
    runs = F.regexp_extract_all(whole_text(docs), F.lit(f"[{LETTERS}]{{{shortest},}}+"), F.lit(0))
    return (docs.select(docs["doc_id"].alias("doc_id"), F.explode(runs).alias("word"))
            .select("doc_id", F.translate("word", UPPER, LOWER).alias("word")))


def _places(letters: str, half: int, parts: int, sums: list[int]) -> None:
    """Add the places of these letters to their parts; a part's sum doesn't depend on their order."""
    seen: dict[str, int] = {}
    for letter in letters:
        count = seen[letter] = seen.get(letter, 0) + 1
        sums[(ord(letter) + 2 * count + half) % parts] += xxhash.xxh64_intdigest(f"{letter}{half}{count}")


def signatures(word: str, longer: bool) -> list[int]:
    """The signatures under which a word meets near ones.

    A pair differing by an added letter meets when one word takes the role of the
    ``longer`` one and the other does not; words of equal length meet in both roles.
    """
    length, half = len(word), len(word) // 2
    replaced, added = [0] * PARTS_REPLACED, [0] * PARTS_ADDED
    _places(word[:half], 0, PARTS_REPLACED, replaced)
    _places(word[half:], 1, PARTS_REPLACED, replaced)
    _places(word, 0, PARTS_ADDED, added)
    kinds = ((replaced, 2, length, "="), (added, 1, length if longer else length + 1, "+"))
    return [xxhash.xxh64_intdigest(repr((kind, size, chosen, [sums[c] for c in chosen]))) - (1 << 63)
            for sums, differing, size, kind in kinds
            for chosen in combinations(range(len(sums)), len(sums) - differing)]


def _signed(words: DataFrame, longer: bool) -> DataFrame:
    """Columns signature, word, n: one row per signature of each word."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2_000):
                part = batch.slice(start, 2_000)
                found = [signatures(w, longer) for w in part.column("word").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.list_(pa.int64())), part.column("word"), part.column("n")],
                    ["signatures", "word", "n"])

    return (words.select("word", "n").mapInArrow(sign, "signatures array<long>, word string, n long")
            .select(F.explode("signatures").alias("signature"), "word", "n"))


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of words that one added, deleted or replaced letter tells apart, in both directions."""
    a = _signed(words, longer=False).toDF("signature", "word", "n")
    b = _signed(words, longer=True).toDF("signature", "near", "near_n")
    once = (F.length("word") != F.length("near")) | (F.col("word") < F.col("near"))
    pairs = stored(a.join(b, "signature").where(once & (F.levenshtein("word", "near", 1) == 1))
                   .select("word", "n", "near", "near_n").distinct(), "near-words")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                          F.col("word").alias("near"), F.col("n").alias("near_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """word and the last word reached by following forms; every pass doubles the steps taken.

    Each form is much more frequent than its word, so chains are short and never close.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(reached.join(onward, "root", "left")
                         .select("word", F.coalesce("next", "root").alias("root"),
                                 F.col("next").isNotNull().alias("moved")), "spelling-roots")
        reached = further.drop("moved")
        if further.where("moved").isEmpty():
            return reached


def spelling_variants(occurrences: DataFrame, shortest: int = SHORTEST, least: int = 2, ratio: int = 10) -> DataFrame:
    """One row per word found ``least`` times or more: word, form, root, n, n_near, form_n.

    ``occurrences`` has one row per occurrence (column ``word``); nulls and words under
    ``shortest`` letters are left out. ``form`` is the most frequent word one letter away
    (of equally frequent ones the first in code-point order) if it occurs ``ratio`` times
    as often, else null; ``root`` is the end of the chain of forms. An empty table gives an
    empty result.
    """
    words = stored(occurrences.where(F.length("word") >= shortest).groupBy("word")
                   .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least), "spelling-words")
    nearest = stored(near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.first("n").alias("own_n"),
        F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
        .withColumn("form_n", F.when(-F.col("best.less") >= ratio * F.col("own_n"), -F.col("best.less")))
        .select("word", "n_near", "form_n", F.when(F.col("form_n").isNotNull(), F.col("best.near")).alias("form")),
        "nearest-words")
    roots = _roots(nearest.where("form IS NOT NULL"))
    return (words.join(nearest.join(roots, "word", "left"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
