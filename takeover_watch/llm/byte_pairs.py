"""Byte-pair encoding and decoding of whole texts with a given vocabulary.

The distinct new words of a batch are encoded together. Their bytes lie one after
another in one long list, and an index holds, for every adjacent pair that the
vocabulary can merge, all places where it stands. Merges are applied by rising
rank: a merged pair only ever makes pairs of higher rank, so each rank is visited
once, with the list of its places, and the lists of the new neighbours grow.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from takeover_watch.llm.documents import whole_text
from takeover_watch.llm.token_counts import byte_letters

#: The vocabulary's own way to cut a text into words, white space included.
_WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Words that a task remembers with their ids; beyond this many it starts afresh.
REMEMBERED = 250_000
#: Documents encoded together; bounds what a task holds at once.
TOGETHER = 2_500

#: In the list of symbols: the end of a word, and a symbol merged into the one before it.
END, GONE = -1, -2


class BytePairs:
    """A byte-level vocabulary with ordered merges, read from a tokenizer file.

    Ids are kept as little-endian 32-bit numbers in ``bytes``, so joining the
    words of a text joins their ids.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        ids: dict[str, int] = stored["model"]["vocab"]
        letters = byte_letters()
        byte_of = {letter: byte for byte, letter in letters.items()}
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.bytes = {i: bytes([byte_of[c] for c in name]) for name, i in ids.items()}
        self.bytes |= {i: name.encode() for name, i in self.special.items()}
        #: The id of each byte; 0xFF, which no text in UTF-8 holds, ends a word.
        self._first = np.array([ids[letters[b]] for b in range(255)] + [END], np.int32)
        merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in stored["model"]["merges"]], np.int32)
        self._merges = merges.tolist()
        # The merges that an id takes part in as the left and as the right half: (other halves, ranks).
        self._with_left = _by_half(merges[:, 0], merges[:, 1])
        self._with_right = _by_half(merges[:, 1], merges[:, 0])
        self._cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._known: dict[str, bytes] = {}

    def merge_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each distinct word, through one index of pair places for all of them."""
        if not words:
            return {}
        symbols = self._first[np.frombuffer(b"".join([w.encode() + b"\xff" for w in words]), np.uint8)]
        n = len(symbols)
        ends = np.flatnonzero(symbols == END)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        places: dict[int, list[int]] = {}
        for left in np.unique(symbols):
            if left in self._with_left:
                at = np.flatnonzero(symbols == left)
                self._note(places, self._with_left[left], symbols[at + 1], at)
        for rank, (left, right, made) in enumerate(self._merges):
            if rank not in places:
                continue
            here = np.unique(places.pop(rank))
            here = here[symbols[here] == left]
            here = here[symbols[after[here]] == right]
            if left == right:
                here = _apart(here, after)
            if not len(here):
                continue
            gone = after[here]
            symbols[here], symbols[gone] = made, GONE
            after[here] = after[gone]
            before[after[here]] = here
            if made in self._with_left:
                self._note(places, self._with_left[made], symbols[after[here]], here)
            if made in self._with_right:
                previous = before[here]
                previous = previous[previous >= 0]
                self._note(places, self._with_right[made], symbols[previous], previous)
        left_over = symbols >= 0
        raw = symbols[left_over].astype("<u4").tobytes()
        stops = (4 * np.cumsum(left_over)[ends]).tolist()
        return {w: raw[a:b] for w, a, b in zip(words, [0, *stops], stops)}

    @staticmethod
    def _note(places: dict[int, list[int]], merges: tuple, others: np.ndarray, at: np.ndarray) -> None:
        """Enter the places whose other half can merge under the rank of that merge."""
        halves, ranks = merges
        k = np.minimum(np.searchsorted(halves, others), len(halves) - 1)
        fits = halves[k] == others
        for rank, place in zip(ranks[k[fits]].tolist(), at[fits].tolist()):
            if rank in places:
                places[rank].append(place)
            else:
                places[rank] = [place]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; special strings inside a text become their own id."""
        cut = [self._cut.split(t) if self._cut and "<|" in t else (t,) for t in texts]
        parts = [[p if p in self.special else _WORDS.findall(p) for p in ps] for ps in cut]
        if len(self._known) >= REMEMBERED:
            self._known = {}
        new = set().union(*(p for ps in parts for p in ps if isinstance(p, list))) - self._known.keys()
        self._known |= self.merge_words(list(new))
        ids_of = self._known.__getitem__
        return [b"".join([b"".join(map(ids_of, p)) if isinstance(p, list) else self.special[p].to_bytes(4, "little")
                          for p in ps]) for ps in parts]

    def decode(self, ids: bytes) -> str:
        """The text of a list of ids; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def _by_half(half: np.ndarray, other: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    order = np.lexsort((other, half))
    starts = np.flatnonzero(np.diff(half[order], prepend=-1))
    return {int(half[ranks[0]]): (other[ranks], ranks) for ranks in np.split(order, starts[1:])}


def _apart(here: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of places whose pairs overlap, as in a run of one letter, every other one from the left."""
    kept, busy = [], -1
    for place, following in zip(here.tolist(), after[here].tolist()):
        if place != busy:
            kept.append(place)
            busy = following
    return np.array(kept, here.dtype)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per document: doc_id, n_tokens, ids_sha256, decoded_sha256.

    The digests are over the ids as little-endian 32-bit numbers and over the
    text decoded from them. ``vocabulary`` is a local path of the file on the
    machine that starts the job. Null texts are empty and have no ids; repeated
    rows are encoded each; an empty table gives an empty result.
    """
    def digests(ids: list[bytes], decoded: list[str]) -> list[pa.Array]:
        return [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array([sha256(x).hexdigest() for x in ids]),
                pa.array([sha256(x.encode()).hexdigest() for x in decoded])]

    return _encoded(docs, vocabulary, digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def tokenize_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per document: doc_id, ``ids`` (the tokens) and ``decoded`` (the text they stand for)."""
    def tokens(ids: list[bytes], decoded: list[str]) -> list[pa.Array]:
        return [pa.array([np.frombuffer(x, "<i4") for x in ids], pa.list_(pa.int32())), pa.array(decoded, pa.string())]

    return _encoded(docs, vocabulary, tokens, "ids array<int>, decoded string")


def _encoded(docs: DataFrame, vocabulary: str, columns_of: Callable[[list[bytes], list[str]], list[pa.Array]],
             columns: str) -> DataFrame:
    """doc_id and the columns that ``columns_of`` makes of the ids and decoded texts of a batch."""
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)
    names = ["doc_id", *(c.split()[0] for c in columns.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = None
        for batch in (whole.slice(k, TOGETHER) for whole in batches for k in range(0, len(whole), TOGETHER)):
            pairs = pairs or BytePairs(SparkFiles.get(name))
            ids = pairs.encode(batch.column("text").to_pylist())
            decoded = [pairs.decode(x) for x in ids]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns_of(ids, decoded)], names)

    rows = docs.select(docs["doc_id"].alias("doc_id"), whole_text(docs).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {columns}")
