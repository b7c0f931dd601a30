"""Log-probabilities of texts under a small log-bilinear language model of the corpus.

Every word seen often enough has vectors of its own, so the model grows with the
corpus; rare words share those of a class of words with the same ending. The
vectors of the two words before a word add up, and their product with the vector of
a class says how many times likelier than usual that class follows.
Noise-contrastive estimation trains the vectors on every text.

Probabilities are normalised in two levels, so their cost grows only with the square
root of the number of classes: classes with similar vectors form a group, a context
gives each group a probability by the mean and spread of its vectors, and each class
one within its group. Within a class of rare words each has its share of the class's
occurrences.

Word counts cover the corpus and are never held in one place: the words with
vectors and other frequent ones travel to the tasks, the rest are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from takeover_watch.llm.documents import numbered, whole_text
from takeover_watch.workspace import stored

#: Sightings that give a word its own vectors; classes of word endings for the others, and the end of a text.
OFTEN, ENDINGS = 100, 31
END = ENDINGS
SHARED = END + 1
#: Words that every task knows with their counts besides those with vectors, and the longest of them in bytes.
FREQUENT, LONGEST = 200_000, 64
#: Most words with vectors of their own, which every task holds: beyond it, a word must be seen more often to have them.
MOST = 1_000_000
#: Length of a vector, noise words for each token, tokens that share them, tokens per step, and length of a step.
WIDTH, NOISE, GROUP, STEP, RATE = 16, 16, 32, 4096, 0.1
#: Largest logarithm of a ratio while learning; tokens scored together; and multiplications in one matrix product,
#: few enough that the matrix library starts no threads of its own beside the other tasks.
STEEPEST, TOGETHER, PRODUCT = 20, 65_536, 2 ** 18
#: Tokens that one task learns from first, so that all tasks go on from the same vectors; a smaller corpus is
#: read again until so many tokens have been seen, but at most REPEATS times.
FIRST, REPEATS = 4_000_000, 40
#: Tokens that each task learns from after that, if there are more than the cores can share out.
PER_TASK = 16_000_000
#: Bytes of text read together.
PORTION = 2 ** 22
#: Rows of vectors that travel together.
BLOCK = 4096

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BLANKS = "\t\n\x0b\f\r"


def _count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all rows: lower-case A-Z, split at ASCII white space."""
    plain = F.translate("text", _UPPER + _BLANKS, _LOWER + " " * len(_BLANKS))
    return (docs.select(F.explode(F.split(plain, " ")).alias("word")).where("word != ''")
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def _ending(word: Column) -> Column:
    """The class of a word without one of its own: by its last byte."""
    last = F.conv(F.hex(F.substring(F.encode(word, "UTF-8"), -1, 1)), 16, 10).cast("int")
    return last % ENDINGS


class Words(NamedTuple):
    """Words of some texts, one text after the other: the text of each, its place in the vocabulary or -1, and
    the classes of all tokens, where an end follows the words of each text."""

    words: pa.Array
    text: np.ndarray
    at: np.ndarray
    classes: np.ndarray


class Vocabulary:
    """Frequent words with their ``counts``; the first ``own`` have classes of their own."""

    def __init__(self, words: pa.Array, counts: np.ndarray, own: int) -> None:
        self.words, self.counts, self.own = words, counts.astype(float), own
        self.classes = np.arange(SHARED, SHARED + len(words))
        self.classes[own:] = _last_bytes(words[own:]) % ENDINGS

    def read(self, texts: pa.Array) -> Words:
        parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        text = np.repeat(np.arange(len(texts)), pc.list_value_length(parts).to_numpy())
        words = parts.flatten()
        real = pc.not_equal(pc.binary_length(words), 0)  # white space at either end of a text leaves an empty part
        words, text = words.filter(real), text[real.to_numpy(zero_copy_only=False)]
        at = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy()
        found = self.classes[at] if len(self.words) else np.empty(len(at), np.int64)
        found[at < 0] = _last_bytes(words.filter(pa.array(at < 0))) % ENDINGS
        classes = np.full(len(words) + len(texts), END)
        classes[np.arange(len(words)) + text] = found
        return Words(words, text, at, classes)


def _last_bytes(words: pa.Array) -> np.ndarray:
    """The last byte of each word; none is empty."""
    last = pc.binary_slice(words.cast(pa.binary()), -1)
    return np.frombuffer(b"".join(last.to_pylist()), np.uint8).astype(np.int64)


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in portions of about PORTION bytes of text."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // PORTION, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(ends)]):
        yield batch.slice(start, end - start)


def _lessons(classes: np.ndarray) -> Iterator[np.ndarray]:
    """The classes of whole texts, about TOGETHER at a time."""
    ends, start = np.flatnonzero(classes == END) + 1, 0
    while start < len(classes):
        end = ends[min(np.searchsorted(ends, start + TOGETHER), len(ends) - 1)]
        yield classes[start:end]
        start = end


def contexts(classes: np.ndarray) -> np.ndarray:
    """Each token's class after the two before it, in three rows; a text begins after two ends."""
    padded = np.concatenate([[END, END], classes])
    found = np.stack([padded[:-2], padded[1:-1], padded[2:]])
    found[0, found[1] == END] = END  # not the last word of the text before
    return found


def _log_total(logs: np.ndarray) -> np.ndarray:
    """Logarithm of each row's sum of exponentials, however large or small they are."""
    top = logs.max(1)
    return top + np.log(np.exp(logs - top[:, None]).sum(1))


def _log_totals(contexts: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """For each context, the logarithm of the sum of exp(context * vector) over all vectors."""
    rows = max(1, PRODUCT // vectors.size)
    total, ones = np.empty(len(contexts), np.float32), np.ones(len(vectors), np.float32)
    doublings = np.ascontiguousarray(vectors.T * np.float32(np.log2(np.e)))  # powers of two take less time
    with np.errstate(over="ignore"):
        for k in range(0, len(contexts), rows):
            logs = contexts[k:k + rows] @ doublings
            np.matmul(np.exp2(logs, out=logs), ones, out=total[k:k + rows])
    extreme = np.flatnonzero(~((total > 1e-30) & (total < 1e30)))
    total[extreme] = 1
    found = np.log(total)
    for k in range(0, len(extreme), rows):
        found[extreme[k:k + rows]] = _log_total(contexts[extreme[k:k + rows]] @ vectors.T)
    return found


def _squares(contexts: np.ndarray) -> np.ndarray:
    """Contexts followed by the squares of their numbers."""
    return np.concatenate([contexts, contexts * contexts], 1)


class Network:
    """Vectors of the classes: two as a word before (one for each place), one as the word that follows.

    The last number of a context is always 1, so that of a class is its own weight in any context.
    """

    def __init__(self, share: np.ndarray) -> None:
        """``share``: how much of the corpus each class makes up."""
        draw = np.random.default_rng(11)
        self.share, self.size = share, len(share)
        self.vectors = draw.normal(0, 0.1, (3 * self.size, WIDTH)).astype(np.float32)
        self.vectors[:, -1] = np.repeat([1, 0, 0], self.size)
        self.steps = np.zeros(len(self.vectors), np.float32)  # squared slopes so far

    def _context(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self.vectors[first] + self.vectors[self.size + second]

    def _move(self, rows: np.ndarray, slopes: np.ndarray) -> None:
        order = np.argsort(rows)
        rows = rows[order]
        starts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
        rows, slope = rows[starts], np.add.reduceat(slopes[order], starts)
        self.steps[rows] += (slope * slope).mean(1)
        self.vectors[rows] -= RATE * slope / np.sqrt(self.steps[rows] + 1e-8)[:, None]

    def learn(self, tokens: np.ndarray, draw: np.random.Generator) -> None:
        """Learn to tell the tokens from NOISE times as many drawn without their context; GROUP tokens share a draw."""
        heap = np.cumsum(self.share)
        tokens = np.concatenate([tokens, tokens[:, :-tokens.shape[1] % GROUP]], 1) if tokens.shape[1] >= GROUP else (
            np.resize(tokens.T, (GROUP, 3)).T)
        for k in range(0, tokens.shape[1], STEP):
            first, second, target = tokens[:, k:k + STEP]
            groups = len(target) // GROUP
            noise = 2 * self.size + np.minimum(np.searchsorted(heap, draw.random(groups * NOISE) * heap[-1]), self.size - 1)
            target = 2 * self.size + target
            context, real = self._context(first, second), self.vectors[target]
            grouped, drawn = context.reshape(groups, GROUP, WIDTH), self.vectors[noise].reshape(groups, NOISE, WIDTH)
            # How many times likelier than without context, then how wrong that is for corpus and for noise.
            times = np.exp(np.clip(np.einsum("ij,ij->i", context, real), -STEEPEST, STEEPEST))
            up = (-NOISE / (times + NOISE))[:, None]
            times = np.exp(np.clip(grouped @ drawn.transpose(0, 2, 1), -STEEPEST, STEEPEST))
            down = times / (times + NOISE)
            pull = up * real + (down @ drawn).reshape(-1, WIDTH)
            pull[:, -1] = 0
            pushed = (down.transpose(0, 2, 1) @ grouped).reshape(-1, WIDTH)
            self._move(np.concatenate([target, noise]), np.concatenate([up * context, pushed]))
            self._move(np.concatenate([first, self.size + second]), np.concatenate([pull, pull]))

    def finish(self) -> None:
        """Form groups of classes with similar vectors, about as many as a group has classes."""
        vectors = self.vectors[2 * self.size:]
        groups = [np.arange(self.size)]
        for _ in range(round(np.log2(self.size) / 2)):
            halves = []
            for group in groups:  # cut in the middle of the direction in which its vectors differ most
                share = self.share[group]
                apart = vectors[group] - share @ vectors[group] / share.sum()
                order = np.argsort(apart @ np.linalg.eigh((apart.T * share) @ apart)[1][:, -1], kind="stable")
                halves += [group[order[:len(order) // 2]], group[order[len(order) // 2:]]]
            groups = halves
        self.group = np.empty(self.size, np.int32)
        self.follow = vectors.copy()
        self.follow[:, -1] += np.log(self.share)
        self.within = [self.follow[group] for group in groups]
        # The mean of exp(context * vector) over a group, as if its vectors were normally distributed.
        self.groups = np.empty((len(groups), 2 * WIDTH), np.float32)
        for k, group in enumerate(groups):
            self.group[group], share = k, self.share[group]
            mean = share @ vectors[group] / share.sum()
            self.groups[k] = np.concatenate([mean, share @ (vectors[group] - mean) ** 2 / share.sum() / 2])
            self.groups[k, WIDTH - 1] += np.log(share.sum())

    def log_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """log10 P(class | two classes before) of each token.

        A context is normalised once however often it occurs, and once within each group that follows it.
        """
        first, second, target = tokens
        pair, context = pd.factorize(first * self.size + second)
        context = self._context(*np.divmod(context, self.size))
        total = np.concatenate([_log_totals(_squares(context[k:k + TOGETHER]), self.groups)
                                for k in range(0, max(1, len(context)), TOGETHER)])
        place, group = pd.factorize(self.group[target] * np.int64(len(context)) + pair)
        group, at = np.divmod(group, max(1, len(context)))
        order = np.argsort(group.astype(np.uint16), kind="stable")
        ends = np.searchsorted(group[order], np.arange(len(self.within)), "right")
        within = np.empty(len(order), np.float32)  # the group's part in the result and the total of its classes
        for vectors, weights, start, end in zip(self.within, self.groups, [0, *ends], ends):
            if end > start:
                rows = order[start:end]
                part = context[at[rows]]
                within[rows] = np.einsum("ij,j->i", _squares(part), weights) - total[at[rows]] - _log_totals(part, vectors)
        found = within[place]
        for k in range(0, len(found), TOGETHER):
            some = slice(k, k + TOGETHER)
            found[some] += np.einsum("ij,ij->i", context[pair[some]], self.follow[target[some]])
        return found / np.float32(np.log(10))


def _learn(docs: DataFrame, vocabulary, network: Network, tasks: int, repeats: int) -> Network:
    """The network after every task has learned from its texts; vectors are averaged by how much moved them."""
    start = docs.sparkSession.sparkContext.broadcast(network)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, draw, kept = deepcopy(start.value), np.random.default_rng(12), []
        for batch in batches:
            for portion in _portions(batch):
                for classes in _lessons(vocabulary.value.read(portion.column("text")).classes):
                    tokens = contexts(classes)
                    own.learn(tokens, draw)
                    if repeats > 1:
                        kept.append(tokens.astype(np.int32))
        for _ in range(repeats - 1):
            for tokens in kept:
                own.learn(tokens, draw)
        weight = own.steps - start.value.steps
        for k in range(0, len(weight), BLOCK):
            part = np.column_stack([own.vectors[k:k + BLOCK] * weight[k:k + BLOCK, None], weight[k:k + BLOCK]])
            if part[:, -1].any():
                yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([part.astype(np.float32).tobytes()])], ["at", "part"])

    def add(block: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(p, np.float32) for p in block.column("part").to_pylist())
        return pa.table({"at": block.column("at")[:1], "part": [total.tobytes()]})

    learned = (docs.select("text").coalesce(tasks).mapInArrow(learn, "at long, part binary")
               .groupBy("at").applyInArrow(add, "at long, part binary").toArrow())
    for at, part in zip(learned.column("at").to_pylist(), learned.column("part").to_pylist()):
        part = np.frombuffer(part, np.float32).reshape(-1, WIDTH + 1)
        moved = part[:, -1] > 0
        rows = at + np.flatnonzero(moved)
        network.vectors[rows] = part[moved, :-1] / part[moved, -1:]
        network.steps[rows] += part[moved, -1]
    return network


def train(docs: DataFrame, vocabulary, share: np.ndarray, tokens: int) -> Network:
    """A network that has learned from every text of ``docs``, which have so many ``tokens``."""
    network = Network(share)
    if tokens:
        part = min(1.0, FIRST / tokens)
        # Drawn by many tasks before one learns from them.
        first = docs if part == 1 else stored(
            docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(2 ** 53)) < int(part * 2 ** 53)), "first-texts")
        network = _learn(first, vocabulary, network, 1, max(1, min(REPEATS, FIRST // tokens)))
        if part < 1:
            tasks = max(docs.sparkSession.sparkContext.defaultParallelism, tokens // PER_TASK)
            network = _learn(docs, vocabulary, network, tasks, 1)
    network.finish()
    return network


def score_documents(docs: DataFrame, held_out: Column | None = None) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    ``held_out`` says which documents nothing is learned from (by default those whose
    crc32 of the id leaves 1 by 5). base_score is the text's log10 probability
    from smoothed word counts alone, score the model's. Null texts are empty and
    consist of their end; repeated rows are scored each; an empty table gives an
    empty result, and without documents to learn from all words are unseen.
    """
    if held_out is None:
        held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    spark = docs.sparkSession
    text = whole_text(docs)
    rows = docs.select(docs["doc_id"].alias("doc_id"), text.alias("text")).withColumn(
        "held_out", F.coalesce(held_out, F.lit(False)))
    learned = rows.where("NOT held_out")
    counts = stored(_count_words(learned), "word-counts")
    texts = learned.count()
    short = F.octet_length("word") <= LONGEST
    levels = [OFTEN << k for k in range(50)]
    totals = counts.agg(F.count(F.lit(1)).alias("words"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
                        F.array(*[F.count_if(short & (F.col("n") >= n)) for n in levels]).alias("own")).first()
    often, n_own = next((n, found) for n, found in zip(levels, totals["own"]) if found <= MOST)
    own = short & (F.col("n") >= often)
    tokens, distinct = totals["n"] + texts, totals["words"] + (texts > 0)
    frequent = (counts.where(F.octet_length("word") <= LONGEST).orderBy(F.desc("n"), "word")
                .limit(max(FREQUENT, n_own)).toArrow())
    vocabulary = Vocabulary(frequent.column("word").combine_chunks(), frequent.column("n").to_numpy(), n_own)
    shared = spark.sparkContext.broadcast(vocabulary)

    # Occurrences and words of each ending, without the words that have classes of their own.
    size, kinds = np.zeros(SHARED), np.zeros(SHARED)
    for row in counts.where(~own).groupBy(_ending(F.col("word")).alias("class")).agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        size[row["class"]], kinds[row["class"]] = row["n"], row["words"]
    log_size = np.zeros(SHARED + vocabulary.own)
    log_size[:END] = np.log10(size + 0.5 * (kinds + 1))[:END]  # half a sighting for every word and for an unseen one
    size[END] = texts
    share = np.concatenate([size, vocabulary.counts[:vocabulary.own]]) + 0.5
    network = spark.sparkContext.broadcast(train(learned, shared, share / share.sum(), tokens))
    log_all = float(np.log10(tokens + 0.5 * (distinct + 1)))
    log_end = float(np.log10(texts + 0.5))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = shared.value, network.value
        log_count = np.log10(vocabulary.counts + 0.5)
        for batch in batches:
            for portion in _portions(batch):
                words, text, at, classes = vocabulary.read(portion.column("text"))
                known = at >= 0
                ends = np.flatnonzero(classes == END)
                n = np.diff(ends, prepend=-1)

                def each(which: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
                    """How many of these words a text has, or the sum of their values."""
                    return np.bincount(text[which], values, len(n))

                scores = model.log_probabilities(contexts(classes)) - log_size[classes]
                own = known & (at >= vocabulary.own)  # their share of a class
                others = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *each(~known)]), pa.int32()), words.filter(pa.array(~known)))
                yield pa.RecordBatch.from_arrays(
                    [portion.column("row_id"), portion.column("doc_id"), portion.column("held_out"), pa.array(n),
                     pa.array(each(known) + (texts > 0)),
                     pa.array(each(known, log_count[at[known]]) + log_end - n * log_all),
                     pa.array(np.add.reduceat(scores, ends - n + 1) + each(own, log_count[at[own]])), others],
                    ["row_id", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "others"])

    to_score = numbered(rows, *[F.col(c) for c in ("doc_id", "held_out", "text")])
    kind = to_score.schema["doc_id"].dataType.simpleString()
    partly = stored(to_score.mapInArrow(
        score, f"row_id long, doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double,"
               " score double, others array<string>"), "partly-scored")
    # Both scores lack the same thing: the counts of the words that are not frequent.
    n = F.coalesce("n", F.lit(0))
    rest = (partly.select("row_id", F.explode("others").alias("word")).join(counts, "word", "left")
            .groupBy("row_id").agg(F.sum(F.log10(n + 0.5)).alias("more"), F.sum((n > 0).cast("long")).alias("seen")))
    more = F.coalesce("more", F.lit(0.0))
    return partly.join(rest, "row_id", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"))
