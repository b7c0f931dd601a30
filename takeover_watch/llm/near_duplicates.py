"""Groups of near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found by a generalised pigeonhole: the 64
bits are dealt into parts, bits that go together into the same part, and each part
gets a threshold of its own. If two fingerprints differ in at most ``distance``
bits, then in some part they differ in no more than its threshold. How many parts
there are and which thresholds they get is chosen by dynamic programming on the
estimated number of keys and candidate pairs. Fingerprints that share the key of a
part are then compared in full.

Only distinct fingerprints take part, so copies cost nothing, and a bucket of
similar fingerprints yields a spanning forest of its links, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, combinations
from math import comb, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh64_digest

from takeover_watch.llm.documents import only_documents, text_key, whole_text
from takeover_watch.workspace import stored

BITS = 64
SEED = 42
#: A key written and shuffled costs as much as this many comparisons of two fingerprints.
KEY_COST = 300
#: Fingerprints sharing a key that one task compares with each other; larger groups are split first.
LARGE = 20_000


def fingerprint(text: str, shingle: int) -> bytes:
    """The majority bits of the hashes of all shingles, repeats included; zero without words."""
    words = text.encode().lower().split()  # of bytes: lower-cases A-Z and splits at ASCII white space only
    if not words:
        return bytes(BITS // 8)
    line = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    ends = starts[min(shingle, len(words)):]
    hashes = b"".join([xxh64_digest(line[a:b - 1], SEED) for a, b in zip(starts, ends)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, BITS // 8), axis=1)
    return np.packbits(2 * bits.sum(0, dtype=np.int64) > len(bits)).tobytes()


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, text_key and fingerprint (a signed 64-bit number) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.frombuffer(b"".join([fingerprint(t, shingle) for t in batch.column("text").to_pylist()]), ">i8")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(marks.astype("<i8"))],
                ["doc_id", "text_key", "fingerprint"])

    text = whole_text(docs)
    rows = docs.select(docs["doc_id"].alias("doc_id"), text_key(text).alias("text_key"), text.alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, text_key long, fingerprint long")


def _bits(marks: np.ndarray) -> np.ndarray:
    """One column for each bit, the highest first."""
    return np.unpackbits(marks.astype(">i8").view(np.uint8).reshape(-1, BITS // 8), axis=1)


def bit_statistics(marks: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and, for each pair of bits, in how many both are set; 64 x 64 sums in all."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS + 1, BITS))
        for batch in batches:
            bits = _bits(batch.column("fingerprint").to_numpy()).astype(np.float32)
            both[:BITS] += bits.T @ bits
            both[BITS] += len(bits)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(both.size)), pa.array(both.ravel())], ["cell", "part"])

    total = np.zeros((BITS + 1) * BITS)
    for row in (marks.select("fingerprint").mapInArrow(sums, "cell long, part double")
                .groupBy("cell").agg(F.sum("part").alias("total")).collect()):
        total[row["cell"]] = row["total"]
    return int(total[-1]), total[:-BITS].reshape(BITS, BITS)


def group_bits(parts: int, together: np.ndarray) -> list[list[int]]:
    """The bits dealt into equal parts, each bit to those it is most correlated with."""
    free, groups = list(range(BITS)), []
    for k in range(parts):
        group = [max(free, key=lambda b: together[b, free].sum())]
        free.remove(group[0])
        while free and len(group) < (BITS + k) // parts:
            group.append(max(free, key=lambda b: together[b, group].sum()))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def choose_parts(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the bits, each with the radius of the keys that a fingerprint leaves in it.

    With radius r on both sides, two fingerprints meet if they differ in at most
    2r bits of the part. By the pigeonhole the thresholds plus one must add up to
    more than ``distance``; the cheapest such choice is found part by part.
    """
    n = max(n, 1)
    mean = np.diag(both) / n
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    together = np.abs((both / n - np.outer(mean, mean)) / np.outer(spread, spread))
    best: tuple[float, list] = (inf, [])
    for count in range(1, distance + 2):
        groups = group_bits(count, together)
        # ways[s]: the cheapest choice so far whose thresholds plus one add up to s (or more, for the last).
        ways: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for group in groups:
            differ = np.array([1.0])  # chance that two fingerprints differ in so many bits of the part
            for p in 2 * mean[group] * (1 - mean[group]):
                differ = np.convolve(differ, [1 - p, p])
            step: dict[int, tuple[float, list]] = dict(ways)
            for radius in range(distance // 2 + 1):
                keys = n * sum(comb(len(group), j) for j in range(radius + 1))
                pairs = n * n / 2 * sum(differ[d] * comb(2 * radius, radius) for d in range(min(2 * radius, len(group)) + 1))
                for s, (cost, chosen) in ways.items():
                    reach = min(distance + 1, s + 2 * radius + 1)
                    new = cost + KEY_COST * keys + pairs
                    if new < step.get(reach, (inf,))[0]:
                        step[reach] = (new, [*chosen, (group, radius)])
            ways = step
        if distance + 1 in ways and ways[distance + 1][0] < best[0]:
            best = ways[distance + 1]
    return best[1]


def _keyed(marks: DataFrame, parts: list[tuple[list[int], int]]) -> DataFrame:
    """(part, key, fingerprint): the bits of each part, with every change of up to its radius bits."""
    masks = [np.array([sum(1 << (BITS - 1 - b) for b in group)], np.uint64).view(np.int64)[0] for group, _ in parts]
    changes = [np.array([sum(1 << (BITS - 1 - b) for b in c) for r in range(radius + 1) for c in combinations(group, r)],
                        np.uint64).view(np.int64) for group, radius in parts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("fingerprint").to_numpy()
            for part, (mask, change) in enumerate(zip(masks, changes)):
                for block in np.array_split(x, max(1, len(x) * len(change) // 1_000_000)):
                    keys = ((block & mask)[:, None] ^ change[None, :]).ravel()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys), part, np.int32)), pa.array(keys),
                         pa.array(np.repeat(block, len(change)))], ["part", "key", "fingerprint"])

    return marks.select("fingerprint").mapInArrow(run, "part int, key long, fingerprint long")


def split_large_groups(keyed: DataFrame, distance: int) -> DataFrame:
    """The same columns with every group over LARGE divided further, so that many tasks share its comparisons.

    The pigeonhole once more: of ``distance`` + 1 sets of bits, two linked fingerprints
    agree in at least one, so each member of a large group gets a key for each set. What is
    still too large is divided again by other sets.
    """
    ways = [[range(k, BITS, distance + 1) for k in range(distance + 1)],  # every fifth bit, then neighbouring bits
            [range(k * BITS // (distance + 1), (k + 1) * BITS // (distance + 1)) for k in range(distance + 1)]]
    settled = []
    for way in ways:
        large = stored(keyed.groupBy("part", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > LARGE)
                       .select("part", "key"), "large-groups")
        if large.isEmpty():
            break
        settled.append(keyed.join(large, ["part", "key"], "left_anti"))
        masks = np.array([sum(1 << b for b in bits) for bits in way], np.uint64).view(np.int64).tolist()
        keys = F.array(*[F.xxhash64("key", F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(mask))) for k, mask in enumerate(masks)])
        keyed = stored(keyed.join(large, ["part", "key"], "left_semi").select("part", F.explode(keys).alias("key"), "fingerprint"),
                       "split-groups")
    return reduce(DataFrame.unionByName, settled, keyed)


def spanning_links(marks: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links of at most ``distance`` bits that connect whatever such links connect, one fewer than members."""
    def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        differing = a.view(np.uint64)[:, None] ^ b.view(np.uint64)[None, :]  # signed numbers would lose their top bit
        return np.bitwise_count(differing) <= distance

    size = max(1, 1_000_000 // len(marks))
    linked = np.concatenate([near(marks[k:k + size], marks).sum(1) > 1 for k in range(0, len(marks), size)])
    left = marks[linked]
    while len(left):
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            block, reached = reached[:size], reached[size:]
            close = near(block, left)
            found = close.any(0)
            yield block[close[:, found].argmax(0)], left[found]
            reached, left = np.concatenate([reached, left[found]]), left[~found]


def _links(keyed: DataFrame, distance: int) -> DataFrame:
    """(a, b): links between fingerprints that share a key, checked in full."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(part, key, x) -> Iterator[pa.RecordBatch]:
            starts = np.flatnonzero((np.diff(key, prepend=key[:1]) != 0) | (np.diff(part, prepend=part[:1]) != 0))
            edges = np.concatenate([[0], starts, [len(x)]])
            several = np.flatnonzero(np.diff(edges) > 1)
            links = [pair for k in several for pair in spanning_links(x[edges[k]:edges[k + 1]], distance)]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*links)], ["a", "b"])

        held = None  # the last bucket of a batch may go on in the next one
        for batch in batches:
            rows = [batch.column(c).to_numpy() for c in ("part", "key", "fingerprint")]
            rows = rows if held is None else [np.concatenate(pair) for pair in zip(held, rows)]
            part, key, _ = rows
            last = np.flatnonzero((part != part[-1]) | (key != key[-1]))
            cut = last[-1] + 1 if len(last) else 0
            held = [r[cut:] for r in rows]
            if cut:
                yield from found(*(r[:cut] for r in rows))
        if held is not None:
            yield from found(*held)

    return (keyed.repartition("part", "key").sortWithinPartitions("part", "key")
            .mapInArrow(run, "a long, b long").distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, root): every node of the links (a, b) with the smallest node it is connected to.

    Alternates two steps that hang neighbours under the smallest node seen: first
    the larger neighbours of each node, then the smaller ones. Ends when every
    component is a star around its smallest node.
    """
    c = F.col
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .distinct(), "near-duplicate-links")
    state = None
    while True:
        both = edges.unionByName(edges.select(c("root").alias("node"), c("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("low", "node").alias("low"))
        larger = (both.join(lowest, "node").where("root > node")
                  .select(c("root").alias("node"), c("low").alias("root")).distinct())
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        edges = stored(larger.join(lowest, "node").where("root != low").select(c("root").alias("node"), c("low").alias("root"))
                       .unionByName(lowest.select("node", c("low").alias("root"))).distinct(), "near-duplicate-links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (hex), component_id, text_key.

    Fingerprints are over shingles of ``shingle`` words and link when they differ in
    at most ``distance`` bits; component_id is the smallest doc_id reachable over
    links. Null and empty texts have fingerprint zero and link like any other;
    repeated rows are reported each; null ids are never a component's id unless
    all are null; an empty table gives an empty result.
    """
    rows = stored(fingerprints(docs, shingle), "fingerprints")
    marks = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    parts = choose_parts(*bit_statistics(marks), distance)
    roots = components(_links(split_large_groups(_keyed(marks, parts), distance), distance))
    rooted = marks.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    ids = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(ids, "root").select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "text_key")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each group, the one with the smallest doc_id, with all its columns."""
    groups = near_duplicates(docs, shingle, distance)
    keys = (groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy(F.col("doc_id").alias("key_id"), F.col("text_key").alias("key_text"))
            .agg(F.count(F.lit(1)).alias("copies")))
    return only_documents(docs, keys)
