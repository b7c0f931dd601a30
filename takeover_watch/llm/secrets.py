"""Credentials in texts: known forms, and strings too random to be names.

Two character chains are learned from the corpus: one from the strings that the
known forms mark as secret, one from all other long identifiers. A string is
reported when the first explains its characters far better than the second.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, functions as F

from takeover_watch.llm.documents import numbered, whole_text
from takeover_watch.llm.spans import count_of, find, joined, marked_overlaps
from takeover_watch.workspace import passing_tables, stored

KINDS = ("assign", "access", "hex", "random")
ASSIGN, ACCESS, HEX, RANDOM = range(4)

_VALUE = "[A-Za-z0-9+/_.=-]"
_ASSIGN = (r"(?i:password|passwd|secret|token|api_?key)[\x22\x27]?\x20*[:=]\x20*[\x22\x27]?" + _VALUE + "+")
_ASSIGNED = r"^(?i:password|passwd|secret|token|api_?key)[\x22\x27]?\x20*[:=]\x20*[\x22\x27]?" + _VALUE + "{6,}"
_ACCESS = r"AKIA[A-Z0-9]{16,}+"
_HEX = r"[0-9a-f]{24,}+"
_LONG = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{8,}+"

#: Characters of the chains; position 0 stands for any other one and for the beginning.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
STATES = len(ALPHABET) + 1
#: Places are first sifted by hash bucket, so that the broadcast has at most this many rows.
BUCKETS = 65_536
#: Natural logarithm of how many times likelier the random chain must be.
EVIDENCE = 16.0
#: Sightings after which a character's own successors count as much as the general ones.
PRIOR = 500.0


def _state(char: Column) -> Column:
    return F.instr(F.lit(ALPHABET), char)


def known_forms(docs: DataFrame) -> DataFrame:
    """row_id, doc_id, ``base`` (the known forms) and ``long`` strings with the label ``secret``."""
    rows = numbered(docs, docs["doc_id"].alias("doc_id"), whole_text(docs).alias("text"))
    assigned = F.filter(find(F.col("text"), _ASSIGN, ASSIGN), lambda s: s["value"].rlike(_ASSIGNED))
    base = F.concat(assigned, find(F.col("text"), _ACCESS, ACCESS), find(F.col("text"), _HEX, HEX))
    return (rows.select("row_id", "doc_id", base.alias("base"), find(F.col("text"), _LONG, RANDOM).alias("long"))
            .withColumn("long", F.transform(marked_overlaps(F.col("long"), F.col("base")), lambda s: F.struct(
                *[s["span"][f].alias(f) for f in ("start", "kind", "end", "value")], s["hit"].alias("secret")))))


def character_evidence(strings: DataFrame) -> list[float]:
    """Log-ratio of the two chains for each pair of characters, learned from all labelled strings.

    ``strings`` has a row for each different value and label (``secret``), seen ``n`` times.

    At most 2 x 68 x 68 counts come back, whatever the size of the corpus. After a
    character seen only a few times a chain goes by how common the next one is in
    general, so the odd unknown secret among the names does not teach it secrets.
    An empty corpus gives no evidence at all.
    """
    chars = F.split("value", "")
    pairs = F.zip_with(F.concat(F.array(F.lit("")), chars), chars, lambda a, b: _state(a) * STATES + _state(b))
    counts = (strings.select("secret", "n", F.explode(pairs).alias("pair"))
              .where("pair IS NOT NULL")  # after the last character
              .groupBy("secret", "pair").agg(F.sum("n").alias("n")))
    seen = {True: [0.0] * STATES ** 2, False: [0.0] * STATES ** 2}
    for row in counts.collect():
        seen[row["secret"]][row["pair"]] = row["n"]
    chains = {}
    for label, n in seen.items():
        after = [sum(n[b::STATES]) + 0.5 for b in range(STATES)]
        share = [x / sum(after) for x in after]
        chains[label] = [log((n[a * STATES + b] + PRIOR * share[b]) / (sum(n[a * STATES:(a + 1) * STATES]) + PRIOR))
                         for a in range(STATES) for b in range(STATES)]
    return [x - y for x, y in zip(chains[True], chains[False])]


def _evidence(value: Column, ratio: list[float]) -> Column:
    """Sum of the log-ratios along a string."""
    table = F.split(F.lit(",".join(map(repr, ratio))), ",").cast("array<double>")
    return F.aggregate(
        F.split(value, ""), F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum")),
        lambda a, c: F.struct(_state(c).alias("last"),
                              (a["sum"] + F.get(table, a["last"] * STATES + _state(c))).alias("sum")),
        lambda a: a["sum"])


def secrets(docs: DataFrame, evidence: float = EVIDENCE) -> DataFrame:
    """One row per document: doc_id, ``base`` spans (known forms) and ``spans`` (with random strings).

    Spans hold start, kind (index into KINDS) and end in code points, end exclusive.
    Null and empty texts have none; repeated rows are reported each; an empty
    table gives an empty result. The strings found are only kept while this runs, where
    nobody else can read them.
    """
    with passing_tables(docs.sparkSession, "secrets") as keep:
        found = keep(known_forms(docs))
        # Most strings are words that occur again and again; each different one is scored once.
        strings = keep(found.select(F.explode("long").alias("s")).groupBy("s.value", "s.secret")
                       .agg(F.count(F.lit(1)).alias("n")).repartition(2 * docs.sparkSession.sparkContext.defaultParallelism))
        ratio = character_evidence(strings)
        # Secrets found among the names must not count as names: learn once more without them.
        ratio = character_evidence(strings.where(F.col("secret") | (_evidence(F.col("value"), ratio) < evidence)))
        bucket = F.pmod(F.xxhash64("value"), F.lit(BUCKETS)).alias("bucket")
        random = keep(strings.where(~F.col("secret") & (_evidence(F.col("value"), ratio) >= evidence)).select("value", bucket))
        places = (found.select("row_id", F.explode(F.filter("long", lambda s: ~s["secret"])).alias("s"))
                  .select("row_id", "s.start", "s.kind", "s.end", "s.value", F.pmod(F.xxhash64("s.value"), F.lit(BUCKETS)).alias("bucket"))
                  .join(F.broadcast(random.select("bucket").distinct()), "bucket", "left_semi").join(random.select("value"), "value"))
        extra = places.groupBy("row_id").agg(F.collect_list(F.struct("start", "kind", "end")).alias("extra"))
        base = F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
        spans = F.when(F.col("extra").isNull(), base).otherwise(F.concat(base, "extra"))
        return stored(found.select("row_id", "doc_id", "base").join(extra, "row_id", "left")
                      .select("doc_id", base.alias("base"), spans.alias("spans")), "secrets")


def secrets_report(docs: DataFrame) -> DataFrame:
    """Per document the number of secrets of each known form, their digest, and every span as text."""
    return secrets(docs).select(
        "doc_id", *[count_of(F.col("base"), k).alias(f"n_{KINDS[k]}") for k in (ASSIGN, ACCESS, HEX)],
        F.sha2(joined(F.col("base"), KINDS), 256).alias("base_sha256"), joined(F.col("spans"), KINDS).alias("spans"))
