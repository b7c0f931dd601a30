"""Personal data in texts: fixed formats first, then what the words around them lead to.

Mail addresses, IP addresses, payment cards and international phone numbers in
their usual form are the seeds. The word before a seed is a pattern ("phone:").
Patterns and the values that follow them form a graph: a pattern is trusted as
far as its word is followed by known identifiers wherever it stands in the
corpus, a value as far as the patterns before it are trusted. The scores go back
and forth until no value joins, which finds identifiers in forms that the fixed
formats miss (a phone number without its country code after "phone:").
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from takeover_watch.llm.documents import let, numbered, whole_text
from takeover_watch.llm.spans import count_of, find, joined, marked_overlaps
from takeover_watch.workspace import passing_tables, stored

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

# (?<!x) and \G: start at the beginning of a run of characters or where the last match ended.
_EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
_CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_FORMATS = ((_EMAIL, ("@",)), (_IP, (".",)), (_CARD, ("",)), (_PHONE, ("+",)))
# Looser forms, only reported when their surroundings speak for them.
_NAME = r"[^\s@<>,;:\x22\x27()\[\]]"
_LOOSE = ((rf"(?<!{_NAME}){_NAME}++(?:@|\x20?[(\[]at[)\]]\x20?){_NAME}++", ("@", "(at", "[at")),
          (r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{0,4}:){4,7}[0-9A-Fa-f]{1,4}", (":",)),
          (r"(?<![0-9])[0-9](?:[\x20().\x2F-]{0,2}[0-9]){6,18}+(?![0-9])", ("",)))

#: Different known values that a pattern must have led to, and the trust that it
#: and the values found through it need.
SUPPORT = 3
TRUST = 0.5
#: Words are first sifted by hash bucket, so that the broadcast has at most this many rows.
BUCKETS = 65_536


def _valid(span: Column) -> Column:
    """Parts of an IP address up to 255, a card's check digit, 9 to 15 digits in a phone number."""
    digits = F.translate(span["value"], "+ ().-", "")
    luhn = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)), F.lit(0),
        lambda total, i: total + F.when(i % 2 == 1, F.substr(digits, -i, F.lit(1)).cast("int"))
        .otherwise(F.get(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]),
                         F.substr(digits, -i, F.lit(1)).cast("int"))))
    return (F.when(span["kind"] == IP, span["value"].rlike(
                r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$"))
            .when(span["kind"] == CARD, luhn % 10 == 0)
            .when(span["kind"] == PHONE, F.length(digits).between(9, 15))
            .otherwise(F.lit(True)))


def _apart(spans: Column, taken: Column) -> Column:
    """The spans that overlap none of ``taken``."""
    return F.transform(F.filter(marked_overlaps(spans, taken), lambda s: ~s["hit"]), lambda s: s["span"])


def fixed_formats(docs: DataFrame) -> DataFrame:
    """row_id, doc_id, ``base`` (the fixed formats) and ``loose`` (other identifier-like strings)."""
    rows = numbered(docs, docs["doc_id"].alias("doc_id"), whole_text(docs).alias("text"))
    raw = F.concat(*[find(F.col("text"), p, k, needs) for k, (p, needs) in enumerate(_FORMATS)])
    found = rows.select("row_id", "doc_id", F.filter(raw, _valid).alias("base"),
                        *[find(F.col("text"), p, -1, needs).alias(f"loose{i}") for i, (p, needs) in enumerate(_LOOSE)])

    def others(taken: Column, i: int) -> Column:
        """The looser forms from the i-th on; what overlaps an earlier form belongs to that one."""
        if i == len(_LOOSE):
            return F.filter(taken, lambda s: s["kind"] == -1)
        return let(F.concat(taken, _apart(F.col(f"loose{i}"), taken)), lambda more: others(more, i + 1))

    return found.select("row_id", "doc_id", "base", others(F.col("base"), 0).alias("loose"))


def _contexts(found: DataFrame) -> DataFrame:
    """One row per identifier-like string and kind that it could be, with the word before it (``cue``)."""
    span = F.col("span")
    digits = F.length(F.regexp_replace(span["value"], "[^0-9]", ""))
    is_mail = span["value"].rlike(r"@|[(\[]at[)\]]")
    is_ip = span["value"].rlike(":")
    kinds = F.filter(F.array(F.when(is_mail, EMAIL), F.when(~is_mail & is_ip, IP),
                             F.when(~is_mail & ~is_ip & digits.between(12, 19), CARD),
                             F.when(~is_mail & ~is_ip & digits.between(7, 15), PHONE)), lambda k: k.isNotNull())
    seeds = found.select("row_id", F.explode("base").alias("span")).select(
        "row_id", "span", span["kind"].alias("kind"), F.lit(True).alias("seed"))
    others = found.select("row_id", F.explode("loose").alias("span")).select(
        "row_id", "span", F.explode(kinds).alias("kind"), F.lit(False).alias("seed"))
    return seeds.unionByName(others).select(
        "row_id", "seed", "kind", span["start"].alias("start"), span["end"].alias("end"),
        F.lower(F.regexp_replace(span["value"], r"[\s().-]", "")).alias("value"),
        F.lower(F.regexp_extract(span["before"], r"(\S+)\s*$", 1)).alias("cue"))


def _word_counts(docs: DataFrame, cues: DataFrame) -> DataFrame:
    """How often each cue stands anywhere in the corpus."""
    bucket = F.pmod(F.xxhash64("cue"), F.lit(BUCKETS)).alias("bucket")
    words = docs.select(F.explode(F.split(F.translate(F.lower(whole_text(docs)), "\t\n\x0b\f\r", " " * 5), " ")).alias("cue")).select("cue", bucket)
    return (words.join(F.broadcast(cues.select(bucket).distinct()), "bucket", "left_semi")
            .groupBy("cue").agg(F.count(F.lit(1)).alias("total")).join(cues, "cue", "left_semi"))


def discover(docs: DataFrame, contexts: DataFrame, keep: Callable[[DataFrame], DataFrame],
             support: int = SUPPORT, trust: float = TRUST) -> DataFrame:
    """(kind, value, score) of identifiers outside the fixed formats, scored over the pattern graph.

    ``keep`` stores a table and reads it back.
    """
    edges = keep(contexts.where("cue != ''").groupBy("kind", "cue", "value")
                   .agg(F.count(F.lit(1)).alias("n"), F.max("seed").alias("seed")))
    enough = edges.groupBy("kind", "cue").agg(F.count(F.lit(1)).alias("values")).where(F.col("values") >= support)
    totals = keep(_word_counts(docs, enough.select("cue").distinct()))
    seeds = edges.where("seed").select("kind", "value", F.lit(1.0).alias("score")).distinct()
    known, before = seeds, 0.0
    while True:
        patterns = (edges.join(known, ["kind", "value"]).groupBy("kind", "cue")
                    .agg(F.sum(F.col("n") * F.col("score")).alias("hits"), F.count(F.lit(1)).alias("values"))
                    .where(F.col("values") >= support).join(totals, "cue")
                    .select("kind", "cue", F.least(F.lit(0.999), F.col("hits") / F.col("total")).alias("trusted"))
                    .where(F.col("trusted") >= trust))
        found = keep(edges.where("NOT seed").join(patterns, ["kind", "cue"]).groupBy("kind", "value")
                       .agg((1 - F.exp(F.sum(F.log(1 - F.col("trusted"))))).alias("score")))
        now = found.agg(F.sum("score")).first()[0] or 0.0
        if now <= before * (1 + 1e-9):  # scores only ever rise, so the graph is at rest
            return found
        known, before = seeds.unionByName(found), now


def personal_data(docs: DataFrame, support: int = SUPPORT, trust: float = TRUST) -> DataFrame:
    """One row per document: doc_id, ``base`` spans and ``spans`` (base and discovered ones).

    Spans hold start, kind (index into KINDS) and end in code points, end exclusive.
    Null and empty texts have none; repeated rows are reported each; a value
    that two kinds claim equally goes to the first of them. The strings found are only kept
    while this runs, where nobody else can read them.
    """
    with passing_tables(docs.sparkSession, "personal-data") as keep:
        found = keep(fixed_formats(docs))
        contexts = keep(_contexts(found))
        values = discover(docs, contexts, keep, support, trust)
        best = F.max_by("kind", F.struct("score", -F.col("kind"))).alias("kind")
        extra = (contexts.where("NOT seed").join(values, ["kind", "value"])
                 .groupBy("row_id", "start", "end").agg(best)
                 .groupBy("row_id").agg(F.collect_list(F.struct("start", "kind", "end")).alias("extra")))
        base = F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
        return stored(found.join(extra, "row_id", "left")
                .select("doc_id", base.alias("base"), F.coalesce("extra", F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)")).alias("extra"))
                .select("doc_id", "base", F.concat("base", "extra").alias("spans")), "personal-data")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document the number of identifiers of each fixed format, their digest, and every span as text."""
    return personal_data(docs).select(
        "doc_id", *[count_of(F.col("base"), k).alias(f"n_{name}") for k, name in enumerate(KINDS)],
        F.sha2(joined(F.col("base"), KINDS), 256).alias("base_sha256"), joined(F.col("spans"), KINDS).alias("spans"))
