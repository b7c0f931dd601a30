"""Groups of documents with the same text, safe when one text fills much of the corpus.

Texts are compared by their SHA-256 digest, computed in the one pass that reads
them. A Misra-Gries summary of the digests (Spark's ``approx_top_k``) names the
ones that may be frequent; their true counts and the row that stays are then
worked out and broadcast, so rows of a frequent text are settled where they are.
The remaining digests, none of them frequent, meet in an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from takeover_watch.llm.documents import numbered, only_documents, text_key, whole_text
from takeover_watch.workspace import stored

#: Digests taken from the summary, and digests that it tracks. Any text with more
#: than about a thousandth of all rows is among them; the broadcast has one row each.
FREQUENT = 1_000
TRACKED = 10_000


def _groups(rows: DataFrame) -> DataFrame:
    """(digest, winner, group_size) with one partial sum per task before the shuffle."""
    return rows.groupBy("digest").agg(F.max(F.struct("doc_id", "row_id")).alias("winner"),
                                      F.count(F.lit(1)).alias("group_size"))


def exact_duplicates(docs: DataFrame, frequent: int = FREQUENT, tracked: int = TRACKED) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256, text_key.

    Equal texts form a group and the row with the largest doc_id stays. Null texts
    are empty ones; a null doc_id loses to any other; of rows that repeat the same
    doc_id and text exactly one stays. An empty table gives an empty result.
    """
    text = whole_text(docs)
    rows = stored(numbered(docs, docs["doc_id"].alias("doc_id"), F.sha2(text, 256).alias("digest"),
                           text_key(text).alias("text_key")), "exact-duplicates")
    summary = rows.agg(F.expr(f"approx_top_k(digest, {frequent}, {tracked})").alias("top"))
    candidates = summary.select(F.explode("top.item").alias("digest"))
    # At most ``frequent`` rows, whatever the size of the corpus.
    winners = F.broadcast(stored(_groups(rows.join(F.broadcast(candidates), "digest"))
                                 .where("group_size > 1"), "frequent-texts"))
    rest = rows.join(winners, "digest", "left_anti")
    settled = rows.join(winners, "digest").unionByName(rest.join(_groups(rest), "digest"))
    return settled.select(
        "doc_id", F.col("winner.doc_id").alias("keep_id"), "group_size",
        (F.col("winner.row_id") == F.col("row_id")).alias("kept"), F.col("digest").alias("text_sha256"),
        "text_key")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; rows repeated whole leave one row."""
    groups = exact_duplicates(docs)
    keys = (groups.groupBy(F.col("doc_id").alias("key_id"), F.col("text_key").alias("key_text"))
            .agg(F.count(F.lit(1)).alias("copies"), F.max("kept").alias("stays"))
            .where("stays").drop("stays"))
    return only_documents(docs, keys)
