"""Helpers shared by the corpus operators: whole texts, row identity, picking rows.

Operators read only the columns they name, so any further columns of the input,
whatever they are called, are carried or ignored but never clash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F


def whole_text(docs: DataFrame, column: str = "text") -> Column:
    """The complete text; null counts as empty."""
    return F.coalesce(docs[column], F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_key(text: Column) -> Column:
    """A 64-bit hash telling apart different texts stored under one document id."""
    return F.xxhash64(text)


def numbered(docs: DataFrame, *columns: Column) -> DataFrame:
    """The given columns and ``row_id``, a number of its own for every row.

    The number is only fixed once the result is stored; store it before reading it twice.
    """
    return docs.select(F.monotonically_increasing_id().alias("row_id"), *columns)


def _is_row(docs: DataFrame, keys: DataFrame) -> Column:
    return (docs["doc_id"].eqNullSafe(keys["key_id"])
            & (text_key(whole_text(docs)) == keys["key_text"]))


def without_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, whose (doc_id, text) is not in ``keys`` (key_id, key_text)."""
    return docs.join(keys, _is_row(docs, keys), "left_anti")


def only_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """One row of ``docs``, all columns, for each row of ``keys`` (key_id, key_text, copies).

    ``copies`` says how many rows share that id and text. Only those with several
    are compared with each other to leave one; the rest pass without a shuffle of texts.
    """
    once, repeated = keys.where("copies = 1"), keys.where("copies > 1")
    single = docs.join(once, _is_row(docs, once), "left_semi")
    several = docs.join(repeated, _is_row(docs, repeated), "left_semi")
    return single.unionByName(several.dropDuplicates(["doc_id", "text"]))
