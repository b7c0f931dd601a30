"""Which rows of a large table a small one touches, found without moving the large table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

#: Keys are told apart by a place among so many, a bit each: 2 MB, however many keys there are.
PLACES, WORD = 2 ** 24, 64


def place_of(keys: Sequence[str]) -> Column:
    """Where the keys' bit is; equal keys share it, NULLs included."""
    return F.pmod(F.xxhash64(*keys), F.lit(PLACES))


def mark_touched(rows: DataFrame, others: DataFrame, keys: Sequence[str], column: str = "touched") -> DataFrame:
    """``rows`` with a column that is true where a row of ``others`` has the same place.

    No row with equal keys is missed; a few others are marked as well, always with all rows of their keys.
    """
    place = place_of(keys)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.col("place"), F.lit(WORD)).cast("int"))
    places = (others.select(place.alias("place")).groupBy(F.floor(F.col("place") / WORD).alias("_word"))
              .agg(F.bit_or(bit).alias("_bits")))
    found = rows.withColumn("_place", place).join(F.broadcast(places), F.floor(F.col("_place") / WORD) == F.col("_word"), "left")
    marked = F.coalesce(F.getbit("_bits", F.pmod("_place", F.lit(WORD)).cast("int")) == 1, F.lit(False))
    return found.select(*rows.columns, marked.alias(column))
