"""Keyed hashing of personal identifiers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def pseudonymize(col: Column | str, secret: Column) -> Column:
    """Lower-case hex SHA-256 of the value followed by the secret; NULL stays NULL.

    One secret serves every row and column, so equal inputs give equal hashes
    and the gold counts still work on hashed values.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.sha2(F.concat(c, secret), 256)


def packed(text: Column) -> Column:
    """Text as bytes, a SHA-256 in hex in half its length; different texts stay different.

    The last byte tells both kinds apart.
    """
    return F.when(text.rlike(r"\A[0-9a-f]{64}\z"), F.concat(F.unhex(text), F.lit(b"\x01"))).otherwise(
        F.concat(text.cast("binary"), F.lit(b"\x00")))


def unpacked(value: Column) -> Column:
    """The text that ``packed`` was given."""
    text = F.substring(value, F.lit(1), F.length(value) - 1)
    return F.when(F.substring(value, -1, 1) == F.lit(b"\x01"), F.lower(F.hex(text))).otherwise(text.cast("string"))
