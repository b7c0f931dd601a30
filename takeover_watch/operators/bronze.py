"""Broker messages to bronze rows.

One plan serves batch backfills and streams: decode the payload, parse it
against the fixed event schema, emit one row per event, pseudonymize four
identifiers and add the UTC event day. There is no shuffle; every step is a
projection or a generator, so bronze scales with the number of input splits.
The raw payload is never kept: it holds passwords.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from takeover_watch.functions.epoch import epoch_millis, event_day
from takeover_watch.functions.identifiers import pseudonymize
from takeover_watch.schemas import EVENT_FIELDS, EVENT_SCHEMA, PSEUDONYMIZED_FIELDS

EVENTS_ARRAY = T.ArrayType(EVENT_SCHEMA)
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_payload(payload: Column) -> Column:
    """Payload bytes read as UTF-8 text."""
    return payload.cast("string")


def parse_events(text: Column) -> Column:
    """Array of event structs; a lone object counts as a one-element array.

    NULL, invalid or truncated JSON, ``null`` and arrays holding a number,
    string or boolean give NULL (no events); ``[]`` gives an empty array;
    ``{}`` and ``[null]`` give one event with every field NULL. Keys match
    exactly; numbers and booleans become text as Spark renders them. Text in
    single quotes, a bare ``NaN`` and anything after the value are invalid.
    """
    # Spark stops reading after the first value. Inside an object, what follows it spoils the rest, unless
    # it reads as a further key; inside an array, such a key is an error and a further value counts.
    in_object = F.from_json(F.concat(F.lit('{"v":'), text, F.lit(',"end":1}')), "end int", STRICT_JSON)["end"] == 1
    in_array = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON)) == 1
    return F.when(in_object & in_array, F.from_json(text, EVENTS_ARRAY, STRICT_JSON))


def raw_events(messages: DataFrame, payload_col: str = "body",
               keep: Sequence[str] = ()) -> DataFrame:
    """One row per event in each message, raw field values as text, plus ``keep`` columns."""
    exploded = messages.select(
        *keep, F.explode(parse_events(decode_payload(F.col(payload_col)))).alias("event"))
    return exploded.select(*keep, *[F.col("event")[f].alias(f) for f in EVENT_FIELDS])


def to_bronze(events: DataFrame, secret: Column, keep: Sequence[str] = ()) -> DataFrame:
    """Pseudonymize the four identifiers and add ``dat_ref``, the UTC day of the event."""
    cols = [
        pseudonymize(F.col(f), secret).alias(f) if f in PSEUDONYMIZED_FIELDS else F.col(f)
        for f in EVENT_FIELDS
    ]
    day = event_day(epoch_millis(F.col("timestamp"))).alias("dat_ref")
    return events.select(*keep, *cols, day)


def secret_column(spark: SparkSession, secret: str) -> Column:
    """The secret as the only value of a one-row table, which plans refer to without showing it."""
    return spark.createDataFrame([(secret,)], "secret string").scalar()


def bronze_from_messages(messages: DataFrame, secret: str, payload_col: str = "body",
                         keep: Sequence[str] = ()) -> DataFrame:
    """The whole bronze step for batch or streaming messages."""
    return to_bronze(raw_events(messages, payload_col, keep), secret_column(messages.sparkSession, secret), keep)
