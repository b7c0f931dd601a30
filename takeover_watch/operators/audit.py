"""Audits of broker messages and bronze rows: what parses, what is lost, what is late, what is dirty.

Payload checks parse each body once as a VARIANT (``try_parse_json``), which
tells invalid text, JSON ``null``, empty arrays, mixed arrays and objects
apart; the bronze job itself keeps using ``from_json`` against the fixed event
schema, and the event count reported here is exactly what that job emits.
Everything is a projection or a grouping, so the audits scale like the ingest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from takeover_watch.functions.epoch import PLAIN_DECIMAL, epoch_millis, event_day, floor_div, utc_day, utc_hour_start
from takeover_watch.operators.bronze import decode_payload, parse_events
from takeover_watch.operators.quantiles import nearest_rank_percentiles
from takeover_watch.operators.sequences import previous_in_order
from takeover_watch.schemas import BRONZE_COLUMNS, EVENT_FIELDS
from takeover_watch.workspace import ensure_checkpoint_dir

MESSAGE_KEY = ("topic", "partition_id", "msg_offset")

# Parse outcomes of a payload; only "ok" yields bronze rows.
STATUS_NULL, STATUS_EMPTY, STATUS_INVALID = "null", "empty", "invalid"
STATUS_NO_EVENTS, STATUS_MIXED, STATUS_OK = "no_events", "mixed", "ok"


def _is_object(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("OBJECT")


def payload_status(body: Column) -> tuple[Column, Column]:
    """(status, events) of a binary payload; events is what the bronze job emits for it."""
    text = decode_payload(body)
    v = F.try_parse_json(text)
    arr = F.try_variant_get(v, "$", "array<variant>")
    mixed = F.exists(arr, lambda e: ~(e.isNull() | F.is_variant_null(e) | _is_object(e)))
    events = F.coalesce(F.size(parse_events(text)), F.lit(0))
    status = (F.when(events > 0, F.lit(STATUS_OK))
              .when(body.isNull(), F.lit(STATUS_NULL))
              .when(text.rlike(r"^\s*$"), F.lit(STATUS_EMPTY))
              .when(v.isNull(), F.lit(STATUS_INVALID))
              .when(F.is_variant_null(v), F.lit(STATUS_NO_EVENTS))
              .when(arr.isNotNull() & (F.size(arr) == 0), F.lit(STATUS_NO_EVENTS))
              .when(arr.isNotNull() & mixed, F.lit(STATUS_MIXED))
              .otherwise(F.lit(STATUS_INVALID)))
    return status, F.greatest(events, F.lit(0))


def payload_parse_audit(messages: DataFrame) -> DataFrame:
    """One row per distinct message key: parse status, events emitted, copies delivered, body bytes."""
    status, events = payload_status(F.col("body"))
    # Bodies are judged where they are read; only the verdict is shuffled.
    per_copy = messages.select(*MESSAGE_KEY, "enqueued_at", status.alias("status"), events.cast("int").alias("events"),
                               F.octet_length("body").cast("int").alias("bytes"))
    grouped = per_copy.groupBy(*MESSAGE_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("copies"),
        F.first("enqueued_at").alias("enqueued_at"),
        F.first("status").alias("status"), F.first("events").alias("events"), F.first("bytes").alias("bytes"))
    return grouped.select(
        "topic", "partition_id", "msg_offset", "enqueued_at",
        "status", "events", "copies", "bytes")


def quarantine_bad_messages(messages: DataFrame) -> DataFrame:
    """Every message row whose payload yields no bronze row, unchanged, with the reason."""
    status, _ = payload_status(F.col("body"))
    return (messages.select("msg_offset", "partition_id", "topic", "msg_key", "body", "enqueued_at",
                            status.alias("reason"))
            .where(F.col("reason") != STATUS_OK))


def payload_schema_drift(messages: DataFrame) -> DataFrame:
    """Per key and kind: object elements with a key outside the event schema ('extra')
    or without a schema key ('missing'), and when it was first seen."""
    c = F.col
    v = F.try_parse_json(decode_payload(c("body")))
    arr = F.try_variant_get(v, "$", "array<variant>")
    elements = F.when(arr.isNotNull(), arr).when(_is_object(v), F.array(v))
    objs = (messages.select("enqueued_at", F.explode(elements).alias("e"))
            .where(c("e").isNotNull() & _is_object(c("e")))
            .select("enqueued_at", F.json_object_keys(F.to_json(c("e"))).alias("keys")))
    schema_keys = F.array(*[F.lit(k) for k in EVENT_FIELDS])
    facts = objs.select("enqueued_at", F.explode(F.array(
        F.struct(F.lit("extra").alias("kind"), F.array_distinct(F.array_except(c("keys"), schema_keys)).alias("ks")),
        F.struct(F.lit("missing").alias("kind"), F.array_except(schema_keys, c("keys")).alias("ks")),
    )).alias("f")).select("enqueued_at", c("f.kind").alias("kind"), F.explode(c("f.ks")).alias("key"))
    return facts.groupBy("key", "kind").agg(
        F.count(F.lit(1)).alias("elements"), F.min("enqueued_at").alias("first_seen"))


def dated_events(messages: DataFrame) -> DataFrame:
    """Each event of each message row with its arrival time, epoch ms and UTC event day (dated ones only)."""
    parsed = messages.select("enqueued_at", F.explode(parse_events(decode_payload(F.col("body")))).alias("e"))
    ms = epoch_millis(F.col("e.timestamp"))
    return (parsed.select("enqueued_at", ms.alias("ms"))
            .where(F.col("ms").isNotNull())
            .withColumn("event_day", event_day(F.col("ms"))))


def late_arrivals_report(messages: DataFrame) -> DataFrame:
    """Per event day: events, events that arrived after the day ended, worst delay, last arrival."""
    c = F.col
    ev = dated_events(messages)
    late = F.to_date(utc_day(c("enqueued_at"))) > F.to_date(c("event_day"))
    delay_h = (F.unix_micros(c("enqueued_at")) - c("ms") * 1000) / 3_600_000_000.0
    return (ev.groupBy("event_day").agg(
                F.count(F.lit(1)).alias("events"),
                F.count_if(late).alias("late_events"),
                F.max(F.when(late, delay_h)).alias("max_delay_hours"),
                F.max("enqueued_at").alias("last_arrival"))
            .withColumn("rerun", c("late_events") > 0))


def ingest_latency_profile(messages: DataFrame, late_seconds: int = 86_400) -> DataFrame:
    """Per UTC arrival hour: events, exact nearest-rank p50/p95 latency, maximum, events over a day late.

    Every event with plain decimal timestamp text counts, even one too large
    to be a date: its integer part is read as a 38-digit decimal, so the
    latency (seconds, possibly negative) is computed exactly before it is
    turned into a double. A number too long for that is read as a double.
    """
    c = F.col
    parsed = messages.select("enqueued_at", F.explode(parse_events(decode_payload(c("body")))).alias("e"))
    digits = F.regexp_extract(c("e.timestamp"), PLAIN_DECIMAL, 1)
    micros = F.unix_micros(c("enqueued_at")).cast("decimal(38,0)")
    exact = ((micros - digits.cast("decimal(25,0)") * 1000) / F.lit(1_000_000)).cast("double")
    latency = F.when(F.length(digits) <= 24, exact).otherwise(
        F.unix_micros(c("enqueued_at")) / 1e6 - digits.cast("double") / 1e3)
    ev = (parsed.where(c("e.timestamp").rlike(PLAIN_DECIMAL))
          .select(utc_hour_start(c("enqueued_at")).alias("arrival_hour"), latency.alias("latency"))
          .where(c("latency").isNotNull()))
    ensure_checkpoint_dir(messages.sparkSession)
    ev = ev.checkpoint()  # parse the payloads once for the totals and the percentile passes
    totals = ev.groupBy("arrival_hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.max("latency").alias("max_latency_seconds"),
        F.count_if(c("latency") > late_seconds).alias("late_events"))
    pct = nearest_rank_percentiles(ev, ["arrival_hour"], "latency", [0.5, 0.95],
                                   ["p50_seconds", "p95_seconds"], materialize=False)
    return totals.join(pct, "arrival_hour").select(
        "arrival_hour", "events", "p50_seconds", "p95_seconds", "max_latency_seconds", "late_events")


# ---------------------------------------------------------------- bronze quality

def bronze_duplicate_report(bronze: DataFrame) -> DataFrame:
    """Per bronze day (NULL its own group): rows, distinct rows, exact copies, near copies, rows without time."""
    c = F.col
    no_ts = [x for x in BRONZE_COLUMNS if x != "timestamp"]
    distinct_rows = bronze.groupBy(*BRONZE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    missing_ts = c("timestamp").isNull() | (c("timestamp") == "")
    variants = distinct_rows.groupBy(*no_ts).agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("variants"),
        F.sum(F.when(missing_ts, c("n")).otherwise(0)).alias("null_ts"))
    per_day = variants.groupBy("dat_ref").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("variants").cast("long").alias("distinct_rows"),
        F.sum(F.when(c("variants") >= 2, c("variants")).otherwise(0)).cast("long").alias("near_copy_rows"),
        F.sum("null_ts").cast("long").alias("null_timestamp"))
    return per_day.select("dat_ref", "rows", "distinct_rows",
                          (c("rows") - c("distinct_rows")).alias("exact_copies"),
                          "near_copy_rows", "null_timestamp")


HEX64 = r"^[0-9a-f]{64}$"
OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4 = rf"^{OCTET}(\.{OCTET}){{3}}$"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _in_range(v: Column, limit: float) -> Column:
    return v.rlike(DECIMAL) & (F.abs(v.try_cast("double")) <= limit)


def value_is_valid(column: str, v: Column) -> Column:
    """The rule a non-blank bronze value of ``column`` must satisfy (case-sensitive)."""
    rules = {
        "imei": v.rlike(HEX64), "mac": v.rlike(HEX64), "uid": v.rlike(HEX64), "password": v.rlike(HEX64),
        "network": v.isin("VIVO", "TIM", "CLARO", "OI"),
        "client_ip": v.rlike(IPV4),
        "latitude": _in_range(v, 90.0), "longitude": _in_range(v, 180.0),
        "transaction": v.isin("true", "false"),
        "api": v == "login-authentication", "endpoint": v == "v1/login",
        "app_version": v.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+$"),
        "error": v.isin("0", "INCORRECT_PASS", "USER_NOT_FOUND"),
        "timestamp": v.rlike(r"^[+-]?[0-9]+(\.[0-9]*)?$"),
        "dat_ref": v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(v, "yyyy-MM-dd").isNotNull(),
    }
    return F.coalesce(rules.get(column, F.lit(True)), F.lit(False))


def data_quality_profile(bronze: DataFrame) -> DataFrame:
    """Per bronze column: rows, NULLs, blanks, padded values, rule breaks and distinct values.

    Columns are unpivoted and each (column, value) counted once map-side, so
    the rules run once per distinct value and repeated values never move twice.
    """
    c = F.col
    cols = list(BRONZE_COLUMNS)
    long = bronze.select(F.explode(F.array(*[
        F.struct(F.lit(x).alias("column_name"), c(x).alias("v")) for x in cols])).alias("kv")
    ).select("kv.*")
    counted = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    v = c("v")
    blank = v.isNotNull() & (F.trim(v) == "")
    padded = v.isNotNull() & (v.startswith(" ") | v.endswith(" "))
    valid = F.lit(True)
    for x in cols:
        valid = F.when(c("column_name") == x, value_is_valid(x, v)).otherwise(valid)
    invalid = v.isNotNull() & ~blank & ~valid

    def weighted(cond: Column) -> Column:
        return F.sum(F.when(cond, c("n")).otherwise(0)).cast("long")

    out = counted.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("rows"), weighted(v.isNull()).alias("nulls"),
        weighted(blank).alias("blanks"), weighted(padded).alias("padded"),
        weighted(invalid).alias("invalid"), F.count(v).cast("long").alias("distinct_values"))
    return out.select("column_name", "rows", "nulls", "blanks", "padded", "invalid", "distinct_values")


def lost_message_ranges(messages: DataFrame, chunk: int = 100_000) -> DataFrame:
    """Gaps between the stored offsets of each broker partition, with the arrival times around them.

    Offsets are paired with their predecessor inside chunks of the offset range, so
    a busy partition spreads over many tasks. Replayed messages count once.
    """
    c = F.col
    offsets = messages.groupBy("topic", "partition_id", "msg_offset").agg(F.min("enqueued_at").alias("enqueued_at"))
    paired = previous_in_order(offsets, ["topic", "partition_id"], "msg_offset", ["enqueued_at"],
                               floor_div(c("msg_offset"), chunk))
    missing = c("msg_offset") - c("prev_msg_offset") - 1
    return paired.where(missing > 0).select(
        "topic", "partition_id", (c("prev_msg_offset") + 1).alias("first_missing"),
        (c("msg_offset") - 1).alias("last_missing"), missing.alias("missing"),
        c("prev_enqueued_at").alias("stored_before"), c("enqueued_at").alias("stored_after"))
