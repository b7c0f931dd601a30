"""Fixed schemas of the broker messages and of the three layers."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one login event as the app sends it, in wire order.
EVENT_FIELDS = (
    "imei", "mac", "network", "client_ip", "latitude", "longitude", "uid",
    "password", "transaction", "api", "endpoint", "os", "phone_brand",
    "app_version", "error", "timestamp",
)

# Identifiers replaced by a keyed hash before anything is stored.
PSEUDONYMIZED_FIELDS = ("imei", "mac", "uid", "password")

BRONZE_COLUMNS = EVENT_FIELDS + ("dat_ref",)

# Every event field is read as text, whatever JSON type the producer used.
EVENT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in EVENT_FIELDS])

BRONZE_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in BRONZE_COLUMNS])

# Broker messages as stored by the broker capture (payload column "body").
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType(), True),
    T.StructField("partition_id", T.IntegerType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("msg_key", T.BinaryType(), True),
    T.StructField("body", T.BinaryType(), True),
    T.StructField("enqueued_at", T.TimestampType(), True),
])

# Bronze column -> silver column, for the columns silver copies or converts.
SILVER_NAMES = {
    "imei": "IMEI", "mac": "MAC", "network": "NETWORK", "client_ip": "IP",
    "latitude": "LATITUDE", "longitude": "LONGITUDE", "uid": "UID",
    "password": "PASSWORD", "transaction": "TRANSACTION", "api": "FEATURE",
    "endpoint": "FEATURE_FLOW", "os": "OPERAT_SYSTEM", "phone_brand": "PHONE_BRAND",
    "app_version": "APP_VERSION", "error": "ERROR_INF", "dat_ref": "DAT_REF",
}

SILVER_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType(), True) for n in
     ("IMEI", "MAC", "NETWORK", "IP", "LATITUDE", "LONGITUDE", "UID", "PASSWORD")]
    + [T.StructField("TRANSACTION", T.BooleanType(), True)]
    + [T.StructField(n, T.StringType(), True) for n in
       ("FEATURE", "FEATURE_FLOW", "OPERAT_SYSTEM", "PHONE_BRAND", "APP_VERSION",
        "ERROR_INF", "DAT_REF")]
    + [T.StructField("DT_EVENT", T.TimestampType(), True)]
)
SILVER_COLUMNS = tuple(SILVER_SCHEMA.fieldNames())

GOLD_COUNT_COLUMNS = (
    "ATTEMPT_ACCESS", "SUCCESS_ACCESS", "DEVICES", "NETWORKS", "PASSWORDS",
    "TRANSACTIONS_DEVICES", "APP_VERSIONS", "LOCATIONS", "RISK_FLAG",
)
GOLD_SCHEMA = T.StructType(
    [T.StructField("UID", T.StringType(), True)]
    + [T.StructField(n, T.IntegerType(), True) for n in GOLD_COUNT_COLUMNS]
    + [T.StructField("DAT_REF", T.StringType(), True)]
)
GOLD_COLUMNS = tuple(GOLD_SCHEMA.fieldNames())

BROKER_METRICS_SCHEMA = T.StructType([
    T.StructField("sample_at", T.TimestampType(), True),
    T.StructField("entity", T.StringType(), True),
    T.StructField("metric", T.StringType(), True),
    T.StructField("value", T.DoubleType(), True),
    T.StructField("unit", T.StringType(), True),
])

PHONE_LOOKUP_SCHEMA = T.StructType([
    T.StructField("brand", T.StringType(), True),
    T.StructField("os_version", T.StringType(), True),
])

CITY_LOOKUP_SCHEMA = T.StructType([
    T.StructField("city_name", T.StringType(), True),
    T.StructField("lat", T.DoubleType(), True),
    T.StructField("lon", T.DoubleType(), True),
    T.StructField("std_dev", T.DoubleType(), True),
])
