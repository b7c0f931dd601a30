"""The simulator's lookups: phone models (CSV) and city clusters (JSON array).

Both are fixed-size reference data. ``bounded_lookup`` checks the size before a
job broadcasts one, so a lookup that grew by mistake fails loudly instead of
being shipped to every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from takeover_watch.schemas import PHONE_LOOKUP_SCHEMA

# Largest lookup the jobs agree to broadcast.
MAX_LOOKUP_ROWS = 10_000

_CITY_FILE_SCHEMA = T.StructType([
    T.StructField("name", T.StringType(), True),
    T.StructField("lat", T.DoubleType(), True),
    T.StructField("long", T.DoubleType(), True),
    T.StructField("std_dev", T.DoubleType(), True),
])


def read_phone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Phone models from ``;``-separated UTF-8 text with a header, a byte-order mark and CRLF ends.

    Values are kept exactly (no trimming, case kept); the reader drops the BOM
    and the carriage returns, and the header is never a row.
    """
    df = (spark.read.schema(PHONE_LOOKUP_SCHEMA)
          .option("header", True).option("sep", ";").option("encoding", "UTF-8")
          .option("quote", "").option("escape", "")
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("lineSep", "\r\n")
          .csv(path))
    return df


def read_city_lookup(spark: SparkSession, path: str) -> DataFrame:
    """City clusters from a file holding one multi-line JSON array of objects."""
    raw = spark.read.schema(_CITY_FILE_SCHEMA).option("multiLine", True).json(path)
    return raw.select(
        F.col("name").alias("city_name"), "lat", F.col("long").alias("lon"), "std_dev")


def bounded_lookup(df: DataFrame, what: str, max_rows: int = MAX_LOOKUP_ROWS) -> DataFrame:
    """Return ``df`` marked for broadcast after checking it holds at most ``max_rows`` rows."""
    n = df.count()
    if n > max_rows:
        raise ValueError(f"{what} has {n} rows, more than the {max_rows} a broadcast allows")
    return F.broadcast(df)
