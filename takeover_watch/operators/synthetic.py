"""Synthetic login events of any size, drawn like the app's event simulator.

Every value is a function of (row id, seed, field): each draw hashes those
three with ``xxhash64`` into a uniform number in [0, 1). The table is
therefore the same for the same seed and size however Spark partitions
``range``, and generation is embarrassingly parallel. The phone and city
lookups are small and fixed; they travel inside the plan as literal arrays
after a size check, so no join is needed.
"""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from takeover_watch.config import NETWORKS
from takeover_watch.schemas import EVENT_FIELDS

# Share of events taken by the two hot accounts together (evenly).
HOT_SHARE = 0.15
TRANSACTION_TRUE = 0.78
# App versions and error codes with their probabilities.
APP_VERSIONS = (("2.0.1", 0.05), ("2.0.2", 0.20), ("2.0.3", 0.75))
ERROR_CODES = (("0", 0.90), ("INCORRECT_PASS", 0.08), ("USER_NOT_FOUND", 0.02))
PASSWORD_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
# Event times are uniform in [START, END] (UTC).
START = dt.datetime(2024, 11, 1, 0, 0, tzinfo=dt.timezone.utc)
END = dt.datetime(2024, 11, 2, 23, 0, tzinfo=dt.timezone.utc)

_TWO_53 = float(2 ** 53)


def uniform(seed: int, field: str) -> Column:
    """Uniform draw in [0, 1) from (id, seed, field)."""
    h = F.xxhash64(F.col("id"), F.lit(seed), F.lit(field))
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_TWO_53)


def normal(seed: int, field: str) -> Column:
    """Standard normal draw (Box-Muller on two uniforms)."""
    u1 = F.lit(1.0) - uniform(seed, field + "/1")
    u2 = uniform(seed, field + "/2")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def pick(seed: int, field: str, n: int) -> Column:
    """Uniform index in 0..n-1."""
    return F.floor(uniform(seed, field) * n).cast("int")


def weighted(seed: int, field: str, choices) -> Column:
    u = uniform(seed, field)
    out, acc = None, 0.0
    for value, p in choices[:-1]:
        acc += p
        out = (F.when(u < acc, F.lit(value)) if out is None else out.when(u < acc, F.lit(value)))
    return out.otherwise(F.lit(choices[-1][0]))


def bits(seed: int, field: str) -> Column:
    """63 uniform random bits (a non-negative long) from (id, seed, field)."""
    return F.xxhash64(F.col("id"), F.lit(seed), F.lit(field)).bitwiseAND(F.lit((1 << 63) - 1))


def digits(seed: int, field: str, n: int) -> Column:
    """A random n-digit number as text (first digit not zero), from one draw (n <= 18)."""
    low, span = 10 ** (n - 1), 9 * 10 ** (n - 1)
    return (F.lit(low) + F.pmod(bits(seed, field), F.lit(span))).cast("string")


def hot_accounts(seed: int) -> tuple[str, str]:
    """The run's two hot 11-digit accounts, fixed by the seed."""
    rng = random.Random(seed)
    return tuple(str(rng.randrange(10 ** 10, 10 ** 11)) for _ in range(2))


def synthetic_logins(spark: SparkSession, n: int, seed: int, phones: list[tuple[str, str]],
                     cities: list[tuple[float, float, float]], partitions: int | None = None) -> DataFrame:
    """``n`` login events with 16 text fields (see module docstring for the distributions)."""
    phone_arr = F.array(*[F.struct(F.lit(b).alias("brand"), F.lit(o).alias("os")) for b, o in phones])
    city_arr = F.array(*[F.struct(F.lit(float(a)).alias("lat"), F.lit(float(b)).alias("lon"),
                                  F.lit(float(s)).alias("sd")) for a, b, s in cities])
    phone = F.element_at(phone_arr, pick(seed, "phone", len(phones)) + 1)
    city = F.element_at(city_arr, pick(seed, "city", len(cities)) + 1)
    hot = uniform(seed, "hot")
    hot_a, hot_b = hot_accounts(seed)
    uid = (F.when(hot < HOT_SHARE / 2, F.lit(hot_a))
           .when(hot < HOT_SHARE, F.lit(hot_b)).otherwise(digits(seed, "uid", 11)))
    # Six bytes of one draw as upper-case hex pairs joined by ':'.
    mac_hex = F.lpad(F.upper(F.hex(F.pmod(bits(seed, "mac"), F.lit(1 << 48)))), 12, "0")
    mac = F.concat_ws(":", *[F.substring(mac_hex, 2 * i + 1, 2) for i in range(6)])
    # Four bytes of one draw as a dotted IPv4 address.
    ip_bits = bits(seed, "ip")
    ip = F.concat_ws(".", *[F.shiftright(ip_bits, 8 * i).bitwiseAND(F.lit(255)).cast("string")
                            for i in range(4)])
    # Six base-62 digits of one draw index the password alphabet.
    k = len(PASSWORD_ALPHABET)
    pw_bits = bits(seed, "password")
    alphabet = F.lit(PASSWORD_ALPHABET)
    password = F.concat(*[
        F.substring(alphabet, F.pmod(F.call_function("div", pw_bits, F.lit(k ** i)), F.lit(k)).cast("int") + 1, 1)
        for i in range(6)])
    start_ms = int(START.timestamp() * 1000)
    span_ms = int(END.timestamp() * 1000) - start_ms
    ms = F.lit(start_ms) + F.floor(uniform(seed, "time") * (span_ms + 1)).cast("long")
    values = {
        "imei": digits(seed, "imei", 15),
        "mac": mac,
        "network": F.element_at(F.array(*[F.lit(x) for x in NETWORKS]), pick(seed, "network", len(NETWORKS)) + 1),
        "client_ip": ip,
        "latitude": (city["lat"] + city["sd"] * normal(seed, "lat")).cast("string"),
        "longitude": (city["lon"] + city["sd"] * normal(seed, "lon")).cast("string"),
        "uid": uid,
        "password": password,
        "transaction": F.when(uniform(seed, "transaction") < TRANSACTION_TRUE, F.lit("true")).otherwise(F.lit("false")),
        "api": F.lit("login-authentication"),
        "endpoint": F.lit("v1/login"),
        "os": phone["os"],
        "phone_brand": phone["brand"],
        "app_version": weighted(seed, "app_version", APP_VERSIONS),
        "error": weighted(seed, "error", ERROR_CODES),
        "timestamp": F.concat(ms.cast("string"), F.lit(".0")),
    }
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(n)
    return ids.select(*[values[f].alias(f) for f in EVENT_FIELDS])
