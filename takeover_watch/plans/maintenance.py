"""Layer set-up, publishing and synthetic-data jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from takeover_watch.operators.bronze import raw_events
from takeover_watch.operators.places import collect_bounded
from takeover_watch.operators.synthetic import synthetic_logins as generate_logins
from takeover_watch.plans import layers as L
from takeover_watch.schemas import EVENT_FIELDS, GOLD_SCHEMA
from takeover_watch.sources.tables import read_table
from takeover_watch.workspace import new_run_folder


def create_layers_from(spark: SparkSession, names: L.LayerNames, bronze_like: DataFrame,
                       silver_like: DataFrame) -> None:
    """Create the three namespaces at their locations and one table in each, if absent.

    Bronze and silver take the columns of the given frames; gold has its fixed schema.
    """
    for db in (names.bronze_db, names.silver_db, names.gold_db):
        L.create_layer(spark, db, names.location(db))
    L.create_table(spark, names.bronze, bronze_like.schema, location=names.bronze_path)
    L.create_table(spark, names.silver, silver_like.schema, partition_by="DAT_REF")
    L.create_table(spark, names.gold, GOLD_SCHEMA, partition_by="DAT_REF")


def layer_columns(spark: SparkSession, names: L.LayerNames, declared: dict[str, T.StructType]) -> DataFrame:
    """One row per column of the three layer tables, numbered in declared order.

    The catalog stores partition columns last; positions follow the declared
    schema, and each column's type is taken from the catalog.
    """
    rows = []
    for layer, table in (("bronze", names.bronze), ("silver", names.silver), ("gold", names.gold)):
        stored = {f.name: f for f in spark.table(table).schema.fields}
        for i, f in enumerate(declared[layer].fields, start=1):
            rows.append((layer, f.name, stored[f.name].dataType.simpleString(), i))
    return spark.createDataFrame(rows, "layer string, column_name string, data_type string, position int")


def create_layers(spark: SparkSession, base: str) -> DataFrame:
    """Set up bronze, silver and gold (twice, to show the second run is harmless) and list their columns."""
    names = L.unique_layers(new_run_folder(spark, "layers"))
    bronze = read_table(spark, base, "login_access_bronze")
    silver = read_table(spark, base, "login_access_silver")
    create_layers_from(spark, names, bronze, silver)
    create_layers_from(spark, names, bronze, silver)
    return layer_columns(spark, names, {"bronze": bronze.schema, "silver": silver.schema, "gold": GOLD_SCHEMA})


def encode_events(events: DataFrame) -> DataFrame:
    """One JSON object per event: the 16 fields in order as strings, NULL fields left out, compact."""
    return events.select(F.to_json(F.struct(*[F.col(f).cast("string").alias(f) for f in EVENT_FIELDS])).alias("value"))


def publish_messages(messages: DataFrame, fmt: str = "text", path: str | None = None,
                     options: dict[str, str] | None = None) -> None:
    """Write one message per row of ``messages`` (column ``value``) to a folder or a broker.

    ``fmt="kafka"`` publishes to the topic named in ``options``; any file
    format writes the folder ``path``.
    """
    writer = messages.write.format(fmt).options(**(options or {}))
    if path is None:
        writer.save()
    else:
        writer.mode("errorifexists").save(path)


def publish_login_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every raw event of the stored broker messages, encoded and written to a folder; returns what was written."""
    folder = f"{new_run_folder(spark, 'published')}/login-events"
    events = raw_events(read_table(spark, base, "login_messages"))
    publish_messages(encode_events(events), "text", folder)
    return spark.read.text(folder)


def synthetic_logins(spark: SparkSession, base: str, n: int = 1_000_000, seed: int = 42) -> DataFrame:
    """``n`` synthetic login events drawn from the stored phone and city lookups."""
    phones = collect_bounded(read_table(spark, base, "phone_models").select("brand", "os_version")
                             .orderBy("brand", "os_version"),
                             "phone lookup")
    cities = collect_bounded(read_table(spark, base, "city_clusters").select("lat", "lon", "std_dev")
                             .orderBy("lat", "lon", "std_dev"),
                             "city lookup")
    return generate_logins(spark, n, seed, [tuple(r) for r in phones], [tuple(r) for r in cities])
