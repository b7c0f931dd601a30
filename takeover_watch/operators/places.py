"""Where logins happen: nearest city per login, and regional centres learned from logins.

The city lookup is small and of fixed size (about a hundred rows). It is read
on the driver only after its size is checked, and travels to the executors as
a literal array inside the query plan, so each login finds its nearest centre
with one higher-order expression and no join at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from takeover_watch.config import DEFAULT_THRESHOLDS, RiskThresholds
from takeover_watch.functions.geo import KM_PER_DEGREE, haversine_km, parse_coordinate
from takeover_watch.operators.behaviour import first_seen_values
from takeover_watch.operators.features import account_day_features, with_flag
from takeover_watch.sources.lookups import MAX_LOOKUP_ROWS


def located_logins(silver: DataFrame, *keep: str) -> DataFrame:
    """Silver rows with both coordinates valid decimal degrees, as ``lat``/``lon`` doubles."""
    c = F.col
    return (silver.select(*keep, parse_coordinate(c("LATITUDE"), 90.0).alias("lat"),
                          parse_coordinate(c("LONGITUDE"), 180.0).alias("lon"))
            .where(c("lat").isNotNull() & c("lon").isNotNull()))


def collect_bounded(df: DataFrame, what: str, max_rows: int = MAX_LOOKUP_ROWS) -> list:
    """Rows of a small lookup, after checking that it is small."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it is not a lookup")
    return rows


def with_nearest(df: DataFrame, centres: list[dict], distance, out: str) -> DataFrame:
    """Adds struct ``out``: the centre nearest to (``lat``, ``lon``), with its distance as field ``d``.

    ``centres`` is a short list of dicts with ``lat`` and ``lon`` (and any other
    fields to carry); it becomes one literal array in the plan. The distances
    to all centres are computed once per row into an array, in a projection of
    their own so the optimizer does not repeat them; the first centre at the
    smallest distance wins, so a tie goes to the centre listed first.
    """
    c = F.col
    table = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in x.items()]) for x in centres])
    with_dists = df.withColumn("_dists", F.transform(
        table, lambda x: distance(c("lat"), c("lon"), x["lat"], x["lon"])))
    closest = F.array_min(c("_dists"))
    at = F.array_position(c("_dists"), closest).cast("int")
    return with_dists.withColumn(out, F.element_at(table, at).withField("d", closest)).drop("_dists")


def nearest_city(silver: DataFrame, cities: DataFrame, *keep: str) -> DataFrame:
    """Located silver rows with ``city_name`` (nearest centre, ties to the smaller name) and ``distance_km``."""
    c = F.col
    # Sorted by name, so that among equally near cities the smallest name comes first.
    rows = collect_bounded(cities.select("city_name", "lat", "lon", "std_dev").orderBy("city_name"),
                           "city lookup")
    centres = [{"name": r["city_name"], "lat": float(r["lat"]), "lon": float(r["lon"]),
                "sd": float(r["std_dev"])} for r in rows]
    located = with_nearest(located_logins(silver, *keep), centres, haversine_km, "b")
    return located.select(*keep, c("b.name").alias("city_name"), c("b.d").alias("distance_km"),
                          c("b.sd").alias("std_dev"))


def unfamiliar_city_logins(silver: DataFrame, cities: DataFrame) -> DataFrame:
    """Per account and day: cities logged in from, cities never seen for the account on an earlier
    day, and the day's logins (and successful ones) from such new cities."""
    rows = nearest_city(silver.where(F.col("UID").isNotNull()), cities, "UID", "DAT_REF", "ERROR_INF")
    return first_seen_values(rows, "city_name", ("cities", "new_cities", "new_city_logins",
                                                 "new_city_successes"))


def login_city_counts(silver: DataFrame, cities: DataFrame) -> DataFrame:
    """Per day and nearest city: logins, users, mean distance to the centre, logins beyond 3 spreads."""
    c = F.col
    assigned = nearest_city(silver, cities, "DAT_REF", "UID")
    return assigned.groupBy("DAT_REF", "city_name").agg(
        F.count(F.lit(1)).alias("logins"),
        F.count_distinct("UID").alias("users"),
        F.avg("distance_km").alias("mean_distance_km"),
        F.count_if(c("distance_km") > 3 * c("std_dev") * KM_PER_DEGREE).alias("outside_3sd"))


def _plane_distance(lat1, lon1, lat2, lon2):
    return F.pow(lat1 - lat2, 2) + F.pow(lon1 - lon2, 2)


def location_clusters(silver: DataFrame, cities: DataFrame,
                      tolerance: float = 1e-12) -> DataFrame:
    """k-means on login coordinates (plane degrees), started from the k city centres.

    Points are collapsed to distinct coordinates with a weight, then Lloyd
    iterations run as one grouped aggregation each: assign every point to its
    nearest centre, move each centre to the mean of its points. Only the k
    centres come back to the driver between iterations. Starting from the
    cities, the squared error never rises above the cities' own.
    """
    c = F.col
    rows = collect_bounded(cities.select("city_name", "lat", "lon").orderBy("city_name"), "city lookup")
    centres = [(float(r["lat"]), float(r["lon"])) for r in rows]
    # Every iteration is CPU-bound per point; spread the points over all task slots
    # (adaptive execution would otherwise pack a small point set into one task).
    slots = silver.sparkSession.sparkContext.defaultParallelism
    points = (located_logins(silver).groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("w"))
              .repartition(slots).persist())

    def assign(cs: list[tuple[float, float]]) -> DataFrame:
        table = [{"id": i, "lat": a, "lon": b} for i, (a, b) in enumerate(cs)]
        return (with_nearest(points, table, _plane_distance, "b")
                .select("lat", "lon", "w", c("b.id").alias("cluster_id")))

    def means(cs):
        stats = (assign(cs).groupBy("cluster_id")
                 .agg(F.sum(c("lat") * c("w")).alias("slat"), F.sum(c("lon") * c("w")).alias("slon"),
                      F.sum("w").alias("n")).collect())
        moved = list(cs)
        for r in stats:
            moved[r["cluster_id"]] = (r["slat"] / r["n"], r["slon"] / r["n"])
        return moved

    try:
        while True:  # the squared error falls with every pass, so centres come to rest
            moved = means(centres)
            shift = max(abs(a - x) + abs(b - y) for (a, b), (x, y) in zip(moved, centres))
            centres = moved
            if shift <= tolerance:
                break
        sizes = {r["cluster_id"]: r["points"] for r in
                 assign(centres).groupBy("cluster_id").agg(F.sum("w").alias("points")).collect()}
    finally:
        points.unpersist()
    spark = silver.sparkSession
    return spark.createDataFrame(
        [(i, a, b, int(sizes.get(i, 0))) for i, (a, b) in enumerate(centres)],
        "cluster_id int, lat double, lon double, points long")


def flagged_day_timeline(silver: DataFrame, cities: DataFrame,
                         t: RiskThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """For each flagged account-day: every change of device, address or city, in time order.

    At each second the account used one value per attribute (the smallest,
    when several rows share the second); a change is a second whose value
    differs from the previous second's with a value. Only flagged days (the
    risk rule on that day's rows) are expanded, and each window covers one
    account-day, at most 86,400 seconds.
    """
    c = F.col
    rows = silver.where(c("UID").isNotNull())
    flagged = (with_flag(account_day_features(rows), t)
               .where(c("flagged")).select("UID", "DAT_REF"))
    day_rows = rows.join(flagged, ["UID", "DAT_REF"], "left_semi")
    located = nearest_city(day_rows, cities, "UID", "DAT_REF", "DT_EVENT").select(
        "UID", "DAT_REF", "DT_EVENT", c("city_name").alias("value"), F.lit("city").alias("attribute"))
    values = (day_rows.select("UID", "DAT_REF", "DT_EVENT", c("IMEI").alias("value"),
                              F.lit("device").alias("attribute"))
              .unionByName(day_rows.select("UID", "DAT_REF", "DT_EVENT", c("IP").alias("value"),
                                           F.lit("address").alias("attribute")))
              .unionByName(located)
              .where(c("value").isNotNull()))
    per_second = values.groupBy("UID", "DAT_REF", "attribute", "DT_EVENT").agg(F.min("value").alias("value"))
    w = Window.partitionBy("UID", "DAT_REF", "attribute").orderBy("DT_EVENT")
    return (per_second.withColumn("previous", F.lag("value").over(w))
            .where(c("previous").isNotNull() & (c("previous") != c("value")))
            .select("UID", "DAT_REF", c("DT_EVENT").alias("changed_at"), "attribute", "previous",
                    c("value").alias("current")))
