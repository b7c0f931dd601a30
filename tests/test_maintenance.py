import json

from pyspark.sql import functions as F

from takeover_watch.operators.bronze import bronze_from_messages
from takeover_watch.operators.synthetic import APP_VERSIONS, ERROR_CODES, hot_accounts
from takeover_watch.operators.synthetic import synthetic_logins as generate
from takeover_watch.plans import maintenance as M
from takeover_watch.schemas import EVENT_FIELDS, GOLD_SCHEMA
from takeover_watch.sources.tables import read_table
from tests.helpers import STORED_SECRET, spark_rows


def test_create_layers_lists_the_fixed_schemas(spark, small):
    got = {(r.layer, r.column_name): (r.data_type, r.position) for r in M.create_layers(spark, small).collect()}
    for layer, table in (("bronze", "login_access_bronze"), ("silver", "login_access_silver")):
        stored = read_table(spark, small, table).schema.fields
        for i, f in enumerate(stored, start=1):
            assert got[(layer, f.name)] == (f.dataType.simpleString(), i)
    for i, f in enumerate(GOLD_SCHEMA.fields, start=1):
        assert got[("gold", f.name)] == (f.dataType.simpleString(), i)
    assert len(got) == 17 + 17 + 11


def test_published_messages_round_trip_to_the_same_bronze(spark, medium):
    published = M.publish_login_messages(spark, medium)
    replay = published.select(F.col("value").cast("binary").alias("body"))
    want = bronze_from_messages(read_table(spark, medium, "login_messages"), STORED_SECRET)
    assert spark_rows(bronze_from_messages(replay, STORED_SECRET)) == spark_rows(want)


def test_published_messages_are_compact_ordered_strings(spark, odd):
    for (value,) in M.publish_login_messages(spark, odd).collect():
        obj = json.loads(value)
        assert list(obj) == [k for k in EVENT_FIELDS if k in obj]
        assert all(isinstance(v, str) for v in obj.values())
        assert value == json.dumps(obj, ensure_ascii=False, separators=(",", ":"))


def _lookups(spark, base):
    phones = [tuple(r) for r in read_table(spark, base, "phone_models").select("brand", "os_version").collect()]
    cities = [tuple(r) for r in read_table(spark, base, "city_clusters").select("lat", "lon", "std_dev").collect()]
    return phones, cities


def test_synthetic_logins_are_partitioning_independent(spark, small):
    phones, cities = _lookups(spark, small)
    a = generate(spark, 5000, 7, phones, cities, partitions=1)
    b = generate(spark, 5000, 7, phones, cities, partitions=13)
    assert spark_rows(a) == spark_rows(b)


def test_synthetic_logins_distributions(spark, small):
    phones, cities = _lookups(spark, small)
    n = 200_000
    df = generate(spark, n, 11, phones, cities).cache()
    assert df.count() == n
    share = {r[0]: r[1] / n for r in df.groupBy("error").count().collect()}
    for code, p in ERROR_CODES:
        assert abs(share[code] - p) <= 0.005
    share = {r[0]: r[1] / n for r in df.groupBy("app_version").count().collect()}
    for v, p in APP_VERSIONS:
        assert abs(share[v] - p) <= 0.005
    assert abs(df.where(F.col("transaction") == "true").count() / n - 0.78) <= 0.005
    hot = hot_accounts(11)
    assert abs(df.where(F.col("uid").isin(*hot)).count() / n - 0.15) <= 0.005
    assert df.where(~F.col("uid").rlike(r"^[1-9][0-9]{10}$")).count() == 0
    assert df.where(~F.col("imei").rlike(r"^[1-9][0-9]{14}$")).count() == 0
    assert df.where(~F.col("mac").rlike(r"^([0-9A-F]{2}:){5}[0-9A-F]{2}$")).count() == 0
    assert df.where(~F.col("password").rlike(r"^[A-Za-z0-9]{6}$")).count() == 0
    assert df.where(~F.col("timestamp").rlike(r"^[0-9]{13}\.0$")).count() == 0
    # Coordinate noise: around a single centre the spread matches its std_dev.
    one = generate(spark, 50_000, 3, phones, [(10.0, 20.0, 0.3)])
    st = one.agg(F.avg(F.col("latitude").cast("double")), F.stddev(F.col("latitude").cast("double")),
                 F.avg(F.col("longitude").cast("double")), F.stddev(F.col("longitude").cast("double"))).first()
    assert abs(st[0] - 10.0) < 0.01 and abs(st[2] - 20.0) < 0.01
    assert abs(st[1] - 0.3) <= 0.015 and abs(st[3] - 0.3) <= 0.015


def test_cluster_conf_sizes_the_shuffle():
    from takeover_watch.session import cluster_conf
    big = cluster_conf(4000, 100 * 1024 ** 4)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)
    small = cluster_conf(64, 10 * 1024 ** 2)
    assert int(small["spark.sql.shuffle.partitions"]) == 192
    assert big["spark.sql.adaptive.enabled"] == "true" and big["spark.sql.session.timeZone"] == "UTC"
