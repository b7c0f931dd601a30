"""How accounts hang together through the devices and addresses that they share.

Links are kept as (account, item) rows and never expanded into account pairs. Most
items belong to one account only: they lead nowhere else, so their number is enough,
which also takes the load off accounts that use ever-new devices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from takeover_watch.functions.identifiers import packed, unpacked
from takeover_watch.operators.cases import latest_reports
from takeover_watch.workspace import passing_tables, stored


def account_items(silver: DataFrame) -> DataFrame:
    """Distinct (UID, item) links of accounts with devices and addresses, which never count as the same item."""
    rows = silver.where("UID IS NOT NULL").select("UID", F.explode(F.array(
        F.struct(F.lit("device").alias("kind"), F.col("IMEI").alias("value")),
        F.struct(F.lit("address").alias("kind"), F.col("IP").alias("value")))).alias("item"))
    return rows.where("item.value IS NOT NULL").distinct()


def risk_near_cases(silver: DataFrame, cases: DataFrame, restart: float = 0.3, accuracy: float = 0.01) -> DataFrame:
    """One row per account: UID, is_start, score, the share of a random walker's steps that end there.

    The walker begins at a random account with a confirmed takeover. At each step it
    returns to such an account with probability ``restart``, else it follows a random link
    of the account, device or address where it stands. Scores are within ``accuracy`` of
    their true values; accounts that the walker can't reach score 0.

    Each pass follows all walkers from accounts to items and back. What is still under way
    shrinks by the square of (1 - restart), so a few passes are enough beyond the
    longest path from a start.
    """
    spark = silver.sparkSession
    c = F.col
    silver = silver.select(*[packed(c(name)).alias(name) for name in ("UID", "IMEI", "IP")])
    with passing_tables(spark, "risk-near-cases") as keep:
        links = keep(account_items(silver))
        # The passes move numbers in place of accounts and items.
        items = keep(links.groupBy("item").agg(F.count(F.lit(1)).alias("owners")).where("owners > 1")
                     .withColumn("place", F.monotonically_increasing_id()))
        degree = keep(links.groupBy("UID").agg(F.count(F.lit(1)).alias("links"))
                      .withColumn("account", F.monotonically_increasing_id()))
        shared = keep(links.join(items, "item").join(degree, "UID").select("account", "place", "owners"))
        lone = degree.join(shared.groupBy("account").agg(F.count(F.lit(1)).alias("n")), "account", "left").select(
            "account", "UID", "links", ((c("links") - F.coalesce("n", F.lit(0))) / c("links")).alias("back"))
        confirmed = latest_reports(cases).where("confirmed = 1").select(packed(c("uid")).alias("UID")).distinct()
        accounts = keep(lone.join(confirmed.withColumn("is_start", F.lit(True)), "UID", "left")
                        .withColumn("is_start", F.coalesce("is_start", F.lit(False))))
        starts = accounts.where("is_start").count()
        # ``under_way``: the walkers that stand at an account and have not returned to a start since.
        walk = keep(accounts.where("is_start").select(
            "account", "links", "back", F.lit(restart / max(starts, 1)).alias("under_way")).withColumn("score", c("under_way")))
        stays = (1 - restart) ** 2
        while not walk.where(c("under_way") > c("score") * accuracy / 10).isEmpty():
            moving = walk.where("under_way > 0")
            at_items = (shared.join(moving.select("account", (c("under_way") / c("links")).alias("part")), "account")
                        .groupBy("place").agg((F.sum("part") / F.first("owners")).alias("part")))
            arrived = (shared.join(at_items, "place").groupBy("account").agg(F.sum("part").alias("part"))
                       .unionByName(moving.select("account", (c("under_way") * c("back")).alias("part")))
                       .groupBy("account").agg((F.sum("part") * stays).alias("under_way")))
            walk = keep(arrived.join(walk.select("account", "score"), "account", "full")
                        .join(accounts.select("account", "links", "back"), "account").select(
                "account", "links", "back", F.coalesce("under_way", F.lit(0.0)).alias("under_way"),
                (F.coalesce("score", F.lit(0.0)) + F.coalesce("under_way", F.lit(0.0))).alias("score")))
        found = accounts.select("account", "UID", "is_start").join(walk.select("account", "score"), "account", "left")
        everyone = silver.where("UID IS NOT NULL").select("UID").distinct()
        return stored(everyone.join(found, "UID", "left").select(
            unpacked(c("UID")).alias("UID"), F.coalesce("is_start", F.lit(False)).alias("is_start"),
            F.coalesce("score", F.lit(0.0)).alias("score")), "risk-near-cases")


def overlapping_device_sets(silver: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of accounts whose device sets overlap (shared / all devices of both) by ``least`` or more.

    Two such sets share one of the rarest devices of each: of n devices, all but the
    n * least most common ones are looked at. Accounts that meet in such a device are
    candidates, whose shared devices are then counted. Devices of one account only are
    the rarest and never meet, so a busy account with ever-new devices has no candidates.
    """
    c = F.col
    with passing_tables(silver.sparkSession, "device-sets") as keep:
        links = keep(silver.where("UID IS NOT NULL AND IMEI IS NOT NULL").select("UID", "IMEI").distinct())
        sizes = links.groupBy("UID").agg(F.count(F.lit(1)).alias("devices"))
        spread = links.groupBy("IMEI").agg(F.count(F.lit(1)).alias("accounts"))
        ranked = keep(links.join(spread, "IMEI").join(sizes, "UID"))
        # An account's devices that more accounts use, counted by how many do: few rows, even for a busy account.
        steps = ranked.groupBy("UID", "accounts").agg(F.count(F.lit(1)).alias("n"))
        above = F.coalesce(F.sum("n").over(Window.partitionBy("UID").orderBy(c("accounts").desc())
                                           .rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
        # Rarest first, the last place to look at is n - ceil(n * least) + 1; all equally common devices count with it.
        looked_at = steps.withColumn("from_here", above).join(sizes, "UID").where(
            c("from_here") >= F.ceil(c("devices") * least)).select("UID", "accounts")
        met = ranked.where("accounts > 1").join(looked_at, ["UID", "accounts"], "left_semi").select("IMEI", "UID", "devices")
        a, b = met.toDF("IMEI", "uid_a", "devices_a"), met.toDF("IMEI", "uid_b", "devices_b")
        pairs = keep(a.join(b, "IMEI").where((c("uid_a") < c("uid_b")) & (c("devices_a") >= least * c("devices_b"))
                                             & (c("devices_b") >= least * c("devices_a"))).drop("IMEI").distinct())
        devices = ranked.where("accounts > 1").select("UID", "IMEI")
        shared = (pairs.join(devices.withColumnRenamed("UID", "uid_a"), "uid_a")
                  .join(devices.withColumnRenamed("UID", "uid_b"), ["uid_b", "IMEI"])
                  .groupBy("uid_a", "uid_b", "devices_a", "devices_b").agg(F.count(F.lit(1)).alias("shared")))
        return stored(shared.withColumn("overlap", c("shared") / (c("devices_a") + c("devices_b") - c("shared")))
                      .where(c("overlap") >= least), "overlapping-devices")
