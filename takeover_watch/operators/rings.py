"""Accounts linked through shared devices, grouped into connected rings.

The graph is kept bipartite (account - device edges), never expanded into
account pairs, so a device shared by many accounts costs one edge per account.
Components come from min-label propagation: each account starts with its own
id as label, a device takes the smallest label of its accounts, an account the
smallest label of its devices; after each round every label also jumps to its
own label's label, which halves the remaining path lengths. Every round is a
pair of grouped joins; the labels are checkpointed each round so lineage stays
short, and the loop ends when no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from takeover_watch.workspace import ensure_checkpoint_dir


def account_components(edges: DataFrame) -> DataFrame:
    """(UID, label) for every account of the account-link graph given as distinct (UID, IMEI) edges.

    ``IMEI`` holds the link value (a device, or any other shared value); the
    label is the smallest account reachable through shared link values.
    """
    c = F.col
    labels = edges.select("UID").distinct().withColumn("label", c("UID")).checkpoint()
    while True:  # labels only ever fall, so this ends
        device_label = (edges.join(labels, "UID")
                        .groupBy("IMEI").agg(F.min("label").alias("dlabel")))
        via_devices = (edges.join(device_label, "IMEI")
                       .groupBy("UID").agg(F.min("dlabel").alias("vlabel")))
        merged = (labels.join(via_devices, "UID", "left")
                  .select("UID", F.least(c("label"), F.coalesce(c("vlabel"), c("label"))).alias("label")))
        # Pointer jumping: an account's label is an account too; take that account's label.
        jumped = (merged.alias("m")
                  .join(merged.alias("j"), c("m.label") == c("j.UID"), "left")
                  .select(c("m.UID").alias("UID"),
                          F.least(c("m.label"), F.coalesce(c("j.label"), c("m.label"))).alias("label"))
                  .checkpoint())
        changed = (jumped.alias("n").join(labels.alias("o"), "UID")
                   .where(c("n.label") != c("o.label")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels


def shared_links(edges: DataFrame) -> DataFrame:
    """The edges whose link value belongs to two or more accounts; the others connect nobody."""
    shared = edges.groupBy("IMEI").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return edges.join(shared, "IMEI", "left_semi").select("UID", "IMEI").checkpoint()


def device_account_components(silver: DataFrame) -> DataFrame:
    """One row per account in a ring of 2+ accounts: its ring's smallest account, size and devices."""
    c = F.col
    ensure_checkpoint_dir(silver.sparkSession)
    edges = (silver.where(c("UID").isNotNull() & c("IMEI").isNotNull())
             .select("UID", "IMEI").distinct().checkpoint())
    labels = account_components(shared_links(edges))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("accounts"))
    devices = (edges.join(labels, "UID").groupBy("label")
               .agg(F.count_distinct("IMEI").alias("devices")))
    rings = sizes.where(c("accounts") >= 2).join(devices, "label")
    return (labels.join(rings, "label")
            .select("UID", c("label").alias("component"),
                    c("accounts").cast("long").alias("accounts"),
                    c("devices").cast("long").alias("devices")))


def address_account_components(silver: DataFrame) -> DataFrame:
    """Rings of accounts linked through shared devices or shared client addresses.

    One row per account in a ring of 2+ accounts: the ring's smallest account,
    its size, and the distinct devices and addresses among its accounts' rows.
    Devices and addresses are distinct link nodes (tagged), so a device id and
    an address with equal text never link.
    """
    c = F.col
    ensure_checkpoint_dir(silver.sparkSession)
    rows = silver.where(c("UID").isNotNull())
    edges = (rows.where(c("IMEI").isNotNull()).select("UID", F.concat(F.lit("d:"), c("IMEI")).alias("IMEI"))
             .unionByName(rows.where(c("IP").isNotNull())
                          .select("UID", F.concat(F.lit("a:"), c("IP")).alias("IMEI")))
             .distinct().checkpoint())
    labels = account_components(shared_links(edges))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("accounts"))
    links = (edges.join(labels, "UID").groupBy("label")
             .agg(F.count_distinct(F.when(c("IMEI").startswith("d:"), c("IMEI"))).alias("devices"),
                  F.count_distinct(F.when(c("IMEI").startswith("a:"), c("IMEI"))).alias("addresses")))
    rings = sizes.where(c("accounts") >= 2).join(links, "label")
    return (labels.join(rings, "label")
            .select("UID", c("label").alias("component"), c("accounts").cast("long").alias("accounts"),
                    c("devices").cast("long").alias("devices"), c("addresses").cast("long").alias("addresses")))
