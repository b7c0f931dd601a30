"""Orders of login events that are frequent on days of confirmed takeovers.

For every reported account-day each sign becomes a list of the seconds when it showed.
Orders grow by one sign at a time: the earliest second at which an order is complete
is all that its longer versions need to know.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from takeover_watch.config import SUCCESS_LABEL, WRONG_PASSWORD_LABEL
from takeover_watch.operators.cases import latest_reports
from takeover_watch.workspace import passing_tables, stored

#: Signs for values that the account never used before, with their columns.
NEW_VALUES = {"new_device": "IMEI", "new_address": "IP", "new_version": "APP_VERSION"}
RESULTS = {"wrong_password": WRONG_PASSWORD_LABEL, "success": SUCCESS_LABEL}


def login_signs(silver: DataFrame) -> DataFrame:
    """Distinct UID, DAT_REF, sign, at: when each sign showed."""
    begun = silver.groupBy("UID").agg(F.min("DT_EVENT").alias("begun"))
    signs = [silver.where(F.col("ERROR_INF") == label).select("UID", "DAT_REF", F.lit(sign).alias("sign"), F.col("DT_EVENT").alias("at"))
             for sign, label in RESULTS.items()]
    for sign, column in NEW_VALUES.items():
        first = silver.where(F.col(column).isNotNull()).groupBy("UID", column).agg(F.min("DT_EVENT").alias("DT_EVENT"))
        signs.append(silver.join(first, ["UID", column, "DT_EVENT"], "left_semi").join(begun, "UID").where("DT_EVENT > begun")
                     .select("UID", "DAT_REF", F.lit(sign).alias("sign"), F.col("DT_EVENT").alias("at")))
    return reduce(DataFrame.unionByName, signs).distinct()


def steps_before_takeover(silver: DataFrame, cases: DataFrame, longest: int = 4, least_share: float = 0.2) -> DataFrame:
    """Orders of 2 to ``longest`` signs that ``least_share`` of the confirmed account-days contain.

    Per order: in how many confirmed and cleared account-days its signs showed one after
    another, other signs between them or not, and these numbers as shares.
    """
    c = F.col
    with passing_tables(silver.sparkSession, "steps") as keep:
        reported = latest_reports(cases).groupBy(c("uid").alias("UID"), c("dat_ref").alias("DAT_REF")).agg(
            (F.max("confirmed") == 1).alias("confirmed"))
        rows = silver.join(reported.select("UID").distinct(), "UID", "left_semi").select(
            "UID", "DAT_REF", "DT_EVENT", "ERROR_INF", *NEW_VALUES.values())
        rows = keep(rows)
        pairs = keep(reported.join(rows, ["UID", "DAT_REF"], "left_semi"))
        # At most one entry per second of a day in each list.
        times = login_signs(rows).groupBy("UID", "DAT_REF", "sign").agg(F.sort_array(F.collect_list("at")).alias("times"))
        days = keep(times.join(pairs, ["UID", "DAT_REF"]).groupBy("UID", "DAT_REF", "confirmed").agg(
            F.collect_list(F.struct("sign", "times")).alias("signs")))
        orders = days.select("signs", "confirmed", F.lit("").alias("steps"), F.lit(None).cast("timestamp").alias("at"))
        found = []
        for length in range(1, longest + 1):
            grown = orders.select("signs", "confirmed", "steps", "at", F.explode("signs").alias("next"))
            later = F.get(F.filter("next.times", lambda t: c("at").isNull() | (t > c("at"))), F.lit(0))
            between = "" if length == 1 else " > "
            orders = grown.select("signs", "confirmed", F.concat("steps", F.lit(between), "next.sign").alias("steps"),
                                  later.alias("at")).where("at IS NOT NULL")
            if length > 1:
                found.append(orders.groupBy("steps").agg(F.count_if("confirmed").alias("confirmed_pairs"),
                                                         F.count_if(~c("confirmed")).alias("cleared_pairs")))
        totals = pairs.agg(F.count_if("confirmed").alias("yes"), F.count_if(~c("confirmed")).alias("no")).first()

        def share(column: str, total: int) -> F.Column:
            return (c(column) / total if total else F.lit(None)).cast("double")

        return stored(reduce(DataFrame.unionByName, found).select(
            "steps", "confirmed_pairs", "cleared_pairs", share("confirmed_pairs", totals["yes"]).alias("confirmed_share"),
            share("cleared_pairs", totals["no"]).alias("cleared_share"))
            .where((c("confirmed_pairs") > 0) & (c("confirmed_share") >= least_share)), "steps-before-takeover")
