"""When a carrier's failure rate moved to another level, told apart from chance.

Spark counts logins and failures per carrier and hour. The hours of one carrier, a few
thousand a year however many logins they hold, are then cut where the likelihood gains
more than an added level costs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from takeover_watch.config import UNKNOWN_USER_LABEL, WRONG_PASSWORD_LABEL
from takeover_watch.functions.epoch import utc_hour_start

LEVELS = "carrier string, from_hour timestamp, to_hour timestamp, logins long, failures long, failure_rate double"
#: Cuts whose worth differs by less are equally good.
TIE = 1e-9


def _likelihood(n: np.ndarray, f: np.ndarray) -> np.ndarray:
    """Log-likelihood of f failures in n logins at their own rate."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(f > 0, f * np.log(f / n), 0.0) + np.where(f < n, (n - f) * np.log((n - f) / n), 0.0)


def best_cut(logins: np.ndarray, failures: np.ndarray) -> list[int]:
    """Where the levels of a series begin: the best total, then fewest levels, then earliest changes.

    ``worth[j]`` is the best total of the first j hours. A beginning that is already
    worse than a cut at j can't be part of a better level later and is dropped.
    """
    n, f = (np.concatenate([[0], np.cumsum(x)]) for x in (logins, failures))
    cost = np.log(n[-1])
    worth = np.zeros(len(n))
    starts: list[list[int]] = [[]]
    open_from = np.array([0])
    for j in range(1, len(n)):
        known = worth[open_from] + _likelihood(n[j] - n[open_from], f[j] - f[open_from])
        worth[j] = known.max() - cost
        equal = open_from[known >= known.max() - TIE]
        starts.append(min(([*starts[i], int(i)] for i in equal), key=lambda s: (len(s), s)))
        open_from = np.append(open_from[known >= worth[j] - TIE], j)
    return starts[-1]


def _levels(hours: pd.DataFrame) -> pd.DataFrame:
    hours = hours.sort_values("hour", ignore_index=True)
    begin = best_cut(hours["n"].to_numpy(), hours["f"].to_numpy())
    end = [*begin[1:], len(hours)]
    n, f = (np.add.reduceat(hours[c].to_numpy(), begin) for c in ("n", "f"))
    return pd.DataFrame({"carrier": hours["carrier"].iloc[0], "from_hour": hours["hour"].to_numpy()[begin],
                         "to_hour": hours["hour"].to_numpy()[np.array(end) - 1], "logins": n, "failures": f, "failure_rate": f / n})


def error_rate_changes(silver: DataFrame) -> DataFrame:
    """One row per carrier and level of its failure rate; a steady carrier has one row."""
    carrier = F.upper(F.regexp_replace("NETWORK", r"^\s+|\s+$", ""))
    failed = F.coalesce(F.col("ERROR_INF").isin(WRONG_PASSWORD_LABEL, UNKNOWN_USER_LABEL), F.lit(False))
    hours = (silver.select(carrier.alias("carrier"), utc_hour_start(F.col("DT_EVENT")).alias("hour"), failed.alias("failed"))
             .where("carrier != ''").groupBy("carrier", "hour")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("f")))
    return hours.groupBy("carrier").applyInPandas(_levels, LEVELS)
