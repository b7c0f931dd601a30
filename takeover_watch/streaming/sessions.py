"""Risky login sessions straight from the broker, each reported once it has ended.

The stream remembers the distinct logins of each day, with hashed identifiers only. A
micro-batch adds its logins and counts the sessions of their accounts anew, so a late
login corrects, extends or joins sessions that were reported before. Where a session
runs across midnight, only its own part of the neighbouring day is added, day after day
until it ends. A session has ended once messages arrive that are later than its last login by more
than the idle time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import DataStreamWriter

from takeover_watch.config import DEFAULT_THRESHOLDS, RiskThresholds
from takeover_watch.functions.epoch import epoch_millis, floor_div
from takeover_watch.operators.behaviour import SECONDS_PER_DAY, numbered_sessions
from takeover_watch.operators.bronze import bronze_from_messages
from takeover_watch.operators.gold import risk_flag, rule_columns
from takeover_watch.schemas import BRONZE_COLUMNS
from takeover_watch.streaming.grouped_state import GroupedState
from takeover_watch.workspace import passing_tables

LOGINS = ("UID string, sec long, login string, success boolean, imei string, transaction_imei string,"
          " password string, place string")
SESSIONS = ("UID string, session_start timestamp, session_end timestamp, attempts long, successes long,"
            " devices long, passwords long")
#: The one group under which the latest arrival is remembered.
LATEST = "latest"


def session_logins(bronze: DataFrame, *keep: str) -> DataFrame:
    """What sessions need of each dated login with an account; ``login`` tells different bronze rows apart."""
    c = F.col
    place = F.when(c("latitude").isNotNull() & c("longitude").isNotNull(), F.to_json(F.array("latitude", "longitude")))
    return bronze.where("uid IS NOT NULL AND dat_ref IS NOT NULL").select(
        c("uid").alias("UID"), floor_div(epoch_millis(c("timestamp")), 1000).alias("sec"),
        F.sha2(F.to_json(F.struct(*BRONZE_COLUMNS)), 256).alias("login"),
        F.coalesce(c("error") == "0", F.lit(False)).alias("success"), "imei",
        F.when(c("transaction") == "true", c("imei")).alias("transaction_imei"), "password", place.alias("place"), *keep)


def risky_sessions(logins: DataFrame, idle_seconds: int, t: RiskThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The sessions of distinct logins that meet at least one of the takeover rules."""
    counted = logins.join(numbered_sessions(logins, "UID", idle_seconds), ["UID", "sec"]).groupBy("UID", "session").agg(
        F.timestamp_seconds(F.min("sec")).alias("session_start"), F.timestamp_seconds(F.max("sec")).alias("session_end"),
        F.count(F.lit(1)).alias("attempts"), F.count_if("success").alias("successes"),
        F.count_distinct("imei").alias("devices"), F.count_distinct("password").alias("passwords"),
        F.count_distinct("transaction_imei").alias("transaction_devices"), F.count_distinct("place").alias("places"))
    rules = rule_columns(*[F.col(c) for c in ("attempts", "transaction_devices", "passwords", "places")], t)
    return counted.where(risk_flag(rules) == 1).select(
        "UID", "session_start", "session_end", "attempts", "successes", "devices", "passwords")


def _day(second: Column | str) -> Column:
    return floor_div(F.col(second) if isinstance(second, str) else second, SECONDS_PER_DAY)


def _days(rows: DataFrame, day: Column) -> set[str]:
    """The different days of some rows, as names of state groups."""
    return {str(r[0]) for r in rows.select(day).distinct().collect()}


class LiveSessions:
    """Keeps the risky sessions of a message stream current under ``path``."""

    def __init__(self, path: str, idle_minutes: int = 30, t: RiskThresholds = DEFAULT_THRESHOLDS) -> None:
        self.idle, self.thresholds = idle_minutes * 60, t
        self.logins = GroupedState(f"{path}/logins", LOGINS)
        self.sessions = GroupedState(f"{path}/sessions", SESSIONS)
        self.progress = GroupedState(f"{path}/progress", "arrived timestamp")

    def _across_midnight(self, logins: DataFrame, days: set[str], batch_id: int, step: int,
                         keep: Callable[[DataFrame], DataFrame]) -> list[DataFrame]:
        """Logins of earlier (``step`` -1) or later (1) days that continue sessions of these; ``days`` are complete."""
        spark, found, edge = logins.sparkSession, [], logins
        first = step < 0
        while True:
            # The account's login nearest to midnight, and the day beyond if a session can reach it.
            at = (edge.groupBy("UID", _day("sec").alias("day")).agg((F.min if first else F.max)("sec").alias("sec"))
                  .where((_day(F.col("sec") + step * self.idle) != F.col("day")))
                  .select("UID", "sec", (F.col("day") + step).alias("day")).where(~F.col("day").isin([int(d) for d in days])))
            at = keep(at)
            beyond = _days(at, F.col("day"))
            if not beyond:
                return found
            others = self.logins.before(spark, batch_id + 1, beyond).join(at.select("UID").distinct(), "UID", "left_semi")
            numbered = keep(numbered_sessions(others.select("UID", "sec").unionByName(at.select("UID", "sec")), "UID", self.idle))
            reached = numbered.join(numbered.join(at, ["UID", "sec"], "left_semi").select("UID", "session").distinct(),
                                    ["UID", "session"], "left_semi")
            edge = keep(others.join(reached, ["UID", "sec"], "left_semi"))
            found.append(edge)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` function for rows of ``session_logins`` with their arrival; a repeated batch changes nothing."""
        spark = batch.sparkSession
        with passing_tables(spark, "live-sessions") as keep:
            fresh = keep(batch)
            days = _days(fresh, _day("sec"))
            if not days:
                return
            merged = self.logins.before(spark, batch_id, days).unionByName(fresh.drop("arrived")).dropDuplicates(["UID", "login"])
            known = self.logins.replace(merged, batch_id, _day("sec").cast("string"), days)
            touched = keep(known.join(fresh.select("UID").distinct(), "UID", "left_semi"))
            for step in (-1, 1):
                for more in self._across_midnight(touched, days, batch_id, step, keep):
                    touched = touched.unionByName(more)
            # A day between two others can be reached from both.
            self._replace_sessions(keep(risky_sessions(touched.dropDuplicates(["UID", "login"]), self.idle, self.thresholds)),
                                   batch_id)
            before = self.progress.before(spark, batch_id, {LATEST})
            latest = before.unionByName(fresh.select("arrived")).agg(F.max("arrived").alias("arrived"))
            self.progress.replace(latest, batch_id, F.lit(LATEST), {LATEST})

    def _replace_sessions(self, fresh: DataFrame, batch_id: int) -> None:
        """Store these sessions in place of those that they have grown from, which start within them."""
        spark = fresh.sparkSession
        start, end = (_day(F.unix_seconds(c)) for c in ("session_start", "session_end"))
        days = _days(fresh.select(F.explode(F.sequence(start, end)).alias("day")), F.col("day"))
        if not days:
            return
        old = self.sessions.before(spark, batch_id, days).where("UID IS NOT NULL")
        same = (old["UID"] == fresh["UID"]) & old["session_start"].between(fresh["session_start"], fresh["session_end"])
        # A row without an account for each day, so that a day whose only session has moved is replaced too.
        marks = spark.createDataFrame([(int(d) * SECONDS_PER_DAY,) for d in days], "sec long").select(
            F.timestamp_seconds("sec").alias("session_start"))
        rows = old.join(fresh, same, "left_anti").unionByName(fresh).unionByName(marks, allowMissingColumns=True)
        self.sessions.replace(rows, batch_id, start.cast("string"), days)

    def reported(self, spark: SparkSession, with_open: bool = False) -> DataFrame:
        """The risky sessions that have ended; with ``with_open`` (a finite capture is over) all of them."""
        sessions = self.sessions.current(spark).where("UID IS NOT NULL")
        if with_open:
            return sessions
        latest = self.progress.current(spark).agg(F.max("arrived").alias("arrived")).scalar()
        return sessions.where(F.unix_seconds("session_end") + self.idle < F.unix_seconds(latest))


def sessions_writer(messages: DataFrame, sessions: LiveSessions, checkpoint: str, secret: str, payload_col: str = "body",
                    arrival_col: str = "enqueued_at") -> DataStreamWriter:
    """Writer that keeps ``sessions`` current from a message stream; payloads are hashed before anything is stored."""
    bronze = bronze_from_messages(messages, secret, payload_col, keep=(arrival_col,))
    logins = session_logins(bronze, arrival_col).withColumnRenamed(arrival_col, "arrived")
    return logins.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sessions.add)
