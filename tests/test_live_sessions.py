"""Risky sessions kept current by a stream, against a plain count over all logins at once."""

import datetime as dt
import json
from itertools import groupby

from takeover_watch.operators.bronze import bronze_from_messages
from takeover_watch.schemas import MESSAGE_SCHEMA
from takeover_watch.streaming import sessions
from tests.helpers import STORED_SECRET, rows_of, spark_rows

UTC = dt.timezone.utc
NOON = int(dt.datetime(2024, 11, 5, 12, tzinfo=UTC).timestamp())
DAY = 86_400


def plain_sessions(messages):
    """The same sessions in plain Python: sort each account's distinct logins and cut at gaps over 30 minutes."""
    rows = [r for r in set(bronze_from_messages(messages, STORED_SECRET).collect()) if r.uid is not None and r.dat_ref]
    second = lambda r: int(r.timestamp.strip().split(".")[0]) // 1000
    found = []
    for uid, logins in groupby(sorted(rows, key=lambda r: (r.uid, second(r))), key=lambda r: r.uid):
        runs = []
        for r in logins:
            if runs and second(r) - second(runs[-1][-1]) <= 1800:
                runs[-1].append(r)
            else:
                runs.append([r])
        for run in runs:
            devices, passwords = {r.imei for r in run} - {None}, {r.password for r in run} - {None}
            enabled = {r.imei for r in run if r.transaction == "true"} - {None}
            places = {(r.latitude, r.longitude) for r in run if None not in (r.latitude, r.longitude)}
            if len(run) > 50 or len(enabled) > 4 or len(passwords) > 4 or len(places) > 100:
                start, end = (dt.datetime.fromtimestamp(second(r), UTC) for r in (run[0], run[-1]))
                found.append((uid, start, end, len(run), sum(r.error == "0" for r in run), len(devices), len(passwords)))
    return rows_of(found)


def _messages(spark, logins, arrived, first=0):
    """Made-up logins of (account, second), each with a password of its own, as broker messages."""
    return spark.createDataFrame([
        {"msg_offset": first + k, "partition_id": 0, "topic": "t", "enqueued_at": dt.datetime.fromtimestamp(arrived, UTC),
         "body": json.dumps({"uid": uid, "password": f"made-up-{at}", "timestamp": f"{at * 1000}.0", "error": "0"}).encode()}
        for k, (uid, at) in enumerate(logins)], MESSAGE_SCHEMA)


def _add(live, messages, batch_id):
    bronze = bronze_from_messages(messages, STORED_SECRET, keep=("enqueued_at",))
    live.add(sessions.session_logins(bronze, "enqueued_at").withColumnRenamed("enqueued_at", "arrived"), batch_id)


def test_late_logins_join_reported_sessions_over_several_days(spark, tmp_path):
    """Two sessions are reported; logins that come later join them across two midnights into one."""
    live = sessions.LiveSessions(str(tmp_path))
    early = [("a", NOON + 60 * k) for k in range(6)] + [("b", NOON)]
    later = [("a", NOON + 2 * DAY + 60 * k) for k in range(6)]
    between = [("a", NOON + 1500 * k) for k in range(1, 2 * DAY // 1500 + 1)]
    _add(live, _messages(spark, early, NOON + 600), 0)
    assert live.reported(spark).count() == 0 and live.reported(spark, with_open=True).count() == 1
    _add(live, _messages(spark, later, NOON + 2 * DAY + 600), 1)
    assert live.reported(spark).count() == 1 and live.reported(spark, with_open=True).count() == 2
    middle = [x for x in between if x[1] // DAY == NOON // DAY + 1]
    rest = [x for x in between if x not in middle]
    for batch_id, logins in ((2, middle), (3, rest), (3, rest)):  # the last batch is repeated
        _add(live, _messages(spark, logins, NOON + 3 * DAY), batch_id)
    every = _messages(spark, early + later + between, NOON)
    got = spark_rows(live.reported(spark))
    assert len(got) == 1 and got == plain_sessions(every)


def test_only_hashed_identifiers_are_stored(spark, tmp_path):
    live = sessions.LiveSessions(str(tmp_path))
    _add(live, _messages(spark, [("made-up-account", NOON + k) for k in range(6)], NOON), 0)
    stored = b"".join(p.read_bytes() for p in tmp_path.rglob("*.parquet"))
    assert stored and b"made-up" not in stored
