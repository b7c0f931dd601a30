"""Nightly runs on lasting layers, and accounts erased from them. All identifiers are made up."""

import os

from pyspark.sql import functions as F

from takeover_watch.operators.upkeep import erase_accounts, purge_days_before
from takeover_watch.plans import core, nightly
from takeover_watch.plans import layers as L
from takeover_watch.schemas import GOLD_COLUMNS
from takeover_watch.sources.tables import read_table
from takeover_watch.workspace import new_run_folder, shared_root
from tests.helpers import spark_rows


def test_nights_in_turn_equal_one_batch(spark, small):
    messages = read_table(spark, small, "login_messages").withColumnRenamed("body", "Body")
    names = L.unique_layers(new_run_folder(spark, "nights"))
    some = messages.where("enqueued_at < TIMESTAMP '2024-11-05 00:00:00'")
    early = spark_rows(nightly.run_nights(spark, some, names, "test-pepper", "Body"))
    nightly.run_night(spark, messages, names, "2024-11-05", "test-pepper", "Body")  # again, as after a failure
    nightly.run_night(spark, messages, names, "2024-11-05", "test-pepper", "Body")
    log = spark_rows(nightly.run_nights(spark, messages, names, "test-pepper", "Body"))
    assert set(early) < set(log) and early
    assert spark_rows(nightly.run_nights(spark, messages, names, "test-pepper", "Body")) == log
    gold = spark_rows(L.read_layer(spark, names.gold).select(*GOLD_COLUMNS))
    assert gold == spark_rows(core.messages_to_gold_in_memory(messages.withColumnRenamed("Body", "body"), "test-pepper"))
    last = {day: (rows, accounts, flagged) for _, day, _, rows, accounts, flagged in sorted(log)}
    assert {day: v[1] for day, v in last.items()} == {d: sum(g[-1] == d for g in gold) for d in last}


def test_erased_accounts_are_gone_from_every_layer(spark):
    names = L.unique_layers(new_run_folder(spark, "erase"))
    L.create_all_layers(spark, names)
    people = [("a", "d1"), ("a", "d1"), ("b", "d1"), (None, "d1"), ("a", "d2"), ("b", "d3"), ("a", None), ("a", "it's")]
    rows = spark.createDataFrame(people, "UID string, DAT_REF string")

    def wide(table):
        present = {"uid", "dat_ref"}
        return rows.select(*[F.col(f.name) if f.name.lower() in present else F.lit(None).cast(f.dataType).alias(f.name)
                             for f in spark.table(table).schema])

    for table in (names.bronze, names.silver, names.gold):
        L.append_rows(spark, table, wide(table))
    asked = spark.createDataFrame([("a",), ("a",), ("x",), (None,)], "uid string")
    report = spark_rows(erase_accounts(spark, names, asked))
    assert [r[1:] for r in report if r[0] == "bronze"] == [("d1", 1, 2, 2), ("d2", 1, 1, 0), ("it's", 1, 1, 0), (None, 1, 1, 0)]
    assert len(report) == 12
    for table in (names.bronze, names.silver, names.gold):
        assert spark_rows(L.read_layer(spark, table).select("UID", "DAT_REF")) == [("b", "d1"), ("b", "d3"), (None, "d1")]
    assert spark_rows(erase_accounts(spark, names, asked)) == []


def test_a_run_in_the_middle_of_a_day_loses_nothing(spark, small):
    messages = read_table(spark, small, "login_messages").where("enqueued_at < TIMESTAMP '2024-11-06 00:00:00'")
    halves, whole = (L.unique_layers(new_run_folder(spark, "nights")) for _ in range(2))
    for end in ("2024-11-03 15:00:00", "2024-11-04 01:00:00", "2024-11-06 00:00:00"):
        log = nightly.run_nights(spark, messages.where(f"enqueued_at < TIMESTAMP '{end}'"), halves, "test-pepper")
    assert spark_rows(log) == spark_rows(nightly.run_nights(spark, messages, whole, "test-pepper"))
    for table in ("bronze", "silver", "gold"):
        assert (spark_rows(L.read_layer(spark, getattr(halves, table)))
                == spark_rows(L.read_layer(spark, getattr(whole, table))))
    # Messages that have expired at the broker since then take nothing away.
    nightly.run_nights(spark, messages.where("enqueued_at > TIMESTAMP '2024-11-05 12:00:00'"), halves, "test-pepper")
    assert L.read_layer(spark, halves.bronze).count() == L.read_layer(spark, whole.bronze).count()


def _files_with(spark, text):
    """Files under the shared folder whose rows hold the text in any column."""
    found = []
    for folder, _, files in os.walk(shared_root(spark).removeprefix("file:")):
        for name in files:
            path = os.path.join(folder, name)
            if name.endswith(".parquet") and "/layers-" in path:
                rows = spark.read.parquet(path)
                if rows.where(F.concat_ws(" ", *[F.col(f"`{c}`").cast("string") for c in rows.columns]).contains(text)).count():
                    found.append(path)
    return found


def test_erasure_and_purging_work_on_nightly_layers(spark):
    """Made-up accounts: "late" has one row that came a night later, "only" fills a partition alone."""
    def message(i, uid, day, arrived):
        body = f'{{"uid":"{uid}","imei":"d","timestamp":"{day}"}}'.encode()
        return (i, 0, "t", None, body, arrived)

    first, second = 1730419200000, 1730505600000  # 1 and 2 November 2024
    rows = [message(1, "late", first, "2024-11-01 05:00:00"), message(2, "stays", first, "2024-11-01 06:00:00"),
            message(3, "late", first, "2024-11-02 05:00:00"), message(4, "only", second, "2024-11-02 05:00:00"),
            message(5, "stays", second, "2024-11-03 05:00:00")]
    messages = spark.createDataFrame(rows, "msg_offset long, partition_id int, topic string, msg_key binary, body binary, "
                                           "at string").withColumn("enqueued_at", F.to_timestamp("at"))
    names = L.unique_layers(new_run_folder(spark, "layers"))
    nightly.run_nights(spark, messages, names, "s")
    hashes = {uid: spark.range(1).select(F.sha2(F.lit(f"{uid}s"), 256)).first()[0] for uid in ("late", "only", "stays")}
    assert _files_with(spark, hashes["late"]) and _files_with(spark, hashes["only"])
    asked = spark.createDataFrame([(hashes["late"],), (hashes["only"],), *[(str(i),) for i in range(300)]], "uid string")
    assert spark_rows(erase_accounts(spark, names, asked)) == sorted(
        [(layer, day, 1, removed if layer != "gold" else 1, 1) for layer, removed in (("bronze", 2), ("silver", 1), ("gold", 1))
         for day in ("2024-11-01",)] + [(layer, "2024-11-02", 1, 1, 1) for layer in ("bronze", "silver", "gold")])
    assert not _files_with(spark, hashes["late"]) and not _files_with(spark, hashes["only"])
    assert L.read_layer(spark, names.bronze).count() == 2
    assert spark_rows(erase_accounts(spark, names, asked)) == []
    for table, column in ((names.bronze, "dat_ref"), (names.silver, "DAT_REF")):
        assert purge_days_before(spark, table, "2024-11-02", 1, column) == ["2024-11-01"]
        assert [r[0] for r in L.read_layer(spark, table).select(column).collect()] == ["2024-11-02"]


def test_history_shows_gold_after_every_night(spark, small):
    messages = read_table(spark, small, "login_messages").where("enqueued_at < TIMESTAMP '2024-11-06 00:00:00'")
    names = L.unique_layers(new_run_folder(spark, "history"))
    nightly.run_nights(spark, messages.where("enqueued_at < TIMESTAMP '2024-11-04 12:00:00'"), names, "s", history=True)
    nightly.run_nights(spark, messages, names, "s", history=True)
    states = nightly.states(spark, names)
    once = spark_rows(states)
    nightly.run_nights(spark, messages, names, "s", history=True)
    assert spark_rows(states) == once
    for night in ("2024-11-02", "2024-11-04", "2024-11-05"):
        then = states.where((F.col("valid_from") <= night) & (F.col("valid_to").isNull() | (F.col("valid_to") > night)))
        so_far = messages.where(F.col("enqueued_at") < F.date_add(F.lit(night).cast("date"), 1).cast("timestamp"))
        assert spark_rows(then.select(*GOLD_COLUMNS)) == spark_rows(core.messages_to_gold_in_memory(so_far, "s"))


def test_a_late_event_moves_only_its_account(spark, monkeypatch):
    """Made-up accounts: what the first night stored in silver stays until additions pile up."""
    day, body = 1730419200000, '{{"uid":{},"imei":"{}","timestamp":"{}"}}'
    sent = [("1", '"a"', "d", 0), ("1", '"b"', "d", 0), ("1", "null", "d", 0),
            ("2", '"a"', "e", 0), ("2", '"b"', "d", 0), ("2", "null", "e", 1), ("3", '"a"', "d", 0), ("3", '"c"', "d", 0)]
    rows = [(k, 0, "t", None, body.format(uid, imei, day + ms).encode(), f"2024-11-0{night} 05:00:00")
            for k, (night, uid, imei, ms) in enumerate(sent)]
    messages = spark.createDataFrame(rows, "msg_offset long, partition_id int, topic string, msg_key binary, body binary, "
                                           "at string").withColumn("enqueued_at", F.to_timestamp("at"))
    names = L.unique_layers(new_run_folder(spark, "late"))
    files = []
    for night, most in ((1, 8), (2, 8), (3, 2)):
        monkeypatch.setattr(nightly, "MOST_FILES", most)
        so_far = messages.where(F.col("enqueued_at") < f"2024-11-0{night} 12:00:00")
        nightly.run_nights(spark, so_far, names, "s", history=True)
        files.append({r[0] for r in L.read_layer(spark, names.silver).select(F.input_file_name()).distinct().collect()})
        assert (spark_rows(L.read_layer(spark, names.gold).select(*GOLD_COLUMNS))
                == spark_rows(core.messages_to_gold_in_memory(so_far, "s")))
    assert files[0] < files[1] and not files[1] & files[2]
    states = spark_rows(nightly.states(spark, names).groupBy("valid_from", "valid_to").count())
    assert states == spark_rows(spark.createDataFrame(
        [("2024-11-01", None, 1), ("2024-11-01", "2024-11-02", 2), ("2024-11-02", None, 2), ("2024-11-03", None, 1)],
        "a string, b string, n long"))
