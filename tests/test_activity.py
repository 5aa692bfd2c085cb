"""Sessions, returning senders, current messages, lost updates and erased accounts.

All chat content below is made up for the test.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from chatlake.functions import paths
from chatlake.operators import gaps, versions
from chatlake.plans.erasure import erase_accounts
from chatlake.schemas import RAW_FILE_SCHEMA, RESPONSE_SCHEMA
from chatlake.sinks import parquet_sink, text_sink

DAY = dt.date(2024, 1, 7)
MESSAGE = "chat_id BIGINT, message_id BIGINT, user_id BIGINT, date BIGINT, context_date DATE"


def test_gaps_within_and_between_blocks(spark):
    ids = [[5, 6], [8, 19], [6, 20], [41]]
    rows = [(i, dt.datetime(2024, 1, 7, 10 - i), 200, json.dumps({"ok": True, "result": [{"update_id": u} for u in x]})) for i, x in enumerate(ids)]
    polls = spark.createDataFrame(rows, RESPONSE_SCHEMA)
    for block in (1, 10, 1000):
        got = sorted((r["after_id"], r["before_id"], r["missing"], r["after_seen"].hour) for r in gaps.update_gaps(polls, block).collect())
        assert got == [(6, 8, 1, 8), (8, 19, 10, 9), (20, 41, 20, 8)]


def raw_files(spark, *contents):
    rows = [(f"chat/context_date={DAY}/{i}.json", DAY, dt.datetime(2024, 1, 9), c if isinstance(c, str) else json.dumps(c)) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, RAW_FILE_SCHEMA)


def test_newest_version_of_each_message(spark):
    chat = {"id": -7, "type": "channel"}
    updates = [
        {"update_id": 1, "message": {"message_id": 1, "chat": chat, "from": {"id": 5, "first_name": "Ana"}, "date": 10, "text": "a"}},
        {"update_id": 3, "edited_message": {"message_id": 1, "chat": chat, "from": {"id": 5}, "date": 10, "edit_date": 30, "text": "c"}},
        {"update_id": 2, "edited_message": {"message_id": 1, "chat": chat, "from": {"id": 5}, "date": 10, "edit_date": 20, "text": "b"}},
        {"update_id": 4, "channel_post": {"message_id": 2, "chat": chat, "date": "soon"}},
        {"update_id": 5, "message": {"message_id": 3, "chat": chat, "from": None}},
        {"update_id": 6, "message": {"message_id": "4", "chat": chat}}, None, 7,
    ]
    rows = versions.current_messages(raw_files(spark, {"result": updates}, {"result": updates[::-1]}, "[")).collect()
    assert sorted(tuple(r) for r in rows) == [(-7, 1, "channel", 5, None, "c", 10, 30, 2), (-7, 2, "channel", None, None, None, None, None, 0)]


def test_erased_accounts_leave_both_stores(spark, workdir):
    gone = [{"update_id": 1, "message": {"chat": {"id": 9, "type": "x"}}}, {"a": [{"b": 1, "id": 9.0}]}]
    stay = [{"id": 90}, {"id": "9"}, {"text": '{"id":9,"x":1}'}, {"message": None}, "9", None]
    files = raw_files(spark, {"ok": True, "more": [None], "result": [gone[0], *stay, gone[1], stay[0]]}, '{"result": [ {"id": 8} ]}', '{"result": [{"id": 9}')
    zone, table = f"{workdir}/zone", f"{workdir}/table"
    text_sink.append_objects(files.select(F.col("content").alias("line"), "context_date", paths.file_name("file_key").alias("file_name")), zone)
    other = DAY + dt.timedelta(days=1)
    rows = [(1, 1, 9, 0, DAY), (9, 1, None, 0, DAY), (1, 2, None, 0, DAY), (1, 1, 9, 0, other), (1, 1, 8, 0, other + dt.timedelta(days=1))]
    parquet_sink.append_days(spark.createDataFrame(rows, MESSAGE), table)

    report = erase_accounts(spark, zone, table, f"{workdir}/unsearched", [9])
    assert sorted(tuple(r) for r in report.collect()) == [("raw", DAY, 2, 8), ("table", DAY, 2, 1), ("table", other, 1, 0)]
    left = {r["file_key"][-6]: r["line"] for r in text_sink.read_objects(spark, zone).collect()}
    assert json.loads(left["0"]) == {"ok": True, "more": [None], "result": [*stay, stay[0]]}
    assert left["1"] == '{"result": [ {"id": 8} ]}' and left["2"] == '{"result": [{"id": 9}'
    assert spark.read.parquet(table).count() == 2
    assert [r["file_key"][-6:] for r in spark.read.parquet(f"{workdir}/unsearched").collect()] == ["2.json"]
    assert erase_accounts(spark, zone, table, f"{workdir}/unsearched", [9]).isEmpty()
