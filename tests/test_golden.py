"""Hand-built raw zone and scalar cases with results worked out by hand.

All chat content below is made up for the test.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from chatlake.functions import timefns
from chatlake.functions.textfns import round_half_up, text_length
from chatlake.operators import dedup, envelopes, reports, responses
from chatlake.schemas import RAW_FILE_SCHEMA, RESPONSE_SCHEMA

U = {
    101: {"update_id": 101, "message": {"message_id": 1, "from": {"id": 11, "is_bot": False, "first_name": "Ana"},
                                        "chat": {"id": -1001000000001, "type": "group"}, "date": 1704628800, "text": "oi"}},
    102: {"update_id": 102, "message": {"message_id": 2, "from": {"id": 11, "is_bot": False, "first_name": "Ana"},
                                        "chat": {"id": -1001000000001, "type": "group"}, "date": 1704628860, "text": "olá"}},
    103: {"update_id": 103, "message": {"message_id": 3, "from": {"id": 7000000022, "is_bot": True, "first_name": "Robo"},
                                        "chat": {"id": -1001000000001, "type": "group"}, "date": 1704677400, "text": "ok😀"}},
    104: {"update_id": 104, "message": {"message_id": 1, "from": {"id": 33, "is_bot": False, "first_name": "Caio"},
                                        "chat": {"id": 33, "type": "private"}, "date": 1704677460, "sticker": {"file_id": "s1"}}},
    105: {"update_id": 105, "edited_message": {"message_id": 2, "text": "olá!"}},
    106: {"update_id": 106, "message": {"message_id": 4, "from": {"id": 11, "is_bot": False, "first_name": "Ana M"},
                                        "chat": {"id": -1001000000001, "type": "group"}, "date": 1704715200, "text": ""}},
    107: {"update_id": 107, "message": {"message_id": 5, "chat": {"id": -1001000000001, "type": "group"},
                                        "date": 1704715260, "text": "aviso"}},
    108: {"update_id": 108, "message": None},
    109: {"update_id": 109, "message": {"message_id": 6, "from": None, "chat": {"id": 33, "type": "private"},
                                        "date": 1704715270, "text": "x"}},
}


def env(*ids, extra=None):
    return json.dumps({"ok": True, "result": [U[i] for i in ids] + (extra or [])}, indent=2)


FILES = [
    ("chat/context_date=2024-01-07/20240107090200000000.json", "2024-01-07", env(101, 102)),
    ("chat/context_date=2024-01-07/20240107223200000000.json", "2024-01-07", env(101, 102, 103, 104, 105)),
    ("chat/context_date=2024-01-07/20240107223400000000.json", "2024-01-07", '{"ok": true, "result": []}'),
    ("chat/context_date=2024-01-07/20240107223600000000.json", "2024-01-07", '{"ok": true, "result": ['),
    ("chat/context_date=2024-01-07/20240107223800000000.json", "2024-01-07", '{"ok": true}'),
    ("chat/context_date=2024-01-08/20240108090200000000.json", "2024-01-08", env(103, 106, 107, 108, 109, extra=[7])),
]


@pytest.fixture
def raw(spark):
    rows = [(k, dt.date.fromisoformat(d), dt.datetime(2024, 1, 9), c) for k, d, c in FILES]
    return spark.createDataFrame(rows, RAW_FILE_SCHEMA)


def test_rejected_files_and_elements(raw):
    files = {r["file_key"][-25:]: r["reason"] for r in envelopes.rejected_files(envelopes.parse_files(raw)).collect()}
    assert files == {"20240107223600000000.json": "not_json", "20240107223800000000.json": "no_result"}
    bad = sorted((r["position"], r["reason"]) for r in envelopes.rejected_elements(raw).collect())
    assert bad == [(3, "bad_message"), (4, "bad_from"), (5, "not_object")]


def test_flatten_keeps_duplicates_and_absent_fields(raw):
    flat = envelopes.flatten_raw_files(raw)
    assert flat.count() == 10
    r104 = flat.where("update_id = 104").first()
    assert r104["text"] is None and r104["user_id"] == 33
    r105 = flat.where("update_id = 105").first()
    assert r105["message_id"] is None and r105["context_date"] == dt.date(2024, 1, 7)
    r107 = flat.where("update_id = 107").first()
    assert r107["user_id"] is None and r107["text"] == "aviso"
    r103 = flat.where("update_id = 103").orderBy("context_date").first()
    assert r103["user_id"] == 7000000022 and r103["text"] == "ok😀" and r103["user_is_bot"] is True


def test_update_accounting_balances(raw):
    for r in envelopes.update_accounting(raw).collect():
        assert r["kept"] + r["rejected"] == r["elements"]
    total = envelopes.update_accounting(raw).agg(F.sum("kept"), F.sum("rejected"), F.sum("non_message")).first()
    assert tuple(total) == (10, 3, 1)


def test_first_capture_reports(raw):
    kept = dedup.dedup_updates(envelopes.flatten_raw_files(raw))
    assert kept.count() == 7
    assert kept.where("update_id = 103").first()["context_date"] == dt.date(2024, 1, 7)
    per_day = {r["context_date"].day: r["message_amount"] for r in reports.messages_per_day(kept).collect()}
    assert per_day == {7: 5, 8: 2}
    lengths = {
        (r["user_id"], r["user_first_name"], r["context_date"].day): r["average_message_length"]
        for r in reports.avg_length_per_user_day(kept).collect()
    }
    assert lengths == {
        (11, "Ana M", 8): 0, (None, None, 8): 5, (11, "Ana", 7): 3,
        (33, "Caio", 7): None, (7000000022, "Robo", 7): 3, (None, None, 7): None,
    }
    parts = {
        (r["parsed_date_hour"], r["parsed_date_weekday"], r["parsed_date_weeknum"]): r["message_amount"]
        for r in reports.messages_per_hour_weekday_week(kept).collect()
    }
    assert parts == {(12, 7, 1): 2, (1, 1, 2): 2, (12, 1, 2): 2, (None, None, None): 1}


def test_scalar_cases(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 8, 2, 59, 59), dt.datetime(2024, 1, 7, 20, 0, 0), dt.datetime(2024, 1, 7, 1, 2, 3, 456)),
         (dt.datetime(2024, 1, 8, 3, 0, 0), dt.datetime(2024, 1, 7, 21, 0, 0), dt.datetime(2024, 1, 7, 1, 2, 3, 456))],
        "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ, c TIMESTAMP_NTZ",
    )
    out = df.select(
        timefns.capture_date("a").alias("day"),
        timefns.previous_day("b").alias("etl_day"),
        timefns.local_stamp("c", "+00:00").alias("stamp"),
    ).collect()
    assert [r["day"] for r in out] == [dt.date(2024, 1, 7), dt.date(2024, 1, 8)]
    assert [r["etl_day"] for r in out] == [dt.date(2024, 1, 6), dt.date(2024, 1, 7)]
    assert out[0]["stamp"] == "20240107010203000456"
    e = spark.createDataFrame([(1704682799,), (None,)], "d BIGINT").select(
        timefns.epoch_to_timestamp("d").alias("t")).collect()
    assert e[0]["t"] == dt.datetime(2024, 1, 8, 2, 59, 59) and e[1]["t"] is None
    w = spark.createDataFrame([(dt.date(2024, 1, 7), dt.date(2023, 1, 1), dt.date(2024, 12, 30))], "a DATE, b DATE, c DATE")
    r = w.select(timefns.iso_weekday("a"), timefns.iso_week("b"), timefns.iso_week("c")).first()
    assert tuple(r) == (7, 52, 1)
    t = spark.createDataFrame([("olá😀",), ("",), (None,)], "s STRING").select(text_length("s")).collect()
    assert [x[0] for x in t] == [4, 0, None]
    x = spark.createDataFrame([(2.4,), (2.5,), (3.5,)], "x DOUBLE").select(round_half_up("x")).collect()
    assert [v[0] for v in x] == [2, 3, 4]


def test_whole_seconds_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 0, 450),)], "t TIMESTAMP_NTZ")
        assert df.select(timefns.whole_seconds("t")).first()[0] == dt.datetime(2024, 3, 10, 2, 30, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_response_validation(spark):
    # Made-up poll responses covering each rejection reason.
    bodies = [
        (1, 200, '{"ok":true,"result":[]}'),
        (2, 500, '{"ok":true,"result":[]}'),
        (3, 200, '{"ok":false}'),
        (4, 200, "{}"),
        (5, 200, "<html>"),
        (6, 200, "\ufeff" + '{"ok":"true","result":[1]}'),
        (7, None, None),
        (8, 200, "[1, 2]"),
        (9, 200, '{"ok":true} trailing'),
        (10, 200, '{"ok":0}'),
    ]
    df = spark.createDataFrame([(i, dt.datetime(2024, 1, 7), s, b) for i, s, b in bodies], RESPONSE_SCHEMA)
    got = {r["response_id"]: r["reason"] for r in responses.valid_responses(df).collect()}
    assert got == {1: None, 2: "status", 3: "not_ok", 4: "not_ok", 5: "not_json", 6: None,
                   7: "no_response", 8: "not_object", 9: "not_json", 10: "not_ok"}
