"""Writes, the catalog, exports and streams: round trips and reruns."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from chatlake.functions import jsonfns, timefns
from chatlake.operators import dedup, envelopes
from chatlake.plans import etl, reporting
from chatlake.schemas import RAW_FILE_SCHEMA, STORED_SCHEMA
from chatlake.sinks import csv_sink, text_sink
from chatlake.sources import catalog
from tests.bag import assert_same_bag, spark_rows

DRAIN = {"availableNow": True}


def _update(uid, mid, day_epoch, text):
    # Made-up chat update for the test.
    return {"update_id": uid, "message": {"message_id": mid, "from": {"id": 5, "is_bot": False, "first_name": "Zé"},
                                          "chat": {"id": 5, "type": "private"}, "date": day_epoch, "text": text}}


def _raw(spark, files):
    rows = [(k, dt.date.fromisoformat(d), m, json.dumps({"ok": True, "result": r})) for k, d, m, r in files]
    return spark.createDataFrame(rows, RAW_FILE_SCHEMA)


def _files():
    t = dt.datetime(2024, 1, 8, 12)
    return [
        ("chat/context_date=2024-01-07/a.json", "2024-01-07", t, [_update(1, 1, 1704628800, "a"), _update(2, 2, 1704628801, "b")]),
        ("chat/context_date=2024-01-08/b.json", "2024-01-08", t, [_update(2, 2, 1704628801, "b"), _update(3, 3, 1704715200, "c")]),
        ("chat/context_date=2024-01-08/c.json", "2024-01-08", t, [_update(3, 3, 1704715200, "c"), {"update_id": None}]),
    ]


def test_etl_day_dedup_is_idempotent_and_keeps_other_days(spark, workdir):
    raw = _raw(spark, _files())
    table, quarantine = f"{workdir}/table", f"{workdir}/q"
    first = etl.etl_day_dedup(spark, raw, "2024-01-07", table, quarantine, dt.datetime(2024, 1, 9))
    assert sorted(r["update_id"] for r in first.rows.collect()) == [1, 2]
    day8 = etl.etl_day_dedup(spark, raw, "2024-01-08", table, quarantine, dt.datetime(2024, 1, 9))
    # update 2 was first captured on the 7th, so the 8th keeps 3 and the id-less row
    assert sorted((r["update_id"] or 0) for r in day8.rows.collect()) == [0, 3]
    again = etl.etl_day_dedup(spark, raw, "2024-01-08", table, quarantine, dt.datetime(2024, 1, 10))
    assert again.rows_written == day8.rows_written
    whole = etl.read_table(spark, table)
    assert whole.count() == 4 and whole.where("context_date = '2024-01-07'").count() == 2


def test_etl_day_appends_duplicates_and_reports_status(spark, workdir):
    raw = _raw(spark, _files())
    res = etl.etl_day(spark, raw, "2024-01-08", f"{workdir}/t", f"{workdir}/q", dt.datetime(2024, 1, 9))
    assert res.status == etl.STATUS_WRITTEN and res.rows.count() == 4
    none = etl.etl_day(spark, raw, "2024-01-01", f"{workdir}/t", f"{workdir}/q")
    assert none.status == etl.STATUS_NO_FILES and none.rows.count() == 0


def test_backfill_rerun_gives_same_table(spark, workdir):
    raw = _raw(spark, _files())
    a = spark_rows(etl.etl_backfill(spark, raw, f"{workdir}/t", f"{workdir}/q", dt.datetime(2024, 1, 9)).rows)
    b = spark_rows(etl.etl_backfill(spark, raw, f"{workdir}/t", f"{workdir}/q", dt.datetime(2024, 1, 9)).rows)
    assert_same_bag(a, b)
    assert len(a) == 4


def _stored(spark, days):
    rows = []
    for d in days:
        for i in range(3):
            rows.append((i, 5, None, "Zé", 5, "private", "t" * i, None, dt.date.fromisoformat(d), 100 + i, False,
                         "2024-01-09 00:00:00", f"chat/context_date={d}/x.parquet"))
    return spark.createDataFrame(rows, STORED_SCHEMA)


def test_catalog_table_sees_days_added_later(spark, workdir):
    loc = f"{workdir}/chat"
    _stored(spark, ["2024-01-07"]).write.partitionBy("context_date").parquet(loc)
    name = "t_" + os.path.basename(workdir).replace("-", "_")
    first = catalog.create_external_table(spark, name, loc)
    assert first.count() == 3 and first.where("user_is_bot IS NULL").count() == 3
    _stored(spark, ["2024-01-08"]).write.mode("append").partitionBy("context_date").parquet(loc)
    assert catalog.ensure_table(spark, name, loc).count() == 6
    assert catalog.run_sql(spark, "SELECT count(*) FROM IDENTIFIER(:t)", t=name).first()[0] == 6


def test_csv_export_round_trip_keeps_awkward_names(spark, workdir):
    # Made-up names with commas, quotes, line breaks and outer blanks.
    names = ['a,b', 'say "hi"', "two\nlines", "  padded  ", "", None]
    rows = [(i, 1, None, n, 1, "private", "x", 0, dt.date(2024, 1, 7), i, None, "t", "f") for i, n in enumerate(names)]
    msgs = spark.createDataFrame(rows, STORED_SCHEMA)
    back = reporting.export_user_day_csv(spark, msgs, f"{workdir}/csv")
    got = sorted(r["user_first_name"] for r in back.collect())
    assert got == sorted([n if n is not None else "" for n in names])


def test_raw_objects_round_trip(spark, workdir):
    raw = _raw(spark, _files()).unionByName(
        spark.createDataFrame([("chat/context_date=2024-01-08/bad.json", dt.date(2024, 1, 8), dt.datetime(2024, 1, 8),
                                '{\n  "ok": true,\n  "result": [')], RAW_FILE_SCHEMA))
    text_sink.append_objects(raw.select(F.col("content").alias("line"), "context_date",
                                        F.substring_index("file_key", "/", -1).alias("file_name")), f"{workdir}/chat")
    back = {r["file_key"]: r["line"] for r in text_sink.read_objects(spark, f"{workdir}/chat").collect()}
    want = {r["file_key"]: r["content"] for r in raw.collect()}
    assert back == want


def test_report_suite_runs_all_and_raises_after(spark, workdir):
    msgs = _stored(spark, ["2024-01-07"])
    summary = reporting.run_report_suite(spark, msgs, f"{workdir}/results")
    assert {r["report"]: r["rows"] for r in summary.collect()}["preview"] == 3

    def broken(df):
        raise ValueError("boom")

    suite = dict(reporting.SUITE, broken=broken)
    try:
        reporting.run_report_suite(spark, msgs, f"{workdir}/results2", suite)
        raise AssertionError("expected a failure")
    except reporting.ReportSuiteError as err:
        ok = {r["report"]: r["ok"] for r in err.summary.collect()}
        assert ok["broken"] is False and ok["messages_per_day"] is True


def test_repaired_file_leaves_the_quarantine(spark, workdir):
    raw = _raw(spark, _files())
    broken = raw.withColumn("content", F.lit('{"ok": true, "resu'))  # cut off on purpose
    for run in (lambda r: etl.etl_backfill(spark, r, f"{workdir}/t", f"{workdir}/q"),
                lambda r: etl.etl_day_dedup(spark, r, "2024-01-08", f"{workdir}/t", f"{workdir}/q2")):
        run(broken)
        run(raw)
    assert spark.read.schema("file_key STRING").parquet(f"{workdir}/q/files").count() == 0
    assert spark.read.schema("file_key STRING").parquet(f"{workdir}/q2/files").count() == 0


def test_one_json_document_and_nothing_else(spark):
    cases = {'{"a":1}': True, '{"a":1}\n': True, "[1]\t\r\n": True, " 1 ": True, "1,2": False, "": False, "  ": False,
             '{"a":1}] {}': False, '{"a":1}] x}': False, "{} {}": False, '{"a":': False, "null": True}
    df = spark.createDataFrame([(k,) for k in cases], "t STRING")
    assert {r[0]: r[1] for r in df.select("t", jsonfns.parse_document("t")["valid"]).collect()} == cases


def test_send_time_in_milliseconds_does_not_stop_a_job(spark):
    df = spark.createDataFrame([(1704628800,), (1704628800123,), (None,)], "date BIGINT")
    years = [r[0] for r in df.select(F.year(timefns.whole_seconds(timefns.epoch_to_timestamp("date")))).collect()]
    assert years == [2024, 55987, None]


def test_backfill_drops_days_that_no_longer_exist(spark, workdir):
    raw = _raw(spark, _files())
    etl.etl_backfill(spark, raw, f"{workdir}/t", f"{workdir}/q", dt.datetime(2024, 1, 9))
    only_8th = raw.where("context_date = '2024-01-08'")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rows = etl.etl_backfill(spark, only_8th, f"{workdir}/t", f"{workdir}/q", dt.datetime(2024, 1, 9)).rows
        assert {r["context_date"] for r in rows.collect()} == {dt.date(2024, 1, 8)}
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
