"""Jobs that run again, and what they leave behind. All chat content is made up for the test."""

import datetime as dt
import json
from pathlib import Path

from chatlake.functions import jsonfns
from chatlake.functions.timefns import batch_key
from chatlake.operators.envelopes import flatten_raw_files
from chatlake.plans import erasure, etl
from chatlake.plans.ingest import ingest_responses, landed_envelopes
from chatlake.schemas import RAW_FILE_SCHEMA, RESPONSE_SCHEMA
from chatlake.session import work_root
from chatlake.sinks import text_sink
from chatlake.streaming import dedup, landings

START = dt.datetime(2024, 1, 7, 12)


def polls(spark, *rows):
    return spark.createDataFrame([(i, START + dt.timedelta(minutes=m), 200, b) for i, m, b in rows], RESPONSE_SCHEMA)


def test_ingesting_again_adds_nothing(spark, workdir):
    stores = [f"{workdir}/{x}" for x in ("raw", "rejected", "ledger")]
    some = polls(spark, (1, 0, '{"ok": true}'), (2, 2, "{"), (3, 4, '{"ok": 1,\n "ok": 2}'))
    more = some.union(polls(spark, (4, 2000, '{"ok": true, "n": 12345678901234567890123456789012345678901234567890}')))
    for batch, accepted in ((some, [1, 3]), (some, [1, 3]), (more, [1, 3, 4])):
        assert sorted(r["response_id"] for r in ingest_responses(batch, *stores).accepted.collect()) == accepted
    lines = sorted(r["value"] for r in spark.read.text(stores[0]).collect())
    assert lines == ['{"ok":1,"ok":2}', '{"ok":true,"n":12345678901234567890123456789012345678901234567890}', '{"ok":true}']
    assert spark.read.parquet(stores[1]).count() == 1


def test_blanks_go_only_between_tokens(spark):
    text = ' { "a b" : [ 1 , "x \\" y\\\\" ,\r\n\t"" ] } '
    row = spark.createDataFrame([(text, '"' + "\\n a" * 500_000 + '"')], "t string, long string")
    got = row.select(jsonfns.without_blanks("t").alias("t"), (jsonfns.without_blanks("long") == row.long).alias("same")).first()
    assert got["t"] == '{"a b":[1,"x \\" y\\\\",""]}' and got["same"]


def test_erased_accounts_leave_no_trace_in_the_work_folder(spark, workdir):
    name = "Erased-Person-7781"
    update = lambda i, who, first: {"update_id": i, "message": {"message_id": i, "date": 5, "chat": {"id": who}, "from": {"id": who, "first_name": first}}}
    day = dt.date(2024, 1, 7)
    content = json.dumps({"result": [update(1, 7781, name), update(2, 5, "Ana")]})
    raw = spark.createDataFrame([(f"chat/context_date={day}/a.json", day, START, content)], RAW_FILE_SCHEMA)
    before = set(_files(spark))
    etl.etl_backfill(spark, raw, f"{workdir}/table", f"{workdir}/q", START)
    dedup.merge_captures(flatten_raw_files(raw), f"{workdir}/stream")
    text_sink.append_objects(raw.selectExpr("content AS line", "context_date", "'a.json' AS file_name"), f"{workdir}/zone")
    for table in ("table", "stream"):
        erasure.erase_accounts(spark, f"{workdir}/zone", f"{workdir}/{table}", f"{workdir}/unsearched", [7781])
        assert [r["user_id"] for r in spark.read.parquet(f"{workdir}/{table}").collect()] == [5]
    left = [*(set(_files(spark)) - before), *(p for p in Path(workdir).rglob("*") if p.is_file())]
    assert left and not any(name.encode() in p.read_bytes() for p in left)


def _files(spark):
    return [p for p in Path(work_root(spark).removeprefix("file:")).rglob("*") if p.is_file()]


def test_a_merge_rewrites_only_the_blocks_of_its_ids(spark, workdir):
    day = dt.date(2024, 1, 7)
    rows = lambda *ids: spark.createDataFrame([(i, day + dt.timedelta(days=d), k, 0) for i, d, k in ids], "update_id long, context_date date, file_key string, position int")
    ids = [(1, 0, "b"), (2, 0, "b"), (dedup.BLOCK_IDS, 1, "c"), (None, 0, "b")]
    dedup.merge_captures(rows(*ids), workdir)
    stamps = {p: p.stat().st_mtime_ns for p in Path(workdir).rglob("*.parquet")}
    # An earlier copy of the third update takes it out of the second day; the first block stays as it was.
    assert dedup.merge_captures(rows((dedup.BLOCK_IDS, 0, "a"), (dedup.BLOCK_IDS + 1, 1, "c")), workdir) == [day, day + dt.timedelta(days=1)]
    assert sum(p.exists() and p.stat().st_mtime_ns == t for p, t in stamps.items()) == 2
    got = sorted((r["update_id"] or 0, r["file_key"]) for r in spark.read.parquet(workdir).collect())
    assert got == [(0, "b"), (1, "b"), (2, "b"), (dedup.BLOCK_IDS, "a"), (dedup.BLOCK_IDS + 1, "c")]


def test_accepted_responses_are_found_without_parsing_them_again(spark, workdir):
    polls(spark, (1, 0, '{"ok": 1, "result": [1]}'), (2, 1, '{"ok": 0}'), (3, 2, '{"ok": 1}')).write.parquet(f"{workdir}/polls")
    stored = spark.read.parquet(f"{workdir}/polls")
    for accepted in (landings.expected_files(stored), landed_envelopes(stored)):
        plan = accepted._jdf.queryExecution().optimizedPlan().toString()
        assert not [step for step in plan.splitlines() if "Filter" in step and "variant" in step.lower()]
        assert sorted(r["response_id"] for r in accepted.collect()) == [1, 3]
