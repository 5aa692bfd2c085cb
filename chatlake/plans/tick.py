"""One scheduler tick: ingest, daily ETL, table refresh, reports.

A tick lands the new poll responses in the raw zone, runs the corrected
daily ETL for the capture day before the tick (at the capture offset, so
ingest and ETL agree on what "yesterday" means), makes sure the catalog
table exists and sees every partition, and runs the report suite. Each
step's outcome is one row of the returned summary.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.plans.etl import etl_day_dedup
from chatlake.plans.ingest import ingest_responses
from chatlake.plans.reporting import run_report_suite
from chatlake.schemas import CAPTURE_OFFSET
from chatlake.sources.catalog import ensure_table

SUMMARY_SCHEMA = "step STRING, detail STRING, rows BIGINT, ok BOOLEAN"


def _offset_hours(offset: str) -> int:
    sign = -1 if offset.startswith("-") else 1
    return sign * int(offset[1:3])


def run_tick(spark: SparkSession, new_responses: DataFrame, workspace: str, now: datetime | None = None,
             table: str | None = None, offset: str = CAPTURE_OFFSET) -> DataFrame:
    """Run one tick over ``new_responses``; the stores live under ``workspace``.

    ``ledger`` holds the raw files landed so far and ``enriched/chat`` the
    message table; either may be new. Only the days of this tick are read and
    written.

    ``now`` (UTC) defaults to the latest capture instant among the new
    responses, so replaying a tick gives the same day and the same rows.
    """
    raw_root = f"{workspace}/raw/chat"
    table_root = f"{workspace}/enriched/chat"
    now = now or new_responses.agg(F.max("captured_at")).first()[0]
    table = table or "chat_messages_" + workspace.rstrip("/").rsplit("-", 1)[-1]
    steps = []

    landed = ingest_responses(new_responses, raw_root, f"{workspace}/raw_rejected", f"{workspace}/ledger")
    steps.append(("ingest", raw_root, landed.accepted.count(), True))

    day = (now + timedelta(hours=_offset_hours(offset))).date() - timedelta(days=1)
    raw = spark.read.parquet(f"{workspace}/ledger").withColumnRenamed("envelope", "content")
    result = etl_day_dedup(spark, raw, day, table_root, f"{workspace}/quarantine", now)
    steps.append(("etl", f"{day.isoformat()} {result.status}", result.rows_written, True))

    if result.rows_written > 0 or spark.catalog.tableExists(table):
        rows = ensure_table(spark, table, table_root)
        steps.append(("table", table, rows.count(), True))
        summary = run_report_suite(spark, rows, f"{workspace}/results")
        for r in summary.collect():
            steps.append(("report", r["report"], r["rows"], r["ok"]))
    return spark.createDataFrame(steps, SUMMARY_SCHEMA)
