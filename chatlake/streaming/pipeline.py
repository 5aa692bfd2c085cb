"""From landing raw files to the message table, its partitions and fresh reports, in one stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chatlake.plans.reporting import run_report_suite
from chatlake.sources.catalog import ensure_table
from chatlake.streaming.etl import start_etl_stream


def start_pipeline(raw_stream: DataFrame, workspace: str, table: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the query; all its outputs lie under ``workspace``.

    After each micro-batch that changed the table, the catalog has every
    partition and ``workspace/results`` holds all reports over every file so far.
    """
    spark = raw_stream.sparkSession

    def refresh(days: list) -> None:
        run_report_suite(spark, ensure_table(spark, table, f"{workspace}/table", blocks=True), f"{workspace}/results")

    return start_etl_stream(raw_stream, f"{workspace}/table", f"{workspace}/quarantine", f"{workspace}/checkpoint", trigger, refresh)
