"""Streaming ingest: validate and land responses every two minutes.

Two queries share the response stream, each with its own checkpoint and an
exactly-once file sink, so a stop and restart at any point neither loses nor
repeats a response:

* the raw zone: one line of text per accepted poll under ``context_date=D``,
  the day taken from the capture instant, so responses that arrive late still
  land under their own day;
* the landing ledger: Parquet rows (response_id, captured_at, context_date,
  file_key, envelope) partitioned by capture day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlake.plans.ingest import INGEST_COLUMNS, landed_envelopes

TWO_MINUTES = {"processingTime": "2 minutes"}


@dataclass
class IngestStream:
    raw_zone: StreamingQuery
    ledger: StreamingQuery

    def await_all(self, timeout: float | None = None) -> None:
        for q in (self.raw_zone, self.ledger):
            q.awaitTermination(timeout)

    def stop(self) -> None:
        for q in (self.raw_zone, self.ledger):
            q.stop()


def start_ingest_stream(responses: DataFrame, raw_root: str, ledger_root: str, checkpoint_root: str,
                        trigger: dict | None = None) -> IngestStream:
    """Start the ingest queries; ``trigger`` defaults to a two-minute processing time."""
    trigger = trigger or TWO_MINUTES
    landed = landed_envelopes(responses)
    lines = landed.select(F.col("envelope").alias("value"), "context_date")
    raw_q = (
        lines.writeStream.format("text")
        .partitionBy("context_date")
        .option("path", raw_root)
        .option("checkpointLocation", f"{checkpoint_root}/raw_zone")
        .trigger(**trigger)
        .start()
    )
    ledger_q = (
        landed.select(*INGEST_COLUMNS)
        .writeStream.format("parquet")
        .partitionBy("context_date")
        .option("path", ledger_root)
        .option("checkpointLocation", f"{checkpoint_root}/ledger")
        .trigger(**trigger)
        .start()
    )
    return IngestStream(raw_q, ledger_q)
