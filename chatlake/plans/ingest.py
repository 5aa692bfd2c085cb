"""Ingest: validate captured poll responses and land them in the raw zone.

Accepted bodies are put on one line, otherwise as received, and appended under
their capture day (UTC-03:00): as text lines, and as ledger rows that keep each
poll's key. Rejected responses go to a quarantine table with their reason.
Responses that the ledger or the quarantine already has are skipped, so a run
can be repeated. All writes append, so earlier days are never touched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions.jsonfns import strip_bom, without_blanks
from chatlake.functions.timefns import batch_key, capture_date
from chatlake.operators.responses import parse_responses
from chatlake.session import scratch_dir, written
from chatlake.sinks.parquet_sink import append_days
from chatlake.sinks.text_sink import append_lines

INGEST_COLUMNS = ["response_id", "captured_at", "context_date", "file_key", "envelope"]


CHECKED = ["response_id", "captured_at", "status_code", "reason", "context_date", "file_key", "envelope"]


def checked_responses(responses: DataFrame) -> DataFrame:
    """Every response with its capture day and raw-zone key; an accepted one with its envelope, others with a reason."""
    envelope = F.when(F.col("accepted"), without_blanks(strip_bom("body")))
    keyed = parse_responses(responses).withColumns(
        {"context_date": capture_date("captured_at"), "file_key": batch_key("captured_at"), "envelope": envelope}
    )
    return keyed.select(CHECKED)


def landed_envelopes(responses: DataFrame) -> DataFrame:
    """Accepted responses with their capture day, raw-zone key and one-line envelope."""
    # A filter on a generated column keeps the parse from being copied into a filter pushed below it.
    envelope = F.explode_outer(F.array("envelope")).alias("envelope")
    checked = checked_responses(responses).select(*INGEST_COLUMNS[:-1], envelope)
    return checked.where(F.col("envelope").isNotNull())


@dataclass
class IngestResult:
    accepted: DataFrame
    raw_root: str
    quarantine_root: str


def _stored(spark: SparkSession, root: str, days: list) -> DataFrame:
    """Rows of a day-partitioned store on the given days; none if it doesn't exist yet."""
    schema = "response_id BIGINT, captured_at TIMESTAMP_NTZ, file_key STRING, envelope STRING, context_date DATE"
    try:
        return spark.read.schema(schema).parquet(root).where(F.col("context_date").isin(days))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def ingest_responses(responses: DataFrame, raw_root: str, quarantine_root: str, ledger_root: str) -> IngestResult:
    """Land accepted envelopes as text lines and in the ledger, and quarantine the rejected responses.

    Bodies are parsed once. Only the capture days of these responses are read
    from the stores. The ledger is written last: a run that was cut short lands
    its lines again rather than losing them. ``accepted`` reads from the ledger
    what it holds of these responses.
    """
    spark = responses.sparkSession
    with scratch_dir(spark, "ingest") as folder:
        checked = written(checked_responses(responses), folder)
        days = [r[0] for r in checked.select("context_date").distinct().collect()]
        fresh = lambda rows, root: rows.join(_stored(spark, root, days).select("response_id"), "response_id", "left_anti")
        rejected = checked.where(F.col("reason").isNotNull()).select("response_id", "captured_at", "status_code", "reason", "context_date")
        append_days(fresh(rejected, quarantine_root), quarantine_root)
        accepted = checked.where(F.col("reason").isNull()).select(INGEST_COLUMNS)
        new = fresh(accepted, ledger_root)
        append_lines(new, raw_root)
        append_days(new, ledger_root)
    landed = _stored(spark, ledger_root, days).join(responses.select("response_id"), "response_id", "left_semi")
    return IngestResult(accepted=landed.select(INGEST_COLUMNS), raw_root=raw_root, quarantine_root=quarantine_root)
