"""The report suite and CSV exports.

The suite runs the preview and the four activity reports over the message
table and stores each result as CSV with a header under a results folder
kept outside the table. A failing report does not stop the others; the
suite raises only after every report ran. Each report is written and
counted in the same action (``observe``), so no result is computed twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chatlake.operators import reports
from chatlake.sinks.csv_sink import read_csv, write_csv

SUITE: dict[str, Callable[[DataFrame], DataFrame]] = {
    "preview": reports.preview,
    "messages_per_day": reports.messages_per_day,
    "messages_per_user_day": reports.messages_per_user_day,
    "avg_length_per_user_day": reports.avg_length_per_user_day,
    "messages_per_hour_weekday_week": reports.messages_per_hour_weekday_week,
}

SUITE_SCHEMA = "report STRING, rows BIGINT, ok BOOLEAN"


class ReportSuiteError(RuntimeError):
    """Raised after the whole suite ran when one or more reports failed."""

    def __init__(self, summary: DataFrame, failures: dict[str, str]):
        super().__init__(f"reports failed: {sorted(failures)}")
        self.summary = summary
        self.failures = failures


def write_report(df: DataFrame, path: str) -> int:
    """Write one report as CSV and return its row count from the same pass."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    write_csv(observed, path)
    return int(obs.get["rows"])


def run_report_suite(spark: SparkSession, messages: DataFrame, results_root: str,
                     suite: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> DataFrame:
    """Run every report, store each under ``results_root/<name>``, return the summary."""
    outcomes = []
    failures: dict[str, str] = {}
    for name, report in (suite or SUITE).items():
        try:
            n = write_report(report(messages), f"{results_root.rstrip('/')}/{name}")
            outcomes.append((name, n, True))
        except Exception as exc:  # every report runs; failures are raised at the end
            failures[name] = str(exc)
            outcomes.append((name, None, False))
    summary = spark.createDataFrame(outcomes, SUITE_SCHEMA)
    if failures:
        raise ReportSuiteError(summary, failures)
    return summary


def export_user_day_csv(spark: SparkSession, messages: DataFrame, path: str) -> DataFrame:
    """Export the per-user daily counts as text CSV and read the export back."""
    report = reports.messages_per_user_day(messages)
    write_csv(report, path)
    return read_csv(spark, path, report.columns)
