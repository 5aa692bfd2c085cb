"""ETL: raw-zone files to the day-partitioned message table.

``etl_day`` reproduces the classic daily job: flatten one capture day and
append it, duplicates kept. ``etl_day_dedup`` is the corrected daily job: it
reads the day and a look-back, keeps the first capture of every update and
replaces only that day's partition, so reruns are idempotent.
``etl_backfill`` rebuilds the whole table from every raw file.
``overwrite_day`` upserts one reprocessed day into an existing table.

Every run also writes its quarantine: rejected files and rejected update
elements, each with the reason, beside the table. The parsed updates of a run
are staged as a table in the session's shared folder, so the rows, the
quarantine and the status counts come from one parse. The staged table is
deleted when the run ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions.timefns import processing_timestamp
from chatlake.operators.dedup import dedup_updates
from chatlake.operators.envelopes import (
    classify_elements,
    flat_message_columns,
    parse_files,
)
from chatlake.schemas import ETL_COLUMNS, FLAT_COLUMNS
from chatlake.session import scratch_dir, written
from chatlake.sinks.parquet_sink import append_days, overwrite_days, replace_day, rewrite_table

STATUS_NO_FILES = "no_files"
STATUS_NO_ROWS = "no_rows"
STATUS_WRITTEN = "written"

ETL_READ_SCHEMA = (
    "update_id BIGINT, message_id BIGINT, user_id BIGINT, user_is_bot BOOLEAN, "
    "user_first_name STRING, chat_id BIGINT, chat_type STRING, text STRING, date BIGINT, "
    "timestamp STRING, source_file STRING, context_date DATE"
)


@dataclass
class EtlResult:
    status: str
    rows: DataFrame
    files: int
    usable_files: int
    rows_written: int


def _as_day(day) -> date:
    return day if isinstance(day, date) else date.fromisoformat(str(day))


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """ETL output back from ``root`` in ETL column order."""
    return spark.read.schema(ETL_READ_SCHEMA).parquet(root).select(*ETL_COLUMNS)


def _empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], ETL_READ_SCHEMA).select(*ETL_COLUMNS)


@contextmanager
def staged_updates(raw: DataFrame) -> Iterator[DataFrame]:
    """Every update of the raw files in flat columns, parsed once and written down.

    ``reason`` says why a file, or with a ``position`` an element of it, is
    set aside; it is NULL for a row to keep. A file without any element has
    one row without a position.
    """
    shaped = parse_files(raw.select("file_key", "context_date", "content"))
    places = F.posexplode_outer("result").alias("position", "element")
    updates = classify_elements(shaped.select("file_key", "context_date", F.col("reason").alias("file_reason"), places))
    reason = F.when(F.col("position").isNull(), F.col("file_reason")).otherwise(F.col("reject_reason"))
    flat = updates.select(*flat_message_columns(F.col("element")), "context_date", "file_key", "position", reason.alias("reason"))
    with scratch_dir(raw.sparkSession, "updates") as folder:
        yield written(flat, folder)


def kept_updates(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("position").isNotNull() & F.col("reason").isNull()).drop("reason")


def count_files(staged: DataFrame) -> tuple[int, int]:
    """Number of files, and of those that can feed the table."""
    one_each = staged.where("position IS NULL OR position = 0")
    usable = F.count_if(F.col("position").isNotNull() | F.col("reason").isNull())
    return tuple(one_each.agg(F.count(F.lit(1)), usable).first())


def rejects(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rejected files and rejected elements, each with its reason."""
    bad = staged.where(F.col("reason").isNotNull())
    files = bad.where(F.col("position").isNull()).select("file_key", "reason", "context_date")
    return files, bad.where(F.col("position").isNotNull()).select("file_key", "position", "reason", "context_date")


def write_quarantine(staged: DataFrame, root: str, day: date | None = None) -> None:
    """Replace the quarantine under ``root``, or one day of it, by the rejects of a run.

    A file that has been repaired since therefore leaves it, even if nothing
    is rejected any more.
    """
    for rows, kind in zip(rejects(staged), ("files", "elements"), strict=True):
        if day is None:
            rewrite_table(rows, f"{root}/{kind}")
        else:
            replace_day(rows, f"{root}/{kind}", day)


def _stamped(flat: DataFrame, run_at: datetime) -> DataFrame:
    return flat.select(
        *FLAT_COLUMNS,
        processing_timestamp(run_at).alias("timestamp"),
        F.col("file_key").alias("source_file"),
    )


def etl_day(spark: SparkSession, raw: DataFrame, day, table_root: str, quarantine_root: str,
            run_at: datetime | None = None) -> EtlResult:
    """Flatten one capture day and append it to the table, duplicates kept.

    A day with no files, or no usable rows, writes nothing and says so.
    """
    d = _as_day(day)
    with staged_updates(raw.where(F.col("context_date") == F.lit(d))) as staged:
        files, usable = count_files(staged)
        write_quarantine(staged, quarantine_root, d)
        return _finish(kept_updates(staged), files, usable, d, table_root, run_at, append_days)


def _finish(rows: DataFrame, files: int, usable: int, day: date, table_root: str, run_at: datetime | None,
            write: Callable[[DataFrame, str], None]) -> EtlResult:
    """Write a day's rows, if there are any, and report on it."""
    spark, n = rows.sparkSession, rows.count()
    if n == 0:
        return EtlResult(STATUS_NO_ROWS if files else STATUS_NO_FILES, _empty(spark), files, usable, 0)
    write(_stamped(rows, run_at or datetime.now()), table_root)
    back = read_table(spark, table_root).where(F.col("context_date") == F.lit(day))
    return EtlResult(STATUS_WRITTEN, back, files, usable, n)


def etl_day_dedup(spark: SparkSession, raw: DataFrame, day, table_root: str, quarantine_root: str,
                  run_at: datetime | None = None, lookback_days: int = 1) -> EtlResult:
    """Corrected daily ETL: first captures only, replacing just that day's partition.

    Copies of an update captured on the look-back days win over the target
    day's copies, so an update that first appeared before midnight stays
    under the earlier day. Rerunning gives the same partition; an empty run
    leaves the stored day in place.
    """
    d = _as_day(day)
    days = [d - timedelta(days=k) for k in range(lookback_days, -1, -1)]
    with staged_updates(raw.where(F.col("context_date").isin([F.lit(x) for x in days]))) as staged:
        own = staged.where(F.col("context_date") == F.lit(d))
        files, usable = count_files(own)
        write_quarantine(own, quarantine_root, d)
        rows = dedup_updates(kept_updates(staged)).where(F.col("context_date") == F.lit(d))
        return _finish(rows, files, usable, d, table_root, run_at, overwrite_days)


def etl_backfill(spark: SparkSession, raw: DataFrame, table_root: str, quarantine_root: str,
                 run_at: datetime | None = None) -> EtlResult:
    """Rebuild the whole table from every raw file, first capture per update.

    The table is rewritten as a whole, so a rerun yields the same table.
    """
    with staged_updates(raw) as staged:
        files, usable = count_files(staged)
        write_quarantine(staged, quarantine_root)
        rewrite_table(_stamped(dedup_updates(kept_updates(staged)), run_at or datetime.now()), table_root)
    back = read_table(spark, table_root)
    return EtlResult(STATUS_WRITTEN, back, files, usable, -1)


def overwrite_day(spark: SparkSession, raw: DataFrame, day, table_root: str, quarantine_root: str,
                  run_at: datetime | None = None, table: str | None = None) -> EtlResult:
    """Upsert one reprocessed day into an existing message table.

    Runs :func:`etl_day_dedup` against the table location, then makes the
    catalog table (when given) see the new files.
    """
    result = etl_day_dedup(spark, raw, day, table_root, quarantine_root, run_at)
    if table is not None:
        spark.catalog.recoverPartitions(table)
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.refreshByPath(table_root)
    return result
