"""Day-partitioned Parquet writes for the enriched message table.

Rows are rebalanced on ``context_date`` before the write: adaptive execution
then packs each day into a few well-sized files and splits an oversized day
across several tasks, where ``repartition(day)`` would put a whole hot day in
one task and ``coalesce(1)`` would serialise the job.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

PARTITION = "context_date"
BLOCK = "block"
"""Second partition column of tables that a stream merges into: a range of update ids."""


def _rebalanced(df: DataFrame) -> DataFrame:
    return df.hint("rebalance", *partitions(df))


def partitions(df: DataFrame) -> list[str]:
    """The columns that a table of these rows is partitioned by."""
    return [c for c in (PARTITION, BLOCK) if c in df.columns]


def append_days(df: DataFrame, root: str) -> None:
    """Append rows under ``root/context_date=YYYY-MM-DD/``."""
    _rebalanced(df).write.mode("append").partitionBy(*partitions(df)).parquet(root)


def overwrite_days(df: DataFrame, root: str) -> None:
    """Replace only the day partitions present in ``df``; other days stay.

    A run with no rows touches nothing, so an empty rerun never erases a day.
    """
    (
        _rebalanced(df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions(df))
        .parquet(root)
    )


def replace_day(df: DataFrame, root: str, day: date) -> None:
    """Replace one day by its rows in ``df``, which may be none; other days stay."""
    rows = df.where(F.col(PARTITION) == F.lit(day)).drop(PARTITION)
    rows.write.mode("overwrite").parquet(f"{root}/{PARTITION}={day.isoformat()}")


def replace_partitions(df: DataFrame, root: str, touched: Iterable[Row]) -> None:
    """Replace the partitions of ``df``, and leave those touched that it has no rows for empty."""
    overwrite_days(df, root)
    names = partitions(df)
    held = {tuple(r) for r in df.select(names).distinct().collect()}
    for place in {tuple(r) for r in touched} - held:
        folder = "/".join(f"{name}={value}" for name, value in zip(names, place, strict=True))
        df.limit(0).drop(*names).write.mode("overwrite").parquet(f"{root}/{folder}")


def rewrite_table(df: DataFrame, root: str) -> None:
    """Replace the whole table at ``root`` (a full rebuild): days absent from
    ``df`` disappear, whatever the session's default overwrite mode."""
    (
        _rebalanced(df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partitions(df))
        .parquet(root)
    )
