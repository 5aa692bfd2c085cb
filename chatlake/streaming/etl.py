"""Streaming ETL: bring raw files into the message table as they land.

Each micro-batch is parsed once. Its kept updates are merged into the
message table, which always holds the first capture of each update;
its rejected files and elements go to the quarantine. Both steps give the
same result when a batch is replayed, so a stop and restart at any point
neither loses nor repeats a row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chatlake.plans.etl import kept_updates, rejects, staged_updates
from chatlake.streaming.dedup import merge_captures

TWO_MINUTES = {"processingTime": "2 minutes"}


def start_etl_stream(raw_stream: DataFrame, table_root: str, quarantine_root: str, checkpoint_root: str,
                     trigger: dict | None = None, after: Callable[[list], None] | None = None) -> StreamingQuery:
    """Start the query; two-minute trigger by default.

    Table rows keep ``file_key`` and ``position``. Rejects lie in a folder per
    batch. ``after`` is called with the days that a batch changed, if any.
    """

    def land(batch: DataFrame, number: int) -> None:
        with staged_updates(batch) as staged:
            for rows, kind in zip(rejects(staged), ("files", "elements"), strict=True):
                rows.write.mode("overwrite").parquet(f"{quarantine_root}/{kind}/batch={number}")
            days = merge_captures(kept_updates(staged), table_root)
        if after and days:
            after(days)

    return (
        raw_stream.writeStream.foreachBatch(land)
        .option("checkpointLocation", checkpoint_root)
        .trigger(**(trigger or TWO_MINUTES))
        .start()
    )
