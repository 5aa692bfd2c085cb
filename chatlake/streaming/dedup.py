"""Keeping the first capture of each update in a table that files stream into.

The table is partitioned by capture day and then by block, a range of update
ids. All copies of an update share a block, whatever day they were captured
on, so a micro-batch reads and rewrites the blocks of its own ids and nothing
else of the day. Ids rise with time: usually that is the newest block.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.operators.dedup import dedup_updates
from chatlake.session import scratch_dir, written
from chatlake.sinks.parquet_sink import BLOCK, PARTITION, replace_partitions

BLOCK_IDS = 20_000
"""Consecutive update ids that share a block."""
LOOSE_BLOCKS = 1000
"""Blocks that a day's updates without an id are dealt to, by their file."""


def block_of(update_id: str, file_key: str) -> Column:
    loose = -1 - F.pmod(F.xxhash64(file_key), F.lit(LOOSE_BLOCKS))
    return F.coalesce(F.floor((F.col(update_id) - F.pmod(update_id, F.lit(BLOCK_IDS))) / BLOCK_IDS), loose)


def stored_blocks(new: DataFrame, root: str) -> DataFrame | None:
    """What the table at ``root`` holds in the blocks of the new rows; None if there is no table yet."""
    # At most one block for each range of ids among the new rows.
    blocks = [r[0] for r in new.select(BLOCK).distinct().collect()]
    try:
        return new.sparkSession.read.schema(new.schema).parquet(root).where(F.col(BLOCK).isin(blocks))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merge_captures(new: DataFrame, root: str) -> list:
    """Bring flat rows into the table at ``root`` and return the days that changed.

    The table then holds what a rebuild from all files so far would: of every
    update the copy with the smallest (context_date, file_key, position),
    however late it arrived. Merging the same rows again changes nothing.
    """
    spark = new.sparkSession
    new = new.withColumn(BLOCK, block_of("update_id", "file_key"))
    if new.isEmpty():
        return []
    with scratch_dir(spark, "merged") as folder:
        stored = stored_blocks(new, root)
        both = new if stored is None else new.unionByName(stored)
        touched = both.select(PARTITION, BLOCK).distinct().collect()
        replace_partitions(written(dedup_updates(both), folder), root, touched)
    return sorted({r[0] for r in touched})
