"""Carrying values along a key's history when one key may hold much of the table.

A window over a whole key sorts all its rows in one task. Here a history is cut
into slots of time: rows are ordered within their slot only, and what earlier
slots hand on is found between the slots, of which there are few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_before(rows: DataFrame, keys: Sequence[str], slot: str, at: str, value: Column, name: str) -> DataFrame:
    """rows with ``name``: the largest value among the key's rows before each one, NULL if there is none.

    No two rows of a key share an ``at``. Slots grow with it. NULL values are
    passed over.
    """
    return _reached(rows, keys, slot, at, value, name, F.max, F.greatest, F.asc)


def next_after(rows: DataFrame, keys: Sequence[str], slot: str, at: str, value: Column, name: str) -> DataFrame:
    """rows with ``name``: the smallest value among the key's rows after each one."""
    return _reached(rows, keys, slot, at, value, name, F.min, F.least, F.desc)


def _reached(rows, keys, slot, at, value, name, best, better, towards):
    earlier = (Window.unboundedPreceding, -1)
    near = Window.partitionBy(*keys, slot).orderBy(towards(at)).rowsBetween(*earlier)
    far = Window.partitionBy(*keys).orderBy(towards(slot)).rowsBetween(*earlier)
    valued = rows.withColumn("_value", value)
    handed = valued.groupBy(*keys, slot).agg(best("_value").alias("_best")).select(*keys, slot, best("_best").over(far).alias("_far"))
    within = valued.withColumn("_near", best("_value").over(near))
    return within.join(handed, [*keys, slot]).withColumn(name, better("_near", "_far")).select(*rows.columns, name)
