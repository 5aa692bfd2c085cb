"""Which fields and types captured updates have held, and since when."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.functions.jsonfns import compact_json
from chatlake.operators.envelopes import RAW_ELEMENTS_CTE, explode_updates, parse_files
from chatlake.session import new_run_dir, written

KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}
AT_ONCE = 100_000
"""Counts that a task gathers before it hands them on."""


def shape(text: str) -> set[tuple[str, str]]:
    """Every path in a JSON value with the types found there."""
    found, left = set(), [("", json.loads(text))]
    while left:
        path, value = left.pop()
        found.add((path, KINDS[type(value)]))
        if isinstance(value, dict):
            left += ((f"{path}.{k}" if path else k, v) for k, v in value.items())
        elif isinstance(value, list):
            left += ((f"{path}.[]" if path else "[]", v) for v in value)
    return found


def _count_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["path", "type", "day", "n"]
    counts: Counter = Counter()

    def rows() -> pa.RecordBatch:
        columns = zip(*((*k, n) for k, n in counts.items()), strict=True) if counts else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.date32(), pa.int64()), strict=True)], names)

    for batch in batches:
        for day, text in zip(batch.column("day").to_pylist(), batch.column("element").to_pylist(), strict=True):
            counts.update((path, kind, day) for path, kind in shape(text))
            if len(counts) > AT_ONCE:
                yield rows()
                counts.clear()
    yield rows()


def schema_drift(raw: DataFrame) -> DataFrame:
    """One row per path and JSON type in the updates of usable files, with its first and last day.

    A path is the keys that lead to a place, joined by '.', with '[]' for any
    entry of an array; the update itself has the empty path. ``elements``
    counts the updates that hold the type there, malformed and repeated ones
    included. ``change`` is 'new_type' if the path held another type on an
    earlier day, 'new_path' if it is new, and NULL for what the first day had.
    """
    updates = explode_updates(parse_files(raw.select("file_key", "context_date", "content")))
    elements = updates.select(F.col("context_date").alias("day"), F.coalesce(compact_json("element"), F.lit("null")).alias("element"))
    counted = elements.mapInArrow(_count_shapes, "path string, type string, day date, n long")
    seen = counted.groupBy("path", "type").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("n").alias("elements"))
    seen = written(seen, new_run_dir(raw.sparkSession, "schema_drift"))  # else the files would be parsed again for the first day
    start = seen.agg(F.min("first_day")).scalar()
    path_since = F.min("first_day").over(Window.partitionBy("path"))
    dated = seen.withColumn("path_since", path_since)
    change = F.when(F.col("first_day") == start, None).when(F.col("path_since") < F.col("first_day"), "new_type").otherwise("new_path")
    return dated.select("path", "type", "first_day", "last_day", "elements", change.alias("change"))


# The same result in DuckDB over ``raw_files``, for updates nested up to eight levels deep.
SCHEMA_DRIFT_SQL = f"""
WITH RECURSIVE {RAW_ELEMENTS_CTE},
places AS (
  SELECT context_date, row_number() OVER () AS id, '' AS path, e AS v, 0 AS depth FROM elements
  UNION ALL
  SELECT context_date, id, CASE WHEN path = '' THEN k ELSE path || '.' || k END, x, depth + 1
  FROM (
    SELECT context_date, id, path, depth, unnest(CASE json_type(v)
        WHEN 'OBJECT' THEN list_transform(json_keys(v), lambda k: {{'k': k, 'x': json_extract(v, '$."' || k || '"')}})
        WHEN 'ARRAY' THEN list_transform(json_extract(v, '$[*]'), lambda y: {{'k': '[]', 'x': y}}) END, recursive := true)
    FROM places WHERE depth < 8)),
typed AS (
  SELECT DISTINCT context_date, id, path, CASE json_type(v)
      WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
      WHEN 'NULL' THEN 'null' ELSE 'number' END AS type
  FROM places),
seen AS (SELECT path, type, min(context_date) AS first_day, max(context_date) AS last_day, count(*)::BIGINT AS elements FROM typed GROUP BY ALL)
SELECT *, CASE WHEN first_day = min(first_day) OVER () THEN NULL
               WHEN min(first_day) OVER (PARTITION BY path) < first_day THEN 'new_type' ELSE 'new_path' END AS change
FROM seen
"""
