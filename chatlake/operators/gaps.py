"""Updates that polling never captured, seen as gaps in their consecutive ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.functions.jsonfns import json_leaf
from chatlake.operators.responses import RESPONSE_CHECKS_CTE, accepted_updates

BLOCK = 1_000_000
"""Neighbouring ids ordered by one task; only the ends of such blocks are ordered together."""


def update_gaps(responses: DataFrame, block: int = BLOCK) -> DataFrame:
    """Each gap in the captured update ids, with the first time its two ends were seen."""
    ids = accepted_updates(responses).select("captured_at", json_leaf("element", "$.update_id", "bigint").alias("id"))
    seen = ids.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("captured_at").alias("at"))
    placed = seen.select(F.struct("id", "at").alias("this"), F.floor((F.col("id") - F.pmod("id", F.lit(block))) / block).alias("block"))
    inside = placed.select("this", F.lead("this").over(Window.partitionBy("block").orderBy("this.id")).alias("next"))
    ends = placed.groupBy("block").agg(F.min("this").alias("low"), F.max("this").alias("high"))
    across = ends.select(F.col("high").alias("this"), F.lead("low").over(Window.orderBy("block")).alias("next"))
    missing = F.col("next.id") - F.col("this.id") - 1
    return inside.union(across).where(missing > 0).select(
        F.col("this.id").alias("after_id"),
        F.col("next.id").alias("before_id"),
        missing.alias("missing"),
        F.col("this.at").alias("after_seen"),
        F.col("next.at").alias("before_seen"),
    )


# The same result in DuckDB over ``poll_responses``.
UPDATE_GAPS_SQL = f"""
WITH {RESPONSE_CHECKS_CTE},
elements AS (
  SELECT captured_at, unnest(json_extract(b, '$.result[*]')) AS e
  FROM classified WHERE reason IS NULL AND json_type(b, '$.result') = 'ARRAY'),
seen AS (
  SELECT TRY_CAST(json_extract_string(e, '$.update_id') AS BIGINT) AS id, min(captured_at) AS seen_at
  FROM elements WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.update_id') IN ('UBIGINT', 'BIGINT') GROUP BY id),
pairs AS (SELECT id, seen_at, lead(id) OVER (ORDER BY id) AS next_id, lead(seen_at) OVER (ORDER BY id) AS next_at FROM seen)
SELECT id AS after_id, next_id AS before_id, next_id - id - 1 AS missing, seen_at AS after_seen, next_at AS before_seen
FROM pairs WHERE next_id - id > 1
"""
