"""What was known of each message at any past instant.

Two times matter: when a message was sent or edited, and when a poll brought
that version in. Versions arrive late and out of order, so the newest version
known at an instant isn't the last one that arrived.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.operators.timeline import best_before, next_after

STATE = ["text", "date", "edit_date"]


def message_history(log: DataFrame) -> DataFrame:
    """One row per message and period in which its known state stayed the same.

    The newest of the versions known has the latest edit or send time, then
    the largest update id, then the largest capture id. Late versions older
    than the known one and repeated captures add no row; a state that comes
    back does. ``known_to`` is exclusive, and NULL for the state that holds.
    """
    key = ["chat_id", "message_id"]
    age = F.struct(F.coalesce("edit_date", "date").alias("changed"), "update_id", "capture_id", *STATE)
    versions = log.where("chat_id IS NOT NULL AND message_id IS NOT NULL").groupBy(*key, "captured_at").agg(F.max(age).alias("brought"))
    slots = versions.withColumn("day", F.to_date("captured_at"))
    place = (key, "day", "captured_at")

    known = best_before(slots, *place, F.col("brought"), "before").withColumn("now", F.greatest("before", "brought"))
    state = lambda version: F.struct(*(F.col(f"{version}.{c}") for c in STATE))
    changed = F.col("before").isNull() | ~state("before").eqNullSafe(state("now"))
    begun = known.select(*key, "day", "captured_at", "now", F.when(changed, F.col("captured_at")).alias("known_from"))
    periods = next_after(begun, *place, F.col("known_from"), "known_to").where("known_from IS NOT NULL")
    return periods.select(*key, "known_from", "known_to", *(F.col(f"now.{c}").alias(c) for c in STATE))


def messages_as_of(history: DataFrame, instant: datetime) -> DataFrame:
    """The messages as they were known at the instant, from their history."""
    at = F.lit(instant).cast("timestamp_ntz")
    held = (F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at))
    return history.where(held).select("chat_id", "message_id", *STATE)


# The same result in DuckDB over ``message_log``.
MESSAGE_HISTORY_SQL = """
WITH versions AS (
  SELECT *, row_number() OVER (PARTITION BY chat_id, message_id
                               ORDER BY coalesce(edit_date, date) NULLS FIRST, update_id NULLS FIRST, capture_id) AS age
  FROM message_log WHERE chat_id IS NOT NULL AND message_id IS NOT NULL),
instants AS (
  SELECT DISTINCT chat_id, message_id, captured_at,
         max(age) OVER (PARTITION BY chat_id, message_id ORDER BY captured_at
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS age
  FROM versions),
states AS (
  SELECT i.chat_id, i.message_id, i.captured_at AS known_from, v.text, v.date, v.edit_date
  FROM instants i JOIN versions v USING (chat_id, message_id, age)),
marked AS (
  SELECT *, row_number() OVER w = 1 OR lag(text) OVER w IS DISTINCT FROM text OR lag(date) OVER w IS DISTINCT FROM date
            OR lag(edit_date) OVER w IS DISTINCT FROM edit_date AS changed
  FROM states WINDOW w AS (PARTITION BY chat_id, message_id ORDER BY known_from))
SELECT chat_id, message_id, known_from, lead(known_from) OVER (PARTITION BY chat_id, message_id ORDER BY known_from) AS known_to,
       text, date, edit_date
FROM marked WHERE changed
"""
