"""Senders' display names as they stood when each message was sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.functions.timefns import epoch_to_timestamp
from chatlake.operators.timeline import best_before, next_after

DAY = 86400


def sender_names(messages: DataFrame) -> DataFrame:
    """One row per sender and stretch of time under one name, with the messages sent in it.

    A name holds from the second it is recorded until a different one is; of
    several in one second the last in code-point order counts. Messages before
    the first recorded name belong to the first stretch. A message is counted
    once, whatever name its stored copies carry. Rows without a sender or a
    send time are left out, and so are senders who never had a name.
    """
    sent = messages.where("user_id IS NOT NULL AND date IS NOT NULL")
    once = sent.groupBy("user_id", "date", "chat_id", "message_id").agg(F.max("user_first_name").alias("name"))
    seconds = once.groupBy("user_id", "date").agg(F.max("name").alias("name"), F.count(F.lit(1)).alias("n"))
    slots = seconds.withColumn("slot", F.floor((F.col("date") - F.pmod("date", F.lit(DAY))) / DAY))
    place = (["user_id"], "slot", "date")

    named = F.when(F.col("name").isNotNull(), F.struct("date", "name"))
    known = best_before(slots, *place, named, "known")
    fresh = F.col("name").isNotNull() & ~F.col("name").eqNullSafe(F.col("known.name"))
    begun = known.withColumn("begins", F.when(fresh, F.col("date"))).drop("known")
    spans = next_after(best_before(begun, *place, F.col("begins"), "before"), *place, F.col("begins"), "after")
    since = F.coalesce("begins", "before")
    return (
        spans.withColumn("valid_from", F.coalesce(since, "after"))
        .where("valid_from IS NOT NULL")
        .groupBy("user_id", "valid_from")
        .agg(
            F.max(F.when(F.col("begins").isNotNull(), F.struct("name"))).alias("held"),
            F.max(F.when(since.isNotNull(), F.col("after"))).alias("valid_to"),
            F.sum("n").alias("messages"),
        )
        .select(
            "user_id",
            F.col("held.name").alias("user_first_name"),
            epoch_to_timestamp("valid_from").alias("valid_from"),
            epoch_to_timestamp("valid_to").alias("valid_to"),
            "messages",
        )
    )


# The same result in DuckDB over ``messages``.
SENDER_NAMES_SQL = """
WITH named AS (
  SELECT user_id, date, max(user_first_name) AS name FROM messages
  WHERE user_id IS NOT NULL AND date IS NOT NULL AND user_first_name IS NOT NULL GROUP BY ALL),
changes AS (
  SELECT *, lag(name) OVER (PARTITION BY user_id ORDER BY date) IS DISTINCT FROM name AS fresh FROM named),
stretches AS (
  SELECT user_id, name, date AS since, lead(date) OVER (PARTITION BY user_id ORDER BY date) AS upto,
         row_number() OVER (PARTITION BY user_id ORDER BY date) AS place
  FROM changes WHERE fresh),
sent AS (SELECT DISTINCT user_id, chat_id, message_id, date FROM messages WHERE user_id IS NOT NULL AND date IS NOT NULL)
SELECT s.user_id, s.name AS user_first_name, epoch_ms(s.since * 1000) AS valid_from, epoch_ms(s.upto * 1000) AS valid_to,
       count(*)::BIGINT AS messages
FROM stretches s JOIN sent m ON m.user_id = s.user_id AND (m.date >= s.since OR s.place = 1) AND (m.date < s.upto OR s.upto IS NULL)
GROUP BY ALL
"""
