"""Hours with far more or far fewer messages than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.functions.timefns import epoch_to_timestamp

HOUR, HOURS_A_WEEK = 3600, 168


def unusual_hours(messages: DataFrame, k: float = 5) -> DataFrame:
    """Every hour from the first message to the last, compared with the same hour of other weeks.

    ``expected`` is the median of those hours and ``spread`` the median
    distance from it, at least 1, so a few floods or outages don't shift what
    is usual. An hour more than ``k`` spreads away is 'high' or 'low'. Stored
    copies of a message count once, at the earliest send time. Rows without a
    chat, message id or send time are left out.
    """
    sent = messages.where("chat_id IS NOT NULL AND message_id IS NOT NULL AND date IS NOT NULL")
    once = sent.groupBy("chat_id", "message_id").agg(F.min("date").alias("date"))
    hour = F.floor((F.col("date") - F.pmod("date", F.lit(HOUR))) / HOUR)
    counted = once.groupBy(hour.alias("n")).agg(F.count(F.lit(1)).alias("messages"))
    grid = counted.agg(F.min("n").alias("first"), F.max("n").alias("last")).where("first IS NOT NULL")
    hours = grid.select(F.explode(F.sequence("first", "last")).alias("n")).join(counted, "n", "left")
    filled = hours.select("n", F.pmod("n", F.lit(HOURS_A_WEEK)).alias("peers"), F.coalesce("messages", F.lit(0)).alias("messages"))

    # One row for each hour of the week, 168 at most.
    usual = filled.groupBy("peers").agg(F.median("messages").alias("expected"))
    near = filled.join(F.broadcast(usual), "peers")
    away = near.groupBy("peers").agg(F.greatest(F.median(F.abs(F.col("messages") - F.col("expected"))), F.lit(1.0)).alias("spread"))
    judged = near.join(F.broadcast(away), "peers")
    limit = F.col("spread") * k
    unusual = F.when(F.col("messages") > F.col("expected") + limit, "high").when(F.col("messages") < F.col("expected") - limit, "low")
    return judged.select(epoch_to_timestamp(F.col("n") * HOUR).alias("hour"), "messages", "expected", "spread", unusual.alias("unusual"))


# The same result in DuckDB over ``messages``.
UNUSUAL_HOURS_SQL = """
WITH once AS (
  SELECT min(date) AS date FROM messages
  WHERE chat_id IS NOT NULL AND message_id IS NOT NULL AND date IS NOT NULL GROUP BY chat_id, message_id),
counted AS (SELECT date_trunc('hour', epoch_ms(date * 1000)) AS hour, count(*) AS n FROM once GROUP BY 1),
hours AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM counted),
filled AS (SELECT hour, coalesce(n, 0)::BIGINT AS messages, isodow(hour) AS d, hour(hour) AS h FROM hours LEFT JOIN counted USING (hour)),
usual AS (SELECT *, median(messages) OVER (PARTITION BY d, h) AS expected FROM filled),
judged AS (SELECT *, greatest(median(abs(messages - expected)) OVER (PARTITION BY d, h), 1) AS spread FROM usual)
SELECT hour, messages, expected, spread,
       CASE WHEN messages > expected + 5 * spread THEN 'high' WHEN messages < expected - 5 * spread THEN 'low' END AS unusual
FROM judged
"""
