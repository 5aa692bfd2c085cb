"""Bot commands: how often each is used, and how soon a bot answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMMAND = r"^(/[A-Za-z0-9_]+)(?=@|(?U:\s)|\z)"
WAIT = 600
"""Seconds within which a bot's message counts as the answer."""


def command_answers(messages: DataFrame, wait: int = WAIT) -> DataFrame:
    """Uses of each command, those answered, and the median seconds to the answer.

    The answer is the earliest message of a bot in the same chat that has a
    greater message id and was sent from the command's time to ``wait`` seconds
    later. One bot message can answer several commands.

    Of the bots' messages in one second only the greatest id matters, so what
    bots say in a chat within one slot of ``wait`` seconds fits a short array,
    and a command meets two such arrays instead of every bot message near it.
    """
    sent = messages.where("chat_id IS NOT NULL AND message_id IS NOT NULL AND date IS NOT NULL")
    by_bot = F.coalesce("user_is_bot", "is_bot", F.lit(False))
    size = max(wait, 1)
    slot = lambda at: F.col(at) - F.pmod(at, F.lit(size))

    command = F.lower(F.regexp_extract("text", COMMAND, 1))
    asked = sent.where(~by_bot).select("chat_id", "message_id", "date", command.alias("command")).where("command <> ''").distinct()
    seconds = sent.where(by_bot).groupBy("chat_id", "date").agg(F.max("message_id").alias("top"))
    said = seconds.groupBy("chat_id", slot("date").alias("slot")).agg(F.collect_list(F.struct("date", "top")).alias("said"))

    near = asked.withColumn("slot", F.explode(F.array(slot("date"), slot("date") + size))).join(said, ["chat_id", "slot"], "left")
    answers = F.filter("said", lambda b: b["date"].between(F.col("date"), F.col("date") + wait) & (b["top"] > F.col("message_id")))
    first = near.withColumn("answer", F.array_min(F.transform(answers, lambda b: b["date"])))
    waited = first.groupBy("chat_id", "message_id", "date", "command").agg((F.min("answer") - F.col("date")).alias("seconds"))
    return waited.groupBy("command").agg(
        F.count(F.lit(1)).alias("uses"), F.count("seconds").alias("answered"), F.median("seconds").alias("median_seconds")
    )


# The same result in DuckDB over ``messages``.
COMMAND_ANSWERS_SQL = rf"""
WITH sent AS (
  SELECT chat_id, message_id, date, text, coalesce(user_is_bot, is_bot, false) AS bot FROM messages
  WHERE chat_id IS NOT NULL AND message_id IS NOT NULL AND date IS NOT NULL),
asked AS (
  SELECT DISTINCT chat_id, message_id, date, lower(regexp_extract(text, '^(/[A-Za-z0-9_]+)(@|\s|$)', 1)) AS command
  FROM sent WHERE NOT bot AND regexp_matches(text, '^(/[A-Za-z0-9_]+)(@|\s|$)')),
waited AS (
  SELECT a.*, (SELECT min(b.date) FROM sent b WHERE b.bot AND b.chat_id = a.chat_id AND b.message_id > a.message_id
               AND b.date BETWEEN a.date AND a.date + {WAIT}) - a.date AS seconds
  FROM asked a)
SELECT command, count(*)::BIGINT AS uses, count(seconds)::BIGINT AS answered, median(seconds) AS median_seconds
FROM waited GROUP BY command
"""
