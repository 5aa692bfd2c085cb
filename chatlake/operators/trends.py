"""Words that people have begun to use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*"
"""A letter or digit, and the letters, combining marks and digits that follow."""


def trending_words(messages: DataFrame, top: int = 20) -> DataFrame:
    """For each week but the first, the words that gained the most senders since the week before.

    A sender counts once for a word and week, however often they used it.
    Weeks run from Monday to Sunday and are taken from the capture day. Words
    are compared in lower case.
    """
    said = messages.where("user_id IS NOT NULL AND text IS NOT NULL").select("user_id", "text", F.trunc("context_date", "week").alias("week"))
    words = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lower))
    used = said.select("week", "user_id", F.explode(words).alias("word")).distinct()
    senders = used.groupBy("week", "word").agg(F.count(F.lit(1)).alias("n"))

    # Each week's count also stands beside the next week's, as the number before it.
    times = F.explode(F.array(F.struct(F.lit(0).alias("days"), F.col("n").alias("now"), F.lit(0).cast("long").alias("before")),
                              F.struct(F.lit(7).alias("days"), F.lit(0).cast("long").alias("now"), F.col("n").alias("before"))))
    beside = senders.select("week", "word", times.alias("t")).groupBy(F.date_add("week", F.col("t.days")).alias("week"), "word").agg(
        F.sum("t.now").alias("senders"), F.sum("t.before").alias("senders_before")
    )
    gained = beside.where((F.col("senders") > F.col("senders_before")) & (F.col("week") > said.agg(F.min("week")).scalar()))
    order = Window.partitionBy("week").orderBy(F.desc(F.col("senders") - F.col("senders_before")), F.desc("senders"), "word")
    return gained.withColumn("place", F.row_number().over(order)).where(F.col("place") <= top).select("week", "place", "word", "senders", "senders_before")


# The same result in DuckDB over ``messages``.
TRENDING_WORDS_SQL = rf"""
WITH said AS (
  SELECT user_id, text, CAST(date_trunc('week', context_date) AS DATE) AS week FROM messages
  WHERE user_id IS NOT NULL AND text IS NOT NULL),
used AS (SELECT DISTINCT week, user_id, lower(unnest(regexp_extract_all(text, '{WORD}'))) AS word FROM said),
counted AS (SELECT week, word, count(*) AS n FROM used GROUP BY ALL),
gained AS (
  SELECT c.week, c.word, c.n AS senders, coalesce(b.n, 0) AS senders_before
  FROM counted c LEFT JOIN counted b ON b.word = c.word AND b.week = c.week - 7
  WHERE c.week > (SELECT min(week) FROM said) AND c.n > coalesce(b.n, 0))
SELECT week, row_number() OVER (PARTITION BY week ORDER BY senders - senders_before DESC, senders DESC, word)::INTEGER AS place,
       word, senders::BIGINT AS senders, senders_before::BIGINT AS senders_before
FROM gained QUALIFY place <= 20
"""
