"""Daily summaries of activity that answer any span of days without reading messages.

Each capture day keeps one row: its number of messages, a sketch of who wrote
and a sketch of how long the texts were. Sketches of several days merge, so a
sender active on several days counts once. Up to thousands of senders the
number is exact; beyond, its standard error is below 1%. The median's rank is
off by well under 1% of the texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions.textfns import text_length
from chatlake.sinks.parquet_sink import overwrite_days, replace_day

SENDERS, LENGTHS = 14, 1000
"""Precision of the sketches: two to that power senders are counted exactly; text lengths kept at each level."""
SUMMARY = "messages BIGINT, senders BINARY, lengths BINARY, texts BIGINT, context_date DATE"
SPANS = (1, 7, 28)


def store_summaries(messages: DataFrame, root: str, days: Iterable[date] | None = None) -> None:
    """Summarise every capture day, or only ``days`` whose rows have changed; others stay as stored.

    A day that has lost all its rows loses its summary.
    """
    if days is not None:
        days = sorted(set(days))
        messages = messages.where(F.col("context_date").isin(days))
    summaries = messages.groupBy("context_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.theta_sketch_agg("user_id", SENDERS).alias("senders"),
        F.kll_sketch_agg_bigint(text_length("text").cast("bigint"), LENGTHS).alias("lengths"),
        F.count("text").alias("texts"),
    )
    overwrite_days(summaries, root)
    if days:
        left = {r[0] for r in messages.select("context_date").distinct().collect()}
        for day in set(days) - left:
            replace_day(summaries, root, day)


def read_summaries(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(SUMMARY).parquet(root)


def active_senders(summaries: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """Messages, distinct senders and median text length up to each stored day, for spans of so many days.

    Days without a summary add nothing. The work grows with the calendar only.
    """
    days = summaries.select("context_date")
    span = F.explode(F.array(*(F.lit(n) for n in spans))).alias("days")
    reached = summaries.select("*", span).withColumn("day", F.explode(F.sequence("context_date", F.date_add("context_date", F.col("days") - 1))))
    merged = (
        reached.drop("context_date")
        .withColumnRenamed("day", "context_date")
        .join(days, "context_date", "left_semi")
        .groupBy("context_date", "days")
        .agg(F.sum("messages").alias("messages"), F.theta_union_agg("senders", SENDERS).alias("senders"),
             F.kll_merge_agg_bigint(F.when(F.col("texts") > 0, F.col("lengths")), LENGTHS).alias("lengths"), F.sum("texts").alias("texts"))
    )
    median = F.when(F.col("texts") > 0, F.kll_sketch_get_quantile_bigint("lengths", F.lit(0.5)))
    return merged.select("context_date", "days", "messages", F.theta_sketch_estimate("senders").cast("bigint").alias("senders"), median.cast("int").alias("median_length"))
