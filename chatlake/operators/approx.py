"""Approximate dashboard aggregates for very large message tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.functions.textfns import text_length


def approx_active_users_per_day(messages: DataFrame, precision: int = 14) -> DataFrame:
    """Distinct non-NULL senders per capture day, estimated with theta sketches.

    One pass with a sketch of at most 2**precision hashes per day replaces the
    shuffle of every distinct (day, user) pair. A day with fewer senders than
    that is counted exactly; beyond, the standard error is below 1%.
    """
    sketch = F.theta_sketch_agg("user_id", precision)
    return messages.groupBy("context_date").agg(
        F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("active_users")
    )


def approx_text_length_quantiles(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of text length per capture day.

    ``percentile_approx`` keeps a bounded quantile summary per day (relative
    rank error 1/accuracy) and returns lengths that occur in the data.
    """
    q = F.percentile_approx(text_length("text"), [0.5, 0.95], accuracy)
    return (
        messages.where(F.col("text").isNotNull())
        .groupBy("context_date")
        .agg(q.alias("q"))
        .select(
            "context_date",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p95"),
        )
    )
