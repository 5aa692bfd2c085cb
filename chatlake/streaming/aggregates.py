"""Daily activity reports kept current as message rows stream in.

The aggregates are small whatever the table size (one row per capture day;
at most 24 * 7 * 53 + 1 rows per hour/weekday/week), so each micro-batch
emits the complete result, which becomes the newest version of a result table.
Readers always find a whole version; replaying a batch after a restart rewrites
the same one. The running counts live in the checkpointed state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlake.operators.reports import TIME_PARTS, send_time_parts
from chatlake.session import remove_dir

TWO_MINUTES = {"processingTime": "2 minutes"}
KEPT = 3
"""Versions of a result that a running query leaves for slow readers."""


def _start(agg: DataFrame, result_root: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    published: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = f"{result_root}/version={batch_id}"
        # One file appears at once. The shuffle before it lets the counts be kept by many tasks.
        batch.repartition(1).write.mode("overwrite").parquet(folder)
        published.append(folder)
        if len(published) > KEPT:
            remove_dir(batch.sparkSession, published.pop(0))

    return (
        agg.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or TWO_MINUTES))
        .start()
    )


def latest_result(spark: SparkSession, result_root: str) -> DataFrame:
    """The newest version of a result."""
    versions = spark.read.parquet(result_root)
    return versions.where(F.col("version") == versions.agg(F.max("version")).scalar()).drop("version")


def messages_per_day_counts(messages: DataFrame) -> DataFrame:
    return messages.groupBy("context_date").agg(F.count(F.lit(1)).alias("message_amount"))


def activity_by_hour_counts(messages: DataFrame) -> DataFrame:
    return send_time_parts(messages).groupBy(*TIME_PARTS).agg(F.count(F.lit(1)).alias("message_amount"))


def start_messages_per_day(messages: DataFrame, result_root: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Rows per capture day, republished after every micro-batch."""
    return _start(messages_per_day_counts(messages), result_root, checkpoint, trigger)


def start_activity_by_hour(messages: DataFrame, result_root: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Rows per (hour, ISO weekday, ISO week) of send time, republished per micro-batch."""
    return _start(activity_by_hour_counts(messages), result_root, checkpoint, trigger)
