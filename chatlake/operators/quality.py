"""Data-quality views of the stored message table and the raw zone.

They size the damage of polling without an offset (repeats within and
across days, days written by several runs), track renames and capture lag,
and find raw files that landed after their day's ETL had run. All are
multi-level hash aggregations: each pre-aggregates on the finest key before
rolling up, so hot keys are collapsed map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.functions.timefns import capture_date, epoch_to_timestamp
from chatlake.schemas import CAPTURE_OFFSET


def duplicate_capture_stats(messages: DataFrame) -> DataFrame:
    """Per day, among rows with an update id: rows, distinct updates, repeats, files."""
    return (
        messages.where(F.col("update_id").isNotNull())
        .groupBy("context_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("update_id").alias("distinct_updates"),
            F.count_distinct("source_file").alias("files"),
        )
        .select(
            "context_date",
            "rows",
            "distinct_updates",
            (F.col("rows") - F.col("distinct_updates")).alias("repeats"),
            "files",
        )
    )


def cross_day_duplicates(messages: DataFrame) -> DataFrame:
    """Updates stored under two or more capture days."""
    per_day = (
        messages.where(F.col("update_id").isNotNull())
        .groupBy("update_id", "context_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_day.groupBy("update_id")
        .agg(
            F.min("context_date").alias("first_day"),
            F.max("context_date").alias("last_day"),
            F.count("context_date").cast("int").alias("days"),
            F.sum("n").cast("bigint").alias("copies"),
        )
        .where(F.col("days") >= 2)
    )


def rerun_days(messages: DataFrame) -> DataFrame:
    """Capture days written by two or more ETL runs (distinct source files)."""
    per_file = messages.groupBy("context_date", "source_file").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.groupBy("context_date")
        .agg(
            F.count("source_file").cast("int").alias("files"),
            F.sum("n").cast("bigint").alias("rows"),
            F.max("n").alias("largest_file_rows"),
        )
        .where(F.col("files") >= 2)
    )


def user_renames(messages: DataFrame) -> DataFrame:
    """Senders seen under two or more distinct names.

    ``names`` is the sorted distinct list; ``first_name_seen`` is the name
    of the row with the smallest context_date, then date (NULL last), then
    name. Rows are first reduced to one per (user, name), so a prolific
    sender never brings more than its few names to the final step.
    """
    first_key = F.struct(
        F.col("context_date"), F.col("date").isNull().alias("no_date"), F.col("date")
    )
    per_name = (
        messages.where(F.col("user_id").isNotNull() & F.col("user_first_name").isNotNull())
        .groupBy("user_id", "user_first_name")
        .agg(F.min(first_key).alias("k"))
    )
    return (
        per_name.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.array_sort(F.collect_list("user_first_name")).alias("names"),
            F.min(
                F.struct(
                    F.col("k.context_date"), F.col("k.no_date"), F.col("k.date"), F.col("user_first_name")
                )
            ).alias("first"),
        )
        .where(F.col("n") >= 2)
        .select("user_id", "names", F.col("first.user_first_name").alias("first_name_seen"))
    )


def capture_lag_per_day(messages: DataFrame, offset: str = CAPTURE_OFFSET) -> DataFrame:
    """Per capture day: dated messages, those sent on an earlier day, and the largest lag."""
    dated = messages.where(F.col("date").isNotNull()).select(
        "context_date", capture_date(epoch_to_timestamp("date"), offset).alias("send_day")
    )
    lag = F.datediff("context_date", "send_day")
    late = F.col("send_day") < F.col("context_date")
    return dated.groupBy("context_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(late).alias("late"),
        F.coalesce(F.max(F.when(late, lag)), F.lit(0)).cast("int").alias("max_lag_days"),
    )


def late_raw_files(raw: DataFrame, grace_hours: int = 24) -> DataFrame:
    """Raw files written after the end of their capture day plus a grace period.

    A capture day ends at midnight UTC-03:00, that is 03:00 UTC of the next
    day. ``late_by`` is the excess in whole seconds, rounded down.
    """
    day_end_utc = F.timestamp_add(
        "HOUR", F.lit(3 + grace_hours), F.date_add("context_date", 1).cast("timestamp_ntz")
    )
    return raw.where(F.col("modified_at") > day_end_utc).select(
        "file_key",
        "context_date",
        "modified_at",
        F.timestamp_diff("SECOND", day_end_utc, F.col("modified_at")).alias("late_by"),
    )


# DuckDB statements of the same views over ``messages`` and ``raw_files``.
DUPLICATE_CAPTURE_STATS_SQL = """
SELECT context_date, count(*)::BIGINT AS rows, count(DISTINCT update_id)::BIGINT AS distinct_updates,
       (count(*) - count(DISTINCT update_id))::BIGINT AS repeats,
       count(DISTINCT source_file)::BIGINT AS files
FROM messages WHERE update_id IS NOT NULL GROUP BY context_date
"""

CROSS_DAY_DUPLICATES_SQL = """
SELECT update_id, min(context_date) AS first_day, max(context_date) AS last_day,
       CAST(count(DISTINCT context_date) AS INTEGER) AS days, count(*)::BIGINT AS copies
FROM messages WHERE update_id IS NOT NULL GROUP BY update_id HAVING count(DISTINCT context_date) >= 2
"""

RERUN_DAYS_SQL = """
WITH f AS (SELECT context_date, source_file, count(*) AS n FROM messages GROUP BY 1, 2)
SELECT context_date, CAST(count(*) AS INTEGER) AS files, sum(n)::BIGINT AS rows,
       max(n)::BIGINT AS largest_file_rows
FROM f GROUP BY context_date HAVING count(*) >= 2
"""

USER_RENAMES_SQL = """
WITH r AS (SELECT * FROM messages WHERE user_id IS NOT NULL AND user_first_name IS NOT NULL)
SELECT user_id, list_sort(list(DISTINCT user_first_name)) AS names,
       arg_min(user_first_name, (context_date, date IS NULL, date, user_first_name)) AS first_name_seen
FROM r GROUP BY user_id HAVING count(DISTINCT user_first_name) >= 2
"""

CAPTURE_LAG_PER_DAY_SQL = """
WITH d AS (
  SELECT context_date, CAST(epoch_ms(date * 1000) - INTERVAL 3 HOUR AS DATE) AS send_day
  FROM messages WHERE date IS NOT NULL)
SELECT context_date, count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE send_day < context_date)::BIGINT AS late,
       CAST(coalesce(max(context_date - send_day) FILTER (WHERE send_day < context_date), 0) AS INTEGER)
         AS max_lag_days
FROM d GROUP BY context_date
"""

LATE_RAW_FILES_SQL = """
SELECT file_key, context_date, modified_at,
       CAST(floor(epoch(modified_at) - epoch(CAST(context_date + 1 AS TIMESTAMP) + INTERVAL 27 HOUR)) AS BIGINT)
         AS late_by
FROM raw_files
WHERE modified_at > CAST(context_date + 1 AS TIMESTAMP) + INTERVAL 27 HOUR
"""
