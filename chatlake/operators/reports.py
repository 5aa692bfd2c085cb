"""The activity reports over the message table.

Each report is one hash aggregation (partial aggregate map-side, one
shuffle on the grouping key) followed by the ordering the report promises.
Every row counts, including repeated captures and all-NULL rows of
non-message updates; NULL keys form their own groups and names are compared
exactly, so a user renamed during a day gets one row per name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.functions.textfns import round_half_up, text_length
from chatlake.functions.timefns import (
    epoch_to_timestamp,
    hour_of_day,
    iso_week,
    iso_weekday,
    whole_seconds,
)
from chatlake.schemas import TABLE_COLUMNS

USER_DAY_KEYS = ["user_id", "user_first_name", "context_date"]
TIME_PARTS = ["parsed_date_hour", "parsed_date_weekday", "parsed_date_weeknum"]


def messages_per_day(messages: DataFrame) -> DataFrame:
    """Rows per capture day, newest day first."""
    return (
        messages.groupBy("context_date")
        .agg(F.count(F.lit(1)).alias("message_amount"))
        .orderBy(F.desc_nulls_last("context_date"))
    )


def messages_per_user_day(messages: DataFrame) -> DataFrame:
    """Rows per (user_id, user_first_name, context_date), newest day first."""
    return (
        messages.groupBy(*USER_DAY_KEYS)
        .agg(F.count(F.lit(1)).alias("message_amount"))
        .orderBy(F.desc_nulls_last("context_date"))
    )


def avg_length_per_user_day(messages: DataFrame) -> DataFrame:
    """Mean code-point length of non-NULL text per user and day, rounded half up.

    Empty text counts 0; a group without text gets NULL.
    """
    return (
        messages.groupBy(*USER_DAY_KEYS)
        .agg(round_half_up(F.avg(text_length("text"))).alias("average_message_length"))
        .orderBy(F.desc_nulls_last("context_date"))
    )


def derived_time_columns(messages: DataFrame) -> DataFrame:
    """Add parsed_date (send time, whole seconds, UTC) and its hour, ISO weekday
    and ISO week; a NULL date gives NULL parts."""
    return messages.withColumn(
        "parsed_date", whole_seconds(epoch_to_timestamp("date"))
    ).withColumns(
        {
            "parsed_date_hour": hour_of_day("parsed_date"),
            "parsed_date_weekday": iso_weekday("parsed_date"),
            "parsed_date_weeknum": iso_week("parsed_date"),
        }
    )


def send_time_parts(messages: DataFrame) -> DataFrame:
    # The send time is already whole seconds, so the report skips the
    # format-and-parse round trip that derived_time_columns shows.
    t = epoch_to_timestamp("date")
    return messages.select(
        hour_of_day(t).alias("parsed_date_hour"),
        iso_weekday(t).alias("parsed_date_weekday"),
        iso_week(t).alias("parsed_date_weeknum"),
    )


def sender_activity(messages: DataFrame) -> DataFrame:
    """Message count and mean text length per sender, sender name and capture day, in one pass."""
    return messages.groupBy("user_id", "user_first_name", "context_date").agg(
        F.count(F.lit(1)).alias("message_amount"),
        round_half_up(F.avg(text_length("text"))).alias("average_message_length"),
    )


def messages_per_hour_weekday_week(messages: DataFrame) -> DataFrame:
    """Rows per (hour, ISO weekday, ISO week) of the send time, ordered by week
    then weekday, NULLs last. Weeks of different years share a group."""
    return (
        send_time_parts(messages)
        .groupBy(*TIME_PARTS)
        .agg(F.count(F.lit(1)).alias("message_amount"))
        .orderBy(
            F.asc_nulls_last("parsed_date_weeknum"),
            F.asc_nulls_last("parsed_date_weekday"),
        )
    )


def preview(messages: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the table with all its columns."""
    return messages.select(*TABLE_COLUMNS).limit(n)


def sort_day_desc(per_user_day: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Newest capture day first, with the 1-based dense rank of the day.

    A rank window without a partition key would pull every report row into
    one task. Only the distinct days need ranking: there is one per calendar
    day, so the ranked list stays a few thousand rows at most and is
    broadcast back onto the report. ``days`` (a frame with a context_date
    column, such as the message table) lets the days come from a one-column
    read instead of a second pass over the report.
    """
    source = days if days is not None else per_user_day
    distinct_days = source.select("context_date").distinct()
    ranked = distinct_days.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc_nulls_last("context_date")))
    )
    return (
        per_user_day.join(F.broadcast(ranked), on=per_user_day["context_date"].eqNullSafe(ranked["context_date"]))
        .select(per_user_day["*"], ranked["rank"])
        .orderBy("rank")
    )


def sort_week_weekday(per_time: DataFrame) -> DataFrame:
    """Week then weekday ascending, NULLs last, hour as tie-breaker, with the
    1-based position in that order.

    The input has one row per (hour, weekday, week): at most 24 * 7 * 53 + 1
    rows whatever the table size, so a global window is safe here.
    """
    order = [
        F.asc_nulls_last("parsed_date_weeknum"),
        F.asc_nulls_last("parsed_date_weekday"),
        F.asc_nulls_last("parsed_date_hour"),
    ]
    w = Window.orderBy(*order)
    return per_time.withColumn("sort_position", F.row_number().over(w)).orderBy("sort_position")


def messages_only_per_day(messages: DataFrame) -> DataFrame:
    """Rows with a message_id per capture day; non-message updates left out."""
    return (
        messages.where(F.col("message_id").isNotNull())
        .groupBy("context_date")
        .agg(F.count(F.lit(1)).alias("message_amount"))
    )


def mean_length_per_day(messages: DataFrame) -> DataFrame:
    """Mean code-point text length per capture day and its half-up rounding."""
    return (
        messages.groupBy("context_date")
        .agg(F.avg(text_length("text")).alias("mean_length"))
        .withColumn("rounded", round_half_up("mean_length"))
    )


def text_lengths(messages: DataFrame) -> DataFrame:
    return messages.select("text", text_length("text").alias("text_length"))


def send_times(messages: DataFrame) -> DataFrame:
    return messages.select(
        "message_id", "chat_id", "date", epoch_to_timestamp("date").alias("sent_at")
    )


# DuckDB statements of the same reports over a ``messages`` view, used as
# independent checks. The send time is ``epoch_ms(date * 1000)`` (UTC,
# zone-less); ``isodow`` and ``week`` are the ISO weekday and week.
MESSAGES_PER_DAY_SQL = """
SELECT context_date, count(*)::BIGINT AS message_amount
FROM messages GROUP BY context_date ORDER BY context_date DESC
"""

MESSAGES_PER_USER_DAY_SQL = """
SELECT user_id, user_first_name, context_date, count(*)::BIGINT AS message_amount
FROM messages GROUP BY user_id, user_first_name, context_date ORDER BY context_date DESC
"""

AVG_LENGTH_PER_USER_DAY_SQL = """
SELECT user_id, user_first_name, context_date,
       CAST(round(avg(length(text))) AS INTEGER) AS average_message_length
FROM messages GROUP BY user_id, user_first_name, context_date ORDER BY context_date DESC
"""

MESSAGES_PER_HOUR_WEEKDAY_WEEK_SQL = """
WITH t AS (SELECT epoch_ms(date * 1000) AS ts FROM messages)
SELECT CAST(hour(ts) AS INTEGER) AS parsed_date_hour,
       CAST(isodow(ts) AS INTEGER) AS parsed_date_weekday,
       CAST(week(ts) AS INTEGER) AS parsed_date_weeknum,
       count(*)::BIGINT AS message_amount
FROM t GROUP BY 1, 2, 3 ORDER BY 3 NULLS LAST, 2 NULLS LAST
"""

SORT_WEEK_WEEKDAY_SQL = """
WITH t AS (SELECT epoch_ms(date * 1000) AS ts FROM messages),
g AS (
  SELECT CAST(hour(ts) AS INTEGER) AS parsed_date_hour,
         CAST(isodow(ts) AS INTEGER) AS parsed_date_weekday,
         CAST(week(ts) AS INTEGER) AS parsed_date_weeknum,
         count(*)::BIGINT AS message_amount
  FROM t GROUP BY 1, 2, 3)
SELECT *, CAST(row_number() OVER (ORDER BY parsed_date_weeknum NULLS LAST,
        parsed_date_weekday NULLS LAST, parsed_date_hour NULLS LAST) AS INTEGER) AS sort_position
FROM g
"""

SORT_DAY_DESC_SQL = """
WITH g AS (
  SELECT user_id, user_first_name, context_date, count(*)::BIGINT AS message_amount
  FROM messages GROUP BY user_id, user_first_name, context_date)
SELECT *, CAST(dense_rank() OVER (ORDER BY context_date DESC NULLS LAST) AS INTEGER) AS rank FROM g
"""

DERIVED_TIME_COLUMNS_SQL = """
WITH t AS (SELECT *, epoch_ms(date * 1000) AS parsed_date FROM messages)
SELECT message_id, chat_id, context_date, date, parsed_date,
       CAST(hour(parsed_date) AS INTEGER) AS parsed_date_hour,
       CAST(isodow(parsed_date) AS INTEGER) AS parsed_date_weekday,
       CAST(week(parsed_date) AS INTEGER) AS parsed_date_weeknum
FROM t
"""

MESSAGES_ONLY_PER_DAY_SQL = """
SELECT context_date, count(*)::BIGINT AS message_amount
FROM messages WHERE message_id IS NOT NULL GROUP BY context_date
"""

MEAN_LENGTH_PER_DAY_SQL = """
SELECT context_date, avg(length(text)) AS mean_length,
       CAST(round(avg(length(text))) AS INTEGER) AS rounded
FROM messages GROUP BY context_date
"""

TEXT_LENGTH_SQL = "SELECT text, CAST(length(text) AS INTEGER) AS text_length FROM messages"

SEND_TIMES_SQL = "SELECT message_id, chat_id, date, epoch_ms(date * 1000) AS sent_at FROM messages"

WHOLE_SECOND_SEND_TIMES_SQL = "SELECT date, epoch_ms(date * 1000) AS sent_at FROM messages"

HOUR_OF_DAY_SQL = "SELECT date, CAST(hour(epoch_ms(date * 1000)) AS INTEGER) AS hour FROM messages"

ISO_WEEKDAY_SQL = "SELECT date, CAST(isodow(epoch_ms(date * 1000)) AS INTEGER) AS weekday FROM messages"

ISO_WEEK_SQL = "SELECT date, CAST(week(epoch_ms(date * 1000)) AS INTEGER) AS weeknum FROM messages"

STRINGIFIED_USER_DAY_SQL = """
SELECT coalesce(CAST(user_id AS VARCHAR), '') AS user_id,
       coalesce(user_first_name, '') AS user_first_name,
       coalesce(CAST(context_date AS VARCHAR), '') AS context_date,
       CAST(count(*) AS VARCHAR) AS message_amount
FROM messages GROUP BY messages.user_id, messages.user_first_name, messages.context_date
"""
