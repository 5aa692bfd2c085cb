"""Activity at several levels in one pass: all chats, each type of chat and each chat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = {"all": [], "type": ["chat_type"], "chat": ["chat_type", "chat_id"]}
"""Each level with the columns that it groups by."""


def activity_totals(messages: DataFrame) -> DataFrame:
    """Messages and distinct senders of every level, for each capture day and over all days.

    ``level`` and ``all_days`` tell a total from a group whose own value is
    NULL. Every stored row counts, repeated ones included. Rows are first added
    up per chat, day and sender, so the levels share one small input.
    """
    columns = ["context_date", "chat_type", "chat_id"]
    spoken = messages.groupBy(*columns, "user_id").agg(F.count(F.lit(1)).alias("n"))
    sets = [[*day, *by] for by in LEVELS.values() for day in ([], ["context_date"])]
    # Bits from the left: 1 if the day, the type or the chat is not grouped by.
    left_out = F.grouping_id()
    level = F.when(left_out.bitwiseAND(F.lit(1)) == 0, "chat").when(left_out.bitwiseAND(F.lit(2)) == 0, "type").otherwise("all")
    return (
        spoken.groupingSets([[F.col(c) for c in x] for x in sets], *columns)
        .agg(level.alias("level"), (left_out >= 4).alias("all_days"), F.sum("n").alias("message_amount"), F.count_distinct("user_id").alias("senders"))
        .select("level", "all_days", *columns, "message_amount", "senders")
    )


# The same result in DuckDB over ``messages``, each level by an aggregation of its own.
ACTIVITY_TOTALS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{level}' AS level, {all_days} AS all_days, {"NULL" if all_days else "context_date"} AS context_date,
       {"chat_type" if "chat_type" in by else "NULL"} AS chat_type, {"chat_id" if "chat_id" in by else "NULL"} AS chat_id,
       count(*)::BIGINT AS message_amount, count(DISTINCT user_id)::BIGINT AS senders
FROM messages GROUP BY {", ".join(["1", *by, *([] if all_days else ["context_date"])])}"""
    for level, by in LEVELS.items()
    for all_days in (True, False)
)
