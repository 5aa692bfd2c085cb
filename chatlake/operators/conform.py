"""Bringing the stored message files to the declared table schema.

The message files were written over time in two layouts. Old-layout rows
store the bot flag as ``is_bot`` and lack ``date`` and ``update_id``;
current-layout rows store ``user_is_bot``, ``date`` and ``update_id``. Both
carry the ETL wall clock (``timestamp``) and the file they came from
(``source_file``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.schemas import STORED_SCHEMA, TABLE_COLUMNS, TABLE_SCHEMA


def align(df: DataFrame, schema=STORED_SCHEMA) -> DataFrame:
    """Select ``schema``'s columns by name with casts; absent ones become typed NULLs."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def table_scan(stored: DataFrame) -> DataFrame:
    """The table columns exactly as stored; nothing is recovered from old columns."""
    return align(stored, TABLE_SCHEMA)


def conform_schema(stored: DataFrame) -> DataFrame:
    """Table columns with the bot flag recovered from the old ``is_bot`` column.

    ``date`` stays NULL where it was never stored; ``is_bot`` and
    ``timestamp`` are dropped.
    """
    rows = align(stored)
    return rows.withColumn(
        "user_is_bot", F.coalesce(F.col("user_is_bot"), F.col("is_bot"))
    ).select(*TABLE_COLUMNS)


# DuckDB statements of the table reads over a ``messages`` view.
TABLE_SCAN_SQL = """
SELECT message_id, user_id, user_is_bot, user_first_name, chat_id, chat_type, text, date, context_date
FROM messages
"""

CONFORMED_TABLE_SQL = """
SELECT message_id, user_id, coalesce(user_is_bot, is_bot) AS user_is_bot, user_first_name,
       chat_id, chat_type, text, date, context_date
FROM messages
"""

MESSAGE_AMOUNT_PER_DAY_SQL = (
    "SELECT context_date, count(*)::BIGINT AS message_amount FROM messages GROUP BY context_date"
)
