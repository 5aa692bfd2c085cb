"""Removing repeated captures.

The bot endpoint is polled without an offset, so every poll returns the
updates it already returned, and the same update lands in many files and
days. ``first_capture`` keeps one copy per key: the copy that is smallest by
an ordering key. It is one aggregation of ``min(struct(order..., row...))``
instead of a ``row_number`` window: the partial aggregate collapses each
key's copies inside every map task before the shuffle, so a hot key (one
update captured in a third of all files) ships one row per task instead of
all its copies to a single sorter. Rows whose key is NULL are told apart by
other columns in the same pass, so the input is read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.schemas import TABLE_COLUMNS


def first_capture(df: DataFrame, key: str, order: Sequence[str], apart: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the copy smallest by ``order``.

    Rows without a key are copies of each other only if they agree in the
    columns ``apart``, by default those of ``order``. Ties in ``order`` are
    broken by the remaining columns, so the result is deterministic. Output
    columns are ``df.columns`` in their order.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*order, *rest)
    own = F.when(F.col(key).isNull(), F.struct(*(apart or order)))
    firsts = df.groupBy(key, own.alias("_own")).agg(F.min(packed).alias("_first"))
    return firsts.select(*(F.col(c) if c == key else F.col(f"_first.{c}").alias(c) for c in df.columns))


def dedup_updates(flat: DataFrame) -> DataFrame:
    """First capture of each update among flattened raw rows.

    The first capture is the copy with the smallest (context_date, file_key,
    position); rows without an update_id all pass through.
    """
    return first_capture(flat, "update_id", ["context_date", "file_key", "position"])


def dedup_messages_table(stored: DataFrame) -> DataFrame:
    """Remove repeated captures from the stored message table.

    Current-layout rows (update_id set) keep one row per update_id: the one
    with the smallest (context_date, source_file, timestamp). Old-layout rows
    carry no update id; exact copies of them, ignoring the lineage columns
    source_file and timestamp, collapse to one. Output: the table columns.
    """
    lineage = ["context_date", "source_file", "timestamp"]
    content = [c for c in stored.columns if c not in ("source_file", "timestamp")]
    return first_capture(stored, "update_id", lineage, content).select(*TABLE_COLUMNS)


def dedup_messages_per_day(stored: DataFrame) -> DataFrame:
    """Rows per capture day that :func:`dedup_messages_table` keeps, found from their days and ids alone.

    Only rows without an update id are compared by their contents.
    """
    content = [c for c in stored.columns if c not in ("source_file", "timestamp")]
    own = F.when(F.col("update_id").isNull(), F.struct(*content))
    firsts = stored.groupBy("update_id", own.alias("own")).agg(F.min("context_date").alias("context_date"))
    return firsts.groupBy("context_date").agg(F.count(F.lit(1)).alias("message_amount"))


# DuckDB statement of the deduplicated message table over a ``messages`` view.
# Copies tied on (context_date, source_file, timestamp) are told apart by the
# remaining columns, NULL first, as the struct ordering of first_capture does.
DEDUP_MESSAGES_TABLE_SQL = """
WITH with_id AS (
  SELECT * FROM messages WHERE update_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY update_id
          ORDER BY context_date, source_file, timestamp, message_id NULLS FIRST, user_id NULLS FIRST,
                   user_is_bot NULLS FIRST, user_first_name NULLS FIRST, chat_id NULLS FIRST,
                   chat_type NULLS FIRST, text NULLS FIRST, date NULLS FIRST, is_bot NULLS FIRST) = 1),
without_id AS (
  SELECT DISTINCT message_id, user_id, user_is_bot, user_first_name, chat_id, chat_type, text,
         date, context_date, update_id, is_bot
  FROM messages WHERE update_id IS NULL)
SELECT message_id, user_id, user_is_bot, user_first_name, chat_id, chat_type, text, date, context_date
FROM with_id
UNION ALL
SELECT message_id, user_id, user_is_bot, user_first_name, chat_id, chat_type, text, date, context_date
FROM without_id
"""

DEDUP_MESSAGES_PER_DAY_SQL = (
    "SELECT context_date, count(*)::BIGINT AS message_amount FROM ("
    + DEDUP_MESSAGES_TABLE_SQL
    + ") GROUP BY context_date"
)
