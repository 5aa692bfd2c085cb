"""Messages as they stand now: edits applied, channel posts included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.functions.jsonfns import field, is_object, json_leaf
from chatlake.operators.envelopes import RAW_ELEMENTS_CTE, explode_updates, parse_files

# Keys of an update that hold a message, and whether it is an edit.
MESSAGE_KEYS = {"message": False, "edited_message": True, "channel_post": False, "edited_channel_post": True}


def message_versions(raw: DataFrame) -> DataFrame:
    """Every captured version of every message of the usable raw files.

    A version needs an integer ``message_id`` and a chat with an integer
    ``id``; its sender is absent or an object. Other updates are left out.
    """
    updates = explode_updates(parse_files(raw.select("file_key", "context_date", "content")))
    places = F.array(*(F.struct(F.lit(edit).alias("edited"), field("element", f"$.{key}").alias("m")) for key, edit in MESSAGE_KEYS.items()))
    found = updates.select(
        "file_key", "position", json_leaf("element", "$.update_id", "bigint").alias("update_id"), F.posexplode(places).alias("place", "version")
    ).select("file_key", "position", "update_id", "place", "version.edited", "version.m")
    sender = field("m", "$.from")
    return found.where(is_object("m") & (sender.isNull() | is_object(sender))).select(
        json_leaf("m", "$.chat.id", "bigint").alias("chat_id"),
        json_leaf("m", "$.message_id", "bigint").alias("message_id"),
        json_leaf("m", "$.chat.type", "string").alias("chat_type"),
        json_leaf("m", "$.from.id", "bigint").alias("user_id"),
        json_leaf("m", "$.from.first_name", "string").alias("user_first_name"),
        json_leaf("m", "$.text", "string").alias("text"),
        json_leaf("m", "$.date", "bigint").alias("date"),
        json_leaf("m", "$.edit_date", "bigint").alias("edit_date"),
        "edited", "update_id", "file_key", "position", "place",
    ).where("chat_id IS NOT NULL AND message_id IS NOT NULL")


def current_messages(raw: DataFrame) -> DataFrame:
    """One row per message, taken whole from its newest version, and its number of edits.

    The newest version has the latest edit or send time, then the largest
    update id, file key and position. An edit whose original was never
    captured still gives a row.
    """
    shown = ["chat_type", "user_id", "user_first_name", "text", "date", "edit_date"]
    age = F.struct(F.coalesce("edit_date", "date").alias("changed"), "update_id", "file_key", "position", "place", *shown)
    return (
        message_versions(raw)
        .groupBy("chat_id", "message_id")
        .agg(F.max(age).alias("newest"), F.count_distinct(F.when(F.col("edited"), F.col("update_id"))).alias("edits"))
        .select("chat_id", "message_id", *(f"newest.{c}" for c in shown), "edits")
    )


def _leaf(path: str, kind: str) -> str:
    types = "('UBIGINT', 'BIGINT')" if kind == "BIGINT" else "('VARCHAR')"
    return f"CASE WHEN json_type(m, '{path}') IN {types} THEN TRY_CAST(json_extract_string(m, '{path}') AS {kind}) END"


# The same result in DuckDB over ``raw_files``.
CURRENT_MESSAGES_SQL = f"""
WITH {RAW_ELEMENTS_CTE},
places AS ({" UNION ALL ".join(
    f"SELECT file_key, position, e, {edit} AS edited, json_extract(e, '$.{key}') AS m FROM elements WHERE json_type(e) = 'OBJECT'"
    for key, edit in MESSAGE_KEYS.items())}),
versions AS (
  SELECT {_leaf('$.chat.id', 'BIGINT')} AS chat_id, {_leaf('$.message_id', 'BIGINT')} AS message_id,
         {_leaf('$.chat.type', 'VARCHAR')} AS chat_type, {_leaf('$.from.id', 'BIGINT')} AS user_id,
         {_leaf('$.from.first_name', 'VARCHAR')} AS user_first_name, {_leaf('$.text', 'VARCHAR')} AS text,
         {_leaf('$.date', 'BIGINT')} AS date, {_leaf('$.edit_date', 'BIGINT')} AS edit_date, edited, file_key, position,
         CASE WHEN json_type(e, '$.update_id') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract_string(e, '$.update_id') AS BIGINT) END AS update_id
  FROM places WHERE json_type(m) = 'OBJECT' AND coalesce(json_type(m, '$.from'), 'OBJECT') = 'OBJECT'),
edits AS (
  SELECT chat_id, message_id, count(DISTINCT CASE WHEN edited THEN update_id END)::BIGINT AS edits FROM versions GROUP BY ALL)
SELECT chat_id, message_id, chat_type, user_id, user_first_name, text, date, edit_date, edits
FROM versions JOIN edits USING (chat_id, message_id)
QUALIFY row_number() OVER (PARTITION BY chat_id, message_id ORDER BY coalesce(edit_date, date) DESC NULLS LAST,
                           update_id DESC NULLS LAST, file_key DESC, position DESC) = 1
"""
