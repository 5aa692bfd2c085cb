"""Raw-zone files: shape checks, update explosion and flattening.

A raw file holds one JSON envelope ``{"ok": ..., "result": [update, ...]}``.
A file is usable when its content is one JSON object with an array at
``result``; anything else is quarantined with a reason. Each element of a
usable file's ``result`` is one update. An update is kept when it is an
object whose ``message``, ``message.from`` and ``message.chat`` are each
absent or objects; an explicit ``null`` or a scalar there rejects it, while
its siblings stay. Kept updates are projected to flat message columns, and
a leaf of the wrong JSON type reads as NULL instead of failing the file.

Everything is a narrow projection or a ``posexplode``: a file is parsed
once, no step shuffles, and all of it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.functions.jsonfns import (
    JSON_BLANKS,
    array_elements,
    field,
    is_array,
    is_json_null,
    is_object,
    json_leaf,
    parse_document,
)

_UPDATE = "struct<update_id: variant, message: variant>"
_MESSAGE = "struct<message_id: variant, from: variant, chat: variant, date: variant, text: variant>"
_SENDER = "struct<id: variant, is_bot: variant, first_name: variant>"
_CHAT = "struct<id: variant, type: variant>"


def parse_files(raw: DataFrame, content: str = "content") -> DataFrame:
    """Add ``doc`` (valid, value) and the envelope shape columns to raw rows.

    Adds: parsed, top ('object' | 'array' | 'other'), ok, result
    (ARRAY<VARIANT> or NULL), n_result, usable, reason (NULL when usable).
    """
    parsed = raw.withColumn("_doc", parse_document(F.col(content)))
    v = F.col("_doc.value")
    valid = F.col("_doc.valid")
    top = (
        F.when(~valid, F.lit(None).cast("string"))
        .when(is_object(v), "object")
        .when(is_array(v), "array")
        .otherwise("other")
    )
    shaped = parsed.select(
        *[c for c in raw.columns],
        valid.alias("parsed"),
        top.alias("top"),
        F.col("_doc.value").alias("_value"),
    )
    value = F.col("_value")
    is_obj = F.col("top") == "object"
    result = F.when(is_obj, array_elements(value, "$.result"))
    result_field = field(value, "$.result")
    reason = (
        F.when(F.trim(F.col(content), F.lit(JSON_BLANKS)) == "", "empty")
        .when(~F.col("parsed"), "not_json")
        .when(~is_obj, "not_object")
        .when(result_field.isNull() | is_json_null(result_field), "no_result")
        .when(result.isNull(), "result_not_array")
    )
    return shaped.select(
        *raw.columns,
        "parsed",
        "top",
        F.when(is_obj, json_leaf(value, "$.ok", "boolean")).alias("ok"),
        result.alias("result"),
        F.array_size(result).alias("n_result"),
        reason.alias("reason"),
    ).withColumn("usable", F.col("reason").isNull())


def rejected_files(shaped: DataFrame) -> DataFrame:
    """Files that cannot feed the ETL, with the first reason that applies."""
    return shaped.where(~F.col("usable")).select("file_key", "context_date", "reason")


def explode_updates(shaped: DataFrame, keep=("file_key", "context_date")) -> DataFrame:
    """One row per element of ``result`` of each usable file, in array order.

    ``position`` is the 0-based index and ``element`` the untyped variant.
    ``result`` is NULL exactly when a file is unusable. The outer explode
    plus a filter on the generated ``position`` keeps every condition above
    the generator: a filter on ``usable``, or the ``size(result) > 0`` filter
    Spark infers for a plain explode, would be pushed below the projection
    and make Spark parse every file twice.
    """
    return shaped.select(*keep, F.posexplode_outer("result").alias("position", "element")).where(
        F.col("position").isNotNull()
    )


def _update_parts(element: Column):
    u = F.try_variant_get(element, "$", _UPDATE)
    m = F.try_variant_get(u["message"], "$", _MESSAGE)
    sender = F.try_variant_get(m["from"], "$", _SENDER)
    chat = F.try_variant_get(m["chat"], "$", _CHAT)
    return u, m, sender, chat


def classify_elements(updates: DataFrame, element: str = "element") -> DataFrame:
    """Add ``reject_reason``: NULL for a kept update, else why it is set aside.

    An absent key is never a reason; an explicit null or a non-object is.
    """
    return updates.withColumn("reject_reason", _element_reason(F.col(element)))


def flat_message_columns(element: Column) -> list[Column]:
    """Flat message columns of one kept update element."""
    return [
        json_leaf(element, "$.update_id", "bigint").alias("update_id"),
        json_leaf(element, "$.message.message_id", "bigint").alias("message_id"),
        json_leaf(element, "$.message.from.id", "bigint").alias("user_id"),
        json_leaf(element, "$.message.from.is_bot", "boolean").alias("user_is_bot"),
        json_leaf(element, "$.message.from.first_name", "string").alias("user_first_name"),
        json_leaf(element, "$.message.chat.id", "bigint").alias("chat_id"),
        json_leaf(element, "$.message.chat.type", "string").alias("chat_type"),
        json_leaf(element, "$.message.text", "string").alias("text"),
        json_leaf(element, "$.message.date", "bigint").alias("date"),
    ]


def flatten_updates(classified: DataFrame, keep=("context_date", "file_key", "position"),
                    element: str = "element") -> DataFrame:
    """Flat message rows of the kept updates; ``keep`` columns ride along."""
    kept = classified.where(F.col("reject_reason").isNull())
    return kept.select(*flat_message_columns(F.col(element)), *keep)


def flatten_raw_files(raw: DataFrame) -> DataFrame:
    """Every kept update of every usable raw file as a flat row, duplicates kept.

    Columns: update_id, message_id, user_id, user_is_bot, user_first_name,
    chat_id, chat_type, text, date, context_date, file_key, position.
    """
    shaped = parse_files(raw.select("file_key", "context_date", "content"))
    updates = classify_elements(explode_updates(shaped))
    return flatten_updates(updates)


def rejected_elements(raw: DataFrame) -> DataFrame:
    """Update elements of usable files that are set aside, with the reason."""
    shaped = parse_files(raw.select("file_key", "context_date", "content"))
    updates = classify_elements(explode_updates(shaped))
    return updates.where(F.col("reject_reason").isNotNull()).select(
        "file_key", "position", F.col("reject_reason").alias("reason")
    )


def element_report(raw: DataFrame) -> DataFrame:
    """One row per element of every usable file: position, JSON text, object test."""
    shaped = parse_files(raw.select("file_key", "context_date", "content"))
    return explode_updates(shaped).select(
        "file_key",
        "context_date",
        "position",
        F.to_json("element").alias("element"),
        is_object(F.col("element")).alias("is_object"),
    )


def file_shapes(raw: DataFrame) -> DataFrame:
    """Envelope shape of every raw file: parsed, top, ok, n_result."""
    shaped = parse_files(raw.select("file_key", "context_date", "content"))
    return shaped.select("file_key", "context_date", "parsed", "top", "ok", "n_result")


def _element_reason(e: Column) -> Column:
    u, m, sender, chat = _update_parts(e)
    return (
        F.when(u.isNull(), "not_object")
        .when(u["message"].isNotNull() & m.isNull(), "bad_message")
        .when(m["from"].isNotNull() & sender.isNull(), "bad_from")
        .when(m["chat"].isNotNull() & chat.isNull(), "bad_chat")
    )


def _count(arr: Column, pred) -> Column:
    return F.coalesce(F.array_size(F.filter(arr, pred)), F.lit(0))


def update_accounting(raw: DataFrame) -> DataFrame:
    """Per usable file: elements in, kept, rejected and kept non-message updates.

    The counts are higher-order functions over each file's ``result`` array,
    so the reconciliation is a narrow projection with no explode or shuffle.
    """
    shaped = parse_files(raw.select("file_key", "context_date", "content")).where(F.col("usable"))
    r = F.col("result")
    kept = _count(r, lambda e: _element_reason(e).isNull())
    non_message = _count(
        r,
        lambda e: _element_reason(e).isNull()
        & F.try_variant_get(e, "$", _UPDATE)["message"].isNull(),
    )
    return shaped.select(
        "file_key",
        "context_date",
        F.col("n_result").cast("int").alias("elements"),
        kept.cast("int").alias("kept"),
        (F.col("n_result") - kept).cast("int").alias("rejected"),
        non_message.cast("int").alias("non_message"),
    )


def day_status(raw: DataFrame) -> DataFrame:
    """Per capture day: files, usable files, empty usable files, kept rows, status.

    ``status`` is what a daily run reports: 'no_rows' when nothing is kept,
    else 'written'.
    """
    shaped = parse_files(raw.select("file_key", "context_date", "content"))
    kept = F.when(F.col("usable"), _count(F.col("result"), lambda e: _element_reason(e).isNull()))
    per_day = shaped.groupBy("context_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("usable")).alias("usable"),
        F.count_if(F.col("usable") & (F.col("n_result") == 0)).alias("empty_files"),
        F.coalesce(F.sum(kept), F.lit(0)).cast("bigint").alias("rows"),
    )
    return per_day.withColumn("status", F.when(F.col("rows") == 0, "no_rows").otherwise("written"))


def union_batches(raw: DataFrame) -> DataFrame:
    """Per (capture day, update id) among kept updates: copies and distinct files.

    A day batch is the bag union of its files' rows, so every copy counts.
    Rows are first counted per (day, update, file), which collapses repeats
    map-side before the roll-up.
    """
    flat = flatten_raw_files(raw)
    per_file = flat.groupBy("context_date", "update_id", "file_key").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("context_date", "update_id").agg(
        F.sum("n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("files"),
    )


def rejections_per_day(raw: DataFrame) -> DataFrame:
    """Quarantined files and update elements per capture day and reason.

    The health view of the raw zone: how much input the ETL sets aside, and
    why. Files and their elements are counted in one scan and one aggregation;
    groups without a reason leave after it, so no filter repeats the parse.
    """
    shaped = parse_files(raw.select("file_key", "context_date", "content"))
    places = F.posexplode_outer("result").alias("position", "element")
    updates = classify_elements(shaped.select("context_date", F.col("reason").alias("file_reason"), places))
    whole = F.col("position").isNull()
    kind = F.when(whole, "file").otherwise("element").alias("kind")
    reason = F.when(whole, F.col("file_reason")).otherwise(F.col("reject_reason")).alias("reason")
    counted = updates.select("context_date", kind, reason).groupBy("context_date", "kind", "reason")
    return counted.agg(F.count("reason").alias("rejected")).where("rejected > 0")


# DuckDB statements of the raw-file operators over a ``raw_files`` view,
# used as independent checks. RAW_ELEMENTS_CTE finds usable files, explodes
# their result arrays with 0-based positions, classifies each element and
# projects kept ones to flat columns.
def _leaf(path: str, kind: str) -> str:
    t = f"json_type(e, '{path}')"
    if kind == "bigint":
        return f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(e, '{path}') AS BIGINT) END"
    if kind == "boolean":
        return f"CASE WHEN {t} = 'BOOLEAN' THEN json_extract_string(e, '{path}') = 'true' END"
    return f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(e, '{path}') END"


RAW_ELEMENTS_CTE = f"""
usable AS (
  SELECT file_key, context_date, content FROM raw_files
  WHERE json_valid(content) AND json_type(content) = 'OBJECT' AND json_type(content, '$.result') = 'ARRAY'),
elements AS (
  SELECT file_key, context_date,
         unnest(json_extract(content, '$.result[*]')) AS e,
         CAST(generate_subscripts(json_extract(content, '$.result[*]'), 1) - 1 AS INTEGER) AS position
  FROM usable),
classified AS (
  SELECT *, CASE
    WHEN json_type(e) <> 'OBJECT' THEN 'not_object'
    WHEN json_type(e, '$.message') IS NOT NULL AND json_type(e, '$.message') <> 'OBJECT' THEN 'bad_message'
    WHEN json_type(e, '$.message.from') IS NOT NULL AND json_type(e, '$.message.from') <> 'OBJECT' THEN 'bad_from'
    WHEN json_type(e, '$.message.chat') IS NOT NULL AND json_type(e, '$.message.chat') <> 'OBJECT' THEN 'bad_chat'
  END AS reason
  FROM elements),
flat AS (
  SELECT {_leaf('$.update_id', 'bigint')} AS update_id,
         {_leaf('$.message.message_id', 'bigint')} AS message_id,
         {_leaf('$.message.from.id', 'bigint')} AS user_id,
         {_leaf('$.message.from.is_bot', 'boolean')} AS user_is_bot,
         {_leaf('$.message.from.first_name', 'string')} AS user_first_name,
         {_leaf('$.message.chat.id', 'bigint')} AS chat_id,
         {_leaf('$.message.chat.type', 'string')} AS chat_type,
         {_leaf('$.message.text', 'string')} AS text,
         {_leaf('$.message.date', 'bigint')} AS date,
         context_date, file_key, position,
         json_type(e, '$.message') IS NULL AS non_message
  FROM classified WHERE reason IS NULL)
"""

_FLAT_SELECT = (
    "update_id, message_id, user_id, user_is_bot, user_first_name, chat_id, chat_type, text, date, context_date"
)

FLATTENED_UPDATES_SQL = f"WITH {RAW_ELEMENTS_CTE} SELECT {_FLAT_SELECT}, file_key, position FROM flat"

FIRST_CAPTURES_SQL = f"""
WITH {RAW_ELEMENTS_CTE},
firsts AS (
  SELECT * FROM flat WHERE update_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY context_date, file_key, position) = 1)
SELECT {_FLAT_SELECT}, file_key, position FROM firsts
UNION ALL
SELECT {_FLAT_SELECT}, file_key, position FROM flat WHERE update_id IS NULL
"""

REJECTED_ELEMENTS_SQL = f"WITH {RAW_ELEMENTS_CTE} SELECT file_key, position, reason FROM classified WHERE reason IS NOT NULL"

_BLANKS = "' ' || chr(9) || chr(10) || chr(13)"

REJECTED_FILES_SQL = f"""
SELECT file_key, context_date, CASE
    WHEN trim(content, {_BLANKS}) = '' THEN 'empty'
    WHEN NOT json_valid(content) THEN 'not_json'
    WHEN json_type(content) <> 'OBJECT' THEN 'not_object'
    WHEN json_type(content, '$.result') IS NULL OR json_type(content, '$.result') = 'NULL' THEN 'no_result'
    WHEN json_type(content, '$.result') <> 'ARRAY' THEN 'result_not_array'
  END AS reason
FROM raw_files
WHERE NOT (json_valid(content) AND json_type(content) = 'OBJECT' AND json_type(content, '$.result') = 'ARRAY')
"""

FILE_SHAPES_SQL = """
SELECT file_key, context_date, json_valid(content) AS parsed,
       CASE WHEN NOT json_valid(content) THEN NULL
            WHEN json_type(content) = 'OBJECT' THEN 'object'
            WHEN json_type(content) = 'ARRAY' THEN 'array' ELSE 'other' END AS top,
       CASE WHEN json_valid(content) AND json_type(content) = 'OBJECT' AND json_type(content, '$.ok') = 'BOOLEAN'
            THEN json_extract_string(content, '$.ok') = 'true' END AS ok,
       CASE WHEN json_valid(content) AND json_type(content) = 'OBJECT' AND json_type(content, '$.result') = 'ARRAY'
            THEN CAST(json_array_length(content, '$.result') AS INTEGER) END AS n_result
FROM raw_files
"""

UPDATE_ACCOUNTING_SQL = f"""
WITH {RAW_ELEMENTS_CTE},
per_file AS (
  SELECT file_key, count(*) FILTER (WHERE reason IS NULL) AS kept,
         count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
         count(*) FILTER (WHERE reason IS NULL AND json_type(e, '$.message') IS NULL) AS non_message
  FROM classified GROUP BY file_key)
SELECT u.file_key, u.context_date,
       CAST(json_array_length(u.content, '$.result') AS INTEGER) AS elements,
       CAST(coalesce(p.kept, 0) AS INTEGER) AS kept,
       CAST(coalesce(p.rejected, 0) AS INTEGER) AS rejected,
       CAST(coalesce(p.non_message, 0) AS INTEGER) AS non_message
FROM usable u LEFT JOIN per_file p USING (file_key)
"""

DAY_STATUS_SQL = f"""
WITH {RAW_ELEMENTS_CTE},
files AS (
  SELECT r.context_date, r.file_key, u.file_key IS NOT NULL AS usable,
         u.file_key IS NOT NULL AND json_array_length(u.content, '$.result') = 0 AS empty
  FROM raw_files r LEFT JOIN usable u USING (file_key)),
kept AS (SELECT context_date, count(*) AS rows FROM flat GROUP BY context_date),
per_day AS (
  SELECT context_date, count(*)::BIGINT AS files, count(*) FILTER (WHERE usable)::BIGINT AS usable,
         count(*) FILTER (WHERE empty)::BIGINT AS empty_files
  FROM files GROUP BY context_date)
SELECT d.context_date, d.files, d.usable, d.empty_files, coalesce(k.rows, 0)::BIGINT AS rows,
       CASE WHEN coalesce(k.rows, 0) = 0 THEN 'no_rows' ELSE 'written' END AS status
FROM per_day d LEFT JOIN kept k USING (context_date)
"""

UNION_BATCHES_SQL = f"""
WITH {RAW_ELEMENTS_CTE}
SELECT context_date, update_id, count(*)::BIGINT AS copies, count(DISTINCT file_key)::BIGINT AS files
FROM flat GROUP BY context_date, update_id
"""

SOURCE_FILE_NAMES_SQL = """
SELECT file_key, string_split(file_key, '/')[-1] AS file_name,
       CASE WHEN contains(string_split(file_key, '/')[-1], '.')
            THEN regexp_extract(string_split(file_key, '/')[-1], '^(.*)\\.[^.]*$', 1)
            ELSE string_split(file_key, '/')[-1] END AS stamp
FROM raw_files
"""

RAW_PARTITION_SCAN_SQL = """
SELECT file_key, modified_at, CAST(octet_length(encode(content)) AS BIGINT) AS bytes
FROM raw_files
WHERE context_date = (SELECT context_date FROM raw_files GROUP BY context_date
                      ORDER BY count(*) DESC, context_date DESC LIMIT 1)
"""

_BUSIEST_DAY = (
    "(SELECT context_date FROM raw_files GROUP BY context_date ORDER BY count(*) DESC, context_date DESC LIMIT 1)"
)

ETL_DAY_SQL = f"""
WITH {RAW_ELEMENTS_CTE}
SELECT {_FLAT_SELECT}, file_key AS source_file FROM flat WHERE context_date = {_BUSIEST_DAY}
"""

ETL_DAY_DEDUP_SQL = f"""
WITH {RAW_ELEMENTS_CTE},
window_rows AS (SELECT * FROM flat WHERE context_date IN ({_BUSIEST_DAY}, {_BUSIEST_DAY} - 1)),
firsts AS (
  SELECT * FROM window_rows WHERE update_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY context_date, file_key, position) = 1
  UNION ALL
  SELECT * FROM window_rows WHERE update_id IS NULL)
SELECT {_FLAT_SELECT}, file_key AS source_file FROM firsts WHERE context_date = {_BUSIEST_DAY}
"""

ETL_BACKFILL_SQL = f"""
WITH {RAW_ELEMENTS_CTE},
firsts AS (
  SELECT * FROM flat WHERE update_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY context_date, file_key, position) = 1
  UNION ALL
  SELECT * FROM flat WHERE update_id IS NULL)
SELECT {_FLAT_SELECT}, file_key AS source_file FROM firsts
"""

REJECTIONS_PER_DAY_SQL = f"""
WITH {RAW_ELEMENTS_CTE},
bad_files AS ({REJECTED_FILES_SQL})
SELECT context_date, 'file' AS kind, reason, count(*)::BIGINT AS rejected FROM bad_files GROUP BY 1, 3
UNION ALL
SELECT context_date, 'element' AS kind, reason, count(*)::BIGINT AS rejected
FROM classified WHERE reason IS NOT NULL GROUP BY 1, 3
"""
