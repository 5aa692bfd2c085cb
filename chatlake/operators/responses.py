"""Captured poll responses: validation, envelope parsing and health counts.

A response is accepted when its status is 200 and its body, with one
leading byte-order mark ignored, is one JSON object whose ``ok`` value is
truthy (present and not false, null, 0, "", [] or {}).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.functions.jsonfns import (
    array_elements,
    field,
    is_object,
    json_leaf,
    parse_document,
    strip_bom,
    truthy,
    without_blanks,
)
from chatlake.functions.timefns import capture_date
from chatlake.operators.dedup import first_capture
from chatlake.operators.envelopes import classify_elements, flatten_updates


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add parsed (valid JSON), value (VARIANT), is_obj, accepted and reason."""
    doc = responses.withColumn("_doc", parse_document(strip_bom(F.col("body"))))
    value = F.col("_doc.value")
    staged = doc.select(
        *responses.columns,
        F.col("_doc.valid").alias("parsed"),
        value.alias("value"),
    ).withColumn("is_obj", is_object(F.col("value")))
    reason = (
        F.when(F.col("status_code").isNull() | F.col("body").isNull(), "no_response")
        .when(F.col("status_code") != 200, "status")
        .when(~F.col("parsed"), "not_json")
        .when(~F.col("is_obj"), "not_object")
        .when(~truthy(field(F.col("value"), "$.ok")), "not_ok")
    )
    return staged.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def valid_responses(responses: DataFrame) -> DataFrame:
    """Every response classified as accepted or rejected, with the reason."""
    return parse_responses(responses).select("response_id", "status_code", "accepted", "reason")


def response_rejections(responses: DataFrame) -> DataFrame:
    """Rejected polls counted by reason and status code, with first and last time seen.

    Accepted polls leave after the aggregation: a filter before it would parse
    every body a second time.
    """
    return (
        parse_responses(responses)
        .groupBy("reason", "status_code")
        .agg(
            F.count("reason").alias("responses"),
            F.min("captured_at").alias("first_seen"),
            F.max("captured_at").alias("last_seen"),
        )
        .where("responses > 0")
    )


def envelope_from_json(responses: DataFrame) -> DataFrame:
    """Envelope shape of each non-NULL body: parsed, ok, n_result, first_update_id."""
    p = parse_responses(responses.where(F.col("body").isNotNull()))
    obj = F.col("parsed") & F.col("is_obj")
    v = F.col("value")
    return p.select(
        "response_id",
        obj.alias("parsed"),
        F.when(obj, json_leaf(v, "$.ok", "boolean")).alias("ok"),
        F.when(obj, F.array_size(array_elements(v, "$.result"))).alias("n_result"),
        F.when(obj, json_leaf(v, "$.result[0].update_id", "bigint")).alias("first_update_id"),
    )


def envelope_to_json(responses: DataFrame) -> DataFrame:
    """Each parsable body as compact one-line JSON, and whether it got no longer."""
    p = parse_responses(responses.where(F.col("body").isNotNull())).where(F.col("parsed"))
    compact = without_blanks(strip_bom("body"))
    return p.select(
        "response_id",
        compact.alias("compact"),
        (F.length(compact) <= F.length("body")).alias("length_ok"),
    )


def response_updates(responses: DataFrame) -> DataFrame:
    """Elements of accepted responses: response columns, context_date, position, element.

    A response that is rejected or carries nothing has one row without a position.
    """
    accepted_result = F.when(F.col("accepted"), array_elements(F.col("value"), "$.result"))
    return parse_responses(responses).select(
        "response_id",
        "captured_at",
        "accepted",
        capture_date("captured_at").alias("context_date"),
        F.posexplode_outer(accepted_result).alias("position", "element"),
    )


def accepted_updates(responses: DataFrame) -> DataFrame:
    """The rows of :func:`response_updates` that hold an element."""
    # A filter on the generated column keeps the parse from being copied
    # into a filter pushed below it (see explode_updates).
    return response_updates(responses).where(F.col("position").isNotNull()).drop("accepted")


def ingest_status_per_day(responses: DataFrame) -> DataFrame:
    """Per capture day: polls, accepted, rejected, updates carried and distinct updates."""
    update_id = json_leaf(F.col("element"), "$.update_id", "bigint").alias("update_id")
    rows = response_updates(responses).select("context_date", "accepted", "position", update_id)
    one_each = F.coalesce(F.col("position"), F.lit(0)) == 0
    counted = rows.groupBy("context_date").agg(
        F.count_if(one_each).alias("responses"),
        F.count_if(one_each & F.col("accepted")).alias("accepted"),
        F.count_if(one_each & ~F.col("accepted")).alias("rejected"),
        F.count("position").alias("updates"),
        F.count_distinct("update_id").alias("distinct_updates"),
    )
    return counted


def poll_repeat_ratio(responses: DataFrame) -> DataFrame:
    """Per capture day: update elements seen, and update ids seen for the first time.

    An update is new on the first day it was captured. Its copies are first
    counted per day, so what is compared for an update is one row a day.
    """
    ids = accepted_updates(responses).select(
        "context_date", json_leaf(F.col("element"), "$.update_id", "bigint").alias("update_id")
    ).where(F.col("update_id").isNotNull())
    per_day = ids.groupBy("update_id", "context_date").agg(F.count(F.lit(1)).alias("n"))
    first_day = F.min("context_date").over(Window.partitionBy("update_id"))
    return (
        per_day.withColumn("is_new", F.col("context_date") == first_day)
        .groupBy("context_date")
        .agg(F.sum("n").alias("seen"), F.count_if("is_new").alias("new"))
    )


def responses_to_messages(responses: DataFrame) -> DataFrame:
    """Accepted responses straight to deduplicated flat message rows.

    Only accepted bodies with an array at ``result`` contribute. The copy
    kept for an update is the smallest (captured_at, response_id, position);
    rows without an update id all pass.
    """
    elements = classify_elements(accepted_updates(responses))
    flat = flatten_updates(elements, keep=("context_date", "captured_at", "response_id", "position"))
    kept = first_capture(flat, "update_id", ["captured_at", "response_id", "position"])
    return kept.drop("captured_at", "position")


# DuckDB statements over a ``poll_responses`` view, used as independent
# checks. ``b`` is the body without a leading byte-order mark; ``ok_truthy``
# follows JSON truthiness (false for absent, null, false, 0, "", [], {}).
RESPONSE_CHECKS_CTE = """
src AS (
  SELECT *, CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS b
  FROM poll_responses),
checked AS (
  SELECT *, coalesce(json_valid(b), false) AS parsed,
         CASE WHEN json_valid(b) THEN json_type(b) END AS top,
         CASE WHEN json_valid(b) AND json_type(b) = 'OBJECT' THEN json_type(b, '$.ok') END AS ok_type
  FROM src),
classified AS (
  SELECT *, CASE
      WHEN status_code IS NULL OR body IS NULL THEN 'no_response'
      WHEN status_code <> 200 THEN 'status'
      WHEN NOT parsed THEN 'not_json'
      WHEN top <> 'OBJECT' THEN 'not_object'
      WHEN NOT coalesce(CASE ok_type
          WHEN 'BOOLEAN' THEN json_extract_string(b, '$.ok') = 'true'
          WHEN 'NULL' THEN false
          WHEN 'VARCHAR' THEN json_extract_string(b, '$.ok') <> ''
          WHEN 'ARRAY' THEN json_array_length(b, '$.ok') > 0
          WHEN 'OBJECT' THEN CAST(json_extract(b, '$.ok') AS VARCHAR) <> '{}'
          ELSE TRY_CAST(json_extract_string(b, '$.ok') AS DOUBLE) <> 0 END, false) THEN 'not_ok'
    END AS reason
  FROM checked)
"""

VALID_RESPONSES_SQL = f"""
WITH {RESPONSE_CHECKS_CTE}
SELECT response_id, status_code, reason IS NULL AS accepted, reason FROM classified
"""

RESPONSE_REJECTIONS_SQL = f"""
WITH {RESPONSE_CHECKS_CTE}
SELECT reason, status_code, count(*)::BIGINT AS responses, min(captured_at) AS first_seen,
       max(captured_at) AS last_seen
FROM classified WHERE reason IS NOT NULL GROUP BY reason, status_code
"""

ENVELOPE_SHAPES_SQL = f"""
WITH {RESPONSE_CHECKS_CTE}
SELECT response_id, parsed AND top = 'OBJECT' AS parsed,
       CASE WHEN parsed AND top = 'OBJECT' AND ok_type = 'BOOLEAN' THEN json_extract_string(b, '$.ok') = 'true' END AS ok,
       CASE WHEN parsed AND top = 'OBJECT' AND json_type(b, '$.result') = 'ARRAY'
            THEN CAST(json_array_length(b, '$.result') AS INTEGER) END AS n_result,
       CASE WHEN parsed AND top = 'OBJECT' AND json_type(b, '$.result[0].update_id') IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract_string(b, '$.result[0].update_id') AS BIGINT) END AS first_update_id
FROM classified WHERE body IS NOT NULL
"""

CAPTURE_DATES_SQL = """
SELECT response_id, captured_at, CAST(captured_at - INTERVAL 3 HOUR AS DATE) AS context_date FROM poll_responses
"""

ETL_DAYS_SQL = """
SELECT response_id, captured_at, CAST(captured_at + INTERVAL 3 HOUR AS DATE) - 1 AS etl_day FROM poll_responses
"""

BATCH_KEYS_SQL = """
WITH l AS (SELECT response_id, captured_at - INTERVAL 3 HOUR AS t FROM poll_responses)
SELECT response_id, strftime(t, '%Y%m%d%H%M%S') || lpad(CAST(microsecond(t) % 1000000 AS VARCHAR), 6, '0') AS stamp,
       'chat/context_date=' || strftime(t, '%Y-%m-%d') || '/' || strftime(t, '%Y%m%d%H%M%S')
         || lpad(CAST(microsecond(t) % 1000000 AS VARCHAR), 6, '0') || '.json' AS file_key
FROM l
"""

INGEST_STATUS_PER_DAY_SQL = f"""
WITH {RESPONSE_CHECKS_CTE},
days AS (SELECT *, CAST(captured_at - INTERVAL 3 HOUR AS DATE) AS context_date FROM classified),
acc AS (SELECT * FROM days WHERE reason IS NULL),
ids AS (
  SELECT context_date, unnest(json_extract(b, '$.result[*]')) AS e
  FROM acc WHERE json_type(b, '$.result') = 'ARRAY'),
distinct_ids AS (
  SELECT context_date, count(DISTINCT CASE WHEN json_type(e, '$.update_id') IN ('UBIGINT', 'BIGINT')
                                      THEN TRY_CAST(json_extract_string(e, '$.update_id') AS BIGINT) END) AS d
  FROM ids GROUP BY context_date)
SELECT context_date, count(*)::BIGINT AS responses, count(*) FILTER (WHERE reason IS NULL)::BIGINT AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS rejected,
       coalesce(sum(CASE WHEN reason IS NULL AND json_type(b, '$.result') = 'ARRAY'
                         THEN json_array_length(b, '$.result') ELSE 0 END), 0)::BIGINT AS updates,
       coalesce(max(di.d), 0)::BIGINT AS distinct_updates
FROM days LEFT JOIN distinct_ids di USING (context_date)
GROUP BY context_date
"""

POLL_REPEAT_RATIO_SQL = f"""
WITH {RESPONSE_CHECKS_CTE},
acc AS (SELECT *, CAST(captured_at - INTERVAL 3 HOUR AS DATE) AS context_date FROM classified
        WHERE reason IS NULL AND json_type(b, '$.result') = 'ARRAY'),
els AS (SELECT context_date, captured_at, response_id, unnest(json_extract(b, '$.result[*]')) AS e FROM acc),
ids AS (SELECT context_date, captured_at, response_id,
               TRY_CAST(json_extract_string(e, '$.update_id') AS BIGINT) AS update_id
        FROM els WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.update_id') IN ('UBIGINT', 'BIGINT')),
firsts AS (SELECT update_id, arg_min(context_date, (captured_at, response_id)) AS d FROM ids GROUP BY update_id),
seen AS (SELECT context_date, count(*) AS seen FROM ids GROUP BY context_date),
new AS (SELECT d AS context_date, count(*) AS new FROM firsts GROUP BY d)
SELECT s.context_date, s.seen::BIGINT AS seen, coalesce(n.new, 0)::BIGINT AS new
FROM seen s LEFT JOIN new n USING (context_date)
"""

RESPONSE_MESSAGES_SQL = f"""
WITH {RESPONSE_CHECKS_CTE},
acc AS (SELECT response_id, captured_at, CAST(captured_at - INTERVAL 3 HOUR AS DATE) AS context_date, b
        FROM classified WHERE reason IS NULL AND json_type(b, '$.result') = 'ARRAY'),
els AS (SELECT response_id, captured_at, context_date, unnest(json_extract(b, '$.result[*]')) AS e,
               generate_subscripts(json_extract(b, '$.result[*]'), 1) - 1 AS position FROM acc),
kept AS (
  SELECT * FROM els WHERE json_type(e) = 'OBJECT'
    AND coalesce(json_type(e, '$.message'), 'OBJECT') = 'OBJECT'
    AND coalesce(json_type(e, '$.message.from'), 'OBJECT') = 'OBJECT'
    AND coalesce(json_type(e, '$.message.chat'), 'OBJECT') = 'OBJECT'),
flat AS (
  SELECT CASE WHEN json_type(e, '$.update_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(e, '$.update_id') AS BIGINT) END AS update_id,
         CASE WHEN json_type(e, '$.message.message_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(e, '$.message.message_id') AS BIGINT) END AS message_id,
         CASE WHEN json_type(e, '$.message.from.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(e, '$.message.from.id') AS BIGINT) END AS user_id,
         CASE WHEN json_type(e, '$.message.from.is_bot') = 'BOOLEAN' THEN json_extract_string(e, '$.message.from.is_bot') = 'true' END AS user_is_bot,
         CASE WHEN json_type(e, '$.message.from.first_name') = 'VARCHAR' THEN json_extract_string(e, '$.message.from.first_name') END AS user_first_name,
         CASE WHEN json_type(e, '$.message.chat.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(e, '$.message.chat.id') AS BIGINT) END AS chat_id,
         CASE WHEN json_type(e, '$.message.chat.type') = 'VARCHAR' THEN json_extract_string(e, '$.message.chat.type') END AS chat_type,
         CASE WHEN json_type(e, '$.message.text') = 'VARCHAR' THEN json_extract_string(e, '$.message.text') END AS text,
         CASE WHEN json_type(e, '$.message.date') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(e, '$.message.date') AS BIGINT) END AS date,
         context_date, response_id, captured_at, position
  FROM kept),
firsts AS (
  SELECT * FROM flat WHERE update_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY captured_at, response_id, position) = 1
  UNION ALL SELECT * FROM flat WHERE update_id IS NULL)
SELECT update_id, message_id, user_id, user_is_bot, user_first_name, chat_id, chat_type, text, date,
       context_date, response_id
FROM firsts
"""

# The conversations of all messages that the responses brought in.
LIVE_CONVERSATIONS_SQL = f"""
WITH found AS ({RESPONSE_MESSAGES_SQL}),
once AS (
  SELECT chat_id, date, user_id FROM found
  WHERE chat_id IS NOT NULL AND message_id IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY chat_id, message_id ORDER BY date, user_id NULLS LAST) = 1),
marked AS (
  SELECT *, CASE WHEN date - lag(date) OVER (PARTITION BY chat_id ORDER BY date) <= 1800 THEN 0 ELSE 1 END AS opens FROM once),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY chat_id ORDER BY date) AS session FROM marked)
SELECT chat_id, epoch_ms(min(date) * 1000) AS started_at, epoch_ms(max(date) * 1000) AS ended_at, count(*)::BIGINT AS messages,
       count(DISTINCT user_id)::BIGINT AS senders, (SELECT max(date) FROM once) - max(date) <= 1800 AS open
FROM numbered GROUP BY chat_id, session
"""
