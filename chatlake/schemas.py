"""Column lists and schemas shared by every stage."""

from pyspark.sql import types as T

# Columns of the declared message table, in table order; context_date is the
# partition column (capture day at UTC-03:00).
TABLE_COLUMNS = [
    "message_id",
    "user_id",
    "user_is_bot",
    "user_first_name",
    "chat_id",
    "chat_type",
    "text",
    "date",
    "context_date",
]

TABLE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_is_bot", T.BooleanType()),
        T.StructField("user_first_name", T.StringType()),
        T.StructField("chat_id", T.LongType()),
        T.StructField("chat_type", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("date", T.LongType()),
        T.StructField("context_date", T.DateType()),
    ]
)

# Columns one flattened update yields, before lineage columns are added.
FLAT_COLUMNS = [
    "update_id",
    "message_id",
    "user_id",
    "user_is_bot",
    "user_first_name",
    "chat_id",
    "chat_type",
    "text",
    "date",
    "context_date",
]

# Rows the ETL writes: flat columns plus the file each row came from.
ETL_COLUMNS = FLAT_COLUMNS + ["source_file"]

# The stored message files mix an old layout (is_bot) and the current one
# (user_is_bot, date, update_id); both carry the ETL wall clock and lineage.
STORED_SCHEMA = T.StructType(
    TABLE_SCHEMA.fields[:-1]
    + [
        T.StructField("context_date", T.DateType()),
        T.StructField("update_id", T.LongType()),
        T.StructField("is_bot", T.BooleanType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("captured_at", T.TimestampNTZType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

RAW_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_key", T.StringType()),
        T.StructField("context_date", T.DateType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("content", T.StringType()),
    ]
)

LANDING_SCHEMA = "landing_id BIGINT, file_key STRING, landed_at TIMESTAMP_NTZ"
MEMBER_SCHEMA = "user_id BIGINT, chat_id BIGINT, joined_at TIMESTAMP_NTZ"
MESSAGE_LOG_SCHEMA = (
    "capture_id BIGINT, captured_at TIMESTAMP_NTZ, update_id BIGINT, chat_id BIGINT, message_id BIGINT, "
    "date BIGINT, edit_date BIGINT, text STRING"
)

# Offset of the capture clock: a capture day runs from 03:00 to 03:00 UTC.
CAPTURE_OFFSET = "-03:00"
# Offset of the daily ETL clock that picks "yesterday" (a UTC+03:00 worker).
ETL_CLOCK_OFFSET = "+03:00"
# Folder name of the raw and enriched zones inside their roots.
ZONE_FOLDER = "chat"
