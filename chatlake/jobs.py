"""One function per named query, each taking (spark, tables_dir).

``tables_dir`` is a folder holding the project's Parquet tables
(``poll_responses``, ``raw_files``, ``messages``). Jobs that write use a
fresh run folder under the session's shared work folder
(:func:`chatlake.session.new_run_dir`) and return what they wrote, read
back. Parameterised jobs pick their parameter from the data the way a
scheduler would: the daily ETL jobs process the capture day with the most
raw files, and run-time stamps use the latest file write time, so results
do not depend on the wall clock.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions import jsonfns, paths, timefns
from chatlake.operators import activity, anomalies, approx, commands, conform, dedup, drift, envelopes, gaps, history, names, quality, reports, responses, totals, trends, versions
from chatlake.operators import communities as chat_communities
from chatlake.plans import etl, ingest, reporting, summaries
from chatlake.schemas import MEMBER_SCHEMA, MESSAGE_LOG_SCHEMA, TABLE_COLUMNS, TABLE_SCHEMA
from chatlake.session import new_run_dir
from chatlake.sinks import parquet_sink, text_sink
from chatlake.sinks.csv_sink import as_text
from chatlake.sources import catalog
from chatlake.sources.tables import (
    raw_partition_scan as scan_day,
    read_declared,
    read_messages,
    read_raw_files,
    read_responses,
    table_path,
)

# ---------------------------------------------------------------- parameters


def busiest_day(raw: DataFrame):
    """The capture day with the most raw files (latest on ties); one small row."""
    row = (
        raw.groupBy("context_date")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.desc("context_date"))
        .select("context_date")
        .first()
    )
    return row["context_date"] if row else None


def busiest_message_day(messages: DataFrame):
    row = (
        messages.groupBy("context_date")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.desc("context_date"))
        .select("context_date")
        .first()
    )
    return row["context_date"] if row else None


def latest_write(raw: DataFrame):
    """Latest raw-file write time: when a run over these files takes place."""
    return raw.agg(F.max("modified_at")).first()[0]


# ---------------------------------------------------------------- raw files


def etl_day(spark: SparkSession, tables_dir: str, day: date | None = None, run_at: datetime | None = None) -> DataFrame:
    raw = read_raw_files(spark, tables_dir)
    run = new_run_dir(spark, "etl_day")
    return etl.etl_day(spark, raw, day or busiest_day(raw), f"{run}/table", f"{run}/quarantine",
                       run_at or latest_write(raw)).rows


def etl_day_dedup(spark: SparkSession, tables_dir: str, day: date | None = None, run_at: datetime | None = None) -> DataFrame:
    raw = read_raw_files(spark, tables_dir)
    run = new_run_dir(spark, "etl_day_dedup")
    return etl.etl_day_dedup(spark, raw, day or busiest_day(raw), f"{run}/table", f"{run}/quarantine",
                             run_at or latest_write(raw)).rows


def etl_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_raw_files(spark, tables_dir)
    run = new_run_dir(spark, "etl_backfill")
    return etl.etl_backfill(spark, raw, f"{run}/table", f"{run}/quarantine", latest_write(raw)).rows


def raw_partition_scan(spark: SparkSession, tables_dir: str, day: date | None = None) -> DataFrame:
    raw = read_raw_files(spark, tables_dir)
    return scan_day(raw, day or busiest_day(raw))


def raw_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return envelopes.file_shapes(read_raw_files(spark, tables_dir))


def skip_corrupt_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    rejected = envelopes.rejected_files(envelopes.parse_files(read_raw_files(spark, tables_dir)))
    path = f"{new_run_dir(spark, 'skip_corrupt_files')}/quarantine/files"
    parquet_sink.overwrite_days(rejected, path)
    return spark.read.schema("file_key STRING, reason STRING, context_date DATE").parquet(path).select(
        "file_key", "context_date", "reason"
    )


def rejections_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return envelopes.rejections_per_day(read_raw_files(spark, tables_dir))


def skip_empty_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return envelopes.day_status(read_raw_files(spark, tables_dir))


def explode_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return envelopes.element_report(read_raw_files(spark, tables_dir))


def flatten_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return envelopes.flatten_raw_files(read_raw_files(spark, tables_dir))


def skip_malformed_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    rejected = envelopes.rejected_elements(read_raw_files(spark, tables_dir))
    path = f"{new_run_dir(spark, 'skip_malformed_updates')}/quarantine/elements"
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.schema("file_key STRING, position INT, reason STRING").parquet(path)


def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return envelopes.union_batches(read_raw_files(spark, tables_dir))


def source_file_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_raw_files(spark, tables_dir)
    return raw.select("file_key", paths.file_name("file_key").alias("file_name"), paths.file_stem("file_key").alias("stamp"))


def processing_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_raw_files(spark, tables_dir)
    run_at = latest_write(raw)
    flat = envelopes.flatten_raw_files(raw)
    return flat.select("file_key", "position", timefns.processing_timestamp(run_at).alias("timestamp"))


def dedup_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.dedup_updates(envelopes.flatten_raw_files(read_raw_files(spark, tables_dir)))


def current_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.current_messages(read_raw_files(spark, tables_dir))


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drift.schema_drift(read_raw_files(spark, tables_dir))


def update_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    return envelopes.update_accounting(read_raw_files(spark, tables_dir))


def late_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_raw_files(read_raw_files(spark, tables_dir), grace_hours=24)


def raw_json_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every raw file (compacted when it parses, as is otherwise) and read it back."""
    raw = read_raw_files(spark, tables_dir)
    doc = jsonfns.parse_document(F.col("content"))
    line = F.when(doc["valid"], jsonfns.without_blanks("content")).otherwise(F.col("content"))
    root = f"{new_run_dir(spark, 'raw_json_sink')}/chat"
    text_sink.append_objects(
        raw.select(line.alias("line"), "context_date", paths.file_name("file_key").alias("file_name")), root
    )
    return text_sink.read_objects(spark, root)


# ---------------------------------------------------------------- messages


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_messages(spark, tables_dir)


def epoch_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.send_times(_messages(spark, tables_dir))


def format_and_cast_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _messages(spark, tables_dir)
    return m.select("date", timefns.whole_seconds(timefns.epoch_to_timestamp("date")).alias("sent_at"))


def hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _messages(spark, tables_dir)
    return m.select("date", timefns.hour_of_day(timefns.epoch_to_timestamp("date")).alias("hour"))


def iso_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _messages(spark, tables_dir)
    return m.select("date", timefns.iso_weekday(timefns.epoch_to_timestamp("date")).alias("weekday"))


def iso_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _messages(spark, tables_dir)
    return m.select("date", timefns.iso_week(timefns.epoch_to_timestamp("date")).alias("weeknum"))


def text_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.text_lengths(_messages(spark, tables_dir))


def round_to_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.mean_length_per_day(_messages(spark, tables_dir))


def messages_only_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.messages_only_per_day(_messages(spark, tables_dir))


def dedup_messages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.dedup_messages_table(_messages(spark, tables_dir))


def messages_per_day_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.dedup_messages_per_day(_messages(spark, tables_dir))


def duplicate_capture_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_capture_stats(_messages(spark, tables_dir))


def cross_day_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.cross_day_duplicates(_messages(spark, tables_dir))


def rerun_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rerun_days(_messages(spark, tables_dir))


def user_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.user_renames(_messages(spark, tables_dir))


def chat_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.chat_sessions(_messages(spark, tables_dir))


def sender_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.sender_retention(_messages(spark, tables_dir))


def sender_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return names.sender_names(_messages(spark, tables_dir))


def unusual_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.unusual_hours(_messages(spark, tables_dir))


def activity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.activity_totals(_messages(spark, tables_dir))


def command_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commands.command_answers(_messages(spark, tables_dir))


def trending_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.trending_words(_messages(spark, tables_dir))


def active_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = f"{new_run_dir(spark, 'active_senders')}/summaries"
    summaries.store_summaries(_messages(spark, tables_dir), root)
    return summaries.active_senders(summaries.read_summaries(spark, root))


def communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chat_communities.communities(read_declared(spark, table_path(tables_dir, "chat_members"), MEMBER_SCHEMA))


def message_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.message_history(read_declared(spark, table_path(tables_dir, "message_log"), MESSAGE_LOG_SCHEMA))


def capture_lag_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.capture_lag_per_day(_messages(spark, tables_dir))


def approx_active_users_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_active_users_per_day(_messages(spark, tables_dir))


def approx_text_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_text_length_quantiles(_messages(spark, tables_dir))


def messages_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.messages_per_day(_messages(spark, tables_dir))


def messages_per_user_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.messages_per_user_day(_messages(spark, tables_dir))


def avg_length_per_user_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.avg_length_per_user_day(_messages(spark, tables_dir))


def messages_per_hour_weekday_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.messages_per_hour_weekday_week(_messages(spark, tables_dir))


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.preview(_messages(spark, tables_dir))


def sort_day_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages = _messages(spark, tables_dir)
    return reports.sort_day_desc(reports.messages_per_user_day(messages), days=messages)


def sort_week_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sort_week_weekday(reports.messages_per_hour_weekday_week(_messages(spark, tables_dir)))


def derived_time_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = reports.derived_time_columns(_messages(spark, tables_dir))
    return d.select("message_id", "chat_id", "context_date", "date", "parsed_date", *reports.TIME_PARTS)


def report_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    results = f"{new_run_dir(spark, 'report_suite')}/results"
    return reporting.run_report_suite(spark, _messages(spark, tables_dir), results)


def report_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'report_csv_export')}/messages_per_user_day"
    return reporting.export_user_day_csv(spark, _messages(spark, tables_dir), path)


def stringify_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    return as_text(reports.messages_per_user_day(_messages(spark, tables_dir)))


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "messages"), TABLE_SCHEMA).select(*TABLE_COLUMNS)


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.conform_schema(_messages(spark, tables_dir))


# The query sql_query runs when no other text is given: rows per capture day.
DEFAULT_SQL = (
    "SELECT context_date, count(1) AS message_amount "
    "FROM IDENTIFIER(:table) GROUP BY context_date"
)


def sql_query(spark: SparkSession, tables_dir: str, query: str = DEFAULT_SQL) -> DataFrame:
    """The query over the message table as the catalog declares it; ``IDENTIFIER(:table)`` names it."""
    table = "chat_messages_" + uuid.uuid4().hex[:12]
    catalog.declare_files(spark, table, table_path(tables_dir, "messages"))
    return catalog.run_sql(spark, query, table=table)


def parquet_partition_sink(spark: SparkSession, tables_dir: str, day: date | None = None) -> DataFrame:
    """Append one day's rows, by default the busiest day's, into an empty location and read the table back."""
    m = conform.table_scan(_messages(spark, tables_dir))
    day = day or busiest_message_day(m)
    root = f"{new_run_dir(spark, 'parquet_partition_sink')}/chat"
    parquet_sink.append_days(m.where(F.col("context_date") == F.lit(day)), root)
    return spark.read.schema(TABLE_SCHEMA).parquet(root).select(*TABLE_COLUMNS)


# ---------------------------------------------------------------- responses


def ingest_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "ingest_responses")
    return ingest.ingest_responses(read_responses(spark, tables_dir), f"{run}/chat", f"{run}/rejected", f"{run}/ledger").accepted


def valid_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.valid_responses(read_responses(spark, tables_dir))


def capture_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = read_responses(spark, tables_dir)
    return r.select("response_id", "captured_at", timefns.capture_date("captured_at").alias("context_date"))


def previous_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = read_responses(spark, tables_dir)
    return r.select("response_id", "captured_at", timefns.previous_day("captured_at").alias("etl_day"))


def batch_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = read_responses(spark, tables_dir)
    return r.select("response_id", timefns.local_stamp("captured_at").alias("stamp"), timefns.batch_key("captured_at").alias("file_key"))


def envelope_from_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.envelope_from_json(read_responses(spark, tables_dir))


def envelope_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.envelope_to_json(read_responses(spark, tables_dir))


def ingest_status_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.ingest_status_per_day(read_responses(spark, tables_dir))


def response_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.response_rejections(read_responses(spark, tables_dir))


def poll_repeat_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.poll_repeat_ratio(read_responses(spark, tables_dir))


def update_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gaps.update_gaps(read_responses(spark, tables_dir))


def responses_to_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.responses_to_messages(read_responses(spark, tables_dir))
