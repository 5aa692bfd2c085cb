"""Erase accounts from the raw zone and the message table, as a privacy request demands.

Only days that hold one of the accounts are written again. What is to stay of
them is staged first and then replaces the day, so a run that was cut short can
simply be started again. What was staged is deleted at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions.jsonfns import array_elements, compact_json, is_object, parse_document
from chatlake.session import new_run_dir, scratch_dir, written
from chatlake.sinks import parquet_sink, text_sink

# A key "id" with a number in one-line JSON. A quote inside a string is
# escaped there, so none follows a bracket or comma directly.
NUMBERED_ID = r'[{,]"id":(-?[0-9][-+.0-9Ee]*)'


def names_account(element: Column, accounts: Sequence[int]) -> Column:
    """True if the JSON value holds, at any depth, a key ``id`` with one of the numbers."""
    found = F.regexp_extract_all(compact_json(element), F.lit(NUMBERED_ID), F.lit(1))
    return F.exists(found, lambda x: F.coalesce(x.try_cast("decimal(38,9)").isin(list(accounts)), F.lit(False)))


def search_files(files: DataFrame, accounts: Sequence[int]) -> DataFrame:
    """Raw files with their number of updates to erase and to keep, and their ``line`` without the former.

    Both numbers are NULL for a file that is not one JSON object with an array
    at ``result``: it can't be searched. A file that loses nothing keeps its text.
    """
    value = F.col("doc.value")
    parsed = files.withColumn("doc", parse_document(F.col("line")))
    listed = parsed.withColumn("updates", F.when(is_object(value), array_elements(value, "$.result")))
    split = listed.withColumn("left", F.filter("updates", lambda e: ~names_account(e, accounts)))
    erased = F.array_size("updates") - F.array_size("left")
    envelope = F.variant_get(value, "$", "map<string,variant>")
    cleaned = F.transform_values(envelope, lambda k, v: F.when(k == "result", F.to_variant_object("left")).otherwise(v))
    return split.select(
        "file_key",
        "context_date",
        F.when(erased > 0, F.to_json(cleaned)).otherwise(F.col("line")).alias("line"),
        erased.alias("erased"),
        F.array_size("left").alias("kept"),
    )


def _per_day(found: DataFrame, store: str) -> DataFrame:
    counts = found.groupBy("context_date").agg(F.sum("erased").cast("bigint").alias("erased"), F.sum("kept").cast("bigint").alias("kept"))
    return counts.where("erased > 0").select(F.lit(store).alias("store"), "context_date", "erased", "kept")


def erase_accounts(spark: SparkSession, zone_root: str, table_root: str, unsearched_root: str, accounts: Sequence[int]) -> DataFrame:
    """Erase the accounts from both stores; returns what each day lost and still holds.

    ``zone_root`` holds raw files as :func:`text_sink.append_objects` writes
    them, ``table_root`` message rows by capture day. An update belongs to an
    account that it names anywhere, a row to its sender and its chat. Files that
    can't be searched stay as they are and are listed under ``unsearched_root``.
    A second run finds nothing and returns no rows.
    """
    files = search_files(text_sink.read_objects(spark, zone_root), accounts)
    table = spark.read.option("mergeSchema", True).parquet(table_root)
    owned = F.coalesce(F.col("user_id").isin(list(accounts)), F.lit(False)) | F.coalesce(F.col("chat_id").isin(list(accounts)), F.lit(False))
    with scratch_dir(spark, "erasure") as folder:
        sizes = written(files.select("file_key", "context_date", "erased", "kept"), f"{folder}/sizes")
        sizes.where("kept IS NULL").select("file_key", "context_date").write.mode("overwrite").parquet(unsearched_root)
        rows = table.select("context_date", owned.cast("int").alias("erased"), (~owned).cast("int").alias("kept"))
        report = written(_per_day(sizes, "raw").union(_per_day(rows, "table")), new_run_dir(spark, "erased"))
        touched = report.collect()  # at most two rows for each calendar day

        zone_days = [r["context_date"] for r in touched if r["store"] == "raw"]
        if zone_days:
            cleaned = files.where(F.col("context_date").isin(zone_days)).select("file_key", "context_date", "line")
            cleaned = written(cleaned, f"{folder}/files")
            text_sink.overwrite_objects(cleaned.withColumn("file_name", F.substring_index("file_key", "/", -1)), zone_root)
        table_days = [r["context_date"] for r in touched if r["store"] == "table"]
        if table_days:
            hit = table.where(F.col("context_date").isin(table_days))
            places = hit.select(parquet_sink.partitions(table)).distinct().collect()
            parquet_sink.replace_partitions(written(hit.where(~owned), f"{folder}/rows"), table_root, places)
    return report
