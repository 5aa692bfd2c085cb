"""Reading the project's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlake.schemas import RAW_FILE_SCHEMA, RESPONSE_SCHEMA, STORED_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read Parquet through a declared schema: columns resolve by name, a
    column a file lacks reads as NULL, extra file columns are ignored."""
    return spark.read.schema(schema).parquet(path)


PARSE_TASKS = "spark.chatlake.parseTasks"
"""Session setting: deal rows to so many tasks before their JSON is parsed. Unset, they are parsed as read.

Parsing costs far more than reading, so it helps with a few small files that
hold fewer row groups than there are cores. Large tables need no such shuffle.
"""


def spread(df: DataFrame) -> DataFrame:
    tasks = df.sparkSession.conf.get(PARSE_TASKS, None)
    return df.repartition(int(tasks)) if tasks else df


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored message table, both file layouts, with every stored column."""
    return read_declared(spark, table_path(tables_dir, "messages"), STORED_SCHEMA)


def read_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured poll responses, dealt out as :data:`PARSE_TASKS` says."""
    return spread(read_declared(spark, table_path(tables_dir, "poll_responses"), RESPONSE_SCHEMA))


def read_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-zone files as a table, dealt out as :data:`PARSE_TASKS` says."""
    return spread(read_declared(spark, table_path(tables_dir, "raw_files"), RAW_FILE_SCHEMA))


def raw_partition_scan(raw: DataFrame, day) -> DataFrame:
    """Raw files of one capture day: key, write time and UTF-8 size.

    The day filter is a plain equality on ``context_date``, so it reaches
    the scan: a partition filter on a day-partitioned zone, a pushed row-group
    filter on a Parquet table.
    """
    return raw.where(F.col("context_date") == F.lit(day).cast("date")).select(
        "file_key", "modified_at", F.octet_length("content").cast("bigint").alias("bytes")
    )
