"""The message table in the catalog: declare, look up, repair, scan, query.

The table is an external Parquet table over the day-partitioned message
files. Its schema is the declared one, so old-layout files read with NULL
``user_is_bot`` and ``date`` and extra file columns are ignored. A day added
after the table was created stays invisible until its partition is
registered, so every write is followed by a partition recovery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.schemas import TABLE_COLUMNS

_COLUMNS = """
CREATE TABLE IF NOT EXISTS {table} (
  message_id BIGINT,
  user_id BIGINT,
  user_is_bot BOOLEAN,
  user_first_name STRING,
  chat_id BIGINT,
  chat_type STRING,
  text STRING,
  date BIGINT,
  context_date DATE{more})
"""
_DDL = _COLUMNS + """
USING parquet
PARTITIONED BY (context_date{names})
LOCATION '{location}'
"""


def _escaped(location: str) -> str:
    return location.replace("'", "\\'")


def _declare(spark: SparkSession, table: str, location: str, blocks: bool) -> None:
    more, names = (", block BIGINT", ", block") if blocks else ("", "")
    spark.sql(_DDL.format(table=table, location=_escaped(location), more=more, names=names))


def declare_files(spark: SparkSession, table: str, location: str) -> None:
    """Declare the table over Parquet files that aren't partitioned by day."""
    spark.sql((_COLUMNS + "USING parquet LOCATION '{location}'").format(table=table, location=_escaped(location), more=""))


def create_external_table(spark: SparkSession, table: str, location: str) -> DataFrame:
    """Declare the table over existing files, register every partition, read it."""
    _declare(spark, table, location, False)
    repair_partitions(spark, table)
    return table_scan(spark, table)


def ensure_table(spark: SparkSession, table: str, location: str, blocks: bool = False) -> DataFrame:
    """Create the table only if the catalog lacks it, then register partitions.

    Idempotent: an existing table is never recreated. ``blocks`` tells that its
    days are parted further, as those of a table that a stream merges into.
    """
    if not spark.catalog.tableExists(table):
        _declare(spark, table, location, blocks)
    repair_partitions(spark, table)
    return table_scan(spark, table)


def repair_partitions(spark: SparkSession, table: str) -> None:
    """Register every context_date directory as a partition and drop stale caches."""
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def table_scan(spark: SparkSession, table: str) -> DataFrame:
    """The table through its declared schema."""
    return spark.table(table).select(*TABLE_COLUMNS)


def rows_per_day(table_rows: DataFrame) -> DataFrame:
    return table_rows.groupBy("context_date").agg(F.count(F.lit(1)).alias("rows"))


def run_sql(spark: SparkSession, query: str, **args) -> DataFrame:
    """Run caller-supplied SQL; named ``:params`` are bound from ``args``
    (use ``IDENTIFIER(:table)`` to name the table)."""
    return spark.sql(query, args=args or None)
