"""CSV export of report results, every cell as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions.cells import stringify

# Every cell quoted, quotes doubled, blanks kept; line breaks inside quoted
# cells survive because the reader runs in multi-line mode.
_WRITE = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
}
_READ = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text; dates as YYYY-MM-DD, NULL as ''."""
    return df.select(*[stringify(c).alias(c) for c in df.columns])


def write_csv(df: DataFrame, path: str) -> None:
    """Write one CSV folder with a header row (overwriting that folder)."""
    as_text(df).write.mode("overwrite").options(**_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export back as strings; an empty cell reads as ''."""
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    df = spark.read.schema(schema).options(**_READ).csv(path)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])
