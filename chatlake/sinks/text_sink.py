"""The raw zone as text files partitioned by capture day.

Every line holds one object, and adaptive execution packs a day's lines into
few files. New objects are appended; only a correction replaces whole days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from chatlake.schemas import ZONE_FOLDER


def _by_day(lines: DataFrame) -> DataFrameWriter:
    return lines.hint("rebalance", "context_date").write.partitionBy("context_date")


def append_lines(df: DataFrame, root: str, content: str = "envelope") -> None:
    """Append one line per row under ``context_date=D/``; the content has no line breaks."""
    _by_day(df.select(F.col(content).alias("value"), "context_date")).mode("append").text(root)


def _object_lines(df: DataFrame, name: str, content: str) -> DataFrame:
    line = F.to_json(F.struct(F.col(name).alias("file"), F.col(content).alias("content")))
    return df.select(line.alias("value"), "context_date")


def append_objects(df: DataFrame, root: str, name: str = "file_name", content: str = "line") -> None:
    """Append objects of any text with their names, each as one line of JSON."""
    _by_day(_object_lines(df, name, content)).mode("append").text(root)


def overwrite_objects(df: DataFrame, root: str, name: str = "file_name", content: str = "line") -> None:
    """Replace the days present in ``df`` by its objects; other days stay."""
    writer = _by_day(_object_lines(df, name, content)).mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").text(root)


def read_objects(spark: SparkSession, root: str, folder: str = ZONE_FOLDER) -> DataFrame:
    """One row per object of :func:`append_objects`: its key, capture day and content unchanged."""
    lines = spark.read.schema("value STRING, context_date STRING").text(root)
    told = lines.select("context_date", F.from_json("value", "file STRING, content STRING").alias("object"))
    key = F.concat(F.lit(f"{folder}/context_date="), "context_date", F.lit("/"), "object.file")
    return told.select(
        key.alias("file_key"), F.col("context_date").cast("date").alias("context_date"), F.col("object.content").alias("line")
    )
