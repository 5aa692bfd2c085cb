"""From raw documents to packed training sequences, one stage after another."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.llm import decontamination, language_id, near_duplicates, packing, substring_dedup
from chatlake.session import new_run_dir


def apart(docs: DataFrame) -> DataFrame:
    """The texts, and all other columns as one, so that no column an operator adds can replace them."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("document"), "text")


def together(out: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The named columns again, some of them changed."""
    return out.select(*((changed[c] if c in changed else F.col("text") if c == "text" else F.col("document").getField(c)).alias(c) for c in columns))


def with_text(out: DataFrame, columns: list[str]) -> DataFrame:
    """The named columns of the rows that have text left, with n_chars counted anew."""
    return together(out.filter(F.length(F.trim("text")) > 0), columns, n_chars=F.length("text").cast("long"))


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: those that are null, empty or hold no letter.

    The predicted language replaces a missing one; a given one stays. If no
    document has one to learn from, those with a letter stay as unknown.
    """
    found = language_id.identify(apart(docs), language_id.fit(docs.select("text", "lang")))
    known = found.filter((F.col("lang_pred") != language_id.UNKNOWN) | F.col("text").rlike(r"\p{L}"))
    return together(known, docs.columns, lang=F.coalesce("document.lang", "lang_pred"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; one without an id only if none has one.

    Ids may be missing or repeated, so a row is known by its id and a digest of
    all its columns. Rows equal in all of them are copies, of which one stays.
    """
    rows = apart(docs)
    digests = (F.xxhash64(F.lit(k), "document", "text") for k in (1, 2))
    number = F.struct(F.col("document.doc_id").isNull(), "document.doc_id", *digests)
    rows = rows.withColumn("number", number)
    groups = near_duplicates.group_near_duplicates(rows.select("number", "text"), "number")
    firsts = groups.filter(F.col("number") == F.col("group")).select("number").distinct()
    return together(rows.join(firsts, "number", "left_semi").dropDuplicates(["number"]), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that several documents share; a document made of nothing else goes."""
    return with_text(substring_dedup.remove_repeated_passages(apart(docs)), docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages; a document made of nothing else goes."""
    windows = decontamination.read_windows(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return with_text(decontamination.remove_benchmark_passages(apart(docs), windows), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their token ids and places in the training sequences."""
    return packing.pack(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is a table in the session's shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = new_run_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
