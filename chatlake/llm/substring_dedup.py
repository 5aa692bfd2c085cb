"""Remove passages that occur more than once in a corpus, by counted word windows.

A Rabin-Karp hash is taken of every window of consecutive words. Hashes that
occur more than once, in the same text or another, mark their words; marked
windows that overlap or touch merge into maximal intervals, which are cut out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.llm import blocks, rolling

IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
"""Words are runs of anything but ASCII white space."""

ADDED = "{text} string, n_words long, n_removed long, removed array<struct<first: long, last: long>>"


def remove_repeated_passages(docs: DataFrame, text: str = "text", window: int = 35) -> DataFrame:
    """The rows of docs with their text freed of every repeated window of words.

    The text becomes the words left, joined by one space. Added columns:
    ``n_words``, ``n_removed`` and ``removed`` (first and last word of every
    maximal interval cut out). Windows are judged on the input, so all copies
    of a passage go. A null text has no words and becomes empty; a text
    shorter than the window keeps all its words. Repeated rows count as
    copies of each other. An input column named as an added one is replaced.
    """
    dealt, bits = blocks.deal(docs, text)
    schema, unpack = blocks.restored(docs, text, ADDED.format(text=text))

    def hashes_of(table: pa.Table) -> np.ndarray:
        return window_hashes(rolling.Texts(table.column("text")), window)[-1]

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts = rolling.Texts(table.column("text"))
        starts, ends, rows, at, hashes = window_hashes(texts, window)
        gone = rolling.covered(len(starts), at[blocks.repeated(hashes, answers, bits)], window)
        return pa.table([table.column("row"), *without(texts, starts, ends, rows, gone)], names=schema.names)

    shared = blocks.shared_hashes(dealt, bits, hashes_of)
    return unpack(dealt.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(cut, schema))


def window_hashes(texts: rolling.Texts, window: int) -> tuple[np.ndarray, ...]:
    """Start, end and row of each word; first word and hash of each window."""
    starts, ends, rows = texts.words(IS_WORD)
    return starts, ends, rows, *rolling.windows(texts.hash_words(starts, ends), rows, window)


def without(texts: rolling.Texts, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, gone: np.ndarray) -> list[pa.Array]:
    """The texts without the words that are gone, the numbers of words and of those gone, and their intervals."""
    every = np.arange(len(texts.offsets))
    word = np.searchsorted(rows, every)
    lo, hi = rolling.runs(gone, rows)
    owner = rows[lo]
    spans = pa.StructArray.from_arrays([pa.array(lo - word[owner]), pa.array(hi - 1 - word[owner])], ["first", "last"])
    total = np.concatenate([[0], np.cumsum(gone)])[word]
    removed = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, every), pa.int32()), spans)
    return [texts.joined(starts[~gone], ends[~gone], rows[~gone]), pa.array(np.diff(word)), pa.array(np.diff(total)), removed]


def kept_words(spark, tables: str) -> DataFrame:
    """Per document: its words, those in passages that repeat in the corpus, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    out = remove_repeated_passages(docs)
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
