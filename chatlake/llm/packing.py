"""Pack tokenised documents into training sequences of one length with little padding.

Documents are cut into full sequences and a rest. The rests' lengths form a
histogram, for which a cutting-stock linear program finds patterns: which
lengths to put together, and how often. The rests of each length are ranked,
and their ranks take the places that the patterns offer, so that only the
histogram and the patterns pass through the driver.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlake.llm import cutting_stock, rolling
from chatlake.llm.tokens import encoder
from chatlake.session import new_run_dir

STEP = 16
"""Lengths are told apart in steps of so many tokens."""
RANKED = 50_000
"""Pieces that are ranked in one group."""
PIECES = "start long, length long, ids binary, doc_tokens long"


def cut(docs: DataFrame, text: str, tokenizer: str, end: int, room: int) -> DataFrame:
    """One row per piece of at most ``room`` tokens, with the other columns of its document."""
    new = T.StructType.fromDDL(PIECES)
    kept = [f for f in docs.schema if f.name != text and f.name not in new.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in rolling.by_size(batch, text, 8 << 20):
                ids, at = encoder(tokenizer).encode(part.column(text))
                ids = np.insert(ids, at[1:], end)
                at = at + np.arange(len(at))
                tokens = np.diff(at)
                pieces = -(-tokens // room)
                row = np.repeat(np.arange(len(tokens)), pieces)
                start = (np.arange(len(row)) - (np.cumsum(pieces) - pieces)[row]) * room
                begin = at[row] + start
                data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(np.append(begin, at[-1]) * 4), pa.py_buffer(ids.astype("<u4"))])
                columns = [pa.array(start), pa.array(np.minimum(room, tokens[row] - start)), data.cast(pa.binary()), pa.array(tokens[row])]
                yield pa.RecordBatch.from_arrays([*(part.column(f.name).take(pa.array(row)) for f in kept), *columns], [*(f.name for f in kept), *new.names])

    return docs.mapInArrow(run, T.StructType([*kept, *new]))


def places(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """For ranks from a first to before a last one of a size: items per sequence, and the first sequence."""
    taken, sequence, out = np.zeros(len(sizes), np.int64), 0, []
    for times, pattern in cutting_stock.patterns(sizes, counts, capacity):
        for k in np.flatnonzero(pattern):
            n = times * pattern[k]
            out.append((int(sizes[k]), int(taken[k]), int(taken[k] + n), int(pattern[k]), sequence))
            taken[k] += n
        sequence += times
    return out


def pack(docs: DataFrame, text: str = "text", tokenizer: str | None = None, end: int = 2, room: int = 4096) -> DataFrame:
    """Pieces of docs with the sequence each lies in and its offset there.

    A document's tokens are its ids and one ``end``; a null text has that
    alone. Columns: those of docs without the text, then ``start``,
    ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. The pieces of a sequence follow each other
    without a gap; what is left of it is padding. ``tokenizer`` is the file of
    a tokenizer, by default word_bpe_49k.json in $TOKENIZER_DIR. The pieces are
    kept as a table in the session's shared folder, so that no text is
    tokenised twice. An input column named as an added one is replaced.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = docs.drop("ids_crc32", "sequence_id", "offset")
    folder = new_run_dir(spark, "pieces")
    cut(docs, text, tokenizer, end, room).withColumn("ids_crc32", F.crc32("ids")).write.option("compression", "zstd").parquet(folder)
    pieces = spark.read.parquet(folder)

    size = F.ceil(F.col("length") / STEP).cast("int")
    histogram = np.array(pieces.groupBy(size.alias("size")).count().orderBy("size").collect(), np.int64).reshape(-1, 2)
    slots = spark.createDataFrame(places(histogram[:, 0], histogram[:, 1], room // STEP), "size int, low long, high long, each long, first long")

    small = [c for c in pieces.columns if c != "ids"]
    groups = int(histogram[:, 1].sum()) // RANKED + 1
    dealt = pieces.select(F.struct(*pieces.columns).alias("piece"), size.alias("size"), F.pmod(F.xxhash64(*small), F.lit(groups)).alias("salt"))
    before = Window.partitionBy("size").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    earlier = dealt.groupBy("size", "salt").count().select("size", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("size", "salt").orderBy(*(F.col("piece").getField(c) for c in small))
    ranked = dealt.withColumn("rank", F.row_number().over(within) - 1).join(earlier, ["size", "salt"]).withColumn("rank", F.col("rank") + F.col("earlier"))

    rank = F.col("rank") - F.col("low")
    placed = ranked.join(F.broadcast(slots), (ranked.size == slots.size) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))).select(
        "piece", (F.col("first") + F.floor(rank / F.col("each"))).cast("long").alias("sequence_id"), slots.size.alias("size"), "rank"
    )
    ahead = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("piece.*", "sequence_id", F.coalesce(F.sum("piece.length").over(ahead), F.lit(0)).alias("offset"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return pack(docs).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
