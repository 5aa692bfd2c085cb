"""Find which hashes occur more than once in a corpus without moving a row per hash.

Documents are dealt into blocks of a few megabytes of text by a hash of their
own contents. Each block sends its distinct hashes, packed into one binary
value per range of the hash space, and gets back one bit for each: whether
another block has it too. A hash that fills a third of the corpus therefore
travels once per block, and no group grows with it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_BYTES = 4 << 20
RANGE_BYTES = 12 << 20
"""Text whose hashes share one range; its hashes meet in one task."""

ASKED = "block long, part long, hashes binary"
ANSWERED = "block long, part long, shared binary, digest long"


def deal(docs: DataFrame, text: str) -> tuple[DataFrame, int]:
    """Rows as (block, row, text), and the number of bits that tell ranges of hashes apart.

    ``row`` holds every other column. Equal rows always share a block, so a
    block that is read again holds the same rows.
    """
    total = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    block = F.pmod(F.xxhash64(*others, F.col(text)), F.lit(total // BLOCK_BYTES + 1))
    dealt = docs.select(block.alias("block"), F.struct(*others).alias("row"), F.col(text).alias("text"))
    return dealt, (total // RANGE_BYTES).bit_length()


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Sorted hashes, each once; many times faster than numpy's unique, which hashes them anew."""
    return hashes[np.append(True, hashes[1:] != hashes[:-1])] if len(hashes) else hashes


def ranges(hashes: np.ndarray, bits: int) -> list[tuple[int, np.ndarray]]:
    """Sorted hashes cut where their leading bits change."""
    cuts = np.searchsorted(hashes, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else []
    return [(k, part) for k, part in enumerate(np.split(hashes, cuts)) if len(part)]


def shared_hashes(dealt: DataFrame, bits: int, hashes_of: Callable[..., np.ndarray], known: DataFrame | None = None) -> DataFrame:
    """For each block and range, which of the block's distinct hashes another block has too.

    With earlier answers given as ``known``, hashes_of also gets those to its block.
    """

    def ask(table: pa.Table) -> pa.Table:
        return packed(table, hashes_of(table))

    def ask_again(table: pa.Table, answers: pa.Table) -> pa.Table:
        return packed(table, hashes_of(table, answers))

    def packed(table: pa.Table, hashes: np.ndarray) -> pa.Table:
        block = table.column("block")[0].as_py()
        parts = ranges(distinct(np.sort(hashes)), bits)
        return pa.table({"block": pa.array([block] * len(parts), pa.int64()), "part": pa.array([k for k, _ in parts], pa.int64()), "hashes": pa.array([x.tobytes() for _, x in parts], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        asked = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("hashes")]
        every = np.sort(np.concatenate(asked))
        several = distinct(every[1:][every[1:] == every[:-1]])
        shared = [np.packbits(find(x, several)).tobytes() for x in asked]
        digests = pa.array([digest(x) for x in asked], pa.int64())
        return pa.table({"block": table.column("block"), "part": table.column("part"), "shared": pa.array(shared, pa.binary()), "digest": digests})

    by_block = dealt.groupBy("block")
    asked = by_block.applyInArrow(ask, ASKED) if known is None else by_block.cogroup(known.groupBy("block")).applyInArrow(ask_again, ASKED)
    return asked.groupBy("part").applyInArrow(answer, ANSWERED)


def digest(hashes: np.ndarray) -> int:
    """Tells which hashes an answer is for."""
    return int((np.bitwise_xor.reduce(hashes) ^ np.uint64(len(hashes))).view(np.int64))


def find(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Whether each value is among the sorted ones."""
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def repeated(hashes: np.ndarray, answers: pa.Table, bits: int) -> np.ndarray:
    """Which of a block's hashes occur twice in it or in another block, by the answers to it.

    Answers are one bit for each distinct hash in ascending order, so the rows
    of the block may come in any order.
    """
    values, at, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    several = counts > 1
    told = {k: x for k, *x in zip(answers.column("part").to_pylist(), answers.column("shared"), answers.column("digest").to_pylist(), strict=True)}
    lo = 0
    for k, part in ranges(values, bits):
        shared, asked = told[k]
        if asked != digest(part):
            raise ValueError("the block's texts have changed since its hashes were compared")
        flags = np.frombuffer(shared.as_buffer(), np.uint8)
        several[lo : lo + len(part)] |= np.unpackbits(flags, count=len(part)).astype(bool)
        lo += len(part)
    return several[at]


def restored(docs: DataFrame, text: str, added: str) -> tuple[T.StructType, Callable[[DataFrame], DataFrame]]:
    """Schema of a dealt row with the added columns, and how to give such rows the columns of docs back.

    The text comes back only if it is among the added columns. Any other
    column of docs with the name of an added one gives way to it.
    """
    new = T.StructType.fromDDL(added)
    others = T.StructType([f for f in docs.schema if f.name != text])
    kept = [c for c in others.names if c not in new.names]
    return T.StructType([T.StructField("row", others), *new]), lambda out: out.select(*(F.col("row").getField(c).alias(c) for c in kept), *new.names)
