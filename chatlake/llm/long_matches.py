"""Remove byte strings that occur more than once in a corpus.

Every window of the match length has an anchor: its byte n-gram with the
smallest hash. Equal windows have equal anchors, so a window whose anchor
occurs once in the corpus occurs once itself. The other windows are told apart
by a hash of all their bytes. Those hashes are spread evenly, so a passage that
many texts have after different beginnings fills no single task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.llm import blocks, rolling
from chatlake.session import new_run_dir, written

GRAM = 64
AT_ONCE = 1 << 21
"""Windows looked at together; also bounds the memory of a very long text."""
ADDED = "kept binary, n_bytes long, n_removed long, n_spans long"


def stretches(texts: rolling.Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: first byte, end of the last window, and hash of the anchor.

    A run is one wherever it lies, also across the parts looked at together:
    an anchor must not count twice because of where its text happens to stand.
    """
    long = np.flatnonzero(np.diff(texts.offsets) >= length)
    starts = rolling.covered(len(texts.data), texts.offsets[long], np.diff(texts.offsets)[long] - length + 1)
    out, span = [], length - GRAM + 1
    for lo in range(0, len(starts) - length + 1, AT_ONCE):
        on = starts[lo : min(lo + AT_ONCE, len(starts) - length + 1)]
        data = rolling.BYTE_VALUES[texts.data[lo : lo + len(on) + length - 1]]
        at = np.arange(len(data) - GRAM + 1)
        grams = rolling.run_hashes(data, at, at + GRAM)
        least, width = grams & ~np.uint64(0x3FFFFF) | at.astype(np.uint64), 1
        while 2 * width <= span:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        place = (np.minimum(least[: len(on)], least[span - width : span - width + len(on)]) & np.uint64(0x3FFFFF)).astype(np.int64)
        first, last = on.copy(), on.copy()
        same = on[1:] & on[:-1] & (place[1:] == place[:-1])
        first[1:] &= ~same
        last[:-1] &= ~same
        first, end = np.flatnonzero(first), np.flatnonzero(last) + length
        out.append((first + lo, end + lo, rolling.mix(grams[place[first]]), place[first] + lo))
    if not out:
        return *np.zeros((2, 0), np.int64), np.zeros(0, np.uint64)
    first, end, anchor, place = (np.concatenate(x) for x in zip(*out, strict=True))
    apart = np.append(True, (place[1:] != place[:-1]) | (first[1:] != end[:-1] - length + 1))[: len(first)]
    last = np.append(apart[1:], True)[: len(first)]
    return first[apart], end[last], anchor[apart]


def windows(texts: rolling.Texts, length: int, answers: pa.Table, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """First byte and hash of every window whose anchor is repeated, by the answers to the block."""
    first, end, anchor = stretches(texts, length)
    again = blocks.repeated(anchor, answers, bits)
    starts = np.flatnonzero(rolling.covered(len(texts.data), first[again], (end - first)[again] - length + 1))
    return starts, texts.hash_words(starts, starts + length)


def remove_long_matches(docs: DataFrame, text: str = "text", length: int = 400) -> DataFrame:
    """The rows of docs with every byte taken out that lies in a repeated string of the length.

    Texts count as UTF-8 bytes; matches never cross texts. Strings are judged
    on the input, so all copies go, and overlapping ones count. Added columns:
    ``kept`` (the bytes left), ``n_bytes``, ``n_removed`` and ``n_spans``
    (maximal runs removed). A null text is empty; a shorter one keeps all its
    bytes. Repeated rows count as copies of each other. An input column named
    as an added one is replaced.
    """
    dealt, bits = blocks.deal(docs, text)
    schema, unpack = blocks.restored(docs, text, ADDED)
    anchors = blocks.shared_hashes(dealt, bits, lambda table: stretches(rolling.Texts(table.column("text")), length)[2])
    anchors = written(anchors, new_run_dir(docs.sparkSession, "anchors"))
    shared = blocks.shared_hashes(dealt, bits, lambda table, answers: windows(rolling.Texts(table.column("text")), length, answers, bits)[1], anchors)
    answered = anchors.withColumn("full", F.lit(False)).union(shared.withColumn("full", F.lit(True)))

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts, full = rolling.Texts(table.column("text")), answers.column("full")
        starts, hashes = windows(texts, length, answers.filter(pc.invert(full)), bits)
        gone = rolling.covered(len(texts.data), starts[blocks.repeated(hashes, answers.filter(full), bits)], length)
        return pa.table([table.column("row"), *without(texts, gone)], names=schema.names)

    return unpack(dealt.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(cut, schema))


def without(texts: rolling.Texts, gone: np.ndarray) -> list[pa.Array]:
    """The texts without the bytes that are gone, the numbers of bytes and of those gone, and of their runs."""
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    heads = texts.offsets[:-1][texts.offsets[:-1] < len(gone)]
    begins[heads] = gone[heads]
    removed, runs = (np.concatenate([[0], np.cumsum(x)])[texts.offsets] for x in (gone, begins))
    kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(removed) - 1, [None, pa.py_buffer(texts.offsets - removed), pa.py_buffer(texts.data[~gone])])
    return [kept.cast(pa.binary()), pa.array(np.diff(texts.offsets)), pa.array(np.diff(removed)), pa.array(np.diff(runs))]


def kept_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its bytes, those in long strings that repeat in the corpus, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return remove_long_matches(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
