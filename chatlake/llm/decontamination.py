"""Remove benchmark passages from training texts.

The word windows of all benchmark items form one hash set, which every task
gets whole. Each text's windows are looked up in it, hits are verified word by
word, and the words they cover are cut out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.llm import columns, rolling

LOWER = np.arange(256)
LOWER[0x41:0x5B] += 0x20
IS_WORD = np.zeros(256, bool)
IS_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
"""Words are runs of ASCII letters, digits and all non-ASCII characters, in lower case."""
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

MAX_WORDS = 16_000_000
"""Words of a benchmark that are held at once, at most; its windows take about 30 bytes a word in every worker."""
ADDED = "{text} string, n_words long, n_hit long, items array<string>"


class Windows:
    """The windows of benchmark items: for each length their hashes, first words and items."""

    def __init__(self, ids: pa.Array, texts: pa.Array, length: int):
        self.words, rows = hashed_words(rolling.Texts(texts))[2:]
        self.ids = np.array(ids.cast(pa.string()).to_pylist(), object)
        sizes = np.bincount(rows, minlength=len(ids))
        self.by_length = {}
        for n in np.unique(np.minimum(sizes[sizes > 0], length)):
            at, hashes = rolling.windows(self.words, rows, int(n))
            own = (sizes[rows[at]] == n) | (n == length)
            order = np.argsort(hashes[own], kind="stable")
            at, hashes = at[own][order], hashes[own][order]
            distinct, first = np.unique(hashes, return_index=True)
            self.by_length[int(n)] = distinct, np.append(first, len(hashes)).astype(np.int32), at[first].astype(np.int32), rows[at].astype(np.int32)

    def hits(self, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which words lie in a window, and each row with each item that has a window in it."""
        hit, found = np.zeros(len(words), bool), [np.zeros((0, 2), np.int64)]
        for n, (distinct, first, places, items) in self.by_length.items():
            at, hashes = rolling.windows(words, rows, n)
            k = np.minimum(np.searchsorted(distinct, hashes), len(distinct) - 1)
            same = distinct[k] == hashes
            at, k = at[same], k[same]
            same = (words[at[:, None] + np.arange(n)] == self.words[places[k, None] + np.arange(n)]).all(axis=1)
            at, k = at[same], k[same]
            hit |= rolling.covered(len(words), at, n)
            row, k = np.unique(np.stack([rows[at], k]), axis=1) if len(at) else (at, k)
            counts = first[k + 1] - first[k]
            each = np.repeat(first[k] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            found.append(np.stack([np.repeat(row, counts), items[each]], axis=1))
        row, item = np.unique(np.concatenate(found), axis=0).T
        return hit, row, item


def hashed_words(texts: rolling.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, hash and row of each word."""
    starts, ends, rows = texts.words(IS_WORD)
    return starts, ends, texts.hash_words(starts, ends, rolling.BYTE_VALUES[LOWER]), rows


def read_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text", length: int = 10) -> Windows:
    """Gather the windows of a benchmark, which must be small enough for every executor to hold."""
    size = benchmark.agg(F.coalesce(F.sum(F.regexp_count(text, F.lit(WORD))), F.lit(0))).first()[0]
    if size > MAX_WORDS:
        raise ValueError(f"a benchmark of {size} words is too large to hold at once; remove it in parts of at most {MAX_WORDS} words")
    rows = benchmark.select(F.col(item).cast("string"), F.col(text)).collect()
    return Windows(pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.string()), length)


def remove_benchmark_passages(docs: DataFrame, windows: Windows, text: str = "text") -> DataFrame:
    """The rows of docs with every benchmark window cut out of their text.

    An item shorter than the window length counts as one window. Added
    columns: ``n_words``, ``n_hit`` (words inside any window found) and
    ``items`` (ids of the items that had windows there, each once; an item
    without an id is left out of this list, not out of the search). A null
    text has no words and becomes empty; an empty benchmark hits nothing. An
    input column named as an added one is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(windows)

    def compute(column: pa.Array) -> list[pa.Array]:
        texts = rolling.Texts(column)
        starts, ends, words, rows = hashed_words(texts)
        hit, row, item = shared.value.hits(words, rows)
        every = np.arange(len(column) + 1)
        word = np.searchsorted(rows, every)
        lo, hi = rolling.runs(hit, rows)
        gone = rolling.covered(len(texts.data), starts[lo], ends[hi - 1] - starts[lo])
        cut = np.zeros(len(column), np.int64)
        np.add.at(cut, rows[lo], ends[hi - 1] - starts[lo])
        kept = rolling.strings(texts.offsets - np.concatenate([[0], np.cumsum(cut)]), texts.data[~gone])
        named = shared.value.ids[item]
        known = np.array([x is not None for x in named], bool)
        items = pa.ListArray.from_arrays(pa.array(np.searchsorted(row[known], every), pa.int32()), pa.array(named[known], pa.string()))
        return [kept, pa.array(np.diff(word)), pa.array(np.diff(np.concatenate([[0], np.cumsum(hit)])[word])), items]

    return columns.add(docs, text, ADDED.format(text=text), compute)


def benchmark_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the benchmark items found."""
    windows = read_windows(spark.read.parquet(f"{tables}/benchmark.parquet"))
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    items = F.array_sort(F.array_distinct("items"))
    return remove_benchmark_passages(docs, windows).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
