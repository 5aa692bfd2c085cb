"""Byte-pair encoding of whole corpora, and decoding, with a lexicon of frequent words.

The words that a corpus has most are compiled, with their ids as output, into
a minimal acyclic transducer: an automaton in which words share beginnings and
endings. It is one file that Spark takes to every executor, where all workers
map it into memory. Each batch's distinct words walk through it together. Those
that it doesn't accept are merged by the vocabulary's own rules, so the ids are
the tokenizer's, whatever the lexicon holds.
"""

from __future__ import annotations

import json
import os
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from chatlake.llm import columns, rolling
from chatlake.llm.tokens import byte_letters
from chatlake.session import new_run_dir, scratch_dir, written

#: Letters and digits of scripts that may have grown since the tokenizer's library was built.
RECENT = r"(?=[\p{L}\p{N}])[^\u0000-՗א-תؠ-ەก-๛Ḁ-῿ぁ-ヿ一-龥가-힣]"
BREAK = regex.compile(r"(?<=\S)\s")
AT_ONCE = 1 << 22
"""Characters split, and words looked up, at once; bounds the memory of a very long text."""
BLANK, WHITE, LETTER, DIGIT, SIGN, NEW, EDGE = range(7)
"""What a character counts as: a space, other white space, ..., one of a grown script, or none, beyond an end of the text."""
TOGETHER = 10_000
"""Words outside the lexicon that are merged in one call."""
LONGEST = 32
"""Bytes of a word in the lexicon, at most."""


@cache
def kinds() -> np.ndarray:
    """The kind of every code point."""
    every, out = "".join(map(chr, range(0x110000))), np.full(0x110000, SIGN, np.uint8)
    for kind, pattern in ((WHITE, r"\s+"), (LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (NEW, f"(?:{RECENT})+")):
        for found in regex.finditer(pattern, every):
            out[found.start() : found.end()] = kind
    out[ord(" ")] = BLANK
    return out


def word_begins(chars: np.ndarray, kind: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Which characters begin a word, in texts that begin at the heads.

    Letters, digits and signs form words of their own, with one space before
    them. The other white space ahead of a word is one, and so is a last line
    break or the like. An apostrophe that begins a word takes the letters of a
    short form (s, t, m, d, re, ve, ll) and no more.
    """
    before, after = np.empty_like(kind), np.empty_like(kind)
    before[1:], after[:-1] = kind[:-1], kind[1:]
    before[heads], after[heads - 1] = EDGE, EDGE
    white = kind <= WHITE
    begins = np.where(white, (before > WHITE) | (after > WHITE) & (after != EDGE), (kind != before) & (before != BLANK))
    quotes = np.flatnonzero((chars == ord("'")) & (before != SIGN) & (before != BLANK) & (after == LETTER))
    first, far = chars[quotes + 1], after[quotes + 1] != EDGE
    second = np.where(far, chars[np.minimum(quotes + 2, len(chars) - 1)], 0)
    short = np.isin(first, [ord(c) for c in "stmd"])
    long = np.logical_or.reduce([(first == ord(a)) & (second == ord(b)) for a, b in ("re", "ve", "ll")])
    begins[quotes[short | long] + 1] = False
    ends = np.append(quotes[short] + 2, quotes[long] + 3)
    begins[ends[ends < len(begins)]] = True
    return begins


class Codec:
    """Splitting, merging and decoding by a byte-level tokenizer file."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = byte_letters()
        with open(path, encoding="utf-8") as file:
            told = json.load(file)
        added = told["added_tokens"]
        if any(x[flag] for x in added for flag in ("single_word", "lstrip", "rstrip", "normalized")) or told["normalizer"] or told["pre_tokenizer"] != BYTE_LEVEL:
            raise ValueError(f"{path} is no plain byte-level tokenizer")
        self.added = {x["content"]: x["id"] for x in added}
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if added else None

    def parts(self, texts: list[str | None]) -> Iterator[tuple[list[str], list[int]]]:
        """The texts in parts that begin where words certainly do, some at a time, and the row of each.

        A word never goes on from a character to white space. An added token in
        a text is a part of its own.
        """
        found, rows, size = [], [], 0
        for row, text in enumerate(texts):
            for i, part in enumerate(self.split.split(text or "") if self.split else [text or ""]):
                lo = 0
                while lo < len(part):
                    end = None if i % 2 else BREAK.search(part, lo + AT_ONCE)
                    hi = end.start() if end else len(part)
                    found.append(part[lo:hi])
                    rows.append(row)
                    size += hi - lo
                    lo = hi
                    if size >= AT_ONCE:
                        yield found, rows
                        found, rows, size = [], [], 0
        if found:
            yield found, rows

    def words(self, parts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The words of such parts, one after another, and how many lie before each part and in all."""
        chars = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
        heads = np.append(0, np.cumsum([len(x) for x in parts]))
        kind = kinds()[chars]
        begins = word_begins(chars, kind, heads[:-1])
        recent = np.searchsorted(heads, np.flatnonzero(kind == NEW), "right") - 1
        for i in np.unique(recent):
            begins[heads[i] : heads[i + 1]] = False
            begins[heads[i] + np.array([a for _, (a, _) in self.tokenizer.pre_tokenizer.pre_tokenize_str(parts[i])])] = True
        for i, part in enumerate(parts):
            if part in self.added:
                begins[heads[i] + 1 : heads[i + 1]] = False
        data = np.frombuffer("".join(parts).encode(), np.uint8)
        at = np.flatnonzero(begins)
        before = np.searchsorted(at, heads)
        if len(data) > len(chars):
            at = np.flatnonzero((data & 0xC0) != 0x80)[at]
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(np.append(at, len(data))), pa.py_buffer(data)), before

    def merge(self, word: str) -> bytes:
        """The little-endian 32-bit ids of one word by the vocabulary's merges."""
        if word in self.added:
            return np.array([self.added[word]], "<u4").tobytes()
        shown = word.translate(self.letters) if word.isascii() else "".join(map(self.letters.__getitem__, word.encode()))
        return np.array([x.id for x in self.tokenizer.model.tokenize(shown)], "<u4").tobytes()

    def merge_all(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many words, one after another, and how many each has.

        Words that begin with a blank and end without one are merged together:
        written one behind the other, they are split again as they are.
        """
        sizes = np.zeros(len(words), np.int64)
        joined = [i for i, w in enumerate(words) if w[0] == " " and not w[-1].isspace()]
        found = [np.zeros(0, "<u4")]
        for lo in range(0, len(joined), TOGETHER):
            some = joined[lo : lo + TOGETHER]
            coded = self.tokenizer.encode("".join([words[i] for i in some]), add_special_tokens=False)
            counts = np.bincount(np.array(coded.word_ids, np.int64), minlength=len(some))
            if len(counts) != len(some):
                raise ValueError("words that were written together are split in another way")
            sizes[some] = counts
            found.append(np.array(coded.ids, "<u4"))
        alone = np.flatnonzero(sizes == 0)
        merged = [self.merge(words[i]) for i in alone]
        sizes[alone] = [len(x) // 4 for x in merged]
        order = np.append(np.array(joined, np.int64), alone)
        begins = np.empty(len(words), np.int64)
        begins[order] = np.cumsum(sizes[order]) - sizes[order]
        return spread_out(np.concatenate([*found, np.frombuffer(b"".join(merged), "<u4")]), begins, sizes)[0], sizes

    @cached_property
    def tokens(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each id's bytes begin, and the bytes of all ids."""
        back = {letter: byte for byte, letter in self.letters.items()}
        names = {i: name for name, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        found = [bytes(back[c] for c in names[i]) if i in names else b"" for i in range(max(names) + 1)]
        return np.concatenate([[0], np.cumsum([len(x) for x in found])]), np.frombuffer(b"".join(found), np.uint8)


BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}


def compile_lexicon(entries: dict[bytes, bytes]) -> np.ndarray:
    """The entries as a minimal transducer in one array of numbers.

    States with the same words ahead are one. An edge's output is the number
    of words that come before those behind it, so that the outputs along a
    word add up to its place among all words, where its ids stand.
    """
    words = sorted(entries)
    states: dict[tuple, int] = {}
    sizes: list[int] = []
    edges: list[tuple[int, int, int]] = []

    def state(lo: int, hi: int, at: int) -> int:
        """The state behind the first bytes that words lo to hi share."""
        final = len(words[lo]) == at
        ways, i = [], lo + final
        while i < hi:
            j = bisect_right(words, words[i][at], i, hi, key=lambda w: w[at])
            ways.append((words[i][at], state(i, j, at + 1)))
            i = j
        shape = (final, *ways)
        if shape not in states:
            own = states[shape] = len(sizes)
            before = int(final)
            for byte, target in ways:
                edges.append((own << 8 | byte, target, before))
                before += sizes[target]
            sizes.append(before)
        return states[shape]

    start = state(0, len(words), 0) if words else 0
    final = np.array([shape[0] for shape in states] or [False], np.int64)
    table = np.array(sorted(edges), np.int64).reshape(-1, 3)
    at = np.concatenate([[0], np.cumsum([len(entries[w]) // 4 for w in words])])
    ids = np.frombuffer(b"".join(entries[w] for w in words), "<u4")
    return np.concatenate([[start, len(table), len(final), len(at)], table.T.ravel(), final, at, ids]).astype(np.int64)


class Lexicon:
    """A compiled transducer, mapped from its file."""

    def __init__(self, numbers: np.ndarray):
        self.start, edges, states, words = map(int, numbers[:4])
        parts = np.split(numbers[4:], np.cumsum([edges, edges, edges, states, words]))
        self.keys, self.targets, self.outputs, self.final, self.at, self.ids = parts

    def find(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The place of every word, which lies at data[at[i]:at[i + 1]], or -1."""
        length = np.diff(at)
        place, state = np.zeros(len(length), np.int64), np.full(len(length), self.start)
        left = np.flatnonzero(length <= LONGEST) if len(self.keys) else np.zeros(0, np.int64)
        place[length > LONGEST if len(self.keys) else slice(None)] = -1
        for i in range(LONGEST + 1):
            over = length[left] == i
            done = left[over]
            place[done[self.final[state[done]] == 0]] = -1
            left = left[~over]
            if not len(left):
                break
            key = state[left] << 8 | data[at[left] + i]
            k = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[k] == key
            place[left[~known]] = -1
            left, k = left[known], k[known]
            state[left] = self.targets[k]
            place[left] += self.outputs[k]
        return place


@cache
def codec(path: str) -> Codec:
    return Codec(path)


@cache
def lexicon(name: str) -> Lexicon:
    """The lexicon file that Spark has brought to this machine."""
    return Lexicon(np.memmap(SparkFiles.get(name), np.int64, "r"))


def spread_out(values: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs values[begin:begin + size] one after another, and where each ends."""
    ends = np.cumsum(sizes)
    return values[np.repeat(begins - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)], ends


def look_up(parts: list[str], coder: Codec, known: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the parts of texts, one after another, and how many each part has."""
    words, before = coder.words(parts)
    coded = words.dictionary_encode()
    texts = rolling.Texts(coded.dictionary)
    place = known.find(texts.data, texts.offsets)
    unseen = np.flatnonzero(place < 0)
    merged, lengths = coder.merge_all(coded.dictionary.take(pa.array(unseen)).to_pylist())
    ids = np.concatenate([known.ids.astype("<u4"), merged])
    begins, sizes = known.at[place], np.where(place < 0, 0, known.at[np.minimum(place + 1, len(known.at) - 1)] - known.at[place])
    sizes[unseen] = lengths
    begins[unseen] = len(known.ids) + np.cumsum(lengths) - lengths
    which = coded.indices.to_numpy()
    ids, ends = spread_out(ids, begins[which], sizes[which])
    return ids, np.diff(np.append(0, ends)[before])


def frequent_words(docs: DataFrame, text: str, tokenizer: str, n: int) -> list[str]:
    """At most n words that occur most in all texts; of several that occur equally often all or none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(tokenizer)
        for batch in batches:
            for parts, _ in coder.parts(batch.column(0).to_pylist()):
                words, _ = coder.words(parts)
                found = words.filter(pc.less_equal(pc.binary_length(words), LONGEST)).value_counts()
                yield pa.RecordBatch.from_arrays([found.field(0).cast(pa.string()), found.field(1)], ["word", "n"])

    counted = docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    with scratch_dir(docs.sparkSession, "words") as folder:
        counted = written(counted.where("n > 1"), folder)
        step = F.floor(F.log2("n") * 16)  # a few hundred steps for counts of any size
        steps = sorted(map(tuple, counted.groupBy(step).count().collect()), reverse=True)
        enough = [k for (k, _), total in zip(steps, np.cumsum([x for _, x in steps]), strict=True) if total <= n]
        return [r.word for r in counted.where(step >= enough[-1]).select("word").collect()] if enough else []


def publish_lexicon(spark: SparkSession, words: list[str], tokenizer: str) -> str:
    """Compile the words and have Spark take the file to every executor; returns its name."""
    coder = codec(tokenizer)
    data = compile_lexicon({w.encode(): coder.merge(w) for w in words}).tobytes()
    name = f"lexicon-{uuid.uuid4().hex}"
    path = f"{new_run_dir(spark, 'lexicon')}/{name}"
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = place.getFileSystem(spark._jsc.hadoopConfiguration()).create(place)
    out.write(bytearray(data))
    out.close()
    spark.sparkContext.addFile(path)
    return name


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode(docs: DataFrame, text: str = "text", tokenizer: str | None = None, words: int = 50_000) -> DataFrame:
    """docs with ``ids``, the little-endian 32-bit token ids of their texts.

    They are what the tokenizer itself gives without adding special tokens; a
    null or empty text has none. ``tokenizer`` is the file of a byte-level
    tokenizer, by default byte_bpe_50k.json in $TOKENIZER_DIR. ``words`` is the
    size of the lexicon, which is counted over all texts and only makes
    encoding faster. An input column named ids is replaced.
    """
    tokenizer = tokenizer or tokenizer_file()
    name = publish_lexicon(docs.sparkSession, frequent_words(docs, text, tokenizer, words), tokenizer)

    def compute(column: pa.Array) -> list[pa.Array]:
        coder, known = codec(tokenizer), lexicon(name)
        found, sizes = [np.zeros(0, "<u4")], np.zeros(len(column), np.int64)
        for parts, rows in coder.parts(column.to_pylist()):
            ids, counts = look_up(parts, coder, known)
            np.add.at(sizes, rows, counts)
            found.append(ids)
        at = np.append(0, np.cumsum(sizes)) * 4
        ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(at), pa.py_buffer(np.concatenate(found))])
        return [column, ids.cast(pa.binary())]

    return columns.add(docs, text, f"{text} string, ids binary", compute)


def decode(docs: DataFrame, ids: str = "ids", text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """docs with the text that their token ids stand for, added tokens included.

    Bytes that are no UTF-8 become replacement characters; null ids give an
    empty text. An input column named as the text is replaced.
    """
    tokenizer = tokenizer or tokenizer_file()
    kept = [f for f in docs.schema if f.name != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, data = codec(tokenizer).tokens
        sizes = np.diff(at)
        for batch in batches:
            found = []
            for row in batch.column(ids):
                own = np.frombuffer(row.as_buffer() or b"", "<u4")
                ends = np.cumsum(sizes[own])
                place = np.repeat(at[own] - ends + sizes[own], sizes[own]) + np.arange(ends[-1] if len(ends) else 0)
                found.append(data[place].tobytes().decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(found, pa.string())], [*(f.name for f in kept), text])

    return docs.mapInArrow(run, T.StructType([*kept, T.StructField(text, T.StringType())]))


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """The tokens of every document, and digests of their ids and of the text that these give back."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    back = decode(encode(docs).select("doc_id", "ids"))
    length = F.octet_length("ids").cast("long") / 4
    return back.select("doc_id", length.cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
