"""Score texts for toxicity with a weighted lexicon.

Texts are folded first: lower case, and letters that look alike, digits and
signs that stand in for letters become one letter. An Aho-Corasick automaton
then finds every lexicon entry that begins a word. Their weights are summed,
normalised by the length of the text and turned into a probability. Entries
inside an exception phrase do not count.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.llm import columns
from chatlake.llm.language_id import held_out
from chatlake.session import scratch_dir, written

#: Each letter and the characters that are read as it: digits, signs, Cyrillic and Greek letters.
LOOKALIKES = {
    "a": "4@аα",
    "b": "8в",
    "c": "сϲ",
    "e": "3еε€",
    "g": "9",
    "h": "һ",
    "i": "1!|lіι",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "η",
    "o": "0оο",
    "p": "рρ",
    "s": "5$ѕ",
    "t": "7+тτ",
    "u": "υ",
    "v": "ν",
    "x": "хχ",
    "y": "уγ",
}
FOLD = str.maketrans({c: letter for letter, others in LOOKALIKES.items() for c in others} | {0xFF41 + i: chr(0x61 + i) for i in range(26)})
"""The look-alikes, and full-width letters."""
WORD = regex.compile(r"\w+")
PER_LABEL = 3000
"""Toxic and clean texts that a lexicon is learned from, about."""


def fold(text: str) -> str:
    return text.lower().translate(FOLD)


@dataclass
class Lexicon:
    """Folded word beginnings with their weights, phrases that excuse them, and the scale of the score."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    slope: float = 1.0
    offset: float = -2.0

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(fold(phrase)), None))
        if found:
            found.make_automaton()
        return found

    def __getstate__(self) -> dict:
        return {k: v for k, v in vars(self).items() if k != "automaton"}

    def hits(self, folded: str) -> list[tuple[int, int, float]]:
        """Start, end and weight of every entry that begins a word outside exception phrases."""
        found, excused = [], []
        for last, (length, weight) in self.automaton.iter(folded) if self.automaton else ():
            start = last + 1 - length
            if start == 0 or not folded[start - 1].isalnum():
                (excused if weight is None else found).append((start, last + 1, weight))
        if not excused:
            return found
        begins, reach = [], []  # phrases in order, and how far they reach so far
        for start, end, _ in sorted(excused, key=lambda x: x[0]):
            begins.append(start)
            reach.append(max(end, reach[-1] if reach else 0))
        before = [bisect_right(begins, x[0]) for x in found]
        return [x for x, k in zip(found, before, strict=True) if not k or reach[k - 1] < x[1]]

    def density(self, text: str | None) -> float:
        """Weight of a text's hits, the longest at each place, by the square root of its length in hundreds of characters."""
        if not text:
            return 0.0
        folded = fold(text)
        at: dict[int, float] = {}
        for start, _, weight in self.hits(folded):
            at[start] = weight
        return sum(at.values()) / max(1.0, len(text) / 100) ** 0.5

    def chance(self, density: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * density + self.offset, -50, 50)))


def labelled_sample(docs: DataFrame, label: str, per_label: int) -> DataFrame:
    """About per_label rows of either label, chosen by a hash of the row."""
    counts = dict(map(tuple, docs.filter(F.col(label).isin(0, 1)).groupBy(label).count().collect()))
    share = F.when(F.col(label) == 1, F.lit(per_label / max(1, counts.get(1, 0)))).when(F.col(label) == 0, F.lit(per_label / max(1, counts.get(0, 0))))
    return docs.filter(F.pmod(F.xxhash64(*docs.columns), F.lit(1 << 20)) < share * (1 << 20))


def word_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For folded beginnings of words, the number of clean and of toxic texts that have them."""
    found: tuple[Counter, Counter] = Counter(), Counter()
    for batch in batches:
        for label, text in zip(batch.column("label").to_pylist(), batch.column("text").to_pylist(), strict=True):
            words = set(WORD.findall(fold(text or "")))
            found[label].update({w[:n] for w in words for n in range(3, min(len(w), 12) + 1)})
    keys = list(found[0].keys() | found[1].keys())
    yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), *(pa.array([side[k] for k in keys], pa.int64()) for side in found)], ["entry", "clean", "toxic"])


def surprise(share: Column | float) -> Column:
    """How far the counts toxic and clean are from that share of toxic ones: the statistic of a likelihood-ratio test."""
    share, n = F.lit(share), F.col("toxic") + F.col("clean")
    return 2 * sum(F.when(F.col(k) > 0, F.col(k) * F.log(F.col(k) / (n * p))).otherwise(0.0) for k, p in (("toxic", share), ("clean", 1 - share)))


def fit(docs: DataFrame, text: str = "text", label: str = "toxic", per_label: int = PER_LABEL, least: int = 5, certain: float = 20.0) -> Lexicon:
    """Learn a lexicon from about per_label toxic and per_label clean texts.

    An entry is a word beginning found in at least that number of toxic texts,
    and in more of them than chance explains; words of a rare language count
    as much as others. Its weight is the logarithm of how many times as often
    toxic texts have it, so hits of weak entries add up. Phrases in which an
    entry is no sign of toxicity become exceptions. Rows with any other label,
    or none, are left out; without texts of both labels the lexicon is empty
    and every text scores the same low value.
    """
    rows = labelled_sample(docs.select(F.col(label).alias("label"), F.col(text).alias("text")), "label", per_label)
    totals = dict(map(tuple, rows.groupBy("label").count().collect()))
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return Lexicon({})
    counted = rows.mapInArrow(word_beginnings, "entry string, clean long, toxic long").groupBy("entry").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    rate = F.col("toxic") / toxic / ((F.col("clean") + 0.5) / (clean + 1))
    found = counted.filter(F.col("toxic") >= least).select("entry", "clean", "toxic", rate.alias("rate"), surprise(toxic / (toxic + clean)).alias("surprise"))
    entries = {r.entry: r for r in found.filter((F.col("rate") > 1) & (F.col("surprise") >= certain)).collect()}
    chosen = telling({k: r.surprise for k, r in entries.items()})
    lexicon = Lexicon({k: float(np.log(entries[k].rate)) for k in chosen})
    shares = {k: (entries[k].toxic + 0.5) / (entries[k].toxic + entries[k].clean + 1) for k in chosen}

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [(x, share, 1 - k, k) for k, t in zip(batch.column("label").to_pylist(), batch.column("text").to_pylist(), strict=True) for x, share in neighbours(lexicon, shares, fold(t or ""))]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True) if out else [()] * 4, (pa.string(), pa.float64(), pa.int64(), pa.int64()), strict=True)], ["phrase", "share", "clean", "toxic"])

    near = rows.mapInArrow(phrases, "phrase string, share double, clean long, toxic long").groupBy("phrase", "share").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    harmless = (F.col("clean") >= least) & (F.col("toxic") / toxic <= F.col("clean") / clean) & (surprise(F.col("share")) >= certain)
    lexicon = Lexicon(lexicon.weights, sorted({r.phrase for r in near.filter(harmless).select("phrase").collect()}))

    def densities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("label").cast(pa.int64()), pa.array([lexicon.density(x) for x in batch.column("text").to_pylist()], pa.float64())], ["label", "density"])

    y, x = np.array(rows.mapInArrow(densities, "label long, density double").collect(), float).reshape(-1, 2).T
    lexicon.slope, lexicon.offset = logistic(x, y)
    return lexicon


def telling(entries: dict[str, float]) -> list[str]:
    """Of entries that begin one another, those with the highest values."""
    out: set[str] = set()
    beginnings: set[str] = set()
    for entry in sorted(entries, key=lambda k: (-entries[k], -len(k), k)):
        own = {entry[:n] for n in range(1, len(entry) + 1)}
        if entry not in beginnings and own.isdisjoint(out):
            out.add(entry)
            beginnings |= own
    return sorted(out)


def neighbours(lexicon: Lexicon, shares: dict[str, float], folded: str) -> set[tuple[str, float]]:
    """Each hit's word with the word before or after it, and the share of toxic texts among those with the entry."""
    hits = {start: shares[folded[start:end]] for start, end, _ in lexicon.hits(folded)}
    words = [m.span() for m in WORD.finditer(folded)] if hits else []
    return {(folded[a:b], hits[at]) for (a, x), (y, b) in zip(words, words[1:], strict=False) for at in (a, y) if at in hits}


def logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> tuple[float, float]:
    """Slope and offset of a one-variable logistic regression, by Newton steps."""
    design, w = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -50, 50)))
        gradient = design.T @ (p - y) / len(y) + penalty * w
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design / len(y) + penalty * np.eye(2), gradient)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def score(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """docs with ``toxicity``, from 0 to 1; a null or empty text scores as one without hits.

    An input column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def compute(column: pa.Array) -> list[pa.Array]:
        density = np.array([shared.value.density(x) for x in column.to_pylist()], float)
        return [column, pa.array(shared.value.chance(density))]

    return columns.add(docs, text, f"{text} string, toxicity double", compute)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document, by a lexicon learned from labels of four fifths of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic").filter(~held_out("doc_id"))
    with scratch_dir(spark, "toxicity") as folder:
        # The sample is drawn from the labels alone, so only its few thousand texts are moved, once.
        lexicon = fit(written(docs.join(F.broadcast(labelled_sample(labels, "toxic", PER_LABEL)), "doc_id"), folder))
    out = score(docs, lexicon)
    return out.select("doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
