"""Identify the language of texts by character n-grams.

The model is a sparse multinomial logistic regression on TF-IDF weights of
hashed character bigrams and trigrams. It is trained with follow-the-
regularised-leader steps, whose L1 part leaves most weights at zero and whose
L2 part keeps the rest small; a temperature fitted on texts left out of the
training calibrates its probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.llm import columns, rolling

AT_ONCE = 1 << 20
"""Bytes of text whose n-grams are held at once."""
BITS = 14
"""N-grams are hashed to 2**BITS features."""
SCALE = 20.0
"""What the relative frequencies of a text add up to before they are weighted."""
UNKNOWN = "und"


@dataclass
class Model:
    labels: list[str]
    weights: np.ndarray
    """One row per feature, its inverse document frequency included; one column per label."""
    bias: np.ndarray
    temperature: float = 1.0


@cache
def letters() -> np.ndarray:
    """What each code point counts as: its lower-case letter, or 0 for anything but letters."""
    out = np.zeros(0x110000, np.uint32)
    for i in range(0x110000):
        if (c := chr(i)).isalpha():
            out[i] = ord(c.lower()[0])
    return out


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Offsets of the rows' characters, the two features that begin at each, and which are letters."""
    texts = rolling.Texts(column)
    chars = letters()[np.frombuffer(texts.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)]
    begins = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    offsets = begins[texts.offsets]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    second, third = np.zeros_like(chars), np.zeros_like(chars)
    second[:-1], third[:-2] = chars[1:], chars[2:]
    second[last], third[last], third[np.maximum(last - 1, 0)] = 0, 0, 0
    pair = chars * np.uint32(0x9E3779B1) + second * np.uint32(0x85EBCA6B)
    triple = (pair ^ (pair >> np.uint32(15))) * np.uint32(0xC2B2AE35) + (third + np.uint32(1)) * np.uint32(0x27D4EB2F)
    return offsets, np.stack([pair >> np.uint32(32 - BITS), triple >> np.uint32(32 - BITS)]), chars > 0


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values of each row; an empty row sums to zero."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]), np.float64)
    full = np.diff(offsets) > 0
    if full.any():
        out[full] = np.add.reduceat(values, offsets[:-1][full], axis=0, dtype=np.float64)
    return out


def document_frequencies(docs: DataFrame, text: str) -> tuple[int, np.ndarray]:
    """Number of texts, and in how many each feature occurs, over all of docs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(1 << BITS, np.int64), 0
        for batch in batches:
            for part in rolling.by_size(batch, text, AT_ONCE):
                offsets, grams, _ = features(part.column(text))
                for lo in range(0, part.num_rows, 1000):
                    at = offsets[lo : lo + 1001]
                    seen = np.zeros((len(at) - 1, 1 << BITS), bool)
                    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
                    for x in grams:
                        seen[row, x[at[0] : at[-1]]] = True
                    total += seen.sum(axis=0)
                n += part.num_rows
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(total[used], n))], ["feature", "n"])

    rows = docs.select(text).mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect()
    found = dict(map(tuple, rows))
    n, out = found.pop(-1, 0), np.zeros(1 << BITS, np.int64)
    out[list(found)] = list(found.values())
    return n, out


def sample(docs: DataFrame, text: str, label: str, per_label: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Label, features and their relative frequencies of about per_label texts of each label."""
    counts = docs.groupBy(label).count().collect()
    share = F.create_map(*(F.lit(x) for k, n in counts for x in (k, min(1.0, per_label / n)))) if counts else F.create_map()
    chosen = docs.filter(F.pmod(F.xxhash64(*docs.columns), F.lit(1 << 20)) < share[F.col(label)] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for k, row in zip(batch.column(label).to_pylist(), range(batch.num_rows), strict=True):
                _, grams, _ = features(batch.column(text).slice(row, 1))
                used, n = np.unique(grams, return_counts=True)
                out.append((k, used.astype(np.int32), (n / max(1, n.sum())).astype(np.float32)))
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in out], pa.string()), *(pa.array([x[i].tobytes() for x in out], pa.binary()) for i in (1, 2))], ["label", "used", "n"])

    rows = chosen.select(F.col(label).cast("string").alias(label), text).mapInArrow(count, "label string, used binary, n binary").collect()
    return [(k, np.frombuffer(a, np.int32), np.frombuffer(b, np.float32)) for k, a, b in sorted(map(tuple, rows))]


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(docs: DataFrame, text: str = "text", label: str = "lang", per_label: int = 500, epochs: int = 5, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.002, l2: float = 0.01) -> Model:
    """Train on about per_label texts of each label; document frequencies come from all of docs.

    Rows without a label are left out. Without any labelled row the model has
    no labels and finds every text unknown.
    """
    docs = docs.filter(F.col(label).isNotNull())
    n, found = document_frequencies(docs, text)
    if not n:
        return Model([], np.zeros((1 << BITS, 0), np.float32), np.zeros(0))
    idf = np.log((1 + n) / (1 + found)) + 1
    rows = sample(docs, text, label, per_label)
    labels = sorted({k for k, _, _ in rows})
    at = {k: i for i, k in enumerate(labels)}
    order = np.random.default_rng(0).permutation(len(rows))
    held, used = order[: len(rows) // 5], order[len(rows) // 5 :]
    z, g2 = np.zeros((2, (1 << BITS) + 1, len(labels)))

    def weights(i: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[i]) <= l1, 0, -(z[i] - np.sign(z[i]) * l1) / ((beta + np.sqrt(g2[i])) / alpha + l2))

    def inputs(row: int) -> tuple[np.ndarray, np.ndarray]:
        _, i, x = rows[row]
        return np.append(i, 1 << BITS), np.append(x * idf[i] * SCALE, 1.0)

    for _ in range(epochs):
        for row in used:
            i, x = inputs(row)
            w = weights(i)
            error = softmax(x @ w)
            error[at[rows[row][0]]] -= 1
            g = x[:, None] * error
            step = (np.sqrt(g2[i] + g * g) - np.sqrt(g2[i])) / alpha
            z[i] += g - step * w
            g2[i] += g * g
    w = weights(slice(None))
    model = Model(labels, (w[:-1] * idf[:, None] * SCALE).astype(np.float32), w[-1])
    if len(held):
        logits = np.stack([inputs(row)[1] @ w[inputs(row)[0]] for row in held])
        own = [at[rows[row][0]] for row in held]
        heats = np.geomspace(0.05, 20, 200)
        model.temperature = float(heats[np.argmin([-np.log(softmax(logits / t)[np.arange(len(own)), own] + 1e-12).mean() for t in heats])])
    return model


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """docs with ``lang_pred``, the likeliest label, and ``score``, its probability.

    A null text or one without any letter is ``und`` with score 0. An input
    column named as an added one is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list[pa.Array]:
        m = shared.value
        if not m.labels:
            return [column, pa.array([UNKNOWN] * len(column), pa.string()), pa.array(np.zeros(len(column)))]
        offsets, grams, is_letter = features(column)
        total = sum(sums(m.weights[x], offsets) for x in grams)
        chance = softmax((total / np.maximum(2 * np.diff(offsets), 1)[:, None] + m.bias) / m.temperature)
        known = sums(is_letter, offsets) > 0
        best = np.where(known, chance.argmax(axis=1), len(m.labels))
        return [column, pa.array(np.array([*m.labels, UNKNOWN], object)[best], pa.string()), pa.array(np.where(known, chance.max(axis=1), 0.0))]

    return columns.add(docs, text, f"{text} string, lang_pred string, score double", compute, AT_ONCE)


def held_out(key: str) -> Column:
    """Whether a row is left out of training: every fifth, by a checksum of its key."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document, by a model trained on four fifths of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    model = fit(docs.filter(~held_out("doc_id")))
    out = identify(docs.select("doc_id", "text", held_out("doc_id").alias("held_out")), model)
    return out.select("doc_id", "held_out", "lang_pred", "score")
