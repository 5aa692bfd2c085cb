"""Find nearest vectors through randomly rotated one-bit codes.

Vectors are dealt to the centroids of a sample. Each keeps, beside itself, the
signs of its rotated residual as packed bits, the residual's length, and the
share of it that the bits capture. From these a query's distances are estimated
within error bounds; only vectors whose lower bound reaches the best upper
bounds are measured exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SAMPLE = 20_000
"""Vectors that the centroids are fitted on, at most about."""
BLOCK = 20_000
"""Vectors of one centroid that are searched in one task, about."""
WIDTH = 4.0
"""Error bounds in standard deviations of the estimate."""


@dataclass
class Index:
    centroids: np.ndarray
    rotation: np.ndarray

    def nearest(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """The n nearest centroids of each vector."""
        gap = (self.centroids**2).sum(axis=1) - 2 * vectors @ self.centroids.T
        return np.argsort(gap, axis=1, kind="stable")[:, :n]


def usable(vector: str) -> Column:
    """Whether a vector has finite components only, one of them not zero."""
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(x, lambda v: v != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def fit(vectors: DataFrame, total: int, rounds: int = 10) -> Index:
    """Centroids of a sample by k-means, about an eighth of the root of the number of vectors, and a random rotation."""
    chosen = vectors.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) <= SAMPLE / total * (1 << 20)).select("vector")
    sample = np.array([r[0] for r in chosen.collect()] or [vectors.first().vector], np.float64)
    rng = np.random.default_rng(0)
    sample = sample[np.lexsort(sample.T)]
    n = min(len(sample), int(total**0.5 / 8) + 1)
    index = Index(sample[rng.permutation(len(sample))[:n]], np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))[0])
    for _ in range(rounds):
        own = index.nearest(sample, 1)[:, 0]
        counts = np.bincount(own, minlength=n)
        sums = np.zeros_like(index.centroids)
        np.add.at(sums, own, sample)
        index.centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], index.centroids)
    return index


def encode(index: Index, vectors: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, length and captured share of each rotated residual."""
    rest = (vectors - index.centroids[cells]) @ index.rotation
    length = np.linalg.norm(rest, axis=1)
    share = np.abs(rest).sum(axis=1) / np.maximum(length, 1e-300) / rest.shape[1] ** 0.5
    return np.packbits(rest > 0, axis=1), length, np.where(length > 0, share, 1.0)


def bounds(index: Index, cell: int, queries: np.ndarray, bits: np.ndarray, length: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bound of the squared distance of every query to every code of a cell."""
    size = queries.shape[1]
    signs = (np.unpackbits(bits, axis=1, count=size).astype(np.float32) * 2 - 1) / size**0.5
    rest = (queries - index.centroids[cell]) @ index.rotation
    away = np.linalg.norm(rest, axis=1)[:, None]
    inner = rest.astype(np.float32) @ signs.T / share
    error = WIDTH * away * np.sqrt(np.maximum(1 - share**2, 0)) / share / max(size - 1, 1) ** 0.5
    middle = away**2 + length**2
    slack = 1e-5 * middle
    return middle - 2 * length * (inner + error) - slack, middle - 2 * length * (inner - error) + slack


def search(vectors: DataFrame, queries: DataFrame, key: str, vector: str, k: int = 10, probes: float = 1.0) -> DataFrame:
    """(query_id, rank, key, score): the k nearest vectors found for each query, by Euclidean distance.

    Both frames have the key and the vector. A query's own row is no candidate;
    of equal distances the smaller key comes first. Vectors that are null, zero,
    hold null or non-finite components, or have another length than most take
    no part. Of many equal vectors the k + 1 with the smallest keys are kept,
    as no others can be in a result. ``probes`` is the share of centroids,
    nearest first, whose codes are searched, eight at least; a smaller share
    is faster but only finds most neighbours where vectors form clusters.
    """
    spark = vectors.sparkSession
    valid = vectors.filter(usable(vector)).select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    sizes = valid.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, id long, score double"
    if sizes is None:
        return spark.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    size, total = sizes
    valid = valid.filter(F.size("vector") == size)
    equal = Window.partitionBy("vector").orderBy("id")
    valid = valid.withColumn("n", F.row_number().over(equal)).filter(F.col("n") <= k + 1).drop("n")
    index = fit(valid, total)
    shared = spark.sparkContext.broadcast(index)
    count = len(index.centroids)
    probed = min(count, max(8, round(count * probes)))

    def assign(batches):
        for batch in batches:
            x = matrix(batch.column("vector"))
            cells = shared.value.nearest(x, 1)[:, 0]
            bits, length, share = encode(shared.value, x, cells)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells), pa.array([b.tobytes() for b in bits], pa.binary()), pa.array(length), pa.array(share)], ["id", "vector", "cell", "bits", "length", "share"])

    def probe(batches):
        for batch in batches:
            cells = shared.value.nearest(matrix(batch.column("vector")), probed)
            row = pa.array(np.repeat(np.arange(len(cells)), cells.shape[1]))
            yield pa.RecordBatch.from_arrays([*(c.take(row) for c in batch.columns), pa.array(cells.ravel())], ["id", "vector", "cell"])

    def compare(group, codes: pa.Table, asked: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if codes.num_rows and asked.num_rows:
            x, ids = matrix(codes.column("vector")), codes.column("id").to_numpy()
            bits = np.frombuffer(b"".join(codes.column("bits").to_pylist()), np.uint8).reshape(len(ids), -1)
            cell, out = codes.column("cell")[0].as_py(), []
            for lo in range(0, asked.num_rows, 256):
                some = asked.slice(lo, 256)
                q, own = matrix(some.column("vector")), some.column("id").to_numpy()
                low, high = bounds(shared.value, cell, q, bits, codes.column("length").to_numpy(), codes.column("share").to_numpy())
                high[own[:, None] == ids] = np.inf
                limit = np.partition(high, k - 1, axis=1)[:, k - 1] if len(ids) > k else np.full(len(q), np.inf)
                for i in range(len(q)):
                    near = np.flatnonzero((low[i] <= limit[i]) & (ids != own[i]))
                    score = np.sqrt(((x[near] - q[i]) ** 2).sum(axis=1))
                    best = np.lexsort((ids[near], score))[:k]
                    out.append((np.full(len(best), own[i]), ids[near][best], score[best]))
            found = [np.concatenate(c) for c in zip(*out, strict=True)]
        return pa.table(found, names=["query_id", "id", "score"])

    codes = valid.mapInArrow(assign, "id long, vector array<float>, cell long, bits binary, length double, share double")
    parts = codes.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    codes = codes.join(F.broadcast(parts), "cell").withColumn("part", F.pmod(F.xxhash64("id"), "parts")).drop("parts")
    asked = queries.filter(usable(vector) & (F.size(vector) == size)).select(F.col(key).alias("id"), F.col(vector).alias("vector")).mapInArrow(probe, "id long, vector array<float>, cell long")
    asked = asked.join(F.broadcast(parts), "cell").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
    found = codes.groupBy("cell", "part").cogroup(asked.groupBy("cell", "part")).applyInArrow(compare, schema)
    best = Window.partitionBy("query_id").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all others."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding")
    return search(vectors, vectors.filter(F.col("vec_id") % 100 == 0), "vec_id", "embedding")
