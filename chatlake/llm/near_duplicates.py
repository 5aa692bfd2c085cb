"""Group texts whose bags of word shingles overlap, by weighted minwise hashing.

Every distinct shingle of a text, with its number of occurrences as weight,
starts Poisson processes over dyadic ranges of weight (1, 2, 3-4, 5-8, ...).
Points beyond the weight are left out, and each point goes to a random place of
the signature, which keeps its earliest one. Two signatures then agree at a
place with a probability equal to the weighted Jaccard similarity of the bags.
Bands of the signature propose pairs, whose bags are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlake.llm import columns, rolling
from chatlake.llm.components import components
from chatlake.llm.decontamination import hashed_words
from chatlake.session import new_run_dir, scratch_dir, written

BANDS, ROWS = 24, 5
"""At similarity 0.8, one pair in ten thousand shares no band."""
PLACES = BANDS * ROWS
ROW_BITS = np.uint64(48)


def bags(texts: rolling.Texts, shingle: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash (48 bits) and count of each distinct shingle, by row and hash.

    A text with fewer words than a shingle counts as one shingle, and one
    without any word as one made of its bytes, so equal texts have equal bags.
    """
    _, _, words, rows = hashed_words(texts)
    at, hashes = rolling.windows(words, rows, shingle)
    first = np.searchsorted(rows, np.arange(len(texts.offsets)))
    short = np.flatnonzero(np.diff(first) < shingle)
    worded = np.diff(first)[short] > 0
    few = rolling.run_hashes(words, first[short[worded]], first[short[worded] + 1]) if worded.any() else np.zeros(0, np.uint64)
    bare = texts.hash_words(texts.offsets[short[~worded]], texts.offsets[short[~worded] + 1])
    row = np.concatenate([rows[at], short[worded], short[~worded]]).astype(np.uint64)
    keys, counts = np.unique(row << ROW_BITS | np.concatenate([hashes, few, bare]) >> np.uint64(16), return_counts=True)
    return (keys >> ROW_BITS).astype(np.int64), keys & np.uint64((1 << 48) - 1), counts


def signatures(rows: np.ndarray, elements: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """The earliest point at each place of the signature of each of n bags, none of them empty."""
    out = np.full((n, PLACES), np.inf)
    weight = np.bincount(rows, counts, n)
    horizon = (np.log(PLACES) + 1) / weight
    left = np.ones(n, bool)
    while left.any():
        on = left[rows]
        points(out, rows[on], elements[on], counts[on], horizon)
        left = np.isinf(out).any(axis=1)
        horizon *= 2
    return out


def points(out: np.ndarray, rows: np.ndarray, elements: np.ndarray, counts: np.ndarray, horizon: np.ndarray) -> None:
    """Enter the points of all elements up to each row's horizon."""
    level, low = 0, 0
    while len(rows):
        width = max(1, low)
        row, seed, count = rows, rolling.mix(elements ^ np.uint64(level << 50)), counts
        time = np.zeros(len(row))
        while len(row):
            seed = rolling.mix(seed)
            time = time - np.log(((seed >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / (PLACES * width)
            on = time <= horizon[row]
            row, seed, count, time = row[on], seed[on], count[on], time[on]
            where = rolling.mix(seed ^ np.uint64(0x5851F42D4C957F2D))
            height = low + (where >> np.uint64(32)) * 2.0**-32 * width
            held = height < count
            np.minimum.at(out, (row[held], (where[held] & np.uint64(0xFFFFFFFF)) % np.uint64(PLACES)), time[held])
        low += width
        level += 1
        more = counts > low
        rows, elements, counts = rows[more], elements[more], counts[more]


def sketch(docs: DataFrame, text: str, shingle: int) -> DataFrame:
    """docs with the identity of each text's bag and the hashes of its signature's bands."""

    def compute(column: pa.Array) -> list[pa.Array]:
        n = len(column)
        rows, elements, counts = bags(rolling.Texts(column), shingle)
        first = np.searchsorted(rows, np.arange(n))
        identity = np.stack([np.add.reduceat(rolling.mix(elements ^ np.uint64(k << 50)) * counts.astype(np.uint64), first) for k in (1, 2)], axis=1)
        points = signatures(rows, elements, counts, n).view(np.uint64).reshape(n * BANDS, ROWS)
        bands = np.tile(np.arange(BANDS, dtype=np.uint64), n)
        for k in range(ROWS):
            bands = rolling.mix(bands ^ points[:, k])
        ids = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), n, [None, pa.py_buffer(identity)]).cast(pa.binary())
        at = pa.array(np.arange(n + 1) * BANDS, pa.int32())
        return [column, ids, pa.ListArray.from_arrays(at, pa.array(bands.view(np.int64)))]

    return columns.add(docs, text, f"{text} string, bag binary, bands array<long>", compute)


def overlaps(left: pa.Array, right: pa.Array, shingle: int) -> np.ndarray:
    """Weighted Jaccard similarity of the bags of each pair of texts."""
    n = len(left)
    sides = [bags(rolling.Texts(x), shingle) for x in (left, right)]
    keys = np.concatenate([rows.astype(np.uint64) << ROW_BITS | elements for rows, elements, _ in sides])
    counts = np.concatenate([x[2] for x in sides])
    order = np.argsort(keys, kind="stable")
    same = np.flatnonzero(keys[order][1:] == keys[order][:-1])
    shared = np.bincount((keys[order[same]] >> ROW_BITS).astype(np.int64), np.minimum(counts[order[same]], counts[order[same + 1]]), n)
    return shared / (sum(np.bincount(rows, c, n) for rows, _, c in sides) - shared)


def verified(pairs: DataFrame, texts: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """The pairs (a, b) of bags whose overlap reaches the similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in rolling.by_size(batch, "left", 1 << 21):
                for few in rolling.by_size(part, "right", 1 << 21):
                    enough = overlaps(few.column("left"), few.column("right"), shingle) >= similarity
                    yield few.select(["a", "b"]).filter(pa.array(enough))

    left = texts.select(F.col("bag").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("bag").alias("b"), F.col("text").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(compare, "a binary, b binary")


def rare_pairs(texts: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """All pairs (a, b) of texts with different labels that may reach the similarity.

    With the shingles of every text ordered from rare to common, two bags that
    similar must share one among the first of each: those before which no more
    lies than the share of a bag that may differ. From the first one shared on,
    enough of both bags must be left. Passages that many texts have in common
    stand last and so propose no pairs.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in rolling.by_size(batch, "text"):
                rows, elements, counts = bags(rolling.Texts(part.column("text")), shingle)
                own = part.select(["bag", "label"]).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(elements.astype(np.int64)), pa.array(counts)], ["bag", "label", "element", "n"])

    elements = texts.select("bag", "label", "text").mapInArrow(count, "bag binary, label binary, element long, n long")
    common = elements.groupBy("element").agg(F.count("*").alias("texts"))
    order = Window.partitionBy("bag").orderBy("texts", "element")
    ordered = elements.join(common, "element").withColumn("before", F.sum("n").over(order) - F.col("n")).withColumn("size", F.sum("n").over(Window.partitionBy("bag")))
    first = ordered.filter((F.col("texts") > 1) & (F.col("before") <= F.col("size") * (1 - similarity) + 1e-6)).select("element", "bag", "label", "size", (F.col("size") - F.col("before")).alias("rest"))
    # What is left of both must reach this share of both sizes, so a text bounds the size of its partners.
    most = F.col("rest") * (1 + similarity) / similarity - F.col("size") + 1e-6
    first = first.select("element", "bag", "label", "size", most.alias("most")).filter("most > 0")
    one, other = (first.select(*(F.col(c).alias(f"{c}_{side}") for c in first.columns)) for side in "ab")
    # Groups that meet at a shingle are paired first, so no two texts of one group ever are.
    groups = first.groupBy("element", "label").agg(F.min("size").alias("least"), F.max("most").alias("most"))
    low, high = (groups.select(*(F.col(c).alias(f"{c}_of_{side}") for c in groups.columns)) for side in "ab")
    meet = low.join(high, F.expr("element_of_a = element_of_b AND label_of_a < label_of_b AND least_of_a <= most_of_b AND least_of_b <= most_of_a"))
    half = meet.join(one, F.expr("element_a = element_of_a AND label_a = label_of_a AND size_a <= most_of_b AND least_of_b <= most_a"))
    met = half.join(other, F.expr("element_b = element_of_b AND label_b = label_of_b AND size_a <= most_b AND size_b <= most_a"))
    return met.select(F.col("bag_a").alias("a"), F.col("bag_b").alias("b")).distinct()


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """(key, group, group_size) for every row of docs.

    Rows are linked if the overlap of their bags of shingles, repeats counted,
    reaches the similarity; groups are the connected components, named by
    their smallest key. Equal texts always share a group, as do null and empty
    ones. First every text is compared with the busiest text of each band it
    is in. Then the texts of bands that still hold several groups are searched
    for every link between groups by their rare shingles. Only the result
    stays in the session's shared folder.
    """
    spark = docs.sparkSession
    with scratch_dir(spark, "near_duplicates") as folder:
        keep = lambda frame, name: written(frame, f"{folder}/{name}")
        rows = keep(sketch(docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")), "text", shingle), "sketches")
        banded = rows.select("bag", "bands").dropDuplicates(["bag"]).select("bag", F.explode("bands").alias("band"))
        shared = banded.join(banded.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1"), "band")
        shared = keep(shared.join(shared.groupBy("bag").agg(F.sum("n").alias("met")), "bag"), "bands")
        firsts = rows.groupBy("bag").agg(F.min("key").alias("first")).join(shared, "bag", "left_semi").withColumnRenamed("bag", "own")
        kept = rows.join(firsts, (F.col("bag") == F.col("own")) & F.col("key").eqNullSafe(F.col("first")))
        texts = keep(kept.select("bag", "text").dropDuplicates(["bag"]), "texts")
        centre = shared.groupBy("band").agg(F.max_by("bag", F.struct("met", "bag")).alias("a"))
        stars = shared.join(centre, "band").filter("bag <> a").select("a", F.col("bag").alias("b")).distinct()
        links = keep(verified(stars, texts, shingle, similarity), "near")

        def with_label(frame: DataFrame, labels: DataFrame) -> DataFrame:
            return frame.join(labels, "bag", "left").withColumn("label", F.coalesce("label", "bag"))

        labels = components(links, f"{folder}/first")
        member = with_label(shared.select("band", "bag"), labels)
        mixed = member.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low <> high").select("band")
        open_texts = keep(member.join(mixed, "band").select("bag", "label").distinct().join(texts, "bag"), "open")
        more = keep(verified(rare_pairs(open_texts, shingle, similarity), texts, shingle, similarity), "further")
        if not more.isEmpty():
            labels = components(links.union(more), f"{folder}/second")
        grouped = with_label(rows.select("key", "bag"), labels)
        groups = grouped.groupBy("label").agg(F.min("key").alias("group"), F.count("*").alias("group_size"))
        found = grouped.join(groups, "label").select(F.col("key").alias(key), "group", "group_size")
        return written(found, new_run_dir(spark, "groups"))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return group_near_duplicates(docs).select("doc_id", F.col("group").alias("class_id"), F.col("group_size").alias("class_size"))
