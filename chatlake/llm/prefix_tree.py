"""The tree of openings that conversations share, turn by turn.

Conversations are grouped by digests of blocks of several turns first. Where
all conversations that go on from an opening have the same next block, its
turns need no grouping: they are taken from one of them. Only in blocks where
conversations part ways are single turns compared, and there each distinct
block takes part once, however many conversations have it.

A place in the tree is known by two 64-bit digests of the turns up to it. Each
turn's digests depend on its position and contents, and those of an opening
are the exclusive or of its turns', so they follow from block digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlake.session import new_run_dir, scratch_dir, written

BLOCK = 8
"""Turns in a block."""
PLACE = ["depth", "a", "b"]
"""What names a node: its number of turns and their digests."""
SHARES = 16
"""Tasks that the children of one node are dealt to when they look up their parent."""


@dataclass
class Tree:
    """Nodes, and the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def digests(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """(conv, depth, x, y, tokens) for every turn: its place from 1, its digests and the bytes of its text."""
    said = turns.select(F.col(conversation).alias("conv"), F.col(turn).alias("turn"), *(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))))
    numbered = said.withColumn("depth", F.row_number().over(Window.partitionBy("conv").orderBy("turn", "role", "text")).cast("long"))
    x, y = (F.xxhash64(F.lit(k), "depth", "role", "text") for k in (1, 2))
    return numbered.select("conv", "depth", x.alias("x"), y.alias("y"), F.octet_length("text").cast("long").alias("tokens"))


def running(value: str, window) -> Column:
    return F.coalesce(F.bit_xor(value).over(window), F.lit(0).cast("long"))


def blocks_of(turns: DataFrame) -> DataFrame:
    """Each conversation's blocks: their digests, and those of all turns before and up to their end."""
    own = turns.groupBy("conv", F.floor((F.col("depth") - 1) / BLOCK).alias("block")).agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"), F.max("depth").alias("depth"))
    before = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    above = own.withColumn("above_a", running("x", before)).withColumn("above_b", running("y", before))
    return above.withColumn("a", F.col("above_a").bitwiseXOR(F.col("x"))).withColumn("b", F.col("above_b").bitwiseXOR(F.col("y")))


def turn_places(turns: DataFrame, blocks: DataFrame, *kept: str) -> DataFrame:
    """The turns of the given blocks with the places they lead to (a, b) and come from (up_a, up_b)."""
    inside = turns.withColumn("block", F.floor((F.col("depth") - 1) / BLOCK)).join(blocks.select("conv", "block", "above_a", "above_b", *kept), ["conv", "block"])
    so_far = Window.partitionBy("conv", "block").orderBy("depth")
    a, b = (F.col(f"above_{k}").bitwiseXOR(F.bit_xor(v).over(so_far)) for k, v in (("a", "x"), ("b", "y")))
    placed = inside.withColumn("a", a).withColumn("b", b)
    return placed.withColumn("up_a", F.col("a").bitwiseXOR(F.col("x"))).withColumn("up_b", F.col("b").bitwiseXOR(F.col("y")))


def grow(turns: DataFrame, blocks: DataFrame) -> DataFrame:
    """All nodes below the root with their smallest conversation and number of conversations."""
    opening = ["block", "above_a", "above_b"]
    distinct = blocks.groupBy(*opening, "depth", "x", "y").agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs"))
    # An opening with one distinct next block is followed straight on by all that go on.
    lone = distinct.groupBy(*opening).agg(F.min("conv").alias("conv"), F.count("*").alias("ways")).where("ways = 1").select("conv", "block", F.lit(True).alias("straight"))
    steps = turn_places(turns, distinct.join(lone, ["conv", "block"], "left"), "n_convs", "straight")
    columns = [*PLACE, "up_a", "up_b", "tokens", "conv", "n_convs"]
    parted = steps.where("straight IS NULL").groupBy(*PLACE, "up_a", "up_b", "tokens").agg(F.min("conv").alias("conv"), F.sum("n_convs").alias("n_convs"))
    return steps.where("straight").select(columns).union(parted.select(columns))


def build(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", every: DataFrame | None = None) -> Tree:
    """The tree of all openings, from the root, which every conversation shares.

    Turns are taken in order, null first, equal ones by role and text; a null
    role or text counts as empty. ``every`` may name conversations, some of
    them without turns, which then end at the root.

    Nodes have ``depth``, the digests ``a`` and ``b``, ``conv_id`` (the
    smallest conversation that shares the opening), ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` below or at the node, and
    ``saved_tokens``: bytes of text that need no second reading if every node
    below is read once. Ends have ``conv_id`` and its node. Other columns of
    turns are ignored. Without any conversation there is no node.
    """
    spark = turns.sparkSession
    result = new_run_dir(spark, "prefix_tree")
    with scratch_dir(spark, "prefix_tree") as folder:
        own = written(digests(turns.where(F.col(conversation).isNotNull()), conversation, turn, role, text), f"{folder}/turns")
        blocks = written(blocks_of(own), f"{folder}/blocks")
        last = blocks.groupBy("conv").agg(F.max_by(F.struct(*PLACE), "block").alias("end")).select("conv", "end.*")
        nothing = [F.lit(0).cast("long").alias(c) for c in PLACE]
        if every is not None:
            last = every.select(F.col(conversation).alias("conv")).distinct().join(last, "conv", "left").na.fill(0, PLACE)
        ends = written(last, f"{result}/ends")

        root = ends.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).where("n_convs > 0")
        root = root.select(*nothing, *(F.lit(None).cast("long").alias(c) for c in ("up_a", "up_b")), F.lit(0).cast("long").alias("tokens"), "conv", "n_convs")
        ended = ends.groupBy(PLACE).agg(F.count("*").alias("ended"))
        nodes = written(grow(own, blocks).union(root).join(ended, PLACE, "left").na.fill(0, ["ended"]), f"{folder}/nodes")

        # Nobody goes on from a leaf. The path to it is that of its smallest conversation.
        leaves = nodes.where("ended = n_convs").select("conv")
        paths = turn_places(own, blocks.join(leaves, "conv", "left_semi")).select("conv", *PLACE).union(leaves.select("conv", *nothing))
        paths = written(paths, f"{folder}/paths")
        below = paths.groupBy(PLACE).agg(F.count("*").alias("n_leaves"), F.min("conv").alias("leaf"))
        known = written(nodes.join(below, PLACE), f"{folder}/known")

        # Each node's saving is entered once, on the path of its smallest leaf, and summed from the end of the path.
        saving = known.select(F.col("leaf").alias("conv"), "depth", ((F.col("n_convs") - 1) * F.col("tokens")).alias("saving"))
        onward = Window.partitionBy("conv").orderBy(F.desc("depth"))
        summed = paths.join(saving, ["conv", "depth"], "left").na.fill(0, ["saving"]).withColumn("saving", F.sum("saving").over(onward))
        saved = summed.groupBy(PLACE).agg(F.sum("saving").alias("saved_tokens"))

        up = known.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
        full = written(known.join(saved, PLACE).join(up, PLACE, "left").na.fill(0, ["n_children"]), f"{folder}/full")
        share = F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share")
        parents = full.where("n_children > 0").select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv").alias("parent"), share)
        shared = full.withColumn("share", F.pmod(F.xxhash64("a"), F.lit(SHARES)).cast("int")).join(parents, ["depth", "up_a", "up_b", "share"], "left")
        shown = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
        final = written(shared.select(F.col("conv").alias(conversation), "depth", F.col("parent").alias(f"parent_{conversation}"), *shown, "a", "b"), f"{result}/nodes")
    return Tree(final, ends.withColumnRenamed("conv", conversation))


IDS_AT_ONCE = 1 << 16


def end_digests(tree: Tree, conversation: str = "conv_id") -> DataFrame:
    """The tree's nodes with ``ends_sha256``, a digest of the numbers of the conversations that end there.

    The numbers are joined by commas in ascending order. They are written out
    in ranges first, so the one task that a digest needs only reads text.
    """
    group = F.floor(F.col(conversation) / IDS_AT_ONCE)
    lists = tree.ends.groupBy(*PLACE, group.alias("range")).agg(F.array_join(F.transform(F.sort_array(F.collect_list(conversation)), lambda x: x.cast("string")), ",").alias("ids"))
    ordered = lists.repartition(*PLACE).sortWithinPartitions(*PLACE, "range")
    schema = T.StructType([*(T.StructField(c, T.LongType()) for c in PLACE), T.StructField("ends_sha256", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for *place, ids in zip(*(batch.column(c).to_pylist() for c in (*PLACE, "ids")), strict=True):
                if place == current:
                    digest.update(b"," + ids.encode())
                else:
                    done += [(*current, digest.hexdigest())] if current else []
                    current, digest = place, hashlib.sha256(ids.encode())
            yield rows(done)
        yield rows([(*current, digest.hexdigest())] if current else [])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, x, strict=True)) for x in done], pa.schema([*((c, pa.int64()) for c in PLACE), ("ends_sha256", pa.string())]))

    none = F.lit(hashlib.sha256(b"").hexdigest())
    return tree.nodes.join(ordered.mapInArrow(run, schema), PLACE, "left").withColumn("ends_sha256", F.coalesce("ends_sha256", none))
