"""Connected components of a table of links."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.session import written


def components(links: DataFrame, folder: str) -> DataFrame:
    """(bag, label) for every node of the links (a, b): its component's smallest node.

    Each round takes the smallest label among a node's neighbours, then that
    label's own label, so chains shorten by more than half a round. Rounds are
    written under ``folder``, which must be new.
    """
    edges = written(links.select("a", "b").union(links.select("b", "a")).distinct(), f"{folder}/edges")
    labels = written(edges.groupBy(F.col("a").alias("bag")).agg(F.least(F.col("a"), F.min("b")).alias("label")), f"{folder}/labels")
    for n in count():
        near = edges.join(labels, F.col("b") == F.col("bag")).groupBy("a").agg(F.min("label").alias("near"))
        closer = labels.join(near, F.col("bag") == F.col("a")).select("bag", "label", F.least("label", "near").alias("next"))
        onward = labels.select(F.col("bag").alias("next"), F.col("label").alias("after"))
        moved = written(closer.join(onward, "next").select("bag", F.col("label").alias("before"), F.least("next", "after").alias("label")), f"{folder}/{n}")
        labels = moved.select("bag", "label")
        if moved.filter("before <> label").isEmpty():
            return labels
