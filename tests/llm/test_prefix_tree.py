"""The tree of shared openings against one built by hand, turn by turn. The conversations are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from chatlake.llm import prefix_tree


def plain_tree(talks: dict[int, list[tuple]]):
    """Every node of the tree, from the definition."""
    members = defaultdict(list)
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out = set()

    def visit(node):
        below = [visit(x) for x in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves, saved = sum(x[0] for x in below) or 1, own + sum(x[1] for x in below)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(members[node]), len(node), parent, len(members[node]), len(below), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
        return leaves, saved

    if members:
        visit(())
    return out


COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


@pytest.mark.parametrize("seed", range(3))
def test_tree_of_random_conversations(spark, seed):
    rng = random.Random(seed)
    talks: dict[int, list[tuple]] = {}
    for conv in rng.sample(range(200_000), 60):
        start = rng.choice([[], *talks.values()]) if talks else []
        start = start[: rng.randint(0, len(start))]
        talks[conv] = start + [(rng.choice(["user", "bot"]), rng.choice(["a", "bé", ""])) for _ in range(rng.choice([0, 0, 1, 3, 20]))]
    turns = [(c, i if i else None, r, t or None, "x") for c, said in talks.items() for i, (r, t) in enumerate(said)]
    rng.shuffle(turns)
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, depth string")
    every = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = prefix_tree.end_digests(prefix_tree.build(frame, every=every)).select(COLUMNS).collect()
    assert len(got) == len({tuple(r) for r in got}) and {tuple(r) for r in got} == plain_tree(talks)


def test_without_conversations_there_is_no_node(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_tree.end_digests(prefix_tree.build(none)).isEmpty()
