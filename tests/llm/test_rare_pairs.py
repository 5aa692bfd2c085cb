"""Search for links between groups against all pairs. The texts are made up."""

import random
from itertools import combinations

import pyarrow as pa

from chatlake.llm import near_duplicates


def test_no_similar_pair_of_two_groups_is_missed(spark):
    rng = random.Random(5)
    bases = [[rng.choice("abcdefgh") + rng.choice("ijklmnop") for _ in range(rng.randint(8, 60))] for _ in range(8)]
    texts = [" ".join(w if rng.random() > 0.015 else "new" for w in base[: len(base) - rng.randint(0, 5)] * rng.choice([1, 1, 2])) for base in bases for _ in range(14)]
    texts = sorted(set(texts))
    label = [rng.choice("uvwxyz") if i % 3 else f"alone{i:03}" for i in range(len(texts))]
    rows = [(bytearray(f"{i:03}".encode()), bytearray(label[i].encode()), t) for i, t in enumerate(texts)]
    found = near_duplicates.rare_pairs(spark.createDataFrame(rows, "bag binary, label binary, text string"), 3, 0.8).collect()
    found = {tuple(sorted((int(r.a), int(r.b)))) for r in found}
    pairs = [(i, j) for i, j in combinations(range(len(texts)), 2) if label[i] != label[j]]
    overlap = near_duplicates.overlaps(*(pa.array([texts[p[k]] for p in pairs]) for k in (0, 1)), 3)
    similar = {p for p, x in zip(pairs, overlap, strict=True) if x >= 0.8}
    assert len(similar) > 20
    assert similar <= found <= set(pairs)
