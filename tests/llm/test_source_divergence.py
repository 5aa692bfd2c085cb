"""Distances between sources against the SQL that states them. The texts are made up."""

import random

import duckdb
import numpy as np
import pytest

from chatlake.llm import source_divergence
from tests.bag import assert_same_bag


def rows_of(spark, rows):
    docs = spark.createDataFrame(rows, "text string, lang string, source string, term string")
    got = [tuple(r) for r in source_divergence.divergence(docs).collect()]
    db = duckdb.connect()
    db.register("documents", docs.toPandas().astype(object).where(lambda x: x.notna(), None))
    return got, db.execute(source_divergence.SOURCE_DIVERGENCE_SQL).fetchall()


@pytest.mark.parametrize("cells", [3, source_divergence.CELLS])
def test_distances_and_typical_terms(spark, monkeypatch, cells):
    monkeypatch.setattr(source_divergence, "CELLS", cells)
    rng = random.Random(2)
    words = ["Ab", "ab", "cé", "d", "e1e", "漢", "É", "rare"]
    rows = [(" ".join(rng.choices(words, [9, 9, 5, 5, 3, 3, 2, 0.1], k=rng.randint(0, 12))), rng.choice(["x", "y", None]), rng.choice(["web", "news", "", None, "mail"]), "z") for _ in range(400)]
    rows += [(None, "x", "empty", None), ("word", "lone", "web", None), ("", "pair", "a", None), (None, "pair", "b", None), ("ab " * 50_000, "x", "web", None)] + rows[:5]
    got, want = rows_of(spark, rows)
    assert {r[2] for r in got} == {"pair", "term"}
    assert_same_bag(got, want)


def test_an_empty_table_has_no_rows(spark):
    assert rows_of(spark, [])[0] == []


def test_columns_are_compared_run_by_run():
    table = np.random.default_rng(0).integers(0, 3, (4, 500))
    assert {(i, j): d for i, j, d in source_divergence.distances(table)} == {(i, j): abs(table[i] - table[j]).sum() for i in range(4) for j in range(i)}
