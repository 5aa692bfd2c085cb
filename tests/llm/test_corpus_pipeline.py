"""Stages of the corpus pipeline on small made-up documents."""

import os

import pytest

import corpus_pipeline
from chatlake.llm.tokens import encoder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, None, "web", len(text or "")) for i, text in rows], SCHEMA)


@pytest.mark.parametrize("texts", [[], ["some words", "été", "12 !", "", None]])
def test_unlabelled_documents_with_letters_stay(spark, texts):
    out = corpus_pipeline.identify_languages(spark, documents(spark, enumerate(texts)), "").collect()
    assert sorted((r.text, r.lang) for r in out) == [(t, "und") for t in texts[:2]]


def test_different_documents_without_an_id_or_with_the_same_stay(spark):
    rows = [(None, "one text"), (None, "another text"), (5, "a third"), (5, "a fourth"), (7, "one text"), (6, "one text"), (5, "a third")]
    out = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), "").collect()
    assert sorted((r.text, r.doc_id or 0) for r in out) == [("a fourth", 5), ("a third", 5), ("another text", 0), ("one text", 6)]


def test_columns_named_as_those_of_operators_survive(spark):
    rows = [(i, f"{t} some words of a text", "en", "web", 0, 0.5, i) for i, t in enumerate("abcd")]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, score double, number int")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
        assert docs.columns[-2:] == ["score", "number"], name
    assert sorted((r.doc_id, r.score, r.number) for r in docs.collect()) == [(i, 0.5, i) for i in range(4)]


def test_whole_run_keeps_clean_documents_and_cuts_the_rest(spark, workdir):
    # Documents and the benchmark item are made up for the test.
    words = lambda name, n: " ".join(f"{name}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(n))
    shared, item = words("shared", 40), words("item", 12)
    texts = [words("one", 60), words("one", 60), f"{words('two', 50)} {shared}", f"{words('three', 50)} {shared}", f"{words('four', 50)} {item}", "12 34", None]
    documents(spark, enumerate(texts)).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    out = {}
    for r in corpus_pipeline.run(spark, workdir).collect():
        out[r.doc_id] = out.get(r.doc_id, 0) + r.length


    plain = encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).tokenizer
    kept = {0: texts[0], 2: words("two", 50), 3: words("three", 50), 4: words("four", 50)}
    assert out == {i: len(plain.encode(t, add_special_tokens=False).ids) + 1 for i, t in kept.items()}
