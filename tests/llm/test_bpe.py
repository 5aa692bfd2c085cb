"""Token ids against those of the tokenizer itself. The texts are made up."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from chatlake.llm import bpe


def made_up_texts():
    rng = random.Random(1)
    letters = "abcdeé 'st  12\n\t.,!ж漢🙂 ՘౜ "
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 200))) for _ in range(200)]
    texts += [None, "", " ", "a  b   c ", "we'll don't 's", "x<|endoftext|> y<|endoftext|>", "<|endoftext", "y" * 5000, " ".join("word%d" % (i % 977) for i in range(300_000))]
    return texts + texts[:3]


@pytest.mark.parametrize("words", [0, 7, 50_000])
def test_ids_and_texts_are_the_tokenizers(spark, words):
    plain, texts = Tokenizer.from_file(bpe.tokenizer_file()), made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    for r in bpe.decode(bpe.encode(docs, words=words).drop("text")).collect():
        want = plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == want
        assert r.text == plain.decode(want, skip_special_tokens=False)


def test_the_transducer_shares_endings_and_keeps_outputs():
    entries = {w.encode(): np.array([i, i + 1][: i % 3], "<u4").tobytes() for i, w in enumerate("walking talking talked walked walk talk king ed é".split())}
    known = bpe.Lexicon(bpe.compile_lexicon(entries))
    assert len(known.final) < 16
    asked = [*entries, b"", b"walks", b"wal", b"x" * 99]
    at = np.concatenate([[0], np.cumsum([len(w) for w in asked])])
    place = known.find(np.frombuffer(b"".join(asked), np.uint8), at)
    assert [known.ids[known.at[p] : known.at[p + 1]].tolist() for p in place[: len(entries)]] == [np.frombuffer(x, "<u4").tolist() for x in entries.values()]
    assert (place[len(entries) :] == -1).all()


def test_texts_are_split_as_by_the_library():
    coder, rng = bpe.codec(bpe.tokenizer_file()), random.Random(2)
    texts = [f"a{c}1{c}!{c}\t{c}" for c in map(chr, [*range(0xD800), *range(0xE000, 0x20000)])]
    texts += ["".join(rng.choice("'''stmdrevl  \n!1é") for _ in range(rng.randint(1, 12))) for _ in range(50_000)]
    words, before = coder.words(texts)
    words = words.to_pylist()
    for i, text in enumerate(texts):
        want = [text[a:b] for _, (a, b) in coder.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        assert words[before[i] : before[i + 1]] == want, ascii(text)


def test_invalid_ids_and_empty_tables(spark):
    odd = spark.createDataFrame([(bytearray(np.array([0xC3 - 0xA1 + 94], "<u4").tobytes()),), (None,)], "ids binary")
    assert [r.text for r in bpe.decode(odd).collect()] == ["�", ""]
    assert bpe.encode(spark.createDataFrame([], "text string")).isEmpty()
