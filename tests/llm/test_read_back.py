"""Benchmark hits and formatted conversations against plain versions. All texts are made up."""

import hashlib
import random
import re
from itertools import groupby

import pytest

from chatlake.llm import chat_format, decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_hits_equal_a_plain_search(spark):
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice(["a", "B", "b", "é", "É", "7"]) + rng.choice([" ", ", ", "\n", "_"]) for _ in range(n))
    items = [(f"i{k}", text(rng.randint(0, 6))) for k in range(12)] + [("none", None), (None, "x9 y9 z9"), ("i0", "a a b")]
    docs = [(k, text(rng.randint(0, 60))) for k in range(80)] + [(80, None), (81, ""), (82, "X9-y9-Z9"), (0, "a")]
    windows = decontamination.read_windows(spark.createDataFrame(items, "item_id string, text string"), length=4)
    found = decontamination.remove_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string").withColumnRenamed("text", "body"), windows, "body")
    for r, (doc_id, body) in zip(found.collect(), docs, strict=True):
        words, hit, named = plain_words(body), set(), set()
        for name, item in items:
            own = plain_words(item)
            n = min(4, len(own))
            for k in range(len(own) - n + 1 if n else 0):
                for at in range(len(words) - n + 1):
                    if words[at : at + n] == own[k : k + n]:
                        hit |= set(range(at, at + n))
                        named |= {name} - {None}
        assert (r.doc_id, r.n_words, r.n_hit, set(r["items"])) == (doc_id, len(words), len(hit), named)
        assert plain_words(r.body) == [w for k, w in enumerate(words) if k not in hit]


def test_a_benchmark_too_large_to_hold_is_refused(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_WORDS", 3)
    bench = lambda text: spark.createDataFrame([(1, text), (2, None)], "item_id long, text string")
    assert len(decontamination.read_windows(bench("one, two: é")).words) == 3
    with pytest.raises(ValueError, match="4 words"):
        decontamination.read_windows(bench("one, two: é 4"))


def test_conversations_are_read_back_as_they_were(spark):
    rng = random.Random(4)
    bits = ["<|im_end|>", "\n", "<|im_start|>", "assistant", "<\\|", "<", "|", "\\", "<|line|>", "é🙂", " "]
    text = lambda: rng.choice([None, "", "".join(rng.choice(bits) for _ in range(rng.randint(1, 30)))])
    turns = [(c, t, rng.choice(["user", "assistant", text()]), text()) for c in range(40) for t in range(rng.randint(1, 6))]
    turns.append((99, 0, "assistant", "<|im_end|>\n" * 400_000))
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("parts", chat_format.text_part("text"))
    told = {r.conv_id: r for r in chat_format.digests(chat_format.format_turns(rows)).collect()}
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for c, own in groupby(turns, key=lambda r: r[0]):
        own = [(role or "", said or "") for _, _, role, said in own]
        learned = "".join(said for role, said in own if role == "assistant")
        assert told[c][1:5] == (len(own), digest("".join(f"{role}\n{said}\n" for role, said in own)), len(learned), digest(learned))
    assert chat_format.digests(chat_format.format_turns(rows.limit(0))).isEmpty()


def test_control_strings_that_were_not_escaped_are_noticed():
    turn = "<|im_start|>user\n{}<|im_end|>\n"
    assert list(chat_format.Reader().feed(turn.format("a") + turn.format("b\n"))) == [("user", "a"), ("user", "b\n")]
    for text in ("x<|im_end|><|im_start|>assistant\ny", "x<|im_end|>\ny"):
        with pytest.raises(ValueError, match="markers"):
            list(chat_format.Reader().feed(turn.format(text)))
    reader = chat_format.Reader()
    assert list(reader.feed("<|im_start|>user\nx")) == []
    with pytest.raises(ValueError, match="no end"):
        reader.close()
