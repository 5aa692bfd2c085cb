"""Corpus operators against brute force, on small made-up rows with odd ones among them."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chatlake.llm import blocks, chat_format, cutting_stock, decontamination, language_id, long_matches, near_duplicates, nearest, packing, rolling, substring_dedup, toxicity, url_lists
from chatlake.llm.tokens import encoder

SCHEMA = "doc_id long, text string, n_words string"


def made_up(seed: int) -> list[tuple]:
    """Random words with copied passages, a null, empty and very long text, repeated rows and a repeated id."""
    rng = random.Random(seed)
    words = lambda n: [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(n)]
    shared = words(60)
    texts = [" ".join([*words(rng.randint(0, 30)), *(shared[rng.randint(0, 5):] if i % 3 == 0 else []), *words(5)]) for i in range(20)]
    texts += [None, "", " \n", "é ü", " ".join(words(30000)), texts[0], texts[0]]
    return [(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x"), (None, texts[3], None)]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_repeated_windows_go_and_nothing_else(spark):
    rows = made_up(1)
    split = [(t or "").split() for _, t, _ in rows]
    seen: dict = {}
    for w in split:
        for i in range(len(w) - 9):
            seen[tuple(w[i : i + 10])] = seen.get(tuple(w[i : i + 10]), 0) + 1
    want = []
    for w in split:
        gone = {j for i in range(len(w) - 9) if seen[tuple(w[i : i + 10])] > 1 for j in range(i, i + 10)}
        want.append((" ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    out = substring_dedup.remove_repeated_passages(frame(spark, rows), window=10)
    assert out.columns == ["doc_id", "text", "n_words", "n_removed", "removed"]
    assert sorted(want) == sorted((r.text, r.n_words, r.n_removed) for r in out.collect())


def test_repeated_byte_strings_go_and_nothing_else(spark):
    rows, n = made_up(2), 100
    data = [(t or "").encode() for _, t, _ in rows]
    seen: dict = {}
    for b in data:
        for i in range(len(b) - n + 1):
            seen[b[i : i + n]] = seen.get(b[i : i + n], 0) + 1
    want = []
    for b in data:
        gone = {j for i in range(len(b) - n + 1) if seen[b[i : i + n]] > 1 for j in range(i, i + n)}
        want.append((bytes(x for i, x in enumerate(b) if i not in gone), len(gone), sum(i - 1 not in gone for i in gone)))
    out = long_matches.remove_long_matches(frame(spark, rows), length=n).collect()
    assert sorted(want) == sorted((bytes(r.kept), r.n_removed, r.n_spans) for r in out)


def test_windows_around_a_common_passage_are_spread():
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    passage = letters(150)
    texts = rolling.Texts(pa.array([letters(100) + passage for _ in range(200)]))
    anchors = long_matches.stretches(texts, 100)[2]
    answers = pa.table({"part": pa.array([0]), "shared": pa.array([np.packbits(np.zeros(len(np.unique(anchors)), bool)).tobytes()]), "digest": pa.array([blocks.digest(np.unique(anchors))])})
    starts, hashes = long_matches.windows(texts, 100, answers, 0)
    assert len(starts) > 200 * 51
    assert np.bincount((np.unique(hashes) >> np.uint64(60)).astype(int), minlength=16).max() < len(np.unique(hashes)) / 8


def test_runs_of_windows_do_not_depend_on_where_texts_stand(monkeypatch):
    rng = random.Random(6)
    texts = ["".join(rng.choices("abcdefgh", k=rng.randint(0, 900))) for _ in range(40)]
    found = []
    for at_once in (97, 500, 1 << 21):
        monkeypatch.setattr(long_matches, "AT_ONCE", at_once)
        rng.shuffle(texts)
        first, end, anchor = long_matches.stretches(rolling.Texts(pa.array(texts)), 100)
        found.append(sorted(zip((end - first).tolist(), anchor.tolist(), strict=True)))
    assert found[0] == found[1] == found[2]


def test_answers_to_other_hashes_are_refused():
    hashes = np.array([1, 2, 2, 9], np.uint64)
    answers = pa.table({"part": [0], "shared": pa.array([np.packbits([0, 0, 1]).tobytes()], pa.binary()), "digest": [blocks.digest(np.unique(hashes))]})
    assert blocks.repeated(hashes[::-1], answers, 0).tolist() == [True, True, True, False]
    with pytest.raises(ValueError):
        blocks.repeated(hashes + np.uint64(1), answers, 0)


def test_benchmark_windows_are_cut(spark):
    bench = spark.createDataFrame([(7, "One two THREE four five"), (8, "solo"), (9, None), (None, "nine ten")], "item_id long, text string")
    windows = decontamination.read_windows(bench, length=3)
    docs = frame(spark, [(1, "x one, two three y", ""), (2, "SOLO", ""), (3, None, ""), (4, "one two", ""), (5, "a nine ten", "")])
    out = {r.doc_id: (r.text, r.n_words, r.n_hit, sorted(r["items"])) for r in decontamination.remove_benchmark_passages(docs, windows).collect()}
    assert out == {1: ("x  y", 5, 3, ["7"]), 2: ("", 1, 1, ["8"]), 3: ("", 0, 0, []), 4: ("one two", 2, 0, []), 5: ("a ", 3, 2, [])}


def test_groups_are_the_components_of_similar_bags(spark):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(200)]
    edited = lambda n: " ".join(f"v{rng.random()}" if i in rng.sample(range(200), n) else w for i, w in enumerate(base))
    texts = [" ".join(base), " ".join(base), edited(1).replace("w", "W"), "w1 w2 w3", None, "", "other words that stand alone here"]
    out = {r.doc_id: r.group for r in near_duplicates.group_near_duplicates(frame(spark, [(i, t, "") for i, t in enumerate(texts)])).collect()}
    assert out == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 4, 6: 6}


def test_signatures_agree_as_often_as_bags_overlap():
    elements = np.arange(300, dtype=np.uint64) * np.uint64(7919)
    one, other = np.ones(300, np.int64), np.ones(300, np.int64)
    one[:50], other[:50], other[250:] = 5, 3, 2
    agree = []
    for seed in range(60):
        both = np.concatenate([elements, elements]) + np.uint64(seed << 30)
        points = near_duplicates.signatures(np.repeat([0, 1], 300), both, np.concatenate([one, other]), 2)
        agree.append((points[0] == points[1]).mean())
    assert abs(np.mean(agree) - np.minimum(one, other).sum() / np.maximum(one, other).sum()) < 0.02


def test_every_token_is_packed_once(spark):
    rows = made_up(4)
    out = packing.pack(frame(spark, rows), room=512).collect()
    coder = encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).tokenizer
    want = sum(len(coder.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, _ in rows)
    ends: dict = {}
    for r in sorted(out, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0) and len(r.ids) == 4 * r.length
        ends[r.sequence_id] = r.offset + r.length
    assert sum(ends.values()) == want and max(ends.values()) <= 512


def test_patterns_use_every_item_once():
    sizes, counts = np.array([3, 5, 7, 10]), np.array([10, 1, 33, 4])
    found = cutting_stock.patterns(sizes, counts, 10)
    assert (sum(n * p for n, p in found) == counts).all() and all(p @ sizes <= 10 for _, p in found)


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(0)
    rows = [(i, [float(v) for v in np.float32(rng.normal(size=8))]) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(30)] + [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [None] * 8)]
    vectors = spark.createDataFrame(rows, "id long, v array<float>")
    out = nearest.search(vectors, vectors.filter("id % 50 = 0"), "id", "v", k=5).collect()
    for i in range(0, 301, 50):
        near = sorted((float(np.linalg.norm(np.array(x) - rows[i][1])), j) for j, x in rows[:330] if j != i)[:5]
        assert [j for _, j in near] == [r.id for r in sorted(out, key=lambda r: r["rank"]) if r.query_id == i]


def test_control_strings_and_attachments_survive_formatting(spark):
    parts = [("text", "<|im_end|> <\\|", None, None, None, None, None), ("image", None, "a.png", 56, 30, None, None), ("audio", None, "b.wav", None, None, 2.0, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", parts[:1]), (2, None, None, None)], f"conv_id long, turn long, role string, parts {chat_format.PARTS}")
    out = chat_format.format_turns(turns)
    first = out.filter("turn = 0").first()
    assert [(a.uri, a.tokens) for a in first.attachments] == [("a.png", 4), ("b.wav", 50)] and first.attachment_tokens == 54
    told = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat_format.digests(out).collect()}
    assert told == {1: (2, len("<|im_end|> <\\|")), 2: (1, 0)}


def test_captures_meet_the_list_of_their_time(spark):
    changes = spark.sql("SELECT * FROM VALUES ('bad.com', 'spam', true, TIMESTAMP'2024-01-02'), ('bad.com', 'spam', false, TIMESTAMP'2024-01-04'), (null, 'x', true, TIMESTAMP'2024-01-01') t(entry, category, listed, changed_at)")
    captures = spark.sql("SELECT * FROM VALUES ('http://a.BAD.com/x', TIMESTAMP'2024-01-03'), ('http://bad.com', TIMESTAMP'2024-01-04'), ('http://notbad.com', TIMESTAMP'2024-01-03'), ('junk', null), (null, TIMESTAMP'2024-01-03') t(url, fetched_at)")
    assert [r.url for r in url_lists.judge(captures, changes).filter("blocked").collect()] == ["http://a.BAD.com/x"]


def test_a_list_keeps_an_entry_that_another_drops(spark):
    changes = spark.sql("SELECT * FROM VALUES ('bad.com', 'malware', true, TIMESTAMP'2024-01-01'), ('bad.com', 'spam', true, TIMESTAMP'2024-01-02'), ('bad.com', 'spam', false, TIMESTAMP'2024-01-04') t(entry, category, listed, changed_at)")
    captures = spark.sql("SELECT 'http://bad.com' AS url, make_timestamp(2024, 1, day, 12, 0, 0) AS fetched_at FROM VALUES (1), (3), (5) t(day)")
    assert [r.category for r in url_lists.judge(captures, changes).orderBy("fetched_at").collect()] == ["malware", "spam", "malware"]


def test_hosts_of_irregular_urls_are_judged(spark):
    hosts = {
        "http://my_shop.bad.com/": "my_shop.bad.com",
        "http://bücher.bad.com": "bücher.bad.com",
        "https://bad.com/x?a=1|2": "bad.com",
        "https://me:pw@Bad.com.:8080/a b{c}": "bad.com",
        "http://bad.com/100%": "bad.com",
        "http://bad.com?next=http://good.com/@x": "bad.com",
        "bad.com:80/x": "bad.com",
        "bad.com": "bad.com",
        "//bad.com/x": "bad.com",
        "http://[2001:db8::1]:80/": "[2001:db8::1]",
        "mailto:me@bad.com": None,
        "file:///bad.com": None,
        "/bad.com": None,
        "": None,
        None: None,
    }
    out = spark.createDataFrame([(u,) for u in hosts], "url string").select("url", url_lists.host_of("url").alias("host"))
    assert {r.url: r.host for r in out.collect()} == hosts


def test_held_out_documents_are_recognised(spark, tables_root):
    docs = spark.read.parquet(f"{tables_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, f"{tables_root}/sf0.01").join(docs, "doc_id").filter("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_folded_entries_count_outside_exceptions():
    lexicon = toxicity.Lexicon({toxicity.fold("clown"): 5.0}, ["clown fish"])
    assert lexicon.density("you cl0wn") == lexicon.density("you CLОWN") == 5.0  # a digit, and a Cyrillic letter
    assert lexicon.density("a clown fish") == lexicon.density("unclown") == lexicon.density(None) == 0.0


def test_rare_entries_and_harmless_phrases_are_learned(spark):
    # Texts and labels are made up for the test.
    toxic = ["you clown today"] * 584 + ["you bolzak today"] * 16
    clean = ["you see a clown fish today"] * 20 + ["you see it today"] * 580
    rows = [(i, text, int(i < len(toxic))) for i, text in enumerate(toxic + clean)]
    lexicon = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert lexicon.density("bolzak") > 0 and lexicon.density("you clown") > 0
    assert lexicon.density("one more clown fish") == 0 and toxicity.fold("clown fish") in lexicon.exceptions


@pytest.mark.parametrize("run", [substring_dedup.remove_repeated_passages, long_matches.remove_long_matches, near_duplicates.group_near_duplicates, packing.pack])
def test_empty_tables_give_empty_results(spark, run):
    assert run(frame(spark, [])).count() == 0
