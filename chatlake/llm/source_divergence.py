"""How the sources of each language differ in their words.

Texts are counted per language and source. Each language keeps the terms that
enough of its documents hold, and each of its sources gives every kept term a
smoothed probability. Two sources are compared over the whole vocabulary, most
of which occurs equally often in both: seldom, or never. So terms with equal
counts are put side by side, each source's column is run-length encoded, and a
pair of columns is compared once for each stretch in which neither changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlake.llm import rolling
from chatlake.session import new_run_dir, written

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20
IS_TERM = np.zeros(256, bool)
IS_TERM[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
"""Terms are runs of ASCII letters, in lower case, and of all non-ASCII characters."""
ONE = 1_000_000_000
"""Probabilities are whole numbers of this part."""
CELLS = 4_000_000
"""Probabilities compared in one task: terms times sources, about."""


def count_terms(docs: DataFrame, text: str, lang: str, source: str) -> DataFrame:
    """(lang, source, term, n, docs): occurrences, and documents with the term.

    A group without any term has one row with a null term.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in rolling.by_size(batch, "text", 16 << 20):
                yield counted(part)

    named = docs.select(*(F.coalesce(F.col(a), F.lit("")).alias(b) for a, b in ((lang, "lang"), (source, "source"), (text, "text"))))
    rows = named.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return rows.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def counted(part: pa.RecordBatch) -> pa.RecordBatch:
    texts = rolling.Texts(part.column("text"))
    starts, ends, rows = texts.words(IS_TERM)
    letters = LOWER[texts.data[IS_TERM[texts.data]]]
    at = np.concatenate([[0], np.cumsum(ends - starts)])
    terms = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(at), pa.py_buffer(letters)).dictionary_encode()
    langs, sources = (part.column(c).dictionary_encode() for c in ("lang", "source"))
    group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()

    in_text, times = np.unique(rows << 32 | terms.indices.to_numpy().astype(np.int64), return_counts=True)
    in_group, which = np.unique(group[in_text >> 32] << 32 | in_text & 0xFFFFFFFF, return_inverse=True)
    every = np.unique(group)  # each group also has a row without a term
    own = np.append(in_group >> 32, every)
    term = pa.array(np.append(in_group & 0xFFFFFFFF, 0 * every), mask=np.arange(len(own)) >= len(in_group))
    n = np.bincount(which, times, len(own)).astype(np.int64)
    columns = [langs.dictionary.take(pa.array(own // len(sources.dictionary))), sources.dictionary.take(pa.array(own % len(sources.dictionary)))]
    columns += [terms.dictionary.cast(pa.string()).take(term), pa.array(n), pa.array(np.bincount(which, minlength=len(own)))]
    return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])


def probability(n: str, total: str, terms: str, prior: int) -> Column:
    """Of a term that occurs n times, in whole parts; exact for counts of any size."""
    return F.expr(f"1 + ({n} + {prior}) * {ONE}BD div ({total} + {prior}BD * {terms})")


def distances(table: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The summed distance of each two rows, whose columns are the terms."""
    table = table[:, np.lexsort(table[::-1])]
    begins = [np.flatnonzero(np.append(True, row[1:] != row[:-1])) for row in table]
    for i in range(len(table)):
        for j in range(i):
            cuts = np.union1d(begins[i], begins[j])
            lengths = np.diff(np.append(cuts, table.shape[1]))
            yield i, j, int((np.abs(table[i, cuts] - table[j, cuts]) * lengths).sum())


def compare(likely: pa.Table, groups: pa.Table, prior: int) -> pa.Table:
    """The part that some terms of a language add to the distance of each two of its sources."""
    sources = groups.column("source").to_pylist()
    terms = likely.column("term").combine_chunks().dictionary_encode()
    value = 0
    if len(terms):
        unseen = [1 + ONE * prior // (total + prior * v) for total, v in zip(groups.column("total").to_pylist(), groups.column("v").to_pylist(), strict=True)]
        value = np.repeat(np.array(unseen, np.int64)[:, None], len(terms.dictionary), axis=1)
        place = {name: i for i, name in enumerate(sources)}
        value[[place[x] for x in likely.column("source").to_pylist()], terms.indices.to_numpy()] = likely.column("p").to_numpy()
        found = list(distances(value))
    else:
        found = [(i, j, 0) for i in range(len(sources)) for j in range(i)]
    lang = [groups.column("lang")[0].as_py()] * len(found)
    names = [pa.array([sources[x[k]] for x in found], pa.string()) for k in (0, 1)]
    return pa.table([pa.array(lang, pa.string()), *names, pa.array([x[2] for x in found], pa.int64())], ["lang", "one", "other", "value"])


def divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least: int = 30, prior: int = 5, top: int = 50) -> DataFrame:
    """For each language and source: its distance to every other source, and its most typical terms.

    Rows of the part ``pair`` name another source and the sum over all kept
    terms of how far their probabilities lie apart; those of the part ``term``
    name one of the ``top`` terms that are likelier in the source than in its
    language, and by how much. ``rank`` counts from the largest value, ties by
    item. A null text, language or source counts as empty. A term is kept if at
    least so many documents of the language hold it. Sources without any kept
    term take part. Repeated rows count each. Only the three named columns are
    read. The counts, far smaller than the texts, stay in the session's shared
    folder for the result to read.
    """
    folder = new_run_dir(docs.sparkSession, "source_divergence")
    counts = written(count_terms(docs, text, lang, source), f"{folder}/counts")
    kept = counts.where("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("n").alias("all"), F.sum("docs").alias("docs")).where(F.col("docs") >= least).drop("docs")
    terms = counts.join(kept, ["lang", "term"])
    sizes = kept.groupBy("lang").agg(F.count("*").alias("v"), F.sum("all").alias("lang_total"))
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    named = counts.where("term IS NULL").select("lang", "source")
    parts = F.ceil(F.col("v") * F.col("sources") / CELLS).alias("parts")
    sizes = named.groupBy("lang").agg(F.count("*").alias("sources")).join(sizes, "lang", "left").na.fill(0).select("lang", "v", "lang_total", parts)
    groups = written(named.join(totals, ["lang", "source"], "left").na.fill(0).join(sizes, "lang"), f"{folder}/sources")
    p, q = probability("n", "total", "v", prior), probability("all", "lang_total", "v", prior)
    likely = terms.join(groups, ["lang", "source"]).select("lang", "source", "term", p.alias("p"), q.alias("q"), F.pmod(F.xxhash64("term"), F.greatest("parts", F.lit(1))).alias("chunk"))

    typical = likely.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    dealt = groups.select("lang", "source", "total", "v", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest("parts", F.lit(1)) - 1)).alias("chunk"))
    compared = likely.groupBy("lang", "chunk").cogroup(dealt.groupBy("lang", "chunk")).applyInArrow(lambda x, y: compare(x, y, prior), "lang string, one string, other string, value long")
    apart = compared.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct(F.col("one").alias("source"), F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("one").alias("item"))))
    pairs = apart.select("lang", "value", both.alias("x")).select("lang", "x.source", F.lit("pair").alias("part"), "x.item", "value")
    ranked = [rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))) for rows in (pairs, typical)]
    return ranked[0].union(ranked[1].where(F.col("rank") <= top))


def document_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How the sources of the documents differ, language by language."""
    return divergence(spark.read.parquet(f"{tables}/documents.parquet").select("text", "lang", "source"))


# The same result in DuckDB over ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents),
words AS (
  SELECT id, lang, source, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
         '[^\x{00}-\x{40}\x{5B}-\x{60}\x{7B}-\x{7F}]+')) AS term
  FROM docs),
kept AS (SELECT lang, term, count(*)::HUGEINT AS n FROM words GROUP BY ALL HAVING count(DISTINCT id) >= 30),
sizes AS (SELECT lang, count(k.term)::HUGEINT AS v, coalesce(sum(k.n), 0)::HUGEINT AS total FROM (SELECT DISTINCT lang FROM docs) LEFT JOIN kept k USING (lang) GROUP BY lang),
counts AS (SELECT lang, source, term, count(*)::HUGEINT AS n FROM words JOIN kept USING (lang, term) GROUP BY ALL),
groups AS (
  SELECT g.lang, g.source, coalesce(sum(c.n), 0)::HUGEINT AS total
  FROM (SELECT DISTINCT lang, source FROM docs) g LEFT JOIN counts c USING (lang, source) GROUP BY ALL),
likely AS (
  SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n, 1 + 1000000000 * (coalesce(c.n, 0) + 5) // (g.total + 5 * s.v) AS p,
         1 + 1000000000 * (k.n + 5) // (s.total + 5 * s.v) AS q
  FROM groups g JOIN sizes s USING (lang) JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, term)),
pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, sum(coalesce(abs(x.p - y.p), 0))::BIGINT AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN likely x ON x.lang = a.lang AND x.source = a.source LEFT JOIN likely y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  GROUP BY ALL),
found AS (SELECT * FROM pairs UNION ALL SELECT lang, source, 'term', term, (p - q)::BIGINT FROM likely WHERE n > 0 AND p > q)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
"""
