"""Approximate and open-result queries against exact brute-force answers."""

from collections import defaultdict

import pytest

from chatlake import jobs
from tests.bag import duck_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_users_within_tolerance(spark, tables_root, folder):
    tables = f"{tables_root}/{folder}"
    exact = dict(duck_rows(tables, "SELECT context_date, count(DISTINCT user_id) FROM messages GROUP BY 1"))
    got = {r["context_date"]: r["active_users"] for r in jobs.approx_active_users_per_day(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n < 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_length_quantiles_are_actual_lengths_near_the_rank(spark, tables_root, folder):
    tables = f"{tables_root}/{folder}"
    lengths = defaultdict(list)
    for day, n in duck_rows(tables, "SELECT context_date, length(text) FROM messages WHERE text IS NOT NULL"):
        lengths[day].append(n)
    got = {r["context_date"]: (r["p50"], r["p95"]) for r in jobs.approx_text_length_quantiles(spark, tables).collect()}
    assert set(got) == set(lengths)
    for day, values in lengths.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.95), got[day]):
            assert v in values
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_preview_rows_come_from_the_table(spark, tables_root, folder):
    tables = f"{tables_root}/{folder}"
    rows = [tuple(r) for r in jobs.preview(spark, tables).collect()]
    assert len(rows) == 10
    table = duck_rows(tables, "SELECT message_id, user_id, user_is_bot, user_first_name, chat_id, chat_type, "
                              "text, date, context_date FROM messages")
    from collections import Counter
    have = Counter(table)
    for r, c in Counter(rows).items():
        assert have[r] >= c


def test_processing_timestamp_is_one_value_per_run(spark, tables_root):
    df = jobs.processing_timestamp(spark, f"{tables_root}/sf0.01")
    stamps = {r["timestamp"] for r in df.collect()}
    assert len(stamps) == 1 and len(next(iter(stamps))) == 19
    assert df.count() == jobs.flatten_messages(spark, f"{tables_root}/sf0.01").count()
