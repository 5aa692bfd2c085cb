"""Communities, stored summaries and message histories against plain replays of the same rows."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from chatlake import jobs
from chatlake.operators import anomalies, commands, communities, history, names, totals, trends
from chatlake.plans import summaries
from chatlake.schemas import MESSAGE_LOG_SCHEMA
from chatlake.sources.tables import read_messages


def settled(pairs, rounds=10):
    """Label passing as described, one chat and user at a time."""
    people, chats = defaultdict(set), defaultdict(set)
    for user, chat in pairs:
        people[user].add(chat)
        chats[chat].add(user)
    own = {u: u for u in people}
    for _ in range(rounds):
        taken = {}
        for chat, members in chats.items():
            votes = Counter(own[u] for u in members)
            taken[chat] = min(votes, key=lambda c: (-votes[c], c))
        after = {}
        for user, joined in people.items():
            votes = Counter(taken[c] for c in joined)
            after[user] = min(votes, key=lambda c: (-votes[c], min(len(chats[x]) for x in joined if taken[x] == c), c))
        if after == own:
            break
        own = after
    sizes = Counter(own.values())
    return {(u, c, len(people[u]), sizes[c]) for u, c in own.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_communities_of_the_tables(spark, tables_root, folder):
    rows = pq.read_table(f"{tables_root}/{folder}/chat_members.parquet", columns=["user_id", "chat_id"]).to_pylist()
    got = {tuple(r) for r in jobs.communities(spark, f"{tables_root}/{folder}").collect()}
    assert got == settled((r["user_id"], r["chat_id"]) for r in rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_communities_of_random_chats(spark, seed):
    rng = random.Random(seed)
    pairs = [(rng.randint(1, 30), -rng.randint(1, 12)) for _ in range(80)] + [(u, -99) for u in range(1, 31)]
    got = {tuple(r) for r in communities.communities(spark.createDataFrame(pairs, "user_id long, chat_id long"), 4).collect()}
    assert got == settled(pairs, 4)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_span_is_answered_within_the_stated_error(spark, tables_root, folder):
    days = defaultdict(list)
    for r in pq.read_table(f"{tables_root}/{folder}/messages.parquet", columns=["context_date", "user_id", "text"]).to_pylist():
        days[r["context_date"]].append((r["user_id"], r["text"]))
    found = jobs.active_senders(spark, f"{tables_root}/{folder}").collect()
    assert len(found) == 3 * len(days)
    for r in found:
        rows = [x for n in range(r["days"]) for x in days.get(r["context_date"] - dt.timedelta(days=n), ())]
        senders = len({u for u, _ in rows if u is not None})
        assert r["messages"] == len(rows)
        assert abs(r["senders"] - senders) <= (0.05 * senders if senders >= 100 else 0)
        lengths = sorted(len(t) for _, t in rows if t is not None)
        if lengths:
            ranks = [i + 1 for i, x in enumerate(lengths) if x == r["median_length"]]
            assert min(abs(i - len(lengths) / 2) for i in ranks) <= max(1, len(lengths) / 100)
        else:
            assert r["median_length"] is None


def test_only_changed_days_are_summarised_anew(spark, workdir):
    day = dt.date(2024, 1, 1)
    table = lambda *rows: spark.createDataFrame([(day + dt.timedelta(days=d), u, t) for d, u, t in rows], "context_date date, user_id long, text string")
    summaries.store_summaries(table((0, 1, "ab"), (1, 2, None), (2, 3, "c")), workdir)
    summaries.store_summaries(table((0, 9, "x"), (1, 2, "four"), (1, 1, "six letters")), workdir, [day + dt.timedelta(days=n) for n in (1, 2)])
    got = sorted(tuple(r)[1:] for r in summaries.active_senders(summaries.read_summaries(spark, workdir), [1, 2]).collect())
    assert got == [(1, 1, 1, 2), (1, 2, 2, 4), (2, 1, 1, 2), (2, 3, 2, 4)]


def test_history_equals_a_replay_at_any_instant(spark):
    rng = random.Random(7)
    start = dt.datetime(2024, 1, 1, 23)
    maybe = lambda *values: rng.choice([None, *values])
    log = [(i, start + dt.timedelta(minutes=rng.randint(0, 90)), maybe(1, 2, 3), maybe(-1, -2), maybe(1, 2), maybe(5), maybe(6, 7), maybe("a", "b")) for i in range(200)]
    periods = history.message_history(spark.createDataFrame(log, MESSAGE_LOG_SCHEMA)).cache()
    for minutes in (-1, 0, 17, 60, 61, 95):
        at, known = start + dt.timedelta(minutes=minutes), {}
        for capture, seen, update, chat, message, sent, edited, text in log:
            if seen <= at and chat is not None and message is not None:
                changed = edited if edited is not None else sent
                age = tuple((x is not None, x or 0) for x in (changed, update, capture))
                known[chat, message] = max(known.get((chat, message), (((False, 0),), None)), (age, (text, sent, edited)), key=lambda v: v[0])
        got = {(r["chat_id"], r["message_id"]): (r["text"], r["date"], r["edit_date"]) for r in history.messages_as_of(periods, at).collect()}
        assert got == {k: v[1] for k, v in known.items()}


def test_names_hold_across_days_and_from_before_the_first_one(spark):
    day = 86400
    rows = [(1, 10, None), (1, 20, "Ana"), (1, 20, "Bea"), (1, 2 * day, None), (1, 3 * day, "Bea"), (1, 5 * day, "Ana"), (1, None, "Eva"), (2, 5, None), (None, 5, "Lea")]
    table = spark.createDataFrame([(u, 1, i, d, n) for i, (u, d, n) in enumerate(rows)], "user_id long, chat_id long, message_id long, date long, user_first_name string")
    epoch = dt.datetime(1970, 1, 1)
    got = [(r["user_first_name"], (r["valid_from"] - epoch).total_seconds(), r["valid_to"] and (r["valid_to"] - epoch).total_seconds(), r["messages"]) for r in names.sender_names(table).orderBy("valid_from").collect()]
    assert got == [("Bea", 20, 5 * day, 5), ("Ana", 5 * day, None, 1)]


def test_empty_tables_give_no_rows(spark, tables_root):
    none = read_messages(spark, f"{tables_root}/sf0.001").limit(0)
    for query in (names.sender_names, anomalies.unusual_hours, totals.activity_totals, commands.command_answers, trends.trending_words):
        assert query(none).isEmpty()
