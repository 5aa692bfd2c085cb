"""Queries whose JSON text is open: compare parsed values, not spelling."""

import json

import pytest

from chatlake import jobs
from chatlake.operators import responses
from tests.bag import duck_rows


def _bom_free(s):
    return s[1:] if s.startswith("\ufeff") else s


def _load(s):
    try:
        return True, json.loads(s)
    except (ValueError, TypeError):
        return False, None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_explode_updates_elements_parse_to_the_source_values(spark, tables_root, folder):
    tables = f"{tables_root}/{folder}"
    got = {(r["file_key"], r["position"]): (json.loads(r["element"]), r["is_object"])
           for r in jobs.explode_updates(spark, tables).collect()}
    want = {}
    for key, day, content in duck_rows(tables, "SELECT file_key, context_date, content FROM raw_files"):
        ok, v = _load(content)
        if ok and isinstance(v, dict) and isinstance(v.get("result"), list):
            for i, e in enumerate(v["result"]):
                want[(key, i)] = (e, isinstance(e, dict))
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_envelope_to_json_is_compact_and_equal(spark, tables_root, folder):
    tables = f"{tables_root}/{folder}"
    bodies = dict(duck_rows(tables, "SELECT response_id, body FROM poll_responses WHERE body IS NOT NULL"))
    got = {r["response_id"]: r for r in jobs.envelope_to_json(spark, tables).collect()}
    parsable = {k for k, b in bodies.items() if _load(_bom_free(b))[0]}
    assert set(got) == parsable
    for k, r in got.items():
        assert "\n" not in r["compact"]
        assert json.loads(r["compact"]) == json.loads(_bom_free(bodies[k]))
        assert r["length_ok"] == (len(r["compact"]) <= len(bodies[k]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_lands_accepted_bodies(spark, tables_root, folder):
    tables = f"{tables_root}/{folder}"
    accepted = {r[0] for r in duck_rows(tables, f"WITH {responses.RESPONSE_CHECKS_CTE} "
                                                "SELECT response_id FROM classified WHERE reason IS NULL")}
    bodies = dict(duck_rows(tables, "SELECT response_id, body FROM poll_responses"))
    landed = {r["response_id"]: r for r in jobs.ingest_responses(spark, tables).collect()}
    assert set(landed) == accepted
    for k, r in landed.items():
        assert json.loads(r["envelope"]) == json.loads(_bom_free(bodies[k]))
        assert r["file_key"].startswith(f"chat/context_date={r['context_date'].isoformat()}/")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_raw_json_sink_round_trip(spark, tables_root, folder):
    tables = f"{tables_root}/{folder}"
    src = {k: c for k, d, c in duck_rows(tables, "SELECT file_key, context_date, content FROM raw_files")}
    back = {r["file_key"]: r["line"] for r in jobs.raw_json_sink(spark, tables).collect()}
    assert set(back) == set(src)
    for k, c in src.items():
        ok, v = _load(c)
        if ok:
            assert json.loads(back[k]) == v
        else:
            assert back[k] == c
