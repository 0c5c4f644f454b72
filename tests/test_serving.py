"""Serving edge cases: default weeks, exact keys, item limits and validation.

Stored values below are made up for the test.
"""

import datetime as dt
import json

from showpulse import schemas
from showpulse.plans.serving import answer_requests

AS_OF = dt.datetime(2024, 1, 10, 12, 0)  # a Wednesday
NS = "recsvc:popularity:curated"


def _items(n, bad_at=None, **bad):
    out = [{"id": str(i), "title": f"Show {i}", "type": "show"} for i in range(1, n + 1)]
    if bad_at:
        out[bad_at - 1].update(bad)
    return json.dumps(out)


def _answers(spark, requests, store):
    req = spark.createDataFrame(
        [(i, ct, s, e, dma, items, AS_OF) for i, (ct, s, e, dma, items) in enumerate(requests, start=1)],
        schemas.RECOMMEND_REQUESTS)
    entries = spark.createDataFrame([(k, v, AS_OF) for k, v in store.items()], schemas.CACHE_ENTRIES)
    return {r.request_id: r for r in answer_requests(req, entries).collect()}


def test_default_week_and_exact_keys(spark):
    got = _answers(spark, [
        ("curated", None, None, None, None),
        ("curated", "", "", None, None),
        ("curated", "2023-12-01 00:00:00", None, None, None),
        ("curated", "2024-01-01T00:00:00", "2024-01-07 23:59:59", 0, None),
        ("curated", "2024-01-08 00:00:00", "2024-01-14 23:59:59", 501, None),
    ], {f"{NS}:2024-01-08:2024-01-14:global": _items(2)})
    assert got[1].result_key == f"{NS}:2024-01-08:2024-01-14:global"
    assert got[2].result_key == f"{NS}:2024-01-08:2024-01-14:global"
    assert got[3].result_key == f"{NS}:2023-12-01:2024-01-14:global"
    assert got[4].result_key == f"{NS}:2024-01-01T00:00:00:2024-01-07:global"
    assert len(got[1].items) == 2 and got[1].found
    # A market key that is missing never falls back to the global key.
    assert got[5].found is False and got[5].items == []


def test_item_limits(spark):
    key = f"{NS}:2024-01-08:2024-01-14:global"
    reqs = [("curated", None, None, None, n) for n in (3, 0, None, 50, -1)]
    got = _answers(spark, reqs, {key: _items(12)})
    assert [len(got[i].items) for i in range(1, 6)] == [3, 10, 10, 12, 0]
    assert [it.id for it in got[1].items] == ["1", "2", "3"]


def test_one_bad_item_inside_the_limit_empties_the_answer(spark):
    key = f"{NS}:2024-01-08:2024-01-14:global"
    got = _answers(spark, [("curated", None, None, None, 2), ("curated", None, None, None, 3)],
                   {key: _items(4, bad_at=3, type="movie")})
    assert len(got[1].items) == 2 and got[2].items == []


def test_invalid_values_are_empty(spark):
    bad_values = [
        json.dumps([{"id": 1, "title": "Numeric id", "type": "show"}]),
        json.dumps([{"id": "1", "type": "show"}]),
        json.dumps([{"id": "1", "title": "t", "type": "show", "description": 5}]),
        "{bad", "", "[]", "null", "[1, 2]", json.dumps({"id": "1", "title": "Lone", "type": "show"}),
    ]
    markets = list(range(600, 600 + len(bad_values)))
    store = {f"{NS}:2024-01-08:2024-01-14:{m}": v for m, v in zip(markets, bad_values)}
    got = _answers(spark, [("curated", None, None, m, None) for m in markets], store)
    assert all(got[i].found for i in got)
    assert all(got[i].items == [] for i in got)


def test_ranking_rows_are_served_as_show_items(spark):
    key = f"{NS}:2024-01-08:2024-01-14:global"
    rows = [{"show_title": "Alpha", "show_id": 10, "viewers": 2, "sessions": 3, "duration_minutes": 2.6},
            {"show_title": "Beta", "show_id": 20, "viewers": 1, "sessions": 1, "duration_minutes": None}]
    with_null = rows + [{"show_title": None, "show_id": 30, "viewers": 1, "sessions": 1, "duration_minutes": 1.0}]
    got = _answers(spark, [("curated", None, None, None, None), ("curated", None, None, 700, None)],
                   {key: json.dumps(rows), f"{NS}:2024-01-08:2024-01-14:700": json.dumps(with_null)})
    assert [(i.id, i.title, i.type, i.description) for i in got[1].items] == [
        ("10", "Alpha", "show", None), ("20", "Beta", "show", None)]
    assert got[2].items == []


def test_routes(spark):
    got = _answers(spark, [("curated", None, None, None, None), (None, None, None, None, None),
                           ("Curated", None, None, None, None), (" curated", None, None, None, None),
                           ("invalid_type", None, None, None, None)], {})
    assert [got[i].status for i in range(1, 6)] == ["ok", "missing_type", "unsupported_type",
                                                    "unsupported_type", "unsupported_type"]
    assert got[2].result_key is None and got[2].found is None and got[2].items == []
    assert got[1].found is False
