"""Serving every request of the given tables equals a plain-Python version of the rules."""

import datetime as dt
import json
from collections import defaultdict

import pytest

from showpulse.plans import serving
from tests.conftest import data_dir

TYPES = {"channel", "show", "vod", "clip", "live_event"}


def _item(e):
    """The served form of one stored element, or None when it must not be served."""
    if not isinstance(e, dict):
        return None
    if "show_id" in e and "show_title" in e:
        if e["show_id"] is None or e["show_title"] is None:
            return None
        return (str(e["show_id"]), str(e["show_title"]), "show", None, None)
    extras_ok = all(e.get(f) is None or isinstance(e.get(f), str) for f in ("description", "image_url"))
    if isinstance(e.get("id"), str) and isinstance(e.get("title"), str) and e.get("type") in TYPES and extras_ok:
        return (e["id"], e["title"], e["type"], e.get("description"), e.get("image_url"))
    return None


def _answer(req, store):
    ct = req["content_type"]
    status = "ok" if ct == "curated" else "missing_type" if ct is None else "unsupported_type"
    if status != "ok":
        return status, None, None, []
    monday = req["requested_at"].date() - dt.timedelta(days=req["requested_at"].weekday())
    start = req["start_date"] or f"{monday} 00:00:00"
    end = req["end_date"] or f"{monday + dt.timedelta(days=6)} 23:59:59"
    market = str(req["dma_id"]) if req["dma_id"] else "global"
    key = f"recsvc:popularity:curated:{start.split(' ')[0]}:{end.split(' ')[0]}:{market}"
    if key not in store:
        return status, key, False, []
    try:
        value = json.loads(store[key])
    except ValueError:
        value = None
    if not isinstance(value, list) or not value:
        return status, key, True, []
    n = 10 if not req["items"] else max(req["items"], 0)
    items = [_item(e) for e in value[:n]]
    return status, key, True, [] if any(i is None for i in items) else items


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_serving_matches_plain_python(spark, scale):
    tables = data_dir(scale)
    requests = [r.asDict() for r in spark.read.parquet(f"{tables}/recommend_requests.parquet").collect()]
    store = {r.cache_key: r.payload for r in spark.read.parquet(f"{tables}/cache_entries.parquet").collect()}
    got = {r.request_id: (r.status, r.result_key, r.found, [tuple(i) for i in r["items"]])
           for r in serving.serve_recommendations(spark, tables).collect()}
    want = {q["request_id"]: _answer(q, store) for q in requests}
    assert got == want
    assert any(v[3] for v in want.values())

    days = defaultdict(lambda: [0, 0, 0, 0])
    for q in requests:
        status, _, found, items = want[q["request_id"]]
        d = days[q["requested_at"].date()]
        d[0] += 1
        d[1] += status == "ok"
        d[2] += bool(found)
        d[3] += bool(items)
    rates = {r.day: (r.requests, r.accepted, r.found, r.served, r.hit_rate)
             for r in serving.request_hit_rate(spark, tables).collect()}
    assert rates == {day: (*v, v[2] / v[1] if v[1] else None) for day, v in days.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decoding_and_item_shaping_match_plain_python(spark, scale):
    from showpulse.plans import store_admin

    tables = data_dir(scale)
    arrays = {}
    for r in spark.read.parquet(f"{tables}/cache_entries.parquet").collect():
        try:
            value = json.loads(r.payload)
        except ValueError:
            continue
        if isinstance(value, list):
            arrays[r.cache_key] = value
    decoded = {(r.cache_key, r.pos): json.loads(r.element) for r in store_admin.decode_payloads(spark, tables).collect()}
    assert decoded == {(k, i): e for k, v in arrays.items() for i, e in enumerate(v, start=1)}

    def shaped(e):
        sid, title = e["show_id"], e["show_title"]
        return (None if sid is None else str(sid), None if title is None else str(title), "show", None, None)

    items = {(r.cache_key, r.pos): tuple(r.item) for r in store_admin.to_content_items(spark, tables).collect()}
    assert items == {(k, i): shaped(e) for k, v in arrays.items() for i, e in enumerate(v, start=1)
                     if isinstance(e, dict) and "show_id" in e and "show_title" in e}
