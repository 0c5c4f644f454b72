"""Serving from the store that jobs wrote, repairing it, and recommendations by category."""

import json

import pytest

from showpulse import schemas
from showpulse.plans import categories, jobs, popularity, serving, store_admin, upkeep
from showpulse.sources import result_store
from showpulse.sources.tables import Tables
from tests.conftest import data_dir


@pytest.fixture()
def seeded_store(spark, tmp_path):
    tables = data_dir("sf0.001")
    return result_store.create_store(spark, Tables(spark, tables).cache_entries, str(tmp_path / "store"))


def test_requests_get_the_rankings_that_jobs_published(spark, seeded_store):
    tables = data_dir("sf0.001")
    served = {r.request_id: r for r in upkeep.publish_and_serve(spark, tables, seeded_store).collect()}
    before = {r.request_id: r for r in serving.serve_recommendations(spark, tables).collect()}
    limits = {r.request_id: r.item_limit for r in serving.slice_items(spark, tables).collect()}
    rankings = {}
    for r in jobs.popularity_backfill(spark, tables).orderBy("result_key", "rank").collect():
        rankings.setdefault(r.result_key, []).append((r.show_id, r.show_title))
    published = 0
    assert served.keys() == before.keys()
    for request_id, r in served.items():
        if r.result_key not in rankings:
            assert r == before[request_id]
            continue
        published += 1
        wanted = rankings[r.result_key][:limits[request_id]]
        whole = all(i is not None and title is not None for i, title in wanted)
        assert r.found
        assert [(i.id, i.title) for i in r["items"]] == ([(str(i), title) for i, title in wanted] if whole else [])
    assert published
    again = {r.request_id: r for r in upkeep.publish_and_serve(spark, tables, seeded_store).collect()}
    assert again == served


def test_repair_publishes_what_each_key_would_get_alone(spark, seeded_store):
    tables = data_dir("sf0.001")
    old = {r.cache_key: r.payload for r in result_store.read_store(spark, seeded_store).collect()}
    stale = {r.cache_key for r in store_admin.stale_results(spark, tables, seeded_store).collect()}
    report = {r.cache_key: r for r in upkeep.repair_results(spark, tables, seeded_store).collect()}
    new = {r.cache_key: r.payload for r in result_store.read_store(spark, seeded_store).collect()}
    assert stale == {k for k, r in report.items() if r.reason == "stale"}
    assert {r.reason for r in report.values()} == {"stale", "missing"}
    assert {k: v for k, v in new.items() if k not in report} == {k: v for k, v in old.items() if k not in report}
    for key, r in report.items():
        assert r.payload == new.get(key)
        if not r.rows_count:
            assert r.payload == old.get(key)
    for key in sorted(k for k, r in report.items() if r.rows_count)[::40]:
        start, end, market = key.split(":", 3)[3].rsplit(":", 2) if "T" not in key else (None, None, None)
        if start is None:
            continue
        alone = popularity.curated_popularity(spark, tables, f"{start} 00:00:00", f"{end} 23:59:59",
                                              None if market == "global" else int(market)).orderBy("rank").collect()
        assert json.loads(report[key].payload) == [{f: r[f] for f in r.asDict() if f != "rank"} for r in alone]
    # What was recomputed is no longer stale.
    left = {r.cache_key for r in store_admin.stale_results(spark, tables, seeded_store).collect()}
    assert not left & {k for k, r in report.items() if r.rows_count}


def test_drops_are_reported_from_the_store_they_change(spark, seeded_store):
    tables = data_dir("sf0.001")
    first = store_admin.drop_results(spark, tables, seeded_store).where("existed").count()
    assert first > 0
    assert store_admin.drop_results(spark, tables, seeded_store).where("existed").count() == 0


def test_category_lists_come_from_the_narrowest_audience(spark):
    plays = spark.createDataFrame(
        [("d1", 501, 1, 10, "News"), ("d2", 501, 1, 10, "News"), ("d2", 501, 2, 20, "Quiz"), ("d3", 502, 3, 20, "Quiz"),
         ("d3", 502, 4, 30, "Cut"), (None, 501, 4, 30, "Cut"), ("d1", 501, 9, 40, "Untyped")],
        "device_id string, dma_id int, content_id long, show_id long, show_title string")
    types = spark.createDataFrame([(1, "channel"), (2, "show"), (3, "show"), (3, "show"), (4, "clip"), (9, "movie")],
                                  schemas.CONTENT_TYPES)
    platforms = spark.createDataFrame([("d1", 10), ("d2", 20), ("d2", 30), ("d3", None)], schemas.DEVICE_PLATFORMS)
    charts = {(r.market, r.platform, r.category): [(i.id, i.viewers) for i in r["items"]]
              for r in categories.category_charts(plays, types, platforms, 10).collect()}
    assert charts[("global", "any", "show")] == [("20", 2)]
    assert charts[("501", "any", "channel")] == [("1", 2)]
    assert charts[("501", "20", "channel")] == [("1", 1)]
    assert ("501", "30", "channel") not in charts and ("501", "any", "clip") not in charts
    assert not any(key[2] == "movie" for key in charts)


def test_every_context_request_gets_five_lists(spark):
    tables = data_dir("sf0.001")
    rows = categories.category_recommendations(spark, tables).collect()
    assert len(rows) == Tables(spark, tables).context_requests.count()
    for r in rows:
        for name in ["channels", "shows", "vods", "clips", "live_events"]:
            assert r[name] and len(r[name]) <= 10
            assert [i.viewers for i in r[name]] == sorted((i.viewers for i in r[name]), reverse=True)
