"""Expected rankings on a small log, and their effect on the store."""

import datetime as dt

import pytest

from showpulse import schemas
from showpulse.plans.forecasts import expected_viewers, publish_week_ahead
from showpulse.sources import result_store

MONDAY = dt.datetime(2024, 1, 8)
DAY = dt.timedelta(days=1)


def _plays():
    """(device, content, start, market, received)."""
    week = [(f"d{i}", 1, MONDAY - 3 * DAY, 501, MONDAY - 2 * DAY) for i in range(3)]
    return week + [week[0], ("d9", 1, MONDAY - DAY, 0, MONDAY), ("d1", 2, MONDAY + DAY, 501, MONDAY + DAY),
                   (None, 2, MONDAY - DAY, None, MONDAY - DAY), ("d1", 1, MONDAY + DAY, 501, MONDAY + 20 * DAY), ("d1", 1, None, 501, MONDAY)]


def test_only_plays_known_before_the_week_count(spark):
    rows = [("global", "T", c, d, s, r) for d, c, s, _, r in _plays()]
    plays = spark.createDataFrame(rows, "market string, show_title string, show_id long, device_id string, playback_start timestamp_ntz, received_at timestamp_ntz")
    found = {(str(r.week_start), r.show_id): r.expected_viewers for r in expected_viewers(plays, "2024-01-08", "2024-01-15", 0.5).collect()}
    assert found == {("2024-01-08", 1): pytest.approx(3 / 2), ("2024-01-08", 2): 0, ("2024-01-15", 1): pytest.approx(4 / 4), ("2024-01-15", 2): pytest.approx(1 / 2)}


def test_lists_are_published_and_other_keys_stay(spark, tmp_path):
    log = [(i, d, "s", 60, c, 1000, s, "ip", m, r) for i, (d, c, s, m, r) in enumerate(_plays())]
    tables = {"play_log": (log, schemas.PLAY_LOG), "show_content": ([(1, 10, "Alpha"), (2, 20, None)], schemas.SHOW_CONTENT),
              "internal_traffic": ([], schemas.INTERNAL_TRAFFIC),
              "cache_entries": ([("other", "kept", MONDAY), ("recsvc:popularity:curated:2024-01-08:2024-01-14:global", "old", MONDAY)], schemas.CACHE_ENTRIES)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    listed = publish_week_ahead(spark, str(tmp_path), store_dir=f"{tmp_path}/store", last_week="2024-01-08").collect()
    assert sorted((r.market, r["rank"], r.show_id) for r in listed) == [("501", 1, 10), ("global", 1, 10), ("global", 2, 20)]
    stored = {r.cache_key: r.payload for r in result_store.read_store(spark, f"{tmp_path}/store").collect()}
    assert stored.pop("other") == "kept"
    assert sorted(k.rsplit(":", 1)[1] for k in stored) == ["501", "global"]
    assert '"show_id":10' in stored["recsvc:popularity:curated:2024-01-08:2024-01-14:global"]
