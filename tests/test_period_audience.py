"""Audiences of many overlapping periods, added up from what each part of time brings in."""

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from showpulse import schemas
from showpulse.plans.jobs import new_members, period_audience
from showpulse.sources.tables import Tables

SECOND = dt.timedelta(seconds=1)


def test_a_device_travels_once_however_many_periods_hold_its_plays(spark):
    parts = [dt.datetime(2024, 1, d) for d in (1, 2, 5)]
    rows = [("A", 1, 7, p, "d1", "s1") for p in parts] * 3 + [("A", 1, 8, parts[1], "d1", None)]
    plays = spark.createDataFrame(rows, "show_title string, show_id long, dma_id int, part timestamp_ntz, device_id string, session_id string")
    members = new_members(plays).where("viewers = 1")
    found = {(r.market, r.part.day, r.since and r.since.day) for r in members.collect()}
    assert found == {("global", 1, None), ("global", 2, 1), ("global", 2, 2), ("global", 5, 2),
                     ("7", 1, None), ("7", 2, 1), ("7", 5, 2), ("8", 2, None)}
    assert members.count() == 8


def test_overlapping_periods_equal_brute_force(spark):
    rng, folder = random.Random(5), tempfile.mkdtemp(prefix="periods-")
    start = dt.datetime(2024, 1, 1)
    moment = lambda: start + dt.timedelta(hours=rng.randrange(240), milliseconds=rng.choice([0, 500, 1000, 3599500]))
    plays = [(n, rng.choice([None, "a", "b", "c", "d"]), rng.choice([None, "s", "t", "u"]), rng.choice([None, 30, 95]), rng.randrange(1, 5), 1000,
              moment(), None, rng.choice([None, 0, 7, 8]), start) for n in range(300)]
    catalogue = [(1, 10, "A"), (2, 10, "A"), (3, None, "B"), (3, None, "B"), (4, 11, None)]
    spark.createDataFrame(plays, schemas.PLAY_LOG).write.parquet(f"{folder}/play_log.parquet")
    spark.createDataFrame(catalogue, "content_id long, show_id long, show_title string").write.parquet(f"{folder}/show_content.parquet")
    spark.createDataFrame([("10.0.0.1",)], "ip_address string").write.parquet(f"{folder}/internal_traffic.parquet")
    bounds = [(b, b + rng.choice([0, 1, 3600, 90000, 604799]) * SECOND) for b in (moment() for _ in range(25))]
    specs = {(s, e, market) for s, e in bounds for market in ("global", "7")} | {(start + SECOND, start, "global")}
    expected = {}
    for s, e, market in specs:
        for _, device, session, seconds, content, _, at, _, dma, _ in plays:
            if s <= at <= e and market in ("global", str(dma)):
                for _, show_id, title in (c for c in catalogue if c[0] == content):
                    devices, sessions, total = expected.setdefault((s, e, market, title, show_id), (set(), set(), []))
                    devices.add(device), sessions.add(session), total.append(seconds)
    found = period_audience(Tables(spark, folder), spark.createDataFrame(list(specs), "start_ts timestamp_ntz, end_ts timestamp_ntz, market string"))
    rows = {tuple(r)[:5]: (r.viewers, r.sessions, r.duration_minutes) for r in found.select("start_ts", "end_ts", "market", "show_title", "show_id", "viewers", "sessions", F.col("duration_minutes")).collect()}
    tenths = lambda seconds: (sum(seconds) * 10 + 30) // 60 / 10 if seconds else None
    assert rows == {key: (len(d - {None}), len(s - {None}), tenths([x for x in t if x is not None])) for key, (d, s, t) in expected.items()}
