"""Stored audiences and concurrent viewers on small logs built here."""

import datetime as dt
import random

from pyspark.sql import functions as F

from showpulse import schemas
from showpulse.plans.audiences import AUDIENCES, add_audiences, period_viewers
from showpulse.plans.concurrency import peak_audiences

SHOWS = [(1, 10, "Alpha"), (1, 10, "Alpha"), (2, 20, None)]


def _log(spark, rows):
    """Plays from (device, content, start, market)."""
    return spark.createDataFrame([(i, d, "s", 60, c, 1000, t, "ip", market, t) for i, (d, c, t, market) in enumerate(rows)], schemas.PLAY_LOG)


def test_late_plays_join_the_audience_of_their_day(spark, tmp_path):
    shows = spark.createDataFrame(SHOWS, schemas.SHOW_CONTENT)
    internal = spark.createDataFrame([], schemas.INTERNAL_TRAFFIC)
    day = dt.datetime(2024, 1, 31)
    first = [(f"d{i}", 1, day + dt.timedelta(hours=i % 20), 500 + i % 2) for i in range(130)]
    late = [("d1", 1, day + dt.timedelta(days=1), 501), ("new", 1, day, 501), ("d2", 2, day, None), (None, 1, day, 501),
            ("edge", 1, day + dt.timedelta(hours=23, minutes=59, seconds=59, milliseconds=500), 501)]
    for rows in (first, late, late):  # the last step repeats one, as after a failure
        add_audiences(spark, _log(spark, rows), shows, internal, str(tmp_path))
    numbers = spark.read.parquet(f"{tmp_path}/devices")
    assert sorted(r.number for r in numbers.collect()) == list(range(132))
    periods = spark.createDataFrame([(day.date(), day.date() + dt.timedelta(days=n), m) for n in (0, 1, -1) for m in ("global", "501")],
                                    "start_date date, end_date date, market string")
    found = period_viewers(spark.read.schema(AUDIENCES).parquet(f"{tmp_path}/audiences"), periods).collect()
    assert {((r.end_date - r.start_date).days, r.market, r.show_title, r.show_id): r.viewers for r in found} == {
        (0, "global", "Alpha", 10): 131, (0, "global", None, 20): 1, (0, "501", "Alpha", 10): 66,
        (1, "global", "Alpha", 10): 132, (1, "global", None, 20): 1, (1, "501", "Alpha", 10): 67}


def test_peaks_equal_a_plain_sweep(spark):
    rng = random.Random(6)
    start = dt.datetime(1969, 12, 31, 12)
    rows = [(rng.choice("ab"), f"d{rng.randrange(12)}", start + dt.timedelta(minutes=rng.randrange(3000)), rng.choice([60, 600, 6000, 90_000, 2**62]))
            for _ in range(150)]
    rows += rows[:9] + [("a", None, start, 60), ("a", "d", None, 60), ("a", "d", start, None), ("a", "d", start, -1), ("c", "d", start, 0)]
    plays = spark.createDataFrame(rows, "show string, device_id string, playback_start timestamp_ntz, duration_s long")
    expected = {}
    for show in "ab":
        own = [r for r in rows if r[0] == show and r[1] and r[2] and (r[3] or 0) > 0]
        open_at = {t: len({d for _, d, s, n in own if s <= t and (t - s).total_seconds() < n}) for _, _, t, _ in own}
        expected[show] = max((n, -(t - start).total_seconds()) for t, n in open_at.items())
    for hours in (1, 1000):
        found = peak_audiences(plays, ["show"], slice_hours=hours).collect()
        assert {r.show: (r.peak_viewers, -(r.peak_start - start).total_seconds()) for r in found} == expected


def test_no_plays(spark):
    plays = _log(spark, []).withColumn("market", F.lit("global"))
    assert peak_audiences(plays, ["market"]).count() == 0
