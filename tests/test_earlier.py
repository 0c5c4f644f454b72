"""What earlier rows of a group come to, across slices of its order."""

import datetime as dt
from showpulse.plans.concurrency import peak_audiences


def test_plays_of_one_device_with_the_same_start_count_once(spark):
    start = dt.datetime(2024, 1, 1, 5, 59)
    plays = [("x", "d1", start, 30), ("x", "d1", start, 600), ("x", "d1", start, 600), ("x", "d2", start + dt.timedelta(minutes=5), 60)]
    frame = spark.createDataFrame(plays, "show string, device_id string, playback_start timestamp_ntz, duration_s long")
    assert [tuple(r) for r in peak_audiences(frame, ["show"]).collect()] == [("x", 2, start + dt.timedelta(minutes=5))]
