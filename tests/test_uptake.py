"""Lists as they stood at full hours, on a small log made up for the test."""

import datetime as dt

import pytest

from showpulse import schemas
from showpulse.plans.uptake import request_uptake

MONDAY = dt.datetime(2024, 1, 8)
NOON = MONDAY + dt.timedelta(hours=12)
MINUTE, DAY = dt.timedelta(minutes=1), dt.timedelta(days=1)

# (device, content, start, market, received); content 1 leads before noon, content 2 after it.
PLAYS = [
    ("a", 1, MONDAY, 501, NOON - 5 * MINUTE), ("b", 1, MONDAY, None, NOON - MINUTE), ("a", 2, MONDAY, 501, NOON - MINUTE),
    ("b", 2, MONDAY, 0, NOON), ("c", 2, MONDAY, 502, NOON), (None, 3, MONDAY, 502, NOON),
    # Before the week, after its last whole second, without a start, and unknown content.
    ("a", 4, MONDAY - MINUTE, 501, MONDAY), ("a", 4, MONDAY + 7 * DAY - dt.timedelta(milliseconds=500), 501, MONDAY), ("a", 4, None, 501, MONDAY), ("a", 9, MONDAY, 501, MONDAY),
    # Watched later: to the second, and a moment too late.
    ("x", 2, NOON + 20 * MINUTE, 501, NOON + 30 * DAY), ("x", 2, NOON + 20 * MINUTE, 501, NOON + 30 * DAY),
    ("y", 1, NOON + 20 * MINUTE + 7 * DAY, 501, NOON + 30 * DAY), ("z", 1, NOON + 7 * DAY, 501, NOON + 30 * DAY),
]
# (device, asked at, market) and what is expected: listed, watched, best rank.
REQUESTS = [
    (("x", NOON + 20 * MINUTE, None), (2, 1, 2)),
    (("x", NOON + 20 * MINUTE + dt.timedelta(microseconds=1), 0), (2, 0, None)),
    (("x", NOON + 60 * MINUTE, None), (3, 0, None)),
    (("x", NOON - MINUTE, 501), (0, 0, None)),
    (("x", NOON, 501), (2, 1, 2)),
    (("x", NOON, 777), (0, 0, None)),
    (("y", NOON + 20 * MINUTE, None), (2, 0, None)),
    (("z", NOON + 20 * MINUTE, None), (2, 1, 1)),
    (("x", NOON + 90 * MINUTE, 502), (2, 0, None)),
    (("never seen", MONDAY - 30 * DAY, None), (0, 0, None)),
]


@pytest.fixture
def tables(spark, tmp_path):
    log = [(i, d, "s", 60, c, 1000, s, "ip", m, r) for i, (d, c, s, m, r) in enumerate(PLAYS)]
    asked = [(i, d, False, None, None, m, None, at) for i, ((d, at, m), _) in enumerate(REQUESTS)]
    rows = {"play_log": (log, schemas.PLAY_LOG), "internal_traffic": ([], schemas.INTERNAL_TRAFFIC),
            "show_content": ([(1, 10, "Alpha"), (2, 20, None), (2, 20, None), (3, None, None), (4, 40, "Delta")], schemas.SHOW_CONTENT),
            "context_requests": (asked, schemas.CONTEXT_REQUESTS)}
    for name, (values, schema) in rows.items():
        spark.createDataFrame(values, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_lists_follow_what_was_received_by_the_hour(spark, tables):
    found = {r.request_id: (r.listed, r.watched, r.best_rank) for r in request_uptake(spark, tables).collect()}
    assert found == {i: expected for i, (_, expected) in enumerate(REQUESTS)}
