"""Hand-worked edge cases of the show ranking, on small tables built here."""

import datetime as dt

import pytest

from showpulse import schemas
from showpulse.operators.plays import join_show_catalog, qualifying_plays
from showpulse.plans.popularity import market_slices, rank_shows
from showpulse.operators import metrics as m

T = dt.datetime


def _plays(spark):
    rows = [
        # device, session, seconds, content, event, start, address, market
        ("d1", "s1", 60, 1, 1000, T(2024, 1, 1), "ip-1", 501),            # start bound is inclusive
        ("d1", "s2", 90, 2, 1000, T(2024, 1, 2, 10), "ip-1", 502),        # same device, other episode and market
        ("d2", "s3", 3, 1, 1000, T(2024, 1, 7, 23, 59, 59), None, 501),   # end inclusive, NULL address kept
        ("d3", "s4", 600, 1, 1000, T(2024, 1, 7, 23, 59, 59, 500000), "ip-3", 501),  # just past the end
        ("d4", "s5", 600, 1, 1000, T(2024, 1, 3), "ip-x", 501),           # internal traffic
        ("d5", "s6", 600, 1, 2000, T(2024, 1, 3), "ip-5", 501),           # other event type
        ("d6", "s7", 600, 99, 1000, T(2024, 1, 3), "ip-6", 501),          # not in the catalogue
        ("d7", "s8", None, 3, 1000, T(2024, 1, 4), "ip-7", None),         # NULL duration and market
        ("d8", "s9", 30, 4, 1000, T(2024, 1, 5), "ip-8", 502),            # repeated catalogue row
        (None, None, 120, 5, 1000, T(2024, 1, 6), "ip-9", 501),           # NULL ids are not counted
    ]
    rows = [(i + 1, *r[:7], r[7], r[5]) for i, r in enumerate(rows)]
    return spark.createDataFrame(rows, schemas.PLAY_LOG)


def _shows(spark):
    return spark.createDataFrame(
        [(1, 10, "Alpha"), (2, 10, "Alpha"), (3, 20, "Beta"), (4, 30, "Gamma"), (4, 30, "Gamma"), (5, 40, "Delta")],
        schemas.SHOW_CONTENT)


def _internal(spark):
    return spark.createDataFrame([("ip-x",), ("ip-x",), (None,)], schemas.INTERNAL_TRAFFIC)


ALL = [("Alpha", 2, 3, 2.6), ("Beta", 1, 1, None), ("Gamma", 1, 1, 1.0), ("Delta", 0, 0, 2.0)]


@pytest.mark.parametrize("end,market,expected", [
    ("2024-01-07 23:59:59", None, ALL),
    ("2024-01-07 23:59:59", 0, ALL),
    ("2024-01-07 23:59:59", 501, [("Alpha", 2, 2, 1.1), ("Delta", 0, 0, 2.0)]),
    ("2024-01-07 23:59:59", 502, [("Alpha", 1, 1, 1.5), ("Gamma", 1, 1, 1.0)]),
    ("2024-01-07 23:59:59", 999, []),
    ("2024-01-07", None, [("Alpha", 1, 2, 2.5), ("Beta", 1, 1, None), ("Gamma", 1, 1, 1.0), ("Delta", 0, 0, 2.0)]),
])
def test_curated_ranking_edges(spark, end, market, expected):
    plays = qualifying_plays(_plays(spark), _internal(spark), "2024-01-01 00:00:00", end, market)
    ranked = rank_shows(join_show_catalog(plays, _shows(spark)), 10).orderBy("rank").collect()
    assert [(r.show_title, r.viewers, r.sessions, r.duration_minutes) for r in ranked] == expected
    assert [r["rank"] for r in ranked] == list(range(1, len(expected) + 1))


def test_market_counts_are_not_added_up(spark):
    plays = qualifying_plays(_plays(spark), _internal(spark), "2024-01-01 00:00:00", "2024-01-07 23:59:59")
    joined = join_show_catalog(plays, _shows(spark))
    ranked = rank_shows(market_slices(joined), 10, by=["market"]).collect()
    alpha = {r.market: r.viewers for r in ranked if r.show_title == "Alpha"}
    # Two viewers in all, although one of them watched in two markets.
    assert alpha == {"global": 2, "501": 2, "502": 1}


def test_ties_break_by_show_id_then_title_nulls_last(spark):
    rows = [(1, "a", "s1", 1, 1, 1000, T(2024, 1, 1), None, 1, T(2024, 1, 1)),
            (2, "b", "s2", 1, 2, 1000, T(2024, 1, 1), None, 1, T(2024, 1, 1)),
            (3, "c", "s3", 1, 3, 1000, T(2024, 1, 1), None, 1, T(2024, 1, 1)),
            (4, "d", "s4", 1, 4, 1000, T(2024, 1, 1), None, 1, T(2024, 1, 1))]
    plays = spark.createDataFrame(rows, schemas.PLAY_LOG)
    shows = spark.createDataFrame([(1, None, "Zed"), (2, 7, "B"), (3, 7, "A"), (4, 7, None)], schemas.SHOW_CONTENT)
    internal = spark.createDataFrame([], schemas.INTERNAL_TRAFFIC)
    ranked = rank_shows(join_show_catalog(qualifying_plays(plays, internal), shows), 10).orderBy("rank").collect()
    assert [(r.show_id, r.show_title) for r in ranked] == [(7, "A"), (7, "B"), (7, None), (None, "Zed")]


def test_minutes_round_half_up_from_exact_seconds(spark):
    rows = [(i, f"d{i}", f"s{i}", secs, 1, 1000, T(2024, 1, 1), None, 1, T(2024, 1, 1))
            for i, secs in enumerate([3, 9, -3, 2999999997], start=1)]
    # d4: 2,999,999,997 s = 49,999,999.95 min, an exact half at one decimal.
    plays = spark.createDataFrame(rows, schemas.PLAY_LOG)
    got = plays.groupBy("device_id").agg(m.minutes().alias("mins")).orderBy("device_id").collect()
    # 3 s = 0.05 min -> 0.1; 9 s = 0.15 -> 0.2; -3 s = -0.05 -> -0.1 (half away from zero).
    assert [r.mins for r in got] == [0.1, 0.2, -0.1, 50000000.0]


def test_huge_durations_add_up(spark):
    plays = spark.createDataFrame([("a", "d", "s", 2**62)] * 2 + [("b", "d", "s", -1)], "show string, device_id string, session_id string, duration_s long")
    expected = {"a": pytest.approx(2**63 / 60), "b": 0.0}
    direct = plays.groupBy("show").agg(m.minutes().alias("minutes"))
    stored = m.per_session(plays, ["show"]).groupBy("show").agg(m.minutes().alias("minutes"))
    for rows in (direct, stored):
        assert {r.show: r.minutes for r in rows.collect()} == expected
