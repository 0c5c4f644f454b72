"""Sequences, walks, shifts and similar titles against exhaustive versions on small input."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from showpulse import schemas
from showpulse.plans import shifts, title_matches
from showpulse.plans.sequences import frequent_sequences


def test_sequences_equal_enumeration(spark):
    rng = random.Random(2)
    start = dt.datetime(2024, 1, 1)
    plays = [(f"d{d}", rng.randrange(6), start + dt.timedelta(hours=rng.randrange(30))) for d in range(25) for _ in range(rng.choice([1, 4, 9]))]
    plays += [("busy", rng.randrange(6), start + dt.timedelta(minutes=i // 2)) for i in range(2000)] + plays[:20]
    found = frequent_sequences(spark.createDataFrame(plays, "device_id string, show_id long, playback_start timestamp_ntz"), 4, 150).collect()
    devices = {d for d, _, _ in plays}

    def followed(sequence):
        count = 0
        for device in devices:
            at = dt.datetime.min
            for show in sequence:
                at = min((t for d, s, t in plays if d == device and s == show and t > at), default=None)
                if at is None:
                    break
            count += at is not None
        return count

    counts = {s: followed(s) for n in (2, 3, 4) for s in itertools.permutations(range(6), n)}
    assert {tuple(r.shows): r.devices for r in found} == {s: n for s, n in counts.items() if n >= max(4, 0.15 * len(devices))}
    assert all(r.share == pytest.approx(r.devices / len(devices)) for r in found)


def _cheapest(x, shortest, price):
    """All ways to cut a short row, compared."""
    ways = []
    for n in range(len(x) // shortest):
        for cuts in itertools.combinations(range(shortest, len(x)), n):
            edges = [0, *cuts, len(x)]
            if min(np.diff(edges)) >= shortest:
                ways.append((sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + price * n, n, list(cuts)))
    least = min(ways)[0]
    return min((n, cuts) for cost, n, cuts in ways if cost <= least + 1e-6)[1]


def test_cuts_equal_all_ways_to_cut():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(60, 24)) + 2.5 * np.repeat(rng.integers(0, 3, (60, 4)), 6, axis=1)
    x = np.concatenate([x, np.zeros((1, 24)), np.repeat([[0.0, 3.0, 0.0]], 8, axis=1), np.round(x[:20])])
    assert shifts.best_cuts(x, 4, 4.0) == [_cheapest(row, 4, 4.0) for row in x]


def test_planted_shift_and_weekly_rhythm(spark):
    first = dt.date(2024, 1, 1)
    rows = [(1, first + dt.timedelta(days=d), 100 if d < 40 else 25) for d in range(91)]
    rows += [(2, first + dt.timedelta(days=d), 400) for d in range(91) if d % 7 > 4] + [(3, dt.date(2023, 1, 1), 9), (4, None, 9)]
    found = shifts.audience_shifts(spark.createDataFrame(rows, "show_id long, play_date date, viewers long")).collect()
    assert [tuple(r) for r in found] == [(1, first + dt.timedelta(days=40), 100.0, 25.0)]


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(new[-1] + 1, row[j + 1] + 1, row[j] + (x != y)))
        row = new
    return row[-1]


def test_close_titles_equal_all_pairs(spark):
    rng = random.Random(9)
    titles = {"".join(rng.choices("abé𝄞 ", k=rng.randrange(1, 9))) for _ in range(120)}
    long = "a title that goes on " * 12
    titles |= {long, long[3:], "x" + long[:-1], long[:100] + long[101:]}
    found = title_matches.close_titles(spark.createDataFrame([(t,) for t in titles], "title string")).collect()
    expected = {(min(a, b), max(a, b)): _edits(a, b) for a in titles for b in titles if abs(len(a) - len(b)) < 3}
    assert len(found) == len({(r.a, r.b) for r in found})
    assert {(r.a, r.b): r.edits for r in found} == {pair: n for pair, n in expected.items() if n <= 2}


def test_shows_with_similar_titles(spark, tmp_path):
    rows = [(1, 10, " The Show"), (2, 10, "Other"), (3, 20, "the show "), (4, 20, "othr"), (5, 30, "THE SHOWS"), (6, None, "the show"), (7, 40, " "), (8, 50, None)]
    spark.createDataFrame(rows, schemas.SHOW_CONTENT).write.parquet(f"{tmp_path}/show_content.parquet")
    assert sorted(map(tuple, title_matches.similar_titles(spark, str(tmp_path)).collect())) == [
        (10, 20, 0, "the show", "the show"), (10, 30, 1, "the show", "the shows"), (20, 30, 1, "the show", "the shows")]
