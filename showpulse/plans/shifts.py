"""Days on which a show's daily audience moves to a lasting new level.

The days of a period are cut into stretches so that audiences inside a stretch
are alike, each cut at a price.  Square roots make the noise of small and large
audiences comparable, and the mean of each weekday is taken off, so a weekly
rhythm is no shift.  The cheapest cuts are found exactly: from the last day
back, the best way to cut the rest is known for every later day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from showpulse.plans.popularity import show_plays
from showpulse.sources.tables import Tables

FIRST_DAY, LAST_DAY = "2024-01-01", "2024-03-31"
SHORTEST = 7
CUT_PRICE = 4.0
# Costs that differ by no more than this are equal.
EQUAL = 1e-6
# Shows whose days are cut together in one step.
TOGETHER = 256


def without_weekdays(viewers: np.ndarray) -> np.ndarray:
    """Square roots less the mean root of the show's same weekdays; a row per show, a column per day."""
    roots = np.sqrt(viewers)
    for weekday in range(7):
        roots[:, weekday::7] -= roots[:, weekday::7].mean(axis=1, keepdims=True)
    return roots


def best_cuts(x: np.ndarray, shortest: int = SHORTEST, price: float = CUT_PRICE) -> list[list[int]]:
    """First days of the new stretches in each row of ``x``.

    Of cuts that cost the same, fewer ones win, then the earlier first
    differing one.
    """
    shows, days = x.shape
    total = np.concatenate([np.zeros((shows, 1)), np.cumsum(x, axis=1)], axis=1)
    square = np.concatenate([np.zeros((shows, 1)), np.cumsum(x * x, axis=1)], axis=1)
    rows = np.arange(shows)
    cost = np.full((shows, days + 1), np.inf)  # of the days from here on
    cuts, following = np.zeros((shows, days + 1), int), np.full((shows, days + 1), days)
    cost[:, days] = -price  # the stretch that ends here began with no cut after it
    cuts[:, days] = -1
    for first in range(days - shortest, -1, -1):
        if 0 < first < shortest:
            continue
        ends = np.append(np.arange(first + shortest, days - shortest + 1), days)
        summed = total[:, ends] - total[:, [first]]
        spread = np.maximum(square[:, ends] - square[:, [first]] - summed**2 / (ends - first), 0)
        options = spread + price + cost[:, ends]
        lowest = options.min(axis=1)
        number = np.where(options <= lowest[:, None] + EQUAL, cuts[:, ends] + 1, days)
        chosen = number.argmin(axis=1)
        cost[:, first], cuts[:, first], following[:, first] = options[rows, chosen], number[rows, chosen], ends[chosen]
    found = []
    for row in following.tolist():
        path = [row[0]]
        while path[-1] < days:
            path.append(row[path[-1]])
        found.append(path[:-1])
    return found


def _shifts(first_day: dt.date, days: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                shows = batch.slice(at, TOGETHER)
                counts = shows.column("counts")
                viewers = np.zeros((len(counts), days))
                owner = np.repeat(np.arange(len(counts)), counts.value_lengths().to_numpy())
                day, n = (counts.flatten().field(i).to_numpy() for i in (0, 1))
                viewers[owner, day] = n
                out = []
                for show, row, cuts in zip(shows.column("show_id").to_pylist(), viewers, best_cuts(without_weekdays(viewers))):
                    edges = [0, *cuts, days]
                    levels = [float(row[a:b].mean()) for a, b in zip(edges, edges[1:])]
                    out += [(show, first_day + dt.timedelta(days=cut), *pair) for cut, *pair in zip(cuts, levels, levels[1:])]
                columns = zip(*out) if out else [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.date32(), pa.float64(), pa.float64()))],
                                                 ["show_id", "day", "level_before", "level_after"])
    return run


def audience_shifts(daily: DataFrame, first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """Shifts in ``daily(show_id, play_date, viewers)``, at most one row per show and day; missing days count as 0.

    The period must consist of whole weeks.
    """
    first, last = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    days = (last - first).days + 1
    if days <= 0 or days % 7:
        raise ValueError("the period must consist of whole weeks")
    inside = daily.where(F.col("play_date").between(first, last))
    day = F.date_diff("play_date", F.lit(first)).alias("day")
    # A show has one value per day, so its list is as short as the period.
    return inside.groupBy("show_id").agg(F.collect_list(F.struct(day, "viewers")).alias("counts")).mapInArrow(
        _shifts(first, days), "show_id bigint, day date, level_before double, level_after double")


def viewing_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which the daily viewers of a show moved to a lasting new level."""
    joined = show_plays(Tables(spark, tables_dir), None, None).where("show_id IS NOT NULL")
    daily = joined.groupBy("show_id", F.to_date("playback_start").alias("play_date")).agg(F.count_distinct("device_id").alias("viewers"))
    return audience_shifts(daily)
