"""Approximate jobs stay within their stated error of the exact answers."""

import bisect

from pyspark.sql import functions as F

from showpulse.operators import metrics as m
from showpulse.plans import popularity
from tests.conftest import data_dir


def test_approx_viewers_within_five_percent(spark):
    for scale in ("sf0.01", "sf0.1"):
        tables = data_dir(scale)
        exact = {(r.show_title, r.show_id): r.viewers for r in popularity.show_viewers(spark, tables).collect()}
        approx = {(r.show_title, r.show_id): r.viewers_est
                  for r in popularity.approx_show_viewers(spark, tables).collect()}
        assert set(approx) == set(exact)
        for key, n in exact.items():
            assert abs(approx[key] - n) <= 0.05 * n, (key, n, approx[key])


def test_approx_quantiles_within_one_percent_of_rank(spark):
    tables = data_dir("sf0.01")
    got = {(r.show_title, r.show_id): r for r in popularity.approx_duration_quantiles(spark, tables).collect()}
    plays = popularity.show_plays(popularity.Tables(spark, tables), popularity.DEFAULT_START, popularity.DEFAULT_END)
    values = (plays.where(F.col("duration_s").isNotNull()).groupBy(*m.SHOW_KEY)
              .agg(F.sort_array(F.collect_list("duration_s")).alias("v")).collect())
    assert len(values) == len(got)
    for row in values:
        v = row.v
        n = len(v)
        r = got[(row.show_title, row.show_id)]
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            lo, hi = bisect.bisect_left(v, est), bisect.bisect_right(v, est)
            # Some rank the estimate can take lies within 0.01 n of q n.
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (row.show_title, q, est)


def test_weekly_sketch_rollup_within_five_percent(spark):
    from showpulse.plans import calendar

    tables = data_dir("sf0.1")
    plays = calendar.weekly_show_plays(calendar.Tables(spark, tables))
    exact = {(r.week_start, r.show_title, r.show_id): r.v for r in
             plays.groupBy("week_start", *m.SHOW_KEY).agg(F.count_distinct("device_id").alias("v")).collect()}
    est = {(r.week_start, r.show_title, r.show_id): r.viewers_est
           for r in calendar.weekly_viewers_from_sketches(spark, tables).collect()}
    assert set(est) == set(exact)
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n, (key, n, est[key])
