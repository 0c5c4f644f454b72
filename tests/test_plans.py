"""Physical plans: filters reach the scan, no Python in the hot path, no all-pairs joins."""

import contextlib
import io

import pytest

from showpulse.plans import calendar, jobs, log_quality, popularity, recommend, serving, store_admin
from tests.conftest import data_dir


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_period_and_event_filters_reach_the_parquet_scan(spark):
    plan = _plan(popularity.curated_popularity(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(event_type_id), IsNotNull(playback_start), EqualTo(event_type_id,1000)" in plan
    assert "GreaterThanOrEqual(playback_start" in plan and "LessThanOrEqual(playback_start" in plan
    # Only the columns the ranking needs are read from the log.
    assert "ReadSchema: struct<device_id:string,session_id:string,duration_s:bigint,content_id:bigint," in plan
    log_scan = [line for line in plan.splitlines() if line.startswith("ReadSchema: struct<device_id")][0]
    assert "received_at" not in log_scan and "event_id" not in log_scan


@pytest.mark.parametrize("job", [
    popularity.curated_popularity, popularity.market_rankings, popularity.show_market_reach,
    calendar.weekly_rankings, calendar.cumulative_reach, calendar.rank_changes, calendar.show_retention,
    calendar.market_share, jobs.popularity_backfill, jobs.run_summary, serving.serve_recommendations,
    serving.request_hit_rate, store_admin.stale_results, store_admin.market_coverage, store_admin.list_results,
    log_quality.duplicate_plays, log_quality.internal_traffic_report, recommend.device_recommendations,
], ids=lambda f: f.__name__)
def test_no_python_udfs_and_no_cartesian_products(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_long_rankings_are_cut_before_the_exchange(spark):
    plan = _plan(popularity.market_rankings(spark, data_dir("sf0.01"), k=5000))
    assert "WindowGroupLimit" in plan
