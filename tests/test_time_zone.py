"""Results do not depend on the session time zone: timestamps are naive wall-clock values."""

import pytest

from showpulse.plans import calendar, log_quality, popularity, serving
from tests.conftest import assert_same_rows, data_dir, duck_rows


@pytest.mark.parametrize("job,reference", [
    (popularity.curated_popularity, popularity.CURATED_POPULARITY_SQL),
    (calendar.weekly_rankings, calendar.WEEKLY_RANKINGS_SQL),
    (serving.request_bounds, serving.REQUEST_BOUNDS_SQL),
    (log_quality.unmatched_content, log_quality.UNMATCHED_CONTENT_SQL),
    (log_quality.late_plays, log_quality.LATE_PLAYS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_same_rows_in_another_session_time_zone(spark, job, reference):
    tables = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = job(spark, tables).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_rows(rows, duck_rows(reference, tables))
