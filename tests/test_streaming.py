"""Streaming jobs over arriving files: late plays, replays and restarts."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from showpulse import schemas
from showpulse.plans import calendar, log_quality
from showpulse.streaming import dedupe, ingest, refresh, trending, visits
from tests.conftest import assert_same_rows, data_dir, duck_rows


def _arrivals(spark, tables, parts=4):
    """Split the log by arrival time into ``parts`` files written one after another."""
    log = spark.read.schema(schemas.PLAY_LOG).parquet(f"{tables}/play_log.parquet")
    folder = tempfile.mkdtemp(prefix="arrivals-")
    days = sorted(r[0] for r in log.select(F.to_date("received_at")).distinct().collect())
    chunk = max(1, len(days) // parts + 1)
    groups = [days[i:i + chunk] for i in range(0, len(days), chunk)]
    for n, group in enumerate(groups):
        part = log.where(F.to_date("received_at").isin(group))
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch-{n:03d}")
    return folder, [f"{folder}/batch-{n:03d}" for n in range(len(groups))]


def _feed(src_dirs, dest, upto):
    """Expose the first ``upto`` arrival chunks as files of the folder ``dest``."""
    for path in src_dirs[:upto]:
        for name in sorted(os.listdir(path)):
            if name.endswith(".parquet"):
                target = f"{dest}/{os.path.basename(path)}-{name}"
                if not os.path.exists(target):
                    os.link(f"{path}/{name}", target)


def test_refresh_with_late_plays_and_restart_equals_batch(spark):
    tables = data_dir("sf0.01")
    _, chunks = _arrivals(spark, tables)
    source = tempfile.mkdtemp(prefix="incoming-")
    state = tempfile.mkdtemp(prefix="refresh-state-")
    _feed(chunks, source, 2)
    refresh.refresh_popularity(spark, tables, source=source, state_dir=state)
    # Restart with the same state after more (late) files arrived.
    _feed(chunks, source, len(chunks))
    final = refresh.refresh_popularity(spark, tables, source=source, state_dir=state)
    assert_same_rows(final.collect(), calendar.weekly_rankings(spark, tables).collect())
    # Running again with nothing new changes nothing.
    again = refresh.refresh_popularity(spark, tables, source=source, state_dir=state)
    assert_same_rows(again.collect(), final.collect())
    published = spark.read.parquet(f"{state}/store").where(F.col("cache_key").contains(":2024-01-08:2024-01-14:"))
    assert published.count() > 1


def test_dedupe_stream_equals_batch_dedupe(spark):
    tables = data_dir("sf0.01")
    _, chunks = _arrivals(spark, tables)
    source = tempfile.mkdtemp(prefix="incoming-")
    state = tempfile.mkdtemp(prefix="dedupe-state-")
    _feed(chunks, source, 1)
    dedupe.stream_dedupe_plays(spark, tables, source=source, state_dir=state)
    _feed(chunks, source, len(chunks))
    out = dedupe.stream_dedupe_plays(spark, tables, source=source, state_dir=state)
    assert out.count() == out.select("event_id").distinct().count()
    assert_same_rows(out.collect(), log_quality.dedupe_play_log(spark, tables).collect())


def test_ingest_restart_neither_loses_nor_doubles(spark):
    tables = data_dir("sf0.001")
    _, chunks = _arrivals(spark, tables, parts=3)
    source = tempfile.mkdtemp(prefix="incoming-")
    state = tempfile.mkdtemp(prefix="ingest-state-")
    _feed(chunks, source, 1)
    ingest.stream_ingest_play_log(spark, tables, source=source, state_dir=state)
    _feed(chunks, source, len(chunks))
    table = ingest.stream_ingest_play_log(spark, tables, source=source, state_dir=state)
    log = spark.read.parquet(f"{tables}/play_log.parquet")
    expected = log.withColumn("play_date", F.to_date("playback_start"))
    assert_same_rows(table.collect(), expected.collect())


def test_trending_hours_are_exact_after_late_rows(spark):
    tables = data_dir("sf0.001")
    _, chunks = _arrivals(spark, tables, parts=3)
    source = tempfile.mkdtemp(prefix="incoming-")
    state = tempfile.mkdtemp(prefix="trending-state-")
    _feed(chunks, source, 2)
    trending.live_trending_shows(spark, tables, source=source, state_dir=state)
    _feed(chunks, source, len(chunks))
    out = trending.live_trending_shows(spark, tables, source=source, state_dir=state)
    assert_same_rows(out.collect(), duck_rows(trending.LIVE_TRENDING_SHOWS_SQL, tables))


def test_visits_after_late_rows_and_restart_equal_batch(spark):
    tables = data_dir("sf0.001")
    _, chunks = _arrivals(spark, tables, parts=3)
    source = tempfile.mkdtemp(prefix="incoming-")
    state = tempfile.mkdtemp(prefix="visits-state-")
    _feed(chunks, source, 1)
    visits.stream_session_ends(spark, tables, source=source, state_dir=state)
    _feed(chunks, source, len(chunks))
    final = visits.stream_session_ends(spark, tables, source=source, state_dir=state)
    expected = duck_rows(visits.STREAM_SESSION_ENDS_SQL, tables)
    assert_same_rows(final.collect(), expected)
    ended = visits.reported_visits(spark, state, ended_by="2024-02-01 00:00:00").collect()
    assert_same_rows(ended, [r for r in expected if r[2] <= dt.datetime(2024, 1, 31, 23, 30)])


def test_waiting_files_are_taken_together(spark):
    tables = data_dir("sf0.001")
    _, chunks = _arrivals(spark, tables, parts=6)
    source = tempfile.mkdtemp(prefix="incoming-")
    _feed(chunks, source, len(chunks))
    for job in (refresh.refresh_popularity, trending.live_trending_shows, visits.stream_session_ends):
        state = tempfile.mkdtemp(prefix="backlog-state-")
        job(spark, tables, source=source, state_dir=state)
        assert [n for n in os.listdir(f"{state}/checkpoint/commits") if n.isdigit()] == ["0"]


def test_files_taken_one_by_one_give_the_same_weeks(spark):
    tables = data_dir("sf0.001")
    _, chunks = _arrivals(spark, tables, parts=3)
    source = tempfile.mkdtemp(prefix="incoming-")
    _feed(chunks, source, len(chunks))
    found = refresh.refresh_popularity(spark, tables, source=source, files_per_batch=1)
    assert_same_rows(found.collect(), calendar.weekly_rankings(spark, tables).collect())


def test_first_copies_are_stored_densely(spark):
    state = tempfile.mkdtemp(prefix="dedupe-state-")
    dedupe.stream_dedupe_plays(spark, data_dir("sf0.001"), state_dir=state)
    for folder in ("first-copies", "events"):
        files = [n for n in os.listdir(f"{state}/{folder}") if n.endswith(".parquet")]
        assert files and all(".zstd." in n for n in files)
