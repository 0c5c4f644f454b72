"""Single-operator views of the playback log: scans, filters and the two joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showpulse.operators import plays as ops
from showpulse.sources.tables import read_table, scan_play_log

# Example period used when a job is run without one: the first week of 2024.
DEFAULT_START = "2024-01-01 00:00:00"
DEFAULT_END = "2024-01-07 23:59:59"


def scan_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log's eight ranking columns with their declared types, every row kept."""
    return scan_play_log(spark, tables_dir)


def filter_playback_events(spark: SparkSession, tables_dir: str, code: int = ops.PLAYBACK_EVENT) -> DataFrame:
    """Log rows of one event type (playback by default), all columns unchanged."""
    return ops.filter_playback_events(read_table(spark, tables_dir, "play_log"), code)


def filter_period(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                  end: str = DEFAULT_END) -> DataFrame:
    """Log rows whose play starts inside the period, both bounds inclusive."""
    return ops.filter_period(read_table(spark, tables_dir, "play_log"), start, end)


def filter_market(spark: SparkSession, tables_dir: str, market: int | None = 501) -> DataFrame:
    """Log rows of one market; every row when the market is NULL or 0."""
    return ops.filter_market(read_table(spark, tables_dir, "play_log"), market)


def join_show_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row with the show id and title of each matching catalogue row."""
    return ops.join_show_catalog(read_table(spark, tables_dir, "play_log"),
                                 read_table(spark, tables_dir, "show_content"))


def exclude_internal_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows whose address is not on the internal list (exact text; NULL kept)."""
    return ops.exclude_internal_traffic(read_table(spark, tables_dir, "play_log"),
                                        read_table(spark, tables_dir, "internal_traffic"))


FILTER_PLAYBACK_EVENTS_SQL = "SELECT * FROM play_log WHERE event_type_id = 1000"

FILTER_PERIOD_SQL = """
SELECT * FROM play_log
WHERE playback_start BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-01-07 23:59:59'
"""

FILTER_MARKET_SQL = "SELECT * FROM play_log WHERE dma_id = 501"

JOIN_SHOW_CATALOG_SQL = """
SELECT l.*, s.show_id, s.show_title
FROM play_log l JOIN show_content s ON l.content_id = s.content_id
"""

EXCLUDE_INTERNAL_TRAFFIC_SQL = """
SELECT * FROM play_log l
WHERE NOT EXISTS (SELECT 1 FROM internal_traffic i WHERE i.ip_address = l.device_ip)
"""

SCAN_INPUTS_SQL = """
SELECT device_id, session_id, duration_s, content_id, event_type_id, playback_start, device_ip, dma_id
FROM play_log
"""
