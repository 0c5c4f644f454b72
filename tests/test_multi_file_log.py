"""A log stored as a folder of part files, loading in several steps, and odd stored values."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from showpulse import schemas
from showpulse.functions import payloads, periods
from showpulse.plans import calendar, log_quality
from showpulse.sources import log_files, result_store
from showpulse.streaming import dedupe, ingest, refresh


@pytest.fixture(scope="module")
def folder_tables(spark, tmp_path_factory):
    """The small tables with the log cut into three part files."""
    target = tmp_path_factory.mktemp("tables")
    for name in os.listdir(data_dir("sf0.001")):
        if name != "play_log.parquet":
            os.symlink(os.path.join(data_dir("sf0.001"), name), target / name)
    log = spark.read.parquet(os.path.join(data_dir("sf0.001"), "play_log.parquet"))
    log.repartition(3).write.parquet(str(target / "play_log.parquet"))
    return str(target)


def test_deduplication_does_not_depend_on_the_order_of_files(spark, folder_tables, tmp_path):
    expected = log_quality.dedupe_play_log(spark, folder_tables).collect()
    for _ in range(2):  # the second run finds nothing new
        assert_same_rows(dedupe.stream_dedupe_plays(spark, folder_tables, state_dir=str(tmp_path)).collect(), expected)


def test_streams_read_a_log_of_several_files(spark, folder_tables):
    log = spark.read.parquet(f"{folder_tables}/play_log.parquet")
    assert ingest.stream_ingest_play_log(spark, folder_tables).count() == log.count()
    streamed = refresh.refresh_popularity(spark, folder_tables)
    batch = calendar.weekly_rankings(spark, folder_tables)
    assert streamed.count() == batch.count() > 0


def test_loading_more_files_keeps_earlier_rows_and_repeats_nothing(spark, folder_tables, tmp_path):
    files = spark.read.parquet(f"{folder_tables}/play_log.parquet").inputFiles()
    table = str(tmp_path / "by-day")
    for part in (files[:1], files[1:], files):
        log_files.load_log_files(spark, part, table)
    loaded = spark.read.parquet(table).select(*schemas.PLAY_LOG_COLUMNS)
    assert_same_rows(loaded.collect(), spark.read.schema(schemas.PLAY_LOG).parquet(f"{folder_tables}/play_log.parquet").collect())


def test_a_file_of_another_schema_is_an_error(spark, folder_tables, tmp_path):
    log = tmp_path / "play_log.parquet"
    spark.read.parquet(f"{folder_tables}/play_log.parquet").limit(5).write.parquet(str(log))
    spark.range(3).write.mode("append").parquet(str(log))
    with pytest.raises(ValueError, match="declared schema"):
        log_files.load_play_log(spark, str(tmp_path))


def test_only_a_single_json_array_has_elements(spark):
    texts = ["[1, 2]", "[1, 2] x", "[1],[2]", "", "null", "{}", "[]", " [3] ", "{bad", None]
    rows = spark.createDataFrame([(t,) for t in texts], "p string").select(F.size(payloads.payload_elements("p")).alias("n"))
    assert [r.n if r.n is not None and r.n >= 0 else None for r in rows.collect()] == [
        2, None, None, None, None, None, 0, 1, None, None]


def test_a_bound_ends_with_its_text(spark):
    rows = spark.createDataFrame([("2024-01-08",), ("2024-01-08\n",)], "t string")
    assert [r.v for r in rows.select(periods.is_valid_bound("t").alias("v")).collect()] == [True, False]
    with pytest.raises(ValueError):
        periods.parse_bound("2024-01-08\n")


def test_republishing_a_value_leaves_its_time(spark):
    values = spark.createDataFrame([("a", "[1]"), ("b", "[2]")], "cache_key string, payload string")
    store = result_store.create_store(spark, values.withColumn("written_at", F.lit("2024-01-01").cast("timestamp_ntz")))
    before = result_store.read_store(spark, store).collect()
    result_store.upsert(spark, store, values)
    assert_same_rows(result_store.read_store(spark, store).collect(), before)
