"""Result store writes and the laws of the ranking jobs."""

import datetime as dt

from pyspark.sql import functions as F

from showpulse import schemas
from showpulse.functions.payloads import payload_elements
from showpulse.plans import jobs, popularity
from showpulse.plans.serving import answer_requests
from showpulse.sources import result_store
from showpulse.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir

T0 = dt.datetime(2024, 1, 1)


def _store(spark, rows):
    entries = spark.createDataFrame([(k, v, T0) for k, v in rows], schemas.CACHE_ENTRIES)
    return result_store.create_store(spark, entries)


def _contents(spark, store):
    return sorted((r.cache_key, r.payload) for r in result_store.read_store(spark, store).collect())


def test_upsert_replaces_only_written_keys(spark):
    store = _store(spark, [(f"k{i}", f"v{i}") for i in range(200)])
    new = spark.createDataFrame([("k5", "new5"), ("k300", "new300")], "cache_key string, payload string")
    result_store.upsert(spark, store, new)
    got = dict(_contents(spark, store))
    assert got["k5"] == "new5" and got["k300"] == "new300" and got["k6"] == "v6"
    assert len(got) == 201


def test_empty_upsert_changes_nothing_and_republishing_is_idempotent(spark):
    store = _store(spark, [("a", "1"), ("b", "2")])
    before = _contents(spark, store)
    result_store.upsert(spark, store, spark.createDataFrame([], "cache_key string, payload string"))
    assert _contents(spark, store) == before
    new = spark.createDataFrame([("a", "9")], "cache_key string, payload string").withColumn(
        "written_at", F.lit(T0).cast("timestamp_ntz"))
    result_store.upsert(spark, store, new)
    once = _contents(spark, store)
    result_store.upsert(spark, store, new)
    assert _contents(spark, store) == once == [("a", "9"), ("b", "2")]


def test_delete_can_empty_a_whole_slot(spark):
    store = _store(spark, [("only", "x"), ("other", "y")])
    result_store.delete(spark, store, spark.createDataFrame([("only",), ("missing",)], "cache_key string"))
    assert _contents(spark, store) == [("other", "y")]


def test_backfill_slices_equal_single_runs(spark):
    tables = data_dir("sf0.01")
    backfill = jobs.popularity_backfill(spark, tables)
    runs = read_table(spark, tables, "job_runs")
    chosen = (backfill.select("result_key").distinct()
              .join(jobs.checked_runs(runs).where(F.col("reason").isNull()), "result_key")
              .groupBy("result_key").agg(F.max_by(F.struct("start_date", "end_date", "dma_id", "item_count"),
                                                  F.struct("requested_at", "run_id")).alias("run"))
              .collect())
    assert chosen
    for row in chosen:
        run = row["run"]
        alone = popularity.curated_popularity(spark, tables, run.start_date, run.end_date, run.dma_id, run.item_count)
        slice_rows = backfill.where(F.col("result_key") == row.result_key).drop("result_key")
        assert_same_rows(slice_rows.collect(), alone.collect())


def test_encoded_payloads_decode_to_the_ranking(spark):
    tables = data_dir("sf0.01")
    rows = jobs.popularity_backfill(spark, tables)
    encoded = jobs.encoded_rankings(rows)
    decoded = encoded.select("result_key", F.posexplode(payload_elements("payload")).alias("p", "e")).select(
        "result_key", (F.col("p") + 1).alias("rank"),
        *[F.variant_get("e", f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in schemas.RANKING.fields])
    assert_same_rows(decoded.collect(), rows.collect())


def test_published_ranking_is_served(spark):
    tables = data_dir("sf0.01")
    store = result_store.create_store(spark, read_table(spark, tables, "cache_entries"))
    summary = jobs.popularity_job(spark, tables, "2024-01-08 00:00:00", "2024-01-14 23:59:59", None, 10,
                                  store_dir=store).first()
    assert summary.rows_count == 10
    request = spark.createDataFrame([(1, "curated", "2024-01-08 00:00:00", "2024-01-14 23:59:59", None, 10, T0)],
                                    schemas.RECOMMEND_REQUESTS)
    answer = answer_requests(request, result_store.read_store(spark, store)).first()
    ranking = popularity.curated_popularity(spark, tables).orderBy("rank").collect()
    assert [i.id for i in answer.items] == [str(r.show_id) for r in ranking]


def test_empty_ranking_keeps_the_old_value(spark):
    tables = data_dir("sf0.01")
    key = "recsvc:popularity:curated:2030-01-01:2030-01-07:global"
    store = _store(spark, [(key, "old")])
    summary = jobs.popularity_job(spark, tables, "2030-01-01 00:00:00", "2030-01-07 23:59:59", None, 10,
                                  store_dir=store).first()
    assert summary.rows_count == 0 and summary.result_key == key
    assert _contents(spark, store) == [(key, "old")]


def test_job_queue_rerun_leaves_the_same_store(spark):
    tables = data_dir("sf0.01")
    store = result_store.create_store(spark, read_table(spark, tables, "cache_entries"))
    first = jobs.run_job_queue(spark, tables, store_dir=store).collect()
    after_first = _contents(spark, store)
    second = jobs.run_job_queue(spark, tables, store_dir=store).collect()
    assert sorted(first) == sorted(second)
    assert _contents(spark, store) == after_first
    published = {r.result_key for r in jobs.popularity_backfill(spark, tables).select("result_key").distinct().collect()}
    assert published <= {k for k, _ in after_first}


def test_publish_marks_replaced_keys_and_keeps_the_rest(spark):
    tables = data_dir("sf0.01")
    store = result_store.create_store(spark, read_table(spark, tables, "cache_entries"))
    before = dict(_contents(spark, store))
    published = {r.cache_key: r for r in jobs.publish_results(spark, tables, store_dir=store).collect()}
    new = {r.result_key: r.payload for r in jobs.encode_payloads(spark, tables).collect()}
    assert set(published) == set(before) | set(new)
    for key, row in published.items():
        assert row.replaced == (key in new)
        assert row.payload == (new[key] if key in new else before[key])


def test_dropped_keys_leave_the_store(spark):
    from showpulse.plans import store_admin

    tables = data_dir("sf0.01")
    store = result_store.create_store(spark, read_table(spark, tables, "cache_entries"))
    report = {r.cache_key: r.existed for r in store_admin.drop_results(spark, tables, store_dir=store).collect()}
    left = dict(_contents(spark, store))
    assert report and not (set(report) & set(left))
    original = {r.cache_key for r in read_table(spark, tables, "cache_entries").collect()}
    assert set(left) == original - set(report)
    assert {k for k, existed in report.items() if existed} == set(report) & original


def test_invalid_runs_are_quarantined(spark, tmp_path):
    tables = data_dir("sf0.01")
    checks = {r.run_id: r for r in jobs.validate_job_runs(spark, tables, quarantine_dir=str(tmp_path / "q")).collect()}
    quarantined = {r.run_id: r.reason for r in spark.read.parquet(str(tmp_path / "q")).collect()}
    assert quarantined == {k: r.reason for k, r in checks.items() if not r.valid}


def test_an_empty_store_accepts_upserts(spark):
    store = _store(spark, [])
    assert _contents(spark, store) == []
    result_store.upsert(spark, store, spark.createDataFrame([("k", "v")], "cache_key string, payload string"))
    assert _contents(spark, store) == [("k", "v")]


def test_a_new_store_folder_is_seeded_from_the_published_entries(spark, tmp_path):
    tables = data_dir("sf0.01")
    store = str(tmp_path / "store")
    jobs.popularity_job(spark, tables, store_dir=store)
    keys = {k for k, _ in _contents(spark, store)}
    seeded = {r.cache_key for r in read_table(spark, tables, "cache_entries").collect()}
    assert seeded <= keys and "recsvc:popularity:curated:2024-01-08:2024-01-14:global" in keys
