"""Keeping the result store useful: serving what the jobs published, and repairing it.

A published ranking grows stale when plays of its period arrive after it was
written, and requests may ask for periods that nobody has computed yet.  The
repair finds both kinds of keys, recomputes all their rankings in one pass
over the plays and writes them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from showpulse.functions.payloads import RANKING_FIELDS, encode_ranking
from showpulse.functions.periods import day_end
from showpulse.operators import metrics as m
from showpulse.plans.jobs import SPEC, open_store, period_audience, run_job_queue
from showpulse.plans.serving import lookup_results, serve_recommendations
from showpulse.plans.store_admin import popularity_keys, stale_results
from showpulse.session import fresh_dir
from showpulse.sources import result_store
from showpulse.sources.tables import Tables


def publish_and_serve(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Run every requested ranking job, then answer all requests from the store they leave."""
    store = open_store(spark, Tables(spark, tables_dir), store_dir)
    run_job_queue(spark, tables_dir, store)
    return serve_recommendations(spark, tables_dir, store)


def keys_to_repair(spark: SparkSession, tables_dir: str, store_dir: str) -> DataFrame:
    """Keys whose ranking is ``stale``, and well-formed keys that requests miss (``missing``)."""
    stale = stale_results(spark, tables_dir, store_dir).select("cache_key", F.lit("stale").alias("reason"))
    missing = (lookup_results(spark, tables_dir, store_dir).where(~F.col("found"))
               .select(F.col("result_key").alias("cache_key"), F.lit("missing").alias("reason")).distinct())
    return popularity_keys(stale.unionByName(missing))


def repair_results(spark: SparkSession, tables_dir: str, store_dir: str | None = None, k: int = 10) -> DataFrame:
    """Recompute stale and missing rankings, publish them and report what the store then holds.

    A ranking without rows is not written: the key keeps its old value, if any.
    """
    t = Tables(spark, tables_dir)
    store = open_store(spark, t, store_dir)
    staged = fresh_dir(spark, "repair")
    (keys_to_repair(spark, tables_dir, store)
     .select("cache_key", "reason", F.col("first_day").cast("timestamp_ntz").alias("start_ts"),
             day_end("last_day").alias("end_ts"), "market")
     .write.parquet(f"{staged}/keys"))
    keys = spark.read.parquet(f"{staged}/keys")
    ranked = m.top_k(period_audience(t, keys.select(*SPEC).distinct()), m.show_order(), k, by=SPEC)
    rows = keys.join(ranked, SPEC).select("cache_key", "rank", *RANKING_FIELDS)
    held = result_store.read_store(spark, store).select("cache_key", F.col("payload").alias("old_payload"))
    rankings = rows.groupBy("cache_key").agg(encode_ranking("rank").alias("payload"),
                                             F.count(F.lit(1)).alias("rows_count"))
    (keys.select("cache_key", "reason")
     .join(rankings, "cache_key", "left")
     .join(held, "cache_key", "left")
     .select("cache_key", "reason", F.coalesce("rows_count", F.lit(0)).cast("long").alias("rows_count"),
             F.coalesce("payload", "old_payload").alias("payload"))
     .write.parquet(f"{staged}/report"))
    report = spark.read.parquet(f"{staged}/report")
    result_store.upsert(spark, store, report.where(F.col("rows_count") > 0).select("cache_key", "payload"),
                        renew_equal=True)
    return report
