"""Answering recommendation requests from the result store.

A request names a content type, an optional period and market and how many
items it wants.  Only the ``curated`` type is served.  Missing bounds default
to the week of the request, the period-and-market key is looked up exactly
(a missing market key never falls back to the global one), and the stored
value is served as content items: ranking rows are mapped to show items, and
one element that is not a valid item empties the answer.

Every stored value is parsed once per key, not once per request, and the
store is first reduced to the keys the requests ask for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from showpulse.functions.payloads import empty_items, payload_elements, servable_item
from showpulse.functions.periods import default_week_bounds, result_key
from showpulse.sources.tables import Tables

# The only content type served, and the item count when a request names none.
SERVED_TYPE = "curated"
DEFAULT_ITEMS = 10


def request_status(content_type="content_type"):
    ct = F.col(content_type)
    return (F.when(ct == SERVED_TYPE, "ok").when(ct.isNull(), "missing_type").otherwise("unsupported_type"))


def item_limit(items="items"):
    """Items wanted: as asked, 10 when NULL or 0, none when negative."""
    n = F.col(items)
    return (F.when(n.isNull() | (n == 0), F.lit(DEFAULT_ITEMS)).when(n < 0, F.lit(0)).otherwise(n)).cast("int")


def keyed_requests(requests: DataFrame) -> DataFrame:
    """Requests with their status, filled bounds, result key (accepted ones only) and item limit."""
    start, end = default_week_bounds("start_date", "end_date", "requested_at")
    ok = request_status() == "ok"
    return requests.select(
        "*", request_status().alias("status"), start.alias("start_text"), end.alias("end_text"),
        F.when(ok, result_key(start, end, "dma_id")).alias("result_key"),
        item_limit().alias("item_limit"))


def route_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request with ``ok``, ``missing_type`` or ``unsupported_type``."""
    return Tables(spark, tables_dir).recommend_requests.select("request_id", request_status().alias("status"))


def request_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's bounds, missing ones filled with the Monday and Sunday of its week."""
    start, end = default_week_bounds("start_date", "end_date", "requested_at")
    return Tables(spark, tables_dir).recommend_requests.select(
        "request_id", start.alias("start_text"), end.alias("end_text"))


def slice_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many stored items each request may receive."""
    return Tables(spark, tables_dir).recommend_requests.select("request_id", item_limit().alias("item_limit"))


def lookup_results(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Exact store lookup of every accepted request's key."""
    t = Tables(spark, tables_dir, store_dir)
    accepted = keyed_requests(t.recommend_requests).where(F.col("status") == "ok")
    store = t.cache_entries.select(F.col("cache_key").alias("result_key"), "payload", F.lit(True).alias("stored"))
    return (accepted.join(store, "result_key", "left")
            .select("request_id", "result_key", F.col("stored").isNotNull().alias("found"), "payload"))


def stored_items(store: DataFrame, keys: DataFrame) -> DataFrame:
    """Per wanted key: its elements as servable items (NULL where one must not be served)."""
    wanted = store.join(keys.select(F.col("result_key").alias("cache_key")).distinct(), "cache_key", "left_semi")
    elements = payload_elements("payload")
    return wanted.select(
        F.col("cache_key").alias("result_key"),
        F.coalesce(F.size(elements), F.lit(-1)).alias("n_elements"),
        F.transform(elements, servable_item).alias("all_items"))


def answer_requests(requests: DataFrame, store: DataFrame) -> DataFrame:
    """One answer row per request: status, key, whether it was found, and its items."""
    keyed = keyed_requests(requests)
    items = stored_items(store, keyed.where(F.col("result_key").isNotNull()))
    joined = keyed.join(items, "result_key", "left")
    sliced = F.slice(F.col("all_items"), 1, F.col("item_limit"))
    servable = (F.col("n_elements") > 0) & F.forall(sliced, lambda x: x.isNotNull())
    ok = F.col("status") == "ok"
    return joined.select(
        "request_id", "status", "result_key", "requested_at",
        F.when(ok, F.col("n_elements").isNotNull()).alias("found"),
        F.when(ok & F.coalesce(servable, F.lit(False)), sliced).otherwise(empty_items()).alias("items"))


def serve_recommendations(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Answer every recommendation request from the store with an ordered item list."""
    t = Tables(spark, tables_dir, store_dir)
    return answer_requests(t.recommend_requests, t.cache_entries).select(
        "request_id", "status", "result_key", "found", "items")


def request_hit_rate(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Per request date: requests, accepted, found, served with items, and found / accepted."""
    t = Tables(spark, tables_dir, store_dir)
    answers = answer_requests(t.recommend_requests, t.cache_entries)
    accepted = F.col("status") == "ok"
    return (answers.groupBy(F.to_date("requested_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(accepted, True)).alias("accepted"),
                 F.count(F.when(accepted & F.col("found"), True)).alias("found"),
                 F.count(F.when(F.size("items") > 0, True)).alias("served"))
            .withColumn("hit_rate", F.when(F.col("accepted") > 0, F.col("found") / F.col("accepted"))))


# Reference SQL (DuckDB) of the jobs above.
_FILLED = """
filled AS (
  SELECT *,
    coalesce(nullif(start_date, ''),
             strftime(CAST(date_trunc('week', requested_at) AS DATE), '%Y-%m-%d') || ' 00:00:00') AS start_text,
    coalesce(nullif(end_date, ''),
             strftime(CAST(date_trunc('week', requested_at) AS DATE) + INTERVAL 6 DAY, '%Y-%m-%d') || ' 23:59:59')
      AS end_text
  FROM recommend_requests
)"""

ROUTE_REQUESTS_SQL = """
SELECT request_id, CASE WHEN content_type = 'curated' THEN 'ok' WHEN content_type IS NULL THEN 'missing_type'
                        ELSE 'unsupported_type' END AS status
FROM recommend_requests
"""

REQUEST_BOUNDS_SQL = f"WITH {_FILLED} SELECT request_id, start_text, end_text FROM filled"

SLICE_ITEMS_SQL = """
SELECT request_id, CAST(CASE WHEN items IS NULL OR items = 0 THEN 10 WHEN items < 0 THEN 0 ELSE items END AS INTEGER)
       AS item_limit
FROM recommend_requests
"""

LOOKUP_RESULTS_SQL = f"""
WITH {_FILLED},
keyed AS (
  SELECT request_id, 'recsvc:popularity:curated:' || split_part(start_text, ' ', 1) || ':'
         || split_part(end_text, ' ', 1) || ':' || coalesce(CAST(nullif(dma_id, 0) AS VARCHAR), 'global') AS result_key
  FROM filled WHERE content_type = 'curated'
)
SELECT k.request_id, k.result_key, c.cache_key IS NOT NULL AS found, c.payload
FROM keyed k LEFT JOIN cache_entries c ON c.cache_key = k.result_key
"""
