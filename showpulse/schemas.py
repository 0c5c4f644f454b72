"""Declared schemas of the input tables and of the published shapes."""

from pyspark.sql import types as T

PLAY_LOG = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("duration_s", T.LongType()),
    T.StructField("content_id", T.LongType()),
    T.StructField("event_type_id", T.IntegerType()),
    T.StructField("playback_start", T.TimestampNTZType()),
    T.StructField("device_ip", T.StringType()),
    T.StructField("dma_id", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

# The log as stored by day: the same columns plus the play date partition.
PLAY_LOG_BY_DAY = T.StructType(PLAY_LOG.fields + [T.StructField("play_date", T.DateType())])

# The eight log columns the ranking reads.
RANKING_COLUMNS = ["device_id", "session_id", "duration_s", "content_id", "event_type_id",
                   "playback_start", "device_ip", "dma_id"]

PLAY_LOG_COLUMNS = [f.name for f in PLAY_LOG.fields]

SHOW_CONTENT = T.StructType([
    T.StructField("content_id", T.LongType()),
    T.StructField("show_id", T.LongType()),
    T.StructField("show_title", T.StringType()),
])

INTERNAL_TRAFFIC = T.StructType([T.StructField("ip_address", T.StringType())])

JOB_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("dma_id", T.IntegerType()),
    T.StructField("item_count", T.IntegerType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

RECOMMEND_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("dma_id", T.IntegerType()),
    T.StructField("items", T.IntegerType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

CACHE_ENTRIES = T.StructType([
    T.StructField("cache_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("written_at", T.TimestampNTZType()),
])

CACHE_COMMANDS = T.StructType([
    T.StructField("cmd_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("arg", T.StringType()),
    T.StructField("max_keys", T.IntegerType()),
    T.StructField("issued_at", T.TimestampNTZType()),
])

CONTENT_TYPES = T.StructType([
    T.StructField("content_id", T.LongType()),
    T.StructField("content_type", T.StringType()),
])

DEVICE_PLATFORMS = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("platform_id", T.LongType()),
])

CONTEXT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("is_localized", T.BooleanType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("dma_id", T.IntegerType()),
    T.StructField("client_platform_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

TABLES = {
    "play_log": PLAY_LOG,
    "show_content": SHOW_CONTENT,
    "internal_traffic": INTERNAL_TRAFFIC,
    "job_runs": JOB_RUNS,
    "recommend_requests": RECOMMEND_REQUESTS,
    "cache_entries": CACHE_ENTRIES,
    "cache_commands": CACHE_COMMANDS,
    "content_types": CONTENT_TYPES,
    "device_platforms": DEVICE_PLATFORMS,
    "context_requests": CONTEXT_REQUESTS,
}

# A served content item: the first three fields are required.
CONTENT_ITEM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("image_url", T.StringType()),
])

RANKING = T.StructType([
    T.StructField("show_title", T.StringType()),
    T.StructField("show_id", T.LongType()),
    T.StructField("viewers", T.LongType()),
    T.StructField("sessions", T.LongType()),
    T.StructField("duration_minutes", T.DoubleType()),
])
