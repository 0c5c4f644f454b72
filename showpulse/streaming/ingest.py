"""Append arriving playback-log files to the day-partitioned log table, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from showpulse import schemas
from showpulse.session import parquet_exists
from showpulse.streaming.common import job_dirs, log_stream


def stream_ingest_play_log(spark: SparkSession, tables_dir: str, source: str | None = None,
                           state_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream log files into a table partitioned by ``play_date``; return the table.

    The file sink commits each batch to its metadata log together with the
    stream checkpoint, so readers of the table see every input row once
    across stops, restarts and replays.
    """
    root = job_dirs(spark, "ingest-play-log", state_dir)
    table = f"{root}/play_log"
    stream = log_stream(spark, tables_dir, source, files_per_batch)
    query = (stream.withColumn("play_date", F.to_date("playback_start"))
             .writeStream.format("parquet").partitionBy("play_date")
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start(table))
    query.awaitTermination()
    if not parquet_exists(spark, table):
        return spark.createDataFrame([], schemas.PLAY_LOG).withColumn("play_date", F.lit(None).cast("date"))
    return spark.read.parquet(table).select(*schemas.PLAY_LOG_COLUMNS, "play_date")


# Reference SQL (DuckDB): every log row once, with its play date.
STREAM_INGEST_PLAY_LOG_SQL = "SELECT *, CAST(playback_start AS DATE) AS play_date FROM play_log"
