"""Pass each logged event on once, dropping re-deliveries from the play stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showpulse import schemas
from showpulse.plans.log_quality import DEDUPE_PLAY_LOG_SQL, first_deliveries
from showpulse.session import parquet_exists
from showpulse.streaming.common import job_dirs, log_stream, play_log_stream, run_until_caught_up

# Seen event ids are kept for ever, so they lie on disk and not in executor memory.
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_dedupe_plays(spark: SparkSession, tables_dir: str, source: str | None = None,
                        state_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Append the first delivered copy of every event to an output table.

    Files that have arrived by now make one micro-batch, so their order does not
    matter: of all copies in them, the first delivered one is passed on.  With
    ``files_per_batch`` they are taken in steps, oldest files first.

    Each micro-batch is reduced to the earliest copy of every event and added to
    a folder of first copies.  A second stream reads that folder and passes on
    the events it has not seen, by Spark's own streaming deduplication, before
    the next micro-batch begins.  So a later copy costs a lookup in the state
    store, not a pass over what was written before.

    A micro-batch that is repeated after a failure adds the same copies again,
    and the second stream drops them.
    """
    root = job_dirs(spark, "dedupe-plays", state_dir)
    firsts_dir, out_dir = f"{root}/first-copies", f"{root}/events"

    def pass_on(batch: DataFrame, batch_id: int) -> None:
        first_deliveries(batch).write.mode("append").option("compression", "zstd").parquet(firsts_dir)
        session = batch.sparkSession  # the stream's own copy of the caller's session
        session.conf.set("spark.sql.streaming.stateStore.providerClass", DISK_STATE)
        unseen = play_log_stream(session, firsts_dir).dropDuplicates(["event_id"])
        (unseen.writeStream.format("parquet").option("compression", "zstd").option("checkpointLocation", f"{root}/checkpoint-events")
         .trigger(availableNow=True).start(out_dir).awaitTermination())

    run_until_caught_up(log_stream(spark, tables_dir, source, files_per_batch, batch_size=None), f"{root}/checkpoint", pass_on)
    if not parquet_exists(spark, out_dir):
        return spark.createDataFrame([], schemas.PLAY_LOG)
    return spark.read.schema(schemas.PLAY_LOG).parquet(out_dir)


# Reference SQL (DuckDB): the stream's final output is the batch deduplication.
STREAM_DEDUPE_PLAYS_SQL = DEDUPE_PLAY_LOG_SQL
