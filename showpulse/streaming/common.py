"""Shared pieces of the streaming jobs.

Exact distinct counts cannot be kept as streaming state, and late plays must
change rankings already published.  So the stateful jobs use ``foreachBatch``:
each micro-batch is appended to a stored log partitioned by its time bucket and
by batch id, and the buckets the batch touched are recomputed from the stored
log.  Writes replace exactly the partitions of that batch (dynamic partition
overwrite), so a batch replayed after a failure or a restart rewrites the same
files instead of adding rows twice; the stream's checkpoint records which
files have been consumed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from showpulse import schemas
from showpulse.session import fresh_dir
from showpulse.sources.tables import table_path


# Files that wait are taken together up to this size.  Every micro-batch looks up what earlier ones stored, so a
# backlog of many small files taken one by one costs time that grows with the square of their number.
BATCH_SIZE = 1 << 30


def play_log_stream(spark: SparkSession, source: str, files_per_batch: int | None = None, batch_size: int | None = None) -> DataFrame:
    """The playback log as a stream of Parquet files arriving in folder ``source``.

    Files are read with the declared schema, oldest first.  A micro-batch takes
    ``files_per_batch`` files or, without that, as many as make up
    ``batch_size`` bytes; with neither, all that wait.
    """
    reader = spark.readStream.schema(schemas.PLAY_LOG)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    elif batch_size:
        reader = reader.option("maxBytesPerTrigger", str(batch_size))
    return reader.parquet(source)


def log_stream(spark: SparkSession, tables_dir: str, source: str | None,
               files_per_batch: int | None, batch_size: int | None = BATCH_SIZE) -> DataFrame:
    """Stream an arrival folder, or by default the ``play_log`` table of ``tables_dir``, one file or many.

    A stream takes a single file only if its path is a pattern, so the last
    letter of the table's name is written as one.
    """
    table = table_path(tables_dir, "play_log")
    return play_log_stream(spark, source or f"{table[:-1]}[{table[-1]}]", files_per_batch, batch_size)


def run_until_caught_up(stream: DataFrame, checkpoint: str,
                        handle: Callable[[DataFrame, int], None]) -> None:
    """Process every file available now through ``handle``, then stop."""
    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` replacing only the partitions it holds."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def job_dirs(spark: SparkSession, purpose: str, state_dir: str | None) -> str:
    return state_dir or fresh_dir(spark, purpose)


def distinct_values(df: DataFrame, col: str) -> list:
    """The few distinct bucket values of one micro-batch (a week or day list)."""
    return [r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect()]
