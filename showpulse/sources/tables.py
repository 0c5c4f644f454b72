"""Read the input tables of a folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showpulse import schemas
from showpulse.sources.result_store import read_store


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, read with its declared schema when it has one.

    A declared schema skips inference and makes a file whose column types
    differ fail at scan time instead of silently changing the result types.
    """
    path = table_path(tables_dir, name)
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if name == "play_log" and "play_date" in spark.read.parquet(path).schema.fieldNames():
        # A log stored by day keeps its partition column, so period filters
        # and joins on the play date prune whole days.
        schema = schemas.PLAY_LOG_BY_DAY
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_play_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The playback log projected to the eight columns the ranking uses."""
    return read_table(spark, tables_dir, "play_log").select(*schemas.RANKING_COLUMNS)


class Tables:
    """Lazy access to the named input tables of one folder.

    With ``store_dir``, ``cache_entries`` holds the current values of that
    result store instead of those in the folder.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, store_dir: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.store_dir = store_dir

    @property
    def cache_entries(self) -> DataFrame:
        # Stored objects may repeat a key; the last one counts.
        self.spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        if self.store_dir:
            return read_store(self.spark, self.store_dir)
        return read_table(self.spark, self.tables_dir, "cache_entries")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
