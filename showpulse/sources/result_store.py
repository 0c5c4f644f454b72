"""The result store: one text value per key, kept as a partitioned Parquet table.

Rows are ``cache_key, payload, written_at``.  Keys are spread over a fixed
number of slots by hash, and the table is partitioned by slot, so an upsert or
a delete rewrites only the slots it touches (dynamic partition overwrite) and
the table never holds one small file per key.  Each rewritten slot also gets a
marker row with a NULL key, so a slot whose keys are all deleted is still
replaced; readers drop the markers.  The store assumes a single writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from showpulse import schemas
from showpulse.session import fresh_dir

# Hash slots (partitions) of a store, fixed for the life of a store.  The
# store holds one small text value per key, far less data than the log, so a
# few slots keep its files few while an upsert still rewrites only a part.
SLOTS = 16

STORE_SCHEMA = T.StructType(schemas.CACHE_ENTRIES.fields + [T.StructField("slot", T.IntegerType())])


def slot_of(key) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Current keys and values of a store."""
    return (spark.read.schema(STORE_SCHEMA).parquet(store_dir)
            .where(F.col("cache_key").isNotNull()).select("cache_key", "payload", "written_at"))


def _write_slots(spark: SparkSession, rows: DataFrame, store_dir: str, slots: DataFrame) -> None:
    markers = slots.select(F.lit(None).cast("string").alias("cache_key"), F.lit(None).cast("string").alias("payload"),
                           F.lit(None).cast("timestamp_ntz").alias("written_at"), "slot")
    staged_dir = fresh_dir(spark, "store-staging")
    rows.select("cache_key", "payload", "written_at", "slot").unionByName(markers) \
        .write.mode("overwrite").parquet(staged_dir)
    staged = spark.read.schema(STORE_SCHEMA).parquet(staged_dir)
    (staged.repartition("slot").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("slot").parquet(store_dir))


def create_store(spark: SparkSession, entries: DataFrame, store_dir: str | None = None) -> str:
    """Write a new store holding ``entries`` and return its folder."""
    path = store_dir or fresh_dir(spark, "result-store")
    rows = entries.select("cache_key", "payload", "written_at").withColumn("slot", slot_of("cache_key"))
    rows.repartition("slot").write.mode("overwrite").partitionBy("slot").parquet(path)
    return path


def upsert(spark: SparkSession, store_dir: str, values: DataFrame, renew_equal: bool = False) -> None:
    """Replace or add the given keys' values; other keys stay as they are.

    ``values`` has ``cache_key`` and ``payload`` and may carry ``written_at``
    (now, in UTC, by default).  Values that the store holds already stay as
    they are, with their time; writing no others changes nothing.  With
    ``renew_equal`` they too get the new time, as values computed afresh.
    """
    if "written_at" not in values.columns:
        values = values.withColumn("written_at", F.convert_timezone(None, F.lit("UTC"), F.localtimestamp()))
    new = values.select("cache_key", "payload", F.col("written_at").cast("timestamp_ntz")).withColumn(
        "slot", slot_of("cache_key"))
    current = spark.read.schema(STORE_SCHEMA).parquet(store_dir).where(F.col("cache_key").isNotNull())
    if not renew_equal:
        same = ((F.col("new.cache_key") == F.col("held.cache_key"))
                & F.col("new.payload").eqNullSafe(F.col("held.payload")))
        new = new.alias("new").join(current.alias("held"), same, "left_anti")
    slots = new.select("slot").distinct()
    kept = current.join(slots, "slot", "left_semi").join(new.select("cache_key"), "cache_key", "left_anti")
    _write_slots(spark, kept.unionByName(new), store_dir, slots)


def delete(spark: SparkSession, store_dir: str, keys: DataFrame) -> None:
    """Remove the given keys (column ``cache_key``) from the store."""
    gone = keys.select("cache_key").where(F.col("cache_key").isNotNull()).distinct().withColumn(
        "slot", slot_of("cache_key"))
    slots = gone.select("slot").distinct()
    current = spark.read.schema(STORE_SCHEMA).parquet(store_dir).where(F.col("cache_key").isNotNull())
    kept = current.join(slots, "slot", "left_semi").join(gone.select("cache_key"), "cache_key", "left_anti")
    _write_slots(spark, kept, store_dir, slots)
