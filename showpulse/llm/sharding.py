"""Deal documents into shards of equal size through fixed virtual slots.

Every document hashes into one of SLOTS slots by its id alone.  The bytes of
each slot are summed, and a small table, the slot map, says which shard a slot
belongs to.  Changing the number of shards edits the map, not the hash: only
the documents of slots that change hands move.  Each edit is a new version.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window, functions as F

from showpulse.llm.components import stored

SLOTS = 4096
SHARDS = 8


def in_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text plus one), ``text_crc32`` and ``virtual_slot`` of each row.

    A null text counts as an empty one.  Null ids go to slots by their text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")).withColumn(
        "virtual_slot", F.pmod(F.xxhash64(F.coalesce("doc_id", "text_crc32")), F.lit(slots)).cast("int"))


def slot_totals(rows: DataFrame) -> list[tuple[int, int, int]]:
    """Bytes, number and rows of every used slot; there are never more than the fixed number of slots."""
    totals = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).collect()
    return [(t.bytes, t.virtual_slot, t.n) for t in totals]


def assign_slots(totals: list[tuple[int, int, int]], shards: int,
                 current: dict[int, int] | None = None) -> dict[int, int]:
    """Map slots to shards of near equal bytes, keeping the ``current`` owner while it has room.

    The largest slots are placed first, each into the lightest shard.  With a
    current map, a slot stays with its shard unless that shard is gone or
    would exceed its share, so a rebalance moves as little as it can.
    """
    owner, waiting, load = {}, [], [0] * shards
    share = sum(t[0] for t in totals) / shards
    for size, slot, _ in sorted(totals, reverse=True):
        shard = (current or {}).get(slot, shards)
        if shard < shards and load[shard] + size <= share:
            owner[slot], load[shard] = shard, load[shard] + size
        else:
            waiting.append((size, slot))
    lightest = [(load[s], s) for s in range(shards)]
    heapq.heapify(lightest)
    for size, slot in waiting:
        total, shard = heapq.heappop(lightest)
        owner[slot] = shard
        heapq.heappush(lightest, (total + size, shard))
    return owner


def slot_map(rows: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """The next version of the slot map: ``version, virtual_slot, shard, first_row``.

    ``rows`` come from :func:`in_slots`, ``previous`` is an earlier map.  Slots
    that a shard owns follow each other; ``first_row`` is the number of the
    shard's rows before this slot.
    """
    spark = rows.sparkSession
    old = previous.collect() if previous is not None else []
    totals = slot_totals(rows)
    owner = assign_slots(totals, shards, {r.virtual_slot: r.shard for r in old} if old else None)
    version, before, lines = max((r.version for r in old), default=0) + 1, [0] * shards, []
    for _, slot, n in sorted(totals, key=lambda t: t[1]):
        lines.append((version, slot, owner[slot], before[owner[slot]]))
        before[owner[slot]] += n
    return spark.createDataFrame(lines, "version int, virtual_slot int, shard int, first_row long")


def place(rows: DataFrame, slots: DataFrame) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, the row's number in the shard from 0.

    Rows are numbered within their virtual slot, a small fixed part of the data.
    """
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (rows.withColumn("nth", F.row_number().over(within) - 1)
            .join(F.broadcast(slots), "virtual_slot")  # at most one line for each of the fixed slots
            .withColumn("slot", (F.col("first_row") + F.col("nth")).cast("long")))


def document_shards(spark, tables: str) -> DataFrame:
    """Every document's shard of eight, near equal in bytes, and its place there."""
    rows = in_slots(spark.read.parquet(f"{tables}/documents.parquet"))
    slots = stored(slot_map(rows, SHARDS), "slot-map")
    return place(rows, slots).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                     F.lit(None).cast("int").alias("grown_shard"))
