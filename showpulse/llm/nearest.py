"""Approximate nearest neighbours by inner product, through a few stable projections.

Vectors get one more component that makes all of them equally long, so the
largest inner product is the smallest distance.  Eight Gaussian projections keep
distances up to a factor whose square follows a chi-square law.  A kd-tree over
the projections, fitted on a bounded sample, deals all vectors into cells.

A query first searches its nearest cell, then the next few, then all others that
may hold a nearer vector; each round starts from the twentieth distance of the
one before.  In a cell, a smaller tree deals the vectors into leaves.  They are
verified leaf by leaf in the order of their projected distance, until the
chi-square test says that a vector nearer than the twentieth so far would have
come up by now with the wanted probability.  All queries that stand at the same
leaf are verified by one matrix product.

Of equal vectors, only those with the smallest ids can be among the neighbours
of anything, so no more of them are searched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from showpulse.llm.components import stored

PROJECTIONS = 8
NEIGHBOURS = 20
QUERY_STEP = 20
SURE = 0.95
SAMPLE_ROWS = 20_000
CELL_ROWS = 4096
LEAF_ROWS = 512
GROUP_QUERIES = 8192
# Queries that a task verifies together, and how many of its nearest cells a query has searched after each round.
QUERIES_AT_ONCE = 512
ROUNDS = (1, 8, None)


def chance_within(ratio: np.ndarray) -> np.ndarray:
    """Chi-square distribution function with PROJECTIONS degrees of freedom."""
    half = np.minimum(ratio / 2, 700)
    return 1 - np.exp(-half) * sum(half ** k / math.factorial(k) for k in range(PROJECTIONS // 2))


class Cells:
    """A kd-tree over projections whose leaves are numbered cells with bounds."""

    def __init__(self, sample: np.ndarray, cells: int):
        self.splits: list[tuple[int, float, int, int]] = []
        self.low: list[np.ndarray] = []
        self.high: list[np.ndarray] = []
        edge = np.full(PROJECTIONS, np.inf)
        self.root = self._grow(sample, max(1, cells), -edge, edge)

    def _grow(self, rows: np.ndarray, cells: int, low: np.ndarray, high: np.ndarray) -> int:
        """Number of a node; leaves have negative ones."""
        axis = int(np.argmax(np.ptp(rows, axis=0))) if len(rows) > 1 else 0
        cut = float(np.median(rows[:, axis])) if len(rows) > 1 else 0.0
        if cells <= 1 or len(rows) < 2 or not (rows[:, axis] < cut).any():
            self.low.append(low)
            self.high.append(high)
            return -len(self.low)
        number = len(self.splits)
        self.splits.append((axis, cut, 0, 0))
        left_high, right_low = high.copy(), low.copy()
        left_high[axis] = right_low[axis] = cut
        below = rows[:, axis] < cut
        self.splits[number] = (axis, cut, self._grow(rows[below], cells // 2, low, left_high),
                               self._grow(rows[~below], cells - cells // 2, right_low, high))
        return number

    def of(self, rows: np.ndarray) -> np.ndarray:
        node = np.full(len(rows), self.root)
        while self.splits and (node >= 0).any():
            axis, cut, left, right = (np.array(x)[np.maximum(node, 0)] for x in zip(*self.splits))
            node = np.where(node < 0, node, np.where(rows[np.arange(len(rows)), axis] < cut, left, right))
        return -node - 1

    def distances(self, rows: np.ndarray) -> np.ndarray:
        """Squared projected distance from each point to every cell."""
        return np.column_stack([(np.maximum(0, np.maximum(low - rows, rows - high)) ** 2).sum(axis=1)
                                for low, high in zip(self.low, self.high)])


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and the vector in double precision, without null, zero, short or non-finite vectors."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    rows = rows.where("vec_id IS NOT NULL AND size(v) > 0 AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND "
                      "abs(x) < double('infinity')) AND exists(v, x -> x != 0)")
    return rows.withColumn("norm2", F.expr("aggregate(v, 0D, (a, x) -> a + x * x)"))


def _first_of_each(row: np.ndarray, vec: np.ndarray, score: np.ndarray, wanted: int) -> tuple[np.ndarray, ...]:
    """The ``wanted`` best hits of each row, and their ranks from 0."""
    order = np.lexsort((vec, -score, row))
    rank = np.arange(len(order)) - np.searchsorted(row[order], row[order])
    order, rank = order[rank < wanted], rank[rank < wanted]
    return row[order], vec[order], score[order], rank


class Leaves:
    """The vectors of one group, dealt into the leaves of a kd-tree."""

    def __init__(self, vectors: pd.DataFrame):
        self.v, p, self.ids = np.stack(vectors.v), np.stack(vectors.p), vectors.vec_id.to_numpy()
        self.tree = Cells(p, len(p) // LEAF_ROWS)
        leaf = self.tree.of(p)
        self.members = [np.flatnonzero(leaf == n) for n in range(len(self.tree.low))]

    def hits(self, leaf: int, q: np.ndarray, own: np.ndarray, least: np.ndarray, wanted: int) -> tuple[np.ndarray, ...]:
        """Query, id and score of vectors in a leaf that may be among the best of a query."""
        held = self.members[leaf]
        rough = np.where(self.ids[held] == own[:, None], -np.inf, q @ self.v[held].T)
        if len(held) > wanted:
            least = np.maximum(least, np.partition(rough, -wanted, axis=1)[:, -wanted])
        slack = 1e-12 * (1 + np.abs(least, where=np.isfinite(least), out=np.zeros(len(least))))
        row, at = np.nonzero((rough >= (least - slack)[:, None]) & (rough > -np.inf))
        # Matrix products round by position; equal vectors must score the same.
        return row, self.ids[held[at]], (self.v[held[at]] * q[row]).sum(axis=1)

    def search(self, queries: pd.DataFrame, longest: float, wanted: int) -> pd.DataFrame:
        q, own = np.stack(queries.q), queries.query_id.to_numpy()
        offset = longest + (q * q).sum(axis=1)
        least = (offset - queries.bound.to_numpy()) / 2
        apart = self.tree.distances(np.stack(queries.qp))
        order = np.argsort(apart, axis=1, kind="stable")
        row, vec, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        for leaf in order.T:
            ratio = apart[np.arange(len(q)), leaf] / np.maximum(offset - 2 * least, 1e-12)
            going = np.flatnonzero(chance_within(ratio) < SURE)
            if not len(going):
                break
            found = [(row, vec, score)]
            for n in np.unique(leaf[going]):
                here = going[leaf[going] == n]
                at, *hit = self.hits(n, q[here], own[here], least[here], wanted)
                found.append((here[at], *hit))
            row, vec, score, rank = _first_of_each(*(np.concatenate(x) for x in zip(*found)), wanted)
            least[row[rank == wanted - 1]] = score[rank == wanted - 1]
        return pd.DataFrame({"query_id": own[row], "vec_id": vec, "score": score})


def _search(vectors: pd.DataFrame, queries: pd.DataFrame, longest: float, wanted: int) -> pd.DataFrame:
    """The nearest ``wanted`` vectors of one group for each query, verified until the test holds."""
    out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})]
    if len(vectors) and len(queries):
        leaves = Leaves(vectors)
        out = [leaves.search(queries.iloc[at:at + QUERIES_AT_ONCE], longest, wanted)
               for at in range(0, len(queries), QUERIES_AT_ONCE)]
    return pd.concat(out)


def _best(found: DataFrame, wanted: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def nearest_neighbours(vectors: DataFrame, is_query, wanted: int = NEIGHBOURS) -> DataFrame:
    """For each vector that ``is_query`` selects, the other vectors with the largest inner product.

    ``vectors`` has ``vec_id, embedding``.  Returns ``query_id, rank, vec_id,
    score``, ties by smaller id, fewer than ``wanted`` rows if there are no more
    vectors.  Vectors that are null, zero, of another length than most, or hold
    null or non-finite components take no part.  Rows that share an id are never
    neighbours of each other; each can be found, and the one with the largest
    vector, compared by component, asks for all.
    """
    usable = usable_vectors(vectors)
    lengths = usable.groupBy(F.size("v").alias("width")).agg(F.max("norm2").alias("longest"), F.count(F.lit(1)).alias("rows"))
    width, longest, count = lengths.orderBy(F.desc("rows"), F.desc("width")).first() or (1, 0.0, 0)
    turn = np.random.default_rng(3).normal(size=(width + 1, PROJECTIONS))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = batch.column("v").flatten().to_numpy().reshape(batch.num_rows, width)
            added = np.sqrt(np.maximum(0, longest - batch.column("norm2").to_numpy()))
            for name, p in (("p", np.column_stack([v, added]) @ turn), ("qp", v @ turn[:-1])):
                batch = batch.append_column(name, pa.array(list(p), pa.list_(pa.float64())))
            yield batch

    columns = "vec_id long, v array<double>, norm2 double, p array<double>, qp array<double>"
    rows = stored(usable.where(F.size("v") == width).mapInArrow(project, columns), "projected")
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(1e6 * min(1, SAMPLE_ROWS / max(1, count))))
    points = [r.p for r in sample.select("p").limit(2 * SAMPLE_ROWS).collect()]
    cells = Cells(np.array(points).reshape(-1, PROJECTIONS), min(4096, count // CELL_ROWS))

    @F.pandas_udf("int")
    def cell_of(p: pd.Series) -> pd.Series:
        return pd.Series(cells.of(np.stack(p)) if len(p) else [], dtype="int32")

    asked = (rows.where(is_query).groupBy(F.col("vec_id").alias("query_id"))
             .agg(F.max(F.struct("v", "qp", "norm2")).alias("row")).select("query_id", F.col("row.v").alias("q"), "row.qp", "row.norm2"))
    equal = Window.partitionBy("v").orderBy("vec_id")
    dealt = stored(rows.withColumn("turn", F.row_number().over(equal)).where(F.col("turn") <= wanted + 1)
                   .select("vec_id", "v", "p", cell_of("p").alias("cell")), "cells")
    sizes = {r.cell: r["count"] for r in dealt.groupBy("cell").count().collect()}  # one line for each cell
    filled = np.array(sorted(sizes), dtype=int)

    def next_cells(start: int, end: int | None):
        """Cells from one place to another in the order of distance that may hold a vector nearer than the bound."""
        @F.pandas_udf("array<int>")
        def cells_of(points: pd.Series, bounds: pd.Series) -> pd.Series:
            out = []
            for at in range(0, len(points), QUERIES_AT_ONCE):
                apart = cells.distances(np.stack(points[at:at + QUERIES_AT_ONCE]))[:, filled]
                order = np.argsort(apart, axis=1, kind="stable")[:, start:end]
                ratio = np.take_along_axis(apart, order, axis=1) / np.maximum(bounds[at:at + QUERIES_AT_ONCE], 1e-12).to_numpy()[:, None]
                out += [filled[row[near]].tolist() for row, near in zip(order, chance_within(ratio) < SURE)]
            return pd.Series(out, dtype=object)
        return cells_of

    def searched(queries: DataFrame) -> DataFrame:
        """Search each query in the cell that its row names; large cells and many queries are split into groups."""
        sent = {r.cell: r["count"] for r in queries.groupBy("cell").count().collect()}  # one line for each cell
        split = F.create_map(*[F.lit(x) for c, n in (sent or {-1: 0}).items() for x in (
            c, F.array(F.lit(-(-sizes.get(c, 1) // (2 * CELL_ROWS))), F.lit(n // GROUP_QUERIES + 1)))])
        parts, blocks = split[F.col("cell")][0], split[F.col("cell")][1]
        held = (dealt.where(blocks > 0).withColumn("part", F.pmod(F.xxhash64("vec_id"), parts).cast("int"))
                .withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
                .select("cell", "part", "block", "vec_id", "v", "p"))
        spread = (queries.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
                  .withColumn("block", F.pmod(F.xxhash64("query_id"), blocks).cast("int")))
        keys = ["cell", "part", "block"]
        return held.groupBy(*keys).cogroup(spread.groupBy(*keys)).applyInPandas(
            lambda v, q: _search(v, q, longest, wanted), "query_id long, vec_id long, score double")

    found = None
    for start, end in zip((0, *ROUNDS), ROUNDS):
        if found is not None and len(filled) <= start:
            break
        bounded = asked.withColumn("bound", F.lit(math.inf))
        if found is not None:
            last = found.where(F.col("rank") == wanted).select("query_id", F.col("score").alias("worst"))
            bounded = asked.join(last, "query_id", "left").withColumn(
                "bound", F.coalesce(F.lit(longest) + F.col("norm2") - 2 * F.col("worst"), F.lit(math.inf)))
        more = searched(bounded.withColumn("cell", F.explode(next_cells(start, end)("qp", "bound"))))
        if found is not None:
            more = found.select("query_id", "vec_id", "score").unionAll(more)
        found = stored(_best(more, wanted), "nearest")
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_neighbours(spark, tables: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth vector id."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % QUERY_STEP == 0)
