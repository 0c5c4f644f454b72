"""Connected components of a graph held as a table of edges.

Alternates two steps until nothing changes: every node hands its larger
neighbours its smallest neighbour, then its smaller neighbours the same.  Each
step is one aggregation and one join, so neither a component nor the list of
edges ever has to fit into one task.  The smallest neighbours are written before
the join: it then reads both sides from an exchange, and Spark can split the
neighbours of a hub among tasks.  Every round is written to the shared working
folder, which keeps the plan short and survives lost executors.  Tables that no
later round reads are deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from showpulse.session import fresh_dir


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a table into a new shared folder and read it back."""
    spark = frame.sparkSession
    path = f"{fresh_dir(spark, purpose)}/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def _delete(frame: DataFrame, folder: str) -> None:
    """Remove a folder that this module has made for one table."""
    context = frame.sparkSession.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def _star(edges: DataFrame, larger: bool, folder: str) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest of the node and its neighbours.

    The new edges and what they are made from are written below ``folder``.
    """
    read = edges.sparkSession.read
    if larger:
        arcs = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        arcs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = arcs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    least.write.parquet(f"{folder}/least")
    least = read.schema(least.schema).parquet(f"{folder}/least")
    linked = arcs.join(least, "a")
    if larger:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = linked.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(
            least.select("a", F.col("low").alias("b")))
    moved.where("a != b").distinct().write.parquet(f"{folder}/edges")
    return read.schema(moved.schema).parquet(f"{folder}/edges")


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node of its component.

    Returns ``node, component`` for each node that has an edge to another one.
    Null ends and edges from a node to itself are ignored.
    """
    spark = edges.sparkSession
    folder, seen = fresh_dir(spark, "component-edges"), None
    edges.select("a", "b").where("a != b").write.parquet(f"{folder}/edges")
    edges = spark.read.schema("a long, b long").parquet(f"{folder}/edges")
    while True:
        for larger in (True, False):
            before, folder = folder, fresh_dir(spark, "component-edges")
            edges = _star(edges, larger, folder)
            _delete(edges, before)
        mark = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % F.lit(1 << 30))).first()
        if mark == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                edges.select("b", "b").distinct())
        seen = mark
