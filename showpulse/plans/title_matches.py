"""Shows that are probably in the catalogue twice: different ids, nearly equal titles.

Titles are cut into one more part than edits are allowed.  Edits that turn one
title into another leave at least one part whole, and move it by no more places
than there are edits.  So only titles that share a part near the same place are
compared, whatever the size of the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from showpulse.session import fresh_dir
from showpulse.sources.tables import Tables

EDITS = 2


def close_titles(titles: DataFrame, edits: int = EDITS) -> DataFrame:
    """All pairs of distinct ``titles(title)`` at most ``edits`` apart, each once: ``a, b, edits`` (a title with itself too).

    Characters are code points.
    """
    parts = edits + 1
    # Part i of a title of n characters: where it begins (from 0) and where the next one does.
    bounds = f"struct(i, i * n div {parts} AS start, (i + 1) * n div {parts} - i * n div {parts} AS length)"
    sized = titles.withColumn("n", F.char_length("title"))
    held = (sized.withColumn("p", F.expr(f"explode(transform(sequence(0, {parts - 1}), i -> {bounds}))"))
            .select("n", "p.i", F.expr("substring(title, p.start + 1, p.length)").alias("part"), F.col("title").alias("b")))
    # A title looks for parts of titles that are as long or up to ``edits`` shorter.
    asked = (sized.withColumnRenamed("n", "own").withColumn("n", F.expr(f"explode(sequence(greatest(own - {edits}, 1), own))"))
             .withColumn("p", F.expr(f"explode(transform(sequence(0, {parts - 1}), i -> {bounds}))"))
             .withColumn("at", F.expr(f"explode(sequence(greatest(p.start - {edits}, 0), greatest(least(p.start + {edits}, own - p.length), 0)))")
                         if edits else F.col("p.start"))
             .select("n", "p.i", F.expr("substring(title, at + 1, p.length)").alias("part"), F.col("title").alias("a")).distinct())
    pairs = asked.join(held, ["n", "i", "part"]).select("a", "b")
    unordered = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return unordered.withColumn("edits", F.levenshtein("a", "b", edits)).where("edits >= 0")


def similar_titles(spark: SparkSession, tables_dir: str, edits: int = EDITS) -> DataFrame:
    """Pairs of different shows with titles at most ``edits`` edits apart, and the two closest titles."""
    shows = Tables(spark, tables_dir).show_content
    path = f"{fresh_dir(spark, 'show-titles')}/rows"
    (shows.select("show_id", F.trim(F.lower("show_title")).alias("title")).where("show_id IS NOT NULL AND title != ''")
     .distinct().write.parquet(path))
    titles = spark.read.parquet(path)
    close = close_titles(titles.select("title").distinct(), edits)
    both = close.unionByName(close.where("a != b").select(F.col("b").alias("a"), F.col("a").alias("b"), "edits"))
    pairs = (titles.withColumnRenamed("title", "a").join(both, "a")
             .join(titles.select(F.col("show_id").alias("other_show_id"), F.col("title").alias("b")), "b").where("show_id < other_show_id"))
    best = F.min(F.struct("edits", F.col("a").alias("title"), F.col("b").alias("other_title"))).alias("best")
    return pairs.groupBy("show_id", "other_show_id").agg(best).select("show_id", "other_show_id", "best.*")
