"""Labels for fitting and monotone calibration of scores, shared by the document classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

# Labelled documents that a classifier is fitted on at most; beyond it, an even sample by hash.
FIT_ROWS = 100_000
HOLD_OUT_PARTS = 5
BINS = 1000


def part(doc_id: Column) -> Column:
    """One of five parts that a document belongs to by its id; part 0 is held out from all fitting."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % HOLD_OUT_PARTS, F.lit(HOLD_OUT_PARTS))


def fitting_labels(labels: DataFrame, column: str, rows: int = FIT_ROWS) -> DataFrame:
    """``label_id, label, part`` of labelled documents that are not held out, at most about ``rows``."""
    known = labels.select(F.col("doc_id").cast("long").alias("label_id"), F.col(column).cast("int").alias("label"),
                          part(F.col("doc_id")).alias("part")).where("label IN (0, 1) AND part BETWEEN 1 AND 4")
    share = min(1.0, rows / max(1, known.count()))
    return known.where(F.pmod(F.xxhash64("label_id"), F.lit(1_000_000)) < int(share * 1_000_000)).dropDuplicates(["label_id"])


def calibrate(scored: DataFrame, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """Fit a rising curve from raw ``score`` to the share of label 1, by pooling neighbours that fall.

    Scores are counted in a fixed number of bins between ``low`` and ``high``.
    Returns the points of the curve; without rows, it is flat at one half.
    """
    position = F.least(F.greatest((F.col("score") - low) / (high - low), F.lit(0.0)), F.lit(1.0))
    counts = (scored.groupBy(F.floor(position * BINS).alias("bin"))
              .agg(F.sum("label").alias("ones"), F.count(F.lit(1)).alias("n"), F.avg("score").alias("at"))
              .orderBy("bin").collect())
    pools: list[list[float]] = []
    for r in counts:
        pools.append([r.ones, r.n, r.at * r.n])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    if not pools:
        return np.array([0.0]), np.array([0.5])
    ones, n, at = np.array(pools).T
    return at / n, (ones + 0.5 * (ones == 0)) / (n + 0.5 * ((ones == 0) | (ones == n)))
