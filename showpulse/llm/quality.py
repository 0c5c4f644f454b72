"""Score the quality of documents from statistics of their whole texts.

The statistics go through random Fourier features, which make a linear model
behave like one with a Gaussian kernel.  Its ridge regression only needs sums of
products over the labelled rows: each partition sums its own, and these few
matrices of fixed size are added up.  A monotone curve turns the regression's
value into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from showpulse.llm.calibration import calibrate, fitting_labels, part
from showpulse.llm.components import stored
from showpulse.llm.shingles import PLAIN_WORDS, text_chunks, word_hashes

FOURIER_FEATURES = 256
KERNEL_WIDTH = 4.0
RIDGE = 1e-3
FIT_PARTITIONS = 16
ACCEPTED = 0.3

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "space": b" \t\r", "lines": b"\n",
    "stops": b".,;:?", "marks": b"!\"'()-", "symbols": b"#$%&*+/<=>@[\\]^_`{|}~", "controls": bytes(range(9)),
}
_BYTE_CLASS = np.full(256, len(_CLASSES), np.uint8)
for _number, _members in enumerate(_CLASSES.values()):
    _BYTE_CLASS[list(_members)] = _number
STATISTICS = len(_CLASSES) + 8


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text; an empty text has zeros throughout."""
    rows = [np.zeros((0, STATISTICS))]
    for first, end, data, offsets in text_chunks(texts):
        size = np.diff(offsets)
        kinds = _BYTE_CLASS[data]
        share = [np.diff(np.append(0, np.cumsum(kinds == k))[offsets]) / np.maximum(size, 1) for k in range(len(_CLASSES))]
        words, before = word_hashes(data, offsets, PLAIN_WORDS)
        n = np.diff(before)
        again = np.append(0, np.cumsum(np.append(False, words[1:] == words[:-1])[:len(words)]))
        owner = np.repeat(np.arange(end - first), n)
        order = np.lexsort((words, owner))
        fresh = np.ones(len(words), bool)
        fresh[1:] = (words[order][1:] != words[order][:-1]) | (owner[order][1:] != owner[order][:-1])
        distinct = np.bincount(owner[order][fresh], minlength=end - first)
        runs = np.diff(np.append(np.flatnonzero(fresh), len(words)))
        most = np.zeros(end - first)
        np.maximum.at(most, owner[order][fresh], runs)
        some = np.maximum(n, 1)
        rows.append(np.column_stack([
            *share, np.log1p(size), np.log1p(n), size / some * (n > 0), distinct / some, np.log1p(distinct),
            (again[before[1:]] - again[np.minimum(before[:-1] + 1, before[1:])]) / some, most / some, n == 0]))
    return np.concatenate(rows)


def _add_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = text_statistics(batch.column("text"))
        lists = pa.ListArray.from_arrays(np.arange(0, values.size + 1, STATISTICS, dtype=np.int32), pa.array(values.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column("row_key"), batch.column("doc_id"), lists],
                                         ["row_key", "doc_id", "statistics"])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("statistics").flatten().to_numpy().reshape(batch.num_rows, STATISTICS)


class KernelRidge:
    """Random Fourier features of standardised statistics, and weights over them."""

    def __init__(self, centre: np.ndarray, spread: np.ndarray):
        draw = np.random.default_rng(7)
        self.centre, self.spread = centre, np.where(spread > 1e-9, spread, 1.0)
        self.turn = draw.normal(0, 1 / KERNEL_WIDTH, (STATISTICS, FOURIER_FEATURES))
        self.phase = draw.uniform(0, 2 * np.pi, FOURIER_FEATURES)
        self.weights = np.zeros(FOURIER_FEATURES + 1)

    def features(self, values: np.ndarray) -> np.ndarray:
        scaled = np.clip((values - self.centre) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.turn + self.phase) * np.sqrt(2 / FOURIER_FEATURES)
        return np.column_stack([waves, np.ones(len(values))])

    def value(self, values: np.ndarray) -> np.ndarray:
        return self.features(values) @ self.weights

    def fit(self, rows: DataFrame) -> None:
        """Solve the normal equations of ``rows(statistics, label)``, summed by partition."""
        def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((FOURIER_FEATURES + 1, FOURIER_FEATURES + 2))
            for batch in batches:
                f = self.features(_matrix(batch))
                total += f.T @ np.column_stack([f, batch.column("label").to_numpy()])
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

        parts = rows.select("statistics", "label").coalesce(FIT_PARTITIONS).mapInArrow(products, "sums binary").collect()
        total = sum((np.frombuffer(p.sums).reshape(FOURIER_FEATURES + 1, -1) for p in parts),
                    np.zeros((FOURIER_FEATURES + 1, FOURIER_FEATURES + 2)))
        ridge = RIDGE * max(1.0, total[-1, -2]) * np.eye(FOURIER_FEATURES + 1)
        self.weights = np.linalg.solve(total[:, :-1] + ridge, total[:, -1])


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs(doc_id, text)``.

    Returns ``row_key`` (a hash of the text), ``doc_id, score, predicted``.
    ``labels(doc_id, quality)`` teach the model; those held out by
    :func:`calibration.part` are not used.  Null texts count as empty.
    Without usable labels every score is one half.
    """
    rows = docs.select(F.xxhash64("text").alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))
    known = stored(rows.mapInArrow(_add_statistics, "row_key long, doc_id long, statistics array<double>"), "statistics")
    taught = stored(known.join(fitting_labels(labels, "quality"), F.col("doc_id") == F.col("label_id"))
                    .select("statistics", "label"), "labelled")
    moments = taught.select(*[f(F.col("statistics")[k]) for f in (F.avg, F.stddev_pop) for k in range(STATISTICS)]).first()
    centre, spread = np.array([m or 0.0 for m in moments], float).reshape(2, STATISTICS)
    model = KernelRidge(centre, spread)
    model.fit(taught)

    def value(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = [c for c in batch.schema.names if c != "statistics"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(model.value(_matrix(batch)))],
                                             [*others, "score"])

    at, chance = calibrate(taught.mapInArrow(value, "label int, score double"), -0.5, 1.5)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in value(batches):
            yield batch.set_column(2, "score", pa.array(np.interp(batch.column("score").to_numpy(), at, chance)))

    return (known.mapInArrow(score, "row_key long, doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int")))


def document_quality(spark, tables: str) -> DataFrame:
    """Quality score of every document, and whether it is accepted."""
    scores = quality_scores(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
    return scores.select("doc_id", (part(F.col("doc_id")) == 0).alias("held_out"), "score", "predicted")
