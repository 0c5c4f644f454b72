"""Score the toxicity of documents by how well two dictionaries compress their text.

Text is compressed in windows of words, each word written as a code of eight
bytes, so that a word a dictionary knows saves the same whatever its length.
One Zstandard dictionary holds the words of ordinary documents, the other one
also those that set toxic documents apart.  Both compress every window of every
text; one that the second compresses better holds such words.  Windows overlap so
far that any 64 words in a row share one.  A document's largest gain is turned
into a probability by a monotone curve, fitted on documents that no dictionary saw.

The contents of the dictionaries are chosen by counting.  Zstandard's own trainer
picks what recurs most, which is the same in toxic and in ordinary texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from showpulse.llm.calibration import calibrate, fitting_labels, part
from showpulse.llm.components import stored
from showpulse.llm.shingles import PLAIN_WORDS, text_chunks, word_hashes

WINDOW = 96
STEP = 32
LEVEL = 6
DICTIONARY_WORDS = 4000
# A toxic word is in so many times the share of toxic documents that it has among ordinary ones.
TELLING = 20
TOXIC = 0.5


def _codes(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, _, data, offsets in text_chunks(texts):
        words, before = word_hashes(data, offsets, PLAIN_WORDS)
        for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
            yield words[a:b]


def _labelled_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each label a word stands, by batch."""
    for batch in batches:
        labels = batch.column("label").to_numpy()
        for label in (0, 1):
            held = [np.unique(c) for c, own in zip(_codes(batch.column("text")), labels) if own == label]
            words, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(np.where(label, 0, n)),
                                              pa.array(np.where(label, n, 0))], ["word", "ordinary", "toxic"])


def train_dictionaries(texts: DataFrame) -> tuple[bytes, bytes]:
    """Contents of the ordinary and the toxic dictionary from ``texts(text, label)``; frequent words come last."""
    totals = texts.groupBy("label").count().collect()
    n = {0: 1, 1: 1} | {r.label: r["count"] for r in totals}
    words = stored(texts.mapInArrow(_labelled_words, "word long, ordinary long, toxic long").groupBy("word")
                   .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).where("ordinary + toxic > 2"),
                   "words")
    telling = F.col("toxic") / n[1] > TELLING * (F.col("ordinary") + 0.2) / n[0]
    common = words.where("ordinary > 0").orderBy(F.desc("ordinary"), "word").limit(DICTIONARY_WORDS).collect()
    toxic = words.where(telling).orderBy(F.desc("toxic"), "word").limit(DICTIONARY_WORDS).collect()
    ordinary, added = (np.array([r.word for r in reversed(rows)], np.int64).tobytes() for rows in (common, toxic))
    return ordinary, added + ordinary


def _largest_gain(ordinary: bytes, toxic: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        def compressor(content: bytes):
            settings = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False)
            held = zstandard.ZstdCompressionDict(content or bytes(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            return zstandard.ZstdCompressor(dict_data=held, compression_params=settings).compress

        plain, marked = compressor(ordinary), compressor(toxic)
        for batch in batches:
            gains = []
            for codes in _codes(batch.column("text")):
                starts = range(0, max(len(codes) - WINDOW + STEP, min(len(codes), 1)), STEP)
                windows = (codes[i:i + WINDOW].tobytes() for i in starts)
                gains.append(max((len(plain(w)) - len(marked(w)) for w in windows), default=0))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(gains, pa.float64())], ["doc_id", "score"])
    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs(doc_id, text)``: ``doc_id, score, predicted``.

    ``labels(doc_id, toxic)`` teach it: parts 1 and 2 of
    :func:`calibration.part` the dictionaries, parts 3 and 4 the curve, part 0
    nothing.  Null and empty texts gain nothing.  Without usable labels every
    score is one half.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = stored(fitting_labels(labels, "toxic"), "labels")
    taught = rows.join(F.broadcast(known.where("part <= 2")), F.col("doc_id") == F.col("label_id"))  # at most FIT_ROWS
    ordinary, toxic = train_dictionaries(taught.select("text", "label"))
    gains = stored(rows.mapInArrow(_largest_gain(ordinary, toxic), "doc_id long, score double"), "gains")
    judged = gains.join(known.where("part > 2"), F.col("doc_id") == F.col("label_id")).select("score", "label")
    at, chance = calibrate(judged, -20, 180)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(1, "score", pa.array(np.interp(batch.column("score").to_numpy(), at, chance)))

    return (gains.mapInArrow(score, "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))


def document_toxicity(spark, tables: str) -> DataFrame:
    """Toxicity score of every document."""
    scores = toxicity_scores(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
    return scores.select("doc_id", (part(F.col("doc_id")) == 0).alias("held_out"), "score", "predicted")
