"""Turn documents into texts that teach a model to fill in a missing middle.

A document is a piece table: an ordered list of descriptors ``(buffer, start,
end)`` over buffers that never change, its own text and the sentinels.  Cutting
a document splits a descriptor, and a form lays the descriptors in another
order.  Restoring one cuts the output at its sentinels, undoes that order and
leaves the sentinels out.  Texts are joined, and digests computed, by walking
over the descriptors.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from showpulse.llm.shingles import text_chunks

SENTINELS = ("<P>", "<S>", "<M>")
SEED = 7
# Percentage of documents that are rearranged, and of these, how many have their suffix first.
RATE = 100
SUFFIX_FIRST = 50

# Where each form takes its pieces from, counted in the order prefix sentinel, prefix, suffix sentinel, suffix,
# middle sentinel, middle.
ORDERS = {"psm": (0, 1, 2, 3, 4, 5), "spm": (2, 3, 0, 1, 4, 5)}

Piece = tuple[bytes, int, int]


def split(piece: Piece, *at: int) -> list[Piece]:
    """Cut one descriptor at rising offsets of its buffer; no text is copied."""
    buffer, start, end = piece
    edges = [start, *at, end]
    return [(buffer, a, b) for a, b in zip(edges, edges[1:])]


def arrange(text: bytes, first: int, second: int, form: str, sentinels: tuple[bytes, ...]) -> list[Piece]:
    """Descriptors of the output of a text whose middle lies between two byte offsets."""
    prefix, middle, suffix = split((text, 0, len(text)), first, second)
    parts = [piece for mark, part in zip(sentinels, (prefix, suffix, middle)) for piece in ((mark, 0, len(mark)), part)]
    return [parts[i] for i in ORDERS[form]]


def disarrange(output: bytes, form: str, sentinels: tuple[bytes, ...]) -> list[Piece]:
    """Descriptors of the original text over an output; the text itself holds no sentinel."""
    order, cuts = ORDERS[form], []
    for place in order[::2]:
        mark = sentinels[place // 2]
        at = output.index(mark, cuts[-1] if cuts else 0)
        cuts += [at, at + len(mark)]
    pieces = split((output, 0, len(output)), *cuts)[1:]
    _, prefix, _, suffix, _, middle = (pieces[order.index(i)] for i in range(6))
    return [prefix, middle, suffix]


def joined(pieces: list[Piece]) -> bytes:
    return b"".join([memoryview(buffer)[start:end] for buffer, start, end in pieces])


def digest(pieces: list[Piece]) -> str:
    running = hashlib.sha256()
    for buffer, start, end in pieces:
        running.update(memoryview(buffer)[start:end])
    return running.hexdigest()


def _strings(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary()).view(pa.string())


def _cutter(seed: int, rate: int, suffix_first: int, sentinels: tuple[bytes, ...]):
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_chunks(batch.column("text")):
                ids = batch.column("doc_id").slice(low, high - low)
                breaks = np.flatnonzero(data == 10) + 1
                first_break = np.searchsorted(breaks, offsets, "right")
                chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                rows = []
                for i, doc_id in enumerate(ids.to_pylist()):
                    start, end = int(offsets[i]), int(offsets[i + 1])
                    text = data[start:end].tobytes()
                    ends = breaks[first_break[i]:first_break[i + 1]]
                    n = len(ends) + (end > start and text[-1] != 10)
                    h = struct.unpack(">4I", hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()[:16])
                    if not text or h[2] % 100 >= rate or any(mark in text for mark in sentinels):
                        pieces, row = [(text, 0, len(text))], (n, "plain", None, None)
                    else:
                        units = sorted((h[0] % (n + 1), h[1] % (n + 1)))
                        a, b = (0 if u == 0 else int(ends[u - 1]) if u <= len(ends) else end for u in units)
                        a, b = max(a, start), max(b, start)
                        form = "spm" if h[3] % 100 < suffix_first else "psm"
                        pieces = arrange(text, a - start, b - start, form, sentinels)
                        row = n, form, int(chars[a] - chars[start]), int(chars[b] - chars[a])
                    rows.append((*row, joined(pieces), digest(pieces)))
                n, form, prefix, middle, output, sha = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
                     _strings(output), pa.array(sha)], names)
    return run


def fill_in_middle(docs: DataFrame, seed: int = SEED, rate: int = RATE, suffix_first: int = SUFFIX_FIRST,
                   sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """Rearrange whole texts of ``docs(doc_id, text)``; other columns are ignored.

    A text is cut into lines.  The middle lies between two places that a hash
    of ``seed`` and ``doc_id`` picks, so it does not depend on other rows.
    Returns ``doc_id, n`` (lines), ``form, prefix_chars, middle_chars, output,
    output_sha256``.  ``form`` is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle) or ``plain`` for a text left as it is, with null
    lengths: an empty or null one, one that holds a sentinel, and those beyond
    ``rate`` percent.  Repeated rows give equal rows; a null id counts as an
    empty one.  ``sentinels`` mark prefix, suffix and middle.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    marks = tuple(s.encode() for s in sentinels)
    return rows.mapInArrow(_cutter(seed, rate, suffix_first, marks),
                           "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, "
                           "output_sha256 string")


def restore_texts(rearranged: DataFrame, sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """Add to rows with ``output, form`` the original text (``restored``) and its digest (``restored_sha256``)."""
    marks = tuple(s.encode() for s in sentinels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for output, form in zip(batch.column("output").cast(pa.binary()).to_pylist(), batch.column("form").to_pylist()):
                pieces = [(output, 0, len(output))] if form == "plain" else disarrange(output, form, marks)
                rows.append((joined(pieces), digest(pieces)))
            texts, shas = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([*batch.columns, _strings(texts), pa.array(shas, pa.string())],
                                             [*batch.schema.names, "restored", "restored_sha256"])

    schema = rearranged.select("*", F.lit("").alias("restored"), F.lit("").alias("restored_sha256")).schema
    return rearranged.mapInArrow(run, schema)


def document_middles(spark, tables: str) -> DataFrame:
    """Every document rearranged to learn its middle, and restored from that, as digests."""
    made = fill_in_middle(spark.read.parquet(f"{tables}/documents.parquet"))
    return restore_texts(made).select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
