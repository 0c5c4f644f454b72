"""Word and shingle hashes of whole texts, computed on Arrow batches with numpy.

Texts are cut at the byte level.  All separators are ASCII, so cutting UTF-8
bytes gives the same words as cutting characters, and A-Z is lower-cased by the
same table that finds the separators.  Hashes have 64 bits: two different
shingles agree with a chance of about 5e-20, which is the only way in which a
comparison of shingle sets can differ from one of the texts themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_random = np.random.default_rng(20240108)
_BYTE_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_CODES = _random.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _byte_table(separators: bytes) -> np.ndarray:
    """Byte -> lower-cased byte, with 0 for separators."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    table[list(separators)] = 0
    return table


# Words end at white space only, or at every ASCII character but letters and digits.
SPACE_WORDS = _byte_table(b"\t\n\x0b\x0c\r ")
SPACE_WORDS[0] = 1
PLAIN_WORDS = _byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _places(n: int) -> np.ndarray:
    """Odd multipliers for the first n places in a word."""
    global _PLACE_CODES
    if n > len(_PLACE_CODES):
        more = mix(np.arange(len(_PLACE_CODES), 2 * n, dtype=np.uint64)) | np.uint64(1)
        _PLACE_CODES = np.concatenate([_PLACE_CODES, more])
    return _PLACE_CODES


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, row offsets) of runs of about a megabyte; nulls are empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the number of words before each row (one more entry than rows)."""
    codes = table[data]
    inside = np.flatnonzero(codes)
    if not len(inside):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    fresh = np.empty(len(inside), bool)
    fresh[0] = True
    np.not_equal(inside[1:], inside[:-1] + 1, out=fresh[1:])
    row_starts = np.searchsorted(inside, offsets[:-1])  # a word never runs on into the next text
    fresh[row_starts[row_starts < len(inside)]] = True
    starts = np.flatnonzero(fresh)
    lengths = np.diff(np.append(starts, len(inside)))
    place = np.arange(len(inside)) - np.repeat(starts, lengths)
    hashed = np.add.reduceat(_BYTE_CODES[codes[inside]] * _places(int(lengths.max()))[place], starts)
    hashed = mix(hashed + lengths.astype(np.uint64))
    return hashed, np.append(np.searchsorted(inside[starts], offsets[:-1]), len(starts))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words; a shorter sequence counts as one shingle."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, np.uint64(width))
    for k in range(width):
        total += words[k:len(words) - width + 1 + k] * _PLACE_CODES[k]
    return mix(total)


def shingle_sets(texts: pa.Array, width: int, table: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in row order."""
    for _, _, data, offsets in text_chunks(texts):
        words, before = word_hashes(data, offsets, table)
        all_runs = shingle_hashes(words, width) if len(words) >= width else words[:0]
        for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
            if b - a >= width:
                yield np.unique(all_runs[a:b - width + 1])
            else:
                yield shingle_hashes(words[a:b], width)
