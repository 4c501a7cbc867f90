"""Vectorised hashing of the words and shingles of Arrow text columns.

Texts are read as one run of UTF-8 bytes, so a whole batch is hashed with a
few NumPy passes instead of a Python call per word. A word's hash is a
polynomial over its bytes modulo 2**64, taken from one running sum, and then
mixed. Two different words or shingles share a hash with a chance of about
2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Odd multipliers for the polynomial over bytes and for the words of a shingle.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
#: Bytes of text hashed at once; a longer text is hashed alone.
SLICE_BYTES = 1 << 16

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_powers = {1: np.ones(1, dtype=np.uint64), -1: np.ones(1, dtype=np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(sign: int, n: int) -> np.ndarray:
    """The first n powers of BYTE_BASE, or of its inverse modulo 2**64."""
    if len(_powers[sign]) < n:
        base = BYTE_BASE if sign > 0 else pow(BYTE_BASE, -1, 1 << 64)
        steps = np.full(1 << (n - 1).bit_length(), base, dtype=np.uint64)
        steps[0] = 1
        _powers[sign] = np.multiply.accumulate(steps)
    return _powers[sign][:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's offsets; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, offsets) of runs of about SLICE_BYTES."""
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def byte_runs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte and the two before it in its own text, as one number."""
    code = data.astype(np.uint32)
    for back in (1, 2):
        before = np.zeros(len(data), dtype=np.uint32)
        before[back:] = data[:-back]
        for k in range(back):  # what is before the first bytes belongs to another text
            starts = offsets[:-1] + k
            before[starts[starts < offsets[1:]]] = 0
        code += before << np.uint32(8 * back)
    return code


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, end) of ``data``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(1, len(data)), out=sums[1:]) if len(data) else None
    return mix((sums[ends] - sums[starts]) * powers(-1, len(data) + 1)[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word (run without ASCII white space), and the
    index of the first word of each text, with the word count at the end."""
    solid = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.zeros(len(data), dtype=bool)
    before[1:] = solid[:-1]
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = solid[1:]
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with A-Z lower-cased, and each text's first word."""
    starts, ends, first = word_spans(data, offsets)
    return span_hashes(LOWER[data], starts, ends), first


def line_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and length in characters of every line, and each text's first line.

    Lines end at \\n; ASCII white space at both ends of a line is left out, and
    A-Z are lower-cased.
    """
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, offsets[1:]]))
    solid = np.append(np.flatnonzero(~_SPACE[data]), len(data))
    starts = np.minimum(solid[np.searchsorted(solid, starts)], ends)
    last = np.searchsorted(solid, ends) - 1
    ends = np.maximum(np.where(last >= 0, solid[last] + 1, 0), starts)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    first = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    return span_hashes(LOWER[data], starts, ends), chars[ends] - chars[starts], first


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has its whole word sequence as the one shingle; a
    text without words has none.
    """
    for _, data, offsets in slices(texts):
        words, first = word_hashes(data, offsets)
        runs = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
        for k in range(size):
            runs += words[k : k + len(runs)] * np.uint64(pow(WORD_BASE, k + 1, 1 << 64))
        runs = mix(runs)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= size:
                yield np.unique(runs[a : b - size + 1])
            elif b > a:
                factors = [pow(WORD_BASE, size + 1 + k, 1 << 64) for k in range(b - a)]
                yield mix(np.sum(words[a:b] * np.array(factors, dtype=np.uint64), dtype=np.uint64, keepdims=True))
            else:
                yield np.empty(0, dtype=np.uint64)
