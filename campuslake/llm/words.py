"""Word and shingle hashes of whole texts, computed on Arrow string buffers with numpy.

Texts stay UTF-8 bytes throughout: no Python string is made per word. Work proceeds in slices
of a few megabytes, so memory follows the slice and the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
WHITE_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
LINE_ENDS = np.isin(np.arange(256), [0x0A])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
# One fixed random 64-bit code per byte value; equal seeds give equal hashes on every executor.
BYTE_CODES = np.random.default_rng(20_240_501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LETTER_CODES = BYTE_CODES[LOWER]
STEP = np.uint64(0x9E3779B97F4A7C15)
STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
BLOCK = np.uint64(1024)


class Words(NamedTuple):
    """Words of a slice of texts in reading order."""

    hashes: np.ndarray  # uint64, of the lower-cased word
    text: np.ndarray  # index of the word's text within the slice
    start: np.ndarray  # byte position within the slice
    end: np.ndarray
    per_text: np.ndarray  # words in each text


def text_slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of texts of about ``size`` bytes; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):  # no chunks at all
        return
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count - 1``, modulo 2^64."""
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def range_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hash of each range of ``codes`` (overwritten).

    Running sums over the whole slice give every range's part in one pass; multiplying with the
    inverse power moves each part to its range's own start.
    """
    near, far = int(BLOCK), len(codes) // int(BLOCK) + 1
    codes *= np.multiply.outer(_powers(STEP**BLOCK, far), _powers(STEP, near)).ravel()[: len(codes)]
    np.cumsum(codes, out=codes)
    part = codes[end - 1] - np.where(start > 0, codes[start - 1], np.uint64(0))
    return part * _powers(STEP_INVERSE, near)[start % near] * _powers(STEP_INVERSE**BLOCK, far)[start // near]


def hash_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Split every text at ``separators`` and hash each word with A-Z lower-cased."""
    inside = ~separators[data]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    after = np.empty_like(inside)
    after[:-1] = inside[1:]
    filled = offsets[:-1] < offsets[1:]
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    text = np.searchsorted(offsets, start, side="right") - 1
    per_text = np.bincount(text, minlength=len(offsets) - 1)
    if not len(start):
        return Words(np.empty(0, np.uint64), text, start, end, per_text)
    return Words(mix(range_hashes(LETTER_CODES[data], start, end)), text, start, end, per_text)


def chain(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive items, by its first item (runs may cross texts)."""
    runs = len(hashes) - n + 1
    if runs <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:runs].copy()
    for k in range(1, n):
        total = total * STEP + hashes[k : k + runs]
    return mix(total + np.uint64(n))


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every ``n``-word shingle; a text with fewer words has its whole sequence as one."""
    texts, found = [], []
    first = np.cumsum(words.per_text) - words.per_text
    for size in range(1, n + 1):
        run = chain(words.hashes, size)
        if size == n:
            at = np.flatnonzero(words.text[: len(run)] == words.text[size - 1 : size - 1 + len(run)])
        else:
            at = first[words.per_text == size]
        texts.append(words.text[at])
        found.append(run[at])
    return np.concatenate(texts), np.concatenate(found)


def distinct_in_text(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes, ordered by text and hash."""
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    fresh = np.ones(len(text), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[fresh], hashes[fresh]


def distinct_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct values, the place of one example of each, and every value's index among them."""
    order = np.argsort(values)
    ranked = values[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = ranked[1:] != ranked[:-1]
    place = np.empty(len(values), np.int64)
    place[order] = np.cumsum(fresh) - 1
    return ranked[fresh], order[fresh], place
