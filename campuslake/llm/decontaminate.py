"""Benchmark decontamination by template windows.

Numbers, names and units become typed placeholders, so a question with other values in it still has
the same template. Windows of template words are looked up in a hash table of the benchmark's windows;
runs of hits at one alignment count as a match when each benchmark value is replaced consistently.
Verbatim copies are looked up by their plain words, so they are found however short they are and however
many numbers or names they hold.
"""

from __future__ import annotations

import itertools
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from campuslake.llm.words import WHITE_SPACE, Words, chain, hash_words, text_slices

WINDOW = 8
#: Aligned words that make a leak; a shorter benchmark text has to match whole.
LEAK_WORDS = 13
#: Templates shorter than this are too common to be looked for; shorter texts are found verbatim only.
LEAST_WORDS = 5
#: Plain words that a match needs when half or more of its words are placeholders.
LEAST_PLAIN = 5
#: Benchmark windows looked up at once; a larger benchmark takes several passes over the documents.
BLOCK_WINDOWS = 1_000_000

UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound "
    "pounds ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days "
    "week weeks month months year years cent cents dollar dollars euro euros percent degree degrees mph kmh"
).split()
NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))
ALPHANUMERIC = np.array([chr(b).isalnum() or b >= 128 for b in range(128)] + [True] * 128)
# Punctuation and spaces outside ASCII, by code point.
MARK = np.array([c > 127 and unicodedata.category(chr(c))[0] in "PZ" for c in range(1 << 16)])
DASHES = np.array([unicodedata.category(chr(c)) == "Pd" for c in range(1 << 16)])
DIGIT = np.isin(np.arange(256), np.arange(48, 58))
UPPER = np.isin(np.arange(256), np.arange(65, 91))
SMALL = np.isin(np.arange(256), np.arange(97, 123))
SENTENCE_END = np.isin(np.arange(256), list(b"\n.!?:"))
# A word right behind one of these begins a quotation, an insertion or an item of a list.
OPENING = np.isin(np.arange(256), list(b"\"'([{<*_-/"))
DASH = ord("-")


def _hashes_of(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    return np.sort(hash_words(data, np.array([0, len(data)])).hashes)


UNIT_HASHES = _hashes_of(UNITS)


def ascii_marks(data: np.ndarray) -> np.ndarray:
    """The same bytes with ASCII dashes for those outside ASCII, and quotes for other marks and spaces there."""
    lead = np.flatnonzero((data >= 0xC2) & (data < 0xF0))
    if not len(lead):
        return data
    one, two, three = (data[np.minimum(lead + k, len(data) - 1)].astype(np.int64) for k in range(3))
    long = one >= 0xE0
    code = np.where(long, (one & 15) << 12 | (two & 63) << 6 | three & 63, (one & 31) << 6 | two & 63)
    data = data.copy()
    for k in range(3):
        marked = MARK[code] & (long | (k < 2))
        data[lead[marked] + k] = np.where(DASHES[code[marked]], DASH, ord('"'))
    return data


class Templates(NamedTuple):
    """Template words of a slice of texts: ``word`` has placeholders, ``value`` the words themselves."""

    word: np.ndarray
    value: np.ndarray
    text: np.ndarray
    per_text: np.ndarray


def templates(data: np.ndarray, offsets: np.ndarray) -> Templates:
    """Words without punctuation and case; a capital marks a name, but where a sentence or quotation begins."""
    kept = ALPHANUMERIC[data] | WHITE_SPACE[data]
    origin = np.flatnonzero(kept)
    moved = np.concatenate([[0], np.cumsum(kept)])[offsets]
    plain = data[origin]
    words = hash_words(plain, moved)
    if not len(words.hashes):
        return Templates(words.hashes, words.hashes, words.text, words.per_text)
    word = words.hashes.copy()
    digits = np.concatenate([[0], np.cumsum(DIGIT[plain])])
    at = np.flatnonzero(UPPER[plain[words.start]] & SMALL[plain[np.minimum(words.start + 1, len(plain) - 1)]] & (words.end - words.start > 1))
    at = at[(at > 0) & (words.text[at] == words.text[at - 1])]
    place = origin[words.start[at]]
    one, two = data[place - 1], data[place - 2]
    at = at[~(SENTENCE_END[one] | OPENING[one] | SENTENCE_END[two] | (two == DASH))]
    word[np.isin(word, UNIT_HASHES)] = UNIT
    word[at] = NAME
    word[digits[words.end] > digits[words.start]] = NUMBER
    return Templates(word, words.hashes, words.text, words.per_text)


class Windows(NamedTuple):
    """Windows of a block of benchmark texts in hash order, and the texts' template words."""

    hashes: np.ndarray
    item: np.ndarray  # index of the text in the block
    place: np.ndarray
    size: int
    item_ids: list
    words: list[np.ndarray]
    values: list[np.ndarray]


def benchmark_windows(items: list[tuple[int, str]], size: int) -> Windows:
    """Windows of ``size`` words; texts shorter than ``WINDOW`` are found only in the table of their own length."""
    hashes, item, place, words, values = [], [], [], [], []
    for _, data, offsets in text_slices(pa.array([text for _, text in items], pa.string())):
        found = templates(ascii_marks(data), offsets)
        ends = np.cumsum(found.per_text)
        for end, n in zip(ends, found.per_text, strict=True):
            own = chain(found.word[end - n : end] if size == min(n, WINDOW) else found.word[:0], size)
            hashes.append(own)
            item.append(np.full(len(own), len(words)))
            place.append(np.arange(len(own)))
            words.append(found.word[end - n : end])
            values.append(found.value[end - n : end])
    flat = np.concatenate([np.empty(0, np.uint64), *hashes])
    order = np.argsort(flat, kind="stable")
    where = [np.concatenate([np.empty(0, np.int64), *part])[order] for part in (item, place)]
    return Windows(flat[order], *where, size, [item_id for item_id, _ in items], words, values)


def _consistent(theirs: np.ndarray, ours: np.ndarray) -> bool:
    """Whether equal benchmark values are always replaced by equal values."""
    pairs = len(np.unique(np.stack([theirs, ours], axis=1), axis=0))
    return pairs == len(np.unique(theirs))


def lookup(hashes: np.ndarray, text: np.ndarray, windows: Windows | Copies) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of words that begin a benchmark window, the windows' indices, and where each run begins.

    A run is all hits of one benchmark text at one alignment within one text, in reading order.
    """
    nothing = np.empty(0, np.int64)
    own = chain(hashes, windows.size) if len(windows.hashes) else hashes[:0]
    if not len(own):
        return nothing, nothing, nothing
    marked = np.zeros(1 << 16, bool)
    marked[windows.hashes >> np.uint64(48)] = True
    at = np.flatnonzero(marked[own >> np.uint64(48)])
    at = at[text[at] == text[at + windows.size - 1]]
    low, high = (np.searchsorted(windows.hashes, own[at], side) for side in ("left", "right"))
    at, low, count = at[high > low], low[high > low], (high - low)[high > low]
    which = np.repeat(low, count) + np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
    at = np.repeat(at, count)
    order = np.lexsort((at, at - windows.place[which], windows.item[which]))
    at, which = at[order], which[order]
    fresh = np.ones(len(at), bool)
    fresh[1:] = False
    for key in (text[at], at - windows.place[which], windows.item[which]):
        fresh[1:] |= key[1:] != key[:-1]
    return at, which, np.flatnonzero(fresh)


def matches(found: Templates, windows: Windows) -> Iterator[tuple[int, int, int]]:
    """(text, benchmark text, aligned words) of each run whose aligned values are consistent."""
    at, which, starts = lookup(found.word, found.text, windows)
    for hits, first in zip(np.split(at, starts[1:]), which[starts], strict=True) if len(at) else ():
        i, shift = int(windows.item[first]), hits[0] - windows.place[first]
        covered = np.unique(hits[:, None] + np.arange(windows.size))
        slots = found.word[covered] <= UNIT
        told = slots.mean() < 0.5 or np.count_nonzero(~slots) >= LEAST_PLAIN
        if told and _consistent(windows.values[i][covered[slots] - shift], found.value[covered[slots]]):
            yield int(found.text[hits[0]]), i, len(covered)


class Copies(NamedTuple):
    """Windows of plain words of a block of benchmark texts in hash order."""

    hashes: np.ndarray
    item: np.ndarray
    place: np.ndarray
    first: np.ndarray  # the words between white space in which the window begins and ends
    last: np.ndarray
    size: int


def plain_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Lower-cased words, split wherever there is neither letter nor digit, so that nothing around a copy alters it."""
    return hash_words(data, offsets, ~ALPHANUMERIC)


def copy_windows(items: list[tuple[int, str]], size: int) -> Copies:
    """Plain windows of ``size`` words; texts shorter than ``WINDOW`` are found only in the table of their own length."""
    parts, done = [], 0
    for _, data, offsets in text_slices(pa.array([text for _, text in items], pa.string())):
        data = ascii_marks(data)
        found = plain_words(data, offsets)
        outer = np.searchsorted(hash_words(data, offsets).start, found.start, side="right")
        outer = np.cumsum(np.diff(outer, prepend=0) > 0)  # numbered without those that are punctuation only
        own = chain(found.hashes, size)
        text = found.text[: len(own)]
        at = np.flatnonzero((text == found.text[len(found.text) - len(own) :]) & (np.minimum(found.per_text, WINDOW)[text] == size))
        place = at - (np.cumsum(found.per_text) - found.per_text)[text[at]]
        parts.append((own[at], text[at] + done, place, outer[at], outer[at + size - 1]))
        done += len(offsets) - 1
    if not parts:
        return Copies(np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 4, size)
    columns = [np.concatenate(column) for column in zip(*parts, strict=True)]
    order = np.argsort(columns[0], kind="stable")
    return Copies(*[column[order] for column in columns], size)


def verbatim_matches(found: Words, copies: Copies) -> Iterator[tuple[int, int, int]]:
    """(text, benchmark text, most words copied verbatim at one alignment)."""
    at, which, starts = lookup(found.hashes, found.text, copies)
    if not len(at):
        return
    before = copies.first[which] - 1
    again = np.setdiff1d(np.arange(len(at)), starts, assume_unique=True)
    before[again] = np.maximum(before[again], copies.last[which[again - 1]])
    copied = np.add.reduceat(copies.last[which] - before, starts)
    text, item = found.text[at[starts]], copies.item[which[starts]]
    order = np.lexsort((-copied, item, text))
    text, item, copied = text[order], item[order], copied[order]
    best = np.ones(len(text), bool)
    best[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1])
    yield from zip(text[best].tolist(), item[best].tolist(), copied[best].tolist(), strict=True)


def _blocks(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[int, str]]]:
    """Benchmark texts in blocks of about ``limit`` words."""
    block, held = [], 0
    for row in benchmark.where("text is not null").select("item_id", "text").distinct().toLocalIterator():
        block.append((row.item_id, row.text))
        held += row.text.count(" ") + 1
        if held >= limit:
            yield block
            block, held = [], 0
    yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, leak_words: int = LEAK_WORDS, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """One row per document and benchmark text found in it: doc_id, item_id, matched_words, item_words.

    Verbatim copies are found whatever their length. With other values in them, benchmark texts of fewer than
    ``LEAST_WORDS`` words match nothing, nor do matches of mostly placeholders with fewer than ``LEAST_PLAIN``
    other words. Null and empty texts never match. Repeated rows give repeated matches.
    """
    found = None
    for items in _blocks(benchmark, block_windows):
        by_size = [benchmark_windows(items, size) for size in range(LEAST_WORDS, WINDOW + 1)]
        copies = [copy_windows(items, size) for size in range(1, WINDOW + 1)]

        def search(batches: Iterator[pa.RecordBatch], by_size=by_size, copies=copies) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                doc_ids = batch.column("doc_id")
                for first, data, offsets in text_slices(batch.column("text")):
                    data = ascii_marks(data)
                    words, plain, best = templates(data, offsets), plain_words(data, offsets), {}
                    changed = (match for windows in by_size for match in matches(words, windows))
                    verbatim = (match for windows in copies for match in verbatim_matches(plain, windows))
                    for text, i, n in itertools.chain(changed, verbatim):
                        if n >= min(leak_words, len(by_size[0].words[i])):
                            best[text, i] = max(best.get((text, i), 0), n)
                    rows = [(doc_ids[first + text].as_py(), by_size[0].item_ids[i], n, len(by_size[0].words[i])) for (text, i), n in best.items()]
                    if rows:
                        names = ["doc_id", "item_id", "matched_words", "item_words"]
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)

        schema = "doc_id long, item_id long, matched_words long, item_words long"
        part = docs.select("doc_id", "text").mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    return found
