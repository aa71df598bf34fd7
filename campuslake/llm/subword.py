"""Subword ids of whole texts, encoding each distinct piece once per batch.

A piece is a run of white space with the characters up to the next one. The tokenizers never merge
across the boundary between a character and following white space, so a text's ids are those of its
pieces in a row. Pieces are told apart by hash on the Arrow buffers; only distinct ones become strings.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from campuslake.llm.words import BYTE_CODES, WHITE_SPACE, distinct_values, mix, range_hashes, text_slices

#: Distinct pieces remembered from slice to slice; bounds a task's memory.
MAX_KNOWN = 500_000
SLICE_BYTES = 4 << 20
SPACE_BYTES = WHITE_SPACE.tolist()
# Control characters and white space outside ASCII: rare, and libraries differ on them, so such texts are encoded whole.
ODD_SPACE = r"[\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{180e}\x{2000}-\x{200b}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


class PieceEncoder:
    """Encodes with a tokenizer given as its JSON text, as the tokenizer itself encodes a whole text."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        # The string of an added token has an id of its own wherever it stands; such texts are encoded whole too.
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.odd = "|".join([ODD_SPACE, *added])
        self._store(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.uint32))

    def _store(self, keys: np.ndarray, size: np.ndarray, ids: np.ndarray) -> None:
        """Remember pieces by hash, in hash order; ``ids`` holds their ids in a row."""
        order = np.argsort(keys)
        first = np.cumsum(size) - size
        self.keys, self.size, self.first, self.ids = keys[order], size[order], first[order], ids

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _new_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An order of the pieces, the number of ids of each in that order, and all ids in a row.

        Pieces that begin with white space and end without are encoded as one text, others on their own.
        """
        joined, alone = [], []
        for i, piece in enumerate(pieces):
            (joined if SPACE_BYTES[piece[0]] and not SPACE_BYTES[piece[-1]] else alone).append(i)
        texts = [pieces[i].decode() for i in joined]
        found = self.tokenizer.encode("".join(texts), add_special_tokens=False)
        # An id belongs to the piece in which its last character lies.
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
        last = np.fromiter((end for _, end in found.offsets), np.int64, len(found.ids))
        size = np.bincount(np.searchsorted(ends, last, side="left"), minlength=len(texts))
        rest = [self._whole(pieces[i].decode()) for i in alone]
        size = np.concatenate([size, np.fromiter(map(len, rest), np.int64, len(rest))])
        ids = np.concatenate([np.array(found.ids, np.uint32), *rest])
        return np.array(joined + alone, np.int64), size.astype(np.int64), ids

    def _slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids in each text of a slice, and all ids in a row."""
        space = WHITE_SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[1:-1] = ~space[:-1] & space[1:]
        edge[offsets] = True
        edges = np.flatnonzero(edge)
        start, end = edges[:-1], edges[1:]
        if not len(start):
            return np.zeros(len(offsets) - 1, np.int64), np.empty(0, np.uint32)
        keys = mix(range_hashes(BYTE_CODES[data], start, end) + (end - start).astype(np.uint64))
        distinct, example, place = distinct_values(keys)
        at = np.searchsorted(self.keys, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == distinct[inside]
        if not known.all():
            pieces = [data[start[i] : end[i]].tobytes() for i in example[~known]]
            order, size, ids = self._new_pieces(pieces)
            new = distinct[~known][order]
            if len(self.keys) + len(pieces) > MAX_KNOWN:  # start afresh from this slice's pieces
                kept = at[known]
                old = _gather(self.ids, self.first[kept], self.size[kept])
                keys, sizes = distinct[known], self.size[kept]
            else:
                stored = np.argsort(self.first, kind="stable")
                old, keys, sizes = self.ids, self.keys[stored], self.size[stored]
            self._store(np.concatenate([keys, new]), np.concatenate([sizes, size]), np.concatenate([old, ids]))
            at = np.searchsorted(self.keys, distinct)
        size = self.size[at][place]
        total = np.concatenate([[0], np.cumsum(size)])
        per_text = np.diff(total[np.searchsorted(start, offsets)])
        return per_text, _gather(self.ids, self.first[at][place], size)

    def encode(self, column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        """Every text's ids (uint32); none for a null or empty text."""
        column = pc.fill_null(column, "")
        odd = pc.match_substring_regex(column, self.odd).to_numpy(zero_copy_only=False)
        found: list[np.ndarray] = []
        for _, data, offsets in text_slices(column, SLICE_BYTES):
            per_text, ids = self._slice(data, offsets)
            ends = np.cumsum(per_text)
            found += [ids[e - n : e] for e, n in zip(ends, per_text, strict=True)]
        for i in np.flatnonzero(odd):
            found[i] = self._whole(column[int(i)].as_py())
        return found


def worker_encoder(tokenizer_json: str) -> PieceEncoder:
    """The encoder of this Python worker, which keeps the pieces it knows from task to task.

    It hangs on an installed module: what this package defines is sent anew with every task.
    """
    known = vars(tokenizers).setdefault("_piece_encoders", {})
    if tokenizer_json not in known:
        if len(known) > 1:
            known.clear()
        known[tokenizer_json] = PieceEncoder(tokenizer_json)
    return known[tokenizer_json]


def _gather(values: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs ``values[first : first + size]`` in a row."""
    shift = first - (np.cumsum(size) - size)
    return values[np.repeat(shift, size) + np.arange(int(size.sum()))]
