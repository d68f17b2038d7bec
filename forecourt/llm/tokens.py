"""Exact tokenizer ids for many texts at the cost of their distinct words.

The byte-pair tokenizers used here never merge across the end of a word. Texts are
therefore cut where a token always ends, each distinct piece is encoded once per
worker with the ``tokenizers`` library, and the ids of a text are put together
from those of its pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from forecourt.llm.hashing import distinct, prefix_sums, span_hashes, text_chunks

END_ID = 1
#: Distinct pieces that a worker remembers before it starts afresh.
MEMORY = 3_000_000

_ASCII, _SPACE, _LETTER, _LATIN = 1, 2, 4, 8
_KIND = np.array([(c < 128) * _ASCII for c in range(256)], dtype=np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] |= _SPACE
_KIND[[*range(65, 91), *range(97, 123)]] |= _LETTER
_KIND[0xC3] |= _LATIN


#: Byte-level vocabularies write bytes as characters; those without a visible one follow from 256 on.
_HIDDEN = [*range(33), *range(127, 161), 173]
_SHOWN = {byte: 256 + i for i, byte in enumerate(_HIDDEN)}


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces start: at each text, after ASCII letters, and at white space after a word.

    White space stays at the head of the next piece. After other characters than ASCII
    and Latin-1 letters there is no cut, as they may be white space themselves.
    """
    kind = _KIND[data]
    before, here = kind[:-1], kind[1:]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:-1] = (before & _LETTER).astype(bool) & ((here & (_ASCII | _LETTER)) == _ASCII)
    cut[1:-1] |= (here & _SPACE).astype(bool) & ((before & (_ASCII | _SPACE)) == _ASCII)
    cut[2:-1] |= (kind[2:] & _SPACE).astype(bool) & (kind[:-2] & _LATIN).astype(bool)
    cut[offsets] = True
    cut[-1] = False
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes texts with the tokenizer file ``path``; special tokens in a text are plain text."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        # the two families differ in how a plain word enters the merge rules
        self.lower = self.tokenizer.normalizer is not None
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.starts, self.lengths = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int32)
        self.ids = np.zeros(0, dtype=np.uint16)

    def _encode_piece(self, piece: bytes) -> list[int]:
        text = piece.decode("utf-8", "replace")
        word = text[1:] if text[:1] == " " else text
        if word.isalpha() and (word.isascii() or max(word) < "\u0100"):
            # one word of plain letters goes straight to the merge rules
            shown = word.lower() if self.lower else word if len(word) == len(text) else f"Ġ{word}"
            if not word.isascii():
                shown = shown.replace("Ġ", " ").encode().decode("latin-1").translate(_SHOWN)
            return [token.id for token in self.model.tokenize(shown)]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = data.tobytes()
        found = [self._encode_piece(raw[s:e]) for s, e in zip(starts.tolist(), ends.tolist(), strict=True)]
        lengths = np.fromiter(map(len, found), dtype=np.int32, count=len(found))
        at = np.searchsorted(self.known, hashes)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(lengths) - lengths)
        self.lengths = np.insert(self.lengths, at, lengths)
        self.known = np.insert(self.known, at, hashes)
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in found for i in ids), dtype=np.uint16)])

    def encode(self, column: pa.Array | pa.ChunkedArray, limit: int = 1 << 20) -> Iterator[np.ndarray]:
        """The ids of each text (uint16), without an end id; none for an empty or NULL text."""
        for _, data, offsets in text_chunks(column, limit):
            if not len(data):
                yield from (np.zeros(0, dtype=np.uint16) for _ in offsets[1:])
                continue
            starts = piece_starts(data, offsets)
            ends = np.append(starts[1:], len(data))
            hashes, first, places = distinct(span_hashes(prefix_sums(data), starts, ends))
            at = np.minimum(np.searchsorted(self.known, hashes), max(0, len(self.known) - 1))
            new = self.known[at] != hashes if len(self.known) else np.ones(len(hashes), dtype=bool)
            if len(self.known) > MEMORY and new.any():
                self._forget()
                new[:] = True
            if new.any():
                self._learn(hashes[new], data, starts[first[new]], ends[first[new]])
            at = np.searchsorted(self.known, hashes)[places]
            lengths = self.lengths[at].astype(np.int64)
            behind = np.cumsum(lengths)
            ids = self.ids[np.repeat(self.starts[at] - (behind - lengths), lengths) + np.arange(behind[-1])]
            bounds = np.append(0, behind)[np.searchsorted(starts, offsets)]
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                yield ids[start:end]


_encoders: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file; it keeps what it has learnt from task to task."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]
