"""Counting tokens of a unigram tokenizer without making the tokens.

A unigram tokenizer splits a word into the pieces with the highest summed score.
An Aho-Corasick automaton finds all vocabulary pieces in a word in one pass, and
dynamic programming carries the best score and its number of pieces from character
to character. Ties go to the split found first, which has the longer last piece, as
the tokenizer itself decides. Each distinct word is solved once per worker.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from forecourt.llm.hashing import distinct, text_chunks, word_spans

#: Marks the start of a word in the vocabulary.
MARK = "▁"
#: What an unknown character costs beyond the least likely piece.
UNKNOWN_PENALTY = 10.0
#: Distinct words that a worker remembers before it starts afresh.
MEMORY = 2_000_000


def ranked_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece file with log-probabilities by Zipf's law of their rank.

    The file lists pieces from frequent to rare but holds no probabilities. Control,
    byte and unused pieces are left out.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(ids) + 1)))
    return [(model.id_to_piece(i), -math.log(rank) - total) for rank, i in enumerate(ids, 1)]


class PieceCounter:
    """Numbers of pieces of words under a unigram vocabulary of (piece, score)."""

    def __init__(self, vocabulary: list[tuple[str, float]]) -> None:
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.counts: dict[int, int] = {}

    def count(self, word: str) -> int:
        """Pieces of one word; neighbouring unknown characters are one piece."""
        text = MARK + word
        found: list[list[tuple[int, float]]] = [[] for _ in text]
        for last, piece in self.pieces.iter(text):
            found[last].append(piece)
        best, counts, unknown = [0.0], [0], [False]
        for end, pieces in enumerate(found, 1):
            # matches come longest first, as an earlier start wins ties
            top, count, strange = -math.inf, 0, False
            for length, score in pieces:
                total = best[end - length] + score
                if total > top:
                    top, count, strange = total, counts[end - length] + 1, False
            if text[end - 1] not in self.single and best[end - 1] + self.unknown > top:
                top, count, strange = best[end - 1] + self.unknown, counts[end - 1] + (not unknown[end - 1]), True
            best.append(top)
            counts.append(count)
            unknown.append(strange)
        return counts[-1]

    def count_texts(self, column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int]]:
        """(words, pieces) of each text."""
        for _, data, offsets in text_chunks(column):
            hashes, starts, ends, bounds = word_spans(data, offsets)
            values, first, ranks = distinct(hashes)
            if len(self.counts) > MEMORY:
                self.counts.clear()
            raw = data.tobytes()
            pieces = np.zeros(len(values), dtype=np.int64)
            for k, (value, at) in enumerate(zip(values.tolist(), first.tolist(), strict=True)):
                if (n := self.counts.get(value)) is None:
                    n = self.counts[value] = self.count(raw[starts[at] : ends[at]].decode("utf-8", "replace"))
                pieces[k] = n
            sums = np.append(0, np.cumsum(pieces[ranks]))
            yield from zip(np.diff(bounds).tolist(), np.diff(sums[bounds]).tolist(), strict=True)


_counters: dict[int, PieceCounter] = {}


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """doc_id, n_words and n_tokens under a unigram vocabulary of (piece, log-probability).

    Words are runs of anything but ASCII white space, each headed by the word mark.
    NULL and empty texts have no tokens. Rows that repeat a doc_id are counted one by one.
    """
    key = hash(tuple(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _counters:
            _counters[key] = PieceCounter(vocabulary)
        counter = _counters[key]
        for batch in batches:
            found = np.array(list(counter.count_texts(batch.column(1))), dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found[:, 0]), pa.array(found[:, 1])], names=["doc_id", "n_words", "n_tokens"]
            )

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(count, f"doc_id {rows.schema[0].dataType.simpleString()}, n_words long, n_tokens long")
