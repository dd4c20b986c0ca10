"""Token counts of a unigram vocabulary: the number of pieces on the best path through a text.

Text is split before every space, and each part is tokenized by itself with its space as the character
"▁". An Aho-Corasick automaton finds all pieces of the vocabulary in one pass. The best path to each
place is the best sum of scores; among equal sums the piece that starts first wins, as in unigram
tokenizers. A character that no piece of its own covers costs 10 less than the worst score and counts as
its UTF-8 bytes. Only scores and counts are kept, not the pieces.

Each distinct part of a task's texts is solved once; all parts of a slice are solved together, place by
place.

Defined cases: null and empty texts have no tokens; a text is never cut, whatever its length.
"""

from __future__ import annotations

import os
from functools import cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from fadewatch.llm.tables import map_batches
from fadewatch.llm.words import hash_spans, text_slices

SPACE, UNKNOWN_COST, KNOWN_PARTS = "▁", 10.0, 1_000_000
Vocabulary = tuple[tuple[str, float], ...]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Pieces and scores of a SentencePiece model file, by default the one in the folder TOKENIZER_DIR.

    A model whose scores are whole numbers ranks its pieces and has no probabilities; they then get those
    of Zipf's law, the logarithm of 1 / (rank + 1) with ranks from 0.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    normal = [i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = np.array([model.get_score(i) for i in normal])
    if np.array_equal(scores, np.round(scores)):
        scores[np.argsort(-scores, kind="stable")] = -np.log1p(np.arange(len(scores)))
    return tuple((model.id_to_piece(i), float(s)) for i, s in zip(normal, scores, strict=True))


@cache
def _automaton(vocabulary: Vocabulary) -> tuple[ahocorasick.Automaton, np.ndarray, np.ndarray]:
    """Automaton with the number of each piece, and the pieces' lengths and scores."""
    found = ahocorasick.Automaton()
    for number, (piece, _) in enumerate(vocabulary):
        found.add_word(piece, number)
    found.make_automaton()
    return found, np.array([len(p) for p, _ in vocabulary]), np.array([s for _, s in vocabulary])


def count_parts(parts: list[str], vocabulary: Vocabulary) -> np.ndarray:
    """Number of pieces on the best path through each part; parts hold no spaces."""
    automaton, lengths, scores = _automaton(vocabulary)
    text = " " + " ".join(parts) + " "
    found = np.fromiter(chain.from_iterable(automaton.iter(text)), np.int64).reshape(-1, 2)
    end, start = found[:, 0] + 1, found[:, 0] + 1 - lengths[found[:, 1]]
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    alone = codes == 32
    alone[start[end - start == 1]] = True
    unknown = np.flatnonzero(~alone)
    width = 1 + (codes[unknown] > 0x7F).astype(np.int64) + (codes[unknown] > 0x7FF) + (codes[unknown] > 0xFFFF)
    start, end = np.append(start, unknown), np.append(end, unknown + 1)
    gain = np.append(scores[found[:, 1]], np.full(len(unknown), scores.min() - UNKNOWN_COST))
    pieces = np.append(np.ones(len(found), np.int64), width)

    spaces = np.flatnonzero(codes == 32)
    place = end - spaces[np.searchsorted(spaces, end - 1, "right") - 1]  # of the end within its part
    order = np.lexsort((start, end, place))
    start, end, gain, pieces, place = (a[order] for a in (start, end, gain, pieces, place))
    best, count = np.zeros(len(codes) + 1), np.zeros(len(codes) + 1, np.int64)
    levels = np.flatnonzero(np.diff(place, prepend=-1))
    for a, b in zip(levels, np.append(levels[1:], len(place)), strict=True):
        total = best[start[a:b]] + gain[a:b]
        ends = end[a:b]
        first = np.flatnonzero(np.diff(ends, prepend=-1))
        top = np.maximum.reduceat(total, first)
        hits = np.flatnonzero(total == np.repeat(top, np.diff(np.append(first, b - a))))
        hits = hits[np.diff(ends[hits], prepend=-1) != 0]
        best[ends[first]] = top
        count[ends[first]] = count[start[a:b][hits]] + pieces[a:b][hits]
    return count[spaces[1:]]


class _Counter:
    """Counts of parts that were met before, by their hash; forgotten when there are too many."""

    def __init__(self) -> None:
        self.hashes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def count(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
        hashes, first, place = np.unique(hash_spans(data, start, end), return_index=True, return_inverse=True)
        new = ~np.isin(hashes, self.hashes, assume_unique=True)
        if new.any():
            raw = data.tobytes()
            parts = [SPACE + raw[start[i] : end[i]].decode() for i in first[new]]
            if len(self.hashes) > KNOWN_PARTS:
                self.__init__()
                return self.count(data, start, end, vocabulary)
            every = np.append(self.hashes, hashes[new])
            order = np.argsort(every)
            self.hashes, self.counts = every[order], np.append(self.counts, count_parts(parts, vocabulary))[order]
        return self.counts[np.searchsorted(self.hashes, hashes)][place]


def _parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each part without its space, and the text of each part.

    A space starts a part and ends the one before it; a text that does not start with a space starts
    a part too.
    """
    spaces, filled = np.flatnonzero(data == 32), np.flatnonzero(np.diff(offsets) > 0)
    begins = offsets[filled]
    bare = data[begins] != 32
    start = np.append(spaces + 1, begins[bare])
    text = np.append(np.searchsorted(offsets, spaces, "right") - 1, filled[bare])
    order = np.lexsort((start, text))
    end = np.sort(np.append(np.setdiff1d(spaces, begins, assume_unique=True), offsets[filled + 1]))
    return start[order], end, text[order]


def token_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per row of docs: doc_id and n_tokens of the whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    known = _Counter()

    def change(batch: pa.RecordBatch) -> pa.RecordBatch:
        totals = np.zeros(batch.num_rows, np.int64)
        for row, data, offsets in text_slices(batch["text"]):
            start, end, text = _parts(data, offsets)
            if len(start):
                counts = known.count(data, start, end, shared.value)
                totals[row : row + len(offsets) - 1] += np.bincount(text, counts, len(offsets) - 1).astype(np.int64)
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(totals)], ["doc_id", "n_tokens"])

    return map_batches(docs.select("doc_id", "text"), change, "doc_id long, n_tokens long")
