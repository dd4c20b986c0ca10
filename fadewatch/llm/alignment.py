"""Alignment of two tokenizers over a corpus: where their tokens end together, and which tokens meet there.

The first tokenizer is a byte-level BPE file, the second a SentencePiece model. A text, with a space in
front, is encoded by both. The byte offsets at which a token of each ends cut the text into groups, and the
two tokens that end a group are linked.

A stored table keeps the tokens of each text. The distinct linked pairs get numbers from a minimal perfect
hash, every task counts its links in one dense vector in the order of those numbers, and the vectors are
summed as a tree. A second pass aligns the stored tokens again and looks up the counts; a pair's key is
compared first, so a pair that was never counted has a count of 0. Of two linked tokens the shorter is the
end of the longer, so there are never more pairs than the vocabularies have bytes, whatever the corpus:
that bounds the vectors, and all that reaches the driver and the workers.

Defined cases: null and empty texts have no tokens, nor has a text that the tokens of either side do not
spell exactly (a tokenizer may change characters). Repeated rows count as often as they occur.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fadewatch.llm.perfect_hash import PerfectHash
from fadewatch.llm.sums import sum_over_tasks
from fadewatch.llm.tables import map_batches, stored

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_BLANK = re.compile(r"\s{500}")
ROWS = 64  # texts that are aligned together
HELD_KEYS = 1_000_000  # linked pairs that a task holds before it looks for repeated ones


@dataclass(frozen=True)
class Files:
    """The contents of both tokenizer files, which tasks get with their code."""

    byte_bpe: bytes
    pieces: bytes


def load_files(folder: str | None = None, byte_bpe: str = "byte_bpe_50k.json", pieces: str = "piece_bpe_32k.model") -> Files:
    """Both files of a folder, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    contents = []
    for name in (byte_bpe, pieces):
        with open(os.path.join(folder, name), "rb") as file:
            contents.append(file.read())
    return Files(*contents)


def _byte_of_character() -> dict[str, int]:
    """Byte-level BPE writes bytes as characters: printable ones as themselves, the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """Both tokenizers, with the bytes of every token by its id."""

    def __init__(self, files: Files):
        self.files, letters = files, _byte_of_character()
        settings = json.loads(files.byte_bpe)
        special = {t["content"] for t in settings["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in settings["model"]["vocab"].items() if t not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
        pieces = [self.second.id_to_piece(i) for i in range(len(self.second))]
        self.pieces = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        first = np.zeros(max(ranks.values()) + 1, np.int64)
        first[list(ranks.values())] = [len(token) for token in ranks]
        self.lengths = (first, np.array([len(p) for p in self.pieces]))
        self.kinds = tuple(np.min_scalar_type(len(side)).newbyteorder("<") for side in self.lengths)

    @cached_property
    def exact(self) -> Tokenizer:
        """The first tokenizer's own library: slower, but it takes texts of blanks of any length."""
        found = Tokenizer.from_str(self.files.byte_bpe.decode())
        found.encode_special_tokens = True
        return found

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """Packed ids of both sides; none if the second side does not spell the text, which the first always does."""
        spelled, second = " " + text, self.second.encode(text)
        if not text or b"".join([self.pieces[i] for i in second]) != spelled.encode():
            return b"", b""
        if LONG_BLANK.search(text):  # the fast encoder's pattern overflows on them
            first = self.exact.encode(spelled, add_special_tokens=False).ids
        else:
            first = self.fast.encode_ordinary(spelled)
        return np.array(first, self.kinds[0]).tobytes(), np.array(second, self.kinds[1]).tobytes()


@cache
def _tokenizers(files: Files) -> Tokenizers:
    return Tokenizers(files)


def encode_texts(docs: DataFrame, files: Files) -> DataFrame:
    """Per row of docs: doc_id, and the packed token ids of docs.text by both tokenizers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(files)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                sides = zip(*[both.encode(text.as_py() or "") for text in part["text"]], strict=True)
                yield pa.record_batch([part["doc_id"], *(pa.array(s, pa.binary()) for s in sides)], ["doc_id", "first_ids", "second_ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, first_ids binary, second_ids binary")


@dataclass
class Aligned:
    """The tokens of consecutive texts by side, which of them end a group, and the number of tokens in each text."""

    ids: list[np.ndarray]
    ends: list[np.ndarray]
    sizes: list[np.ndarray]

    def keys(self) -> np.ndarray:
        """The linked pairs in order, one for each group, as single numbers."""
        first, second = (ids[ends].astype(np.uint64) for ids, ends in zip(self.ids, self.ends, strict=True))
        return first << np.uint64(32) | second


def _align(batch: pa.RecordBatch, both: Tokenizers) -> Iterator[tuple[pa.RecordBatch, Aligned]]:
    """Align a few texts at a time; both sides of a text spell the same bytes, so offsets run on across texts."""
    for at in range(0, batch.num_rows, ROWS):
        part = batch.slice(at, ROWS)
        raw = [[v.as_buffer() for v in part[side]] for side in ("first_ids", "second_ids")]
        ids = [np.frombuffer(b"".join(texts), kind) for kind, texts in zip(both.kinds, raw, strict=True)]
        stops = [np.cumsum(known[i]) for known, i in zip(both.lengths, ids, strict=True)]
        total = int(stops[0][-1]) if len(stops[0]) else 0
        marks = np.zeros((2, total + 1), bool)
        for mark, stop in zip(marks, stops, strict=True):
            mark[stop] = True
        sizes = [np.array([len(b) // kind.itemsize for b in texts]) for kind, texts in zip(both.kinds, raw, strict=True)]
        yield part, Aligned(ids, [marks[1 - k][stops[k]] for k in (0, 1)], sizes)


@dataclass
class PairCounts:
    """How often each pair of tokens is linked in the corpus, and whether no pair of its second token is linked more often."""

    hash: PerfectHash
    keys: np.ndarray
    counts: np.ndarray
    best: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count of each pair, and whether it is a best one."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = self.hash.numbers(keys)
        known = self.keys[at] == keys
        return np.where(known, self.counts[at], 0), known & self.best[at]


def count_pairs(encoded: DataFrame, files: Files) -> PairCounts:
    """Count the linked pairs of all encoded texts."""
    sides = encoded.select("first_ids", "second_ids")

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.uint64)]
        for batch in batches:
            for _, aligned in _align(batch, _tokenizers(files)):
                held.append(aligned.keys())
                if sum(map(len, held)) > HELD_KEYS:
                    held = [np.unique(np.concatenate(held))]
        yield pa.record_batch([pa.array(np.unique(np.concatenate(held)).astype(np.int64))], ["pair"])

    pairs = sides.mapInArrow(distinct, "pair long").distinct().toArrow()["pair"].to_numpy().astype(np.uint64)
    numbered = PerfectHash(pairs)
    keys = np.zeros(len(pairs), np.uint64)
    keys[numbered.numbers(pairs)] = pairs

    def count(batch: pa.RecordBatch) -> np.ndarray:
        return sum(np.bincount(numbered.numbers(a.keys()), minlength=len(keys)) for _, a in _align(batch, _tokenizers(files)))

    counts = sum_over_tasks(sides, len(keys), count).astype(np.int64)
    second = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    most = np.zeros(int(second.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, second, counts)
    return PairCounts(numbered, keys, counts, counts == most[second])


def _group_text(ids: list[np.ndarray], ends: list[np.ndarray]) -> str:
    """The groups of one text as "a1,a2|b1;a3|b2,b3": ids of the first side, then of the second."""
    group = [np.cumsum(e) - e for e in ends]
    through = [np.append(0, np.flatnonzero(e) + 1) for e in ends]
    written = np.empty(len(ids[0]) + len(ids[1]), object)
    for k, mark in ((0, "|"), (1, ";")):
        place = np.arange(len(ids[k])) + through[1 - k][group[k] + k]
        written[place] = _decimals(int(ids[k].max(initial=0)).bit_length(), ",")[ids[k]]
        last = ends[k]
        written[place[last]] = _decimals(int(ids[k].max(initial=0)).bit_length(), mark)[ids[k][last]]
    return "".join(written.tolist())[:-1]


@cache
def _decimals(bits: int, mark: str) -> np.ndarray:
    """All numbers of so many bits as text, each followed by mark."""
    return np.array([f"{i}{mark}" for i in range(1 << bits)], object)


def score_alignment(encoded: DataFrame, files: Files, pairs: PairCounts) -> DataFrame:
    """Per encoded text: its tokens by side, groups and links, and how common its links are in the corpus.

    n_best counts the links whose pair is one of the commonest of its second token; count_sum adds the
    counts of all links; groups_sha256 is the hash of the groups' ids, empty for a text without tokens.
    """

    def change(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for part, a in _align(batch, _tokenizers(files)):
            counts, best = pairs.look_up(a.keys())
            stop = [np.cumsum(size) for size in a.sizes]
            start = [s - size for s, size in zip(stop, a.sizes, strict=True)]
            before = np.append(0, np.cumsum(a.ends[0]))
            first, last = before[start[0]], before[stop[0]]
            sums = [np.append(0, np.cumsum(v, dtype=np.int64)) for v in (best, counts)]
            texts = []
            for i in range(part.num_rows):
                own = [slice(start[k][i], stop[k][i]) for k in (0, 1)]
                text = _group_text([a.ids[k][own[k]] for k in (0, 1)], [a.ends[k][own[k]] for k in (0, 1)]) if a.sizes[0][i] else None
                texts.append("" if text is None else hashlib.sha256(text.encode()).hexdigest())
            numbers = [*a.sizes, last - first, last - first, *(s[last] - s[first] for s in sums)]
            out.append(pa.record_batch([part["doc_id"], *map(pa.array, numbers), pa.array(texts)], names))
        return pa.Table.from_batches(out).combine_chunks().to_batches()[0]

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return map_batches(encoded, change, ", ".join(f"{n} long" for n in names[:-1]) + ", groups_sha256 string")


def align_tokenizers(docs: DataFrame, files: Files) -> DataFrame:
    """Encode docs.text by both tokenizers, count the linked pairs and describe every text's alignment."""
    encoded = stored(encode_texts(docs, files), "encoded-texts")
    return score_alignment(encoded, files, count_pairs(encoded, files))
