"""Interpolated modified Kneser-Ney model of word sequences, counted by Spark and memory-mapped by its workers.

Tokens are the words of a text (A-Z in lower case) and one end of text, which also stands before the
first word. Single words are counted first and numbered so that frequent ones get small numbers. Tasks
then count sequences of ``order`` word numbers in sorted blocks, one per range of their hashes; a second
step merges each range, writes its sorted hashes and counts, and passes on what they say about sequences
one token shorter, which are merged the same way, down to single words. A range holds about
``range_bytes`` of text however large the corpus is, and hashed sequences spread evenly, so frequent words
make no large task. Word numbers and counts are mostly small, so blocks take a few bytes a sequence.

The files lie in a folder that the driver and all executors see under one path. Files are replaced
as a whole, so a task that runs twice leaves them as they were. To score texts, workers map the files
and look up each distinct sequence of a slice once, in ascending order. A range of one length is one file,
which is closed once it is mapped: a large model has more ranges than a process may have open files.

Words are told apart by 64-bit hashes. Of a sequence's hash the files keep 32 bits beyond those that its place
tells, so an unknown sequence passes for a known one about once in 2**28 times.

Defined cases: a null text counts as empty and consists of its end; a row without a doc_id is scored like any
other; without any training text every probability is 1.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from functools import cache, lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadewatch.llm.tables import map_batches
from fadewatch.llm.words import mix, split_words, text_slices
from fadewatch.session import work_path

ORDER, RANGE_BYTES, BLOCK_TOKENS, IN_PLACE = 3, 16 << 20, 1_000_000, 16
MAPPED = 30_000  # files that a process maps at a time; Linux allows 65,530
END, UNKNOWN = np.uint64(1), np.iinfo(np.uint64).max
AFTER = ("total", "once", "twice", "often")  # what follows: sum of counts, and how many have a count of 1, 2 and more
FIELDS = ("before", *AFTER)  # before: distinct tokens that stand before a sequence


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of consecutive texts, as hashes, and where texts start."""
    words = split_words(data, offsets, lower=True)
    texts = len(offsets) - 1
    tokens = np.full(len(words.hashes) + texts, END)
    place = np.arange(len(words.hashes)) + np.repeat(np.arange(texts), np.diff(words.first))
    tokens[place] = np.maximum(words.hashes, END + np.uint64(1))
    return tokens, words.first[:-1] + np.arange(texts)


def _token_blocks(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokens of consecutive texts and where texts start, size tokens or a little more at a time.

    Looking tokens up costs something for each range, so a large model is asked seldom for many.
    """
    held, starts, total = [], [], 0
    for _, data, offsets in text_slices(column):
        tokens, first = _tokens(data, offsets)
        held.append(tokens)
        starts.append(first + total)
        total += len(tokens)
        if total >= size:
            yield np.concatenate(held), np.concatenate(starts)
            held, starts, total = [], [], 0
    if total:
        yield np.concatenate(held), np.concatenate(starts)


def _sequences(tokens: np.ndarray, first: np.ndarray, order: int) -> np.ndarray:
    """A column for each token: the order - 1 tokens before it and itself. Texts end with the same token."""
    within = np.arange(len(tokens)) - np.repeat(first, np.diff(np.append(first, len(tokens))))
    return np.stack([np.where(within >= back, np.roll(tokens, back), tokens[-1]) for back in range(order - 1, -1, -1)])


def _hashes(sequences: np.ndarray) -> np.ndarray:
    """Hash of each column."""
    out = np.zeros(sequences.shape[1], np.uint64)
    for row in sequences:
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + row.astype(np.uint64))
    return out


def _narrow(values: np.ndarray) -> np.ndarray:
    """The same numbers in as few bytes as the largest needs."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _pack(values: np.ndarray) -> bytes:
    """Numbers, compressed with the first bytes of all of them together, then the second ones."""
    narrow = _narrow(values)
    places = narrow.view(np.uint8).reshape(-1, narrow.itemsize).T
    return bytes([narrow.itemsize]) + zstd.ZstdCompressor(level=1).compress(places.tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    width = packed[0]
    places = np.frombuffer(zstd.ZstdDecompressor().decompress(packed[1:]), np.uint8).reshape(width, -1)
    return np.ascontiguousarray(places.T).view(f"<u{width}").ravel()


def _ranges(hashes: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The non-empty ranges of sorted 64-bit hashes by their first bits."""
    if bits == 0:
        yield 0, slice(0, len(hashes))
        return
    cuts = np.searchsorted(hashes, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    for k, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(hashes)], strict=True)):
        if a < b:
            yield k, slice(a, b)


def _merge(hashes: np.ndarray, columns: np.ndarray, fields: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Ascending distinct hashes, their columns, and the sums of their fields."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
    sums = [np.add.reduceat(f[order], first, dtype=np.int64) if len(first) else f for f in fields]
    return hashes[first], columns[:, order[first]], sums


def _rows(hashes: np.ndarray, columns: np.ndarray, fields: dict[str, np.ndarray], names: tuple[str, ...], bits: int) -> pa.Table:
    """One row per range of ascending hashes, with its columns and fields; fields that are not given are null.

    Columns are sorted, and the first one is kept as differences, so that equal words take little room.
    """
    rows = []
    for k, own in _ranges(hashes, bits):
        part = columns[:, own].astype(np.uint64)
        order = np.argsort(part[0] if len(part) == 1 else (part[0] << np.uint64(32)) ^ part[1])
        part = part[:, order]
        words = [_pack(np.diff(part[0], prepend=np.uint64(0))), *map(_pack, part[1:])]
        rows.append((k, words, *(_pack(fields[f][own][order]) if f in fields else None for f in names)))
    values = list(zip(*rows, strict=True)) or [()] * (2 + len(names))
    kinds = [pa.int32(), pa.list_(pa.binary())] + [pa.binary()] * len(names)
    return pa.table([pa.array(c, k) for c, k in zip(values, kinds, strict=True)], ["part", "words", *names])


def _schema(names: tuple[str, ...]) -> str:
    return "part int, words array<binary>, " + ", ".join(f"{name} binary" for name in names)


def _read(blocks: pa.Table, names: tuple[str, ...]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Columns and fields of all rows of a range."""
    columns = []
    for words in blocks["words"]:
        first, *others = (_unpack(w) for w in words.as_py())
        columns.append(np.stack([_narrow(np.cumsum(first, dtype=np.uint64)), *others]))
    fields = [
        np.concatenate([_unpack(f.as_py()) if f.is_valid else np.zeros(c.shape[1], np.uint8) for f, c in zip(blocks[name], columns, strict=True)])
        for name in names
    ]
    return np.concatenate(columns, axis=1), fields


def _count(bits: int, order: int, folder: str | None = None):
    """Count sequences of word numbers from the folder, or single words by their hashes if none is given."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, uses, total = [], [], 0

        def merged() -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
            columns = np.concatenate(held, axis=1)
            return _merge(_hashes(columns) if folder else columns[0], columns, [np.concatenate(uses)])

        for batch in batches:
            for tokens, first in _token_blocks(batch["text"], BLOCK_TOKENS // 2):
                if folder:
                    (numbers,) = _look_up(f"{folder}/word", bits, tokens, ("number",), UNKNOWN)
                    held.append(_narrow(_sequences(numbers, first, order)))
                else:
                    held.append(tokens[None])
                uses.append(np.ones(len(tokens), np.uint8))
                total += len(tokens)
                if total >= BLOCK_TOKENS:
                    hashes, columns, sums = merged()
                    held, uses, total = [columns], sums, len(hashes)
                    if total > BLOCK_TOKENS // 2:
                        yield from _rows(hashes, columns, {"uses": sums[0]}, ("uses",), bits).to_batches()
                        held, uses, total = [], [], 0
        if total:
            hashes, columns, sums = merged()
            yield from _rows(hashes, columns, {"uses": sums[0]}, ("uses",), bits).to_batches()

    return run


def _save(path: str, arrays: dict[str, np.ndarray]) -> None:
    """Write arrays to one file, which appears whole."""
    folder, name = os.path.split(path)
    os.makedirs(folder, exist_ok=True)
    columns = [pa.LargeListArray.from_arrays([0, len(values)], pa.array(values)) for values in arrays.values()]
    batch = pa.RecordBatch.from_arrays(columns, list(arrays))
    made = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with pa.OSFile(made, "wb") as file, pa.ipc.new_file(file, batch.schema) as out:
        out.write_batch(batch)
    os.replace(made, path)


def _place(hashes: np.ndarray, bits: int, more: int, whole: bool) -> tuple[np.ndarray, np.ndarray]:
    """Where hashes of one range stand by the bits that follow the first ones, and what tells them apart there."""
    rest = hashes << np.uint64(bits)
    return rest >> np.uint64(64 - more), hashes if whole else (rest << np.uint64(more) >> np.uint64(32)).astype(np.uint32)


def _save_range(
    path: str, bits: int, hashes: np.ndarray, fields: dict[str, np.ndarray], whole: bool = False, **more_arrays: np.ndarray
) -> None:
    """Save a range of ascending hashes with their fields; equal fields are saved once if that takes less room."""
    more = (len(hashes) // IN_PLACE).bit_length()
    place, rest = _place(hashes, bits, more, whole)
    arrays = {"first": np.searchsorted(place, np.arange((1 << more) + 1, dtype=np.uint64)), "rest": rest}
    _, one, kind = np.unique(_hashes(np.stack(list(fields.values()))), return_index=True, return_inverse=True)
    if 2 * len(one) < len(hashes):
        arrays["kind"], fields = _narrow(kind), {f: v[one] for f, v in fields.items()}
    arrays |= {f: _narrow(v) for f, v in fields.items()}
    _save(path, arrays | {"first": _narrow(arrays["first"])} | more_arrays)


def _number_words(folder: str, bits: int):
    """Save a range of the words with their counts and numbers, the most frequent first."""

    def run(blocks: pa.Table) -> pa.Table:
        part = blocks["part"][0].as_py()
        columns, (uses,) = _read(blocks, ("uses",))
        hashes, _, (uses,) = _merge(columns[0].astype(np.uint64), columns, [uses])
        numbers = np.empty(len(hashes), np.uint64)
        numbers[np.argsort(-uses, kind="stable")] = np.arange(len(hashes), dtype=np.uint64) << np.uint64(bits) | np.uint64(part)
        _save_range(f"{folder}/word-{part}.arrow", bits, hashes, {"number": numbers, "uses": uses}, whole=True)
        return pa.table({"tokens": [int(uses.sum())], "words": [len(hashes)]})

    return run


def _merge_blocks(folder: str, length: int, order: int, bits: int):
    """Save a range of the sequences of one length, and pass on what they say about shorter ones."""
    names = ("uses",) if length == order else FIELDS

    def run(blocks: pa.Table) -> pa.Table:
        columns, fields = _read(blocks, names)
        hashes, columns, fields = _merge(_hashes(columns), columns, fields)
        kept, counts = dict(zip(names, fields, strict=True)), fields[0]
        ends = np.bincount(np.minimum(counts, 5), minlength=6)[1:]  # how many counts are 1, 2, 3, 4 and more
        part = blocks["part"][0].as_py()
        _save_range(f"{folder}/{length}-{part}.arrow", bits, hashes, kept, ends=ends)
        if length == 1:
            return pa.table({"pairs": [int(counts.sum())]})
        seen = counts > 0  # others only stand before a first word
        columns, counts = columns[:, seen], counts[seen]
        after = [counts, *(part.astype(np.uint8) for part in (counts == 1, counts == 2, counts > 2))]
        found = []
        for shorter, given, sums in ((columns[1:], ("before",), [np.ones(len(counts), np.uint8)]), (columns[:-1], AFTER, after)):
            own, shorter, sums = _merge(_hashes(shorter), shorter, sums)
            found.append(_rows(own, shorter, dict(zip(given, sums, strict=True)), FIELDS, bits))
        return pa.concat_tables(found)

    return run


def _counts_of_counts(df: DataFrame, folder: str, order: int, bits: int) -> list[list[int]]:
    """Per length, how many sequences have a count of 1, 2, 3, 4 and more; ranges are read by tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in batch["id"].to_pylist():
                for length in range(1, order + 1):
                    if found := _mapped(f"{folder}/{length}-{k}.arrow"):
                        yield pa.RecordBatch.from_pydict({"length": [length], "ends": [found["ends"]]})

    ends = df.sparkSession.range(1 << bits).mapInArrow(run, "length long, ends array<long>")
    sums = ends.groupBy("length").agg(F.array(*(F.sum(F.col("ends")[k]) for k in range(5))).alias("ends"))
    found = {r.length: r.ends for r in sums.collect()}
    return [found.get(length, [0] * 5) for length in range(1, order + 1)]


def _shared_folder(df: DataFrame) -> str:
    """A new folder for the model under the shared work folder, as a path that processes can open."""
    url = urlparse(work_path(df.sparkSession, "language-model"))
    if url.scheme not in ("", "file"):
        raise ValueError(f"a memory-mapped model needs a mounted folder that all nodes share, not {url.scheme}://")
    return url.path


def _discounts(ends: list[int]) -> list[float]:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and more, kept between 0 and the count."""
    n1, n2, n3, n4, _ = (float(n) for n in ends)
    y = n1 / (n1 + 2 * n2) if n1 else 0.0
    raw = [k - (k + 1) * y * after / at if at else k * 0.5 for k, at, after in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return [0.0, *(min(max(d, 0.05 * k), 0.95 * k) for k, d in enumerate(raw, 1))]


def train(docs: DataFrame, folder: str | None = None, range_bytes: int = RANGE_BYTES, order: int = ORDER) -> str:
    """Count docs.text and return the folder that holds the model; folder must be new and seen by all executors.

    A token's probability depends on the order - 1 tokens before it; order is at least 2.
    """
    if order < 2:
        raise ValueError(f"order must be at least 2, not {order}")
    folder = folder or _shared_folder(docs)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = int(max(0, size - 1) // range_bytes).bit_length()
    os.makedirs(folder, exist_ok=True)

    def total(df: DataFrame, *names: str) -> dict[str, int]:
        return df.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names)).first().asDict()

    words = docs.select("text").mapInArrow(_count(bits, 1), _schema(("uses",)))
    facts = total(words.groupBy("part").applyInArrow(_number_words(folder, bits), "tokens long, words long"), "tokens", "words")
    merged = docs.select("text").mapInArrow(_count(bits, order, folder), _schema(("uses",)))
    for length in range(order, 0, -1):
        schema = _schema(FIELDS) if length > 1 else "pairs long"
        merged = merged.groupBy("part").applyInArrow(_merge_blocks(folder, length, order, bits), schema)
    facts |= total(merged, "pairs") | {"bits": bits, "order": order}
    ends = _counts_of_counts(docs, folder, order, bits)
    facts["discounts"] = [_discounts(found) for found in ends]
    n1, n2, *more = ends[0]
    facts["word_mass"] = float(np.dot(facts["discounts"][0][1:], (n1, n2, sum(more)))) / facts["pairs"] if facts["pairs"] else 1.0
    with open(f"{folder}/model.json", "w") as file:
        json.dump(facts, file)
    return folder


@lru_cache(MAPPED)
def _mapped(path: str) -> dict[str, np.ndarray]:
    """The arrays of a saved file, mapped; none if there is no such file."""
    if not os.path.exists(path):
        return {}
    with pa.memory_map(path) as file:  # what was read stays mapped after the file is closed
        batch = pa.ipc.open_file(file).get_batch(0)
    return {name: column.values.to_numpy() for name, column in zip(batch.schema.names, batch.columns, strict=True)}


def _look_up(start: str, bits: int, hashes: np.ndarray, fields: tuple[str, ...], missing: int = 0) -> list[np.ndarray]:
    """Fields of each hash from the files whose paths begin with start; missing where a hash is unknown."""
    hashes, place = np.unique(hashes, return_inverse=True)
    out = [np.full(len(hashes), missing, np.uint64) for _ in fields]
    for k, own in _ranges(hashes, bits):
        if not (saved := _mapped(f"{start}-{k}.arrow")):
            continue
        first, rest = saved["first"], saved["rest"]
        at, wanted = _place(hashes[own], bits, (len(first) - 1).bit_length() - 1, rest.dtype == np.uint64)
        low, end = first[at].astype(np.int64), first[at + np.uint64(1)].astype(np.int64)
        high = end
        while (searched := low < high).any():  # binary search of all at once, each in its own place
            middle = (low + high) // 2
            under = searched & (rest[np.minimum(middle, len(rest) - 1)] < wanted)
            low, high = np.where(under, middle + 1, low), np.where(searched & ~under, middle, high)
        hit = np.flatnonzero((low < end) & (rest[np.minimum(low, len(rest) - 1)] == wanted))
        row = saved["kind"][low[hit]] if "kind" in saved else low[hit]
        for values, field in zip(out, fields, strict=True):
            values[own][hit] = saved[field][row]
    return [values[place] for values in out]


class Model:
    """A trained model, mapped from its folder."""

    def __init__(self, folder: str):
        with open(f"{folder}/model.json") as file:
            self.facts = json.load(file)
        self.folder, self.bits = folder, self.facts["bits"]
        self.order, self.cuts = self.facts["order"], np.array(self.facts["discounts"])

    def words(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and count in training of each token; an unknown one has the number UNKNOWN."""
        numbers, uses = _look_up(f"{self.folder}/word", self.bits, tokens, ("number", "uses"), UNKNOWN)
        return numbers, np.where(numbers == UNKNOWN, 0, uses).astype(np.int64)

    def log10(self, sequences: np.ndarray) -> np.ndarray:
        """Log10 probability of the last token of each column of word numbers, after those before it."""
        (ahead,) = self._find(sequences[-1:], ("before",))
        p = (ahead - self._cut(1, ahead)) / max(1, self.facts["pairs"]) + self.facts["word_mass"] / (self.facts["words"] + 1)
        for length in range(2, len(sequences) + 1):
            total, *after = self._find(sequences[-length:-1], AFTER)
            (count,) = self._find(sequences[-length:], ("uses" if length == self.order else "before",))
            left = np.stack(after, 1) @ self.cuts[length - 1][1:]
            p = np.where(total > 0, (count - self._cut(length, count) + left * p) / np.maximum(total, 1), p)
        return np.log10(p)

    def _find(self, sequences: np.ndarray, fields: tuple[str, ...]) -> list[np.ndarray]:
        return _look_up(f"{self.folder}/{len(sequences)}", self.bits, _hashes(sequences), fields)

    def _cut(self, length: int, counts: np.ndarray) -> np.ndarray:
        return self.cuts[length - 1][np.minimum(counts, 3).astype(int)]


@cache
def _model(folder: str) -> Model:
    return Model(folder)


def score_texts(docs: DataFrame, folder: str) -> DataFrame:
    """Per row of docs: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    score is the model's log10 probability of the text; base_score that of single words with one
    added to every count.
    """

    def change(batch: pa.RecordBatch) -> pa.RecordBatch:
        model, rows = _model(folder), []
        facts = model.facts
        for tokens, first in _token_blocks(batch["text"], BLOCK_TOKENS):
            numbers, count = model.words(tokens)
            score = model.log10(_sequences(numbers, first, model.order))
            base = np.log10((count + 1) / (facts["tokens"] + facts["words"] + 1))
            lengths = np.diff(np.append(first, len(tokens)))
            rows.append([lengths, *(np.add.reduceat(v, first) for v in ((count > 0).astype(np.int64), base, score))])
        n_tokens, n_known, base, score = (np.concatenate(c) for c in zip(*rows, strict=True))
        total = np.full(len(n_tokens), facts["tokens"])
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], *map(pa.array, (n_tokens, n_known, total, base, score))],
            ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return map_batches(docs.select("doc_id", "text"), change, schema)
