"""Benchmark decontamination: find short test items inside long documents.

Containment of an item in a document is the share of the item's distinct five-word shingles that
the document holds too. Items are partitioned by their number of shingles. Each keeps a MinHash
sketch: its smallest shingle hashes, as many as an item of the largest size in its partition can
lose below the threshold, plus one. A document that contains enough of an item therefore holds at
least one shingle of the sketch, whatever the document's length, so no match is missed. Documents
are not sketched: their shingles are looked up in the sketches, and every candidate is then
verified by exact containment over all shingles of the item.

Items are handled in blocks of at most ``block_shingles`` shingles. A block is small enough to send
to every task; a larger benchmark takes more passes over the documents, not more memory.

Words are compared in lower case (A-Z) and without ASCII punctuation. Defined cases: null texts and
texts or items under five words have no shingles and match nothing; rows without an id match
nothing; repeated items are reported under each id; a repeated (doc_id, item_id) is reported once,
with its highest containment.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fadewatch.llm.tables import map_batches, stored
from fadewatch.llm.words import split_words, text_of_windows, text_slices, window_hashes

SHINGLE, THRESHOLD, BLOCK_SHINGLES = 5, 0.8, 500_000


def _shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of consecutive texts, and the text of each."""
    words = split_words(data, offsets, lower=True, letters_only=True)
    text, whole = text_of_windows(words.first, size)
    return window_hashes(words.hashes, size)[whole], text[whole]


def _item_rows(size: int):
    def change(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, sets = batch["item_id"].to_numpy(), []
        for _, data, offsets in text_slices(batch["text"]):
            hashes, text = _shingles(data, offsets, size)
            cuts = np.searchsorted(text, np.arange(1, len(offsets) - 1))
            sets += [np.unique(own).view(np.int64) for own in np.split(hashes, cuts)]
        counts = [len(own) for own in sets]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(sets, pa.list_(pa.int64())), pa.array(counts, pa.int64())],
            ["item_id", "shingles", "n_shingles"],
        )

    return change


def sketch_size(n_shingles: int, threshold: float) -> int:
    """Smallest hashes to keep so that a document containing the item holds one of them."""
    largest = 1 << int(n_shingles - 1).bit_length()  # of the item's size partition: (largest / 2, largest]
    return min(n_shingles, int(largest * (1 - threshold) + 1e-9) + 1)


class _Block:
    """Items to search for at once, as sorted arrays."""

    def __init__(self, items: list[T.Row], threshold: float):
        self.ids = np.array([i.item_id for i in items], np.int64)
        self.sets = [np.sort(np.array(i.shingles, np.int64).view(np.uint64)) for i in items]
        sketches = [s[: sketch_size(len(s), threshold)] for s in self.sets]
        keys = np.concatenate(sketches)
        owner = np.repeat(np.arange(len(items)), [len(s) for s in sketches])
        order = np.argsort(keys, kind="stable")
        self.keys, self.owner = keys[order], owner[order]
        self.low = np.zeros(1 << 22, bool)
        self.low[self.keys & np.uint64((1 << 22) - 1)] = True

    def candidates(self, hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Distinct (text, item) pairs that share a sketched shingle."""
        near = np.flatnonzero(self.low[hashes & np.uint64((1 << 22) - 1)])
        begin, end = (np.searchsorted(self.keys, hashes[near], side) for side in ("left", "right"))
        times = end - begin
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        items = self.owner[np.repeat(begin, times) + within]
        return np.unique(np.stack([np.repeat(text[near], times), items]), axis=1).T


def _search(block, size: int, threshold: float):
    def change(batch: pa.RecordBatch) -> pa.RecordBatch:
        items, docs, found = block.value, batch["doc_id"].to_numpy(), []
        for row, data, offsets in text_slices(batch["text"]):
            hashes, text = _shingles(data, offsets, size)
            for t, i in items.candidates(hashes, text):
                own = hashes[slice(*np.searchsorted(text, (t, t + 1)))]
                share = float(np.isin(items.sets[i], own).mean())
                if share >= threshold - 1e-9:
                    found.append((int(docs[row + t]), int(items.ids[i]), share))
        columns = list(zip(*found, strict=True)) or [[], [], []]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        names = ["doc_id", "item_id", "containment"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return change


def _blocks(items: DataFrame, block_shingles: int):
    """Items in blocks of bounded size, small items first; only one block is held at a time."""
    held, total = [], 0
    for item in items.orderBy("n_shingles", "item_id").toLocalIterator():
        if held and total + item.n_shingles > block_shingles:
            yield held
            held, total = [], 0
        held.append(item)
        total += item.n_shingles
    if held:
        yield held


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = THRESHOLD,
    size: int = SHINGLE,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """(doc_id, item_id, containment) for each item of which a document holds at least threshold."""
    spark = docs.sparkSession
    texts = items.select("item_id", "text").where("item_id is not null")
    sets = stored(map_batches(texts, _item_rows(size), "item_id long, shingles array<long>, n_shingles long"), "items")
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    schema = "doc_id long, item_id long, containment double"
    found = [
        map_batches(texts, _search(spark.sparkContext.broadcast(_Block(held, threshold)), size, threshold), schema)
        for held in _blocks(sets.where("n_shingles > 0"), block_shingles)
    ]
    every = reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], schema)
    return every.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))
