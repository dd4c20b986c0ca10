"""Exact substring deduplication: cut passages that an earlier document already holds.

Every run of ``width`` words is a window with a Rabin-Karp hash. A window that also starts in a
document with a smaller doc_id is a repeat, and every word that a repeat covers is removed, so
overlapping repeats merge into maximal intervals.

Most windows of a corpus occur once. To keep those out of the shuffle, each window is first
reduced to its anchor: the smallest hash among its ``gram``-word runs. Equal windows have equal
anchors, and neighbouring windows mostly share one, so a few anchors stand for a whole text. Only
windows whose anchor occurs in two documents can repeat; only their hashes are counted. Nothing is
lost, because the anchor depends on the words of the window alone. The three steps that need whole
texts share one exchange of them.

Hashes have 64 bits: among n windows a single one is taken for a repeat by mistake with
probability n / 2**64.

Defined cases: a null text has no words; texts shorter than a window stay whole; a row without a
doc_id stays whole and counts for no other; rows that share a doc_id are no repeats of each other;
columns of the input that are named like a result column are replaced.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadewatch.llm.tables import join_groups, map_batches, stored
from fadewatch.llm.words import Words, split_words, text_of_windows, text_slices, window_hashes

WIDTH, GRAM = 50, 10
RESULTS = ("n_words", "n_removed", "kept_sha256")


def _sliding_min(values: np.ndarray, span: int) -> np.ndarray:
    """Minimum of every run of span values."""
    reach = 1
    while reach * 2 <= span:
        values, reach = np.minimum(values[:-reach], values[reach:]), reach * 2
    return np.minimum(values[: len(values) - (span - reach)], values[span - reach :])


def _anchors(words: Words, width: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the windows that lie in one text: start, text and anchor."""
    if len(words.hashes) < width:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    text, whole = text_of_windows(words.first, width)
    anchor = _sliding_min(window_hashes(words.hashes, gram), width - gram + 1)
    return np.flatnonzero(whole), text[whole], anchor[whole]


def _anchor_rows(width: int, gram: int):
    def change(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, found = batch["doc_id"].to_numpy(), [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for row, data, offsets in text_slices(batch["text"]):
            _, text, anchor = _anchors(split_words(data, offsets), width, gram)
            new = np.ones(len(text), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
            found.append((anchor[new], ids[row + text[new]]))
        anchor, doc = map(np.concatenate, zip(*found, strict=True))
        return pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(doc)], ["anchor", "doc_id"])

    return change


def _window_rows(width: int, gram: int):
    def change(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        batch = batch.filter(batch["anchors"].is_valid())
        if not batch.num_rows:
            return None
        ids, found = batch["doc_id"].to_numpy(), []
        for row, data, offsets in text_slices(batch["text"]):
            words = split_words(data, offsets)
            start, text, anchor = _anchors(words, width, gram)
            window = window_hashes(words.hashes, width)
            for i in range(len(offsets) - 1):
                own = slice(*np.searchsorted(text, (i, i + 1)))
                shared = np.isin(anchor[own], batch["anchors"][row + i].values.to_numpy().view(np.uint64))
                hashes = np.unique(window[start[own][shared]])
                found.append((hashes, np.full(len(hashes), ids[row + i])))
        window, doc = map(np.concatenate, zip(*found, strict=True))
        return pa.RecordBatch.from_arrays([pa.array(window.view(np.int64)), pa.array(doc)], ["window", "doc_id"])

    return change


def _in_several(rows: DataFrame, key: str) -> DataFrame:
    """Keys that occur in more than one document, each with its first document."""
    ends = rows.groupBy(key).agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    return ends.where("first_doc < last_doc").select(key, "first_doc")


def repeated_windows(docs: DataFrame, width: int = WIDTH, gram: int = GRAM) -> DataFrame:
    """Per document with repeats: doc_id and the hashes of its windows that start in an earlier document too."""
    gram = min(gram, width)
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    anchors = stored(map_batches(texts, _anchor_rows(width, gram), "anchor long, doc_id long"), "anchors")
    shared = join_groups(anchors, _in_several(anchors, "anchor"), "anchor")
    shared = shared.groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    with_anchors = docs.join(shared.withColumnRenamed("doc_id", "of_doc"), F.col("doc_id") == F.col("of_doc"), "left")
    windows = map_batches(
        with_anchors.select("doc_id", "text", "anchors"), _window_rows(width, gram), "window long, doc_id long"
    )
    later = join_groups(windows, _in_several(windows, "window"), "window").where("doc_id > first_doc")
    return later.groupBy("doc_id").agg(F.collect_set("window").alias("repeats"))


def _cut(width: int):
    def change(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, counts, removed, digests = [], [], [], []
        for text, repeats in zip(batch["text"], batch["repeats"], strict=True):
            raw = text.as_py()
            whole = (raw or "").encode()
            kept = whole.split()
            counts.append(len(kept))
            if repeats.is_valid and len(kept) >= width:
                words = split_words(np.frombuffer(whole, np.uint8), np.array([0, len(whole)]))
                hit = np.isin(window_hashes(words.hashes, width), repeats.values.to_numpy().view(np.uint64))
                edges = np.zeros(len(kept) + 1, np.int64)
                np.add.at(edges, np.flatnonzero(hit), 1)
                np.add.at(edges, np.flatnonzero(hit) + width, -1)
                stays = np.cumsum(edges[:-1]) == 0
                kept = [kept[i] for i in np.flatnonzero(stays)]
                # a removed word goes with the white space up to the next word
                turns = np.flatnonzero(np.diff(stays.astype(np.int8), prepend=0))
                at = [*np.where(turns == 0, 0, words.start[turns]), len(whole)]
                raw = b"".join(whole[at[i] : at[i + 1]] for i in range(0, len(turns), 2)).decode()
            texts.append(raw)
            removed.append(counts[-1] - len(kept))
            digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
        return pa.RecordBatch.from_arrays(
            [batch["row"], pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(digests, pa.string())],
            ["row", "text", *RESULTS],
        )

    return change


def cut_repeats(docs: DataFrame, width: int = WIDTH, gram: int = GRAM) -> DataFrame:
    """docs with repeats cut from text, and n_words, n_removed and kept_sha256 beside it.

    kept_sha256 is the SHA-256 of the words that stay, joined by single spaces. White space in
    text stays as it was around the words that stay.
    """
    repeats = repeated_windows(docs, width, gram).withColumnRenamed("doc_id", "of_doc")
    carried = [c for c in docs.columns if c.lower() not in ("text", *RESULTS)]
    marked = docs.join(repeats, docs["doc_id"] == repeats["of_doc"], "left").select(
        F.struct(*[docs[c] for c in carried]).alias("row"), docs["text"], repeats["repeats"]
    )
    kind = marked.schema["row"].dataType.simpleString()
    schema = f"row {kind}, text string, n_words long, n_removed long, kept_sha256 string"
    done = map_batches(marked, _cut(width), schema)
    order = [F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c == "text" or c in carried]
    return done.select(*order, *RESULTS)
