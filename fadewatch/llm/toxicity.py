"""Toxicity by compression distance: is a passage shorter when compressed with toxic or with ordinary text?

Two zstandard dictionaries are trained on a bounded sample of labelled texts (``per_class`` of each
label): the ordinary one on passages of ordinary texts, the toxic one on those stretches of toxic texts that ordinary
ones lack. Toxic texts are mostly ordinary words, and these must not fill the dictionary. A stretch is a run
of words that follow at least ``min_uses`` different words in toxic texts and ``min_lift`` times fewer elsewhere.
Different words before a word are counted, not texts, because copies of one toxic text would otherwise make all
its words look toxic. Both compressors get the ordinary dictionary; the two lengths of a window then differ
only by what is toxic in it.

Every text is cut into overlapping windows. Its score comes from the largest gain, and from how many
windows gain at all, by weights that are calibrated on the same sample, where a toxic text counts
``toxic_weight`` times. Case and white space do not count. An empty or null text has no gain and gets the lowest score.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from itertools import groupby

import numpy as np
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadewatch.llm.labelled import labelled_sample, with_scores

PER_CLASS, MIN_USES, MIN_LIFT, TOXIC_WEIGHT = 5_000, 3, 20, 4
WINDOW, STEP, PASSAGE = 64, 48, 256
DICTIONARY_BYTES, PASSAGES = 16_384, 20_000
GAINS = (1, 2, 3, 4, 6)
LEAD = bytes(range(160, 192))  # known to both compressors; zstandard stores a block that saves under three bytes as it is


@dataclass(frozen=True)
class Toxicity:
    """Dictionaries, and the calibrated weights of the gains (the last weight is the constant)."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...] = ()

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability that a text is toxic."""
        x = np.array([gains(self.ordinary, self.toxic, t) for t in texts]).reshape(len(texts), -1)
        return 1 / (1 + np.exp(-(x @ np.array(self.weights[:-1]) + self.weights[-1])))


@cache
def _compressors(ordinary: bytes, toxic: bytes) -> tuple[zstd.ZstdCompressor, zstd.ZstdCompressor]:
    made = []
    for content in (ordinary + LEAD, ordinary + toxic + LEAD):
        settings = zstd.ZstdCompressionParameters(
            strategy=zstd.STRATEGY_GREEDY, min_match=6, window_log=16, hash_log=14, chain_log=14, search_log=4,
            write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        known = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(compression_params=settings)
        made.append(zstd.ZstdCompressor(dict_data=known, compression_params=settings))
    return made[0], made[1]


def _plain(text: bytes) -> bytes:
    return b" " + b" ".join(text.decode().lower().encode().split()) + b" "


def gains(ordinary: bytes, toxic: bytes, text: bytes) -> list[float]:
    """Largest number of bytes that the toxic dictionary saves in a window, and how many windows save how much."""
    plain, (with_ordinary, with_toxic) = _plain(text), _compressors(ordinary, toxic)
    windows = [plain[at : at + WINDOW] for at in range(0, max(1, len(plain) - WINDOW + STEP), STEP)]
    saved = np.array([len(with_ordinary.compress(LEAD + w)) - len(with_toxic.compress(LEAD + w)) for w in windows])
    counts = [(saved >= g).sum() for g in GAINS]
    return [float(saved.max().clip(0, 16)), *np.log1p(counts), *(np.array(counts) / len(windows))]


def _calibrate(x: np.ndarray, y: np.ndarray, toxic_weight: float, penalty: float = 1.0, steps: int = 30) -> tuple[float, ...]:
    """Logistic regression by Newton steps."""
    counts = np.where(y == 1, toxic_weight, 1.0)
    x = np.column_stack([x, np.ones(len(x))])
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(x @ w).clip(-30, 30)))
        w += np.linalg.solve((x.T * (counts * p * (1 - p))) @ x + np.diag(ridge), x.T @ (counts * (y - p)) - ridge * w)
    return tuple(w.tolist())


def _marking_words(sample: DataFrame, min_uses: int, min_lift: float) -> set[bytes]:
    """Words that mark toxic texts, at most DICTIONARY_BYTES of the most used ones."""
    words = F.filter(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    before = F.concat(F.array(F.lit("")), F.col("words"))
    uses = sample.select("label", words.alias("words")).where("size(words) > 0")
    uses = uses.select("label", F.explode(F.arrays_zip("words", before.alias("before"))).alias("use")).distinct()
    counts = uses.groupBy(F.col("use.words").alias("word")).agg(F.sum("label").alias("toxic"), F.count("*").alias("every"))
    totals = sample.agg(F.sum("label").alias("toxic_texts"), F.count("*").alias("texts"))
    lift = F.expr("(toxic / toxic_texts) / ((every - toxic + 1) / (texts - toxic_texts + 1))")
    marking = counts.where(F.col("toxic") >= min_uses).join(F.broadcast(totals)).where(lift > min_lift)
    rows = marking.where(F.length("word") <= WINDOW).orderBy(F.desc("toxic"), "word").limit(DICTIONARY_BYTES).collect()
    return {r.word.encode() for r in rows}


def _dictionary(texts: DataFrame, cut: Callable[[bytes], list[bytes]], k: int) -> bytes:
    """Dictionary of what is frequent in up to PASSAGES samples, cut from texts and chosen by hash."""

    def samples(batches):
        for pdf in batches:
            yield pdf.assign(sample=[cut(_plain(t.encode())) for t in pdf["text"]])[["sample"]].explode("sample").dropna()

    found = texts.select("text").mapInPandas(samples, "sample binary")
    rows = [bytes(r.sample) for r in found.orderBy(F.xxhash64("sample"), "sample").limit(PASSAGES).collect()]
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, rows, k=k, d=6).as_bytes()
    except (zstd.ZstdError, ValueError):  # too little text to choose from: all of it is known
        return b"".join(dict.fromkeys(rows))[:DICTIONARY_BYTES]


def _passages(plain: bytes) -> list[bytes]:
    return [plain[i : i + PASSAGE] for i in range(0, len(plain), PASSAGE)]


def _stretches(marking: set[bytes]) -> Callable[[bytes], list[bytes]]:
    """Cut out the runs of marking words."""

    def cut(plain: bytes) -> list[bytes]:
        runs = groupby(plain.split(), marking.__contains__)
        return [b" " + b" ".join(run) + b" " for marks, run in runs if marks]

    return cut


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = PER_CLASS,
    min_uses: int = MIN_USES,
    min_lift: float = MIN_LIFT,
    toxic_weight: float = TOXIC_WEIGHT,
) -> Toxicity:
    """Learn from labels (doc_id, label); label 1 marks toxic texts. Without toxic texts every score is low."""
    sample = labelled_sample(docs, labels, per_class)
    ordinary = _dictionary(sample.where("label = 0"), _passages, k=32)
    toxic = _dictionary(sample.where("label = 1"), _stretches(_marking_words(sample, min_uses, min_lift)), k=24)

    def rows(batches):
        for pdf in batches:
            yield pdf.assign(gains=[gains(ordinary, toxic, t.encode()) for t in pdf["text"]])[["label", "gains"]]

    table = sample.mapInPandas(rows, "label double, gains array<double>").toPandas()  # numbers of the sample
    x = np.array(table["gains"].tolist(), float).reshape(len(table), 1 + 2 * len(GAINS))
    return Toxicity(ordinary, toxic, _calibrate(x, table["label"].to_numpy(), toxic_weight))


def score_toxicity(docs: DataFrame, model: Toxicity) -> DataFrame:
    """docs with score, the probability that a text is toxic."""
    return with_scores(docs, model.score)
