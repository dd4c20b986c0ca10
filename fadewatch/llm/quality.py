"""Quality classifier: boosted trees over statistics of whole texts.

The trees are fitted on a bounded sample of labelled documents (``per_class`` of each label) and then
score every text. Only the text counts; an empty or null text gets the score of its statistics, which
are all zero.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from fadewatch.llm.boosting import Trees, fit_trees
from fadewatch.llm.labelled import labelled_sample, with_scores

PER_CLASS = 10_000
SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"
_GROUPS = np.zeros((256, 8))
for _column, _bytes in enumerate(
    (range(65, 91), range(97, 123), range(48, 58), b" \t\r\v\f", b"\n", b".,;:!?'\"()-", SYMBOLS, range(128, 256))
):
    _GROUPS[list(_bytes), _column] = 1


def statistics(text: bytes) -> list[float]:
    """Length, shares of character groups, byte entropy, and how often words, phrases and lines repeat."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size, words, lines = max(1, len(text)), text.split(), text.split(b"\n")
    n = max(1, len(words))
    share = counts[counts > 0] / size
    distinct = set(words)
    return [
        np.log1p(len(text)),
        *(counts @ _GROUPS / size),
        float(-(share * np.log2(share)).sum()),
        sum(map(len, words)) / n,
        len(distinct) / n,
        np.log1p(n) - np.log1p(len(distinct)),
        len(set(zip(words, words[1:], words[2:]))) / n,
        len(set(lines)) / len(lines),
        n / len(lines),
        counts.max() / size,
        sum(w[:1].isupper() for w in words) / n,
        sum(map(len, distinct)) / max(1, len(distinct)),
        (counts[33] + counts[63]) / n,
    ]


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> Trees:
    """Learn from labels (doc_id, label); label 1 marks good texts."""
    sample = labelled_sample(docs, labels, per_class)
    schema = "label double, stats array<double>"

    def rows(batches):
        for pdf in batches:
            yield pdf.assign(stats=[statistics(t.encode()) for t in pdf["text"]])[["label", "stats"]]

    table = sample.mapInPandas(rows, schema).toPandas()  # numbers only, at most 2 * per_class rows
    table = table.assign(key=table["stats"].map(tuple)).sort_values(["key", "label"])
    x = np.array(table["stats"].tolist(), float).reshape(len(table), len(statistics(b"")))
    return fit_trees(x, table["label"].to_numpy())


def score_quality(docs: DataFrame, model: Trees) -> DataFrame:
    """docs with score, the probability that a text is good."""
    return with_scores(docs, lambda texts: model.probability(np.array([statistics(t) for t in texts])))
