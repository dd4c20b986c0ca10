"""Bounded samples of labelled texts for fitting classifiers, and scoring of whole text tables."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadewatch.llm.tables import map_batches, stored


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """text and label of up to per_class documents of each label, chosen by the hash of doc_id.

    labels has doc_id and label (0 or 1); rows without either are left out. Equal texts with equal
    labels count once.
    """
    known = labels.where("doc_id is not null and label is not null").distinct()
    chosen = [known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    ids = F.broadcast(chosen[0].unionAll(chosen[1]))  # at most 2 * per_class rows
    return stored(docs.join(ids, "doc_id").select("text", "label").where("text is not null").distinct(), "labelled")


def with_scores(docs: DataFrame, score: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """docs with a column score between 0 and 1; score maps UTF-8 texts to numbers, a null text counts as empty."""

    def change(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [(t.as_py() or b"") for t in batch["text"].cast(pa.binary())]
        return pa.RecordBatch.from_arrays([batch["row"], pa.array(score(texts), pa.float64())], ["row", "score"])

    carried = [c for c in docs.columns if c.lower() != "score"]
    rows = docs.select(F.struct(*carried).alias("row"), "text")
    kind = rows.schema["row"].dataType.simpleString()
    return map_batches(rows, change, f"row {kind}, score double").select("row.*", "score")
