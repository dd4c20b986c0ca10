"""Train / validation / test assignment: by time, and by client.

Splits are a column on the keyed row, never index arrays. The chronological split
sorts nothing globally: per-cutoff counts (one row per cutoff) place every cutoff
wholly inside one part except at most two boundary cutoffs, and only the rows of
those are given exact positions (see ``ordering``). Client splits order the
distinct clients by a salted md5, so the draw is stable on every engine.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..params import SplitParams
from .ordering import with_position

KEY = ("client_id", "content_id", "cutoff_date")


class SplitError(ValueError):
    """A split cannot be built or violates its own guarantees."""


def chronological_split(pop: DataFrame, p: SplitParams | None = None, date_col: str = "cutoff_date",
                        tie_break=("client_id", "content_id")) -> DataFrame:
    """Earliest ``train_ratio`` of rows train, next ``validation_ratio`` validation, rest test.

    Rows are ordered by ``date_col`` then ``tie_break``; the cut points are
    floor(train_ratio·n) and floor(validation_ratio·n).
    """
    p = p or SplitParams()
    counts = sorted((r[0], int(r[1])) for r in pop.groupBy(date_col).count().collect())
    n = sum(c for _, c in counts)
    n_train = int(math.floor(p.train_ratio * n))
    n_val = int(math.floor(p.validation_ratio * n))
    cut1, cut2 = n_train, n_train + n_val

    whole: dict = {}
    boundary: list[tuple] = []  # (date, start position)
    start = 0
    for day, cnt in counts:
        end = start + cnt
        if end <= cut1:
            whole[day] = "train"
        elif start >= cut2:
            whole[day] = "test"
        elif start >= cut1 and end <= cut2:
            whole[day] = "validation"
        else:
            boundary.append((day, start))
        start = end

    case: Column = F.lit(None).cast("string")
    for day, part in whole.items():
        case = F.when(F.col(date_col) == F.lit(day), F.lit(part)).otherwise(case)
    parts = [pop.where(~F.col(date_col).isin([d for d, _ in boundary]) if boundary else F.lit(True))
             .withColumn("split", case)]
    if boundary:
        rows = pop.where(F.col(date_col).isin([d for d, _ in boundary]))
        ranked = with_position(rows, [F.col(date_col).asc()] + [F.col(c).asc() for c in tie_break], "_bpos")
        # Global position = start of the row's cutoff + its position inside that cutoff.
        shift: Column = F.lit(0)
        seen = 0
        for day, day_start in boundary:
            shift = F.when(F.col(date_col) == F.lit(day), F.lit(day_start - seen)).otherwise(shift)
            seen += dict(counts)[day]
        pos = F.col("_bpos") + shift
        split = F.when(pos < cut1, "train").when(pos < cut2, "validation").otherwise("test")
        parts.append(ranked.withColumn("split", split).drop("_bpos"))
    out = parts[0]
    for extra in parts[1:]:
        out = out.unionByName(extra)
    return out


def split_ranges(split_df: DataFrame, date_col: str = "cutoff_date") -> DataFrame:
    """Rows and date range per split, with an order check repeated on every row."""
    ranges = split_df.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.min(date_col).alias("min_cutoff"), F.max(date_col).alias("max_cutoff"))
    r = {row["split"]: row for row in ranges.collect()}

    def ok(a: str, b: str) -> bool:
        if a not in r or b not in r:
            return True
        return r[a]["max_cutoff"] <= r[b]["min_cutoff"]

    ordered = ok("train", "validation") and ok("validation", "test") and ok("train", "test")
    return ranges.withColumn("ordered", F.lit(ordered))


def ordered_clients(pop: DataFrame, seed: int = 42, client_col: str = "client_id") -> DataFrame:
    """Distinct clients with their 0-based position in salted-md5 order."""
    clients = pop.select(client_col).distinct()
    salted = F.md5(F.concat(F.lit(f"{seed}|"), F.col(client_col)))
    return with_position(clients, [salted.asc(), F.col(client_col).asc()], "_client_pos")


BROADCAST_CLIENTS = 1_000_000  # about 50 MB of ids


def _by_client(pop: DataFrame, clients: DataFrame, count: int, client_col: str) -> DataFrame:
    """Join the client list; while it is small the population stays where it is, however large one client is."""
    return pop.join(F.broadcast(clients) if count <= BROADCAST_CLIENTS else clients, client_col, "inner")


def client_grouped_split(pop: DataFrame, p: SplitParams | None = None, client_col: str = "client_id") -> DataFrame:
    """Every row of the first ceil(ratio·c) clients in salted order is test, the rest train."""
    p = p or SplitParams()
    ranked = ordered_clients(pop, p.seed, client_col)
    c = ranked.count()
    if c < 2:
        raise SplitError(f"client-grouped split needs at least two clients, found {c}")
    n_test = int(math.ceil(p.grouped_test_ratio * c))
    side = ranked.select(client_col, F.when(F.col("_client_pos") < n_test, "test").otherwise("train").alias("split"))
    return _by_client(pop, side, c, client_col)


def grouped_kfold(pop: DataFrame, p: SplitParams | None = None, client_col: str = "client_id") -> DataFrame:
    """Fold (r - 1) mod k for the client at 1-based salted position r."""
    p = p or SplitParams()
    ranked = ordered_clients(pop, p.seed, client_col)
    folds = ranked.select(client_col, F.pmod(F.col("_client_pos"), F.lit(p.n_folds)).cast("int").alias("fold"))
    return _by_client(pop, folds, ranked.count(), client_col)


def client_overlap(split_df: DataFrame, client_col: str = "client_id") -> DataFrame:
    per_client = split_df.groupBy(client_col).agg(
        F.max((F.col("split") == "train").cast("int")).alias("tr"),
        F.max((F.col("split") == "test").cast("int")).alias("te"))
    return per_client.agg(
        F.coalesce(F.sum("tr"), F.lit(0)).cast("long").alias("train_clients"),
        F.coalesce(F.sum("te"), F.lit(0)).cast("long").alias("test_clients"),
        F.count(F.when((F.col("tr") == 1) & (F.col("te") == 1), 1)).alias("overlap_clients"),
    ).withColumn("passes", F.col("overlap_clients") == 0)


def assert_no_overlap(overlap: DataFrame) -> None:
    row = overlap.first()
    if row is not None and not row["passes"]:
        raise SplitError(f"{row['overlap_clients']} clients appear on both sides of the grouped split")


def class_weights(train: DataFrame, label_col: str = "is_declining_label") -> DataFrame:
    """Balanced weights n / (2·rows) per label value present in the training rows."""
    labelled = train.where(F.col(label_col).isNotNull())
    total = labelled.select(F.count(F.lit(1))).scalar()
    return labelled.groupBy(F.col(label_col).cast("int").alias("label")).agg(
        F.count(F.lit(1)).alias("rows")).withColumn("weight", total / (F.lit(2.0) * F.col("rows")))
