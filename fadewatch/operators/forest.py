"""A random forest that depends on its rows alone, not on their order or partitions.

Spark ML draws each tree's sample per partition and gives a row one weight for all trees. Here a row's
count in a tree's draw follows from a hash of the row's key, so every task can repeat it, and each tree may
balance its classes by its own draw.

All trees grow together, one level per Spark job. Tasks count the drawn rows of each class per tree, node,
candidate feature and bin; Spark adds those counts up, and one task per tree picks the best split of each
node. Only the splits reach the driver. Counts are whole numbers, so sums are exact in any order. What a
node may split on is drawn from its place in the tree: cut off at a lower depth, a forest equals one that
was grown to that depth.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from .models import LABEL, ModelError, training_medians
from .stats import exact_quantiles, unpivot

BINS = 32
POISSON = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))  # how likely a row is drawn at most 0, 1, 2, ... times
BALANCES = ("all_rows", "none", "per_tree")


def _spread(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit numbers, one to one."""
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        values = (values ^ (values >> np.uint64(31))) * np.uint64(factor)
    return values ^ (values >> np.uint64(32))


def _draws(keys: np.ndarray, trees: int, seed: int) -> np.ndarray:
    """How often each row (by its key's hash) is in each tree's draw."""
    salt = _spread(np.arange(1, trees + 1, dtype=np.uint64) + np.uint64(seed << 20))
    share = _spread(keys.astype(np.uint64)[:, None] ^ salt) / 2.0**64
    return np.searchsorted(POISSON, share, "right")


@dataclass
class Forest:
    """Nodes by tree and place: the root is 1, the children of node i are 2i and 2i + 1."""

    features: tuple[str, ...]
    medians: np.ndarray
    cuts: list[np.ndarray]  # ascending bounds between the bins of each feature
    seed: int
    split_on: np.ndarray  # feature of a node's split, -1 for a leaf
    split_at: np.ndarray  # rows in this bin or a lower one go to the first child
    share: np.ndarray  # of class 1 in the node, as the tree weighs its classes

    def bins(self, batch: pa.RecordBatch) -> np.ndarray:
        """Bin of every row and feature; missing values take the training median."""
        columns = [batch[f].cast(pa.float64()).to_numpy(zero_copy_only=False) for f in self.features]
        return np.stack([np.searchsorted(cut, np.where(np.isnan(x), m, x), "left")
                         for x, m, cut in zip(columns, self.medians, self.cuts, strict=True)], 1)

    def walk(self, bins: np.ndarray, steps: int) -> np.ndarray:
        """The node that each row reaches in each tree after at most so many steps."""
        trees, rows = np.arange(len(self.split_on)), np.arange(len(bins))[:, None]
        node = np.ones((len(bins), len(trees)), np.int64)
        for _ in range(steps):
            feature = self.split_on[trees, node]
            below = 2 * node + (bins[rows, feature] > self.split_at[trees, node])
            node = np.where(feature < 0, node, below)
        return node

    def cut_at(self, max_depth: int) -> Forest:
        """The forest as if it had been grown to that depth only."""
        nodes = 2 << max_depth
        split_on = self.split_on[:, :nodes].copy()
        split_on[:, nodes // 2 :] = -1
        return replace(self, split_on=split_on, split_at=self.split_at[:, :nodes], share=self.share[:, :nodes])

    def score(self, df: DataFrame, out_col: str) -> DataFrame:
        """Append the mean share of class 1 over all trees."""
        steps = self.split_on.shape[1].bit_length() - 2
        schema = df.drop(out_col).schema.add(out_col, DoubleType())

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    shares = self.share[np.arange(len(self.share)), self.walk(self.bins(batch), steps)]
                    yield pa.record_batch([*batch.columns, pa.array(shares.mean(1))], schema.names)

        return df.drop(out_col).mapInArrow(run, schema)

    def save(self, df: DataFrame, path: str) -> None:
        """Write one row per node, with the value that splits it; df gives the session."""
        tree, node = np.nonzero(~np.isnan(self.share))
        on = self.split_on[tree, node]
        at = [float(self.cuts[f][b]) if f >= 0 else None for f, b in zip(on, self.split_at[tree, node], strict=True)]
        names = [self.features[f] if f >= 0 else None for f in on]
        table = pa.table({"tree": tree, "node": node, "feature": pa.array(names, pa.string()), "goes_first_up_to": pa.array(at, pa.float64()),
                          "share": self.share[tree, node]})
        df.sparkSession.createDataFrame(table).write.mode("overwrite").parquet(path)


def _candidates(trees: np.ndarray, nodes: np.ndarray, seed: int, features: int) -> np.ndarray:
    """The features that each node may split on: the root of their number, drawn by the node's place."""
    place = _spread((trees.astype(np.uint64) << np.uint64(32)) + nodes.astype(np.uint64) + np.uint64(seed << 50))
    order = _spread(place[..., None] + np.arange(1, features + 1, dtype=np.uint64))
    return np.argsort(order, -1)[..., : int(np.ceil(np.sqrt(features)))]


def _best_splits(cells: pa.Table, weights: np.ndarray, features: int, least_rows: int) -> pa.Table:
    """The best split of each node of one tree, with the drawn rows of each class on both sides."""
    tree, node, cell, count = (cells[c].to_numpy() for c in ("tree", "node", "cell", "drawn"))
    nodes, at = np.unique(node, return_inverse=True)
    table = np.zeros((len(nodes), features * BINS * 2))
    np.add.at(table, (at, cell), count)
    left = table.reshape(len(nodes), features, BINS, 2).cumsum(2)
    whole = left[:, :, -1:, :]
    right = whole - left

    def impurity(side: np.ndarray) -> np.ndarray:
        weighed = side * weights
        return 2 * weighed.prod(-1) / np.maximum(weighed.sum(-1), 1e-300)

    gain = impurity(whole) - impurity(left) - impurity(right)
    gain[(left.sum(-1) < least_rows) | (right.sum(-1) < least_rows)] = 0
    best = gain.reshape(len(nodes), -1).argmax(1)
    row, on, cut = np.arange(len(nodes)), best // BINS, best % BINS
    good = gain[row, on, cut] > 1e-9
    sides = np.concatenate([left[row, on, cut], right[row, on, cut]], 1)[good].astype(np.int64)
    out = {"tree": np.repeat(tree[:1], good.sum()), "node": nodes[good], "feature": on[good], "bin": cut[good]}
    return pa.table(out | dict(zip(("a0", "a1", "b0", "b1"), sides.T, strict=True)))


def fit_forest(train: DataFrame, features: Sequence[str], key: Sequence[str], balance: str = "per_tree", trees: int = 150,
               max_depth: int = 8, least_rows: int = 10, seed: int = 42) -> Forest:
    """Grow a forest on the labelled rows of train, whose key columns name a row.

    ``balance``: "none" weighs all rows the same, "all_rows" gives both classes half of the weight by their
    training rows, "per_tree" by each tree's own draw. Rows with equal keys are drawn together.
    """
    if balance not in BALANCES:
        raise ModelError(f"unknown class balance {balance!r}")
    features = tuple(features)
    rows = train.where(F.col(LABEL).isNotNull()).select(F.xxhash64(*key).alias("_key"), F.col(LABEL).cast("int").alias("_label"), *features)
    rows = rows.checkpoint(eager=True)
    by_class = {r[0]: r[1] for r in rows.groupBy("_label").count().collect()}
    if set(by_class) != {0, 1}:
        raise ModelError(f"training rows must hold both classes: {by_class}")
    medians = training_medians(rows, features)
    wide = rows.select(*(F.coalesce(F.nanvl(f, F.lit(None).cast("double")), F.lit(medians[f])).alias(f) for f in features))
    bounds = exact_quantiles(unpivot(wide, features, "feature", "value"), "feature", "value", [k / BINS for k in range(1, BINS)]).collect()
    cuts = [np.unique([r["value"] for r in bounds if r["feature"] == f]) for f in features]
    size = (trees, 2 << max_depth)
    forest = Forest(features, np.array([medians[f] for f in features]), cuts, seed, np.full(size, -1, np.int8), np.zeros(size, np.int8),
                    np.full(size, np.nan))

    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, label = _draws(batch["_key"].to_numpy(), trees, seed), batch["_label"].to_numpy()
            sums = [count[label == c].sum(0) for c in (0, 1)]
            yield pa.record_batch([pa.array(np.arange(trees)), *map(pa.array, sums)], ["tree", "c0", "c1"])

    sums = rows.mapInArrow(drawn, "tree long, c0 long, c1 long").groupBy("tree").agg(F.sum("c0"), F.sum("c1")).collect()
    totals = np.array([r[1:] for r in sorted(sums)], float)
    basis = {"none": np.ones((trees, 2)), "all_rows": np.tile([by_class[0], by_class[1]], (trees, 1)), "per_tree": np.maximum(totals, 1)}[balance]
    weights = basis.sum(1, keepdims=True) / (2 * basis)

    def set_shares(tree: np.ndarray, node: np.ndarray, counts: np.ndarray) -> None:
        weighed = counts * weights[tree]
        forest.share[tree, node] = weighed[:, 1] / np.maximum(weighed.sum(1), 1e-300)

    set_shares(np.arange(trees), np.ones(trees, int), totals)
    for level in range(max_depth):
        found = _grow(rows, forest, level, weights, least_rows)
        if not len(found):
            break
        tree, node, on, cut, *sides = (found[c].to_numpy() for c in found.column_names)
        forest.split_on[tree, node], forest.split_at[tree, node] = on, cut
        for child in (0, 1):
            set_shares(tree, 2 * node + child, np.stack(sides[2 * child : 2 * child + 2], 1))
    return forest


def _grow(rows: DataFrame, forest: Forest, level: int, weights: np.ndarray, least_rows: int) -> pa.Table:
    """The splits of one level's nodes."""
    width, trees = len(forest.features), np.arange(len(forest.split_on))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = forest.bins(batch)
            node = forest.walk(bins, level)
            draws = _draws(batch["_key"].to_numpy(), len(trees), forest.seed)
            row, tree = np.nonzero((node >> level == 1) & (draws > 0))
            node = node[row, tree]
            on = _candidates(tree, node, forest.seed, width)
            cell = (on * BINS + bins[row[:, None], on]) * 2 + batch["_label"].to_numpy()[row][:, None]
            place = ((tree << level) + node - (1 << level))[:, None] * (width * BINS * 2) + cell
            places, at = np.unique(place, return_inverse=True)
            sums = np.bincount(at.ravel(), np.repeat(draws[row, tree], on.shape[1])).astype(np.int64)
            own, cell = np.divmod(places, width * BINS * 2)
            yield pa.record_batch([pa.array(v) for v in (own >> level, (own & ((1 << level) - 1)) + (1 << level), cell, sums)],
                                  ["tree", "node", "cell", "drawn"])

    def split(cells: pa.Table) -> pa.Table:
        return _best_splits(cells, weights[cells["tree"][0].as_py()], width, least_rows)

    cells = rows.mapInArrow(count, "tree long, node long, cell long, drawn long")
    cells = cells.groupBy("tree", "node", "cell").agg(F.sum("drawn").alias("drawn"))
    return cells.groupBy("tree").applyInArrow(split, "tree long, node long, feature long, bin long, a0 long, a1 long, b0 long, b1 long").toArrow()
