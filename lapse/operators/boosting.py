"""Boosted trees on log loss: each small tree is fitted to what those before it leave unexplained.

A tree needs one pass over the rows for each of its levels, so a model needs hundreds of short ones. Models for several
sets of rows, such as those of a cross-validation, are therefore fitted in the same passes.

Tasks send sums for each node and range of a feature, a few MB at most whatever their number of rows. All are sums of
whole numbers, so a model is the same however its rows are spread.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.operators.deep_trees import in_ranges, range_ends, row_blocks

DEPTH = 6
ROUNDS = 100
RATE = 0.3
UNIT = 2.0**16  # residuals are multiples of its inverse
LEAF_UNIT = 2.0**24
ONE_ROW = 2.0**35  # more than twice the residuals of a block, so that one number holds its rows and their sum
TASK_ROWS = 1_000_000  # about 70 MB
KEPT_ROUNDS = 10  # after so many, the sums of all trees so far are kept again


@dataclass
class Tree:
    """A full tree of ``DEPTH`` levels. Nodes that are not split send all rows to the left."""

    feature: np.ndarray
    last: np.ndarray  # range that goes left
    leaf: np.ndarray

    @classmethod
    def unsplit(cls) -> "Tree":
        inner = 2**DEPTH - 1
        return cls(np.zeros(inner, np.int64), np.full(inner, 255, np.uint8), np.zeros(1))

    def place(self, bins: np.ndarray, levels: int = DEPTH) -> np.ndarray:
        """Each row's node after ``levels`` splits, counted from the left."""
        flat, m = bins.ravel(), bins.shape[1]
        rows, at = np.arange(m), np.zeros(m, np.int64)
        for level in range(levels):
            node = at + (2**level - 1)
            at = 2 * at + (flat.take(self.feature.take(node) * m + rows) > self.last.take(node))
        return at


def _total(bins: np.ndarray, trees: list[Tree]) -> np.ndarray:
    total = np.zeros(bins.shape[1])
    for tree in trees:
        total += tree.leaf.take(tree.place(bins))
    return total


def _counts(part, trees: list[Tree], wanted: list[np.ndarray], level: int, sizes: list[list[int]]):
    """For every wanted node, by model and place: the rows in each range of each feature, and their residuals' sum."""
    found = {}
    for model, bins, residual in part:
        number = np.where(wanted[model], np.cumsum(wanted[model]) - 1, -1)[trees[model].place(bins, level)]
        nodes = int(wanted[model].sum())
        stay = number >= 0
        if not stay.any():
            continue
        if not stay.all():
            number, bins, residual = number[stay], bins[:, stay], residual[stay]
        if model not in found:
            found[model] = np.zeros((nodes, 2, sum(sizes[model])))
        start, both = 0, np.empty((nodes, sum(sizes[model])))
        first, weight = {size: number * size for size in set(sizes[model])}, residual + ONE_ROW
        for values, size in zip(bins, sizes[model]):
            both[:, start : start + size] = np.bincount(first[size] + values, weight, nodes * size).reshape(nodes, size)
            start += size
        rows = np.rint(both / ONE_ROW)
        found[model][:, 0] += rows
        found[model][:, 1] += both - rows * ONE_ROW
    for model, counts in found.items():
        for node, values in zip(np.flatnonzero(wanted[model]).tolist(), counts):
            yield (model, node), values


def _best_split(counts: np.ndarray, sizes: list[int]) -> tuple | None:
    """Feature, last range on the left, and rows and sum of both sides; nothing if no split explains more."""
    starts = np.cumsum([0, *sizes[:-1]])
    whole = counts[:, : sizes[0]].sum(axis=1)
    left = counts.cumsum(axis=1)
    left -= np.repeat(left[:, starts] - counts[:, starts], sizes, axis=1)
    right = whole[:, None] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[1] ** 2 / left[0] + right[1] ** 2 / right[0]
    gain[(left[0] == 0) | (right[0] == 0)] = -1
    at = int(gain.argmax())
    if gain[at] <= whole[1] ** 2 / whole[0] * (1 + 1e-12):
        return None
    feature = int(np.searchsorted(starts, at, "right")) - 1
    return feature, at - int(starts[feature]), left[:, at].tolist(), right[:, at].tolist()


def fit_boosted_trees(frames: list[DataFrame], features: str, label: str, seed: int = 42) -> list["BoostedTrees"]:
    """A model for each of ``frames``, which have ARRAY<DOUBLE> ``features`` and a ``label`` of 0 or 1.

    The first tree counts in full, later ones by ``RATE``.
    """
    context = frames[0].sparkSession.sparkContext
    sizes_of = [rows.count() for rows in frames]
    ends = [range_ends(rows, features, n, seed) for rows, n in zip(frames, sizes_of)]
    sizes = [[len(e) + 1 for e in of] for of in ends]
    blocks = None
    for model, rows in enumerate(frames):
        own = row_blocks(rows, features, label, ends[model]).select(F.lit(model).alias("model"), "data")
        blocks = own if blocks is None else blocks.union(own)
    tasks = max(context.defaultParallelism, sum(sizes_of) // TASK_ROWS)
    blocks = blocks.checkpoint(eager=True).rdd.coalesce(tasks)
    models: list[list[Tree]] = [[] for _ in frames]

    def summed(row, models):
        block = np.frombuffer(row["data"], np.uint8).reshape(len(sizes[row["model"]]) + 1, -1)
        return row["model"], block[:-1], block[-1] * 2.0 - 1, _total(block[:-1], models[row["model"]])

    def left_over(row, models, first):
        model, bins, sign, total = row
        if first:
            return model, bins, sign * UNIT
        total = total + _total(bins, models[model])
        return model, bins, np.rint(4 * UNIT * sign / (1 + np.exp(2 * sign * total)))

    sums = residuals = None
    for turn in range(ROUNDS):
        if turn % KEPT_ROUNDS == 0:
            if sums is not None:
                sums.unpersist()
            so_far = [list(trees) for trees in models]
            sums = blocks.map(lambda row, m=so_far: summed(row, m)).persist(StorageLevel.MEMORY_AND_DISK)
        if residuals is not None:
            residuals.unpersist()
        newer = [trees[turn - turn % KEPT_ROUNDS :] for trees in models]
        residuals = sums.map(lambda row, m=newer, first=turn == 0: left_over(row, m, first)).persist(StorageLevel.MEMORY_AND_DISK)
        trees = [Tree.unsplit() for _ in frames]
        wanted, counts = [np.ones(1, bool) for _ in frames], {}
        for level in range(DEPTH):
            parents, counts = counts, {}
            found = residuals.mapPartitions(lambda part, t=trees, w=wanted, at=level: _counts(part, t, w, at, sizes))
            for at, values in found.collect():
                counts[at] = counts[at] + values if at in counts else values
            if level:  # only left children are counted; their parents' other rows are in the right ones
                counts |= {(model, node + 1): parents[model, node // 2] - left for (model, node), left in counts.items()}
            wanted = [np.zeros(2 ** (level + 1), bool) for _ in frames]
            for tree in trees:
                tree.leaf = np.repeat(tree.leaf, 2)
            for (model, node), values in counts.items():
                if split := _best_split(values, sizes[model]):
                    tree, inner = trees[model], 2**level - 1 + node
                    tree.feature[inner], tree.last[inner] = split[:2]
                    tree.leaf[2 * node : 2 * node + 2] = [total / n / UNIT for n, total in split[2:]]
                    wanted[model][2 * node] = True
            if not any(w.any() for w in wanted):
                for tree in trees:
                    tree.leaf = np.repeat(tree.leaf, 2 ** (DEPTH - level - 1))
                break
        for model, tree in enumerate(trees):
            tree.leaf = np.rint(tree.leaf * (RATE if turn else 1) * LEAF_UNIT) / LEAF_UNIT
            models[model].append(tree)
    sums.unpersist()
    residuals.unpersist()
    return [BoostedTrees([e.tolist() for e in of], trees) for of, trees in zip(ends, models)]


@dataclass
class BoostedTrees:
    """Fitted trees, and where each feature's ranges end."""

    ends: list[list[float]]
    trees: list[Tree]

    def to_lists(self) -> dict:
        return {"ends": self.ends, "boosted": [[t.feature.tolist(), t.last.tolist(), t.leaf.tolist()] for t in self.trees]}

    @classmethod
    def from_lists(cls, saved: dict) -> "BoostedTrees":
        trees = [Tree(np.array(f, np.int64), np.array(last, np.uint8), np.array(leaf)) for f, last, leaf in saved["boosted"]]
        return cls(saved["ends"], trees)

    @cached_property
    def _probability(self):
        ends, trees = [np.array(e) for e in self.ends], self.trees

        @F.arrow_udf("double")
        def probability(features: pa.Array) -> pa.Array:
            if not len(features):
                return pa.array([], pa.float64())
            return pa.array(1 / (1 + np.exp(-2 * _total(in_ranges(features, ends), trees))))

        return probability

    def probability(self, features: Column) -> Column:
        """Of label 1."""
        return self._probability(features)
