"""Classification trees grown to their full depth, one alone or a forest.

Nearly all nodes of a deep tree hold a few rows, so statistics of every node must not travel. Only nodes of more than
``NODE_ROWS`` rows are split by statistics that all tasks send. The rows of each smaller node then go to one task, which
grows everything below it. A group never holds more than that, however large the table is.

Features are cut into at most ``BINS`` ranges, and rows travel as the numbers of their ranges, one byte for each feature.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 128
NODE_ROWS = 200_000  # about 50 MB while a task grows the tree below
BLOCK_ROWS = 50_000
SAMPLED_ROWS = 20_000  # for the ends of the ranges
RANGES_A_ROW = 2  # with more ranges in all nodes, rows are sorted instead of counted by range
LEAF = 0xFFFF
#: A split has its feature, the last range that goes left, and the place of its left child; the right one is next to it.
#: A leaf has its share of label 1 in place of the child.
NODE = np.dtype([("feature", "<u2"), ("bin", "u1"), ("next", "<u4")])


def range_ends(rows: DataFrame, features: str, n: int, seed: int) -> list[np.ndarray]:
    """Where each feature's ranges end: between neighbouring values, or at quantiles if there are too many."""
    sample = rows.select(features)
    if n > SAMPLED_ROWS:
        sample = sample.sample(SAMPLED_ROWS / n, seed=seed)
    sample = sample.toArrow()[features].combine_chunks()
    found = []
    for values in sample.flatten().to_numpy(zero_copy_only=False).reshape(len(sample), -1).T:
        values = np.sort(values[np.isfinite(values)])
        different = np.unique(values)
        if len(different) > BINS:
            different = np.unique(values[np.linspace(0, len(values) - 1, BINS).astype(int)])
        found.append((different[:-1] + different[1:]) / 2)
    return found


def in_ranges(features: pa.Array, ends: list[np.ndarray]) -> np.ndarray:
    """The number of each value's range, one line for each feature."""
    values = features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), len(ends))
    return np.stack([np.searchsorted(e, values[:, i]).astype(np.uint8) for i, e in enumerate(ends)])


def row_blocks(rows: DataFrame, features: str, label: str, ends: list[np.ndarray]) -> DataFrame:
    """Rows in blocks of ``BLOCK_ROWS``: ``part`` and ``nth`` tell them apart, ``data`` has the ranges and then the labels."""

    def run(batches):
        part, nth, held, size = TaskContext.get().partitionId(), 0, [], 0
        row = lambda data: pa.RecordBatch.from_pylist([{"part": part, "nth": nth, "data": data.tobytes()}], schema)
        for batch in batches:
            labels = batch.column(label).to_numpy(zero_copy_only=False).astype(np.uint8)
            held.append(np.vstack([in_ranges(batch.column(features), ends), labels]))
            size += len(labels)
            while size >= BLOCK_ROWS:
                every = np.hstack(held)
                yield row(every[:, :BLOCK_ROWS])
                held, size, nth = [every[:, BLOCK_ROWS:]], size - BLOCK_ROWS, nth + 1
        if size:
            yield row(np.hstack(held))

    schema = pa.schema([("part", pa.int32()), ("nth", pa.int32()), ("data", pa.binary())])
    return rows.select(features, label).mapInArrow(run, "part int, nth int, data binary")


def _purity(zero: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Higher for purer nodes; that of a node's children less its own is its gain in Gini impurity."""
    return (zero * zero + one * one) / (zero + one)


def _features_tried(nodes: int, features: int, tried: int, rng: np.random.Generator) -> np.ndarray:
    if tried >= features:
        return np.broadcast_to(np.arange(features), (nodes, features))
    return rng.random((nodes, features)).argpartition(tried - 1, axis=1)[:, :tried]


def grown(bins: np.ndarray, label: np.ndarray, times: np.ndarray, weights: tuple[float, float], tried: int,
          depth: int, rng: np.random.Generator) -> np.ndarray:
    """A tree over rows that count ``times`` each, as ``NODE``s from its root on, level by level."""
    rows, at, nodes, end, levels = np.arange(len(label)), np.zeros(len(label), np.int64), 1, 1, []
    label, times = label.astype(np.int64), times.astype(np.int64)
    features, flat, sizes = len(bins), np.ascontiguousarray(bins.T).ravel(), bins.max(axis=1).astype(np.int64) + 1
    while nodes:
        ones = np.bincount(at, times[rows] * label[rows], nodes)
        zeros = np.bincount(at, times[rows], nodes) - ones
        zero, one = zeros * weights[0], ones * weights[1]
        level = np.zeros(nodes, NODE)
        level["feature"] = LEAF
        level["next"] = (one / (zero + one)).astype("<f4").view("<u4")
        levels.append(level)
        mixed = (ones > 0) & (zeros > 0)
        if len(levels) > depth or not mixed.any():
            break
        # Only nodes with both labels go on.
        stay = mixed[at]
        rows, at = rows[stay], (np.cumsum(mixed) - 1)[at[stay]]
        ones, zeros, zero, one = ones[mixed], zeros[mixed], zero[mixed], one[mixed]
        ones_before, zeros_before = np.cumsum(ones) - ones, np.cumsum(zeros) - zeros
        best = _purity(zero, one) * (1 + 1e-12)
        feature, cut = np.full(len(ones), LEAF), np.zeros(len(ones), np.int64)
        tries = _features_tried(len(ones), features, tried, rng)
        counted, places = label[rows] << 8 | times[rows], rows * features
        counted |= at << 17
        # Counts of both labels in one number: those of label 1 in its upper half.
        both = (times[rows] << 26 * label[rows]).astype(float)
        for j in range(tries.shape[1]):
            values, width = flat.take(tries[:, j].take(at) + places), sizes.take(tries[:, j])
            start = np.cumsum(width) - width
            if start[-1] + width[-1] <= len(rows) * RANGES_A_ROW:
                sums = np.bincount(start.take(at) + values, both, start[-1] + width[-1])
                filled = np.flatnonzero(sums)
                sums = np.cumsum(sums[filled]).astype(np.int64)
                node = np.repeat(np.arange(len(width)), width)[filled]
                last = np.flatnonzero(node[1:] == node[:-1])
                node, range_, sums = node[last], filled[last], sums[last]
                range_ -= start[node]
            else:
                row = values.astype(np.int64) << 9 | counted
                row.sort()
                key = row >> 9
                sums = np.cumsum((row & 255) << ((row >> 8 & 1) * 26))
                last = np.flatnonzero(key[1:] != key[:-1])
                last = last[key[last] >> 8 == key[last + 1] >> 8]
                node, range_, sums = key[last] >> 8, key[last] & 255, sums[last]
            if not len(node):
                continue
            left_ones = (sums >> 26) - ones_before[node]
            left_zeros = (sums & (1 << 26) - 1) - zeros_before[node]
            gain = _purity(left_zeros * weights[0], left_ones * weights[1]) + _purity(
                (zeros[node] - left_zeros) * weights[0], (ones[node] - left_ones) * weights[1])
            first = np.flatnonzero(np.diff(node, prepend=-1))
            highest = np.maximum.reduceat(gain, first)
            hit = np.flatnonzero(gain == np.repeat(highest, np.diff(first, append=len(node))))
            hit = hit[np.diff(node[hit], prepend=-1) != 0]
            hit = hit[highest > best[node[first]]]
            here = node[hit]
            best[here], feature[here], cut[here] = gain[hit], tries[here, j], range_[hit]
        split = feature != LEAF
        places = np.flatnonzero(mixed)[split]
        nodes = 2 * len(places)
        level["feature"][places], level["bin"][places] = feature[split], cut[split]
        level["next"][places] = end + 2 * np.arange(len(places))
        end += nodes
        stay = split[at]
        rows, at = rows[stay], at[stay]
        at = 2 * (np.cumsum(split) - 1)[at] + (flat[rows * features + feature[at]] > cut[at])
    return np.concatenate(levels)


@dataclass
class _Plan:
    """What every task needs to know: how to draw rows, and the nodes that were split together."""

    trees: int
    features: int
    tried: int
    sampled: bool
    weights: tuple[float, float]
    depth: int
    seed: int
    top: np.ndarray = None
    level: np.ndarray = None  # of each node
    waits: np.ndarray = None  # nodes that are neither split nor leaves yet
    size: np.ndarray = None

    def placed(self, part: int, nth: int, data: bytes):
        """For each tree: the block's ranges, labels, rows drawn, how often each, and the node where it waits."""
        block = np.frombuffer(data, np.uint8).reshape(self.features + 1, -1)
        for tree in range(self.trees):
            times = np.ones(block.shape[1], np.int64)
            if self.sampled:
                times = np.random.default_rng([self.seed, tree, part, nth]).poisson(1.0, block.shape[1])
            rows = np.flatnonzero(times)
            at = np.full(len(rows), tree)
            while len(inner := np.flatnonzero(self.top["feature"][at] != LEAF)):
                node = self.top[at[inner]]
                at[inner] = node["next"] + (block[node["feature"], rows[inner]] > node["bin"])
            stay = self.waits[at]
            yield block[:-1], block[-1], rows[stay], times[rows[stay]], at[stay]

    def tries(self, node: int) -> np.ndarray:
        return _features_tried(1, self.features, self.tried, np.random.default_rng([self.seed, node]))[0]


def _split_together(blocks: DataFrame, plan: _Plan) -> None:
    """Split the waiting nodes that are too large for one task, by the counts of all tasks."""
    spark = blocks.sparkSession
    width = min(plan.tried, plan.features)
    while len(large := np.flatnonzero(plan.waits & (plan.size > NODE_ROWS))):
        number = np.full(len(plan.top), -1)
        number[large] = np.arange(len(large))
        tries = np.stack([plan.tries(node) for node in large])
        shared = spark.sparkContext.broadcast((plan, number, tries))

        def count(batches):
            plan, number, tries = shared.value
            counts = np.zeros((len(tries), width, BINS, 2), np.int64)
            for batch in batches:
                for block in batch.to_pylist():
                    for bins, label, rows, times, at in plan.placed(**block):
                        mine = number[at]
                        rows, times, mine = rows[mine >= 0], times[mine >= 0], mine[mine >= 0]
                        if not len(mine):
                            continue
                        low, high = mine.min(), mine.max() + 1
                        for j in range(width):
                            key = ((mine - low) * BINS + bins[tries[mine, j], rows]) * 2 + label[rows]
                            counts[low:high, j] += np.bincount(key, times, (high - low) * BINS * 2).astype(np.int64).reshape(-1, BINS, 2)
            for i, node in enumerate(counts):
                yield pa.RecordBatch.from_pylist([{"i": i, "counts": node.tobytes()}], pa.schema([("i", pa.int32()), ("counts", pa.binary())]))

        def choose(group: pa.Table) -> pa.Table:
            plan, _, tries = shared.value
            i = group["i"][0].as_py()
            counts = sum(np.frombuffer(c.as_py(), np.int64).reshape(width, BINS, 2) for c in group["counts"])
            left = counts.cumsum(axis=1)
            whole = left[:, -1:]
            w = np.array(plan.weights)
            with np.errstate(invalid="ignore"):
                gain = _purity(*np.moveaxis(left * w, 2, 0)) + _purity(*np.moveaxis((whole - left) * w, 2, 0))
            gain = np.nan_to_num(gain, nan=-1.0)
            j, cut = np.unravel_index(gain.argmax(), gain.shape)
            found = gain[j, cut] > _purity(*(whole[0, 0] * w)) * (1 + 1e-12)
            (l0, l1), (r0, r1) = left[j, cut].tolist(), (whole[j, 0] - left[j, cut]).tolist()
            return pa.Table.from_pylist([{"i": i, "feature": int(tries[i, j]) if found else LEAF, "bin": int(cut),
                                          "l0": l0, "l1": l1, "r0": r0, "r1": r1}])

        counts = blocks.coalesce(spark.sparkContext.defaultParallelism).mapInArrow(count, "i int, counts binary")
        chosen = counts.groupBy("i").applyInArrow(
            choose, "i long, feature long, bin long, l0 long, l1 long, r0 long, r1 long").collect()
        shared.unpersist()
        for r in sorted(chosen):
            node = large[r["i"]]
            plan.waits[node] = False
            if r["feature"] == LEAF:
                one, zero = (r["l1"] + r["r1"]) * plan.weights[1], (r["l0"] + r["r0"]) * plan.weights[0]
                plan.top["next"][node] = np.array(one / (zero + one), "<f4").view("<u4")
                continue
            plan.top[node] = r["feature"], r["bin"], len(plan.top)
            level = plan.level[node] + 1
            plan.top = np.append(plan.top, np.array([(LEAF, 0, 0)] * 2, NODE))
            plan.level = np.append(plan.level, [level, level])
            # Nodes at the last level are only counted, whatever their size.
            size = [r["l0"] + r["l1"], r["r0"] + r["r1"]]
            plan.size = np.append(plan.size, size if level < plan.depth else [0, 0])
            plan.waits = np.append(plan.waits, [True, True])


def fit_deep_trees(rows: DataFrame, features: str, label: str, weights: tuple[float, float], trees: int = 1,
                   tried: int | None = None, sampled: bool = False, depth: int = 30, seed: int = 42) -> "DeepTrees":
    """Grow ``trees`` on ARRAY<DOUBLE> ``features`` and a ``label`` of 0 or 1, whose rows weigh as ``weights`` says.

    Each split takes the best of ``tried`` features (all by default). With ``sampled`` every tree draws its own rows,
    with repeats, by their partition and place.
    """
    n = rows.count()
    ends = range_ends(rows, features, n, seed)
    blocks = row_blocks(rows, features, label, ends).checkpoint(eager=True)
    plan = _Plan(trees, len(ends), tried or len(ends), sampled, weights, depth, seed, np.array([(LEAF, 0, 0)] * trees, NODE),
                 np.zeros(trees, int), np.ones(trees, bool), np.full(trees, n))
    _split_together(blocks, plan)
    shared = rows.sparkSession.sparkContext.broadcast(plan)

    def deal(batches):
        for batch in batches:
            for block in batch.to_pylist():
                for bins, label, rows, times, at in shared.value.placed(**block):
                    for node in np.unique(at):
                        here = at == node
                        data = np.vstack([bins[:, rows[here]], label[rows[here]], times[here].astype(np.uint8)])
                        yield pa.RecordBatch.from_pylist(
                            [{"node": node, "part": block["part"], "nth": block["nth"], "data": data.tobytes()}], dealt)

    def grow(group: pa.Table) -> pa.Table:
        plan, node = shared.value, group["node"][0].as_py()
        held = sorted(group.select(["part", "nth", "data"]).to_pylist(), key=lambda r: (r["part"], r["nth"]))
        data = np.hstack([np.frombuffer(r["data"], np.uint8).reshape(plan.features + 2, -1) for r in held])
        tree = grown(data[:-2], data[-2], data[-1], plan.weights, plan.tried, plan.depth - int(plan.level[node]),
                     np.random.default_rng([plan.seed, node, 1]))
        return pa.table({"node": pa.array([node], pa.int32()), "nodes": pa.array([tree.tobytes()], pa.binary())})

    dealt = pa.schema([("node", pa.int32()), ("part", pa.int32()), ("nth", pa.int32()), ("data", pa.binary())])
    tasks = min(int(plan.waits.sum()) or 1, 3 * rows.sparkSession.sparkContext.defaultParallelism)
    groups = blocks.mapInArrow(deal, "node int, part int, nth int, data binary").repartition(tasks, "node")
    below = groups.groupBy("node").applyInArrow(grow, "node int, nodes binary").checkpoint(eager=True)
    return DeepTrees([e.tolist() for e in ends], trees, plan.top.tolist(), below)


@dataclass
class DeepTrees:
    """Fitted trees: the nodes that were split together, and the trees ``below`` them (``node``, ``nodes``)."""

    ends: list[list[float]]
    trees: int
    top: list[tuple[int, int, int]]
    below: DataFrame = field(repr=False)

    def joined(self) -> np.ndarray:
        """All nodes in one array, in which the first ``trees`` are the roots."""
        parts, end = [np.array([tuple(node) for node in self.top], NODE)], len(self.top)
        for r in self.below.orderBy("node").toLocalIterator():
            tree = np.frombuffer(r["nodes"], NODE).copy()
            tree["next"][tree["feature"] != LEAF] += end - 1
            parts[0][r["node"]] = tree[0]
            parts.append(tree[1:])
            end += len(tree) - 1
        return np.concatenate(parts)

    @cached_property
    def _probability(self):
        nodes = self.joined()
        columns = tuple(np.ascontiguousarray(nodes[c]) for c in NODE.names)
        shared = self.below.sparkSession.sparkContext.broadcast((columns, [np.array(e) for e in self.ends], self.trees))

        @F.arrow_udf("double")
        def probability(features: pa.Array) -> pa.Array:
            (feature, last, following), ends, trees = shared.value
            share = following.view("<f4")
            m, total = len(features), np.zeros(len(features))
            if not m:
                return pa.array(total)
            bins = in_ranges(features, ends).T.ravel()
            together = max(1, 50_000 // m)
            for tree in range(0, trees, together):
                roots = np.arange(tree, min(tree + together, trees))
                at, row = np.repeat(roots, m), np.tile(np.arange(m) * len(ends), len(roots))
                found, walking = np.zeros(len(at)), np.arange(len(at))
                while len(walking):
                    of = feature[at]
                    leaf = of == LEAF
                    if leaf.any():
                        found[walking[leaf]] = share[at[leaf]]
                        go = ~leaf
                        walking, at, row, of = walking[go], at[go], row[go], of[go]
                    at = following[at] + (bins[row + of] > last[at])
                for one in found.reshape(len(roots), m):  # in this order for any number of rows
                    total += one
            return pa.array(total / trees)

        return probability

    def probability(self, features: Column) -> Column:
        """Of label 1: the mean of the shares in the leaves that a row reaches."""
        return self._probability(features)
