"""k nearest same-label neighbours in feature space, without comparing all pairs.

Space is halved again and again, each time across the feature that spreads most, until a cell holds about
``CELL_ROWS`` rows. Then:

1. each row is compared with the rows of its own cell; this gives a distance ``r`` within which its k nearest must lie;
2. the row visits the other cells that may hold a row within ``r``, which few do.

With more rows there are more cells, and each is smaller, so the work grows about as the number of rows. The approximate
search takes a smaller distance in step 2, so it visits fewer cells and may miss some of the farther neighbours. Both
emit exactly k neighbours per row, ordered by distance and then by the neighbour's id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.session import materialize

CELL_ROWS = 500  # about
CUT_ROWS = 16  # sampled rows in a cell, from which the cuts are chosen
CELLS = 8_192  # at most; cells of larger tables have more rows
AT_ONCE = 1 << 20  # distances that a task holds at a time
APPROXIMATE_REACH = 0.7  # share of the safe distance that the approximate search covers


class TooFewRows(ValueError):
    """The minority label has fewer than two rows: no neighbour exists."""


def minority_label(df: DataFrame, label: str = "churn_label") -> tuple[int, int, int]:
    """(minority label, its count, the other label's count); label 1 wins a tie."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if set(counts) - {0, 1} or not counts:
        raise ValueError(f"expected labels 0 and 1, found {sorted(counts)}")
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    return (1, n1, n0) if n1 <= n0 else (0, n0, n1)


def _top_k(pairs: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("customer_id").orderBy("distance", "neighbour_id")
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("customer_id", F.col("rank").cast("int"), "neighbour_id", "distance")
    )


@dataclass
class Cells:
    """Cuts through feature space as a binary tree. Node 0 is the root; a node without a cut is a cell."""

    feature: np.ndarray  # -1 in a cell
    value: np.ndarray  # rows up to it go left
    left: np.ndarray  # the right node follows
    low: np.ndarray | None = None  # the least and greatest value of each feature in a node
    high: np.ndarray | None = None

    @classmethod
    def cut(cls, sample: np.ndarray, least: int) -> Cells:
        """Cells with at least ``least`` rows of ``sample`` each, and fewer than twice as many where values allow."""
        nodes, waiting = [[-1, 0.0, -1]], [(0, sample)]
        while waiting:
            node, rows = waiting.pop()
            if len(rows) < 2 * least:
                continue
            # The spread of most rows counts; single extreme values do not.
            tenth, ninth = np.quantile(rows, [0.1, 0.9], axis=0)
            for feature in np.argsort(tenth - ninth, kind="stable"):
                column = np.sort(rows[:, feature])
                ends = np.flatnonzero(column[:-1] < column[1:]) + 1
                ends = ends[(ends >= least) & (ends <= len(rows) - least)]
                if len(ends):
                    value = column[ends[np.argmin(np.abs(ends - len(rows) // 2))] - 1]
                    below = rows[:, feature] <= value
                    nodes[node] = [feature, value, len(nodes)]
                    waiting += [(len(nodes), rows[below]), (len(nodes) + 1, rows[~below])]
                    nodes += [[-1, 0.0, -1], [-1, 0.0, -1]]
                    break
        feature, value, left = zip(*nodes)
        return cls(np.array(feature), np.array(value), np.array(left))

    def of(self, x: np.ndarray) -> np.ndarray:
        """The cell of each row."""
        at = np.zeros(len(x), np.int64)
        going = np.flatnonzero(self.feature[at] >= 0)
        while len(going):
            node = at[going]
            at[going] = self.left[node] + (x[going, self.feature[node]] > self.value[node])
            going = going[self.feature[at[going]] >= 0]
        return at

    def bounded(self, bounds: dict[int, tuple[list[float], list[float]]]) -> Cells:
        """With the bounds of all nodes, from those of the cells."""
        low, high = (np.zeros((len(self.feature), len(next(iter(bounds.values()))[0]))) for _ in range(2))
        for node in reversed(range(len(self.feature))):  # children come after their parent
            if self.feature[node] < 0:
                low[node], high[node] = bounds[node]
            else:
                both = slice(self.left[node], self.left[node] + 2)
                low[node], high[node] = low[both].min(axis=0), high[both].max(axis=0)
        return Cells(self.feature, self.value, self.left, low, high)

    def within(self, x: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row's place and a cell whose bounds are no farther from it than its ``reach``."""
        places, cells, waiting = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [(0, np.arange(len(x)))]
        while waiting:
            node, rows = waiting.pop()
            gap = np.maximum(np.maximum(self.low[node] - x[rows], x[rows] - self.high[node]), 0.0)
            rows = rows[np.sqrt((gap * gap).sum(axis=1)) * (1 - 1e-9) <= reach[rows]]
            if not len(rows):
                continue
            if self.feature[node] < 0:
                places.append(rows)
                cells.append(np.full(len(rows), node))
            else:
                waiting += [(self.left[node], rows), (self.left[node] + 1, rows)]
        return np.concatenate(places), np.concatenate(cells)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=np.float64)


def _nearest(ids: np.ndarray, x: np.ndarray, other_ids: np.ndarray, y: np.ndarray, k: int,
             reach: np.ndarray | None = None) -> pd.DataFrame:
    """The ``k`` nearest others of each row, no farther than its ``reach``; ties go to the smaller id."""
    order = np.argsort(other_ids, kind="stable")
    other_ids, y = other_ids[order], np.ascontiguousarray(y[order].T)
    parts, step = [], max(1, AT_ONCE // max(len(other_ids), 1))
    for start in range(0, len(ids), step):
        some, distance = slice(start, start + step), 0.0
        for j, column in enumerate(y):
            gap = x[some, j, None] - column
            gap *= gap
            distance = distance + gap if j == 0 else np.add(distance, gap, out=distance)
        distance = np.sqrt(distance)
        distance[ids[some, None] == other_ids] = np.inf
        last = np.partition(distance, k - 1, axis=1)[:, k - 1] if k < distance.shape[1] else np.full(len(distance), np.inf)
        if reach is not None:
            last = np.minimum(last, reach[some])
        row, at = np.nonzero((distance <= last[:, None]) & np.isfinite(distance))
        found = distance[row, at]
        order = np.lexsort((at, found, row))
        row, at, found = row[order], at[order], found[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        parts.append(pd.DataFrame({"customer_id": ids[some][row[best]], "neighbour_id": other_ids[at[best]], "distance": found[best]}))
    return pd.concat(parts)


def _search(base: DataFrame, m: int, k: int, exact: bool) -> DataFrame:
    """k-nearest search among rows (customer_id, _x) with pairwise distinct vectors; needs k < m."""
    context = base.sparkSession.sparkContext
    # Sampled rows are rows too, so every cell has k others for each of its rows.
    least = max(CUT_ROWS, k + 1)
    wanted = min(CELLS, -(-m // CELL_ROWS)) * least
    sample = base.orderBy(F.xxhash64("customer_id"), "customer_id").limit(wanted).select("_x").toPandas()
    cells = Cells.cut(_matrix(sample["_x"]), least)
    cuts = context.broadcast(cells)

    @F.pandas_udf("int")
    def cell(x: pd.Series) -> pd.Series:
        return pd.Series(cuts.value.of(_matrix(x)) if len(x) else [], dtype="int32")

    rows = materialize(base.select("customer_id", "_x", cell("_x").alias("_cell")))
    width = sample["_x"].map(len).max()
    bounds = rows.groupBy("_cell").agg(*[f(F.col("_x")[j]).alias(f"{f.__name__}{j}") for f in (F.min, F.max) for j in range(width)])
    bounded = context.broadcast(cells.bounded({r[0]: (r[1 : width + 1], r[width + 1 :]) for r in bounds.collect()}))
    share = 1.0 if exact else APPROXIMATE_REACH

    def own(held: pd.DataFrame) -> pd.DataFrame:
        """Step 1: the nearest of the same cell, and which other cells to visit."""
        ids, x = held["customer_id"].to_numpy(), _matrix(held["_x"])
        near = _nearest(ids, x, ids, x, k)
        reach = near.groupby("customer_id")["distance"].max().reindex(ids).to_numpy()
        place, there = bounded.value.within(x, reach * share)
        other = there != held["_cell"].iloc[0]
        place, there = place[other], there[other]
        visits = pd.DataFrame({
            "customer_id": ids[place], "neighbour_id": None, "distance": reach[place], "_cell": there,
            "_x": held["_x"].to_numpy()[place]})
        return pd.concat([near.assign(_cell=None, _x=None).astype(object), visits.astype(object)])

    def visited(guests: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        """Step 2: the nearest of a visited cell."""
        if guests.empty:
            return pd.DataFrame({"customer_id": [], "neighbour_id": [], "distance": []}, dtype="int64")
        return _nearest(guests["customer_id"].to_numpy(), _matrix(guests["_x"]), held["customer_id"].to_numpy(),
                        _matrix(held["_x"]), k, guests["distance"].to_numpy())

    found = "customer_id bigint, neighbour_id bigint, distance double"
    first = materialize(rows.groupBy("_cell").applyInPandas(own, f"{found}, _cell int, _x array<double>"))
    second = first.where("_cell IS NOT NULL").groupBy("_cell").cogroup(rows.groupBy("_cell")).applyInPandas(visited, found)
    return _top_k(first.where("_cell IS NULL").select("customer_id", "neighbour_id", "distance").union(second), k)


SALTS = 256  # splits of one feature vector shared by very many rows


def _identical_vectors(base: DataFrame, k: int) -> DataFrame:
    """One row per distinct vector: its row count and its k + 1 smallest ids.

    Rows sharing a vector are ranked inside salted parts of the group, so even
    a vector shared by a third of all rows is handled by many tasks.
    """
    salted = base.withColumn("_s", F.pmod(F.xxhash64("customer_id"), F.lit(SALTS)))
    in_part = Window.partitionBy("_x", "_s").orderBy("customer_id")
    parts = (
        salted.withColumn("_r", F.row_number().over(in_part))
        .groupBy("_x", "_s")
        .agg(F.count(F.lit(1)).alias("_n"),
             F.collect_list(F.when(F.col("_r") <= k + 1, F.col("customer_id"))).alias("_part_ids"))
    )
    return (
        parts.groupBy("_x")
        .agg(F.sum("_n").alias("_g"),
             F.slice(F.array_sort(F.flatten(F.collect_list("_part_ids"))), 1, k + 1).alias("_ids"))
        .withColumn("_vid", F.element_at("_ids", 1))
    )


def nearest_neighbours(rows: DataFrame, k: int, exact: bool = True, key: str = "customer_id",
                       features: str = "features") -> DataFrame:
    """For each row, its ``k`` nearest other rows: (customer_id, rank, neighbour_id, distance).

    Identical vectors are collapsed first: rows sharing a vector are each
    other's neighbours at distance 0 (smallest ids first), and only rows
    whose vector is shared by k rows or fewer look further, through a search
    among distinct vectors. A vector held by millions of rows thus never
    enters the pairwise stage more than once.
    """
    base = rows.select(F.col(key).alias("customer_id"), F.col(features).alias("_x"))
    m = base.count()
    if m < 2:
        raise TooFewRows(f"need at least two rows to find neighbours, found {m}")
    k = min(k, m - 1)
    groups = materialize(_identical_vectors(base, k))
    d = groups.count()
    pair = F.struct(F.col("distance"), F.col("neighbour_id"))

    # Distance-0 neighbours: the group's smallest ids other than the row itself.
    members = base.join(groups.select("_x", "_vid", "_g", "_ids"), "_x", "inner").select(
        "customer_id", "_vid", "_g",
        F.slice(F.filter("_ids", lambda i: i != F.col("customer_id")), 1, k).alias("_own"))
    own = F.transform("_own", lambda i: F.struct(F.lit(0.0).alias("distance"), i.alias("neighbour_id")))

    small = groups.where(F.col("_g") <= k)
    if d > 1 and small.limit(1).count() > 0:
        vectors = groups.select(F.col("_vid").alias("customer_id"), "_x")
        near = _search(vectors, d, min(k, d - 1), exact).join(
            small.select(F.col("_vid").alias("customer_id")), "customer_id", "left_semi")
        # Expand each neighbouring vector into its (at most k + 1 smallest) row ids.
        ids = groups.select(F.col("_vid").alias("_nvid"), "_ids")
        outside = (
            near.join(ids, near["neighbour_id"] == ids["_nvid"], "inner")
            .select(F.col("customer_id").alias("_vid"), "distance", F.explode("_ids").alias("neighbour_id"))
            .withColumn("_o", F.row_number().over(
                Window.partitionBy("_vid").orderBy("distance", "neighbour_id")))
            .where(F.col("_o") <= k)
            .groupBy("_vid").agg(F.array_sort(F.collect_list(pair)).alias("_out"))
        )
        members = members.join(outside, "_vid", "left")
        merged = F.slice(F.concat(own, F.coalesce(F.col("_out"), F.array().cast(
            "array<struct<distance:double,neighbour_id:bigint>>"))), 1, k)
    else:
        merged = own
    return members.select("customer_id", F.posexplode(merged).alias("_pos", "_n")).select(
        "customer_id", (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_n.neighbour_id").alias("neighbour_id"), F.col("_n.distance").alias("distance"))
