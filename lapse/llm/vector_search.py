"""Exact search for the highest inner products, block by block.

A component of a vector is a term with a whole-number weight. Vectors lie in blocks; a block knows each term's highest
and lowest weight, and with them the most that any of its vectors can score for a query. A query visits blocks from
the most promising on, scores all vectors of a block at once, and stops when no block left can change its results.
Bounds are exact, so results are those of a full search.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lapse.llm.batches import kept

BLOCK = 256
#: Vectors in one task, and queries that meet them there.
SHARD, QUERIES = 8_192, 32_768


def whole_vectors(vectors: DataFrame, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``terms``, each component times ``scale`` and rounded down.

    Vectors that are null, or hold a null, infinite or undefined component, are left out, and so are rows without
    an id. A row that repeats another whole counts once.
    """
    x = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("x"))
    finite = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    good = x.where(F.col("vec_id").isNotNull() & F.col("x").isNotNull() & finite)
    return good.select("vec_id", F.transform("x", lambda v: F.floor(v * scale)).alias("terms")).distinct()


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    """One row for each vector; shorter ones end in zeros."""
    out = np.zeros((len(rows), width))
    for i, x in enumerate(rows):
        out[i, : len(x)] = x
    return out


def best(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` highest scores of each query among ``rows``, ties to the smaller ``vec_id``."""
    width = max(map(len, [*queries["terms"], *rows["terms"]]), default=0)
    asked, held = _matrix(queries["terms"], width), _matrix(rows["terms"], width)
    if np.abs(asked).sum(axis=1).max(initial=0) * np.abs(held).max(initial=0) >= 2**52:
        asked, held = ([[int(v) for v in x] for x in m] for m in (asked, held))  # Python's whole numbers don't round
        asked, held = np.array(asked, object), np.array(held, object)
    # Vectors whose heaviest term is the same lie together, which keeps the bounds of a block tight.
    heavy = np.abs(held).argmax(axis=1) if width else np.zeros(len(held), int)
    order = np.lexsort((held[np.arange(len(held)), heavy].astype(float), heavy)) if width else np.arange(len(held))
    held, ids = held[order], rows["vec_id"].to_numpy()[order]
    blocks = [slice(i, i + BLOCK) for i in range(0, len(held), BLOCK)]
    high, low = (np.stack([f(held[b], axis=0) for b in blocks]) for f in (np.max, np.min))
    most = np.maximum(asked, 0) @ high.T + np.minimum(asked, 0) @ low.T
    visits = np.argsort(-most.astype(float), axis=1, kind="stable")

    own = queries["vec_id"].to_numpy()
    scores = np.full((len(asked), k), -np.inf, dtype=held.dtype)
    found = np.full((len(asked), k), np.iinfo(np.int64).max)
    going = np.arange(len(asked))
    for turn in range(len(blocks)):
        going = going[most[going, visits[going, turn]] >= scores[going, -1]]  # a tie may have a smaller id
        for b in np.unique(visits[going, turn]):
            who = going[visits[going, turn] == b]
            new = asked[who] @ held[blocks[b]].T
            near = np.broadcast_to(ids[blocks[b]], new.shape)
            new = np.where(near == own[who][:, None], -np.inf, new)
            new, near = np.hstack([scores[who], new]), np.hstack([found[who], near])
            top = np.lexsort((near, -new), axis=1)[:, :k]
            scores[who], found[who] = np.take_along_axis(new, top, 1), np.take_along_axis(near, top, 1)
    of, at = np.nonzero(scores > -np.inf)
    return pd.DataFrame({"query_id": own[of], "vec_id": found[of, at], "score": [int(s) for s in scores[of, at]]})


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best vectors, all if fewer.

    Both tables have ``vec_id`` and ``terms``. A query isn't compared with vectors of its own id. Vectors of
    different lengths are compared over their common components.
    """
    shards, parts = (-(-df.count() // size) or 1 for df, size in ((vectors, SHARD), (queries, QUERIES)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    held = vectors.select("vec_id", "terms", deal(shards).alias("shard"), every(parts).alias("part"))
    asked = queries.select("vec_id", "terms", every(shards).alias("shard"), deal(parts).alias("part"))

    def meet(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "vec_id", "score")})
        return best(left, right, k)

    found = asked.groupBy("shard", "part").cogroup(held.groupBy("shard", "part")).applyInPandas(
        meet, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_of_sample(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The best vectors for each one whose id is divisible by ``every``."""
    terms = kept(whole_vectors(vectors))
    return top_scores(terms, terms.where(F.col("vec_id") % every == 0), k)
