"""Seeded, partition-independent randomness from hashes of row keys.

``rand(seed)`` depends on how rows are split into partitions; these helpers
depend only on the seed and the key, so folds, holdouts and synthetic rows
are identical however the data is partitioned or ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MANTISSA = 2 ** 53

# Buckets used to rank rows in parallel; a constant so that ranks never depend on the cluster.
RANK_BUCKETS = 1024


def key_hash(seed: int, salt: str, *cols: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(salt), *cols)


def uniform(seed: int, salt: str, *cols: Column) -> Column:
    """A value in [0, 1) drawn from the seed and the key columns."""
    return F.pmod(key_hash(seed, salt, *cols), F.lit(_MANTISSA)).cast("double") / F.lit(float(_MANTISSA))


def hash_rank(df: DataFrame, key: str, seed: int, salt: str, within: list[str] | None = None,
              rank_col: str = "_rank") -> DataFrame:
    """Add a dense 0-based rank of each row within ``within`` groups, in seeded hash order.

    The order is (bucket, hash, key) with the bucket taken from the hash. Rows
    are numbered inside each (group, bucket) in parallel; a running sum over
    the small table of bucket sizes gives each bucket's offset. No step puts a
    whole group in one task.
    """
    within = within or []
    h = key_hash(seed, salt, F.col(key))
    tagged = df.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(RANK_BUCKETS)))
    sizes = tagged.groupBy(*within, "_b").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*within).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*within, "_b", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(*within, "_b").orderBy("_h", key)
    # The offsets table has at most RANK_BUCKETS rows per group: a proven bound, so it is broadcast.
    return (
        tagged.join(F.broadcast(offsets), [*within, "_b"], "inner")
        .withColumn(rank_col, (F.col("_off") + F.row_number().over(inner) - 1).cast("bigint"))
        .drop("_h", "_b", "_off")
    )
