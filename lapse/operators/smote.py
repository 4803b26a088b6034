"""SMOTE: balance the labels by interpolating between minority rows and their near neighbours.

Synthetic rows are generated where the data lives: each minority row knows
how many copies it makes from its seeded rank, draws its neighbour and the
interpolation factor from hashes of (seed, synthetic index), and is joined to
that neighbour's features. Nothing passes through the driver but counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.functions.arrays import interpolate
from lapse.functions.hashing import hash_rank, key_hash, uniform
from lapse.operators.neighbours import TooFewRows, minority_label, nearest_neighbours

LABEL = "churn_label"


def smote(df: DataFrame, k: int = 5, seed: int = 42, exact: bool = True, label: str = LABEL,
          key: str = "customer_id", features: str = "features") -> DataFrame:
    """Originals plus (majority - minority) synthetic minority rows.

    Output: row_id (the customer id for originals; distinct negative ids for
    synthetic rows), is_synthetic, churn_label, features.
    """
    rows = df.where(F.col(label).isNotNull()).select(key, label, features)
    minority, m, big = minority_label(rows, label)
    originals = rows.select(
        F.col(key).cast("bigint").alias("row_id"), F.lit(False).alias("is_synthetic"),
        F.col(label).cast("int").alias(label), features,
    )
    needed = big - m
    if needed == 0:
        return originals
    if m < 2:
        raise TooFewRows(f"label {minority} has {m} row(s); SMOTE needs at least two")
    k = min(k, m - 1)
    minority_rows = rows.where(F.col(label) == minority)
    nbrs = nearest_neighbours(minority_rows, k, exact=exact, key=key, features=features)

    per_row, extra = divmod(needed, m)
    ranked = hash_rank(minority_rows, key, seed, "smote")
    r = F.col("_rank")
    copies = F.lit(per_row) + F.when(r < extra, 1).otherwise(0)
    start = r * per_row + F.least(r, F.lit(extra))
    seeds = (
        ranked.where(copies > 0)
        .select(F.col(key).alias("customer_id"), F.col(features).alias("_x"),
                F.explode(F.sequence(start, start + copies - 1)).alias("_j"))
        .withColumn("rank", (F.pmod(key_hash(seed, "neighbour", F.col("_j")), F.lit(k)) + 1).cast("int"))
        .withColumn("_u", uniform(seed, "gap", F.col("_j")))
    )
    partner = nbrs.select("customer_id", "rank", "neighbour_id")
    other = minority_rows.select(F.col(key).alias("neighbour_id"), F.col(features).alias("_y"))
    synthetic = (
        seeds.join(partner, ["customer_id", "rank"], "inner")
        .join(other, "neighbour_id", "inner")
        .select(
            (-(F.col("_j") + 1)).cast("bigint").alias("row_id"),
            F.lit(True).alias("is_synthetic"),
            F.lit(minority).cast("int").alias(label),
            interpolate(F.col("_x"), F.col("_y"), F.col("_u")).alias(features),
        )
    )
    return originals.unionByName(synthetic)
