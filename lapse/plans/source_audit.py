"""Find source rows whose references lead nowhere, before joins lose them without a word."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.session import materialize
from lapse.sources.tables import Tables

#: Each link that the feature table joins on: referring table, its column, and the table that has a column of that name.
LINKS = [
    ("shop_orders", "customer_id", "customers"),
    ("sessions", "customer_id", "customers"),
    ("session_events", "customer_id", "customers"),
    ("order_items", "order_id", "shop_orders"),
    ("refunds", "order_id", "shop_orders"),
    ("order_items", "variant_id", "product_variants"),
    ("product_variants", "product_id", "products"),
    ("sessions", "device_id", "devices"),
]
#: A lost key's rows are dealt into so many parts, so that one key with most of a table does not fill one task.
PARTS = 16


def _every_link(build) -> DataFrame:
    """The rows that ``build`` gives for each link, under the link's name."""
    found = [build(t, c, other).select(F.lit(f"{t}.{c}").alias("link"), "*") for t, c, other in LINKS]
    together = found[0]
    for one in found[1:]:
        together = together.unionByName(one)
    return together


def lost_keys(tables: Tables) -> DataFrame:
    """``link``, ``key`` and its number of rows, for every key that the other table lacks.

    Rows are counted by key before they are compared, so a hot key is one row in the join.
    """
    def of_link(table: str, column: str, other: str) -> DataFrame:
        keys = tables.table(table).where(F.col(column).isNotNull()).groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("rows"))
        return keys.join(tables.table(other).select(F.col(column).alias("key")), "key", "left_anti")
    return _every_link(of_link)


def write_quarantine(tables: Tables, lost: DataFrame, root: str) -> None:
    """Write every row with a lost key, with all columns it is stored with, to ``<root>/link=<link>``.

    ``root`` should be new: a folder that is there already is left alone, and the job fails.
    """
    part = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    for table, column, _ in LINKS:
        name = f"{table}.{column}"
        rows = tables.stored(table)
        keys = lost.where(F.col("link") == name).select("key", part)
        dealt = F.pmod(F.xxhash64(*[rows[c] for c in tables.table(table).columns]), F.lit(PARTS))
        same = (rows[column] == keys["key"]) & (dealt == keys["part"])
        rows.join(keys, same, "left_semi").write.parquet(os.path.join(root, f"link={name}"))


def source_audit(tables: Tables, quarantine: str) -> DataFrame:
    """Per link: rows in all, rows without a key, and rows and keys that lead nowhere. The last go to ``quarantine``."""
    lost = materialize(lost_keys(tables))
    write_quarantine(tables, lost, quarantine)
    totals = _every_link(lambda table, column, _: tables.table(table).agg(
        F.count(F.lit(1)).alias("all_rows"), F.count_if(F.col(column).isNull()).alias("null_rows")))
    losses = lost.groupBy("link").agg(F.sum("rows").alias("lost_rows"), F.count(F.lit(1)).alias("lost_keys"))
    none = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return totals.join(losses, "link", "left").select("link", "all_rows", "null_rows", none("lost_rows"), none("lost_keys"))
