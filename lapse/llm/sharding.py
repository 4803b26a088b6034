"""Spread documents over shards of equal counts and keep linked documents together.

Balanced label propagation: the shard is a document's label. In each round, linked documents move towards the shard
where most of their group is, as far as that shard's quota has room. Documents with the same links are
interchangeable, so the rounds work on counts by group and shard, and a group of any size has at most as many rows
as there are shards. A last step levels the counts exactly, first by documents without links.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lapse.llm.batches import computed, kept, texts_of

ROUNDS = 4
#: Rows that are numbered by one task.
RUN = 100_000


def _share(*columns: str | Column) -> Column:
    """An even random number from 0 to 1 that depends only on the columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / (1 << 30)


def numbered(df: DataFrame, by: list[str], first: str, key: str, rows: int) -> DataFrame:
    """``df`` with ``number``: 0, 1, ... among the rows with the same ``by``, those with lower ``first`` before others.

    Rows are dealt by ``key`` into runs that are numbered apart and shifted by the sizes of earlier runs, so no
    task sees all rows of a hot group.
    """
    runs = -(-rows // RUN) or 1
    dealt = df.withColumn("run", F.col(first).cast("long") * runs + F.pmod(F.xxhash64(key, F.lit(3)), F.lit(runs)))
    earlier = Window.partitionBy(*by).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(*by, "run").agg(F.count("*").alias("n"))
    shifts = sizes.select(*by, "run", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shift"))
    place = F.row_number().over(Window.partitionBy(*by, "run").orderBy(key, *[c for c in df.columns if c != key])) - 1
    placed = dealt.withColumn("place", place).join(shifts, [*by, "run"])
    return placed.withColumn("number", F.col("place") + F.col("shift")).drop("run", "place", "shift")


def _propagated(groups: DataFrame, shards: int, quota: float) -> DataFrame:
    """Counts ``n`` of documents by ``link`` and ``shard`` after all rounds."""
    for turn in range(ROUNDS):
        load = {r["shard"]: r["n"] for r in groups.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        # At most one number for each shard comes to the driver.
        room = F.array(*[F.lit(max(0.0, quota - load.get(s, 0))) for s in range(shards)])
        pull = F.struct("n", _share("link", "shard", F.lit(turn)).alias("tie"), "shard")
        goals = groups.groupBy("link").agg(F.max(pull)["shard"].alias("goal"))
        votes = groups.join(goals, "link")
        asked = votes.where("shard <> goal").groupBy("goal").agg(F.sum("n").alias("n")).collect()
        wanted = {r["goal"]: r["n"] for r in asked}
        part = F.least(F.lit(1.0), F.get(room, F.col("goal")) / F.get(F.array(*[F.lit(float(wanted.get(s, 1))) for s in range(shards)]), F.col("goal")))
        going = F.when(F.col("shard") == F.col("goal"), 0).otherwise(F.floor(F.col("n") * part + _share("link", "shard", F.lit(-turn - 1))))
        moves = computed(votes, "link", "shard", "goal", "n", F.least("n", going).cast("long").alias("going"))
        stay = moves.select("link", "shard", (F.col("n") - F.col("going")).alias("n"))
        come = moves.select("link", F.col("goal").alias("shard"), F.col("going").alias("n"))
        groups = kept(stay.union(come).where("n > 0").groupBy("link", "shard").agg(F.sum("n").alias("n")))
    return groups


def sharded(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``size`` (bytes of its text and 16 more), ``text_crc32``, ``shard`` and ``slot``.

    Documents are linked if their texts are equal. Shards differ by at most one document; slots are gapless from 0
    in each. A null text counts as empty. Repeated rows are documents of their own.
    """
    texts = texts_of(docs, id_col, text_col)
    rows = kept(
        texts.select(
            "doc_id",
            (F.octet_length("text") + 16).cast("long").alias("size"),
            F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
            F.xxhash64("text", F.octet_length("text")).alias("link"),
        ).withColumn("start", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(shards)).cast("int"))
    )
    total = rows.count()
    by_shard = rows.groupBy("link", F.col("start").alias("shard")).agg(F.count("*").alias("n"))
    linked = by_shard.groupBy("link").agg(F.sum("n").alias("members")).where("members > 1").select("link")
    groups = _propagated(kept(by_shard.join(linked, "link")), shards, total / shards)

    # Each member draws its shard by the group's counts; what chance leaves uneven, the last step levels.
    ends = groups.groupBy("link").agg(F.array_sort(F.collect_list(F.struct("shard", "n"))).alias("parts"), F.sum("n").alias("members"))
    drawn = F.aggregate(
        "parts",
        F.struct(F.col("draw").alias("left"), F.lit(-1).alias("shard")),
        lambda done, x: F.struct(
            (done["left"] - x["n"]).cast("double").alias("left"),
            F.when((done["left"] < x["n"]) & (done["shard"] < 0), x["shard"]).otherwise(done["shard"]).alias("shard"),
        ),
        lambda done: done["shard"],
    )
    placed = rows.join(ends, "link", "left").withColumn("draw", (_share("doc_id", F.lit(2)) * F.col("members")).cast("double"))
    alone = F.col("members").isNull()
    rows = kept(
        computed(placed, "doc_id", "size", "text_crc32", alone.alias("alone"), F.when(alone, F.col("start")).otherwise(drawn).alias("shard"))
    )

    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    counts = {r["shard"]: r["n"] for r in rows.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    at = kept(numbered(rows, ["shard"], "alone", "doc_id", total // shards))
    over = F.col("number") >= F.get(F.array(*[F.lit(q) for q in quotas]), F.col("shard"))
    spare = at.where(over).drop("number", "shard").withColumn("all", F.lit(0))
    spare = numbered(spare, ["all"], "alone", "doc_id", sum(max(0, counts.get(s, 0) - q) for s, q in enumerate(quotas)))
    # Free slots in order of their shards: the first one with enough before it takes the row.
    free = [max(0, q - counts.get(s, 0)) for s, q in enumerate(quotas)]
    before = [0, *accumulate(free)]
    goal, slot = F.lit(None).cast("int"), F.lit(None).cast("long")
    for s in range(shards):
        here = (F.col("number") >= before[s]) & (F.col("number") < before[s + 1])
        goal = F.when(here, s).otherwise(goal)
        slot = F.when(here, F.col("number") - before[s] + min(counts.get(s, 0), quotas[s])).otherwise(slot)
    columns = ["doc_id", "size", "text_crc32"]
    stay = at.where(~over).select(*columns, F.col("shard").cast("int"), F.col("number").cast("long").alias("slot"))
    return stay.union(spare.select(*columns, goal.cast("int").alias("shard"), slot.cast("long").alias("slot")))


def assigned(docs: DataFrame) -> DataFrame:
    """Places in 40 shards under the law of equal counts."""
    return sharded(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
