"""Mix sources of documents to target weights.

The mix is handed out in blocks of equally many words by the Sainte-Laguë method: the next block goes to the part of a
source with the highest quotient of its target and 1, 3, 5, ... for its blocks so far. That gives whole quotas, as near
to the targets as blocks allow. Within a part, documents stand in a random order fixed by the seed, and its quota is
taken from the front, again from the start when it exceeds the part.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lapse.llm.batches import kept

WORD = r"[^ \t-\r]+"
#: Documents in a part of a source, about. A source of any size is spread over many parts.
PART = 2_000


def _seats(divisor: float) -> Column:
    """Blocks that a part has when every quotient above ``divisor`` has won one."""
    return F.floor(F.col("votes") / F.lit(float(divisor)) * 0.5 + 0.5).cast("long")


def apportioned(parties: DataFrame, seats: int, key: str) -> DataFrame:
    """``parties`` with ``seats``: how many of the seats go to each by the highest quotients votes / (2k + 1).

    The lowest quotient that still wins is searched over 64 values at a time, so only sums come to the driver. Of equal
    quotients, those with the lower ``key`` win.
    """
    n, total, most = parties.agg(F.count("*"), F.sum("votes"), F.max("votes")).first()
    if not total or not seats:
        return parties.withColumn("seats", F.lit(0).cast("long"))
    enough, few = total / (seats + n) / 2, float(most) * 1.01  # enough: all seats and more would go; few: none would
    while True:
        between = [float(d) for d in np.unique(np.linspace(enough, few, 66)) if enough < d < few]
        if not between:
            break
        won = parties.agg(*[F.sum(_seats(d)) for d in between]).first()
        if seats in won:
            return parties.withColumn("seats", _seats(between[won.index(seats)]))
        reach = sum(w > seats for w in won)
        enough, few = [enough, *between][reach], [*between, few][reach]
    # Equal quotients compete for the last seats.
    sure = parties.withColumn("seats", _seats(few))
    left = seats - sure.agg(F.sum("seats")).first()[0]
    more = sure.where(_seats(enough) > F.col("seats")).orderBy(key).limit(left).select(key, F.lit(1).alias("more"))
    return sure.join(more, key, "left").withColumn("seats", F.col("seats") + F.coalesce("more", F.lit(0))).drop("more")


def with_targets(sources: DataFrame, most: int) -> DataFrame:
    """``sources`` with ``target``: shares of all words by weight, each at most ``most`` times the source's own words.

    What a source can't take is shared out again among the others, until none is above its limit.
    """
    limit = F.col("source_size") * most
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    rate, full = (total or 0) / (weights or 1), 0
    while True:
        over = F.col("weight") * F.lit(float(rate)) > limit
        now, taken, rest = sources.agg(F.count_if(over), F.sum(F.when(over, limit)), F.sum(F.when(~over, F.col("weight")))).first()
        if now == full or not rest:
            return sources.withColumn("target", F.least(F.col("weight") * F.lit(float(rate)), limit.cast("double")))
        rate, full = (total - taken) / rest, now


def in_turn(sources: DataFrame, weights: int = 3) -> DataFrame:
    """``source`` with ``weight`` 1, 2, ... in turn, in the sources' order."""
    ranked = sources.select("source").orderBy("source").rdd.zipWithIndex().map(lambda x: (x[0][0], x[1] % weights + 1))
    return sources.sparkSession.createDataFrame(ranked, sources.select("source", F.lit(1).cast("long").alias("weight")).schema)


def mixed(docs: DataFrame, weights: DataFrame | None = None, seed: int = 7, block: int = 16, most: int = 3,
          id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Per document: ``size`` in words, its source's ``source_size`` and ``target``, and ``taken``, the words that the mix takes.

    The mix is as large as all documents together. ``weights`` has a positive ``weight`` for each ``source``, a struct of
    ``missing`` and ``name`` as below; by default they are 1, 2 and 3 in turn, by name. A null source is one of its own
    and comes last; a null text has no words. No document is taken more than ``most`` times. Repeated rows are
    documents of their own. The same documents and seed give the same mix, however they are stored.
    """
    source = F.struct(docs[source_col].isNull().alias("missing"), F.coalesce(docs[source_col].cast("string"), F.lit("")).alias("name"))
    size = F.coalesce(F.regexp_count(docs[text_col], F.lit(WORD)), F.lit(0)).cast("long")
    rows = kept(docs.select(docs[id_col].alias("doc_id"), source.alias("source"), size.alias("size")))
    sources = kept(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs")))
    sources = kept(with_targets(sources.join(in_turn(sources) if weights is None else weights, "source"), most))

    order = F.xxhash64("doc_id", F.lit(seed))
    part = F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.ceil(F.col("docs") / PART))
    dealt = rows.join(sources, "source").select(
        "doc_id", "size", "source_size", "target", F.struct("source", part.alias("part")).alias("part"), order.alias("order"))
    votes = F.max("target") * F.sum("size") / F.greatest(F.max("source_size"), F.lit(1))
    parts = kept(dealt.groupBy("part").agg(F.sum("size").alias("part_size"), votes.alias("votes")))
    blocks = round((parts.agg(F.sum("part_size")).first()[0] or 0) / block)
    quotas = apportioned(parts, blocks, "part").select(
        "part", "part_size", F.least(F.col("seats") * block, F.col("part_size") * most).alias("quota"))

    before = Window.partitionBy("part").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.floor(F.col("quota") / F.greatest("part_size", F.lit(1)))
    once_more = F.least(F.col("quota") - whole * F.col("part_size") - F.coalesce(F.sum("size").over(before), F.lit(0)), F.col("size"))
    return dealt.join(quotas, "part").select(
        F.col("doc_id").alias(id_col), "size", "source_size", "target",
        (whole * F.col("size") + F.greatest(once_more, F.lit(0))).cast("long").alias("taken"))
