"""N-grams of words across whole texts: what each adds to a text's log probability.

A text's log probability is that of its spelling plus a weight for each of its n-grams that trusted text has too. A
weight holds what is gained by having seen the n-gram, and what is lost to it as the context of the next word. So the
model stays a table: documents send the counts of their n-grams, and one join adds the weights up.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.batches import FILTER_BITS, WordCache, kept, member_bits

#: Stand for what comes before and after a text, and for the context of no words.
START, END, NOTHING = 1, 2, 3
#: The most frequent n-grams are known to every task, 3 MB at most, so that none of them is a hot key of the join.
FREQUENT = 200_000


def _word(word: str) -> int:
    return int.from_bytes(blake2b(word.encode(), digest_size=8).digest(), "little", signed=True)


def _joined(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of n-grams from those of all but the last word, and of the last."""
    mixed = (before.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ word.view(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed ^ (mixed >> np.uint64(29))).view(np.int64)


def _grams(text: str | None, number: WordCache) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of single words, pairs and triples, each from the text's start to its end."""
    words = np.array([START, START, *map(number.__getitem__, (text or "").split()), END], np.int64)
    pairs = _joined(words[:-1], words[1:])
    return words, pairs, _joined(pairs[:-1], words[2:])


def vocabulary(texts: DataFrame) -> DataFrame:
    """Each different word as a ``text``, with its hash as ``doc_id``."""

    def run(batches):
        for batch in batches:
            words = list({word for text in batch.column("text") for word in (text.as_py() or "").split()})
            yield pa.RecordBatch.from_arrays([pa.array(map(_word, words), pa.int64()), pa.array(words, pa.string())], ["doc_id", "text"])

    return texts.select("text").mapInArrow(run, "doc_id bigint, text string").dropDuplicates(["doc_id"])


def weights(texts: DataFrame, spelling: DataFrame, discounts: Callable[[DataFrame], list[float]]) -> DataFrame:
    """``gram``, its ``weight``, and ``n``, how often it occurs. ``spelling`` has the log probability ``score`` of each ``word``."""
    names = ["gram3", "context3", "gram2", "context2", "gram1"]

    def run(batches):
        number = WordCache(_word)
        for batch in batches:
            parts = [_grams(text.as_py(), number) for text in batch.column("text")]
            if parts:
                rows = [(t, p[:-1], p[1:], w[1:-1], w[2:]) for w, p, t in parts]
                columns = [np.concatenate(c) for c in zip(*rows)]
                _, at, n = np.unique(columns[0], return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(c[at]) for c in columns] + [pa.array(n, pa.int64())], [*names, "n"])

    same = lambda *columns: [F.first(c).alias(c) for c in columns]
    triples = texts.select("text").mapInArrow(run, ", ".join(f"{c} bigint" for c in [*names, "n"]))
    counts = {3: kept(triples.groupBy("gram3").agg(F.sum("n").alias("n"), *same(*names[1:])))}
    counts[2] = kept(counts[3].groupBy("gram2").agg(F.count("*").alias("n"), F.sum("n").alias("times"), *same("context2", "gram1")))
    counts[1] = kept(counts[2].groupBy("gram1").agg(F.count("*").alias("n"), F.sum("times").alias("times")))
    below = spelling.select(F.col("word").alias("below_gram"), F.col("score").alias("below"))
    out = []
    for k in (1, 2, 3):
        one, two, more = discounts(counts[k])
        taken = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        context = F.lit(NOTHING).cast("bigint") if k == 1 else F.col(f"context{k}")
        rows = counts[k].withColumn("context", context).withColumn("taken", taken)
        times = F.col("n" if k == 3 else "times")
        contexts = rows.groupBy("context").agg(F.sum("n").alias("all"), F.sum("taken").alias("free"), F.sum(times).alias("uses"))
        contexts = kept(contexts.withColumn("rest", F.log(F.col("free") / F.col("all"))))
        out.append(contexts.select(F.col("context").alias("gram"), F.col("rest").alias("weight"), F.col("uses").alias("n")))
        lower = F.col("gram1" if k == 1 else f"gram{k - 1}")
        rows = rows.join(contexts.select("context", "all", "rest"), "context").join(below, lower == F.col("below_gram"), "left")
        # The end of a text isn't spelled; it counts as one character of a thousand.
        backed = F.col("rest") + F.coalesce("below", F.lit(float(np.log(1 / 1000))))
        p = F.log((F.col("n") - F.col("taken")) / F.col("all") + F.exp(backed))
        rows = kept(rows.select(F.col(f"gram{k}").alias("gram"), p.alias("p"), (p - backed).alias("weight"), times.alias("n")))
        out.append(rows.select("gram", "weight", "n"))
        below = rows.select(F.col("gram").alias("below_gram"), F.col("p").alias("below"))
    every = out[0]
    for part in out[1:]:
        every = every.union(part)
    return kept(every.groupBy("gram").agg(F.sum("weight").alias("weight"), F.max("n").alias("n")))


def scored(docs: DataFrame, weights: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """``doc_id`` and ``score``, what its n-grams add to the log probability of its spelling, in parts to add up."""
    top = weights.orderBy(F.desc("n"), "gram").limit(frequent).select("gram", "weight").toPandas().sort_values("gram")
    known = top["gram"].to_numpy(np.int64), top["weight"].to_numpy(np.float64)
    shared = docs.sparkSession.sparkContext.broadcast((*known, member_bits(weights, "gram") if len(top) == frequent else None))

    def run(batches):
        number = WordCache(_word)
        grams, gains, bits = shared.value
        nothing = gains[grams == NOTHING].sum()
        for batch in batches:
            of, rare, counts, scores = [], [], [], []
            for i, text in enumerate(batch.column("text")):
                words, pairs, triples = _grams(text.as_py(), number)
                every = np.concatenate([words[1:], pairs, triples])
                at = np.minimum(np.searchsorted(grams, every), max(len(grams) - 1, 0))
                hit = grams[at] == every if len(grams) else np.zeros(len(every), bool)
                score = gains[at[hit]].sum() + nothing * len(triples) if len(grams) else 0.0
                left = every[:0]
                if bits is not None:
                    left = every[~hit]
                    place = left % FILTER_BITS
                    left = left[bits[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1]
                left, n = np.unique(left, return_counts=True)
                # The first row has the sum of the frequent ones; its own key spreads such rows.
                of += [i] * (len(left) + 1)
                rare += [_joined(triples[-1:], np.array([i])), left]
                counts += [[0], n]
                scores += [[score], np.zeros(len(left))]
            flat = lambda parts, kind: pa.array(np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(of, pa.int64())), flat(rare, np.int64), flat(counts, np.int64), flat(scores, np.float64)],
                ["doc_id", "gram", "times", "score"],
            )

    key = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, gram bigint, times bigint, score double")
    if len(top) == frequent:
        rows = rows.join(weights.select("gram", "weight"), "gram", "left")
        rows = rows.withColumn("score", F.col("score") + F.coalesce(F.col("times") * F.col("weight"), F.lit(0.0)))
    return rows.select("doc_id", "score")
