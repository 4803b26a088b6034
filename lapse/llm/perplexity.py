"""Judge documents by how well a language model of trusted text predicts them.

The model is an interpolated n-gram model with modified Kneser-Ney smoothing over the words of whole texts; words are
spelled by a model of the same kind over their characters, so that unseen ones have a probability too. Counts of
all trusted documents are combined by n-gram; joins of each order's counts with their contexts and with the next lower
order turn them into probabilities. The spelling model is cut into shards by the character before the predicted one, so that
every prediction needs one shard only and a task never holds more than a shard.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from math import log
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm import word_ngrams
from lapse.llm.batches import WordCache, kept, may_contain

ORDER = 4
START, END = "\x02", "\x03"
#: N-grams in a shard, about 100 MB in a task.
SHARD = 500_000


def _padded(word: str) -> str:
    return START * (ORDER - 1) + word + END


def gram_counts(texts: DataFrame) -> DataFrame:
    """``gram`` and ``n``: how often each run of ``ORDER`` characters occurs in the words of ``text``."""

    def run(batches):
        for batch in batches:
            words, grams = Counter(), Counter()
            for text in batch.column("text"):
                words.update((text.as_py() or "").split())
            for word, n in words.items():
                word = _padded(word)
                for i in range(len(word) - ORDER + 1):
                    grams[word[i : i + ORDER]] += n
            yield pa.RecordBatch.from_arrays([pa.array(grams.keys(), pa.string()), pa.array(grams.values(), pa.int64())], ["gram", "n"])

    return texts.select("text").mapInArrow(run, "gram string, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> list[float]:
    """What is taken from counts of one, two, and more, by how many n-grams have the counts one to four."""
    found = {r["n"]: r["grams"] for r in counts.where("n <= 4").groupBy("n").agg(F.count("*").alias("grams")).collect()}
    n1, n2, n3, n4 = (float(found.get(k, 0)) or 1.0 for k in range(1, 5))
    y = n1 / (n1 + 2 * n2)
    return [min(max(d, 0.1), k) for k, d in enumerate((1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3), 1)]


def trained(texts: DataFrame) -> DataFrame:
    """The model: ``gram``, its probability ``p`` (null if unseen), and ``rest``, the share that it leaves, as a context,
    to the next lower order (null if it is none). Without trusted text it is empty."""
    counts = {ORDER: kept(gram_counts(texts))}
    for k in range(ORDER - 1, 0, -1):  # in how many contexts a shorter n-gram occurs
        counts[k] = kept(counts[k + 1].groupBy(F.substring("gram", 2, k).alias("gram")).agg(F.count("*").alias("n")))
    lower, rests = None, []
    for k in range(1, ORDER + 1):
        one, two, more = _discounts(counts[k])
        taken = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        grams = counts[k].withColumn("context", F.substring("gram", 1, k - 1)).withColumn("taken", taken)
        contexts = grams.groupBy("context").agg(F.sum("n").alias("all"), F.sum("taken").alias("free"))
        contexts = contexts.select("context", "all", (F.col("free") / F.col("all")).alias("rest"))
        rests.append(contexts.select(F.col("context").alias("gram"), "rest"))
        grams = grams.join(contexts, "context").withColumn("suffix", F.substring("gram", 2, k - 1))
        if lower is None:
            below = F.lit(1 / 1000)  # any character at all
        else:
            grams = grams.join(lower.select(F.col("gram").alias("suffix"), F.col("p").alias("below")), "suffix")
            below = F.col("below")
        here = grams.select("gram", ((F.col("n") - F.col("taken")) / F.col("all") + F.col("rest") * below).alias("p"))
        lower = kept(here)
        counts[k] = lower
    probabilities = reduce(DataFrame.union, counts.values())
    return kept(probabilities.join(reduce(DataFrame.union, rests), "gram", "full"))


def word_score(word: str, p: dict[str, float], rest: dict[str, float], part: tuple[int, int] = (0, 1)) -> float:
    """Log probability of those of a word's characters whose prediction belongs to a shard, given as (shard, shards)."""
    shard, shards = part
    word, score = _padded(word), 0.0
    for i in range(ORDER - 1, len(word)):
        if shards > 1 and crc32(word[i - 1].encode()) % shards != shard:
            continue
        share = 1.0
        for start in range(i - ORDER + 1, i + 1):
            if (found := p.get(word[start : i + 1])) is not None:
                score += log(share * found)
                break
            share *= rest.get(word[start:i], 1.0)
        else:
            score += log(share / 1000)
    return score


def spelled(docs: DataFrame, model: DataFrame, size: int = SHARD) -> DataFrame:
    """``doc_id``, the log probability ``score`` of its words' characters, and ``size``, their number, in parts to add up.

    A shard holds about ``size`` n-grams.
    """
    # A prediction belongs to the shard of the character before it, seen or not. Single characters and the empty
    # context may be needed after any character, so every shard has them.
    last_but_one, last = F.expr("substring(gram, length(gram) - 1, 1)"), F.substring("gram", -1, 1)
    shards = -(-model.count() // size) or 1
    scored = None
    for shard in range(shards):
        mine = lambda c: F.crc32(F.encode(c, "UTF-8")) % shards == shard
        rows = model.select(
            "gram",
            F.when((F.length("gram") == 1) | mine(last_but_one), F.col("p")).alias("p"),
            F.when((F.length("gram") == 0) | mine(last), F.col("rest")).alias("rest"),
        )
        held = rows.where("p IS NOT NULL OR rest IS NOT NULL").toPandas()
        p = dict(held[held["p"].notna()][["gram", "p"]].itertuples(index=False))
        rest = dict(held[held["rest"].notna()][["gram", "rest"]].itertuples(index=False))
        shared = docs.sparkSession.sparkContext.broadcast((p, rest, (shard, shards)))

        def run(batches, shared=shared, first=shard == 0):
            words = WordCache(lambda word: word_score(word, *shared.value))
            for batch in batches:
                scores, sizes = [], []
                for text in batch.column("text"):
                    split = (text.as_py() or "").split()
                    scores.append(sum(map(words.__getitem__, split)))
                    sizes.append((sum(map(len, split)) + len(split)) if first else 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(sizes, pa.int64())], ["doc_id", "score", "size"]
                )

        key = docs.schema["doc_id"].dataType.simpleString()
        part = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, score double, size bigint")
        scored = part if scored is None else scored.union(part)
    return scored


def perplexities(docs: DataFrame, model: DataFrame, weights: DataFrame | None = None, size: int = SHARD) -> DataFrame:
    """``doc_id`` and ``perplexity`` by character of each document's whole text; null without words.

    Rows that repeat an id are scored as one text. Without ``weights`` of word n-grams only the spelling counts.
    """
    scored = spelled(docs, model, size)
    if weights is not None:
        scored = scored.union(word_ngrams.scored(docs, weights).withColumn("size", F.lit(0).cast("bigint")))
    length = F.sum("size")
    return scored.groupBy("doc_id").agg(F.when(length > 0, F.exp(-F.sum("score") / length)).alias("perplexity"))


def judged(docs: DataFrame, trusted: DataFrame, quantile: float = 0.995) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity``, ``highest`` and ``kept`` for every document.

    ``trusted`` has the ``doc_id`` of documents to learn from. Three in four of them train the model; the others set
    the limits, since a model predicts its own text too well. A document is kept if its perplexity is no higher than
    that of all but the last few of those in its language (of all of them, if its language has none). One without
    words is not kept. Without trusted documents, every one with words is.
    """
    ids = kept(trusted.select("doc_id", F.xxhash64("doc_id").alias("hash")).where("doc_id IS NOT NULL").distinct())
    learn = F.pmod("hash", F.lit(4)) > 0
    texts = docs.select("doc_id", "text").where(may_contain(ids.where(learn), "hash")(F.xxhash64("doc_id")))
    texts = kept(texts.join(ids.where(learn), "doc_id", "left_semi"))
    model = trained(texts)
    spelling = spelled(word_ngrams.vocabulary(texts), model).groupBy("doc_id").agg(F.sum("score").alias("score"))
    weights = word_ngrams.weights(texts, spelling.withColumnRenamed("doc_id", "word"), _discounts)
    languages = docs.groupBy("doc_id").agg(F.min("lang").alias("lang"))
    scores = kept(perplexities(docs, model, weights).join(languages, "doc_id"))
    good = scores.join(ids.where(~learn), "doc_id", "left_semi")
    highest = F.percentile_approx("perplexity", quantile, 10_000).alias("highest")
    overall = good.agg(highest).first()[0]
    limits = good.where("lang IS NOT NULL").groupBy("lang").agg(highest)
    highest = F.coalesce("highest", F.lit(overall).cast("double"), F.lit(float("inf")))
    return scores.join(limits, "lang", "left").select(
        "doc_id", "lang", "perplexity", highest.alias("highest"), F.coalesce(F.col("perplexity") <= highest, F.lit(False)).alias("kept")
    )
