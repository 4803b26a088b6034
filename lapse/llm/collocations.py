"""Find collocations: phrases whose words occur together far more often than by chance.

Phrases are mined by the partition method (SON): the corpus is cut into shards, and each shard is mined completely at a
support lowered in proportion to its share of the words. A phrase that is frequent in the whole corpus is so in at least
one shard, so the union of the shards' phrases misses none; a second pass counts them all exactly.

The number of shards follows from the support, so that a phrase has to occur some four times in a shard. A task holds one
shard at a time, so shards have a largest size. In a corpus of more than about a hundred of these, the support of a shard
is 1: every phrase passes on to the second pass, which takes more room but gives the same result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lapse.llm.batches import FILTER_BITS, kept, member_bits

#: The most words of one shard, about: what a task holds at a time.
SHARD = 6_000_000
#: Occurrences that make a phrase frequent in a shard, as far as the largest size allows.
LOCAL_SUPPORT = 4
#: Up to so many languages, their totals are sent to every task.
FEW = 10_000
LONGEST = 5
WORD = r"[^ \t.,;:!?\n-\r]+"
#: A-Z become lower case, tabs spaces, and all marks that end a piece line feeds.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
#: Stands between pieces; no text holds this byte.
BREAK = b"\xff"
MIX = np.uint64(0x9E3779B97F4A7C15)


class _Numbers(dict):
    """Numbers the words in the order of their first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


class Shard:
    """Consecutive documents as numbers of words; 0 stands between pieces."""

    def __init__(self):
        self.numbers, self.size = _Numbers({BREAK: 0}), 0
        self.texts: dict[tuple[str, int], list[np.ndarray]] = defaultdict(lambda: [np.zeros(1, np.int32)])

    def add(self, lang: str, total: int, text: bytes) -> None:
        words = (text.translate(PLAIN).replace(b"\n", b" \xff ") + b" \xff").split()
        self.texts[lang, total].append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        self.size += len(words)

    def join(self, other: Shard) -> None:
        """Take in the documents of another shard."""
        numbers = np.fromiter(map(self.numbers.__getitem__, other.numbers), np.int32, len(other.numbers))
        for key, parts in other.texts.items():
            self.texts[key] += [numbers[part] for part in parts]
        self.size += other.size

    def languages(self) -> Iterator[tuple[str, int, np.ndarray, np.ndarray]]:
        """Each language, its words in the whole corpus, and the numbers and hashes of its words here. Empties the shard."""
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.numbers), np.uint64, len(self.numbers))
        while self.texts:
            (lang, total), parts = self.texts.popitem()
            words = np.concatenate(parts)
            del parts
            yield lang, total, words, hashes[words] ^ np.uint64(xxhash.xxh3_64_intdigest(lang))


def _shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[Shard]:
    """Shards of about ``most`` words. A small rest joins the one before it, as it would have hardly any support to go by."""
    full, shard = None, Shard()
    for batch in batches:
        for lang, total, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "total", "text"))):
            shard.add(lang, total, text)
            if shard.size >= most:
                if full:
                    yield full
                full, shard = shard, Shard()
    if full and shard.size < most / 2:
        full.join(shard)
        shard = Shard()
    yield from (s for s in (full, shard) if s and s.size)


def _longer(hashes: np.ndarray, words: np.ndarray, fits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the phrases with one word more, and whether both phrases within them fit."""
    length = len(words) - len(hashes) + 1
    return hashes[:-1] * MIX + words[length:], fits[:-1] & fits[1:]


def _mined(batches: Iterator[pa.RecordBatch], most: int, support: int) -> Iterator[pa.RecordBatch]:
    """Hashes of the phrases that are frequent within a shard, for its share of the support."""
    for shard in _shards(batches, most):
        for _, total, numbers, words in shard.languages():
            least = max(1, -(-support * int((numbers > 0).sum()) // total))
            hashes, fits = words, numbers > 0
            for _ in range(LONGEST):
                found = np.sort(hashes[fits])
                starts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]]) if len(found) else np.zeros(0, np.int64)
                frequent = found[starts[np.diff(np.r_[starts, len(found)]) >= least]]
                yield pa.record_batch({"hash": pa.array(frequent.view(np.int64))})
                # Longer phrases hold only frequent ones. A few others pass here, which costs time alone.
                near = np.zeros(1 << 24, bool)
                near[frequent >> np.uint64(40)] = True
                hashes, fits = _longer(hashes, words, fits & near[hashes >> np.uint64(40)])


def _counted(batches: Iterator[pa.RecordBatch], most: int, bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The phrases of each shard whose hash is among ``bits``, with their counts."""
    for shard in _shards(batches, most):
        names = np.array([*shard.numbers], object)
        for lang, _, numbers, words in shard.languages():
            hashes, fits = words, numbers > 0
            for length in range(1, LONGEST + 1):
                at = (hashes & np.uint64(FILTER_BITS - 1)).astype(np.int32)
                fits = fits & (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1)
                places = np.flatnonzero(fits)
                _, first, counts = np.unique(hashes[places], return_index=True, return_counts=True)
                phrases = names[numbers[places[first][:, None] + np.arange(length)]]
                for k in range(0, len(phrases), 50_000):
                    texts = [*map(b" ".join, phrases[k : k + 50_000].tolist())]
                    yield pa.record_batch({
                        "lang": pa.array([lang] * len(texts), pa.string()), "phrase": pa.array(texts, pa.string()),
                        "words": pa.array([length] * len(texts), pa.int32()), "a": pa.array(counts[k : k + 50_000], pa.int64())})
                hashes, fits = _longer(hashes, words, fits)


def frequent_phrases(docs: DataFrame, support: int = 100, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``lang``, ``phrase``, ``words``, ``a`` and ``total``: phrases of up to 5 words found ``support`` times or more.

    ``a`` counts all occurrences within pieces, overlapping ones included, and ``total`` all words of the language.
    """
    texts = docs.select(F.coalesce(docs[lang_col], F.lit("und")).alias("lang"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    totals = kept(texts.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(WORD))).cast("long").alias("total")).where("total > 0"))
    words = totals.agg(F.sum("total")).first()[0] or 0
    most = min(SHARD, words * LOCAL_SUPPORT // support + 1)
    if totals.count() <= FEW:
        totals = F.broadcast(totals)
    # Small files are read together, for shards of that size.
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, -(-words // SHARD))
    rows = texts.join(totals, "lang").select("lang", "total", F.col("text").cast("binary").alias("text")).coalesce(tasks)

    bits = member_bits(rows.mapInArrow(lambda batches: _mined(batches, most, support), "hash long"), "hash")
    shared = docs.sparkSession.sparkContext.broadcast(bits)  # 8 MB, whatever the number of phrases
    counts = rows.mapInArrow(lambda batches: _counted(batches, most, shared.value), "lang string, phrase string, words int, a long")
    return counts.groupBy("lang", "phrase", "words").agg(F.sum("a").alias("a")).where(F.col("a") >= support).join(totals, "lang")


def collocations(docs: DataFrame, support: int = 100, most: int = 2000, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The best phrases of 2 to 5 words of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase is as strong as its weakest cut in two: 1000 times how much more often both parts, found ``l`` and ``r``
    times, occur together than words drawn at random would, rounded down. Parts of longer phrases that never occur
    without them are left out. A null language is ``und``, and a null text has no words. Ties go to the more frequent
    phrase, then to the first by bytes. Repeated rows count each time.
    """
    phrases = kept(frequent_phrases(docs, support, lang_col, text_col))
    part = lambda k: F.call_function("substring_index", F.col("phrase"), F.lit(" "), k)
    several = phrases.where("words > 1")
    longer = phrases.where("words > 2").select("lang", "a", F.explode(F.array(part(F.col("words") - 1), part(1 - F.col("words")))).alias("phrase"))
    always = longer.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    free = several.join(always, ["lang", "phrase"], "left").where("within IS NULL OR within < a").drop("within")

    cuts = free.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"first": part(F.col("k")), "rest": part(F.col("k") - F.col("words"))})
    counts = lambda name, n: phrases.select("lang", F.col("phrase").alias(name), F.col("a").alias(n))
    cuts = cuts.join(counts("first", "l"), ["lang", "first"]).join(counts("rest", "r"), ["lang", "rest"])
    score = F.expr("(CAST(1000 AS DECIMAL(38,0)) * a * total) DIV (CAST(l AS DECIMAL(38,0)) * r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a", "total").agg(weakest)

    best = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    # First within parts of a language, so that the last step gets few rows of each.
    salted = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    near = scored.withColumn("rank", F.row_number().over(salted)).where(F.col("rank") <= most)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    return ranked.where(F.col("rank") <= most).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
