"""Quality rules kept as a ledger of bits.

Every rule is evaluated once for each document. The ledger holds what was measured and one bit for each rule
that failed. A policy is a named, versioned set of rules; applying one, or finding out what each of its rules
changes, reads the bits and never the texts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.llm.batches import computed, texts_of

_BLANKS = r"[ \t-\r]+"
_SYMBOLS = r"[#*$%&|<>]"

#: Rules by name, as SQL over the measurements; each is true where a document fails. A rule's bit is its place here, so new
#: rules go to the end. Texts without words fail the first rule, and no rule is null.
RULES: Mapping[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 4 * n_lines",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "mostly_capitals": "2 * n_capitals > word_chars",
}

#: Rules that each policy enforces. Published versions do not change.
POLICIES: Mapping[str, tuple[str, ...]] = {
    "base-1": ("few_words", "repeated_words"),
    "web-1": tuple(RULES),
}


def bits(names) -> int:
    """The mask of some rules."""
    order = list(RULES)
    return sum(1 << order.index(name) for name in names)


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What the rules need to know of each document's whole text; a null text has no words.

    ``n_repeat_words`` counts words in windows of three that occur at least twice in the text. Windows are
    compared by 64-bit hashes.
    """
    words = computed(
        texts_of(docs, id_col, text_col),
        "doc_id",
        F.array_remove(F.split("text", _BLANKS), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"),
    )
    windows = computed(
        words,
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.array_join("words", "").alias("joined"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(
            F.size("words") > 2,
            F.transform(
                F.sequence(F.lit(0), F.size("words") - 3),
                lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)),
            ),
        )
        .otherwise(F.array().cast("array<bigint>"))
        .alias("windows"),
    )
    # Places of the windows, by hash; those beside an equal hash are repeated.
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeating = F.size(F.array_distinct("windows")) < F.size("windows")
    others = [c for c in windows.columns if c != "windows"]
    ordered = computed(windows, *others, F.when(repeating, placed).alias("placed"))
    same = lambda a, b: F.coalesce(F.get("placed", a)["h"] == F.get("placed", b)["h"], F.lit(False))
    starts = F.array_sort(
        F.transform(
            F.filter("placed", lambda x, j: same(j, j + 1) | (F.when(j > 0, same(j, j - 1)).otherwise(False))),
            lambda x: x["i"],
        )
    )
    # Each repeated window adds the words that the one before it did not cover.
    covered = F.aggregate(
        "starts",
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words")),
        lambda done, i: F.struct(i.alias("last"), (done["words"] + F.least(F.lit(3), i - done["last"])).alias("words")),
        lambda done: done["words"],
    )
    return computed(
        computed(ordered, *others, starts.alias("starts")),
        "doc_id",
        "n_words",
        F.length("joined").cast("long").alias("word_chars"),
        F.regexp_count("joined", F.lit(_SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count("joined", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        "n_lines",
        "n_dup_lines",
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measurements of each document, and ``failures``: a bit for each rule that it fails."""
    failures = sum((F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())), F.lit(0))
    return measured(docs, id_col, text_col).withColumn("failures", failures.cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger's row passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(bits(POLICIES[policy]))) == 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that the policy keeps without it.

    The ledger is reduced to one row for each set of failures, at most two to the number of rules.
    """
    mask = bits(POLICIES[policy])
    sets = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failed")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(bits([r])).alias("bit")) for r in POLICIES[policy]]))
    each = sets.select("failed", "n", rules.alias("r")).select("failed", "n", "r.*")
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_failed_alone"),
    )


def judged(docs: DataFrame, policy: str = "web-1") -> DataFrame:
    """Per document the measurements, whether the base rules reject it, and whether the policy keeps it."""
    return ledger(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes("base-1")).alias("base_failed"),
        (passes("base-1") & passes(policy)).alias("kept"),
        "failures",
    )
