"""Pack documents into fixed-length training sequences by vector best fit.

Every sequence has three capacities: tokens, documents, and attention cost (the sum of squared lengths, which is
what attention within documents costs). A piece goes to an open sequence in which it fits by all three, chosen by
what it would leave free; only when none has room does a new sequence begin. Pieces are dealt by hash into groups
of a bounded size, each packed by one task, longest first; only the last sequences of a group are left part full.
"""

from __future__ import annotations

import os
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.batches import WordCache, kept, texts_of

PIECES_PER_GROUP = 20_000


class Capacity(NamedTuple):
    """What one sequence may hold. By default only its tokens bind."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 * 4096


@lru_cache(maxsize=2)
def _word_ids(tokenizer: str) -> WordCache:
    """Ids of a word as little-endian unsigned 32-bit numbers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    encode = Tokenizer.from_str(tokenizer).encode
    parts = WordCache(lambda part: np.array(encode(part, add_special_tokens=False).ids, "<u4").tobytes())

    def ids(word: str) -> bytes:
        # Letters and the marks after them are tokens of their own, so a word is encoded once for all its endings.
        # The tokenizer sees lower case, where some letters (İ) end in a combining mark.
        bare = word.rstrip(".,;:!?*%&#$|")
        return parts[bare] + parts[word[len(bare) :]] if bare.lower()[-1:].isalpha() else parts[word]

    return WordCache(ids)


def token_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int = 1, length: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokens of every document and an end mark, cut into pieces of ``length`` (the last may be shorter).

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (tokens before it), ``length``, and ``ids``, the piece's
    ids as little-endian unsigned 32-bit numbers. A null or empty text has its end mark alone. The tokenizer must
    treat words apart by white space on their own. ``tokenizer_path`` is a local path on the driver.
    """
    shared = docs.sparkSession.sparkContext.broadcast(open(tokenizer_path).read())
    end, step = np.array([end_id], "<u4").tobytes(), 4 * length

    def run(batches):
        words = _word_ids(shared.value)
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column("text")):
                split = text.as_py().replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
                ids = b"".join(map(words.__getitem__, split)) + end
                rows += [(i, at // step, at // 4, ids[at : at + step]) for at in range(0, len(ids), step)]
            of, piece, start, ids = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(of, pa.int64())),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    texts = texts_of(docs, id_col, text_col)
    key = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {key}, piece int, start bigint, length bigint, ids binary")


def best_fit(lengths: np.ndarray, capacity: Capacity = Capacity()) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, and its place there. No piece may be longer than a sequence."""
    size = np.array(capacity, float)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free = np.empty((len(lengths), 3))  # of each open sequence, as a share of its capacity
    used = np.zeros(len(lengths), np.int64)
    opened, shortest = 0, lengths.min(initial=capacity.tokens) / capacity.tokens
    bins = np.arange(len(lengths))  # the numbers of the open sequences
    total = 0
    for turn, i in enumerate(np.argsort(-lengths, kind="stable")):
        if turn % 500 == 0:  # sequences without room for any piece are closed
            room = np.flatnonzero(free[:opened, 0] >= shortest - 1e-12)
            free[: len(room)], bins[: len(room)], opened = free[room], bins[room], len(room)
        need = np.array([lengths[i], 1, float(lengths[i]) ** 2]) / size
        left = free[:opened] - need
        fits = (left >= -1e-12).all(axis=1)
        # The smallest norm of what stays free is the tightest fit in all three.
        norm = np.where(fits, np.einsum("ij,ij->i", left, left), np.inf)
        at = int(norm.argmin()) if opened else 0
        if not opened or norm[at] == np.inf:
            at = opened
            opened += 1
            free[at], bins[at] = 1, total
            total += 1
        free[at] -= need
        sequence[i], offset[i] = bins[at], used[bins[at]]
        used[bins[at]] += lengths[i]
    return sequence, offset


def pack(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: each piece's sequence, and its place there without gaps.

    Needs ``doc_id``, ``piece`` and ``length``; other columns are kept. Repeated rows are packed each for itself.
    An empty table gives an empty one.
    """
    if capacity.attention < capacity.tokens**2 or capacity.documents < 1:
        # A full-length piece must fit on its own.
        longest = pieces.agg(F.max("length")).first()[0] or 0
        if longest**2 > capacity.attention or capacity.documents < 1:
            raise ValueError(f"a piece of {longest} tokens fits into no sequence of {capacity}")
    groups = -(-pieces.count() // PIECES_PER_GROUP) or 1

    def fill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        sequence, offset = best_fit(rows["length"].to_numpy(), capacity)
        return rows.drop(columns="packed_by").assign(sequence_id=(key[0] << 32) + sequence, offset=offset)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("packed_by", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
    return dealt.groupBy("packed_by").applyInPandas(fill, f"{fields}, sequence_id bigint, offset bigint")


def packed_places(docs: DataFrame, tokenizer_path: str, capacity: Capacity = Capacity()) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its ids in place of the ids."""
    pieces = token_pieces(docs, tokenizer_path, length=capacity.tokens)
    return pack(kept(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")), capacity)
