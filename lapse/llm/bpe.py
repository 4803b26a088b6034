"""Byte-level byte-pair encoding and decoding of whole texts.

A text is split into pieces by the vocabulary's pattern. Within a piece, a segment tree over the byte
positions keeps the lowest rank among the pairs of neighbouring tokens, the leftmost one if ranks tie.
A merge changes three leaves and what is above them, so a piece of n bytes takes O(n log n) steps, however long it is.
"""

from __future__ import annotations

import base64
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.batches import WordCache, lists, texts_of

#: How the 50k byte-level vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Children of a node of the segment tree.
WIDTH = 16


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: a base64 token and its rank on each line."""
    pairs = (line.split() for line in data.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Token ids of one piece: its own rank if it is a token, else what is left after all merges."""
    if piece in ranks:
        return (ranks[piece],)
    n = len(piece)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    # A pair's value is its rank times n plus its position, so that the least value is the leftmost lowest rank.
    none = n << 40
    rank_of = ranks.get
    leaves = [none if (rank := rank_of(piece[i : i + 2])) is None else rank * n + i for i in range(n - 1)]
    leaves.append(none)
    tree = [leaves]  # each level has the least value of every WIDTH of the level below; the root is not stored
    while len(tree[-1]) > WIDTH:
        below = tree[-1]
        tree.append([min(below[i : i + WIDTH]) for i in range(0, len(below), WIDTH)])
    above = tree[1:]
    top = tree[-1]
    while (least := min(top)) != none:
        left = least % n
        right = after[left]
        end = after[left] = after[right]
        leaves[right] = leaves[left] = none
        if end < n:
            before[end] = left
            if (rank := rank_of(piece[left : after[end]])) is not None:
                leaves[left] = rank * n + left
        first = left
        if left:
            first = before[left]
            leaves[first] = none if (rank := rank_of(piece[first:end])) is None else rank * n + first
        if above:
            below, changed = leaves, {first, left, right}
            for level in above:
                changed = {i // WIDTH for i in changed}
                for i in changed:
                    level[i] = min(below[i * WIDTH : (i + 1) * WIDTH])
                below = level
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return tuple(ids)


#: A word with the blank before it, or more blanks than that. No piece crosses from one match to the next, if blanks
#: are the only white space.
_WORDS = re.compile(r"[ \n]?[^ \n]+|[ \n]+(?=[ \n][^ \n])|[ \n]+").findall
_OTHER_SPACE = re.compile(r"[^\S \n]").search


class Codec:
    """Encodes texts and decodes ids by one rank file."""

    def __init__(self, rank_file: bytes):
        self.ranks = parse_ranks(rank_file)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        split = regex.compile(SPLIT_PATTERN).findall
        self._pieces = WordCache(lambda piece: array("i", merge_piece(piece.encode(), self.ranks)).tobytes())
        self._words = WordCache(lambda text: b"".join(map(self._pieces.__getitem__, split(text))))

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit numbers in the machine's byte order."""
        words = [text] if _OTHER_SPACE(text) else _WORDS(text)
        return b"".join(map(self._words.__getitem__, words))

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> Codec:
    return Codec(rank_file)  # one for all tasks of a worker process


def encode(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row's whole text, without special tokens.

    A null or empty text has no ids. Repeated rows each give a row; other columns are not read.
    ``rank_path`` is a local path on the driver; the file (about 1 MB) is sent to the tasks once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(open(rank_path, "rb").read())

    def run(batches):
        codec = _codec(shared.value)
        for batch in batches:
            ids = [codec.encode(text.as_py()) for text in batch.column("text")]
            values = np.frombuffer(b"".join(ids), np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), lists(values, [len(x) // 4 for x in ids], pa.int32())], ["doc_id", "ids"]
            )

    texts = texts_of(docs, id_col, text_col)
    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, rank_path: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded`` (binary): the bytes of each row's ids. Null ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(open(rank_path, "rb").read())

    def run(batches):
        codec = _codec(shared.value)
        for batch in batches:
            decoded = []
            for row in batch.column(ids_col):
                decoded.append(codec.decode(row.values.to_numpy().tolist()) if row.is_valid else b"")
            yield batch.append_column("decoded", pa.array(decoded, pa.binary()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, decoded binary")


def digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Per document the number of tokens and the SHA-256 of its ids and of the bytes they decode to."""
    coded = decode(encode(docs, rank_path), rank_path)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
