"""Small helpers that the text operators share inside and around their tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.session import checkpoint_root

#: Longer words are computed anew each time, so that a few huge ones can't fill a task's memory.
LONGEST_CACHED = 64


class WordCache(dict):
    """Results for words seen before in this process. It is emptied when full, so its memory is bounded."""

    def __init__(self, compute: Callable, most: int = 400_000):
        super().__init__()
        self._compute, self._most = compute, most

    def __missing__(self, word):
        value = self._compute(word)
        if len(word) <= LONGEST_CACHED:
            if len(self) >= self._most:
                self.clear()
            self[word] = value
        return value


def texts_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text of each row, under the names ``doc_id`` and ``text``; a null text is empty."""
    return docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


def lists(values: Iterable, lengths: Iterable[int], kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from the flat values of all rows and each row's number of values."""
    offsets = [0]
    for n in lengths:
        offsets.append(offsets[-1] + n)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def computed(df: DataFrame, *columns: Column | str) -> DataFrame:
    """``df.select(*columns)``, with each column computed once for a row.

    The optimiser copies a plain column's expression to wherever it is used, into loops over arrays and into
    filters too. It doesn't do that across a generator, here one of a single row.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def kept(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the shared checkpoint folder, from where a lost task reads it again."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")



#: Bits of a membership filter: 8 MB, whatever the number of members.
FILTER_BITS = 1 << 26


def member_bits(members: DataFrame, column: str) -> np.ndarray:
    """A bit for each remainder of a hash by ``FILTER_BITS``, set where ``members`` has one."""
    bit = F.pmod(column, F.lit(FILTER_BITS)) + 1
    rows = members.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part"))
    size = FILTER_BITS // 8
    bits = np.zeros(size, np.uint8)
    for part, values in rows.agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit"))).collect():
        bits[(part - 1) * len(values) : part * len(values)] = np.frombuffer(values, np.uint8)
    return bits


def may_contain(members: DataFrame, column: str) -> Callable[[str], Column]:
    """A filter that passes every hash in ``members``, and few others while there are fewer members than bits.

    It spares rows without a partner a shuffle before a join. The join still decides, so more members than bits
    cost time but change nothing.
    """
    bits = member_bits(members, column)
    shared = members.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def passes(hashes: pd.Series) -> pd.Series:
        at = hashes.to_numpy() % FILTER_BITS
        return pd.Series(shared.value[at >> 3] >> (at & 7) & 1 == 1)

    return passes
