"""A keyed result table that micro-batches upsert into.

Every micro-batch writes its changed rows, and only those, to a folder of its own; the newest row of a key counts.
A folder counts once its write is complete, so a stop at any time leaves the table as it was. A batch that is
repeated after a stop writes the same keys under the same batch number, and its later attempt counts. Now and then
the newest rows are merged into one folder, from which reading starts.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.sources.sinks import filesystem, path_exists

VERSION = "_version"


class KeyedTable:
    """The results of one stream under ``path``. Its batch numbers order the rows, so each stream needs its own table."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], merge_after: int = 20):
        self.spark = spark
        self.path = path
        self.keys = keys
        self.merge_after = merge_after
        self._written: list[str] = []  # folders of this object that no merge has replaced yet
        self._replaced: list[str] = []  # those that the last merge has replaced; someone may still read them

    def _complete(self, kind: str) -> list[str]:
        """Names of the completely written folders of a kind, oldest first."""
        folder = os.path.join(self.path, kind)
        if not path_exists(self.spark, folder):
            return []
        fs, jfolder = filesystem(self.spark, folder)
        names = sorted(status.getPath().getName() for status in fs.listStatus(jfolder))
        return [name for name in names if path_exists(self.spark, os.path.join(folder, name, "_SUCCESS"))]

    def _current(self) -> tuple[list[str], list[str]]:
        """The newest merged folder, if any, and the batches since then, its own last batch included."""
        merged = self._complete("merged")[-1:]
        return merged, [name for name in self._complete("changes") if not merged or name[:12] >= merged[0][:12]]

    def _newest(self) -> DataFrame:
        merged, changes = self._current()
        folders = [os.path.join(self.path, "merged", m) for m in merged]
        folders += [os.path.join(self.path, "changes", c) for c in changes]
        if not folders:
            raise FileNotFoundError(f"no complete batch under {self.path}")
        rows = self.spark.read.parquet(*folders)
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*rows.columns), VERSION).alias("row"))
        return newest.select("row.*")

    def _write(self, rows: DataFrame, kind: str, version: str) -> None:
        folder = os.path.join(self.path, kind, version)
        rows.write.parquet(folder)
        self._written.append(folder)

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        version = f"{batch_id:012d}-{time.time_ns():020d}"
        self._write(batch.withColumn(VERSION, F.lit(version)), "changes", version)
        if len(self._current()[1]) > self.merge_after:
            self._merge(version)

    def _merge(self, version: str) -> None:
        before, self._written = self._written, []
        self._write(self._newest(), "merged", version)
        for folder in self._replaced:
            fs, jfolder = filesystem(self.spark, folder)
            fs.delete(jfolder, True)
        self._replaced = before

    def read(self) -> DataFrame:
        return self._newest().drop(VERSION)
