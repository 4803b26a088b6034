"""Result tables that only grow: each micro-batch adds a folder of its own, and none is ever written again.

A folder counts once its write is complete. A batch that is repeated after a stop has the same rows as before, so if its
folder is there, nothing is written; if it was left half-written, another attempt takes its place.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.sources.sinks import filesystem, path_exists


class BatchTable:
    """The rows that one stream has emitted, each once."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _complete(self, kind: str) -> dict[int, str]:
        """The completely written folder of each batch, by batch number."""
        folder = os.path.join(self.path, kind)
        if not path_exists(self.spark, folder):
            return {}
        fs, jfolder = filesystem(self.spark, folder)
        names = sorted(status.getPath().getName() for status in fs.listStatus(jfolder))
        found = [os.path.join(folder, name) for name in names]
        return {int(os.path.basename(f)[:12]): f for f in found if path_exists(self.spark, os.path.join(f, "_SUCCESS"))}

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        rows.write.parquet(os.path.join(self.path, kind, f"{batch_id:012d}-{uuid.uuid4().hex[:12]}"))

    def add(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id not in self._complete("batches"):
            self._write(batch, "batches", batch_id)

    def read(self) -> DataFrame:
        folders = self._complete("batches")
        if not folders:
            raise FileNotFoundError(f"no complete batch under {self.path}")
        return self.spark.read.parquet(*folders.values())


class TotalsTable(BatchTable):
    """Running totals by key. Batches hold changes, which reading adds up; rows whose totals are all 0 are gone.

    Now and then the totals so far are written as one folder, from which reading starts.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], sum_after: int = 20):
        super().__init__(spark, path)
        self.keys = keys
        self.sum_after = sum_after

    def _parts(self) -> tuple[int, list[str]]:
        """The last batch in the newest sums, and the folders that count: these sums and the batches since."""
        sums = self._complete("sums")
        last = max(sums, default=-1)
        return last, [sums[k] for k in sums if k == last] + [f for k, f in self._complete("batches").items() if k > last]

    def add(self, batch: DataFrame, batch_id: int) -> None:
        last, parts = self._parts()
        if batch_id <= last:
            return
        super().add(batch, batch_id)
        if len(parts) > self.sum_after:
            self._write(self.read(), "sums", batch_id)

    def read(self) -> DataFrame:
        _, folders = self._parts()
        if not folders:
            raise FileNotFoundError(f"no complete batch under {self.path}")
        rows = self.spark.read.parquet(*folders)
        measures = [c for c in rows.columns if c not in self.keys]
        sums = rows.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in measures])
        return sums.where(" OR ".join(f"{c} <> 0" for c in measures))
