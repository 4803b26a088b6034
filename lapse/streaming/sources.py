"""Stream readers for the source tables, always with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lapse.sources.sinks import filesystem
from lapse.sources.tables import SCHEMAS


def read_table_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``<path>/<table>.parquet``: a folder of Parquet files, or a single file.

    New files dropped into the folder are picked up by later micro-batches.
    """
    location = os.path.join(path, f"{table}.parquet")
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, jpath = filesystem(spark, location)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return reader.option("pathGlobFilter", os.path.basename(location)).parquet(os.path.dirname(location))
    return reader.parquet(location)
