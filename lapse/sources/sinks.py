"""Result writers: ranked CSV, published table, and atomic folder replacement.

Every writer computes the full result into a fresh staging location first and
only then replaces the target, so a stopped or failed run never leaves a
partial or emptied result behind.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` (local, HDFS or object store) and the path as a JVM object."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = filesystem(spark, path)
    return fs.exists(jpath)


def replace_path(spark: SparkSession, staging: str, target: str) -> None:
    """Swap a completed staging folder in for ``target``.

    The previous target is first renamed aside (a folder this call creates)
    and removed only after the new one is in place.
    """
    fs, jtarget = filesystem(spark, target)
    jvm = spark.sparkContext._jvm
    jstaging = jvm.org.apache.hadoop.fs.Path(staging)
    parent = jtarget.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    old = None
    if fs.exists(jtarget):
        old = jvm.org.apache.hadoop.fs.Path(f"{target}.old-{uuid.uuid4().hex[:12]}")
        if not fs.rename(jtarget, old):
            raise IOError(f"could not move aside {target}")
    if not fs.rename(jstaging, jtarget):
        if old is not None:
            fs.rename(old, jtarget)
        raise IOError(f"could not move {staging} to {target}")
    if old is not None:
        fs.delete(old, True)


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV with a header, replacing the previous result only once complete."""
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").option("header", True).csv(staging)
    replace_path(df.sparkSession, staging, path)
    return path


def publish_table(df: DataFrame, table: str, path: str) -> str:
    """Publish ``df`` as a named table whose contents are replaced only after the result is complete.

    The rows are written to a fresh folder; the table is then re-pointed at it
    in one catalog statement, so readers see either the old or the new list.
    """
    spark = df.sparkSession
    version = os.path.join(path, f"v-{uuid.uuid4().hex[:12]}")
    df.write.mode("errorifexists").parquet(version)
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM parquet.`{version}`")
    fs, jroot = filesystem(spark, path)
    pointer = os.path.join(path, "_CURRENT")
    tmp_pointer = f"{pointer}.{uuid.uuid4().hex[:8]}"
    out = fs.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(tmp_pointer), True)
    out.write(bytearray(os.path.basename(version), "utf-8"))
    out.close()
    replace_path(spark, tmp_pointer, pointer)
    return version


def published_version(spark: SparkSession, path: str) -> str | None:
    """The folder the published table currently points at, or None."""
    fs, _ = filesystem(spark, path)
    jvm = spark.sparkContext._jvm
    pointer = jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_CURRENT"))
    if not fs.exists(pointer):
        return None
    stream = fs.open(pointer)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    name = reader.readLine()
    reader.close()
    return os.path.join(path, name)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    version = published_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"nothing published under {path}")
    return spark.read.parquet(version)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (model metadata) through the cluster file system."""
    fs, jpath = filesystem(spark, path)
    parent = jpath.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    out = fs.create(jpath, True)
    out.write(bytearray(text, "utf-8"))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = filesystem(spark, path)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(jpath), "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)
