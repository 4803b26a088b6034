"""Session helpers: a local session for scripts and tests, and the shared scratch folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app: str = "lapse", cores: str = "*", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session configured the way the library expects (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The library never invents a machine-local folder: on a cluster every
    executor must see the same path, so the setting has to come from the
    session. The reliable RDD checkpoint directory is pointed at it as well.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root and sc.getCheckpointDir():
        # The session names only the RDD checkpoint folder; use the shared folder that holds it.
        root = os.path.dirname(sc.getCheckpointDir().rstrip("/"))
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def scratch_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared checkpoint folder; ``unique`` adds a fresh suffix."""
    path = os.path.join(checkpoint_root(spark), "lapse", *parts)
    if unique:
        path = f"{path}-{uuid.uuid4().hex[:12]}"
    return path


ROWS_PER_PARTITION = 200_000  # about 128 MB of feature vectors
MIN_ROWS_PER_PARTITION = 1_000


def materialize(df):
    """Cut lineage with a reliable checkpoint in the shared folder.

    Iterative work (model fits, repeated scoring) then restarts from the
    written data when an executor is lost, instead of recomputing the whole
    feature plan. The result is read back through as many partitions as the
    cores can use, but no partition smaller than ``MIN_ROWS_PER_PARTITION``
    rows, so the many short jobs of iterative fits are not dominated by task
    overhead; large results keep partitions of about ``ROWS_PER_PARTITION``.
    """
    checkpoint_root(df.sparkSession)
    done = df.checkpoint(eager=True)
    rows = done.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    wanted = max(-(-rows // ROWS_PER_PARTITION), min(cores, -(-rows // MIN_ROWS_PER_PARTITION)), 1)
    return done.coalesce(wanted) if wanted < done.rdd.getNumPartitions() else done
