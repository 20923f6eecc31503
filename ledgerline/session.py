"""Session helpers: a tuned local session and the shared output folders.

On a cluster the session comes from the platform and already names a shared
``spark.checkpoint.dir``; the jobs only read it. A local run (tests, laptops)
with no such setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import json
import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.ledgerline.output.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "ledgerline") -> SparkSession:
    """A local session with AQE, UTC and Arrow, for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("LEDGERLINE_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a scratch one only for local runs.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; a
    machine-local folder would vanish with the executor that wrote it.
    """
    current = spark.sparkContext.getCheckpointDir()
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if current:
        return current.rsplit("/", 1)[0]
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    scratch = tempfile.mkdtemp(prefix="run-")
    spark.conf.set(CHECKPOINT_CONF, scratch)
    spark.sparkContext.setCheckpointDir(scratch)
    return scratch


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for history tables, report files and stream checkpoints.

    ``spark.ledgerline.output.dir`` if set, else a ``ledgerline`` folder beside
    the shared checkpoints.
    """
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        root = ensure_checkpoint_dir(spark).rstrip("/") + "/ledgerline"
    return "/".join([root.rstrip("/"), *parts])


def input_key(data_dir: str, *parameters) -> str:
    """Folder name for what is kept of one input: two inputs, or one input with
    other parameters, never share it, even if their folders have one name."""
    told = json.dumps([data_dir.rstrip("/"), *parameters], default=str)
    return f"{data_dir.rstrip('/').rsplit('/', 1)[-1]}-{hashlib.sha256(told.encode()).hexdigest()[:16]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def materialize(df):
    """Reliable checkpoint into the shared checkpoint folder, computing the
    rows once: they are persisted for the checkpoint write and released
    afterwards. Cuts lineage so a lost executor never forces a long replay."""
    from pyspark import StorageLevel

    ensure_checkpoint_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    out = df.checkpoint(eager=True)
    df.unpersist()
    return out
