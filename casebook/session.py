"""Folders a job writes to.

Every job publishes its intermediate and final tables under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.
Each run takes a fresh sub-folder, so nothing a job writes ever replaces
another run's files, and a lost executor can re-read what was written.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder from ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        # A single-machine session: its one JVM can use a private new folder.
        import tempfile

        path = tempfile.mkdtemp(prefix="casebook-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_folder(spark))


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job``; names sort by start time."""
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return f"{shared_folder(spark)}/casebook/{job}/{stamp}"


def store_folder(spark: SparkSession, kind: str, key: str) -> str:
    """Parent folder of saved artefacts (models, level lists) for one data set."""
    import hashlib

    digest = hashlib.md5(key.encode("utf-8")).hexdigest()[:12]
    return f"{shared_folder(spark)}/casebook/store/{kind}/{digest}"


def new_store_entry(spark: SparkSession, kind: str, key: str) -> str:
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return f"{store_folder(spark, kind, key)}/{stamp}"


def latest_store_entry(spark: SparkSession, kind: str, key: str) -> str | None:
    """Newest complete entry under ``store_folder``, or None.

    An entry counts once its ``_COMPLETE`` marker exists, so a run that died
    half-way is never picked up.
    """
    jvm = spark.sparkContext._jvm
    jsc = spark.sparkContext._jsc
    parent = store_folder(spark, kind, key)
    path = jvm.org.apache.hadoop.fs.Path(parent)
    fs = path.getFileSystem(jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()),
        reverse=True,
    )
    for name in names:
        marker = jvm.org.apache.hadoop.fs.Path(f"{parent}/{name}/_COMPLETE")
        if fs.exists(marker):
            return f"{parent}/{name}"
    return None


def mark_complete(spark: SparkSession, folder: str) -> None:
    jvm = spark.sparkContext._jvm
    jsc = spark.sparkContext._jsc
    path = jvm.org.apache.hadoop.fs.Path(f"{folder}/_COMPLETE")
    fs = path.getFileSystem(jsc.hadoopConfiguration())
    fs.create(path, True).close()


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the re-read table.

    Re-reading cuts the lineage: later stages start from the written files,
    so a lost executor costs a file re-read rather than a recomputation.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
