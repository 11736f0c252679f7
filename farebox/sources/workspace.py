"""Where jobs keep checkpoints and write their reports.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``;
reports go to ``farebox.output.dir`` when the session sets it, else under the
shared folder. Only a local session without either setting gets a fresh
private folder, so tests and notebooks work out of the box while cluster jobs
never write to a machine-local disk.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "farebox.output.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up for a local session if unset."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    if not _is_local(spark):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="farebox-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def output_root(spark: SparkSession) -> str:
    """Root folder for job output."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    return shared_dir(spark).rstrip("/") + "/farebox-output"


def output_folder(spark: SparkSession, job: str) -> str:
    """A folder name no earlier run has used, for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
