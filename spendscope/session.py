"""Where jobs keep the tables they write.

Written tables go below the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
private temporary folder, so tests and laptops work without configuration.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

_PACKAGE_FOLDER = "spendscope"


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if it is missing."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="spendscope-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name for one run of a job; nothing is created until written."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{shared_root(spark)}/{_PACKAGE_FOLDER}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def run_id() -> str:
    """A sortable identifier for one publication of a table."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def materialize(df, job: str):
    """Writes ``df`` once to a fresh table in the shared checkpoint folder and reads it back.

    Several branches of one report can then read a small intermediate result
    instead of each recomputing it from the fact table; the written table also
    cuts the lineage, so a lost executor does not send the job back to the scan.
    """
    path = f"{new_run_dir(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
