"""Session settings and the shared work folder.

Reports rely on adaptive execution: it coalesces small shuffle partitions,
turns joins whose measured side is small into broadcast joins, and splits
skewed join partitions (one seller or product can hold a large share of
item rows).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Streaming de-duplication keeps one entry per key seen; RocksDB keeps
    # that state on local disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply the settings the reports expect to a session builder."""
    for key, value in SETTINGS.items():
        builder = builder.config(key, value)
    return builder


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, exports and stream checkpoints.

    It is the cluster's `spark.checkpoint.dir`. Only a local session without
    one gets a fresh temporary folder, set as its checkpoint folder too.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="marketlens-work-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def output_dir(spark: SparkSession, job: str) -> str:
    """The folder a job writes to: `spark.marketlens.output.dir` if set, else under the work folder.

    The same job in the same session always gets the same folder, so a
    rerun replaces its earlier output.
    """
    root = spark.conf.get("spark.marketlens.output.dir", None) or f"{work_dir(spark)}/outputs"
    return f"{root.rstrip('/')}/{job}"


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh sub-folder of the work folder for one run of a job."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def committed_folders(spark: SparkSession, root: str) -> list[str]:
    """The sub-folders of `root` whose write was completed, ordered by name."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/*/_SUCCESS")
    found = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker)
    return sorted(str(f.getPath().getParent().toString()) for f in found or [])


def strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def is_local_path(path: str) -> bool:
    return os.path.isabs(strip_scheme(path))
