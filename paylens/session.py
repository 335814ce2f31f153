"""Spark session defaults and the shared working folder.

Jobs that must cut lineage or keep state between runs (incremental series,
streaming checkpoints, stored CSV series) write under the folder the cluster
names in ``spark.checkpoint.dir``: a location every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

_named: set[str] = set()  # Work folders of this run.


def build_session(app_name: str = "paylens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the analyses assume.

    Timestamps are zone-less wall-clock times, so the session zone is pinned to
    UTC; AQE stays on so shuffle partition counts and join strategies follow
    the runtime sizes.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a machine-local default would not
    survive the loss of an executor on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared root for one run."""
    path = f"{shared_root(spark)}/paylens-{label}-{uuid.uuid4().hex[:12]}"
    _named.add(path)
    return path


def remove_work_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``new_work_folder`` named in this run; any other path is refused."""
    if path not in _named:
        raise ValueError(f"not a work folder of this run: {path}")
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
    _named.discard(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system Spark writes to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob ``pattern`` on the file system Spark writes to (a listing, no job)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(hpath)
    return [] if found is None else [str(st.getPath().toString()) for st in found]


def output_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")
