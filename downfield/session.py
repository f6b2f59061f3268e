"""Spark session defaults and shared folders for jobs that write."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with
# skew-join splitting, and Arrow for the few pandas-based steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

OUTPUT_DIR_CONF = "downfield.output.dir"


def build_session(master: str = "local[*]", app_name: str = "downfield",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


LOCAL_CHECKPOINT_CONF = "downfield.local.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, choosing one only when unset.

    On a cluster ``spark.checkpoint.dir`` must name shared storage; it is read
    from the session. Only a local session without the setting gets a fresh
    private folder (remembered in the session under its own key, since the
    Spark setting cannot change once the context runs), so tests and
    single-machine runs work unchanged.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) \
        or spark.sparkContext.getConf().get("spark.checkpoint.dir", None) \
        or spark.conf.get(LOCAL_CHECKPOINT_CONF, None)
    if not path:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage")
        path = tempfile.mkdtemp(prefix="downfield-ckpt-")
        spark.conf.set(LOCAL_CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write tables when no target is given."""
    path = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not path:
        path = os.path.join(checkpoint_dir(spark), "downfield-output")
        spark.conf.set(OUTPUT_DIR_CONF, path)
    return path


def dataset_dir(spark: SparkSession, name: str, source: str) -> str:
    """A stable folder for persistent outputs of ``name`` built from the
    tables at ``source``: reruns over the same tables find it again, and
    different table folders never share it."""
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(output_root(spark), name, digest)


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-before-used folder for one run of a job."""
    return os.path.join(output_root(spark), name, uuid.uuid4().hex)
