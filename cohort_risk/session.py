"""Spark session settings and the shared working folder.

Jobs that cut lineage or write intermediate tables put them under the folder
named by ``spark.checkpoint.dir``, which on a cluster is shared storage that
survives the loss of an executor. The library never invents that folder; only
``build_session`` accepts one, for local use and tests.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app: str = "cohort_risk", master: str | None = None,
                  checkpoint_dir: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    ``checkpoint_dir`` is applied only when the session has no
    ``spark.checkpoint.dir`` of its own.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder for checkpoints and intermediate tables."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        jsc = spark.sparkContext._jsc
        opt = jsc.sc().getCheckpointDir()
        value = opt.get() if opt.isDefined() else None
    if required and not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs"
        )
    if value and spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(value)
    return value


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder; ``parts`` name the job and table."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, "cohort_risk", *parts])


def run_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; never reused, never removed."""
    return work_path(spark, job, uuid.uuid4().hex)


def ensure_importable(spark: SparkSession) -> None:
    """Let the session's Python workers import this package.

    Pandas UDFs defined here are pickled by reference to their module, so the
    workers must find the package. The folder holding it is added to the
    PYTHONPATH the session hands to new Python workers; on a cluster the package
    must then sit at the same path on every node, or be shipped with
    ``--py-files`` instead.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join([*paths, root])
