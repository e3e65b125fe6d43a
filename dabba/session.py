"""Session settings the warehouse relies on.

The jobs assume ANSI SQL semantics (strict casts raise), a UTC session clock
(zoneless text times keep their wall-clock value) and adaptive query
execution (runtime broadcast of joins whose measured size is small, skew-join
splitting of hot keys, coalescing of small shuffle partitions).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings applied to every session this package builds or checks.
REQUIRED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Many folders are listed by this many tasks, not by one each: starting a task takes longer than listing a folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}


def get_session(master: str | None = None, app_name: str = "dabba", **conf: str) -> SparkSession:
    """Return a session configured for the warehouse jobs.

    ``conf`` entries override the defaults.  On a cluster, leave ``master``
    unset and let the launcher decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        **REQUIRED_CONF,
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if master and master.startswith("local"):
        settings["spark.sql.shuffle.partitions"] = "8"
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_required_conf(spark)
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Set the SQL options the jobs depend on in an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    A cluster names it in ``spark.checkpoint.dir``; only when it is unset (a
    local session, a test) is a private temporary folder created and set.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        configured = tempfile.mkdtemp(prefix="dabba-checkpoint-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
