"""Session helpers: a local session for tests and benchmarks, and the shared work folder.

Jobs that must write intermediate or output files (sinks, snapshots, streaming
checkpoints, lineage cuts) put them under the folder the cluster names in
``spark.checkpoint.dir``. Only when that setting is absent and Spark runs in local mode
is a private temporary folder used instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "spark-enrich") -> SparkSession:
    """A local session tuned for small inputs: AQE on, UTC, UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for files the jobs write, read from ``spark.checkpoint.dir``.

    On a cluster the setting must be present, since a machine-local folder would not be
    visible to every executor. In local mode without it, a private temporary folder is
    created once per session and also registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the driver and all executors")
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="spark-enrich-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return (sc.getCheckpointDir() or _LOCAL_FALLBACK[key]).rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under the shared work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
