"""Session settings and the shared work folder for job outputs.

Job outputs (report tables, quarantines, stream checkpoints, staged replay files) are
written below the folder that the cluster names in ``spark.checkpoint.dir``.  The setting
is read from the running session; only a local-mode session without it gets a private
temporary folder, so that tests and laptops work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 200, **conf: str) -> SparkSession:
    """A session with UTC time, AQE and skew-join handling switched on.

    Adaptive execution merges small shuffle partitions but adds none, so a large input needs
    ``shuffle_partitions`` of a few for each core of the cluster.
    """
    builder = SparkSession.builder.master(master).appName("eddy")
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the checkpoint folder already set on the context).
    When neither is set and the master is local, a fresh temporary folder is taken and set;
    on a cluster a missing setting is an error, because a machine-local folder would not be
    visible to the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="eddy-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/eddy/{job}/{uuid.uuid4().hex}"
