"""Session settings and the shared work folder used by the jobs.

Every timestamp in the compliance study is UTC and calendar buckets (day,
month, hour of day) are UTC buckets, so each job pins the session time zone.

Jobs that write tables or cut lineage put their files under the shared folder
the cluster names in ``spark.checkpoint.dir``.  ``gridmargin.output.dir`` may
point the written tables elsewhere.  Only a local session without any setting
gets a fresh folder of its own, so nothing lands on a machine-local path on a
cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "gridmargin.output.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; calendar buckets are UTC buckets."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the running context or ``spark.checkpoint.dir``.  A local
    session without one gets a fresh folder; a cluster session without one is
    an error, because a machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if not configured:
        configured = tempfile.mkdtemp(prefix="gridmargin-checkpoint-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their result tables."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark) + "/gridmargin-tables"


def fresh_table_path(spark: SparkSession, name: str) -> str:
    """A new, unused location for one run's copy of a named table."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex}"
