"""Spark session settings and the shared working folder for durable state.

Jobs that must survive lost executors cut their lineage with
``DataFrame.checkpoint()`` or write intermediate tables; both go under the
folder the cluster names in ``spark.checkpoint.dir``.  That folder is read
from the session: a deployment names it, tests set one of their own, and
only a single-machine session falls back to a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package is written for.  AQE re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions (one
# product carries a large share of all orders); ANSI mode makes decimal
# overflow an error instead of a silent NULL.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "lodgemart",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with ``RECOMMENDED_CONF`` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Uses the context's checkpoint directory, else ``spark.checkpoint.dir``
    from the session configuration (and installs it on the context).  When
    neither is set, a single-machine ``local`` session gets a fresh temporary
    folder (the machine is the whole cluster there); any other master raises,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for "
                "checkpoints and job state")
        configured = tempfile.mkdtemp(prefix="lodgemart-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/lodgemart-{purpose}-{uuid.uuid4().hex[:12]}"
