"""Session settings and the locations jobs write to.

The library never invents a machine-local folder. Tables a job writes go under
``spark.voltaic.storeDir`` when the session sets it, otherwise in the shared
folder named by ``spark.checkpoint.dir``, otherwise under the session's
warehouse folder (``spark.sql.warehouse.dir``). Lineage is cut with reliable
checkpoints in the ``spark.checkpoint.dir`` folder, or under the store when
that is unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

STORE_CONF = "spark.voltaic.storeDir"

# Settings the jobs are tuned for; callers may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "voltaic", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def store_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables: ``spark.voltaic.storeDir``,
    else a folder in the shared ``spark.checkpoint.dir``, else one in the
    warehouse folder."""
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if shared:
        return shared.rstrip("/") + "/voltaic-store"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/voltaic"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder of the context.

    Adopts ``spark.checkpoint.dir`` when the context has none yet, and falls
    back to a folder under the store root, which lies on the same shared
    storage as the tables.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or f"{store_root(spark)}/_checkpoints")
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the store root for one run of ``purpose``."""
    return f"{store_root(spark)}/{purpose}/run-{uuid.uuid4().hex[:12]}"
