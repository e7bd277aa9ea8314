"""Session defaults and the shared work folder for jobs that write.

Library operators never create a session; ``build_session`` is a convenience
for command-line use and tests. Jobs that need scratch space (staging for a
publish, stream checkpoints, lineage cuts) take it from
``spark.checkpoint.dir``, the shared folder a cluster names for this purpose.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "orderlens", **conf: str) -> SparkSession:
    """A session with UTC time, adaptive execution and microsecond Parquet timestamps."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set and the session runs in local mode does this
    create a private folder and register it, which is what tests rely on.
    """
    context_dir = spark.sparkContext.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or context_dir
    if root:
        if not context_dir:
            # The session names the folder but the context was never told; DataFrame.checkpoint needs it.
            spark.sparkContext.setCheckpointDir(str(root))
        return str(root)
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="orderlens-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint root (not yet created)."""
    root = checkpoint_root(spark)
    if "://" in root and not root.startswith("file:"):
        return f"{root.rstrip('/')}/orderlens-work/{purpose}-{uuid.uuid4().hex}"
    local = root[len("file:") :] if root.startswith("file:") else root
    return os.path.join(local, "orderlens-work", f"{purpose}-{uuid.uuid4().hex}")
