"""Session settings and shared folders.

Jobs that persist state (counter tables, stream checkpoints, exports) put it
under the cluster's shared checkpoint folder, `spark.checkpoint.dir`, read
from the running session.  Each run takes a fresh sub-folder, so reruns
never collide and nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session; an error if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...)"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/gridpulse/{name}-{uuid.uuid4().hex}"
