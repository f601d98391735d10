"""Where jobs put intermediate and output tables.

Jobs never pick a machine-local folder. They write under the shared folder the
cluster names in ``spark.checkpoint.dir`` (read from the session), or under an
explicit ``retailyard.output.dir`` setting when one is given. Every write goes
to a fresh, uniquely named sub-folder, so an earlier result is never replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_SETTING = "retailyard.output.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables."""
    explicit = spark.conf.get(OUTPUT_SETTING, None)
    if explicit:
        return explicit.rstrip("/")
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or retailyard.output.dir) on the session"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; never an existing one."""
    return f"{shared_root(spark)}/retailyard/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure reliable checkpoints have a shared folder to go to."""
    if not spark.sparkContext.getCheckpointDir():
        shared_root(spark)
