"""Where jobs keep the tables they write.

Jobs that must persist a result (report tables, stream checkpoints, CSV
extracts, incremental state) write below the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder is shared storage, so a
lost executor or a restarted driver finds the same files.  Only a local
session without that setting gets a fresh temporary folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The value comes from ``spark.checkpoint.dir`` (or a checkpoint folder
    already set on the context).  When neither is set and the session runs
    in local mode, a new temporary folder becomes the context's checkpoint
    folder (the setting itself cannot change once the session runs); a
    cluster session without the setting is an error, because a
    machine-local folder would not survive a lost node.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if not root:
        root = context_dir
    if root:
        if not context_dir:
            # Reliable DataFrame checkpoints go to the same shared folder.
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at shared storage before running jobs that write tables"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="adtrail-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the checkpoint root for one run of job ``name``.

    Each run gets its own folder, so concurrent or repeated runs never
    overwrite each other's files.
    """
    return f"{checkpoint_root(spark)}/adtrail/{name}/{uuid.uuid4().hex}"
