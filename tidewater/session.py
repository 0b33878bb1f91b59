"""Session settings and the shared work folder.

Jobs that write tables or streaming checkpoints put them under the folder the
cluster names in ``spark.checkpoint.dir``.  When a session has none (a local
run or a test), :func:`shared_dir` sets a fresh one under the system temp
folder, once per session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tidewater") -> SparkSession:
    """A session with the settings the operators assume: UTC, AQE on, UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names, or a local one when none is named.

    ``spark.checkpoint.dir`` is a startup setting and cannot be changed on a
    running session, so when it is absent only the context's checkpoint
    folder is set (once per session), as local runs and tests need.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-"))
    return sc.getCheckpointDir()


def shared_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for one job's tables or checkpoints under the shared root.

    ``fresh`` appends a unique suffix so repeated runs never see each other's
    output; pass ``False`` to address a stable location (to resume a job).
    """
    root = checkpoint_root(spark)
    leaf = f"{name}-{uuid.uuid4().hex[:12]}" if fresh else name
    return os.path.join(root, leaf) if "://" not in root else f"{root.rstrip('/')}/{leaf}"


def job_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """The folder of one run of a job.

    A run that the caller names always has the same folder: started again,
    its streams resume and its finished loads stay as they are.  Without a
    name every run gets a folder of its own and computes its result anew.
    """
    return shared_dir(spark, job if run is None else f"{job}-{run}", fresh=run is None)


def reliable_checkpoint(df):
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Lost executors then re-read the checkpoint instead of recomputing the plan,
    and every later use sees the same rows and partitions.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
