"""Session helpers: building a session for command-line runs and locating the checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "ledgerscope", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes.

    Timestamps are read without zone conversion (the tables hold zone-less timestamps), adaptive
    execution is on so that shuffle partitions are coalesced and skewed joins split at run time, and
    checkpoint files of intermediate results are removed once nothing refers to them.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder.config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder of the session.

    The folder named by ``spark.checkpoint.dir`` (or set on the context) is used as it is. Only a
    local-mode session without one gets a fresh temporary folder, since there every task runs on this
    machine; a cluster session without a shared folder is an error rather than a silent local path.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session: the server's checkpoint setting applies.
        return spark.conf.get(CHECKPOINT_CONF, None) or ""
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerscope-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at a folder every executor can read and write")


def result_folder(spark: SparkSession, name: str) -> str:
    """A new folder for a job's written results, below the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
