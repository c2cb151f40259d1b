"""Spark session settings for the sync jobs, and the shared work folder.

Adaptive execution is on, so shuffle partitions are coalesced to the data actually
produced, skewed join partitions (a walk-in customer, a hot transaction) are split,
and small join sides found at runtime become broadcasts. Joins that share a leading
key (a sale line's ``xano`` with its header and its price) may reuse one hash
partitioning instead of shuffling again for the longer key.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

JOB_CONF: dict[str, str] = {
    # Runtime bloom filters let a filtered side (store-1 headers after the cursor,
    # allow-listed lines) prune the scan of a large joined table before its shuffle;
    # allow building them from sides up to 1 GiB (the filter itself stays bounded).
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
    # If a repeated task deals equal copies differently, repeat its readers too.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    master: str | None = None,
    app_name: str = "ledgerflow",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the job's settings.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the
    data (adaptive execution coalesces from there); locally use the core count.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(JOB_CONF)
    conf.setdefault("spark.ui.enabled", "false")
    conf.setdefault("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the job's runtime SQL settings to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def require_one_machine(master: str) -> None:
    """Raise an error unless ``master`` runs all tasks in the submitting process."""
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their state, destinations and lineage cuts below it. Only when the
    session names none and runs on one machine is a fresh local folder made and set;
    on a cluster that is an error, as its machines would not see each other's files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # a remote session: the server owns the checkpoint directory
    if sc is not None:
        root = root or sc.getConf().get("spark.checkpoint.dir", None)
        if not root:
            if sc.getCheckpointDir() is None:
                require_one_machine(sc.master)
                sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerflow-"))
            root = sc.getCheckpointDir()
        elif sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/ledgerflow/{purpose}-{uuid.uuid4().hex[:12]}"
