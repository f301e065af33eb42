"""Session helpers: where jobs keep checkpoints and intermediate tables.

On a cluster the shared folder named by ``spark.checkpoint.dir`` holds stream
checkpoints, table snapshots and lineage cuts; a cluster session without it
is an error.  Only a local session (a test, a laptop) without one gets a
private folder under the system temporary directory.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint directory of the session, set up if missing."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="staffline-")
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint directory."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def local_session(app: str = "staffline", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured as the jobs expect: UTC, AQE, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def stable_dir(spark: SparkSession, job: str, key: str) -> str:
    """A folder for ``job`` that is the same on every run for the same ``key``.

    Jobs that must be safe to retry write here and overwrite only their own
    partitions or snapshots.
    """
    return f"{work_root(spark)}/{job}/{hashlib.sha1(key.encode()).hexdigest()[:12]}"


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A key that changes when any file under ``paths`` changes (name, size, time).

    Only the file listing is read, never the data.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for path in sorted(paths):
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            parts.append(f"{path}:missing")
            continue
        files = fs.listFiles(p, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()
