"""Session settings and the shared work folder.

Streaming checkpoints, serving tables and published logs must live on storage
that every executor and a restarted driver can see.  The cluster names that
place in ``spark.checkpoint.dir``; :func:`work_dir` reads it from the session
and only falls back to a fresh private folder when it is unset, which is the
case in local test sessions.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings the engine is designed for.  AQE re-plans joins and coalesces
# partitions at run time and splits skewed join partitions; RocksDB keeps
# per-customer streaming state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tally", extra: dict | None = None) -> SparkSession:
    """Create (or return) a session with the engine's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is ``spark.checkpoint.dir`` when the cluster sets it, else whatever
    ``SparkContext.setCheckpointDir`` registered.  When neither is set (a
    local or test session) a private folder is created and registered.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tally-")
        log.warning("spark.checkpoint.dir is unset; using %s", root)
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder under the shared checkpoint root for one job's files.

    With ``fresh`` the folder name carries a unique suffix, so each run starts
    clean without deleting anything; without it the same name is reused,
    which is what a restartable job with a stable checkpoint needs.
    """
    root = checkpoint_root(spark)
    leaf = f"{name}-{uuid.uuid4().hex[:12]}" if fresh else name
    return f"{root}/{leaf}"


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    UDFs and stateful processors run in worker processes on the executors,
    which import the code they call.  The package is zipped and added with
    ``SparkContext.addPyFile`` (as ``--py-files`` would), unless the
    application already has it.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="tally-py-"), "tally.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
