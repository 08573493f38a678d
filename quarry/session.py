"""Session construction and shared-storage locations.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` (shared storage visible to every
executor).  Only when that setting is unset and Spark runs in local mode do we
create a private temporary folder, as tests do.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(app_name: str = "quarry", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if master and master.startswith("local"):
        # Catalog tables here are external (their files live under paths the jobs name), so a
        # local session's default database needs only a private folder, not the working directory.
        conf["spark.sql.warehouse.dir"] = tempfile.mkdtemp(prefix="quarry-warehouse-")
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  If
    neither is set and the master is local, a fresh private folder is created
    and registered; on a cluster an unset folder is an error, because a
    machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
            root = tempfile.mkdtemp(prefix="quarry-ckpt-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def work_path(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A folder under the shared checkpoint root for one job's outputs."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    pieces = ["quarry-work", *parts]
    if unique:
        pieces.append(uuid.uuid4().hex[:12])
    return os.path.join(root, *pieces)


def job_path(spark: SparkSession, job: str, source: str) -> str:
    """The folder that holds one job's outputs for one source: the same on every run, so a rerun replaces them.

    It lies in ``spark.checkpoint.dir`` itself; the context's own checkpoint folder is a new one for each
    application and only serves when that setting is missing.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return os.path.join(root.removeprefix("file:"), "quarry-jobs", job, hashlib.sha256(source.encode()).hexdigest()[:16])


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark context).

    Operators that run Python on executors call this; it zips the package and
    hands it to ``addPyFile``, which is how Spark distributes Python code.
    """
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    zpath = os.path.join(tempfile.mkdtemp(prefix="quarry-pkg-"), "quarry.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, dirs, files in os.walk(pkg_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(zpath)
    _SHIPPED.add(key)


def run_concurrently(actions: dict, max_workers: int = 8) -> dict:
    """Run independent Spark actions from driver threads; returns their results by name.

    Small outputs are latency bound, so submitting them together keeps the
    cluster busy instead of waiting on one job at a time.  The first failure
    is raised after all actions finish.
    """
    from concurrent.futures import ThreadPoolExecutor

    results, errors = {}, []
    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(actions) or 1))) as pool:
        futures = {name: pool.submit(fn) for name, fn in actions.items()}
        for name, fut in futures.items():
            try:
                results[name] = fut.result()
            except Exception as exc:
                errors.append(exc)
    if errors:
        raise errors[0]
    return results
