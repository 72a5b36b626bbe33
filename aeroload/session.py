"""Session helpers: a tuned local session for tests and scratch folders for jobs.

Jobs that write (the warehouse refresh, landings, streams) need a folder every
executor can reach. They take it from ``spark.checkpoint.dir``, which a cluster
sets to shared storage. Only a local-mode session without that setting gets a
fresh temporary folder, since there driver and executors share one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def local_session(app_name: str = "aeroload", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the session's checkpoint directory.

    A local session without one gets a fresh temporary folder, which is also set
    as its checkpoint directory. A cluster session without one is an error,
    because a machine-local folder would not be visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    current = context.getCheckpointDir() if context is not None else None
    if current:
        return current.rstrip("/")
    if context is None or not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="aeroload-")
    context.setCheckpointDir(folder)
    return folder


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/aeroload/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package_dir: str) -> None:
    """Make a Python package importable by the session's Python workers.

    The package folder is zipped on the driver and distributed with
    ``addPyFile``, once per application; needed where executors run Python
    code of the package (the REST fetch) and the package was not shipped with
    ``--py-files``.
    """
    import os
    import zipfile

    package_dir = os.path.abspath(package_dir)
    key = (spark.conf.get("spark.app.id", "") or "", package_dir)
    if key in _SHIPPED:
        return
    name = os.path.basename(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="pyfiles-"), f"{name}-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for file in files:
                if file.endswith(".py") or file.endswith(".sql"):
                    full = os.path.join(folder, file)
                    zf.write(full, os.path.join(name, os.path.relpath(full, package_dir)))
    try:
        spark.sparkContext.addPyFile(archive)
    except Exception:
        spark.addArtifacts(archive, pyfile=True)
    _SHIPPED.add(key)
