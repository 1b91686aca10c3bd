"""Where jobs keep intermediate tables.

Listings, saved move lists and history tables are written to the shared
folder the cluster names in ``spark.checkpoint.dir``, so every executor can
read them and a lost executor costs nothing.  On a local master with no such
setting a private temporary folder is set instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; intake jobs need a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="dropzone-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one job's own tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Operators that run Python on executors (listing, moving, reading bytes)
    call this before they start; the package is zipped on the driver and
    distributed with ``addPyFile``, the standard way to ship PySpark code.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _shipped:
        return
    import os
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="dropzone-pyfiles-"), "dropzone.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _shipped.add(key)
