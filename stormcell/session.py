"""Spark session defaults and shared-folder helpers."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "stormcell",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings every job here assumes.

    UTC session time, adaptive execution with partition coalescing and skew
    splitting, Arrow for pandas exchange, and no web UI.  On a cluster leave
    ``master`` unset so the launcher decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Checkpoint roots chosen by ``checkpoint_root`` where the session names none,
# keyed by application id.  ``spark.checkpoint.dir`` is a static setting, so a
# running session cannot take a new value; the fallback is registered with the
# SparkContext instead and remembered here.
_FALLBACK_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder for checkpoints and intermediate tables.

    This is ``spark.checkpoint.dir`` as the cluster sets it.  Only when it is
    unset (tests, a laptop) is ``fallback`` used, under a local master a new
    temporary folder by default; it then also becomes the SparkContext's
    checkpoint folder, so ``DataFrame.checkpoint()`` writes there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    app = spark.sparkContext.applicationId
    if app in _FALLBACK_ROOTS:
        return _FALLBACK_ROOTS[app]
    if not fallback and spark.sparkContext.master.startswith("local"):
        fallback = tempfile.mkdtemp(prefix="stormcell-shared-")
    if not fallback:
        raise ValueError("spark.checkpoint.dir is not set and no fallback folder was given")
    spark.sparkContext.setCheckpointDir(fallback)
    _FALLBACK_ROOTS[app] = fallback
    return fallback


def shared_dir(spark: SparkSession, purpose: str, fallback: str | None = None) -> str:
    """A fresh, not yet existing folder name under the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark, fallback), f"{purpose}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared root; return the root."""
    root = checkpoint_root(spark, fallback)
    spark.sparkContext.setCheckpointDir(root)
    return root


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``stormcell`` importable in the Python workers of a local session.

    Jobs with Python tasks (``mapInPandas``, Python data sources) need the
    package on every executor.  On a cluster it is submitted with
    ``--py-files`` or installed on the workers, and nothing is done here.
    Under a local master the package folder is zipped once per session into
    the checkpoint root (or, when none is set, a folder on the driver's disk,
    which a local master's workers share) and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return
    key = (id(sc), sc.applicationId)
    if key in _SHIPPED:
        return
    root = spark.conf.get("spark.checkpoint.dir", None) or _FALLBACK_ROOTS.get(sc.applicationId)
    if root and root.startswith("file:"):
        root = root[len("file:"):]
    if not root or "://" in root:
        # A local master's workers share the driver's disk.
        root = tempfile.mkdtemp(prefix="stormcell-pkg-")
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.join(root, f"pkg-{uuid.uuid4().hex[:12]}", "stormcell")
    archive = shutil.make_archive(base, "zip", root_dir=os.path.dirname(pkg_dir), base_dir="stormcell")
    sc.addPyFile(archive)
    _SHIPPED.add(key)
