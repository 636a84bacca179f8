"""Session helpers: the shared work folder and a local session for development."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


_LOCAL_FOLDERS: dict[str, str] = {}


def _is_local(spark: SparkSession) -> bool:
    """Whether driver and tasks share one machine's disk."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables, stream state and checkpoints.

    It is the setting ``spark.checkpoint.dir``, or else the folder given to
    ``SparkContext.setCheckpointDir``, so that every executor can read what
    another wrote and a lost executor loses nothing. A local session without
    either gets one private folder per application. On a cluster their
    absence is an error, because a machine-local folder would scatter the
    files over the executors' disks.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir", None)
    folder = folder or context.getCheckpointDir()
    if not folder:
        if not _is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir (or call SparkContext.setCheckpointDir) to a folder all executors share"
            )
        folder = _LOCAL_FOLDERS.setdefault(context.applicationId, tempfile.mkdtemp(prefix="rainfare-"))
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_folder(spark)}/rainfare/{job}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution on and the UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("rainfare")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Jobs with pandas stages (the archive fetch's ``mapInPandas``) run
    package functions on executors. This zips the installed package and
    adds it with ``addPyFile``, which is what ``--py-files`` does at submit
    time; Spark then copies the archive to every executor.
    """
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="rainfare-pyfiles-"), "rainfare.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, root))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
