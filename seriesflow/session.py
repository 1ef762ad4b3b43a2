"""Session helpers: settings every job relies on, shipping the package to
Python workers and locating the shared checkpoint folder."""

from __future__ import annotations

import os
import shutil
import tempfile
import threading
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

_shipped: set[str] = set()
_lock = threading.Lock()
#: Where ``stored`` put the tables that are still in use.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def builder(master: str = "local[*]", shuffle_partitions: int = 8) -> SparkSession.Builder:
    """A session builder with the settings the library assumes.

    UTC session time zone (bar timestamps are UTC wall clock), AQE on so
    joins against small state tables turn into broadcasts only when their
    measured size allows it, and skew splitting for hot series.
    """
    return (
        SparkSession.builder.master(master)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )


def ship_package(spark: SparkSession) -> None:
    """Make ``seriesflow`` importable in Python workers.

    Functions handed to ``mapInArrow``/``applyInPandas`` are pickled by
    reference to this package, so every executor needs it on its path.
    The package is zipped once per application and added with addPyFile.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    with _lock:
        if app in _shipped:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        out_dir = tempfile.mkdtemp(prefix="seriesflow-pkg-")
        base = os.path.join(out_dir, "seriesflow")
        archive = shutil.make_archive(
            base, "zip", root_dir=os.path.dirname(pkg_dir), base_dir="seriesflow"
        )
        sc.addPyFile(archive)
        _shipped.add(app)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (set by the cluster to shared
    storage). Only in local mode may it be unset; a fresh local folder is
    then made and registered. Executors on other machines could not read
    such a folder, so a cluster without the setting is an error.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not conf.get("spark.master", "local").startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="seriesflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str, instead_of: DataFrame | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The plan above starts from the written files: a lost executor costs only
    its running tasks, and Spark plans with the table's real size. The files of
    ``instead_of``, an earlier result of this function that only ``df`` still
    reads, are removed afterwards, so that repeated steps don't fill the disk.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    if instead_of is not None:
        sc = df.sparkSession.sparkContext
        old = sc._jvm.org.apache.hadoop.fs.Path(_folders.pop(instead_of))
        old.getFileSystem(sc._jsc.hadoopConfiguration()).delete(old, True)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table
