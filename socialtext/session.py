"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# splitting, and a window top-k threshold high enough for the 2000-deep
# keyword ranking to be computed partially before its shuffle.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "4096",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "socialtext", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime-settable defaults to an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there and streaming jobs keep their
    progress there, so it must be storage every executor can reach.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if directory:
        return directory
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an object-store or HDFS folder) before running "
                "iterative or streaming jobs")
        # A single-machine session has no shared storage to name; its own
        # scratch folder is reachable by every task it runs.
        configured = tempfile.mkdtemp(prefix="socialtext-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local folders can be opened directly."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path) if not path.startswith("/") else path


_SHIPPED: set[int] = set()


def ensure_importable(spark: SparkSession) -> None:
    """Ship this package to the executors' Python workers once per session.

    Operators that run pandas functions on executors import the package
    there; when it is not installed on the workers, a zip of it is added to
    the session like ``--py-files`` would.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    import importlib.util
    import shutil
    package_dir = os.path.dirname(os.path.abspath(__file__))
    spec_ok = importlib.util.find_spec("socialtext") is not None
    if spec_ok:
        target = tempfile.mkdtemp(prefix="socialtext-pkg-")
        archive = shutil.make_archive(os.path.join(target, "socialtext"), "zip",
                                      root_dir=os.path.dirname(package_dir), base_dir="socialtext")
        sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
