"""Where jobs keep their output when the caller names no location.

On a cluster every executor must see the same folder, so defaults live under
the shared folder the session names in ``spark.checkpoint.dir``. A local
session without that setting gets a fresh folder of its own; a cluster session
without it is an error, because a machine-local folder would lose data when an
executor goes away.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

PACKAGE_FOLDER = "gradelake"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set for local sessions if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="gradelake-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def default_path(spark: SparkSession, *parts: str) -> str:
    """A location under the shared folder for a named output."""
    return "/".join([shared_root(spark), PACKAGE_FOLDER, *parts])


def output_path(spark: SparkSession, source: str, *parts: str) -> str:
    """Default location of an output computed from ``source``.

    The location is fixed for one input (so a rerun overwrites or resumes
    what the last run wrote) and differs between inputs, so jobs over
    different inputs never write to the same folder.
    """
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return default_path(spark, *parts, tag)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused location under the shared folder."""
    return default_path(spark, *parts, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists. A location that can't be read is an error, not absent."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path that exists is a folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, so that Python code in tasks finds it there.

    Done once for each Spark context; executors that join later get it too.
    """
    context = spark.sparkContext
    if any(f.endswith(f"/{PACKAGE_FOLDER}.zip") for f in context.listFiles):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix=f"{PACKAGE_FOLDER}-"), PACKAGE_FOLDER)
    context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))


def run_stamp(now: _dt.datetime | None = None) -> str:
    """Run timestamp ``yyyyMMdd_HHmmss`` in UTC."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y%m%d_%H%M%S")


def table_path(tables_dir: str, name: str) -> str:
    """Path of a Parquet table named ``name`` in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
