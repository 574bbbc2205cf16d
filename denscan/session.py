"""Session-level helpers: the shared work folder and Hadoop file system access.

Iterative jobs cut their lineage by writing tables into the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be on a file
system every executor can reach (HDFS, S3, ...); it is read from the session.
Only a single-machine session (``local[...]`` master) without the setting
gets a fresh scratch folder of its own, since all its tasks share one disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    A cluster session must name one: iterative jobs cannot be made
    restartable without it, and a machine-local folder would be lost with
    its executor.  A local session without the setting gets a new scratch
    folder, recorded in the session so later calls reuse it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: iterative jobs need a shared "
            "folder to write their intermediate tables to"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (Hadoop) file system."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a folder."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def is_complete(spark: SparkSession, table: str) -> bool:
    """True when the table in folder ``table`` was written to its end.

    Spark puts an empty file there as the last step of a write, so no other
    marker is needed to tell what a stopped job left behind.
    """
    return path_exists(spark, f"{table}/_SUCCESS")


def newest_complete(spark: SparkSession, folder: str, prefix: str) -> int | None:
    """The highest n for which the table ``<folder>/<prefix><n>`` is complete."""
    if not path_exists(spark, folder):
        return None
    fs, hpath = _fs_and_path(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    numbers = [int(name[len(prefix):]) for name in names if name.startswith(prefix) and name[len(prefix):].isdigit()]
    return next((n for n in sorted(numbers, reverse=True) if is_complete(spark, f"{folder}/{prefix}{n}")), None)


def materialize(df, name: str):
    """Write ``df`` as a parquet table in the shared checkpoint folder and
    read it back.

    This cuts the lineage (a lost executor recomputes from the table, not
    from the scan), keeps later plans small, computes the input once (an
    eager ``checkpoint`` runs it twice unless cached) and gives the
    optimizer exact sizes for join planning.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, f"tables/{name}")
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
