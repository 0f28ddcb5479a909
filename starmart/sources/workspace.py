"""Where jobs keep intermediate and output tables when the caller names no folder.

Jobs that must write (landing, publishing, streams, merges) take their root
folder as an argument.  The named queries derive one from the session's
``spark.checkpoint.dir``: the shared folder the cluster designates for
lineage-cutting writes.  Only a local session without that setting gets a
fresh temporary folder, since a machine-local folder is not visible to the
executors of a cluster."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; for a local session without one, a new
    temporary folder is created and set."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="starmart-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A folder path, unique to this call, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/starmart/{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def on_local_disk(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` lies on a local or locally mounted disk."""
    storage = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return storage.getUri().getScheme() == "file"


def move_path(spark: SparkSession, path: str, to: str) -> None:
    """Move ``path`` to ``to``, which must not exist yet, on the same file system."""
    jvm = spark.sparkContext._jvm
    source, target = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(to)
    storage = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    storage.mkdirs(target.getParent())
    if storage.exists(target) or not storage.rename(source, target):
        raise OSError(f"cannot move {path} to {to}")
