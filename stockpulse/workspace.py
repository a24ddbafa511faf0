"""Shared storage locations taken from the Spark session.

Checkpoints, stream state and job outputs live under the folder the cluster
names in ``spark.checkpoint.dir`` (a shared file system on a cluster).  The
library never invents a machine-local folder: if the session names none, the
caller must pass one explicitly.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        raise ValueError(
            "spark.checkpoint.dir is not set: name a shared folder for checkpoints and job tables"
        )
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def lasting_folder(spark: SparkSession, name: str) -> str:
    """The folder ``name`` for what later applications use too, beside the checkpoints of single applications."""
    own = checkpoint_root(spark)
    # Spark gives each application a folder of its own in the one that was named.
    return os.path.join(os.path.dirname(own.rstrip("/")), "stockpulse", name)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any storage that Spark can read."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a file and not a folder, on any storage that Spark can read."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isFile()


def move_if_absent(spark: SparkSession, source: str, target: str) -> None:
    """Rename the folder ``source`` to ``target``, unless that exists."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path(target).getParent())
    if not files.exists(path(target)):
        files.rename(path(source), path(target))


def job_folder(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """A fresh folder for one run of job ``name``.

    With ``out_dir`` the job writes there; otherwise under the checkpoint root,
    in a new unique sub-folder so concurrent runs never collide.
    """
    if out_dir:
        return out_dir
    return os.path.join(checkpoint_root(spark), "stockpulse", name, uuid.uuid4().hex)
