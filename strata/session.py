"""Spark session settings and shared storage locations.

Jobs that write tables or streaming state keep them under the shared folder
the cluster names in ``spark.checkpoint.dir``.  Only when that setting is
missing (a laptop or a unit test) is a private temporary folder chosen.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit the warehouse jobs: adaptive execution re-plans joins and
# shuffle sizes at run time and splits skewed join partitions (a single hot
# product or customer can hold a large share of all order lines).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "strata", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``.  Without that setting a private
    temporary folder serves a ``local`` master (a laptop or a unit test); on
    a cluster every executor would write to its own disk, so it is refused.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and not is_local(sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="strata-checkpoints-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def is_local(master: str) -> bool:
    """True for masters that run driver and executors in one process."""
    return re.fullmatch(r"local(\[[^\]]*\])?", master) is not None


# Folders made by this process, by application, until they are discarded.
_WORKSPACES: dict[str, list[str]] = {}


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    path = f"{shared_root(spark)}/strata/{label}-{uuid.uuid4().hex[:12]}"
    _WORKSPACES.setdefault(spark.sparkContext.applicationId, []).append(path)
    return path


def discard_workspaces(spark: SparkSession) -> int:
    """Delete the job folders that this process made in this application; returns how many.

    Call it once the results of the jobs have been used or written elsewhere:
    DataFrames that read those folders cannot run afterwards.
    """
    paths = _WORKSPACES.pop(spark.sparkContext.applicationId, [])
    for path in paths:
        delete_folder(spark, path)
    return len(paths)


def _file_system(spark: SparkSession, path: str):
    """The file system that Spark uses for ``path``, and the path as it takes it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def delete_folder(spark: SparkSession, path: str) -> None:
    files, target = _file_system(spark, path)
    files.delete(target, True)


def folder_exists(spark: SparkSession, path: str) -> bool:
    files, target = _file_system(spark, path)
    return files.exists(target)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    files, target = _file_system(spark, path)
    if not files.exists(target):
        return []
    return [entry.getPath().getName() for entry in files.listStatus(target) if entry.isDirectory()]


def rename_folder(spark: SparkSession, source: str, target: str) -> None:
    files, old = _file_system(spark, source)
    if not files.rename(old, _file_system(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared root and return it read back.

    Cuts the lineage of a result that is read more than once, so its inputs
    are computed a single time; the files live in a new folder of the shared
    checkpoint location, which survives the loss of any executor.
    """
    path = f"{new_workspace(df.sparkSession, label)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
