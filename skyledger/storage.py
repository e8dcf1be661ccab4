"""Where jobs keep state: a shared folder named by the session.

Streaming checkpoints, keyed stores and topic folders live under the folder
the cluster names in ``spark.checkpoint.dir``.  When that is unset and Spark
runs in local mode (tests, a laptop), a fresh local folder is created and set
as the checkpoint folder; on a cluster an unset folder is an error, because
machine-local folders are not visible to other executors.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        sc.setCheckpointDir(named)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job state")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, found = _file_system(spark, path)
    return fs.exists(found)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of a folder's entries in order; none if there is no such folder."""
    fs, found = _file_system(spark, path)
    return sorted(st.getPath().getName() for st in fs.listStatus(found)) if fs.exists(found) else []


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made itself in this run."""
    fs, found = _file_system(spark, path)
    fs.delete(found, True)
