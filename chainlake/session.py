"""Session settings the jobs rely on, and the shared folder for durable data."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job needs: UTC days, adaptive re-planning with skew splitting, and
# runtime broadcast of join sides that turn out small after their shuffle stage.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, the same one in every session that names it.

    Jobs that write tables, stream checkpoints or cut lineage put them under this
    folder, which every executor can reach and which survives a lost executor.  A
    session in local mode (one machine, so any local folder is shared) that names no
    folder gets a fresh one; on a cluster the folder must be configured.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and not sc.getCheckpointDir() and sc.master.startswith("local"):
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="chainlake-"))
    if not path and sc.getCheckpointDir():
        # Spark adds a folder of its own to the one that a session sets, another in every session.
        path = sc.getCheckpointDir().rstrip("/").rpartition("/")[0]
    if not path:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    import uuid

    return f"{shared_dir(spark)}/chainlake/{name}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store holds ``path``."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark._jsc.hadoopConfiguration()).exists(file)
