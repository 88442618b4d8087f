"""Scratch space on storage shared by all cluster nodes."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from usagemill.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class FolderInUseError(RuntimeError):
    """Raised when a job is given a folder that holds another job's state."""


def get_shared_folder(spark: SparkSession) -> str:
    """The library's corner of the folder named by `spark.checkpoint.dir`.

    A local session without that setting gets a temporary folder. A cluster must name one, since
    its machines cannot read each other's disks.
    """
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or _get_fallback_folder(spark)
    return f"{root.rstrip('/')}/usagemill"


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique scratch path in the shared folder."""
    app_id = spark.conf.get("spark.app.id")
    return f"{get_shared_folder(spark)}/scratch/{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` to Parquet in the shared folder and read them back, to compute them only once.

    The copy survives executor loss and gives Spark accurate size statistics for join planning.
    """
    folder = new_folder_path(rows.sparkSession, prefix)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def claim_folder(spark: SparkSession, folder: str, job_name: str) -> str:
    """Mark `folder` as owned by `job_name`. Jobs sharing one would corrupt each other's state."""
    other_owners = set(files.list_names(spark, f"{folder}/_owner")) - {job_name}
    if other_owners:
        raise FolderInUseError(
            f"{folder} belongs to the job {other_owners.pop()}, not to {job_name}"
        )
    files.write_file(spark, f"{folder}/_owner/{job_name}")
    return folder


def _get_fallback_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="usagemill-"))
    return sc.getCheckpointDir()
