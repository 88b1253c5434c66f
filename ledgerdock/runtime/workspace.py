"""Working folders on shared storage that survives executor loss."""

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.errors import ConfigurationError
from ledgerdock.runtime.session import is_single_machine
from ledgerdock.runtime.storage import TemporaryFolder

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory used for durable state. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_machine(spark):
        raise ConfigurationError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerdock-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique, persistent output path for a job with no explicit destination."""
    path = f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    log.info("Writing %s", path)
    return path


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for intermediate data, which is deleted at application shutdown."""
    return f"{TemporaryFolder(spark, get_shared_folder(spark), 'scratch').path}/{label}"


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fail if the path already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    The rows are written to shared storage, so they survive executor loss and downstream joins are
    planned with accurate size statistics.
    """
    return write_and_reload(df, new_scratch_path(df.sparkSession, label))
