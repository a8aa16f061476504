"""The folder that all machines of the cluster share, named by ``spark.checkpoint.dir``."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from casetally.session import is_local
from casetally.storage.files import to_uri


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared directory. If none is configured, only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="casetally-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_output_folder(spark: SparkSession, path: str | None = None) -> str:
    """Return a job's output URI: ``path`` if given, otherwise a unique path under the shared directory."""
    return to_uri(
        spark,
        path or f"{get_shared_folder(spark).rstrip('/')}/casetally-{uuid.uuid4().hex}",
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, so that it is not recomputed and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
