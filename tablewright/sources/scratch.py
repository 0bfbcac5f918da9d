"""Materialize intermediate results in shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.files import get_hadoop_fs_and_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage and return it with its lineage truncated."""
    _get_application_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` like :func:`checkpoint`, but as Parquet for compression, size stats and column pruning."""
    output_path = f"{create_scratch_dir(df.sparkSession, prefix)}/rows"
    df.write.parquet(output_path)
    return df.sparkSession.read.schema(df.schema).parquet(output_path)


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    scratch_dir = f"{_get_application_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    fs, path = get_hadoop_fs_and_path(spark, scratch_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return scratch_dir


def _get_application_dir(spark: SparkSession) -> str:
    """This application's own subfolder of ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (
            current_dir and _is_subdirectory(current_dir, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            sc.setCheckpointDir(_create_local_scratch_dir(sc.master))
        return sc.getCheckpointDir()


def _is_subdirectory(directory: str, parent: str) -> bool:
    return unquote(urlparse(parent).path).strip("./") + "/" in unquote(
        urlparse(directory).path
    )


def _create_local_scratch_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    scratch_dir = tempfile.mkdtemp(prefix="tablewright-")
    atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
    return scratch_dir
