"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kerbside.session import is_local
from kerbside.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A Spark local property, so it is scoped to one thread and inherited by the concurrent steps that thread starts.
_STEP_FOLDER_PROPERTY = "kerbside.stepFolder"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder configured in `spark.checkpoint.dir` or on the SparkContext.

    It may only be unset in local mode, which falls back to a temporary folder that is deleted at process exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="kerbside-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def _application_folder(spark: SparkSession) -> str:
    return f"{get_checkpoint_folder(spark)}/kerbside-{spark.sparkContext.applicationId}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the application's `kerbside-<application id>` folder."""
    return f"{_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _new_step_path(spark: SparkSession) -> str:
    parent = spark.sparkContext.getLocalProperty(
        _STEP_FOLDER_PROPERTY
    ) or _application_folder(spark)
    return f"{parent}/step-{uuid.uuid4().hex}"


def _checkpoint_to_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage.

    Unlike a Spark checkpoint, Parquet gives downstream plans accurate size statistics and supports column pruning.
    """
    return _checkpoint_to_parquet(df, _new_step_path(df.sparkSession))


@contextmanager
def short_lived_steps(spark: SparkSession) -> Iterator[None]:
    """Delete data materialised inside the block on exit, so long-running jobs do not accumulate scratch files."""
    sc = spark.sparkContext
    previous_folder = sc.getLocalProperty(_STEP_FOLDER_PROPERTY)
    with Folder(spark, _application_folder(spark)).temporary_subfolder() as folder:
        sc.setLocalProperty(_STEP_FOLDER_PROPERTY, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_STEP_FOLDER_PROPERTY, previous_folder)


def materialise_and_clean_up(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the DataFrame returned by `build_fn`, then delete any intermediate results it materialised."""
    path = _new_step_path(spark)
    with short_lived_steps(spark):
        return _checkpoint_to_parquet(build_fn(), path)
