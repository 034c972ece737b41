"""Checkpoint pipeline stages so that a restarted job resumes after the last completed stage.

Each stage attempt writes to its own folder, and a commit marker records that folder once the write completes. A job
can therefore fail safely at any point: partial output is never read, and nothing is overwritten or deleted.
"""

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbside.llm.queries import read_table
from kerbside.sources.folders import Folder
from kerbside.sources.scratch import short_lived_steps

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_with_checkpoints(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    input_folder: str,
    checkpoint_folder: str,
) -> dict[str, DataFrame]:
    """Run stages in order on the `documents` table, and return each stage's output as stored in `checkpoint_folder`.

    Completed stages are skipped. Raises ValueError if a checkpoint was built from a different input folder or upstream
    stage. Changes to the input files or stage code are not detected; use a new checkpoint folder in that case.
    """
    checkpoints = Folder(spark, checkpoint_folder)
    results = {}
    documents = read_table(spark, input_folder, "documents")
    upstream_path = Folder(spark, input_folder).full_path
    for name, stage in stages:
        marker = f"{name}.json"
        if not checkpoints.has(marker):
            attempt_folder = f"{name}-{uuid.uuid4().hex}"
            with short_lived_steps(spark):
                stage(spark, documents, input_folder).write.parquet(
                    f"{checkpoints.path}/{attempt_folder}"
                )
            checkpoints.publish_text(
                marker, json.dumps({"input": upstream_path, "output": attempt_folder})
            )
        metadata = json.loads(checkpoints.read_text(marker))
        if metadata["input"] != upstream_path:
            raise ValueError(
                f"The stage {name} in {checkpoint_folder} was run on {metadata['input']}, not on {upstream_path}."
            )
        upstream_path = metadata["output"]
        documents = results[name] = spark.read.parquet(
            f"{checkpoints.path}/{upstream_path}"
        )
    return results
