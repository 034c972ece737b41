"""Direct file I/O from Spark tasks, on any file system PyArrow supports: a local mount, HDFS, S3 or GCS.

Each task attempt writes to unique file names and records them in its output rows. Spark commits the rows of only one
attempt, so a failed or retried task can leave orphaned files, but the index never lists an incorrect or partial file.
"""

from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from kerbside.sources.folders import Folder

_INDEX_DIR = "index"


def folder_uri(spark: SparkSession, folder: str) -> str:
    """Return a PyArrow-compatible URI for the folder, for use in tasks."""
    return Folder(spark, folder).uri.replace("s3a://", "s3://", 1).rstrip("/")


def create_file(uri: str, name: str) -> NativeFile:
    """Open a new file for writing, creating its folder if needed."""
    fs, folder = FileSystem.from_uri(uri)
    fs.create_dir(folder)
    return fs.open_output_stream(
        f"{folder}/{name}", compression=None, buffer_size=1 << 20
    )


def open_file(uri: str, name: str) -> NativeFile:
    """Open a file in the folder for random-access reads."""
    fs, folder = FileSystem.from_uri(uri)
    return fs.open_input_file(f"{folder}/{name}")


def commit_index(index_df: DataFrame, folder: str) -> DataFrame:
    """Run the file-writing tasks and save their output rows as the folder's index. Fails if the index exists."""
    index_df.write.parquet(f"{folder}/{_INDEX_DIR}")
    return read_index(index_df.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of the folder's committed files."""
    return spark.read.parquet(f"{folder}/{_INDEX_DIR}")
