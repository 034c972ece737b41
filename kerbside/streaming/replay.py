"""Replay stored tables through a streaming job to backfill its output or test it on real data.

The input is split into waves, with each row in exactly one wave. The job stops after each wave and resumes from
its checkpoint for the next, as it would under a scheduler.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, pmod, unix_date, xxhash64

from kerbside.operators.sizing import stored_bytes
from kerbside.session import PARTITIONS_SETTING, run_concurrently
from kerbside.sources.scratch import new_scratch_folder
from kerbside.sources.warehouse import Warehouse
from kerbside.streaming.inbox import Inbox
from kerbside.streaming.job import StreamJob

DEFAULT_WAVES = 2

_BYTES_PER_PARTITION = 16 << 20

Wave = Mapping[str, DataFrame]


def split_by_hash(tables: Wave, n_waves: int) -> list[Wave]:
    """Split rows into waves by a hash of the first column, ignoring event time so that many rows arrive late."""
    wave_indices = {
        name: pmod(xxhash64(df.columns[0]), lit(n_waves)) for name, df in tables.items()
    }
    return [
        {name: df.filter(wave_indices[name] == wave) for name, df in tables.items()}
        for wave in range(n_waves)
    ]


def split_by_delivery(table: str, df: DataFrame, n_waves: int) -> list[Wave]:
    """Split rows into waves covering equal `batch_date` ranges, oldest first, keeping each delivery intact."""
    day = unix_date("batch_date")
    min_day, max_day = (bound or 0 for bound in df.agg(F.min(day), F.max(day)).first())
    wave_index = floor((day - min_day) * n_waves / (max_day - min_day + 1))
    return [{table: df.filter(wave_index == wave)} for wave in range(n_waves)]


def _estimate_partition_count(spark: SparkSession, wave: Wave) -> int:
    """Size the partition count to the input. State store partitions are costly to open and are never coalesced."""
    required_partitions = sum(map(stored_bytes, wave.values())) // _BYTES_PER_PARTITION
    return min(
        int(spark.conf.get(PARTITIONS_SETTING)),
        max(required_partitions, spark.sparkContext.defaultParallelism),
    )


def replay(
    warehouse: Warehouse,
    job_factory: Callable[[Inbox], StreamJob],
    waves: Sequence[Wave],
) -> Warehouse:
    """Write the waves to a new inbox, running the job to completion after each one, and return the warehouse."""
    spark = warehouse.spark
    inbox = Inbox(spark, new_scratch_folder(spark, "inbox"))
    job = job_factory(inbox)
    for wave in waves:
        run_concurrently(
            spark, *(partial(inbox.deliver, name, df) for name, df in wave.items())
        )
        job.start(
            warehouse, partitions=_estimate_partition_count(spark, wave)
        ).awaitTermination()
    return warehouse
