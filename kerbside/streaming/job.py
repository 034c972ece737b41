"""Write a stream to a warehouse with exactly-once semantics for each micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbside.session import PARTITIONS_SETTING, session_settings
from kerbside.sources.scratch import short_lived_steps
from kerbside.sources.warehouse import WRITE_SETTINGS, Transaction, Warehouse

# State is never evicted, so keep it off the heap. A state store configured on the cluster takes precedence.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A streaming query copies the session config on startup, so queries must not start concurrently.
_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that applies each micro-batch to the warehouse tables.

    Spark checkpoints to `_progress/<name>` in the warehouse. The last batch ID is committed atomically with
    that batch's writes, so a batch that Spark retries after a crash is detected and not applied twice.
    """

    name: str
    rows: DataFrame
    apply: Callable[[Transaction, DataFrame], None]

    def start(
        self,
        warehouse: Warehouse,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint.

        `every` is a trigger interval such as `1 minute`. Without it, the query processes all available data and stops.
        `partitions` overrides the session's shuffle partition count. Spark retains the value from the first run.
        """
        spark = self.rows.sparkSession
        writer = (
            self.rows.writeStream.outputMode("update")
            .option("checkpointLocation", f"{warehouse.root}/_progress/{self.name}")
            .foreachBatch(partial(self.commit_batch, warehouse))
        )
        settings = {
            name: spark.conf.get(name, default)
            for name, default in STATE_STORE_DEFAULTS.items()
        }
        if partitions:
            settings[PARTITIONS_SETTING] = str(partitions)
        with _START_LOCK, session_settings(spark, settings | WRITE_SETTINGS):
            return (
                writer.trigger(processingTime=every)
                if every
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self, warehouse: Warehouse) -> None:
        """Process all available data, then stop."""
        self.start(warehouse).awaitTermination()

    def commit_batch(
        self, warehouse: Warehouse, batch: DataFrame, batch_id: int
    ) -> None:
        last_batch_key = f"stream.{self.name}.last_batch"
        transaction = warehouse.transaction()
        if transaction.notes.get(last_batch_key) == batch_id:
            # The batch is already committed, but Spark's state store only advances if the batch is consumed.
            batch.write.format("noop").mode("append").save()
            return
        with short_lived_steps(warehouse.spark), transaction as tables:
            self.apply(tables, batch)
            tables.notes[last_batch_key] = batch_id
