"""Run streaming queries with exactly-once output across failures and restarts.

Spark's checkpoint records the input of each micro-batch, and each micro-batch writes the
:class:`~nearbite.sources.history.VersionStore` version matching its batch ID. Writes are idempotent: a replayed batch
rewrites an incomplete version and skips a committed one.

Duplicates and late data can arrive at any time, so no watermark is set. State is stored on disk in RocksDB.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from nearbite.sources.history import VersionStore
from nearbite.sources.outputs import OutputWriter
from nearbite.sources.submissions import JSON_SETTINGS, parse_payloads
from nearbite.sources.tables import InputSource, stream_table
from nearbite.workspace import is_local, scratch_scope, session_settings

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class TriggerSettings:
    """Maximum number of files per micro-batch and the polling interval.

    If ``poll_seconds`` is not set, the query stops after processing all available data.
    """

    files_per_batch: int = 1_000
    poll_seconds: int | None = None

    def trigger(self) -> dict:
        if self.poll_seconds is None:
            return {"availableNow": True}
        return {"processingTime": f"{self.poll_seconds} seconds"}


def read_input_stream(
    spark: SparkSession, data: InputSource, name: str, pace: TriggerSettings
) -> DataFrame:
    """Read the input table ``name`` as a stream."""
    return stream_table(
        spark, data, name, {"maxFilesPerTrigger": str(pace.files_per_batch)}
    )


def read_submission_stream(
    spark: SparkSession, data: InputSource, pace: TriggerSettings
) -> DataFrame:
    """Read the submission stream, deduplicate it by ``submission_id`` and parse the payloads."""
    return parse_payloads(
        read_input_stream(spark, data, "submissions", pace).dropDuplicates(
            ["submission_id"]
        )
    )


def store_batches(
    rows: DataFrame,
    versions: VersionStore,
    pace: TriggerSettings,
    store: Callable[[DataFrame, int], object],
    mode: str = "append",
) -> None:
    """Pass each micro-batch of ``rows`` and its ID to ``store``, which must read it once and write that version."""
    spark = versions.folder.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if versions[batch_id].is_finished():
            # The batch must still be consumed for the state store to commit its updates.
            batch_df.write.format("noop").mode("append").save()
            return
        with _inherit_aqe_setting(spark, batch_df.sparkSession), scratch_scope():
            store(batch_df, batch_id)

    _run(
        rows.writeStream.outputMode(mode).foreachBatch(process_batch),
        versions.folder,
        pace,
    )


def append_to_table(
    rows: DataFrame, writer: OutputWriter, pace: TriggerSettings, name: str
) -> DataFrame:
    """Append ``rows`` to a Parquet table using Spark's built-in file sink, and return the table."""
    path = (writer.location / f"{name}.parquet").path
    _run(rows.writeStream.format("parquet").option("path", path), writer, pace)
    return writer.spark.read.schema(rows.schema).parquet(path)


def _run(
    stream_writer: DataStreamWriter, output_writer: OutputWriter, pace: TriggerSettings
) -> None:
    spark = output_writer.spark
    settings = {**_STATE_STORE_SETTINGS, **JSON_SETTINGS}
    if is_local(spark):
        # Each shuffle partition has its own state store, and the default partition count would overload one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with session_settings(spark, settings):
        query = stream_writer.trigger(**pace.trigger()).start(
            checkpointLocation=(output_writer.location / "_checkpoint").path
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _inherit_aqe_setting(
    owner: SparkSession, of_stream: SparkSession
) -> Iterator[None]:
    """Temporarily apply the parent session's adaptive query execution (AQE) setting to the streaming session.

    Spark disables AQE for stateful streams, but joins within a micro-batch need it to handle skewed keys.
    """
    previous_value = of_stream.conf.get(_AQE_ENABLED_KEY)
    of_stream.conf.set(_AQE_ENABLED_KEY, owner.conf.get(_AQE_ENABLED_KEY))
    try:
        yield
    finally:
        of_stream.conf.set(_AQE_ENABLED_KEY, previous_value)
