"""Idempotent per-micro-batch output and helpers to run a stream to the end of its input."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType


#: Keeps the state of a stream on local disk instead of in memory, and stores only its changes with each batch.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Use ``values`` as settings of the session for a while; a query keeps those it starts with."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def few_partitions(spark: SparkSession) -> dict[str, str]:
    """Settings for micro-batches of a set size: a shuffle partition for each core at most, and a plan that stands from the start.

    More partitions, or planning anew after every shuffle, would only add waiting and small files to every micro-batch.
    """
    name = "spark.sql.shuffle.partitions"
    return {name: str(min(int(spark.conf.get(name)), spark.sparkContext.defaultParallelism)), "spark.sql.adaptive.enabled": "false"}


def epoch_schema(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField("epoch", LongType(), True)])


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Store ``df`` as partition ``epoch=epoch_id`` of ``path``, replacing an earlier attempt.

    Only that one partition is replaced: it can only hold what an earlier attempt of the same
    micro-batch of this query wrote.  Its number stands in the folder's name alone, so Spark
    uses the compiled code of the batch before again.
    """
    df.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")


def init_epoch_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty epoch-partitioned table, so it can be read before any batch lands."""
    empty = spark.createDataFrame([], epoch_schema(schema))
    empty.write.mode("append").partitionBy("epoch").parquet(path)


def read_epochs(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All stored micro-batch outputs of ``path`` with their ``epoch`` column."""
    return spark.read.schema(epoch_schema(schema)).parquet(path)


def read_epochs_by_key(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], task_rows: int = 500_000) -> DataFrame:
    """Like ``read_epochs``, with all rows of a key in one task and about ``task_rows`` rows in each.

    For the latest row of every key: a task keeps its keys in memory, and here their number does
    not grow with the table.
    """
    stored = read_epochs(spark, path, schema)
    return stored.repartition(stored.count() // task_rows + 1, *keys)


def new_report(base: str) -> str:
    """A new folder below ``base`` for the report of one run; earlier reports stay."""
    return f"{base}/reports/{uuid.uuid4().hex}"


def epoch_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function storing each micro-batch with ``write_epoch``."""

    def sink(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, path, epoch_id)

    return sink


def run(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the stream with its checkpoint and wait for it.

    The default trigger processes everything available now (in several micro-batches if
    the source limits them) and stops; a live deployment passes e.g.
    ``{"processingTime": "1 second"}`` and keeps the query running.  State lies on disk, so it may
    exceed an executor's memory.  Returns the query, so the caller can watch or stop it.
    """
    trigger = trigger or {"availableNow": True}
    with settings(SparkSession.active(), STATE_ON_DISK):
        query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if "availableNow" in trigger or "once" in trigger:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query
