"""Stored tables and files as streams.

Most jobs never rely on the order in which files are picked up: batch membership and time are
explicit columns, so a stored table gives the same final state as a live run however its files
are delivered.  Jobs whose answer does depend on the order of arrival get their rows from
``deliver_in_order``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType, TimestampType

from eddy.operators.running import global_rank
from eddy.sources.tables import SCHEMAS, table_path


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int = 1_000, max_bytes: int | None = None) -> DataFrame:
    """The stored table ``name`` as a stream, read where it lies, ``max_files`` at a time.

    With ``max_bytes``, files of that size in all are taken at a time instead, and always one at least.

    The checkpoint of a query remembers the files it has read, so a job that is stopped and
    started again with its checkpoint goes on with the files that are left or new.
    """
    path = table_path(tables_dir, name)
    # As a pattern, the path may be one file as well as a folder.
    pattern = f"{path[:-1]}[{path[-1]}]"
    limit = {"maxBytesPerTrigger": max_bytes} if max_bytes else {"maxFilesPerTrigger": max_files}
    return spark.readStream.schema(SCHEMAS[name]).options(**limit).parquet(pattern)


def stream_files(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``path``; each new file is read once."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in ``path``, in order; none if it does not exist."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    found = files.listStatus(where) if files.exists(where) else []
    return sorted(entry.getPath().getName() for entry in found if entry.isDirectory())


def _move(spark: SparkSession, source: str, target: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(source).getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.rename(path(source), path(target)):
        raise OSError(f"cannot move {source} to {target}")


def _position(rows: DataFrame, order: Sequence[str]) -> Column:
    is_time = {f.name for f in rows.schema if isinstance(f.dataType, TimestampType)}
    return F.struct(*[(F.unix_micros(c) if c in is_time else F.col(c)).alias(c) for c in order])


def delivery_at_hand(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The rows that the stream of ``deliver_in_order`` is processing, as a plain table."""
    return spark.read.schema(schema).parquet(f"{folder}/current/*")


def deliver_in_order(
    rows: DataFrame, order: Sequence[str], batch_rows: int, folder: str, start: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Stream ``rows`` in ``order``, ``batch_rows`` of them in each micro-batch.

    The rows are read once and written to a staging folder, a subfolder for each delivery.  One
    after the other is then moved into the folder that the stream reads, each when the one before
    it has been processed and put aside.  So the stream lists one delivery each time, however many
    came before.  ``start`` starts the query and must leave it running.

    Called again with the same ``folder``, the stream goes on where it stopped: a delivery that was
    moved but not processed comes first, then those that are still staged, then the rows that follow
    the last delivered one.  A staging folder whose write broke off has no success marker and is left alone.
    """
    spark, feed, current, staging = rows.sparkSession, f"{folder}/feed", f"{folder}/current", f"{folder}/staged"
    files = spark._jvm.org.apache.hadoop.fs.Path(feed).getFileSystem(spark._jsc.hadoopConfiguration())
    for path in (feed, current):
        files.mkdirs(spark._jvm.org.apache.hadoop.fs.Path(path))
    delivered, query = len(subfolders(spark, feed)) + len(subfolders(spark, current)), None

    def process() -> None:
        nonlocal query
        query = query or start(spark.readStream.schema(rows.schema).parquet(f"{current}/*"))
        query.processAllAvailable()
        for name in subfolders(spark, current):
            _move(spark, f"{current}/{name}", f"{feed}/{name}")

    def deliver(stage: str) -> None:
        nonlocal delivered
        for name in sorted(subfolders(spark, stage), key=lambda name: int(name.partition("=")[2])):
            _move(spark, f"{stage}/{name}", f"{current}/{delivered:08d}")
            delivered += 1
            process()

    try:
        if delivered:
            process()
        stages = subfolders(spark, staging)
        for stage in stages:
            if files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{staging}/{stage}/_SUCCESS")):
                deliver(f"{staging}/{stage}")
        if delivered:
            last = spark.read.schema(rows.schema).parquet(f"{feed}/*").agg(F.max(_position(rows, order))).scalar()
            rows = rows.where(_position(rows, order) > last)
        numbered = global_rank(rows, order, "delivery").withColumn("delivery", F.floor((F.col("delivery") - 1) / batch_rows))
        # Several files for each delivery, so that every core has a part of a micro-batch to read.
        share = -(-batch_rows // spark.sparkContext.defaultParallelism)
        numbered.write.option("maxRecordsPerFile", share).partitionBy("delivery").parquet(f"{staging}/{len(stages):08d}")
        deliver(f"{staging}/{len(stages):08d}")
    finally:
        if query is not None:
            query.stop()
