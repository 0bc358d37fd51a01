"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema skips schema inference, fails early when a file does not
match, and lets the scan prune columns: callers pass ``columns`` and only those are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "raw_lines": _schema(
        ("line_id", LongType()), ("feed", StringType()), ("batch_no", LongType()),
        ("arrived_at", TimestampType()), ("line", StringType()),
    ),
    "blocked_words": _schema(("word", StringType())),
    "ad_logs": _schema(
        ("log_id", LongType()), ("kind", StringType()), ("received_at", TimestampType()),
        ("line", StringType()),
    ),
    "timed_events": _schema(
        ("event_id", LongType()), ("side", StringType()), ("event_key", StringType()),
        ("value", StringType()), ("amount", IntegerType()), ("event_ms", LongType()),
        ("arrived_at", TimestampType()),
    ),
    "diagnosis_events": _schema(
        ("event_id", LongType()), ("batch_no", LongType()), ("lat", DoubleType()),
        ("lng", DoubleType()), ("event_ms", LongType()), ("diagnosis_code", StringType()),
    ),
    "outbreak_reports": _schema(
        ("event_id", LongType()), ("batch_no", LongType()), ("lat", DoubleType()),
        ("lng", DoubleType()), ("event_ms", LongType()), ("diagnosis_code", StringType()),
    ),
    "sites": _schema(("site", StringType()), ("lat", DoubleType()), ("lng", DoubleType())),
    "ip_areas": _schema(("line_no", LongType()), ("line", StringType())),
    "ip_hits": _schema(
        ("hit_id", LongType()), ("ip", StringType()), ("hit_at", TimestampType()),
        ("path", StringType()), ("status", IntegerType()),
    ),
    "contacts": _schema(
        ("row_id", LongType()), ("batch_no", LongType()), ("name", StringType()),
        ("id_name", StringType()), ("tel", StringType()),
    ),
    "contact_attrs": _schema(
        ("row_id", LongType()), ("batch_no", LongType()), ("sex", StringType()),
        ("id_sex", StringType()),
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder per table)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read one table with its declared schema, keeping only ``columns`` when given."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread ``df`` over at least ``min_partitions`` tasks (default: the cluster's parallelism).

    For CPU-heavy per-row work (parsing, tokenizing) right after a scan.  A large input is
    already split into many scan tasks and is returned untouched; only an input read by
    fewer tasks than there are cores (a small file in one row group) is redistributed
    round-robin, which costs one shuffle of that small input.
    """
    wanted = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted)
