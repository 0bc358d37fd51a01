"""Sinks: stored tables and per-window text files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Iterable[str] = (), mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the stored table read back.

    Reading the stored copy cuts the lineage: later steps start from the files instead of
    recomputing the plan, and a lost executor costs a re-read, not a recomputation.  By
    default an existing ``path`` is an error, never silently replaced.
    """
    writer = df.write.mode(mode)
    parts = list(partition_by)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def window_folder(start: str, end: str) -> F.Column:
    """Folder name of a window: dated start and end without colons, e.g.
    ``20260302T000000_20260302T000500``."""
    fmt = "yyyyMMdd'T'HHmmss"
    return F.concat(F.date_format(start, fmt), F.lit("_"), F.date_format(end, fmt))


def write_window_files(
    counts: DataFrame, path: str, line: F.Column, shard_key: F.Column, shards: int | None = 1
) -> None:
    """Write one text line per row into a folder per window, at most ``shards`` files each.

    Rows are spread over ``(window, shard)`` with ``shard = pmod(xxhash64(shard_key),
    shards)``, and each (window, shard) pair lives in exactly one task, so a window folder
    never holds more than ``shards`` files.  ``None`` shards means one.
    """
    shards = shards or 1
    if shards < 1:
        raise ValueError("shards must be at least 1")
    framed = counts.select(
        window_folder("window_start", "window_end").alias("window"),
        F.pmod(F.xxhash64(shard_key), F.lit(shards)).alias("_shard"),
        line.alias("value"),
    )
    (
        framed.repartition("window", "_shard")
        .select("window", "value")
        .write.partitionBy("window")
        .text(path)
    )
