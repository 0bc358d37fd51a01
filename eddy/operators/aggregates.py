"""Keyed aggregates.

Every aggregate here is a built-in Spark aggregate, so it runs as a partial (map-side)
aggregate before the shuffle and a final one after it: a key holding a third of all rows
is combined inside each task before it reaches the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, keys: Sequence[str | Column], name: str = "count") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_all(df: DataFrame, value: str, name: str = "total") -> DataFrame:
    """Ungrouped sum, 0 when there is no non-null value."""
    return df.agg(F.coalesce(F.sum(F.col(value).cast("bigint")), F.lit(0).cast("bigint")).alias(name))


def gather_and_fold(df: DataFrame, keys: Sequence[str], value: str, list_name: str, total: str) -> DataFrame:
    """Gather each key's non-null values into a sorted list, then fold the list into its sum.

    The list is part of the result, so its size is the key's row count; the fold runs on
    the list inside the aggregate's output row.
    """
    gathered = df.groupBy(*keys).agg(F.sort_array(F.collect_list(value)).alias(list_name))
    return gathered.withColumn(
        total,
        F.aggregate(list_name, F.lit(0).cast("bigint"), lambda acc, x: acc + x.cast("bigint")),
    )


def two_level_aggregate(
    df: DataFrame, keys: Sequence[str], bucket: Column, value: str, zero: int, name: str = "result"
) -> DataFrame:
    """Per key and bucket, the greater of ``zero`` and the largest value; then their sum per key.

    ``bucket`` is an explicit column, so the result depends only on the data and not on how
    rows happen to be spread over tasks.
    """
    inner = df.groupBy(*keys, bucket.alias("_bucket")).agg(
        F.greatest(F.lit(zero), F.max(value)).alias("_inner")
    )
    return inner.groupBy(*keys).agg(F.sum(F.col("_inner").cast("bigint")).alias(name))


def bucket_totals(
    spark: SparkSession, df: DataFrame, bucket: Column, buckets: int, value: str
) -> DataFrame:
    """One total per bucket 0..buckets-1, 0 for a bucket without rows.

    The bucket list is ``spark.range(buckets)``: a side of proven size, broadcast to the
    partial totals so empty buckets still get a row.
    """
    totals = df.groupBy(bucket.cast("int").alias("bucket")).agg(
        F.sum(F.col(value).cast("bigint")).alias("total")
    )
    all_buckets = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    return (
        F.broadcast(all_buckets)
        .join(totals, "bucket", "left")
        .select("bucket", F.coalesce("total", F.lit(0).cast("bigint")).alias("total"))
    )


def latest_by_key(
    df: DataFrame, keys: Sequence[str], values: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """The ``values`` of each key's last row by ``order`` (greatest wins).

    ``max_by`` over a struct keeps null values of the latest row instead of falling back
    to an earlier row, and needs no sort: it is a partial aggregate like ``max``.
    """
    picked = F.max_by(F.struct(*values), F.struct(*order)).alias("_latest")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col("_latest")[v].alias(v) for v in values])


def top_k(
    df: DataFrame,
    group: Sequence[str],
    score: str,
    k: int,
    tie: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """The ``k`` rows of highest ``score`` per group, numbered 1..k.

    Meant for already aggregated input (one row per group member).  Ties are broken by
    ``tie`` so the output is repeatable.  The window sorts each group inside its task; the
    limit is applied by Spark's group-limit pushdown before the window where possible.
    """
    w = Window.partitionBy(*group).orderBy(F.col(score).desc(), *[F.col(t) for t in tie])
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
