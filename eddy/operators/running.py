"""Running aggregates over an order, split so that no key lands whole in one task.

A running total per key is a window ``partitionBy(key).orderBy(order)``.  Written that way
a key holding a third of all rows is sorted by a single task, and a running value over the
whole table (no key) moves every row to one partition.  ``running_aggregate`` splits each
key's order into blocks (for example arrival minutes), computes the running value inside
each (key, block) and adds the total of the key's earlier blocks, which comes from a small
per-block table.  Results are exactly those of the plain window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"sum": F.sum, "max": F.max, "count": F.count}


def running_aggregate(
    df: DataFrame,
    values: Mapping[str, Column],
    keys: Sequence[str],
    order: Sequence[str | Column],
    block: Column,
    how: str = "sum",
) -> DataFrame:
    """Add one column per entry of ``values`` (output name -> value expression): the
    ``how`` ('sum', 'max' or 'count') of the value over the key's rows at or before each
    row in ``order``.

    ``block`` must not decrease along ``order`` within a key (a coarse version of the first
    order column, such as the arrival minute).  Nulls are skipped; a running sum or count
    with nothing yet is 0, a running max is null.
    """
    agg = _AGGS[how]
    keys = list(keys)
    names = list(values)
    data = df.withColumn("_blk", block)
    for i, name in enumerate(names):
        data = data.withColumn(f"_v{i}", values[name])
    inner = Window.partitionBy(*keys, "_blk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rows = data.select("*", *[agg(f"_v{i}").over(inner).alias(f"_in{i}") for i in range(len(names))])

    # Per (key, block) totals, then the totals of all earlier blocks of the key.  This
    # table has one row per key and block, far fewer than the rows.
    prior_of = F.sum if how == "count" else agg
    blocks = rows.groupBy(*keys, "_blk").agg(*[agg(f"_v{i}").alias(f"_bt{i}") for i in range(len(names))])
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        *keys, "_blk", *[prior_of(f"_bt{i}").over(before).alias(f"_prior{i}") for i in range(len(names))]
    )

    r = rows.alias("r")
    b = blocks.alias("b")
    cond = [F.col(f"r.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys] + [F.col("r._blk") == F.col("b._blk")]
    joined = r.join(b, cond, "left")
    outputs = []
    for i, name in enumerate(names):
        prior, inside = F.col(f"b._prior{i}"), F.col(f"r._in{i}")
        if how == "max":
            outputs.append(F.greatest(prior, inside).alias(name))
        else:
            total = F.coalesce(prior, F.lit(0)) + F.coalesce(inside, F.lit(0))
            outputs.append(total.cast("bigint").alias(name))
    helper = ["_blk"] + [f"_v{i}" for i in range(len(names))] + [f"_in{i}" for i in range(len(names))]
    return joined.select("r.*", *outputs).drop(*helper)


def global_rank(df: DataFrame, order: Sequence[str], name: str = "rank") -> DataFrame:
    """Number the rows 1..n in ``order`` over the whole table, without a single-task sort.

    The rows are range-partitioned and sorted (``orderBy``), each row gets its index inside
    its partition, and each partition's offset comes from a table with one row per
    partition.  The sorted rows are checkpointed to the session's checkpoint folder first,
    so the partition a row belongs to is fixed even if a task is recomputed.
    """
    ordered = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per partition: a size bounded by the partition count, safe to broadcast.
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + within + 1).cast("bigint"))
        .drop("_pid", "_mid", "_off")
    )
