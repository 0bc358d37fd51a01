"""Event-time watermarks along an arrival order, and what a lateness-aware window does.

A streaming engine with a bounded-disorder watermark sees rows in arrival order; at each
row the watermark is the largest event time seen so far minus the disorder bound.  For a
stored table the same watermark is a running maximum over the arrival order, computed here
with ``running_aggregate`` (arrival blocks, no single-task sort).  From it each row is
classed against its window:

* ``on_time``  - the watermark has not reached ``end - 1 ms``;
* ``late``     - it has, but by less than the allowed lateness: the row still counts and
                 makes the window fire again;
* ``dropped``  - the window has been purged; the row is ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.functions.time import floor_to
from eddy.operators.running import running_aggregate


def label_lateness(
    df: DataFrame,
    event_ms: str,
    order: Sequence[str],
    block: Column,
    window_ms: int,
    disorder_ms: int,
    lateness_ms: int,
    seen_ms: int | None = None,
) -> DataFrame:
    """Add ``watermark_ms``, ``window_start_ms``, ``window_end_ms`` and ``class``.

    ``order`` is the arrival order (ties broken by a unique id as its last column) and
    ``block`` a coarse arrival bucket that does not decrease along it.  ``seen_ms`` is the largest
    event time of the rows that came before ``df``.
    """
    with_max = running_aggregate(df, {"_max_event_ms": F.col(event_ms)}, [], order, block, how="max")
    wm = F.greatest("_max_event_ms", F.lit(seen_ms).cast("bigint")) - F.lit(disorder_ms)
    start = floor_to(F.col(event_ms), window_ms)
    end = start + F.lit(window_ms)
    cls = (
        F.when(F.col("watermark_ms") < F.col("window_end_ms") - 1, F.lit("on_time"))
        .when(F.col("watermark_ms") < F.col("window_end_ms") - 1 + F.lit(lateness_ms), F.lit("late"))
        .otherwise(F.lit("dropped"))
    )
    return (
        with_max.withColumn("watermark_ms", wm)
        .withColumn("window_start_ms", start)
        .withColumn("window_end_ms", end)
        .withColumn("class", cls)
        .drop("_max_event_ms")
    )


def with_first_pass(windows: DataFrame, labelled: DataFrame, order: Sequence[str], row_id: str, window_ms: int) -> DataFrame:
    """Add ``_first_id`` to the windows: the first row whose watermark passes their end.

    It is found among the "watermark levels" (whole windows passed) that rows reached: the window
    takes the next reached level at or after its end.  Levels that no row reached have no row here,
    however far apart events lie.
    """
    level = (F.col("watermark_ms") + 1 - F.pmod(F.col("watermark_ms") + 1, F.lit(window_ms))) / F.lit(window_ms)
    firsts = labelled.groupBy(level.cast("bigint").alias("_level")).agg(
        F.min_by(F.col(row_id), F.struct(*order)).alias("_first_id")
    )
    # Window ends and reached levels together in order: the next level's row is carried back
    # to each end.  There is one row per distinct window length of time, not per event.
    end_level = (F.col("window_end_ms") / F.lit(window_ms)).cast("bigint")
    ends = windows.select(end_level.alias("_level")).distinct().join(firsts, "_level", "full")
    onwards = Window.orderBy("_level").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    crossings = ends.select(F.col("_level").alias("_needed"), F.first("_first_id", ignorenulls=True).over(onwards).alias("_first_id"))
    return windows.join(crossings, end_level == F.col("_needed"), "left").drop("_needed")


def window_firings(
    labelled: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_id: str,
    window_ms: int,
) -> DataFrame:
    """The emissions of a lateness-aware counting window, from ``label_lateness`` output.

    A window's first emission comes at the first row whose watermark reaches
    ``end - 1 ms`` (if it holds on-time rows by then), with the on-time count; each
    accepted late row then emits again with the count so far.  A window with no on-time
    row first emits at its first late row.  A window the watermark never passes emits once
    at the end, with a null trigger.  Returns ``keys``, ``window_start_ms``, ``firing``,
    ``count`` and ``trigger_id``.
    """
    kept = labelled.where(F.col("class") != "dropped")
    windows = kept.groupBy(*keys, "window_start_ms", "window_end_ms").agg(
        F.count(F.when(F.col("class") == "on_time", 1)).alias("_on_time")
    )
    windows = with_first_pass(windows, labelled, order, row_id, window_ms)
    first = windows.where(F.col("_on_time") > 0).select(
        *keys,
        "window_start_ms",
        F.lit(1).alias("firing"),
        F.col("_on_time").cast("bigint").alias("count"),
        F.col("_first_id").alias("trigger_id"),
    )

    late = kept.where(F.col("class") == "late")
    seq = Window.partitionBy(*keys, "window_start_ms").orderBy(*order)
    late = late.withColumn("_j", F.row_number().over(seq)).join(
        windows.select(*keys, "window_start_ms", "_on_time"), [*keys, "window_start_ms"]
    )
    refire = late.select(
        *keys,
        "window_start_ms",
        (F.col("_j") + F.when(F.col("_on_time") > 0, 1).otherwise(0)).cast("int").alias("firing"),
        (F.col("_on_time") + F.col("_j")).cast("bigint").alias("count"),
        F.col(row_id).alias("trigger_id"),
    )
    return first.unionByName(refire)


def continued_firings(
    labelled: DataFrame, before: DataFrame, passed_ms: int, keys: Sequence[str], order: Sequence[str], row_id: str,
    window_ms: int, lateness_ms: int, hold: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> tuple[DataFrame, DataFrame]:
    """``window_firings`` for the next part of a feed: its emissions, and the windows that stay open.

    ``before`` has the windows that were open after the part before: ``keys``, ``window_start_ms``,
    ``count`` and ``firing``, the number of emissions so far.  ``passed_ms`` is the watermark after
    this part; windows that accept no more rows by then are left out of the second result.  ``hold``
    may cache the windows, which both results are made from.
    """
    window = [*keys, "window_start_ms"]
    kept = labelled.where(F.col("class") != "dropped")
    count_of = lambda name: F.count(F.when(F.col("class") == name, 1)).alias(f"_{name}")
    windows = before.join(kept.groupBy(*window).agg(count_of("on_time"), count_of("late")), window, "full").fillna(0)
    windows = windows.withColumn("window_end_ms", F.col("window_start_ms") + window_ms).withColumn("_due", F.col("count") + F.col("_on_time"))
    windows = with_first_pass(windows, labelled, order, row_id, window_ms)
    begins = (F.col("firing") == 0) & (F.col("_due") > 0) & F.col("_first_id").isNotNull()
    windows = hold(windows.withColumn("_fired", F.col("firing") + begins.cast("int")))
    first = windows.where(begins).select(*window, F.lit(1).alias("firing"), F.col("_due").alias("count"), F.col("_first_id").alias("trigger_id"))
    late = kept.where(F.col("class") == "late").withColumn("_j", F.row_number().over(Window.partitionBy(*window).orderBy(*order)))
    again = late.select(*window, "_j", F.col(row_id).alias("trigger_id")).join(windows.select(*window, "_fired", "_due"), window)
    again = again.select(*window, (F.col("_fired") + F.col("_j")).cast("int").alias("firing"), (F.col("_due") + F.col("_j")).alias("count"), "trigger_id")
    after = windows.where(F.col("window_end_ms") - 1 + lateness_ms > passed_ms).select(
        *window, (F.col("_due") + F.col("_late")).alias("count"), (F.col("_fired") + F.col("_late")).cast("int").alias("firing")
    )
    return first.unionByName(again), after
