"""Joins: side-by-side grouping, metric merging, exclusion and lookup enrichment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def cogroup_lists(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_value: str,
    right_value: str,
    key: str = "id",
    left_list: str = "left_values",
    right_list: str = "right_values",
) -> DataFrame:
    """One row per key of either side with both sides' values as sorted lists.

    Each side is reduced to one row per key before the join, so the join sees one row per
    key and side.  Keys match null-safely: a null key is one group, not several.  A missing
    side gives an empty list, never null.  Lists keep repeats and leave null values out.
    """
    lg = left.groupBy(F.col(left_key).alias(key)).agg(
        F.sort_array(F.collect_list(left_value)).alias(left_list)
    ).alias("l")
    rg = right.groupBy(F.col(right_key).alias(key)).agg(
        F.sort_array(F.collect_list(right_value)).alias(right_list)
    ).alias("r")
    joined = lg.join(rg, F.col(f"l.{key}").eqNullSafe(F.col(f"r.{key}")), "full")
    return joined.select(
        F.coalesce(F.col(f"l.{key}"), F.col(f"r.{key}")).alias(key),
        F.coalesce(F.col(left_list), F.array().cast(lg.schema[left_list].dataType)).alias(left_list),
        F.coalesce(F.col(right_list), F.array().cast(rg.schema[right_list].dataType)).alias(right_list),
    )


def merge_metrics(parts: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer match of pre-aggregated metrics on ``keys``; a missing metric becomes 0.

    ``parts`` maps a metric name to a DataFrame of ``keys`` plus that one metric column.
    Expressed as one union and one aggregate rather than chained full outer joins: the
    result is the same, and it costs one shuffle instead of one per join.  Keys are compared
    null-safely, as grouping does.
    """
    names = list(parts)
    aligned = []
    for name, part in parts.items():
        cols = [F.col(k) for k in keys] + [
            (F.col(name) if other == name else F.lit(None)).cast("bigint").alias(other) for other in names
        ]
        aligned.append(part.select(*cols))
    union = aligned[0]
    for part in aligned[1:]:
        union = union.unionByName(part)
    return union.groupBy(*keys).agg(
        *[F.coalesce(F.sum(n), F.lit(0).cast("bigint")).alias(n) for n in names]
    )


def exclude_keys(df: DataFrame, blocked: DataFrame, key: str, blocked_key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in ``blocked`` (exact, case-sensitive match).

    Spark broadcasts the blocked set when its size in bytes allows, and shuffles otherwise.
    """
    blocked = blocked.select(F.col(blocked_key).alias(key)).distinct()
    return df.join(blocked, key, "left_anti")


def only_keys(df: DataFrame, blocked: DataFrame, key: str, blocked_key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``blocked``: the complement of ``exclude_keys``."""
    blocked = blocked.select(F.col(blocked_key).alias(key)).distinct()
    return df.join(blocked, key, "left_semi")
