"""Nearest-site labelling against a small reference table of sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.geo import nearest_site

def site_array(sites: DataFrame) -> Column:
    """The whole site table as one array value, computed once as a scalar subquery."""
    return sites.agg(F.sort_array(F.collect_list(F.struct("site", "lat", "lng"))).alias("sites")).scalar()


def label_sites(
    df: DataFrame, sites: DataFrame, lat: str = "lat", lng: str = "lng", metric: str = "equirect"
) -> DataFrame:
    """Add ``site`` (``'NONE'`` when there is none) and ``distance_km`` to every row.

    A narrow projection: no join, no shuffle and no extra rows.
    """
    # The site array is projected first: Spark evaluates a subquery once per query, but
    # not inside the lambda of a higher-order function.
    with_sites = df.withColumn("_sites", site_array(sites))
    best = nearest_site(lat, lng, F.col("_sites"), metric)
    return with_sites.withColumn("_best", best).drop("_sites").withColumn(
        "site", F.coalesce(F.col("_best.site"), F.lit("NONE"))
    ).withColumn("distance_km", F.col("_best.distance_km")).drop("_best")
