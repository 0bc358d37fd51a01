"""The grid search for the nearest of many sites gives what trying every site gives."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from eddy.operators.nearest import label_nearest
from eddy.operators.sites import label_sites
from eddy.plans import outbreak
from eddy.sources.tables import read_table

PLACE = "lat double, lng double"


def places(kind: str, n: int, seed: int) -> list[tuple[float, float]]:
    """Made-up coordinates: spread widely, in tight clusters, on whole degrees, or near the poles."""
    rng = np.random.default_rng(seed)
    if kind == "clusters":
        found = rng.choice([[10.0, 20.0], [-60.0, 170.0], [50.0, -3.0]], n) + rng.normal(0, 0.001, (n, 2))
    elif kind == "lattice":
        found = rng.integers(-8, 8, (n, 2)).astype(float)
    else:
        top = 90 if kind == "poles" else 60
        found = np.column_stack([rng.uniform(top - 20 if kind == "poles" else -top, top, n), rng.uniform(-180, 180, n)])
    return [tuple(map(float, row)) for row in found]


def same(got, want) -> None:
    pick = lambda df: sorted(map(str, df.collect()))
    assert pick(got) == pick(want)


@pytest.mark.parametrize("kind", ["wide", "clusters", "lattice", "poles"])
def test_equals_trying_every_site(spark, kind):
    reports = [(i, *p) for i, p in enumerate(places(kind, 150, 1) + places("wide", 50, 2))]
    reports += [(900, None, 1.0), (901, float("nan"), 1.0), (902, 1.0, float("inf")), (903, *reports[0][1:]), (None, 0.0, -0.0)]
    df = spark.createDataFrame(reports, f"id long, {PLACE}")
    sites = spark.createDataFrame([(f"s{i:03}", *p) for i, p in enumerate(places(kind, 400, 3))], f"site string, {PLACE}")
    want = label_sites(df, sites).withColumn("site", F.when(F.abs("lng") < float("inf"), F.nullif("site", F.lit("NONE"))))
    want = want.withColumn("distance_km", F.when(F.col("site").isNotNull(), F.col("distance_km")))
    same(label_nearest(df, sites, leaf_sites=4), want)


def test_no_sites_and_no_reports(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0)], f"id long, {PLACE}")
    none = spark.createDataFrame([(None, 1.0, 1.0)], f"site string, {PLACE}")
    assert [(r.site, r.distance_km) for r in label_nearest(df, none).collect()] == [(None, None)]
    assert label_nearest(df.limit(0), none).count() == 0


def test_nearest_outbreak_report(spark, tables_dir):
    filed = read_table(spark, tables_dir, "outbreak_reports").groupBy("lat", "lng").agg(F.min("event_id").alias("site"))
    some = outbreak.reports(spark, tables_dir).where("event_id % 37 = 0").select("event_id", "lat", "lng")
    want = label_sites(some, filed.where("lat < double('inf') and lng < double('inf')").withColumn("site", F.format_string("%012d", "site")))
    found = outbreak.nearest_outbreak_report(spark, tables_dir)
    assert found.count() == outbreak.reports(spark, tables_dir).count()
    got = found.where("event_id % 37 = 0").select("event_id", "lat", "lng", F.coalesce(F.format_string("%012d", "outbreak_event_id"), F.lit("NONE")).alias("site"), "distance_km")
    same(got.withColumn("site", F.when(F.col("distance_km").isNull(), "NONE").otherwise(F.col("site"))), want)
