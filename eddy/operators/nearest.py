"""The nearest of many sites, by an exact search over ever finer grid cells.

``eddy.operators.sites`` tries every site for every report, which suits a short list.  Here
both reports and sites fall into square cells.  Starting from one cell that holds everything,
cells are quartered again and again.  Each cell with reports keeps only the cells whose
sites can still be nearest: those no farther away at best than another cell is at worst.
A report is compared with the sites of the few cells that are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.functions.geo import nearest_site
from eddy.operators.sinks import write_table
from eddy.session import work_dir

#: How often a cell can be halved; the finest cells of a continent are about 10 cm wide.
DEPTH = 26


def _finite(name: str) -> Column:
    return F.abs(F.col(name)) < float("inf")  # false for NaN, which is greater, and null for null


def _cells(points: DataFrame, level: int, prefix: str) -> DataFrame:
    """The occupied cells of a level and the cells one level up that hold them."""
    at = lambda axis, up: F.shiftright(axis, DEPTH - level + up)
    return points.select(
        at("i", 0).alias(f"{prefix}i"), at("j", 0).alias(f"{prefix}j"), at("i", 1).alias(f"{prefix}i_up"), at("j", 1).alias(f"{prefix}j_up")
    ).distinct()


def _leaf_level(points: DataFrame, leaf_sites: int) -> int:
    """The first level at which no cell holds more than ``leaf_sites`` points."""
    levels = points.select("i", "j", F.explode(F.sequence(F.lit(0), F.lit(DEPTH - 1))).alias("level"))
    held = levels.groupBy("level", F.expr(f"shiftright(i, {DEPTH} - level)"), F.expr(f"shiftright(j, {DEPTH} - level)")).count()
    deepest = held.where(F.col("count") > leaf_sites).agg(F.max("level")).first()[0]
    return 0 if deepest is None else deepest + 1


def _squared_bounds(side: float, south: float, slack: float) -> tuple[Column, Column]:
    """The least and the greatest squared distance (in degrees) between points of two cells."""
    rows, columns = F.abs(F.col("qi") - F.col("si")), F.abs(F.col("qj") - F.col("sj"))
    gap = lambda steps: F.greatest(F.lit(0.0), (steps - 1) * side - slack)
    reach = lambda steps: (steps + 1) * side + slack
    # The distance scales longitudes by the cosine of the mean latitude, which lies in a known range.
    low = south + (F.col("qi") + F.col("si")) * (side / 2) - slack
    high = low + side + 2 * slack
    far_out = F.greatest(F.abs(low), F.abs(high))
    near_in = F.when((low <= 0) & (high >= 0), 0.0).otherwise(F.least(F.abs(low), F.abs(high)))
    narrow = F.when(far_out < 90, F.cos(F.radians(far_out))).otherwise(0.0)
    wide = F.when(far_out < 90, F.cos(F.radians(near_in))).otherwise(1.0)
    near = F.pow(gap(rows), 2) + F.pow(gap(columns) * narrow, 2)
    far = F.pow(reach(rows), 2) + F.pow(reach(columns) * wide, 2)
    return near, far


def label_nearest(df: DataFrame, sites: DataFrame, leaf_sites: int = 32) -> DataFrame:
    """Add ``site`` and ``distance_km`` of the nearest of ``sites`` to every row of ``df``.

    Both have ``lat`` and ``lng`` in degrees; ``site`` may be of any type that has an order.  Distances are
    equirectangular, and equal ones go to the smaller ``site``.  Rows whose place is null or not finite, and all rows if
    there are no sites, get nulls.  Cells are quartered until none holds more than
    ``leaf_sites`` places of sites, or they are about as small as the coordinates' precision.
    """
    spark = df.sparkSession
    base = work_dir(spark, "nearest")
    valid = _finite("lat") & _finite("lng")
    places = df.where(valid).select("lat", "lng").distinct()
    points = sites.where(valid & F.col("site").isNotNull()).groupBy("lat", "lng").agg(F.min("site").alias("site"))
    places, points = write_table(places, f"{base}/places"), write_table(points, f"{base}/points")
    box = places.unionByName(points.select("lat", "lng")).agg(F.min("lat"), F.min("lng"), F.max("lat"), F.max("lng")).first()
    south, west, north, east = (v or 0.0 for v in box)
    width = max(north - south, east - west, 1e-6) * 1.000001
    finest = width / 2**DEPTH
    index = lambda name, start: F.floor((F.col(name) - start) / finest)
    places, points = (t.withColumn("i", index("lat", south)).withColumn("j", index("lng", west)) for t in (places, points))

    pairs = spark.range(1).select(*[F.lit(0).cast("bigint").alias(c) for c in ("qi", "qj", "si", "sj")])
    last = _leaf_level(points, leaf_sites)
    for level in range(1, last + 1):
        up = pairs.toDF("qi_up", "qj_up", "si_up", "sj_up")
        down = up.join(_cells(places, level, "q"), ["qi_up", "qj_up"]).join(_cells(points, level, "s"), ["si_up", "sj_up"])
        near, far = _squared_bounds(width / 2**level, south, finest / 100)
        bound = F.min("far").over(Window.partitionBy("qi", "qj"))
        bounded = down.select("qi", "qj", "si", "sj", near.alias("near"), far.alias("far")).withColumn("bound", bound)
        pairs = write_table(bounded.where(F.col("near") <= F.col("bound") * (1 + 1e-9)).select("qi", "qj", "si", "sj"), f"{base}/{level}")

    cell = lambda table, prefix: table.withColumn(f"{prefix}i", F.shiftright("i", DEPTH - last)).withColumn(f"{prefix}j", F.shiftright("j", DEPTH - last))
    near_sites = pairs.join(cell(points, "s"), ["si", "sj"]).groupBy("qi", "qj").agg(F.collect_list(F.struct("site", "lat", "lng")).alias("sites"))
    # Stored tables on both sides let Spark split the joins where many rows share a cell or a place.
    near_sites = write_table(near_sites, f"{base}/candidates")
    best = cell(places, "q").join(near_sites, ["qi", "qj"]).select("lat", "lng", nearest_site("lat", "lng", F.col("sites")).alias("best"))
    found = write_table(best.select(F.col("lat").alias("_lat"), F.col("lng").alias("_lng"), "best.site", "best.distance_km"), f"{base}/found")
    return df.join(found, (F.col("lat") == F.col("_lat")) & (F.col("lng") == F.col("_lng")), "left").drop("_lat", "_lng")
