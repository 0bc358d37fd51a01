"""Distances from report locations to reference sites, and nearest-site labelling.

The site list is passed as one array column of ``struct<site, lat, lng>`` (see
``eddy.operators.sites.site_array``); the nearest site is the least
``struct(distance, name)`` over the array, so equal distances go to the smaller name and
no row is shuffled or multiplied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def equirect_km(lat: Column, lng: Column, site_lat: Column, site_lng: Column) -> Column:
    """Equirectangular distance in km between two points given in degrees."""
    x = (F.radians(site_lng) - F.radians(lng)) * F.cos((F.radians(site_lat) + F.radians(lat)) / 2)
    y = F.radians(site_lat) - F.radians(lat)
    return F.lit(EARTH_RADIUS_KM) * F.sqrt(x * x + y * y)


def legacy_km(lat: Column, lng: Column, site_lat: Column, site_lng: Column) -> Column:
    """The legacy distance: latitude and longitude swapped and degrees fed to ``cos``.

    Kept only for parity with results of the older job; it is not a real distance.
    """
    x = (site_lat - lng) * F.cos((site_lat + lng) / 2)
    y = site_lng - lat
    return F.lit(EARTH_RADIUS_KM) * F.sqrt(x * x + y * y)


def _bad(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def nearest_site(lat: Column | str, lng: Column | str, sites: Column, metric: str = "equirect") -> Column:
    """``struct<distance_km, site>`` of the nearest site, or a null struct.

    ``sites`` is an array of ``struct<site, lat, lng>``.  Null or NaN coordinates, or an
    empty site list, give null; callers map that to ``'NONE'``.
    """
    lat = F.col(lat) if isinstance(lat, str) else lat
    lng = F.col(lng) if isinstance(lng, str) else lng
    distance = equirect_km if metric == "equirect" else legacy_km
    if metric not in ("equirect", "legacy"):
        raise ValueError(f"unknown metric {metric!r}")
    best = F.array_min(
        F.transform(
            sites,
            lambda s: F.struct(
                distance(lat, lng, s["lat"], s["lng"]).alias("distance_km"),
                s["site"].alias("site"),
            ),
        )
    )
    return F.when(_bad(lat) | _bad(lng), F.lit(None)).otherwise(best)
