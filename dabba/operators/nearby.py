"""Sites near places on the globe: how many lie in range, and which is the nearest.

Places are put into cubes around their point on the sphere, which have no seam
at the date line and no narrow cells at the poles.  Sites in range are found by
an equality join on cubes as wide as the range.  Places with none go down a
hierarchy of cubes, keeping only those that can still hold the nearest site, so
no place is compared with all sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_KM = 6371.0
#: Each cube of the hierarchy is this many times as wide as those in it.
WIDENING = 8
#: Widest cubes, in km; the sphere touches at most 216 of them.
WIDEST_KM = 2560.0

AXES = ("x", "y", "z")
#: Distances closer than this, in km, are left for the exact comparison.
MARGIN_KM = 1e-3


def is_place(latitude: Column, longitude: Column) -> Column:
    """True for degrees that name a place; NULL degrees do not."""
    return F.coalesce(latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False))


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance between two places given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    share = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(share)))


def _with_point(places: DataFrame) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    return places.withColumns({"x": EARTH_KM * F.cos(lat) * F.cos(lon), "y": EARTH_KM * F.cos(lat) * F.sin(lon),
                               "z": EARTH_KM * F.sin(lat)})


def _cube(width: float) -> Column:
    """The cube that holds a row's point."""
    return F.struct(*(F.floor(F.col(axis) / width).alias(axis) for axis in AXES))


def _in_cubes_around(sites: DataFrame, width: float) -> DataFrame:
    """Every row once for the cube that holds its point and for each of the 26 that touch it."""
    for axis in AXES:
        cell = F.floor(F.col(axis) / width)
        sites = sites.withColumn(f"_{axis}", F.explode(F.array(cell - 1, cell, cell + 1)))
    return sites.withColumn("_cube", F.struct(*(F.col(f"_{axis}").alias(axis) for axis in AXES)))


def _in_range(places: DataFrame, sites: DataFrame, range_km: float) -> DataFrame:
    """Sites in range and the nearest of them, for places that have any."""
    width = range_km + MARGIN_KM
    around = _in_cubes_around(sites, width).select(
        F.col("lat").alias("site_lat"), F.col("lon").alias("site_lon"), "site_id", "site_count", "_cube")
    km = distance_km(F.col("lat"), F.col("lon"), F.col("site_lat"), F.col("site_lon"))
    return (places.withColumn("_cube", _cube(width)).join(around, "_cube").withColumn("km", km).where(F.col("km") <= range_km)
            .groupBy("lat", "lon").agg(F.sum("site_count").alias("in_range"), F.min(F.struct("km", "site_id")).alias("nearest")))


def _boxes(sites: DataFrame, width: float) -> DataFrame:
    """Per cube: the box around its sites, and the next wider cube."""
    bounds = [make(axis).alias(f"{name}_{axis}") for axis in AXES for name, make in (("low", F.min), ("high", F.max))]
    return sites.groupBy(_cube(width).alias("_inner"), _cube(width * WIDENING).alias("_cube")).agg(*bounds)


def _promising(pairs: DataFrame) -> DataFrame:
    """Of each place's cubes, those whose box may hold its nearest site."""
    least = most = F.lit(0.0)
    for axis in AXES:
        at, low, high = F.col(axis), F.col(f"low_{axis}"), F.col(f"high_{axis}")
        least = least + F.pow(F.greatest(low - at, at - high, F.lit(0.0)), 2)
        most = most + F.pow(F.greatest(at - low, high - at), 2)
    best = F.min(F.sqrt(most)).over(Window.partitionBy("lat", "lon"))
    return (pairs.withColumns({"_least": F.sqrt(least), "_best": best}).where(F.col("_least") <= F.col("_best") + MARGIN_KM)
            .select("lat", "lon", *AXES, F.col("_inner").alias("_cube")))


def _nearest(places: DataFrame, sites: DataFrame, range_km: float) -> DataFrame:
    """The nearest site of every place, however far."""
    # The widest cubes are at most 216, so one row holds them all.
    top = _boxes(sites, WIDEST_KM).drop("_cube").agg(F.collect_list(F.struct("*")).alias("_top"))
    left = _promising(places.join(F.broadcast(top)).select("lat", "lon", *AXES, F.inline("_top")))
    width = WIDEST_KM
    while width > range_km:
        width /= WIDENING
        left = _promising(left.join(_boxes(sites, width), "_cube"))
    inside = sites.select(F.col("lat").alias("site_lat"), F.col("lon").alias("site_lon"), "site_id", _cube(width).alias("_cube"))
    km = distance_km(F.col("lat"), F.col("lon"), F.col("site_lat"), F.col("site_lon"))
    return left.join(inside, "_cube").groupBy("lat", "lon").agg(F.min(F.struct(km.alias("km"), "site_id")).alias("nearest"))


def sites_nearby(places: DataFrame, sites: DataFrame, range_km: float) -> DataFrame:
    """Add ``in_range``, ``nearest_id`` and ``nearest_km`` to places.

    ``places`` has ``lat`` and ``lon`` in degrees, ``sites`` also ``site_id``.
    Of equally near sites the lowest id is named.  Rows without a place get NULL in
    all three columns and sites without one are left out; without any site, places
    have none in range and no nearest.  Equal places are searched once.
    """
    known = is_place(F.col("lat"), F.col("lon"))
    spots = _with_point(places.where(known).select("lat", "lon").distinct())
    targets = _with_point(sites.where(known).groupBy("lat", "lon").agg(F.min("site_id").alias("site_id"), F.count("*").alias("site_count")))
    close = _in_range(spots, targets, range_km)
    far = _nearest(spots.join(close, ["lat", "lon"], "left_anti"), targets, range_km)
    found = close.unionByName(far.withColumn("in_range", F.lit(0).cast("long")))
    return (places.join(found, ["lat", "lon"], "left")
            .withColumns({"in_range": F.when(known, F.coalesce("in_range", F.lit(0).cast("long"))),
                          "nearest_id": F.col("nearest.site_id"), "nearest_km": F.col("nearest.km")})
            .drop("nearest"))
