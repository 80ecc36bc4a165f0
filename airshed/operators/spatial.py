"""Spatial queries over station positions: nearest neighbour and
groups of stations within one kilometre of each other.

Positions are bucketed into cubes of the 3-D unit-sphere coordinates, so
candidate pairs come from equi-joins on neighbouring cubes instead of a
cross join; no cap on candidates is needed because the search widens until
each answer is proven exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.aqi import PM25_BANDS
from airshed.functions.timeparse import utc_day
from airshed.operators.components import connected_components
from airshed.operators.transform import with_epoch_seconds
from airshed.session import checkpoint_root, stored

EARTH_RADIUS_KM = 6371.0
NEIGHBOUR_OFFSETS = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]


def stations(readings: DataFrame) -> DataFrame:
    """Distinct (location, latitude, longitude) with all three present."""
    return (readings.select("location", F.col("coordinates.latitude").alias("latitude"),
                            F.col("coordinates.longitude").alias("longitude"))
            .filter(F.col("location").isNotNull() & F.col("latitude").isNotNull()
                    & F.col("longitude").isNotNull())
            .distinct())


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = F.radians(lat2 - lat1), F.radians(lon2 - lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def _with_unit_vector(df: DataFrame) -> DataFrame:
    p, l = F.radians("latitude"), F.radians("longitude")
    return df.withColumns({"_x": F.cos(p) * F.cos(l), "_y": F.cos(p) * F.sin(l), "_z": F.sin(p)})


def _cells(df: DataFrame, size: float) -> DataFrame:
    return df.withColumns({"_cx": F.floor(F.col("_x") / size), "_cy": F.floor(F.col("_y") / size),
                           "_cz": F.floor(F.col("_z") / size)})


def _neighbour_keys() -> Column:
    return F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"),
                                        F.lit(k).alias("k")) for i, j, k in NEIGHBOUR_OFFSETS]))


def _candidate_pairs(left: DataFrame, right: DataFrame, size: float) -> DataFrame:
    """Pairs whose cubes of edge ``size`` touch (left rows are expanded to 27 keys)."""
    lk = (_cells(left, size).select("*", _neighbour_keys().alias("_o"))
          .select("location", "latitude", "longitude", "_x", "_y", "_z",
                  (F.col("_cx") + F.col("_o.i")).alias("_kx"), (F.col("_cy") + F.col("_o.j")).alias("_ky"),
                  (F.col("_cz") + F.col("_o.k")).alias("_kz")))
    rk = _cells(right, size).select(
        F.col("location").alias("n_location"), F.col("latitude").alias("n_latitude"),
        F.col("longitude").alias("n_longitude"), F.col("_x").alias("n_x"), F.col("_y").alias("n_y"),
        F.col("_z").alias("n_z"), F.col("_cx").alias("_kx"), F.col("_cy").alias("_ky"),
        F.col("_cz").alias("_kz"))
    return lk.join(rk, ["_kx", "_ky", "_kz"])


def _chord(df: DataFrame) -> Column:
    return F.sqrt(F.pow(F.col("_x") - F.col("n_x"), 2) + F.pow(F.col("_y") - F.col("n_y"), 2)
                  + F.pow(F.col("_z") - F.col("n_z"), 2))


def nearest_station(readings: DataFrame, start_km: float = 1.0, growth: float = 4.0) -> DataFrame:
    """For every station position, the nearest other station and its distance.

    Search in cubes of edge ``s`` (chord units): a station's best candidate
    among the 27 cubes around it is proven nearest when it lies closer than
    ``s``, because anything outside that block is at least ``s`` away.
    Unproven stations repeat the search with cubes ``growth`` times larger;
    at edge 2 the block spans the whole sphere, so the loop always ends
    exact.  Ties are broken by location, latitude, then longitude.
    """
    checkpoint_root(readings.sparkSession)
    all_st = _with_unit_vector(stations(readings)).checkpoint()
    pending = all_st
    size = start_km / EARTH_RADIUS_KM
    found = None
    while True:
        pairs = _candidate_pairs(pending, all_st, size).filter(
            (F.col("location") != F.col("n_location")) | (F.col("latitude") != F.col("n_latitude"))
            | (F.col("longitude") != F.col("n_longitude")))
        pairs = pairs.withColumn("_c", _chord(pairs)).withColumn(
            "distance_km", great_circle_km(F.col("latitude"), F.col("longitude"),
                                           F.col("n_latitude"), F.col("n_longitude")))
        best = (pairs.groupBy("location", "latitude", "longitude")
                .agg(F.min(F.struct("distance_km", "n_location", "n_latitude", "n_longitude", "_c"))
                     .alias("_b")))
        final = size >= 2.0
        proven = best if final else best.filter(F.col("_b._c") < size)
        level = proven.select("location", "latitude", "longitude",
                              F.col("_b.n_location").alias("nearest_location"),
                              F.col("_b.n_latitude").alias("nearest_latitude"),
                              F.col("_b.n_longitude").alias("nearest_longitude"),
                              F.col("_b.distance_km").alias("distance_km")).checkpoint()
        found = level if found is None else found.unionByName(level)
        if final:
            break
        pending = pending.join(level.select("location", "latitude", "longitude"),
                               ["location", "latitude", "longitude"], "left_anti").checkpoint()
        if pending.isEmpty():
            break
        size = min(size * growth, 2.0)
    return found


def colocated_station_groups(readings: DataFrame, link_km: float = 1.0) -> DataFrame:
    """Connected groups of stations linked by distances of at most ``link_km``.

    Stations at one position are merged first (they are 0 km apart), links
    between positions come from the neighbouring-cube join.  ``group_id`` is
    the least location text in the group.
    """
    st = stations(readings)
    chord_limit = 2 * math.sin(link_km / (2 * EARTH_RADIUS_KM))
    pos = stored(_with_unit_vector(st.select("latitude", "longitude").distinct())
                 .withColumn("location", F.monotonically_increasing_id()), "positions")
    near = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("n_latitude"), F.col("n_longitude"))
    links = (_candidate_pairs(pos, pos, chord_limit).filter(F.col("location") < F.col("n_location"))
             .filter(near <= link_km).select(F.col("location").alias("a"), F.col("n_location").alias("b")))
    grouped = (pos.withColumnRenamed("location", "node").join(connected_components(links), "node", "left")
               .select("latitude", "longitude", F.coalesce("component", "node").alias("component")))
    st_labels = st.join(grouped, ["latitude", "longitude"])
    labels = st_labels.groupBy("component").agg(F.min("location").alias("group_id"))
    st_labels = st_labels.join(labels, "component")
    sizes = st_labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return st_labels.join(sizes, "component").select("location", "latitude", "longitude", "group_id", "group_size")


def station_days(readings: DataFrame) -> DataFrame:
    """Daily mean PM2.5 ``v`` of each station (location, latitude, longitude), from values within the index bands."""
    lat, lon = F.col("coordinates.latitude"), F.col("coordinates.longitude")
    return (with_epoch_seconds(readings.filter(F.col("parameter") == "pm25"))
            .filter(F.col("date_unix").isNotNull() & F.col("location").isNotNull()
                    & F.col("value").between(0, PM25_BANDS[-1][1]) & lat.between(-90, 90) & lon.between(-180, 180))
            .groupBy("location", lat.alias("latitude"), lon.alias("longitude"), utc_day(F.col("date_unix")).alias("day"))
            .agg(F.avg("value").alias("v")))


def pm25_map(readings: DataFrame, reach_km: float = 100.0, cell: float = 0.5) -> DataFrame:
    """Daily PM2.5 in every grid cell with a station within ``reach_km`` of its centre.

    Stations count by the inverse square of their distance.  Each station
    finds its cells once, from the rows and columns its reach can touch, and
    its daily means are then added up by cell.
    """
    station = ["location", "latitude", "longitude"]
    daily = station_days(readings)
    rows, columns = round(180 / cell), round(360 / cell)
    reach = reach_km / EARTH_RADIUS_KM
    degrees = math.degrees(reach)
    # Around a pole the reach crosses every meridian.
    wide = F.when(F.abs("latitude") + degrees < 90,
                  F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(reach)) / F.cos(F.radians("latitude")))))).otherwise(180.0)
    first = F.floor((F.col("longitude") + 180 - wide) / cell) - 1
    last = F.least(F.floor((F.col("longitude") + 180 + wide) / cell) + 1, first + columns - 1)
    near = (daily.select(*station).distinct()
            .withColumn("_row", F.explode(F.sequence(
                F.greatest(F.floor((F.col("latitude") + 90 - degrees) / cell), F.lit(0)),
                F.least(F.floor((F.col("latitude") + 90 + degrees) / cell), F.lit(rows - 1)))))
            .withColumn("_column", F.explode(F.sequence(first, last)))
            .withColumns({"cell_lat": F.col("_row") * cell - 90, "cell_lon": F.pmod("_column", F.lit(columns)) * cell - 180})
            .withColumn("d", great_circle_km(F.col("latitude"), F.col("longitude"),
                                             F.col("cell_lat") + cell / 2, F.col("cell_lon") + cell / 2))
            .filter(F.col("d") <= reach_km).select(*station, "cell_lat", "cell_lon", "d"))
    weight = F.when(F.col("d") > 0, 1 / (F.col("d") * F.col("d")))
    cells = daily.join(near, station).groupBy("cell_lat", "cell_lon", "day").agg(
        F.count(F.lit(1)).alias("stations"), F.avg(F.when(F.col("d") == 0, F.col("v"))).alias("_here"),
        (F.sum(F.col("v") * weight) / F.sum(weight)).alias("_around"), F.min("v").alias("_lo"), F.max("v").alias("_hi"))
    # Rounding must not lead past the values that went in.
    value = F.greatest("_lo", F.least("_hi", F.coalesce("_here", "_around")))
    return cells.select("cell_lat", "cell_lon", "day", "stations", value.alias("pm25"))
