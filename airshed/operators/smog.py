"""Regional smog events: polluted days at neighbouring stations joined in space and time.

Station-days are first gathered into cubes whose corners are no further apart
than the reach, so all of a cube's stations are linked on equal and adjacent
days without looking at any pair.  Between cubes, links are found on small
parts of them; single stations are compared only where the parts' distance
leaves the answer open and no other part has settled it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.aqi import PM25_BANDS
from airshed.operators.components import connected_components
from airshed.operators.spatial import EARTH_RADIUS_KM, great_circle_km, station_days
from airshed.operators.transform import MEAN_DECIMALS
from airshed.session import stored

POLLUTED = PM25_BANDS[0][1]
REACH_KM = 50.0
PARTS = 4  # parts along a cube's edge
FIRST_DAY, DAYS = 1 << 20, 1 << 22  # day numbers are moved and packed into 22 bits


def _placed(days: DataFrame, edge: float) -> DataFrame:
    """Adds each station-day's cube-day ``node``, ``cube`` and ``part`` (both as corner numbers)."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    small = edge / PARTS
    part = [F.floor((x + 1) / small) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    placed = days.withColumn("part", F.array(*part))
    cube = F.transform("part", lambda p: F.floor(p / PARTS))
    return placed.withColumn("cube", cube).withColumn("node", _node(F.col("cube"), F.col("day"), edge))


def _node(cube: Column, day: Column, edge: float) -> Column:
    along = int(2 / edge) + 6  # neighbours beyond the sphere get numbers of their own
    number = ((cube[0] + 2) * along + cube[1] + 2) * along + cube[2] + 2
    return number * DAYS + F.unix_date(day) + FIRST_DAY


def _links_between_cubes(placed: DataFrame, edge: float, reach_km: float) -> DataFrame:
    """Linked cube-days ``a, b`` of different cubes."""
    chord, small = 2 * math.sin(reach_km / (2 * EARTH_RADIUS_KM)), edge / PARTS
    steps = [(i, j, k) for i in range(-2, 3) for j in range(-2, 3) for k in range(-2, 3) if (i, j, k) > (0, 0, 0)]
    step = F.explode(F.array(*(F.array(*map(F.lit, s)) for s in steps)))
    parts = placed.select("cube", "part").distinct()
    others = parts.select(F.col("cube").alias("other"), F.col("part").alias("other_part"))
    pairs = (parts.withColumn("step", step)
             .withColumn("other", F.zip_with("cube", "step", lambda c, s: c + s)).join(others, "other"))
    # Smallest and greatest distance of points in two parts, in edges of a part.
    apart = F.zip_with("part", "other_part", lambda p, q: F.abs(p - q))
    squares = {"nearest": F.transform(apart, lambda d: F.greatest(d - 1, F.lit(0)) * F.greatest(d - 1, F.lit(0))),
               "farthest": F.transform(apart, lambda d: (d + 1) * (d + 1))}
    limit = (chord / small) ** 2
    pairs = (pairs.withColumns({n: F.aggregate(s, F.lit(0).cast("long"), lambda a, b: a + b) for n, s in squares.items()})
             .where(F.col("nearest") <= limit * (1 + 1e-9))
             .select("part", "other_part", (F.col("farthest") < limit * (1 - 1e-9)).alias("sure")))

    part_days = placed.select("part", "node", "day").distinct()
    near_days = part_days.withColumn("other_day", F.explode(F.expr("sequence(day - 1, day + 1)")))
    met = (near_days.join(pairs, "part").select(F.col("node").alias("a"), "part", "day", "other_part", "other_day", "sure")
           .join(part_days.select(F.col("part").alias("other_part"), F.col("day").alias("other_day"),
                                  F.col("node").alias("b")), ["other_part", "other_day"]))
    sure = met.where("sure").select("a", "b").distinct()
    station = placed.select("part", "day", "latitude", "longitude").distinct()
    other = station.select(*(F.col(c).alias(f"other_{c}") for c in station.columns))
    near = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("other_latitude"), F.col("other_longitude"))
    compared = (met.where("not sure").join(sure, ["a", "b"], "left_anti")
                .join(station, ["part", "day"]).join(other, ["other_part", "other_day"]).where(near <= reach_km))
    return sure.union(compared.select("a", "b").distinct())


def regional_smog_events(readings: DataFrame, above: float = POLLUTED, reach_km: float = REACH_KM) -> DataFrame:
    """Events of polluted days at stations near each other, one row each.

    A station-day is polluted when its mean PM2.5 exceeds ``above``.  Two are
    linked when their days are equal or adjacent and their stations at most
    ``reach_km`` apart; an event is all that hangs together.  Returns its first
    and last day, its least station on the first day, its number of stations
    and station-days, and its ``peak`` mean.  ``reach_km`` must be 5 or more.
    """
    edge = 2 * math.sin(reach_km / (2 * EARTH_RADIUS_KM)) / math.sqrt(3) * (1 - 1e-9)
    polluted = station_days(readings).withColumn("v", F.round("v", MEAN_DECIMALS)).where(F.col("v") > above)
    placed = stored(_placed(polluted, edge), "polluted-days")
    nodes = placed.select("node").distinct()
    next_day = nodes.select(F.col("node").alias("a"), (F.col("node") + 1).alias("b")).join(
        nodes.withColumnRenamed("node", "b"), "b").select("a", "b")
    events = connected_components(next_day.union(_links_between_cubes(placed, edge, reach_km)))
    first = F.min(F.struct("day", "location", "latitude", "longitude"))
    of_event = placed.join(events, "node", "left").withColumn("event", F.coalesce("component", "node"))
    of_station = of_event.groupBy("event", "location", "latitude", "longitude").agg(
        F.min("day").alias("day"), F.max("day").alias("end_day"), F.count(F.lit(1)).alias("days"), F.max("v").alias("v"))
    return (of_station.groupBy("event").agg(
        first.alias("first"), F.max("end_day").alias("end_day"), F.count(F.lit(1)).alias("stations"),
        F.sum("days").alias("station_days"), F.max("v").alias("peak"))
        .select(F.col("first.day").alias("start_day"), *(F.col(f"first.{c}").alias(f"first_{c}") for c in
                                                         ("location", "latitude", "longitude")),
                "end_day", "stations", "station_days", "peak"))
