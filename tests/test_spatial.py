"""Spatial queries against brute force on made-up station positions."""

import math

from airshed.operators import spatial
from airshed.plans import spatial as plans
from airshed.sources.tables import READINGS_SCHEMA
from conftest import assert_same_rows, duck, sf_dir

# Made-up stations: a chain of positions about 0.8 km apart, a duplicate
# position under two names, and a far, lone station.
STATIONS = [("A", 50.0, 4.0), ("B", 50.0072, 4.0), ("C", 50.0144, 4.0), ("D", 50.0144, 4.0),
            ("E", 51.0, 5.0), ("F", 50.03, 4.0)]


def _readings(spark):
    rows = [(i, "f", None, loc, "X", "GB", "pm25", 1.0, "u", None, {"latitude": la, "longitude": lo},
             None, None, None, None, None) for i, (loc, la, lo) in enumerate(STATIONS)]
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def _km(a, b):
    p1, p2 = math.radians(a[1]), math.radians(b[1])
    dp, dl = p2 - p1, math.radians(b[2] - a[2])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def test_nearest_matches_brute_force(spark):
    got = {(r.location, r.latitude, r.longitude): (r.nearest_location, r.distance_km)
           for r in spatial.nearest_station(_readings(spark)).collect()}
    for s in STATIONS:
        others = sorted((_km(s, o), o[0], o[1], o[2]) for o in STATIONS if o != s)
        assert got[s][0] == others[0][1]
        assert abs(got[s][1] - others[0][0]) < 1e-6


def test_groups_match_union_find(spark):
    parent = {s: s for s in STATIONS}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a in STATIONS:
        for b in STATIONS:
            if a != b and _km(a, b) <= 1.0:
                parent[find(a)] = find(b)
    groups = {}
    for s in STATIONS:
        groups.setdefault(find(s), []).append(s)
    want = {s: (min(x[0] for x in g), len(g)) for g in groups.values() for s in g}
    got = {(r.location, r.latitude, r.longitude): (r.group_id, r.group_size)
           for r in spatial.colocated_station_groups(_readings(spark)).collect()}
    assert got == want


def test_map_equals_every_cell_of_the_globe(spark):
    assert_same_rows(plans.pm25_map(spark, sf_dir("sf0.001")), duck(sf_dir("sf0.001")), plans.PM25_MAP_SQL)


def test_map_across_the_date_line_pole_and_cell_centre(spark):
    places = [("a", 0.25, 179.9, 10.0), ("b", 89.9, 20.0, 5.0), ("c", 50.25, 7.25, 30.0), ("d", 50.25, 7.5, 90.0)]
    rows = [(n, "pm25", v, ("2025-03-10T00:00:00.000Z",), (la, lo)) for n, la, lo, v in places]
    df = spark.createDataFrame(rows, "location string, parameter string, value double, date struct<utc:string>, "
                                     "coordinates struct<latitude:double,longitude:double>")
    got = {(r.cell_lat, r.cell_lon): r.pm25 for r in spatial.pm25_map(df).collect()}
    assert got[0.0, -180.0] == got[0.0, 179.5] == 10
    assert sum(lat == 89.5 for lat, _ in got) == 720
    assert got[50.0, 7.0] == 30 and 30 < got[50.0, 7.5] < 90
