"""Smog events against union-find over all pairs of polluted station-days."""

import datetime as dt
import math
import random

import pytest

from airshed.operators.components import connected_components
from airshed.operators.smog import regional_smog_events

SCHEMA = ("location string, parameter string, value double, date struct<utc:string>, "
          "coordinates struct<latitude:double,longitude:double>")


def km(a, b):
    p, q = math.radians(a[1]), math.radians(b[1])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def union_find(days, reach):
    """``days``: (location, latitude, longitude, day, v) above the limit."""
    root = list(range(len(days)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(days):
        for j in range(i):
            if abs((a[3] - days[j][3]).days) <= 1 and km(a, days[j]) <= reach:
                root[find(i)] = find(j)
    events = {}
    for i, d in enumerate(days):
        events.setdefault(find(i), []).append(d)
    return sorted((min((d[3], *d[:3]) for d in e) + (max(d[3] for d in e), len({d[:3] for d in e}), len(e),
                                                     max(d[4] for d in e))) for e in events.values())


def made_up_stations(rng):
    """Clusters, chains and lone stations, also at the pole, the date line and one place under two names."""
    places = [("pole", 89.95, 10.0), ("pole2", 89.9, -170.0), ("west", 10.0, -179.95), ("east", 10.0, 179.9)]
    for i in range(60):
        places.append((f"s{i}", 50 + rng.gauss(0, 0.8), 5 + rng.gauss(0, 1.2)))
    places += [("twin", *places[10][1:]), *((f"chain{i}", -30 + 0.44 * i, 20.0) for i in range(12))]
    return places


@pytest.mark.parametrize("reach", [50.0, 20.0])
def test_equals_union_find(spark, reach):
    rng = random.Random(8)
    start, rows, polluted = dt.date(2025, 3, 28), [], []
    for name, lat, lon in made_up_stations(rng):
        for n in range(8):
            v = rng.choice([3.0, 12.0, 12.5, 30.0, 80.25])
            day = start + dt.timedelta(days=n)
            if rng.random() < 0.45:
                rows += [(name, "pm25", v, (f"{day}T{h:02}:00:00.000Z",), (lat, lon)) for h in (0, 23)]
                if v > 12:
                    polluted.append((name, lat, lon, day, v))
    rows += [(None, "pm25", 50.0, ("2025-03-28T00:00:00.000Z",), (50.0, 5.0)), ("x", "pm25", 50.0, None, (50.0, 5.0)),
             ("y", "pm25", None, ("2025-03-28T00:00:00.000Z",), (50.0, 5.0)), ("z", "pm25", 50.0, None, None)]
    got = sorted(map(tuple, regional_smog_events(spark.createDataFrame(rows, SCHEMA), reach_km=reach).collect()))
    assert got == union_find(polluted, reach)


def test_no_polluted_day(spark):
    assert regional_smog_events(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_chain_ends_soon(spark, monkeypatch):
    from airshed.operators import components
    rounds = []
    plain = components.stored
    monkeypatch.setattr(components, "stored", lambda rows, name: rounds.append(name) or plain(rows, name))
    chain = spark.range(10_000).selectExpr("id AS a", "id + 1 AS b")
    assert [tuple(r) for r in connected_components(chain).groupBy("component").count().collect()] == [(0, 10_001)]
    assert len(rounds) < 20
