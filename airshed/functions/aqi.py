"""Air quality index (AQI) scoring as native Column expressions.

The index of a concentration ``x`` is found by linear interpolation inside
the first closed band ``lo <= x <= hi`` that holds it::

    ((I_hi - I_lo) / (hi - lo)) * (x - lo) + I_lo

Values outside every band (negative, above the top, or in the small gaps
between bands such as PM2.5 12.05) have no index and give NULL.  Building
the lookup as a ``CASE WHEN`` chain keeps scoring inside whole-stage codegen
instead of a row-at-a-time Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Band = tuple[float, float]

# Concentration bands for PM2.5 in µg/m³, in order (band 1 to band 8).
PM25_BANDS: tuple[Band, ...] = (
    (0.0, 12.0), (12.1, 35.4), (35.5, 55.4), (55.5, 150.4),
    (150.5, 250.4), (250.5, 350.4), (350.5, 500.4), (500.5, 999999.9),
)

# Concentration bands for PM10 in µg/m³, in order (band 1 to band 8).
PM10_BANDS: tuple[Band, ...] = (
    (0.0, 54.0), (55.0, 154.0), (155.0, 254.0), (255.0, 354.0),
    (355.0, 424.0), (425.0, 504.0), (505.0, 604.0), (604.1, 99999.9),
)

# Index range paired by position with each concentration band above.
INDEX_BANDS: tuple[Band, ...] = (
    (0.0, 50.0), (51.0, 100.0), (101.0, 150.0), (151.0, 200.0),
    (201.0, 300.0), (301.0, 400.0), (401.0, 500.0), (500.0, 999.0),
)

POLLUTANT_BANDS = {"pm25": PM25_BANDS, "pm10": PM10_BANDS}


def band_interpolate(x: Column, bands: Sequence[Band],
                     index: Sequence[Band] = INDEX_BANDS) -> Column:
    """Index of ``x`` by interpolation in the first band holding it, else NULL."""
    if len(bands) != len(index):
        raise ValueError("concentration and index bands must pair up")
    expr = None
    for (lo, hi), (i_lo, i_hi) in zip(bands, index):
        slope = F.lit(float(i_hi - i_lo)) / F.lit(float(hi - lo))
        score = slope * (x - F.lit(float(lo))) + F.lit(float(i_lo))
        cond = (x >= F.lit(float(lo))) & (x <= F.lit(float(hi)))
        expr = F.when(cond, score) if expr is None else expr.when(cond, score)
    return expr.otherwise(F.lit(None).cast("double"))


def band_number(x: Column, bands: Sequence[Band]) -> Column:
    """1-based number of the first band holding ``x``; 0 when none does."""
    expr = None
    for n, (lo, hi) in enumerate(bands, start=1):
        cond = (x >= F.lit(float(lo))) & (x <= F.lit(float(hi)))
        expr = F.when(cond, F.lit(n)) if expr is None else expr.when(cond, F.lit(n))
    return expr.otherwise(F.lit(0)).cast("int")


def pm25_index(x: Column) -> Column:
    """PM2.5 index of a concentration column."""
    return band_interpolate(x, PM25_BANDS)


def pm10_index(x: Column) -> Column:
    """PM10 index of a concentration column."""
    return band_interpolate(x, PM10_BANDS)


def particulate_index(parameter: Column, x: Column) -> Column:
    """Index of ``x`` under the bands of its pollutant; NULL for gases."""
    return (F.when(parameter == "pm25", pm25_index(x))
            .when(parameter == "pm10", pm10_index(x)))


def particulate_band(parameter: Column, x: Column) -> Column:
    """Band number of ``x`` under its pollutant's bands (0 when unbanded)."""
    return (F.when(parameter == "pm25", band_number(x, PM25_BANDS))
            .when(parameter == "pm10", band_number(x, PM10_BANDS)))
