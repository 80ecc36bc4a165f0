"""airshed: air quality analytics on Apache Spark.

Reads pollutant measurements (landed tables or raw NDJSON uploads), computes
trailing 24-hour means per city and pollutant, scores particulate matter on
the air quality index, and publishes per-country and combined tables, plus
reports on data quality, uploads and time series built from the same data.
"""

__version__ = "0.1.0"
