"""Country list: two-letter codes and names, as delivered in a small CSV
(``country_code, country_name`` with a space after each comma)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Leading and trailing white space, including no-break and other Unicode spaces.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def strip_space(c):
    return F.regexp_replace(c, _EDGE_SPACE, "")


def clean_country_codes(df: DataFrame) -> DataFrame:
    """Codes and names with white space around them removed; text otherwise kept."""
    return df.select(strip_space(F.col("country_code")).alias("country_code"),
                     strip_space(F.col("country_name")).alias("country_name"))


def read_country_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a country CSV with a header, ignoring the space after each comma."""
    raw = (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", True)
           .option("ignoreTrailingWhiteSpace", True)
           .schema("country_code string, country_name string").csv(path))
    return clean_country_codes(raw)
