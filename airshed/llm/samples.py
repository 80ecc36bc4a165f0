"""Which documents a model learns from: a stable held-out fold and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(key: Column) -> Column:
    """True for about a fifth of the keys, the same ones on every run; a null key is held out."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def training_rows(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows that are not held out, those first by a hash of the key.

    A first cut by the hash leaves about three times as many, so what is
    sorted does not grow with the input.  Give it narrow rows.
    """
    fit = rows.where(~held_out(F.col(key)))
    order = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 40))
    below = min(1.0, (3 * most + 100) / max(1, fit.count())) * (1 << 40)
    return fit.where(order <= below).orderBy(order, key).limit(most)
