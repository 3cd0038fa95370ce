"""Bounded picks of rows by a hash, which are the same in every run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def low_hash(hashed: Column, most: int, among: Column) -> Column:
    """Whether a row may be one of the ``most`` lowest by a 64-bit hash, ``among`` so many rows.

    Lets through somewhat more than ``most`` rows, whatever their number: enough that
    hardly ever one of the lowest is missing.
    """
    share = (most + 8 * most**0.5 + 20) / F.greatest(among, F.lit(1))
    return hashed.cast("double") <= F.lit(2.0**64) * F.least(share, F.lit(1.0)) - F.lit(2.0**63)
