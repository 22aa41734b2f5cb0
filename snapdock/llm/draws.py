"""Samples that a rerun repeats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fraction(key: Column | str) -> Column:
    """A number from 0 to below 1 that depends on the key alone, in steps of ``2 ** -53``.

    ``fraction(key) < share`` draws that share of all keys, however small it is.
    """
    return F.shiftrightunsigned(F.xxhash64(key), 11) / F.lit(float(1 << 53))
