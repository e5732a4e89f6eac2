"""The reports' rounding rules as column expressions.

Every value fed to ceil, floor or a modulo is first rounded to 6 decimals, so
that float noise (100 * 0.55 = 55.000000000000007) cannot move a value that
sits on a boundary.  Modulo is the non-negative one (``pmod``).  NULL stays
NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def snap(c: Column) -> Column:
    """Round to 6 decimals before a ceil, floor or modulo."""
    return F.round(c, 6)


def int_round(a: Column) -> Column:
    """Nearest integer with ties toward minus infinity: 2.5 -> 2, -2.5 -> -3."""
    up = F.pmod(snap(a * 10), F.lit(10.0)) > 5
    return F.when(up, F.ceil(snap(a))).otherwise(F.floor(snap(a))).cast("bigint")


def tenth_round(a: Column) -> Column:
    """Nearest tenth with ties down."""
    up = F.pmod(snap(a * 100), F.lit(10.0)) > 5
    return F.when(up, F.ceil(snap(a * 10)) / 10).otherwise(F.floor(snap(a * 10)) / 10)


def price_round(a: Column) -> Column:
    """Cents, rounded up unless the tenths of a cent are 5 or less: 12.341 -> 12.35."""
    up = F.pmod(snap(a * 1000), F.lit(100.0)) > 5
    return F.when(up, F.ceil(snap(a * 100)) / 100).otherwise(F.floor(snap(a * 100)) / 100)


def cents(a: Column) -> Column:
    """Whole cents, halves up: 12.341 -> 12.34, 12.345 -> 12.35."""
    return F.floor(F.round(a * 100, 4) + 0.5) / 100


def md0(disc: Column) -> Column:
    """Current discount in points, rounded up to a multiple of 5."""
    return (F.ceil(snap(disc * 100) / 5) * 5).cast("int")
