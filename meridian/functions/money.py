"""Money and ratio conventions.

Money is ``decimal(18,2)``; sums are cast back to it on output.  Ratios are
doubles and null on a zero (or null) denominator, never an ANSI error.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)


def zero() -> Column:
    """0.00 as money."""
    return F.lit(Decimal("0.00")).cast(MONEY)


def money(c: Column) -> Column:
    return c.cast(MONEY)


def zsum(c: Column) -> Column:
    """Sum that is 0.00 over no rows (or only nulls)."""
    return F.coalesce(F.sum(c), zero()).cast(MONEY)


def z(c: Column) -> Column:
    """A money term with null read as zero."""
    return F.coalesce(c, zero())


def ratio(num: Column, den: Column) -> Column:
    """num / den as double; null when den is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def dec(x) -> Column:
    """A decimal literal from a Python number, exact for money rates."""
    return F.lit(Decimal(str(x)))


def bucket_labels(edges, unit: str = "$", closed: str = "left", below: str | None = None) -> list[tuple[float, float | None, str]]:
    """(low, high, label) bands from ascending edges; each label names the range it covers.

    ``closed='left'`` makes bands [low, high); labels show inclusive whole
    bounds, so 349.50 cannot fall in a band labeled from 350.
    """
    bands = []
    for lo, hi in zip(edges, list(edges[1:]) + [None]):
        if hi is None:
            label = f"{unit}{lo:g}+"
        elif closed == "left":
            label = f"{unit}{lo:g} - {unit}{hi - 1:g}" if float(hi).is_integer() else f"{unit}{lo:g} - <{unit}{hi:g}"
        else:
            label = f"{unit}>{lo:g} - {unit}{hi:g}"
        bands.append((lo, hi, label))
    return bands


def bucketize(c: Column, edges, unit: str = "$", closed: str = "left", below: str = "below") -> Column:
    """Label of the band holding ``c`` (see :func:`bucket_labels`); ``below`` under the first edge."""
    out = F.lit(below)
    for lo, hi, label in reversed(bucket_labels(edges, unit, closed)):
        inside = (c >= lo) if closed == "left" else (c > lo)
        if hi is not None:
            inside = inside & ((c < hi) if closed == "left" else (c <= hi))
        out = F.when(inside, F.lit(label)).otherwise(out)
    return F.when(c.isNotNull(), out)
