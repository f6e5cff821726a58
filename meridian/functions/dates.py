"""Calendar helpers: market-local dates, calendar grains and fiscal periods."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time zone of each gaming market (market id -> IANA zone).
DEFAULT_MARKET_ZONES: dict[int, str] = {
    1: "America/New_York",
    2: "America/Chicago",
    3: "America/Denver",
    4: "America/Los_Angeles",
    5: "America/Bogota",
    6: "America/Lima",
}


def lookup(mapping: Mapping, key: Column) -> Column:
    """Value of a small literal mapping for ``key``; null when absent."""
    if not mapping:
        return F.lit(None)
    pairs = chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items())
    return F.create_map(*pairs)[key]


def market_zone(market: Column, zones: Mapping[int, str] | None = None) -> Column:
    return lookup(zones if zones is not None else DEFAULT_MARKET_ZONES, market)


def local_time(ts: Column, zone: Column) -> Column:
    """UTC wall-clock timestamp to the wall clock of ``zone`` (per row)."""
    return F.convert_timezone(F.lit("UTC"), zone, ts)


def local_date(ts: Column, market: Column, zones: Mapping[int, str] | None = None) -> Column:
    """Business date of a UTC timestamp in the market's zone; null for unknown markets."""
    return F.to_date(local_time(ts, market_zone(market, zones)))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def week_start(d: Column) -> Column:
    """Monday on or before ``d``."""
    return F.trunc(d, "week")


def quarter_label(d: Column) -> Column:
    """'YYYY-Qn'."""
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def month_index(d: Column) -> Column:
    """year * 12 + month: consecutive integers for consecutive months."""
    return F.year(d) * 12 + F.month(d)


def fiscal_year(d: Column, month_offset: int) -> Column:
    """Fiscal year named after the calendar year it starts in."""
    return F.year(F.add_months(d, -month_offset))


def fiscal_quarter(d: Column, month_offset: int) -> Column:
    return ((F.month(F.add_months(d, -month_offset)) - 1) / 3).cast("int") + 1


def as_date(value) -> Column:
    return F.to_date(F.lit(str(value)))


def timeframes(ts: Column, prefix: str) -> dict[str, Column]:
    """The calendar grains of one timestamp, as named columns.

    15-minute slot, hour, date, week (Monday), month, quarter, year, time of
    day, day of week (1 = Monday), month and day of year, week of year and
    month name.
    """
    minute_slot = F.date_trunc("hour", ts) + F.make_dt_interval(mins=(F.floor(F.minute(ts) / 15) * 15).cast("int"))
    return {
        f"{prefix}_minute15": minute_slot,
        f"{prefix}_hour": F.date_trunc("hour", ts),
        f"{prefix}_date": F.to_date(ts),
        f"{prefix}_week": F.trunc(F.to_date(ts), "week"),
        f"{prefix}_month": F.trunc(F.to_date(ts), "month"),
        f"{prefix}_quarter": F.trunc(F.to_date(ts), "quarter"),
        f"{prefix}_year": F.year(ts),
        f"{prefix}_time_of_day": F.date_format(ts, "HH:mm"),
        f"{prefix}_day_of_week": F.weekday(ts) + 1,
        f"{prefix}_day_of_month": F.dayofmonth(ts),
        f"{prefix}_day_of_year": F.dayofyear(ts),
        f"{prefix}_week_of_year": F.weekofyear(ts),
        f"{prefix}_month_name": F.date_format(ts, "MMMM"),
    }
