"""Date helpers: report windows, fiscal periods and text date parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def shift_months(value, months: int) -> dt.date:
    """Calendar-month offset of a date, the day clamped to the end of shorter months
    (the same rule as Spark's ``add_months``)."""
    d = as_date(value)
    y, m = divmod(d.month - 1 + months, 12)
    y, m = d.year + y, m + 1
    nxt = dt.date(y + (m // 12), m % 12 + 1, 1)
    return dt.date(y, m, min(d.day, (nxt - dt.timedelta(days=1)).day))


def date_lit(value) -> Column:
    return F.lit(as_date(value))


def ts_lit(value) -> Column:
    """A zone-less timestamp literal (``TIMESTAMP_NTZ``).

    Python datetimes given to ``F.lit`` become zone-aware timestamps, and
    comparing those with zone-less columns would shift the bound by the
    session's zone offset; this literal compares wall-clock values exactly
    and still reaches the Parquet scan as a pushed filter.
    """
    if isinstance(value, dt.datetime):
        moment = value
    else:
        moment = dt.datetime.combine(as_date(value), dt.time())
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'")


def midnight(date_col: Column) -> Column:
    """Zone-less timestamp at 00:00 of a date."""
    return F.to_timestamp_ntz(F.date_format(date_col, "yyyy-MM-dd"))


def window_bounds(as_of: Column, lookback_months: int = 12, grace_months: int = 3):
    """(start, cohort_end) of the trailing window ending at ``as_of``.

    Calendar-month offsets, with the day clamped to the end of shorter months.
    """
    return F.add_months(as_of, -lookback_months), F.add_months(as_of, -grace_months)


def fiscal_year(date_col: Column, year_end_month: int = 9) -> Column:
    """Fiscal year of a date; the year ends with ``year_end_month``."""
    return F.year(F.add_months(date_col, 12 - year_end_month))


def fiscal_quarter(date_col: Column, year_end_month: int = 9) -> Column:
    return F.quarter(F.add_months(date_col, 12 - year_end_month))


def fiscal_quarter_label(date_col: Column, year_end_month: int = 9) -> Column:
    """Label such as ``2016Q1`` (October to December 2015 with a September year end)."""
    shifted = F.add_months(date_col, 12 - year_end_month)
    return F.concat(F.year(shifted).cast("string"), F.lit("Q"), F.quarter(shifted).cast("string"))


# Text formats of the report exports: US month/day/year with a 12-hour clock,
# and ISO.
REPORT_TIMESTAMP_FORMATS = ("M/d/yyyy h:mm a", "yyyy-MM-dd HH:mm:ss")
REPORT_DATE_FORMATS = ("M/d/yyyy", "yyyy-MM-dd")

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _wall_clock(col: Column, fmt: str) -> Column:
    """Parse ``col`` as a wall-clock time without consulting any time zone.

    The text gets an explicit ``+0000`` offset, so the parser reads it as UTC
    whatever the session's zone is (a time inside a daylight-saving gap keeps
    its wall clock), and the zone-less value is rebuilt from the epoch seconds.
    Unparseable text gives null.
    """
    instant = F.try_to_timestamp(F.concat(col, F.lit(" +0000")), F.lit(f"{fmt} Z"))
    return F.timestamp_add("SECOND", F.unix_seconds(instant), F.expr(_EPOCH_NTZ))


def parse_timestamp(col: Column, formats=REPORT_TIMESTAMP_FORMATS) -> Column:
    """Wall-clock timestamp (``TIMESTAMP_NTZ``) of the first format that parses; null
    when none does (never raises)."""
    return F.coalesce(*[_wall_clock(col, f) for f in formats])


def parse_date(col: Column, formats=REPORT_DATE_FORMATS) -> Column:
    """Date of the first format that parses; null when none does."""
    return F.coalesce(*[F.try_to_date(col, f) for f in formats])


def weekly_dates(as_of, n: int) -> Column:
    """Array of ``n`` dates going back a week at a time from ``as_of`` (newest first)."""
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                       lambda i: F.date_sub(date_lit(as_of), i * 7))


def month_end_dates(first_month, last_month) -> Column:
    """Array of the last days of every month from ``first_month`` to ``last_month``."""
    first = as_date(first_month).replace(day=1)
    last = as_date(last_month).replace(day=1)
    months = (last.year - first.year) * 12 + last.month - first.month
    return F.transform(F.sequence(F.lit(0), F.lit(months)),
                       lambda i: F.last_day(F.add_months(F.lit(first), i)))
