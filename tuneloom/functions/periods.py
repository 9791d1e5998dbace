"""Calendar period expressions, independent of the session time zone.

A period is stored as an ordinal: the number of periods since the pandas epoch period, which falls in or
just before 1970. Its frequency is one of the names below, or a pandas frequency code:

==========  ==============================  =================================
Name        Codes                           Ordinal 0 as text
==========  ==============================  =================================
year        Y, Y-JAN to Y-DEC               1970
quarter     Q, Q-JAN to Q-DEC               1970Q1
month       M                               1970-01
week        W, W-MON to W-SUN               1969-12-22/1969-12-28
day         D, or B to skip weekends        1970-01-01
hour        h                               1970-01-01 00:00
minute      min                             1970-01-01 00:00
second      s; finer are ms, us and ns      1970-01-01 00:00:00
==========  ==============================  =================================

The anchor suffix is the last month of the fiscal year or the last day of the week. A multiplier, as in "15min",
affects neither the ordinal nor the formatted string.
"""

import re
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    get,
    lit,
    lpad,
    pmod,
    timestamp_add,
    unix_micros,
    when,
)

from tuneloom.functions.columns import ColumnOrName, column
from tuneloom.functions.numbers import integer_divide

_EPOCH_YEAR = 1970
_SECONDS_PER_DAY = 86_400
_MICROS_PER_DAY = _SECONDS_PER_DAY * 10**6
_FIRST_DAY, _LAST_DAY = (
    (day - date(_EPOCH_YEAR, 1, 1)).days for day in (date.min, date.max)
)
# pandas stores a missing period (NaT) as the minimum int64 value, -_MAX_ORDINAL - 1.
_MAX_ORDINAL = 2**63 - 1
_MONTHS = "JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC".split()
_WEEKDAYS = "SUN MON TUE WED THU FRI SAT".split()
# Frequency aliases: plain names and the legacy codes used before pandas 2.2.
_FREQUENCY_ALIASES = {
    "Y": ["year", "A"],
    "Q": ["quarter"],
    "M": ["month"],
    "W": ["week"],
    "D": ["day"],
    "h": ["hour", "H"],
    "min": ["minute", "T"],
    "s": ["second", "S"],
    "ms": ["L"],
    "us": ["U"],
    "ns": ["N"],
}


def format_period(ordinal: ColumnOrName, frequency: str = "month") -> Column:
    """Format a period, e.g. month 648 as "2024-01". Return null if it extends outside Gregorian years 1 to 9999."""
    return _FORMATTERS[frequency_code(frequency)](column(ordinal).cast("long"))


def frequency_code(frequency: str) -> str:
    """Normalize a frequency to its canonical code, e.g. "week" to "W-SUN" and "15T" to "min"."""
    unit, _, anchor = re.sub(r"^\d+", "", frequency).partition("-")
    unit = next(
        (code for code, aliases in _FREQUENCY_ALIASES.items() if unit in aliases), unit
    )
    anchor = anchor or {"Y": "DEC", "Q": "DEC", "W": "SUN"}.get(unit)
    code = f"{unit}-{anchor}" if anchor else unit
    if code not in _FORMATTERS:
        raise ValueError(f"unknown period frequency {frequency!r}")
    return code


def _format_month_based_period(
    ordinal: Column, labels: list[str], last_month: int = 12
) -> Column:
    """Format a period as its year plus a suffix from `labels`. Fiscal years are named after the year they end in."""
    per_year = len(labels)
    epoch = _EPOCH_YEAR * len(labels)
    n_before_year_one = -(-(12 - last_month) * per_year // 12)
    year = _zero_pad(integer_divide(ordinal + epoch, per_year), 4)
    label = get(lit(labels), pmod(ordinal, per_year).cast("int"))
    in_range = ordinal.between(
        per_year + n_before_year_one - epoch, 10_000 * per_year - 1 - epoch
    )
    return when(in_range, concat(year, label))


def _format_week(ordinal: Column, last_weekday: int) -> Column:
    """Format a week as "start/end". Epoch day 0 is a Thursday, so week 0 ends between day -4 (Sunday) and day 2."""
    last_day = 7 * _null_if_out_of_range(ordinal) + last_weekday - 4
    return concat(_format_day(last_day - 6), lit("/"), _format_day(last_day))


def _format_business_day(ordinal: Column) -> Column:
    n_weekends = _floor_divide(_null_if_out_of_range(ordinal) + 3, 5)
    return _format_day(ordinal + 2 * n_weekends)


def _format_day(ordinal: Column) -> Column:
    return date_from_unix_date(_null_if_out_of_range(ordinal).cast("int")).cast(
        "string"
    )


def _format_time_period(ordinal: Column, seconds: int = 1, decimals: int = 0) -> Column:
    """Format an intraday period whose duration in seconds is either `seconds` or `10 ** -decimals`."""
    per_day = _SECONDS_PER_DAY // seconds * 10**decimals
    second = integer_divide(pmod(ordinal, per_day), 10**decimals) * seconds
    parts = [
        integer_divide(second, 3600),
        integer_divide(second, 60) % 60,
        second % 60,
    ][: 3 if seconds == 1 else 2]
    fraction = (
        [lit("."), _zero_pad(pmod(ordinal, 10**decimals), decimals)] if decimals else []
    )
    time = concat_ws(":", *[_zero_pad(part, 2) for part in parts])
    formatted = concat(
        _format_day(_floor_divide(ordinal, per_day)), lit(" "), time, *fraction
    )
    return when(ordinal >= -_MAX_ORDINAL, formatted)


def _null_if_out_of_range(ordinal: Column) -> Column:
    """Return null for ordinals outside the supported epoch-day range, so later arithmetic cannot overflow."""
    return when(ordinal.between(_FIRST_DAY, _LAST_DAY), ordinal)


def _floor_divide(dividend: Column, divisor: int) -> Column:
    return integer_divide(dividend, divisor) - (dividend % divisor < 0).cast("long")


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")


_FORMATTERS: dict[str, Callable[[Column], Column]] = {
    **{
        f"{unit}-{month}": partial(
            _format_month_based_period, labels=labels, last_month=month_number
        )
        for unit, labels in {"Y": [""], "Q": ["Q1", "Q2", "Q3", "Q4"]}.items()
        for month_number, month in enumerate(_MONTHS, 1)
    },
    "M": partial(
        _format_month_based_period, labels=[f"-{month:02d}" for month in range(1, 13)]
    ),
    **{
        f"W-{day}": partial(_format_week, last_weekday=index)
        for index, day in enumerate(_WEEKDAYS)
    },
    "B": _format_business_day,
    "D": _format_day,
    "h": partial(_format_time_period, seconds=3600),
    "min": partial(_format_time_period, seconds=60),
    **{
        unit: partial(_format_time_period, decimals=3 * index)
        for index, unit in enumerate(["s", "ms", "us", "ns"])
    },
}


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(column(timestamp))
    return date_from_unix_date(
        ((micros - pmod(micros, _MICROS_PER_DAY)) / _MICROS_PER_DAY).cast("int")
    )


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """A timestamp as text in UTC, such as "2025-01-31 12:00:00+00:00"."""
    epoch = lit(f"{_EPOCH_YEAR}-01-01").cast("timestamp_ntz")
    utc_timestamp_ntz = timestamp_add(
        "MICROSECOND", unix_micros(column(timestamp)), epoch
    )
    return concat(utc_timestamp_ntz.cast("string"), lit("+00:00"))
