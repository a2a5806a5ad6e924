"""Date and time expressions that are independent of the session's time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MICROS = 60_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS

# English day and month names. The warehouse right-pads them with spaces to the length of the longest.
DAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split()
MONTH_NAMES = "January February March April May June July August September October November December".split()
NAME_WIDTH = 9


def floor_to_units(micros: Column, unit_micros: int) -> Column:
    """Convert a duration in microseconds to whole units, rounding towards negative infinity."""
    return F.call_function(
        "div", micros - F.pmod(micros, unit_micros), F.lit(unit_micros)
    )


def micros_between(start_column: str, end_column: str) -> Column:
    return F.unix_micros(end_column) - F.unix_micros(start_column)


def utc_date(timestamp_column: str) -> Column:
    return F.date_from_unix_date(
        floor_to_units(F.unix_micros(timestamp_column), DAY_MICROS).cast("int")
    )


def format_utc_timestamp(micros: str) -> str:
    """Return SQL that formats epoch microseconds as a UTC timestamp, without trailing zeros in the fraction."""
    return f"string(timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '1970-01-01 00:00:00'))"


def utc_midnight(date_column: str) -> Column:
    return F.timestamp_micros(F.unix_date(date_column) * DAY_MICROS)


def month_start(date_column: Column | str) -> Column:
    return F.trunc(date_column, "month")


def month_number(date_column: Column | str) -> Column:
    """Return a sequential month index that increases by one with each calendar month."""
    return F.year(date_column) * 12 + F.month(date_column)


def to_date_key(date_column: str) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return F.expr(
        f"year({date_column}) * 10000 + month({date_column}) * 100 + day({date_column})"
    )


def from_date_key(key: str) -> Column:
    """Convert a yyyyMMdd integer key to a date."""
    return F.expr(f"make_date({key} div 10000, {key} div 100 % 100, {key} % 100)")


def _padded_name(names: list[str], position: Column) -> Column:
    return F.elt(position, *(F.lit(name.ljust(NAME_WIDTH)) for name in names))


def calendar_attributes(date_column: str) -> dict[str, Column]:
    """Return the date dimension columns. Days of the week are numbered from Sunday = 0."""
    weekday = F.dayofweek(date_column)
    return {
        "time_id": to_date_key(date_column),
        "day_of_week": (weekday - 1).cast("smallint"),
        "day_name": _padded_name(DAY_NAMES, weekday),
        "month_num": F.month(date_column).cast("smallint"),
        "month_name": _padded_name(MONTH_NAMES, F.month(date_column)),
        "quarter": F.quarter(date_column).cast("smallint"),
        "year": F.year(date_column).cast("smallint"),
        "is_weekend": weekday.isin(1, 7),
    }
