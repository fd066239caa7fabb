"""Date, time and duration expressions.

Timestamps are timezone-naive wall-clock times. They are never converted between zones, so results are independent of
daylight saving time and the session time zone.
"""

import datetime
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.columns import ColumnLike, to_column
from tallyloom.functions.text import concat_label, regex_validate

DAYS_PER_YEAR = 365.25
ISO_DATE = "yyyy-MM-dd"
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_SECONDS_PER_UNIT = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def _date(day: datetime.date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def _date_format_to_regex(date_format: str) -> str:
    """Build a regex matching the digits and separators of a numeric date format. Year 0000 is rejected."""
    return re.sub(
        r"([yMd])\1*",
        lambda field: (
            "[0-9]{1,2}" if len(field[0]) == 1 else f"(?!0000)[0-9]{{{len(field[0])}}}"
        ),
        re.escape(date_format),
    )


def _parse_date_with_format(text: Column, date_format: str, pivot_year: int) -> Column:
    parsed_date = (
        text.try_cast("date")
        if date_format == ISO_DATE
        else F.try_to_date(text, date_format)
    )
    if date_format.count("y") == 2:
        parsed_date = F.add_months(
            parsed_date,
            F.when(F.year(parsed_date) % 100 >= pivot_year, -1200).otherwise(0),
        )
    return F.when(regex_validate(text, _date_format_to_regex(date_format)), parsed_date)


def parse_date(
    text: ColumnLike, formats: Sequence[str] = (ISO_DATE,), pivot_year: int = 69
) -> Column:
    """Strictly parse a date with the first matching numeric format. Unmatched or invalid dates return null.

    A single ``d`` or ``M`` accepts one or two digits. Two-digit years at or above ``pivot_year`` map to 19xx.
    """
    return F.coalesce(
        *[
            _parse_date_with_format(to_column(text), date_format, pivot_year)
            for date_format in formats
        ]
    )


def parse_datetime(
    text: ColumnLike, formats: Sequence[str] = (ISO_DATE,), pivot_year: int = 69
) -> Column:
    """Parse a timestamp from a date (see :func:`parse_date`) and an optional time such as ``' 07:30:15'``."""
    parts = F.split(to_column(text), "[ T]", 2)
    parsed_date = parse_date(F.get(parts, 0), formats, pivot_year)
    return concat_label(
        [parsed_date, F.coalesce(F.get(parts, 1), F.lit("00:00"))], " "
    ).try_cast("timestamp_ntz")


def add_days(start: ColumnLike, days: ColumnLike) -> Column:
    """Add calendar days to a date, returning null if the result is outside years 1 to 9999."""
    start, days = to_column(start), to_column(days)
    in_range = days.between(
        *(
            days_between(start, _date(limit))
            for limit in (datetime.date.min, datetime.date.max)
        )
    )
    return F.when(in_range, F.date_add(start, days.cast("int")))


def date_from_serial(serial: ColumnLike, origin: datetime.date) -> Column:
    """Convert a serial date (days since ``origin``) to a date."""
    return add_days(_date(origin), serial)


def days_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.datediff(to_column(end), to_column(start))


def duration(start: ColumnLike, end: ColumnLike, unit: str = "minute") -> Column:
    """Return the time between two timestamps in fractional seconds, minutes, hours or days."""
    return (to_column(end) - to_column(start)).cast("decimal(18,6)").cast(
        "double"
    ) / _SECONDS_PER_UNIT[unit]


def days_to_years(days: ColumnLike) -> Column:
    """Convert days to whole years using the average year length, rounding down."""
    return F.floor(to_column(days) / DAYS_PER_YEAR).cast("int")


def age_years(
    birth: ColumnLike, end: ColumnLike, as_of: datetime.date | None = None
) -> Column:
    """Return the age in whole years at ``end`` (``as_of`` if null). A birth date up to a year later gives age 0."""
    years = days_to_years(days_between(birth, F.coalesce(to_column(end), F.lit(as_of))))
    return F.when(years == -1, 0).otherwise(years)


def iso_weekday(moment: ColumnLike) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(to_column(moment)) + 1


def weekday_name(moment: ColumnLike) -> Column:
    """Return the English name of the weekday."""
    return F.element_at(F.lit(list(WEEKDAY_NAMES)), iso_weekday(moment))


def hour_floor(moment: ColumnLike) -> Column:
    """Truncate a timestamp to the hour."""
    moment = to_column(moment)
    return moment.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(moment)
    )


_DATE_PARTS = {
    "year": F.year,
    "month": F.month,
    "iso_year": lambda moment: F.extract(F.lit("YEAROFWEEK"), moment),
    "iso_week": F.weekofyear,
    "date": lambda moment: moment.cast("date"),
    "weekday": iso_weekday,
    "weekday_name": weekday_name,
    "is_weekend": lambda moment: iso_weekday(moment) >= 6,
    "hour": F.hour,
    "hour_start": hour_floor,
}


def date_part(moment: ColumnLike, part: str) -> Column:
    """Extract year, month, iso_year, iso_week, date, weekday, weekday_name, is_weekend, hour or hour_start."""
    return _DATE_PARTS[part](to_column(moment))


def schedule_label(open_time: ColumnLike, close_time: ColumnLike) -> Column:
    """Format opening and closing times as ``'09:00 - 21:30'``."""

    def format_time(moment: Column) -> Column:
        return concat_label(
            [
                F.lpad(part(moment).cast("string"), 2, "0")
                for part in (F.hour, F.minute)
            ],
            ":",
        )

    return concat_label(
        [format_time(to_column(open_time)), format_time(to_column(close_time))], " - "
    )


def opening_hours(open_time: ColumnLike, close_time: ColumnLike) -> Column:
    """Return the hours from opening to closing, wrapping past midnight. Dates and seconds are ignored."""
    start, end = (
        F.hour(to_column(moment)) * 60 + F.minute(to_column(moment))
        for moment in (open_time, close_time)
    )
    return F.pmod(end - start, F.lit(24 * 60)) / 60
