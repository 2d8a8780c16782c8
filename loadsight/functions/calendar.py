"""US federal holiday rules and calendar/cyclic feature expressions.

Holidays are produced from rules applied to a (small) DataFrame of years, so
the calendar covers exactly the years present in the data, whatever their span.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONDAY, THURSDAY = 0, 3

# Fixed-date federal holidays: (name, month, day, first year the rule applies).
FIXED_HOLIDAYS = [
    ("New Year's Day", 1, 1, None),
    ("Juneteenth National Independence Day", 6, 19, 2021),
    ("Independence Day", 7, 4, None),
    ("Veterans Day", 11, 11, None),
    ("Christmas Day", 12, 25, None),
]
# Weekday-based federal holidays: (name, month, weekday Monday=0, nth; -1 = last).
WEEKDAY_HOLIDAYS = [
    ("Martin Luther King Jr. Day", 1, MONDAY, 3),
    ("Washington's Birthday", 2, MONDAY, 3),
    ("Memorial Day", 5, MONDAY, -1),
    ("Labor Day", 9, MONDAY, 1),
    ("Columbus Day", 10, MONDAY, 2),
    ("Thanksgiving", 11, THURSDAY, 4),
]
OBSERVED_SUFFIX = " (observed)"


def _nth_weekday(year: Column, month: int, weekday: int, nth: int) -> Column:
    if nth > 0:
        first = F.make_date(year, F.lit(month), F.lit(1))
        shift = (F.lit(weekday) - F.weekday(first) + 7) % 7
        return F.date_add(first, (shift + 7 * (nth - 1)).cast("int"))
    last = F.last_day(F.make_date(year, F.lit(month), F.lit(1)))
    back = (F.weekday(last) - F.lit(weekday) + 7) % 7
    return F.date_sub(last, back.cast("int"))


def holiday_rows(years: DataFrame) -> DataFrame:
    """Holidays with observed days for a DataFrame with an int column ``year``.

    A fixed-date holiday on Saturday is also marked on the Friday before, on
    Sunday on the Monday after, named with ' (observed)'; New Year on a
    Saturday therefore marks Dec 31 of the year before.
    Columns: holiday_date, name, year.
    """
    y = F.col("year")
    entries = []
    for name, month, day, since in FIXED_HOLIDAYS:
        date = F.make_date(y, F.lit(month), F.lit(day))
        applies = F.lit(True) if since is None else (y >= F.lit(since))
        observed = (F.when(F.weekday(date) == 5, F.date_sub(date, 1))
                    .when(F.weekday(date) == 6, F.date_add(date, 1)))
        entries.append(F.struct(F.when(applies, date).alias("holiday_date"), F.lit(name).alias("name")))
        entries.append(F.struct(F.when(applies, observed).alias("holiday_date"),
                                F.lit(name + OBSERVED_SUFFIX).alias("name")))
    for name, month, weekday, nth in WEEKDAY_HOLIDAYS:
        entries.append(F.struct(_nth_weekday(y, month, weekday, nth).alias("holiday_date"),
                                F.lit(name).alias("name")))
    return (years.select(y.cast("int").alias("year"), F.inline(F.array(*entries)))
            .where(F.col("holiday_date").isNotNull())
            .select("holiday_date", "name", "year"))


def cyclic(value: Column, period: int) -> tuple[Column, Column]:
    """sin and cos of 2*pi*value/period."""
    angle = F.lit(2.0 * math.pi) * value / F.lit(float(period))
    return F.sin(angle), F.cos(angle)
