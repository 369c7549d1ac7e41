"""Rules of the market holiday calendar.

The market closes on the observed US federal holidays except Columbus Day and Veterans
Day.  Dates are computed per year with built-in date functions, so the calendar is a
generated table and needs no holiday library.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickprep.functions.time import col

# Holidays on a fixed date, moved to Friday when on a Saturday and to Monday when on a
# Sunday: (name, month, day, first year observed).
FIXED_DATE_HOLIDAYS = [
    ("New Year's Day", 1, 1, None),
    ("Juneteenth National Independence Day", 6, 19, 2021),
    ("Independence Day", 7, 4, None),
    ("Christmas Day", 12, 25, None),
]

# Holidays on the n-th weekday of a month, n = -1 for the last: (name, month, weekday,
# n, first year observed).
WEEKDAY_HOLIDAYS = [
    ("Birthday of Martin Luther King, Jr.", 1, "Mon", 3, 1986),
    ("Washington's Birthday", 2, "Mon", 3, None),
    ("Memorial Day", 5, "Mon", -1, None),
    ("Labor Day", 9, "Mon", 1, None),
    ("Thanksgiving Day", 11, "Thu", 4, None),
]


def nearest_weekday(d: Column) -> Column:
    """Saturday moves back to Friday, Sunday forward to Monday."""
    dow = F.dayofweek(d)  # 1 = Sunday, 7 = Saturday
    return (F.when(dow == 7, F.date_sub(d, 1))
            .when(dow == 1, F.date_add(d, 1))
            .otherwise(d))


def nth_weekday(year: Column, month: int, weekday: str, n: int) -> Column:
    """The n-th given weekday of a month, or the last one for ``n = -1``."""
    first = F.make_date(year, F.lit(month), F.lit(1))
    if n > 0:
        return F.date_add(F.next_day(F.date_sub(first, 1), weekday), 7 * (n - 1))
    return F.next_day(F.date_sub(F.last_day(first), 7), weekday)


def holiday_rules(year="year") -> Column:
    """Array of ``struct(day, name)`` with every rule's observed date in ``year``.

    Rules not yet in force that year give a NULL day.
    """
    year = col(year)
    entries = []
    for name, month, day, since in FIXED_DATE_HOLIDAYS:
        d = nearest_weekday(F.make_date(year, F.lit(month), F.lit(day)))
        entries.append((name, d, since))
    for name, month, weekday, n, since in WEEKDAY_HOLIDAYS:
        entries.append((name, nth_weekday(year, month, weekday, n), since))
    structs = []
    for name, d, since in entries:
        if since is not None:
            d = F.when(year >= since, d)
        structs.append(F.struct(d.alias("day"), F.lit(name).alias("name")))
    return F.array(*structs)
