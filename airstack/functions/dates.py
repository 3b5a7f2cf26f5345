"""Calendar helpers: UTC days and yyyyMM month ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(ts: Column) -> Column:
    """The calendar day of an instant (the session zone is pinned to UTC)."""
    return F.to_date(ts)


def month_id_of(day: Column) -> Column:
    """year*100 + month of a date, the partition value of monthly tables."""
    return (F.year(day) * 100 + F.month(day)).cast("int")


def month_start(month_id: int) -> str:
    """First day of a yyyyMM month as ISO text."""
    return f"{month_id // 100:04d}-{month_id % 100:02d}-01"


def months_between_ids(first_day, last_day) -> list[int]:
    """All yyyyMM ids from the month of ``first_day`` to that of ``last_day`` (python dates)."""
    out, y, m = [], first_day.year, first_day.month
    while (y, m) <= (last_day.year, last_day.month):
        out.append(y * 100 + m)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out
