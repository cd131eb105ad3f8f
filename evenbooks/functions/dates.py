"""Date and wall-clock timestamp expressions, all independent of the session time zone."""

import re
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from evenbooks.schemas import DATE, TIME

ISO_DATE = "yyyy-MM-dd"


def parse_date(text: Column, pattern: str = ISO_DATE) -> Column:
    """Parse a date that exactly matches `pattern` (`yyyy`, `MM`, `dd` and punctuation), or return null."""
    regex = re.sub("MM|dd", "[0-9]{2}", re.escape(pattern)).replace(
        "yyyy", "(?!0000)[0-9]{4}"
    )
    iso = text
    if pattern != ISO_DATE:
        parts = [
            F.substring(text, pattern.index(part) + 1, len(part))
            for part in ("yyyy", "MM", "dd")
        ]
        iso = F.concat_ws("-", *parts)
    return F.when(text.rlike(rf"\A{regex}\z"), iso.try_cast(DATE))


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(date_col, "month")


def hour_of(time: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which converts via the session time zone."""
    midnight = time.cast(DATE).cast(TIME)
    return midnight + (time - midnight).cast("interval hour")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return F.floor((end - start).cast("decimal(24,6)")).cast("long")


def time_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat(sep=" ")).cast(TIME)


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per day from `start_date` to `end_date`, inclusive."""
    return F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
