"""Date parsing and formatting. Values are timezone-naive, so the session time zone is ignored."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimtrail.functions import ColumnLike, as_column
from claimtrail.vocabulary import TOTAL_LABEL, MONTHS

TIMESTAMP = "timestamp_ntz"

_DATE_PATTERN = r"(?:19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}(?: {_TIME_PATTERN})?\z"


def parse_timestamp(text: ColumnLike) -> Column:
    """Parse 'yyyy-MM-dd' with an optional ' HH:mm:ss'. Return null if invalid or before 1900."""
    text = as_column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(TIMESTAMP))


def parse_day(text: ColumnLike) -> Column:
    """Parse like `parse_timestamp`, but to a date, which is cheaper than a full timestamp."""
    text = as_column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("date"))


def midnight(day: date) -> Column:
    """Return the start of `day` as a timestamp literal."""
    return F.lit(day.isoformat()).cast(TIMESTAMP)


def day_literal(day: date) -> Column:
    """Return `day` as a date literal."""
    return F.lit(day.isoformat()).cast("date")


def day_of(moment: ColumnLike) -> Column:
    """Cast a timestamp to a date."""
    return as_column(moment).cast("date")


def month_start(moment: ColumnLike) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(day_of(moment), "month")


def week_start(moment: ColumnLike) -> Column:
    """Return the Monday on or before the timestamp."""
    return F.trunc(day_of(moment), "week")


def days_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Count the calendar days from `start` to `end`, ignoring the time of day."""
    return F.datediff(day_of(end), day_of(start))


def month_label(moment: ColumnLike, with_year: bool = False) -> Column:
    """Format a timestamp as an English month label, such as 'Feb' or 'Feb-22'."""
    return F.date_format(day_of(moment), "MMM-yy" if with_year else "MMM")


def month_order(label: ColumnLike) -> Column:
    """Build a matrix axis sort key: months chronologically, then other labels, then the total."""
    label = as_column(label)
    month = F.array_position(F.lit(list(MONTHS)), F.substring_index(label, "-", 1))
    return F.struct(
        (label == TOTAL_LABEL).alias("is_margin"),
        (month == 0).alias("is_other"),
        F.substring(label, 5, 2).alias("year"),
        month.alias("month"),
        label.alias("label"),
    )
