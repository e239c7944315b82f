"""Strict date parsing and calendar helpers. Invalid dates parse to null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, datediff, regexp_replace, sequence, when

from epitide.domain import PERIOD_DAYS

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_PADDING = r"\p{IsWhite_Space}*+"


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_lenient_date(text: Column, separators: Sequence[str]) -> Column:
    """Parse year, month and day joined by one of `separators`, ignoring surrounding whitespace."""
    sep_regex = "|".join(separators)
    pattern = (
        rf"\A{_PADDING}([0-9]{{4}})({sep_regex})([0-9]{{2}})\2([0-9]{{2}}){_PADDING}\z"
    )
    return when(
        text.rlike(pattern), parse_iso_date(regexp_replace(text, pattern, "$1-$3-$4"))
    )


def date_range(start: Column, end: Column) -> Column:
    """Return the dates from `start` to `end` inclusive, or an empty array if `start` > `end`."""
    return when(start <= end, sequence(start, end)).otherwise(array())


def report_lag() -> Column:
    """Return the days from `reference_date` to the report's last covered day, `report_date` - 1."""
    return datediff("report_date", "reference_date") - 1


def in_modelling_period() -> Column:
    """Check whether `reference_date` falls in the eight weeks before `report_date`."""
    return report_lag().between(0, PERIOD_DAYS - 1)
