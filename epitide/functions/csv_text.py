"""Split a column of CSV text into records and fields.

Spark's CSV reader expects the same header in all files and pads short records. Manually maintained
files vary in column order, and a file with a short record must be rejected.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"


def parse_csv_records(text: Column) -> Column:
    """Parse CSV into an array of field arrays. Blank lines are skipped; empty fields are null."""
    records = array_remove(regexp_extract_all(text, lit(_RECORD)), "")
    return transform(records, _parse_fields)


def _parse_fields(record: Column) -> Column:
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"))
    return transform(raw_fields, _unquote_field)


def _unquote_field(field: Column) -> Column:
    unquoted = field.substr(lit(2), length(field) - 2)
    return (
        when(field.isin("", '""'), None)
        .when(field.rlike(rf"\A{_QUOTED}\z"), replace(unquoted, lit('""'), lit('"')))
        .otherwise(field)
    )
