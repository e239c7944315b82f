"""Helpers for recoding labels and building path-safe names."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    regexp_replace,
    sha2,
    split,
    substring,
    transform,
    trim,
    when,
)

from epitide.domain import NATION

_PLAIN_NAME = r"\A[A-Za-z0-9][A-Za-z0-9._-]{0,159}\z"


def recode(label: Column, mapping: Mapping) -> Column:
    """Recode a label using a small literal mapping; unmapped labels become null."""
    (first_old, first_new), *remaining_items = mapping.items()
    result = when(label == first_old, first_new)
    for old, new in remaining_items:
        result = result.when(label == old, new)
    return result


def is_place() -> Column:
    """Check whether `geo_value` is a non-null, subnational location."""
    return col("geo_value").isNotNull() & (col("geo_value") != NATION)


def parse_comma_list(text: Column) -> Column:
    """Split a comma-separated list into distinct, trimmed entries; empty for null input."""
    entries = transform(split(text, ","), lambda entry: trim(entry))
    return coalesce(array_distinct(entries), array())


def safe_folder_name(identifier: Column) -> Column:
    """Return the id if it is a safe directory name, otherwise a sanitized prefix plus a hash.

    Ids come from hand-written configs, so they can be empty, very long or contain slashes.
    """
    prefix = substring(regexp_replace(identifier, "[^A-Za-z0-9._-]", "_"), 1, 60)
    digest = substring(sha2(identifier, 256), 1, 32)
    return when(identifier.rlike(_PLAIN_NAME), identifier).otherwise(
        concat_ws("~", prefix, digest)
    )
