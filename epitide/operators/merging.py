"""Building blocks for strategies that merge incoming rows into existing data."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def upsert_by_key(key: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return an upsert function in which incoming rows replace existing rows with the same key."""

    def upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return existing.join(incoming, list(key), "left_anti").unionByName(incoming)

    return upsert


def union_with_source_flag(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union both inputs with an `is_new` flag, so a merge can prefer incoming rows on ties."""
    old = existing.withColumn("is_new", lit(False))
    new = incoming.withColumn("is_new", lit(True))
    return old.unionByName(new)
