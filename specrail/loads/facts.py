"""Fact rows that point to the versions of a type 2 history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specrail.operators.joins import join_with_hot_keys


def with_version(
    facts: DataFrame, history: DataFrame, keys: Sequence[str], time: str, surrogate: str = "sk", start: str = "valid_from"
) -> DataFrame:
    """Add ``surrogate`` and ``start`` of the version of the row's key that was valid at ``time``.

    A time before the key's first version takes the first one. Both are null where the key has no
    version or is null, or where ``time`` is null. Every row stays, once. A key's versions are joined as one
    sorted list, whose length is bounded by the number of loads; rows of frequent keys are spread over tasks.
    """
    versions = history.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(start, surrogate))).alias("_versions"))
    joined = join_with_hot_keys(facts, versions, [(k, k) for k in keys], "left")
    begun = F.filter("_versions", lambda v: v[start] <= F.col(time))
    valid = F.when(F.col(time).isNotNull(), F.coalesce(F.try_element_at(begun, F.lit(-1)), F.try_element_at("_versions", F.lit(1))))
    found = joined.withColumn("_version", valid)
    return found.select(*facts.columns, F.col("_version")[surrogate].alias(surrogate), F.col("_version")[start].alias(start))
