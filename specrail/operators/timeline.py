"""Looking back along the events of a key without gathering the key into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_earlier(
    events: DataFrame, keys: Sequence[str], time: str, order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add ``name``: the latest non-null ``value`` among the key's earlier events, null if there is none.

    Events are ordered by ``order``, which must begin with ``time``. The key's last value of each day is
    worked out first and handed to its next day as one extra event, so a window never holds more than
    one day of a key. Rows need a ``time``; null keys form a key of their own.
    """
    days = events.withColumn("_day", F.to_date(time)).withColumn("_given", F.lit(False))
    position = F.when(F.col(value).isNotNull(), F.struct(*order))
    last = days.groupBy(*keys, "_day").agg(F.max_by(value, position).alias("_last"))
    so_far = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = last.select(
        *keys, "_day", F.last("_last", ignorenulls=True).over(so_far).alias(value), F.lit(True).alias("_given")
    ).filter(F.col(value).isNotNull())
    before = (
        Window.partitionBy(*keys, "_day")
        .orderBy(F.col("_given").desc(), *order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        days.unionByName(handed_on, allowMissingColumns=True)
        .withColumn(name, F.last(value, ignorenulls=True).over(before))
        .filter(~F.col("_given"))
        .drop("_day", "_given")
    )
