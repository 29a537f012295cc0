"""Counting events inside intervals without pairing the two."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Seconds that one window covers.
SPAN = 86_400


def events_before(points: DataFrame, events: DataFrame, keys: Sequence[str], second: str, name: str) -> DataFrame:
    """For each distinct key and ``second`` of ``points``, the number of the key's earlier ``events``.

    Both have whole seconds, so a key has at most one row per second after counting, and a window
    that covers one day stays small however many events there are. Each day starts from the
    total of the days before it.
    """
    moments = (
        events.select(*keys, second, F.lit(1).alias("_n"))
        .unionByName(points.select(*keys, second, F.lit(0).alias("_n")))
        .groupBy(*keys, second)
        .agg(F.sum("_n").alias("_n"))
        .withColumn("_day", F.floor(F.col(second) / SPAN))
    )
    so_far = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy(*keys, "_day").agg(F.sum("_n").alias("_total"))
    days = days.select(*keys, "_day", F.coalesce(F.sum("_total").over(so_far), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys, "_day").orderBy(second).rowsBetween(Window.unboundedPreceding, -1)
    counted = moments.withColumn("_within", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    return counted.join(days, [*keys, "_day"]).select(*keys, second, (F.col("_before") + F.col("_within")).alias(name))


def count_events_within(
    intervals: DataFrame, events: DataFrame, keys: Sequence[str], start: str, end: str, second: str, name: str
) -> DataFrame:
    """Add ``name``: how many of the key's ``events`` lie from ``start`` up to, but not including, ``end``.

    ``start``, ``end`` and the events' ``second`` are whole seconds. The count is the number of events before the
    end less that before the start, so an interval costs two look-ups, however many events it holds. It is 0 for an
    interval that does not end after it starts, and null if a bound or a key is null.
    """
    bounded = intervals.filter(F.col(end) > F.col(start))
    points = bounded.select(*keys, F.col(start).alias(second)).unionByName(bounded.select(*keys, F.col(end).alias(second)))
    known = events_before(points, events, keys, second, "_count")
    found = (
        intervals.join(known.withColumnsRenamed({second: start, "_count": "_at_start"}), [*keys, start], "left")
        .join(known.withColumnsRenamed({second: end, "_count": "_at_end"}), [*keys, end], "left")
    )
    count = F.when(F.col(end) > F.col(start), F.col("_at_end") - F.col("_at_start")).when(F.col(end) <= F.col(start), 0)
    return found.select(*intervals.columns, count.cast("long").alias(name))
