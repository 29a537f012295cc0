"""Surrogate keys that do not depend on partitioning.

New keys are spread over a fixed number of hash buckets; within a bucket they
are numbered in key order, and buckets are laid end to end after the largest
key already given. The bucket sizes (one small row per bucket) are the only
thing gathered on the driver. The same keys therefore get the same numbers
however the data is partitioned, and no step sorts all keys in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

DEFAULT_BUCKETS = 1024


def assign_surrogate_keys(
    df: DataFrame,
    keys: Sequence[str],
    start_after: int,
    name: str = "sk",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Number the rows of ``df`` (unique on ``keys``) from ``start_after + 1`` upwards."""
    return number_keys(df, keys, start_after, name, buckets)[0]


def number_keys(
    df: DataFrame,
    keys: Sequence[str],
    start_after: int,
    name: str = "sk",
    buckets: int = DEFAULT_BUCKETS,
) -> tuple[DataFrame, int]:
    """``assign_surrogate_keys`` and the last number given (``start_after`` when there are no rows)."""
    spark = df.sparkSession
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("long")
    numbered = df.withColumn("_bucket", bucket).withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*[F.col(k).asc_nulls_first() for k in keys]))
    )
    sizes = sorted(
        (r["_bucket"], r["n"]) for r in numbered.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, running = [], int(start_after)
    for b, n in sizes:
        offsets.append((b, running))
        running += n
    schema = StructType([StructField("_bucket", LongType(), False), StructField("_offset", LongType(), False)])
    table = spark.createDataFrame(offsets, schema)
    out = (
        numbered.join(F.broadcast(table), "_bucket")
        .withColumn(name, (F.col("_offset") + F.col("_rn")).cast("long"))
        .drop("_bucket", "_rn", "_offset")
    )
    return out, running
