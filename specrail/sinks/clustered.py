"""A file layout in which filters on either of two columns skip most files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specrail.operators.dedup import order_number

#: No file gets more than one row in so many.
LARGEST_SHARE = 20


def _above(value: Column, bounds: list) -> Column:
    """How many of the ascending ``bounds`` the value reaches."""
    reached = F.lit(0)
    for bound in bounds:
        reached = reached + F.when(value >= F.lit(bound), 1).otherwise(0)
    return reached


def write_clustered(df: DataFrame, path: str, first: str, second: str, files: int = 40) -> None:
    """Write ``df`` as Parquet so that a value of ``first`` or of ``second`` lies in few files.

    Rows are cut into slices by ranges of ``first``, and each slice into files by ranges of ``second``
    (a number, date or time) that hold about the same number of rows. So each file covers a small
    rectangle of both columns, which a reader knows from the file's minimum and maximum. A value of
    ``first`` that fills a slice by itself is still cut by ``second``. Only the bounds, one per file at most,
    reach the driver; ``df`` is read once for each column's bounds and once to be written. Replaces what
    is at ``path``.
    """
    slices = max(1, round(files**0.5))
    # Rows of equal values share a range, so a frequent value leaves fewer and larger ranges.
    ranges = df.select(first).repartitionByRange(slices, first).groupBy(F.spark_partition_id().alias("range"))
    lowest = sorted(r["low"] for r in ranges.agg(F.min(first).alias("low")).collect() if r["low"] is not None)
    placed = df.withColumn("_slice", _above(F.col(first), lowest[1:])).withColumn("_second", order_number(df, second))
    steps = [i / (2 * files) for i in range(1, 2 * files)]
    cuts = placed.groupBy("_slice").agg(F.count("*").alias("n"), F.percentile_approx("_second", steps, 10_000).alias("at")).collect()
    rows, number, start = sum(c["n"] for c in cuts), F.lit(0), 0
    for cut in sorted(cuts, key=lambda c: c["_slice"]):
        parts = max(1, round(files * cut["n"] / rows))
        bounds = sorted({cut["at"][round(2 * files * i / parts) - 1] for i in range(1, parts)}) if cut["at"] else []
        number = F.when(F.col("_slice") == cut["_slice"], start + F.coalesce(_above(F.col("_second"), bounds), F.lit(0))).otherwise(number)
        start += len(bounds) + 1
    laid_out = placed.withColumn("_file", number.cast("int")).repartitionById(max(1, start), F.col("_file"))
    most = max(1, -(-rows // LARGEST_SHARE))
    laid_out.select(*df.columns).write.mode("overwrite").option("maxRecordsPerFile", most).parquet(path)


def read_with_file_number(spark: SparkSession, path: str, name: str = "file") -> DataFrame:
    """The rows at ``path`` with the number, from 1, of the file that each one lies in (for layouts of few files)."""
    written = spark.read.parquet(path)
    file = F.col("_metadata.file_name")
    names = sorted(r[0] for r in written.select(file).distinct().collect())
    return written.select("*", F.array_position(F.array(*map(F.lit, names)), file).cast("int").alias(name))
