"""Merging the small files that repeated loads leave in a partitioned Parquet table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FILE = "_metadata.file_path"


def partition_files(spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str]) -> DataFrame:
    """Each data file's partition, ``file`` and ``rows``. No stored column is read for it."""
    stored = spark.read.schema(schema).parquet(path)
    return stored.groupBy(*partition_by, F.col(FILE).alias("file")).agg(F.count("*").alias("rows"))


def compact_partitions(
    spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str], max_records_per_file: int = 1_000_000
) -> int:
    """Give each partition as few files as the row limit allows; returns the number of partitions written.

    Partitions that are so already are neither read nor written. In the others, the rows are numbered by
    file and place, and each run of ``max_records_per_file`` numbers becomes a file, so a large partition is
    written by many tasks. New files are written aside and take the place of the old ones when all are
    complete. No other job may write to the same partitions meanwhile.
    """
    name = F.to_json(F.struct(*partition_by))
    files = partition_files(spark, path, schema, partition_by)
    fewest = F.ceil(F.sum("rows") / max_records_per_file)
    loose = (F.count("*") != fewest) | (F.max("rows") > max_records_per_file)
    # One short text for each folder that has files to merge or to split.
    chosen = [r["name"] for r in files.groupBy(name.alias("name")).agg(loose.alias("loose")).filter("loose").collect()]
    if not chosen:
        return 0
    before = Window.partitionBy(*partition_by).orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    shifts = files.filter(name.isin(chosen)).select(
        F.col("file").alias("_file"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_before")
    )
    rows = spark.read.schema(schema).parquet(path).filter(name.isin(chosen))
    placed = rows.select("*", F.col(FILE).alias("_file"), F.col("_metadata.row_index").alias("_at")).join(shifts, "_file")
    run = F.floor((F.col("_before") + F.col("_at")) / max_records_per_file)
    # All runs but a partition's last are full, so runs that meet in one task still fill as few files.
    merged = placed.withColumn("_run", run).repartition(*partition_by, "_run").select(*schema.names)
    writer = merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.option("maxRecordsPerFile", max_records_per_file).parquet(path)
    return len(chosen)
