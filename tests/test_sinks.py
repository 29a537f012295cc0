import glob
import os

from pyspark.sql import functions as F

from specrail.session import fresh_dir
from specrail.sinks.batches import loaded_batches, read_batches, write_batch
from specrail.sinks.writers import write_target
from specrail.sources.readers import LINE_BREAKS, read_csv


def local(path):
    return path.replace("file:", "")


def data_files(path):
    return [f for f in glob.glob(os.path.join(local(path), "**", "*.parquet"), recursive=True)]


def test_dynamic_partition_overwrite_keeps_other_partitions(spark):
    out = fresh_dir(spark, "t_part")
    df = spark.createDataFrame([("A", 1), ("B", 2), (None, 3)], "site string, v int")
    write_target(df, "parquet", out, partition_by=["site"])
    write_target(spark.createDataFrame([("A", 10)], "site string, v int"), "parquet", out, partition_by=["site"])
    back = sorted((r["v"], r["site"]) for r in spark.read.parquet(out).collect())
    assert back == [(2, "B"), (3, None), (10, "A")]
    write_target(spark.createDataFrame([("C", 5)], "site string, v int"), "parquet", out, partition_by=["site"], partition_overwrite="static")
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [(5, "C")]


def test_row_cap_per_file(spark):
    out = fresh_dir(spark, "t_cap")
    df = spark.range(1000).withColumn("k", (F.col("id") % 3).cast("string"))
    assert write_target(df, "parquet", out, partition_by=["k"], max_records_per_file=100) == 1000
    files = data_files(out)
    assert all(spark.read.parquet(f).count() <= 100 for f in files)
    assert len(files) >= 12


def test_hash_layout_and_fixed_files(spark):
    df = spark.range(2000).withColumn("wo", (F.col("id") % 37).cast("string"))
    out = fresh_dir(spark, "t_hash")
    write_target(df, "parquet", out, hash_columns=["wo"], num_files=5)
    back = spark.read.parquet(out).withColumn("f", F.col("_metadata.file_path"))
    assert back.select("f").distinct().count() <= 5
    assert back.groupBy("wo").agg(F.countDistinct("f").alias("n")).filter("n > 1").count() == 0
    out2 = fresh_dir(spark, "t_fixed")
    write_target(df, "parquet", out2, num_files=8)
    assert len(data_files(out2)) == 8


def test_csv_round_trip_keeps_text_exactly(spark):
    # made-up values exercising spaces, tabs, quotes, delimiters and line breaks
    values = ["  lead", "trail\t", 'say "hi"', "a,b", "line\nbreak", "", None, "ünï"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v string")
    out = fresh_dir(spark, "t_csv")
    write_target(df, "csv", out)
    back = dict((int(r["id"]), r["v"]) for r in read_csv(spark, out, options=LINE_BREAKS).collect())
    assert back == {i: (v if v else None) for i, v in enumerate(values)}
    out2 = fresh_dir(spark, "t_pipe")
    write_target(df, "delimited", out2, delimiter="|")
    assert read_csv(spark, out2, "|", LINE_BREAKS).count() == len(values)


def test_a_batch_replaces_its_own_rows_only(spark):
    path = fresh_dir(spark, "t_batches")
    assert read_batches(spark, path) is None and loaded_batches(spark, path) == set()
    for batch, rows in (("007", 3), ("7", 2), ("2024-12-01", 4), ("none: 100%", 0), ("007", 1)):
        write_batch(spark.range(rows), path, batch)
    assert loaded_batches(spark, path) == {"007", "7", "2024-12-01", "none: 100%"}
    sizes = {r["_batch"]: r["count"] for r in read_batches(spark, path).groupBy("_batch").count().collect()}
    assert sizes == {"007": 1, "7": 2, "2024-12-01": 4}
    assert read_batches(spark, path, before="7").count() == 5
