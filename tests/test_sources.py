import pytest

from specrail.plans import job
from specrail.session import fresh_dir, shared_root
from specrail.sources.readers import read_jdbc, read_source


def test_shared_root_comes_from_the_session(spark):
    root = shared_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(root)


def test_jdbc_range_reads_need_bounds(spark):
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none://host/db", "labor", partition_column="labtransid", num_partitions=4)
    with pytest.raises(ValueError):
        read_source(spark, "MySql", "labor")


def test_unknown_formats_are_errors(spark):
    with pytest.raises(ValueError):
        read_source(spark, "xlsx", "/nowhere")
    with pytest.raises(ValueError):
        read_source(spark, "delimited", "/nowhere")


def test_format_names_ignore_case(spark, small_tables):
    df = read_source(spark, "PaRqUeT", f"{small_tables}/sites.parquet", ["siteid", "id"])
    assert df.columns == ["siteid", "id"]


def test_one_large_text_file_is_read_by_several_tasks(spark):
    out = fresh_dir(spark, "t_large_csv")
    spark.range(200_000).selectExpr("id", "repeat('x', 60) v").coalesce(1).write.option("header", True).csv(out)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        rows = read_source(spark, "csv", out)
        assert rows.rdd.getNumPartitions() > 4 and rows.count() == 200_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_database_tables_keep_their_names(spark, monkeypatch):
    read, written = [], []
    monkeypatch.setattr(job, "read_source", lambda _, fmt, path, *rest: read.append((fmt, path)) or spark.range(1))
    monkeypatch.setattr(job, "write_target", lambda df, fmt, path, **rest: written.append((fmt, path)) or 1)
    spec = {
        "name": "copy",
        "sources": {"a": {"format": "jdbc", "table": "labor_std"}, "b": {"format": "csv", "table": "feed"}, "c": {"table": "wo"}},
        "targets": {"t": {"frame": "a", "format": "JDBC", "path": "labor_copy"}, "u": {"frame": "b", "path": "feed"}},
    }
    job.run_job(spark, spec, "/in", "/out")
    assert read == [("jdbc", "labor_std"), ("csv", "/in/feed.csv"), ("parquet", "/in/wo.parquet")]
    assert written == [("jdbc", "labor_copy"), ("parquet", "/out/feed")]
