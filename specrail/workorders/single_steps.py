"""One operator per job, over the work-order tables.

Each job applies a single operator (or a single source or sink) to a whole table
so that it can be run, timed and checked on its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specrail.functions import numbers, text, times
from specrail.operators import columns as cols
from specrail.operators import filters
from specrail.operators.joins import join_frames
from specrail.plans.job import load_spec, prepare_target, run_job
from specrail.plans.mapping import apply_mapping
from specrail.session import fresh_dir
from specrail.sinks.writers import write_target
from specrail.sources.readers import LINE_BREAKS, read_csv, read_source
from specrail.workorders import sqltext as sql
from specrail.workorders.tables import FEED_ZONE, SPEC_ROOT, table


def _labor(spark, root):
    return table(spark, root, "labor_txn")


def _feed(spark, root):
    return table(spark, root, "wo_status_feed")


# Sources and sinks.


def parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """Read the work-order extracts with their stored schema."""
    return read_source(spark, "PARQUET", f"{root}/wo_snapshot.parquet")


def source_projection(spark: SparkSession, root: str) -> DataFrame:
    """Keep and order listed columns right after the read."""
    return read_source(spark, "parquet", f"{root}/labor_txn.parquet", ["startdate", "labtransid", "laborcode"])


def target_projection(spark: SparkSession, root: str) -> DataFrame:
    """Keep and order a target's listed columns before the write; read the target back."""
    out = fresh_dir(spark, "target_projection")
    df = prepare_target(_labor(spark, root), {"columns": ["laborcode", "labtransid", "craft"]})
    write_target(df, "parquet", out)
    return spark.read.parquet(out)


def parquet_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write labour transactions as Parquet twice, replacing the target; read back."""
    out = fresh_dir(spark, "parquet_sink")
    write_target(_labor(spark, root), "parquet", out, mode="replace")
    write_target(_labor(spark, root), "parquet", out, mode="replace")
    return spark.read.parquet(out)


def csv_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write the site register as CSV with a header; read it back as text."""
    out = fresh_dir(spark, "csv_sink")
    write_target(table(spark, root, "sites"), "csv", out)
    return read_csv(spark, out, options=LINE_BREAKS)


def partitioned_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write the extracts in extract_date=/worktype= folders; read back with the stored types."""
    out = fresh_dir(spark, "partitioned_sink")
    wo = table(spark, root, "wo_snapshot")
    write_target(wo, "parquet", out, partition_by=["extract_date", "worktype"])
    rest = [c for c in wo.columns if c not in ("extract_date", "worktype")]
    return spark.read.schema(wo.schema).parquet(out).select(*rest, "extract_date", "worktype")


def dynamic_partition_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Write the feed by organisation, then rewrite ORG_A's folder with its approved rows only."""
    out = fresh_dir(spark, "dynamic_overwrite")
    feed = _feed(spark, root)
    write_target(feed, "parquet", out, partition_by=["orgid"])
    newer = feed.filter((F.col("orgid") == "ORG_A") & (F.col("status") == "APPR"))
    write_target(newer, "parquet", out, partition_by=["orgid"], partition_overwrite="dynamic")
    return spark.read.schema(feed.schema).parquet(out).select(*feed.columns)


def record_sized_sink(spark: SparkSession, root: str, cap: int = 1_000_000) -> DataFrame:
    """Write labour transactions by craft with at most ``cap`` rows per file; rows per craft and cap check."""
    out = fresh_dir(spark, "record_sized_sink")
    write_target(_labor(spark, root), "parquet", out, partition_by=["craft"], max_records_per_file=cap)
    back = spark.read.parquet(out).withColumn("_f", F.col("_metadata.file_path"))
    per_file = back.groupBy("craft", "_f").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("craft").agg(
        F.sum("n").cast("long").alias("rows"), (F.max("n") <= F.lit(cap)).alias("within_cap")
    )


def partition_column_copy(spark: SparkSession, root: str) -> DataFrame:
    """Copy the partition columns of the site load into the data columns."""
    return cols.partition_column_copy(table(spark, root, "sites"), ["state", "city"])


# Column steps.


def rename_column(spark: SparkSession, root: str) -> DataFrame:
    return cols.rename_column(_labor(spark, root).select("labtransid", "emp_id"), "emp_id", "employee")


def copy_column(spark: SparkSession, root: str) -> DataFrame:
    return cols.copy_column(_feed(spark, root).select("wostatusid", "changedate"), "changedate", "CHANGEDATE_LOCAL")


def null_column(spark: SparkSession, root: str) -> DataFrame:
    return cols.null_column(_feed(spark, root).select("wostatusid"), "SPARE_1")


def constant_column(spark: SparkSession, root: str) -> DataFrame:
    out = cols.constant_column(_labor(spark, root).select("labtransid"), "source_system", "maximo")
    return cols.constant_column(out, "standard_rate", "12.50", "decimal(10,2)")


def expression_column(spark: SparkSession, root: str) -> DataFrame:
    return cols.expression_column(_feed(spark, root).select("wostatusid", "memo"), "MEMO_SHORT", "substring(memo, 2, 8)")


# Filters.


def filter_compare(spark: SparkSession, root: str) -> DataFrame:
    return filters.filter_compare(_labor(spark, root), "score", ">", 20)


def filter_compound(spark: SparkSession, root: str) -> DataFrame:
    return filters.filter_compound(_labor(spark, root), "score > 20 AND approved = 'Y' AND NOT transtype = 'TRAVEL'")


def filter_sql(spark: SparkSession, root: str) -> DataFrame:
    return filters.filter_sql(_feed(spark, root), "status", "IN ('APPR', 'WAPPR')")


def join_left(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction with its employee's name, null when unknown."""
    emp = table(spark, root, "employees").select("emp_id", "name")
    return join_frames(_labor(spark, root).select("labtransid", "emp_id"), emp, [("emp_id", "emp_id")], "left").select(
        "labtransid", "emp_id", "name"
    )


# Arithmetic and text.


def _quantities(spark, root):
    return _labor(spark, root).select("labtransid", "quantity", "lineno", "score", "regularhrs", "payrate")


def add(spark: SparkSession, root: str) -> DataFrame:
    df = _quantities(spark, root)
    return df.select("labtransid", numbers.add(*[numbers.as_number(df, c) for c in ("quantity", "lineno", "score")]).alias("total"))


def subtract(spark: SparkSession, root: str) -> DataFrame:
    df = _quantities(spark, root)
    return df.select(
        "labtransid", numbers.subtract(*[numbers.as_number(df, c) for c in ("quantity", "lineno", "score")]).alias("rest")
    )


def arithmetic_expression(spark: SparkSession, root: str) -> DataFrame:
    """A formula over text operands read as plain numbers: ``regularhrs * 2 + payrate``."""
    from specrail.plans.steps import apply_step

    df = _quantities(spark, root)
    step = {"op": "arithmetic", "expression": "regularhrs * 2 + payrate", "operands": ["regularhrs", "payrate"], "target": "value"}
    return apply_step(df, step, {}).select("labtransid", "regularhrs", "payrate", "value")


def _codes(spark, root):
    return _labor(spark, root).select("labtransid", "laborcode", "craft")


def lpad(spark: SparkSession, root: str) -> DataFrame:
    return _codes(spark, root).select("labtransid", text.lpad_cut("laborcode", 10, "x").alias("code"))


def substring(spark: SparkSession, root: str) -> DataFrame:
    return _codes(spark, root).select("labtransid", text.substring("craft", 2, 5).alias("craft_part"))


def trim(spark: SparkSession, root: str) -> DataFrame:
    return _codes(spark, root).select("labtransid", text.trim_spaces("laborcode").alias("code"))


def rtrim(spark: SparkSession, root: str) -> DataFrame:
    return _codes(spark, root).select("labtransid", text.rtrim_spaces("laborcode").alias("code"))


def ltrim(spark: SparkSession, root: str) -> DataFrame:
    return _codes(spark, root).select("labtransid", text.ltrim_spaces("laborcode").alias("code"))


def parse_timestamp(spark: SparkSession, root: str) -> DataFrame:
    return _feed(spark, root).select("wostatusid", "changedate", times.parse_wall_clock("changedate").alias("changed_at"))


def to_utc(spark: SparkSession, root: str) -> DataFrame:
    return _labor(spark, root).select(
        "labtransid", "startdate", times.to_utc(times.parse_wall_clock("startdate"), FEED_ZONE).alias("start_utc")
    )


# Whole jobs.


def etl_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the work-order extract description and read its partitioned target back."""
    spec = load_spec(os.path.join(SPEC_ROOT, "standard", "wo_spec.json"))
    out = fresh_dir(spark, "etl_job")
    run_job(spark, spec, root, out)
    back = spark.read.parquet(f"{out}/wo_std")
    return back.withColumn("extract_date", F.col("extract_date").cast("date"))


def mapping_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Conform the status feed by the rows of the column-mapping table."""
    frames = apply_mapping(spark, {"table": "column_mapping", "frame": "STATUSFEED"}, {"STATUSFEED": _feed(spark, root)}, root)
    return frames["STATUSFEED"]


# DuckDB statements of what the jobs above return (used by the tests).

PARQUET_SCAN_SQL = "SELECT * FROM wo_snapshot"
SOURCE_PROJECTION_SQL = "SELECT startdate, labtransid, laborcode FROM labor_txn"
TARGET_PROJECTION_SQL = "SELECT laborcode, labtransid, craft FROM labor_txn"
PARQUET_SINK_SQL = "SELECT * FROM labor_txn"
CSV_SINK_SQL = (
    "SELECT CAST(id AS VARCHAR) AS id, nullif(state, '') AS state, nullif(city, '') AS city, CAST(a AS VARCHAR) AS a, "
    "CAST(b AS VARCHAR) AS b, nullif(c, '') AS c, nullif(d, '') AS d, nullif(siteid, '') AS siteid FROM sites"
)
PARTITIONED_SINK_SQL = (
    "SELECT wonum, siteid, description, status, wopriority, parent, assetnum, location, customer_bkey, est_labor_hrs, "
    "est_mat_cost, actual_cost, reportdate, changedate, is_active, extract_date, worktype FROM wo_snapshot"
)
DYNAMIC_PARTITION_OVERWRITE_SQL = (
    "SELECT * FROM wo_status_feed WHERE orgid <> 'ORG_A' OR (orgid = 'ORG_A' AND status = 'APPR')"
)
RECORD_SIZED_SINK_SQL = "SELECT craft, count(*) AS rows, TRUE AS within_cap FROM labor_txn GROUP BY craft"
PARTITION_COLUMN_COPY_SQL = "SELECT *, state AS col_state, city AS col_city FROM sites"
RENAME_COLUMN_SQL = "SELECT labtransid, emp_id AS employee FROM labor_txn"
COPY_COLUMN_SQL = "SELECT wostatusid, changedate, changedate AS CHANGEDATE_LOCAL FROM wo_status_feed"
NULL_COLUMN_SQL = "SELECT wostatusid, CAST(NULL AS VARCHAR) AS SPARE_1 FROM wo_status_feed"
CONSTANT_COLUMN_SQL = (
    "SELECT labtransid, 'maximo' AS source_system, CAST('12.50' AS DECIMAL(10, 2)) AS standard_rate FROM labor_txn"
)
EXPRESSION_COLUMN_SQL = "SELECT wostatusid, memo, substring(memo, 2, 8) AS MEMO_SHORT FROM wo_status_feed"
FILTER_COMPARE_SQL = "SELECT * FROM labor_txn WHERE score > 20"
FILTER_COMPOUND_SQL = "SELECT * FROM labor_txn WHERE score > 20 AND approved = 'Y' AND NOT transtype = 'TRAVEL'"
FILTER_SQL_SQL = "SELECT * FROM wo_status_feed WHERE status IN ('APPR', 'WAPPR')"
JOIN_LEFT_SQL = "SELECT l.labtransid, l.emp_id, e.name FROM labor_txn l LEFT JOIN employees e ON l.emp_id = e.emp_id"
ADD_SQL = "SELECT labtransid, quantity + lineno + score AS total FROM labor_txn"
SUBTRACT_SQL = "SELECT labtransid, quantity - lineno - score AS rest FROM labor_txn"
ARITHMETIC_EXPRESSION_SQL = (
    f"SELECT labtransid, regularhrs, payrate, {sql.number('regularhrs')} * 2 + {sql.number('payrate')} AS value "
    "FROM labor_txn"
)
LPAD_SQL = "SELECT labtransid, lpad(laborcode, 10, 'x') AS code FROM labor_txn"
SUBSTRING_SQL = "SELECT labtransid, substring(craft, 2, 5) AS craft_part FROM labor_txn"
TRIM_SQL = "SELECT labtransid, trim(laborcode) AS code FROM labor_txn"
RTRIM_SQL = "SELECT labtransid, rtrim(laborcode) AS code FROM labor_txn"
LTRIM_SQL = "SELECT labtransid, ltrim(laborcode) AS code FROM labor_txn"
PARSE_TIMESTAMP_SQL = f"SELECT wostatusid, changedate, {sql.parse('changedate')} AS changed_at FROM wo_status_feed"
TO_UTC_SQL = f"SELECT labtransid, startdate, {sql.local_to('UTC', sql.parse('startdate'))} AS start_utc FROM labor_txn"
ETL_JOB_SQL = f"""
SELECT wonum, siteid, description, status, trim(wopriority) AS wopriority, parent, assetnum, location, customer_bkey,
       {sql.number('est_labor_hrs')} AS est_labor_hrs, {sql.number('est_mat_cost')} AS est_mat_cost, actual_cost,
       reportdate, changedate, is_active, {sql.local_to('UTC', sql.parse('reportdate'))} AS reported_utc,
       extract_date AS col_extract_date, worktype AS col_worktype, extract_date, worktype
FROM wo_snapshot WHERE siteid IS NOT NULL
"""
MAPPING_TABLE_JOB_SQL = f"""
SELECT changedate AS CHANGEDATE_LOCAL, substring(memo, 2, 8) AS MEMO_SHORT, CAST(NULL AS VARCHAR) AS SPARE_1,
       CAST(NULL AS VARCHAR) AS SPARE_2, CAST(NULL AS VARCHAR) AS SPARE_3,
       {sql.number('parent')} + {sql.number('wonum')} AS AMOUNT, wonum, siteid AS TARGET_SITEID, orgid AS "ORG CODE"
FROM wo_status_feed WHERE status = 'APPR'
"""
