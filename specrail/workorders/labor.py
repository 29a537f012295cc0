"""Jobs over labour transactions: column operators, costing, time zones and loads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specrail.functions.numbers import divide as divide_fold
from specrail.functions.numbers import multiply as multiply_fold
from specrail.functions.numbers import plain_number
from specrail.functions.text import trim_spaces
from specrail.functions.times import convert_zone, parse_wall_clock
from specrail.loads.facts import with_version
from specrail.operators.columns import cast_columns as cast_op
from specrail.operators.columns import parameter_column as parameter_op
from specrail.operators.columns import select_columns as select_op
from specrail.operators.columns import temporary_columns as temporary_op
from specrail.operators.joins import join_frames
from specrail.plans.job import apply_steps, load_spec, run_job
from specrail.session import fresh_dir
from specrail.sinks.writers import write_target
from specrail.workorders import sqltext as sql
from specrail.workorders.snapshots import scd2_result
from specrail.workorders.tables import FEED_ZONE, SPEC_ROOT, WO_KEY, table


def labor_columns(spark: SparkSession, root: str) -> DataFrame:
    """Labour transactions cut to id, work order, hours and rate, in that order."""
    return select_op(table(spark, root, "labor_txn"), ["labtransid", "wonum", "regularhrs", "payrate"])


def labor_cost(spark: SparkSession, root: str) -> DataFrame:
    """Cost of each transaction: text hours times text rate, null unless both are plain numbers."""
    labor = table(spark, root, "labor_txn")
    cost = multiply_fold(plain_number("regularhrs"), plain_number("payrate"))
    return labor.select("labtransid", "regularhrs", "payrate", cost.cast("double").alias("labor_cost"))


def quantity_ratio(spark: SparkSession, root: str) -> DataFrame:
    """``(quantity / lineno) / score`` by true division; a zero or null divisor gives null."""
    labor = table(spark, root, "labor_txn")
    ratio = divide_fold(F.col("quantity"), F.col("lineno"), F.col("score"))
    return labor.select("labtransid", "quantity", "lineno", "score", ratio.cast("double").alias("ratio"))


def start_in_kolkata(spark: SparkSession, root: str, zone: str = "Asia/Kolkata") -> DataFrame:
    """Start times moved from the New York wall clock to another zone's wall clock."""
    labor = table(spark, root, "labor_txn")
    shifted = convert_zone(parse_wall_clock("startdate"), FEED_ZONE, zone)
    return labor.select("labtransid", "startdate", shifted.alias("start_kolkata"))


def typed_labor(spark: SparkSession, root: str) -> DataFrame:
    """Text columns cast to their types; values that do not convert become null."""
    labor = table(spark, root, "labor_txn").select("labtransid", "regularhrs", "payrate", "lineno", "approved")
    return cast_op(
        labor,
        {"regularhrs": "double", "payrate": "decimal(10,2)", "lineno": "string", "approved": "string"},
    )


def stamped_labor(
    spark: SparkSession, root: str, batch_id: str = "B20241204", business_date: str = "2024-12-04"
) -> DataFrame:
    """Transactions stamped with the run's batch id and business date."""
    params = {"batch_id": batch_id, "business_date": business_date}
    labor = table(spark, root, "labor_txn").select("labtransid")
    out = parameter_op(labor, "batch_id", params, "batch_id", "string")
    return parameter_op(out, "business_date", params, "business_date", "date")


def shift_flags(spark: SparkSession, root: str) -> DataFrame:
    """Cost and long-shift flag from intermediates (hours, rate) that are dropped afterwards."""
    labor = table(spark, root, "labor_txn")
    out = temporary_op(
        labor,
        [("hrs", plain_number("regularhrs")), ("rate", plain_number("payrate"))],
        [("labor_cost", F.col("hrs") * F.col("rate")), ("long_shift", F.col("hrs") > F.lit(8))],
    )
    return out.select("labtransid", F.col("labor_cost").cast("double"), "long_shift")


# Three steps in list order; their order numbers make them run as (c), (b), (a).
ORDERED_STEPS = [
    {"frame": "labor", "op": "substring", "source": "laborcode", "position": 1, "length": 4, "target": "code_sub"},
    {"order": 2, "frame": "labor", "op": "trim", "source": "laborcode", "target": "code_trim"},
    {"order": 1, "frame": "labor", "op": "lpad", "source": "laborcode", "length": 10, "pad": "x"},
]


def ordered_labor_codes(spark: SparkSession, root: str) -> DataFrame:
    """Numbered steps applied in ascending order, unnumbered last; later steps see earlier results."""
    frames = apply_steps({"labor": table(spark, root, "labor_txn")}, ORDERED_STEPS, {})
    return frames["labor"].select("labtransid", "laborcode", "code_trim", "code_sub")


def labor_standard_load(spark: SparkSession, root: str) -> DataFrame:
    """Run the labour load description and read its Parquet target back."""
    spec = load_spec(os.path.join(SPEC_ROOT, "standard", "labor_spec.json"))
    out = fresh_dir(spark, "labor_standard_load")
    run_job(spark, spec, root, out)
    cols = spec["targets"]["labor_std"]["columns"]
    return spark.read.parquet(f"{out}/labor_std").select(*cols)


def labor_cost_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction costed, with the employee's name and department (null when unknown)."""
    labor = table(spark, root, "labor_txn").select(
        "labtransid",
        "wonum",
        "emp_id",
        trim_spaces("laborcode").alias("laborcode_clean"),
        multiply_fold(plain_number("regularhrs"), plain_number("payrate")).cast("double").alias("labor_cost"),
    )
    emp = table(spark, root, "employees").select("emp_id", "name", "emp_dept_id")
    dept = table(spark, root, "departments").select("dept_id", "dept_name")
    with_emp = join_frames(labor, emp, [("emp_id", "emp_id")], "left")
    with_dept = join_frames(with_emp, dept, [("emp_dept_id", "dept_id")], "left")
    return with_dept.select("labtransid", "wonum", "emp_id", "laborcode_clean", "labor_cost", "name", "dept_name")


def fact_load(spark: SparkSession, root: str) -> DataFrame:
    """Transactions as a fact table: costed, with the key of the work-order version valid when the work began.

    The type 2 history of the work orders is loaded first; facts are written beside it and read back.
    """
    out = fresh_dir(spark, "labor_facts")
    history = scd2_result(spark, root, f"{out}/work_orders")
    facts = table(spark, root, "labor_txn").select(
        "labtransid", *WO_KEY, "emp_id", parse_wall_clock("startdate").alias("started_at"),
        plain_number("regularhrs").alias("hours"),
        multiply_fold(plain_number("regularhrs"), plain_number("payrate")).alias("labor_cost"),
    )
    keyed = with_version(facts, history, WO_KEY, "started_at").select(
        "labtransid", F.col("sk").alias("work_order_sk"), F.col("valid_from").alias("version_from"),
        *[c for c in facts.columns if c != "labtransid"],
    )
    write_target(keyed, "parquet", f"{out}/facts")
    return spark.read.schema(keyed.schema).parquet(f"{out}/facts")


def work_order_files(spark: SparkSession, root: str, max_files: int = 16) -> DataFrame:
    """Write transactions so each work order lands in one file, then count files per work order."""
    out = fresh_dir(spark, "labor_by_wonum")
    write_target(table(spark, root, "labor_txn"), "parquet", out, hash_columns=["wonum"], num_files=max_files)
    back = spark.read.parquet(out).withColumn("_file", F.col("_metadata.file_path"))
    return back.groupBy("wonum").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("_file").alias("files")
    )


# DuckDB statements of what the jobs above return (used by the tests).

LABOR_COLUMNS_SQL = "SELECT labtransid, wonum, regularhrs, payrate FROM labor_txn"

LABOR_COST_SQL = f"""
SELECT labtransid, regularhrs, payrate, {sql.number('regularhrs')} * {sql.number('payrate')} AS labor_cost
FROM labor_txn
"""

QUANTITY_RATIO_SQL = """
SELECT labtransid, quantity, lineno, score,
       CAST(quantity AS DOUBLE) / NULLIF(lineno, 0) / NULLIF(score, 0) AS ratio
FROM labor_txn
"""

START_IN_KOLKATA_SQL = f"""
SELECT labtransid, startdate, {sql.local_to('Asia/Kolkata', sql.parse('startdate'))} AS start_kolkata
FROM labor_txn
"""

TYPED_LABOR_SQL = f"""
SELECT labtransid, {sql.number('regularhrs')} AS regularhrs,
       CASE WHEN {sql.is_number('payrate')} THEN CAST(trim(payrate) AS DECIMAL(10, 2)) END AS payrate,
       CAST(lineno AS VARCHAR) AS lineno, approved
FROM labor_txn
"""

STAMPED_LABOR_SQL = "SELECT labtransid, 'B20241204' AS batch_id, DATE '2024-12-04' AS business_date FROM labor_txn"

SHIFT_FLAGS_SQL = f"""
SELECT labtransid, {sql.number('regularhrs')} * {sql.number('payrate')} AS labor_cost,
       {sql.number('regularhrs')} > 8 AS long_shift
FROM labor_txn
"""

ORDERED_LABOR_CODES_SQL = """
SELECT labtransid, lpad(laborcode, 10, 'x') AS laborcode, trim(lpad(laborcode, 10, 'x')) AS code_trim,
       substring(lpad(laborcode, 10, 'x'), 1, 4) AS code_sub
FROM labor_txn
"""

LABOR_STANDARD_LOAD_SQL = f"""
SELECT labtransid, laborcode, quantity, lineno, craft, startdate, score, approved,
       quantity + lineno AS col_add, quantity - lineno AS col_sub, quantity + lineno * quantity AS col_hyb,
       substring(craft, 2, 5) AS col_substring, lpad(laborcode, 10, 'x') AS col_lpad,
       trim(laborcode) AS col_trim, rtrim(laborcode) AS col_rtrim, ltrim(laborcode) AS col_ltrim,
       {sql.local_to('UTC', sql.parse('startdate'))} AS col_dateconversion,
       emp_id AS emp_id_renamed, transtype AS transtype_renamed, 'maximo' AS col_constantcopy
FROM labor_txn
WHERE score > 20 AND approved = 'Y'
"""

LABOR_COST_ENRICH_SQL = f"""
SELECT l.labtransid, l.wonum, l.emp_id, trim(l.laborcode) AS laborcode_clean,
       {sql.number('l.regularhrs')} * {sql.number('l.payrate')} AS labor_cost, e.name, d.dept_name
FROM labor_txn l
LEFT JOIN employees e ON l.emp_id = e.emp_id
LEFT JOIN departments d ON e.emp_dept_id = d.dept_id
"""

WORK_ORDER_FILES_SQL = "SELECT wonum, count(*) AS rows, CAST(1 AS BIGINT) AS files FROM labor_txn GROUP BY wonum"
