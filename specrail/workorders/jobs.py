"""Description-driven jobs: the site load, the control table, a generic multi-source job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from specrail.plans.control import run_control_table
from specrail.plans.job import load_spec, run_job
from specrail.session import fresh_dir
from specrail.workorders import sqltext as sql
from specrail.workorders.tables import SPEC_ROOT, table


def site_partitioned_load(spark: SparkSession, root: str) -> DataFrame:
    """Run the site load description (state=/city= folders) and read the written data back."""
    spec = load_spec(os.path.join(SPEC_ROOT, "sites", "site_spec.json"))
    out = fresh_dir(spark, "site_partitioned_load")
    run_job(spark, spec, root, out)
    target = spec["targets"]["sites_std"]
    written = table(spark, root, "sites")
    types = spark.read.parquet(f"{out}/sites_std").schema
    schema = StructType([written.schema[f.name] if f.name in ("state", "city") else f for f in types])
    back = spark.read.schema(schema).parquet(f"{out}/sites_std")
    return back.select(*target["columns"])


def control_table_load(spark: SparkSession, root: str) -> DataFrame:
    """Run every active job of the control table, in order, and report what ran."""
    control = table(spark, root, "job_control")
    spec_home = os.path.dirname(SPEC_ROOT)
    report, _ = run_control_table(spark, control, spec_home, root, fresh_dir(spark, "control_table_load"))
    return report


REPORT_SCHEMA = StructType([StructField("target", StringType(), False), StructField("rows_written", LongType(), False)])


def spec_driven_job(spark: SparkSession, root: str) -> DataFrame:
    """A generic description with three sources, joins, a branch and two targets; rows written per target."""
    spec = load_spec(os.path.join(SPEC_ROOT, "standard", "labor_cost_spec.json"))
    written = run_job(spark, spec, root, fresh_dir(spark, "spec_driven_job"))
    return spark.createDataFrame(sorted(written.items()), REPORT_SCHEMA)


# DuckDB statements of what the jobs above return (used by the tests).

SITE_PARTITIONED_LOAD_SQL = f"""
SELECT id, a, b, c, d, siteid, a + b AS add_ab, a - b AS sub_ab, a + b * a AS hyb_ab,
       substring(c, 2, 5) AS c_substring, lpad(c, 10, 'x') AS c_lpad,
       {sql.local_to('UTC', sql.parse('d'))} AS d_utc, 'maximo' AS source_system,
       state AS col_state, city AS col_city, state, city
FROM sites
"""

CONTROL_TABLE_LOAD_SQL = """
SELECT s_no, grammar_name, notebook_name, CAST(row_number() OVER (ORDER BY s_no) AS INTEGER) AS run_order
FROM job_control WHERE is_active = 'Y'
"""

SPEC_DRIVEN_JOB_SQL = """
SELECT 'labor_cost' AS target, count(*) AS rows_written FROM labor_txn
UNION ALL
SELECT 'unknown_staff', count(*) FROM labor_txn l LEFT JOIN employees e ON l.emp_id = e.emp_id WHERE e.name IS NULL
"""
