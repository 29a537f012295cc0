"""Running the jobs listed in a control table.

A control row names a job description by folder (``grammar_path``) and file
(``grammar_name``). A row is active only when ``is_active`` is exactly ``Y``.
Active jobs run one after another by ascending serial number. All of their
descriptions are loaded and checked first, so an invalid one stops the run,
naming the job, before any job writes.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from specrail.plans.job import load_spec, run_job, validate_spec

REPORT_SCHEMA = StructType(
    [
        StructField("s_no", IntegerType(), False),
        StructField("grammar_name", StringType(), True),
        StructField("notebook_name", StringType(), True),
        StructField("run_order", IntegerType(), False),
    ]
)


def active_jobs(control: DataFrame) -> list[dict[str, Any]]:
    """Active control rows in run order (the control table is a short list of jobs)."""
    rows = control.filter(F.col("is_active") == F.lit("Y")).orderBy("s_no").collect()
    return [r.asDict() for r in rows]


def spec_file(spec_root: str, grammar_path: str, grammar_name: str) -> str:
    """Where a control row's description lives under ``spec_root``."""
    return os.path.join(spec_root, grammar_path.strip("/"), grammar_name)


def run_control_table(
    spark: SparkSession,
    control: DataFrame,
    spec_root: str,
    input_root: str,
    output_root: str,
    params: Mapping[str, Any] | None = None,
) -> tuple[DataFrame, dict[str, dict[str, int]]]:
    """Run every active job; return the run report and rows written per job and target."""
    jobs = active_jobs(control)
    specs = []
    for job in jobs:
        path = spec_file(spec_root, job["grammar_path"], job["grammar_name"])
        try:
            spec = load_spec(path)
            validate_spec(spec)
        except (OSError, ValueError) as exc:
            raise ValueError(f"job {job['notebook_name']} (control row {job['s_no']}): invalid spec {path}: {exc}")
        specs.append(spec)
    report, written = [], {}
    for order, (job, spec) in enumerate(zip(jobs, specs), start=1):
        out = f"{output_root.rstrip('/')}/{job['notebook_name']}"
        written[job["notebook_name"]] = run_job(spark, spec, input_root, out, params)
        report.append((job["s_no"], job["grammar_name"], job["notebook_name"], order))
    return spark.createDataFrame(report, REPORT_SCHEMA), written
