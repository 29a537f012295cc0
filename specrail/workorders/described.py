"""Loads of successive extracts whose targets and load settings come from a job description."""

from __future__ import annotations

import datetime as dt
import os
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from specrail.loads.targets import quarantine_path
from specrail.plans.job import load_spec, run_job
from specrail.plans.loads import loaded_table, rows_after_batches
from specrail.session import fresh_dir
from specrail.sinks.batches import BATCH as BATCH_ID
from specrail.sinks.batches import read_batches
from specrail.workorders.snapshots import BATCH, snapshot
from specrail.workorders.sqltext import chosen_snapshot
from specrail.workorders.tables import SPEC_ROOT


def _description(name: str) -> dict[str, Any]:
    return load_spec(os.path.join(SPEC_ROOT, "loads", f"{name}.json"))


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """History of each customer's latest active work order: one run per extract, for the day before it."""
    spec, out = _description("customer_history"), fresh_dir(spark, "customer_history")
    for (day,) in sorted(snapshot(spark, root).select(BATCH).distinct().collect()):
        run_job(spark, spec, root, out, {"EXTRACT_DATE": day, "BUSINESS_DATE": day - dt.timedelta(days=1)})
    target = spec["targets"]["customer_history"]
    return loaded_table(spark, target["load"], f"{out}/{target['path']}")


def changes_by_condition(spark: SparkSession, root: str) -> DataFrame:
    """Append, for each extract, the active work orders that changed on the day before it."""
    spec, out = _description("work_order_changes"), fresh_dir(spark, "work_order_changes")
    for (day,) in sorted(snapshot(spark, root).select(BATCH).distinct().collect()):
        run_job(spark, spec, root, out, {"EXTRACT_DATE": day, "BUSINESS_DATE": day - dt.timedelta(days=1)})
    target = spec["targets"]["work_order_changes"]
    return loaded_table(spark, target["load"], f"{out}/{target['path']}")


def loads_audit(spark: SparkSession, root: str) -> DataFrame:
    """Load each extract into four targets of one description and report what every run did to each.

    Tables and quarantines keep their rows by batch, so each is counted once, after the last run.
    """
    spec, out = _description("work_order_loads"), fresh_dir(spark, "described_loads")
    extracts = sorted(snapshot(spark, root).groupBy(BATCH).count().collect())
    written = {day: run_job(spark, spec, root, out, {"EXTRACT_DATE": day}) for day, _ in extracts}
    report = []
    for name, target in spec["targets"].items():
        path, load = f"{out}/{target['path']}", target["load"]
        rejected = dict(read_batches(spark, quarantine_path(path)).groupBy(BATCH_ID).count().collect())
        # a full load leaves what it wrote
        after = {} if load["type"] == "FULL" else rows_after_batches(spark, load, path)
        for day, read in extracts:
            wrote = written[day][name]
            report.append((day, name, load["type"], read, rejected.get(str(day), 0), wrote, after.get(str(day), wrote)))
    columns = "extract_date date, target string, load_type string, rows_read long, rows_rejected long, rows_written long, rows_after long"
    return spark.createDataFrame(report, columns)


# DuckDB statement of what changes_by_condition returns (used by the tests).
_ACTIVE_THE_DAY_BEFORE = "is_active = 'Y' AND CAST(changedate AS DATE) = extract_date - 1"
CHANGES_BY_CONDITION_SQL = f"SELECT *, extract_date AS load_date FROM {chosen_snapshot(_ACTIVE_THE_DAY_BEFORE)}"
