"""Physical-plan checks: pushdown, pruning, partial aggregation, and no Python in the core jobs."""

import os

import pytest

from specrail.plans.job import apply_steps, load_spec, prepare_target, read_sources
from specrail.workorders import labor, snapshots, staff, status_feed
from specrail.workorders.tables import SPEC_ROOT


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_spec_filters_and_columns_reach_the_scan(spark, small_tables):
    spec = load_spec(os.path.join(SPEC_ROOT, "standard", "labor_spec.json"))
    frames = apply_steps(read_sources(spark, spec, small_tables), spec["steps"], {})
    text = plan(prepare_target(frames["labor"], spec["targets"]["labor_std"]))
    assert "GreaterThan(score,20)" in text and "EqualTo(approved,Y)" in text
    assert "regularhrs" not in text.split("ReadSchema")[1].split("\n")[0]


def test_projection_prunes_the_read_schema(spark, small_tables):
    text = plan(labor.labor_columns(spark, small_tables))
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema == "struct<labtransid:bigint,wonum:string,regularhrs:string,payrate:string>"


def test_latest_status_combines_on_the_map_side(spark, small_tables):
    text = plan(status_feed.current_status(spark, small_tables))
    assert "partial_max" in text


@pytest.mark.parametrize(
    "job",
    [
        labor.labor_cost,
        labor.start_in_kolkata,
        labor.typed_labor,
        status_feed.current_status,
        status_feed.deduplicated_feed,
        status_feed.arrival_lag_quantiles,
        status_feed.distinct_work_orders_by_site,
        snapshots.change_labels,
        snapshots.quarantine_extracts,
        staff.paid_above_standard,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_evaluation(spark, small_tables, job):
    text = plan(job(spark, small_tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_inequality_join_keeps_an_equi_join(spark, small_tables):
    text = plan(staff.paid_above_standard(spark, small_tables))
    assert "NestedLoop" not in text and "CartesianProduct" not in text
