"""Each work-order job against its DuckDB statement, on the small tables and on the odd ones."""

import pytest

from specrail.workorders import described, jobs, labor, single_steps, snapshots, staff, status_feed, timelines
from tests.compare import diff

CASES = [
    (labor.labor_columns, labor.LABOR_COLUMNS_SQL),
    (labor.labor_cost, labor.LABOR_COST_SQL),
    (labor.quantity_ratio, labor.QUANTITY_RATIO_SQL),
    (labor.start_in_kolkata, labor.START_IN_KOLKATA_SQL),
    (labor.typed_labor, labor.TYPED_LABOR_SQL),
    (labor.stamped_labor, labor.STAMPED_LABOR_SQL),
    (labor.shift_flags, labor.SHIFT_FLAGS_SQL),
    (labor.ordered_labor_codes, labor.ORDERED_LABOR_CODES_SQL),
    (labor.labor_standard_load, labor.LABOR_STANDARD_LOAD_SQL),
    (labor.labor_cost_enrich, labor.LABOR_COST_ENRICH_SQL),
    (labor.work_order_files, labor.WORK_ORDER_FILES_SQL),
    (status_feed.feed_without_notes, status_feed.FEED_WITHOUT_NOTES_SQL),
    (status_feed.renamed_feed, status_feed.RENAMED_FEED_SQL),
    (status_feed.memo_tails, status_feed.MEMO_TAILS_SQL),
    (status_feed.quarantine_feed, status_feed.QUARANTINE_FEED_SQL),
    (status_feed.deduplicated_feed, status_feed.DEDUPLICATED_FEED_SQL),
    (status_feed.current_status, status_feed.CURRENT_STATUS_SQL),
    (status_feed.late_changes, status_feed.LATE_CHANGES_SQL),
    (status_feed.site_activity, status_feed.SITE_ACTIVITY_SQL),
    (status_feed.land_by_site, status_feed.LAND_BY_SITE_SQL),
    (status_feed.fan_out, status_feed.FAN_OUT_SQL),
    (status_feed.utc_load, status_feed.UTC_LOAD_SQL),
    (status_feed.enriched_feed, status_feed.ENRICHED_FEED_SQL),
    (status_feed.eight_files, status_feed.EIGHT_FILES_SQL),
    (status_feed.csv_export, status_feed.CSV_EXPORT_SQL),
    (status_feed.replace_then_append, status_feed.REPLACE_THEN_APPEND_SQL),
    (status_feed.first_page, status_feed.FIRST_PAGE_SQL),
    (status_feed.table_sizes, status_feed.TABLE_SIZES_SQL),
    (snapshots.change_times_as_text, snapshots.CHANGE_TIMES_AS_TEXT_SQL),
    (snapshots.full_load_result, snapshots.FULL_LOAD_SQL),
    (snapshots.scd1_result, snapshots.CURRENT_STATE_SQL),
    (snapshots.change_labels, snapshots.CHANGE_LABELS_SQL),
    (snapshots.incremental_by_checksum, snapshots.INCREMENTAL_BY_CHECKSUM_SQL),
    (snapshots.incremental_by_condition, snapshots.INCREMENTAL_BY_CONDITION_SQL),
    (snapshots.quarantine_extracts, snapshots.QUARANTINE_EXTRACTS_SQL),
    (staff.transactions_with_employee, staff.TRANSACTIONS_WITH_EMPLOYEE_SQL),
    (staff.employees_and_departments, staff.EMPLOYEES_AND_DEPARTMENTS_SQL),
    (staff.departments_with_matching_staff, staff.DEPARTMENTS_WITH_MATCHING_STAFF_SQL),
    (staff.employees_with_bookings, staff.EMPLOYEES_WITH_BOOKINGS_SQL),
    (staff.transactions_of_unknown_staff, staff.TRANSACTIONS_OF_UNKNOWN_STAFF_SQL),
    (staff.paid_above_standard, staff.PAID_ABOVE_STANDARD_SQL),
    (staff.employee_department_load, staff.EMPLOYEE_DEPARTMENT_LOAD_SQL),
    (jobs.site_partitioned_load, jobs.SITE_PARTITIONED_LOAD_SQL),
    (jobs.control_table_load, jobs.CONTROL_TABLE_LOAD_SQL),
    (jobs.spec_driven_job, jobs.SPEC_DRIVEN_JOB_SQL),
    (snapshots.top_parents, snapshots.TOP_PARENTS_SQL),
    (snapshots.subtree_costs, snapshots.SUBTREE_COSTS_SQL),
    (single_steps.parquet_scan, single_steps.PARQUET_SCAN_SQL),
    (single_steps.source_projection, single_steps.SOURCE_PROJECTION_SQL),
    (single_steps.target_projection, single_steps.TARGET_PROJECTION_SQL),
    (single_steps.parquet_sink, single_steps.PARQUET_SINK_SQL),
    (single_steps.csv_sink, single_steps.CSV_SINK_SQL),
    (single_steps.partitioned_sink, single_steps.PARTITIONED_SINK_SQL),
    (single_steps.dynamic_partition_overwrite, single_steps.DYNAMIC_PARTITION_OVERWRITE_SQL),
    (single_steps.record_sized_sink, single_steps.RECORD_SIZED_SINK_SQL),
    (single_steps.partition_column_copy, single_steps.PARTITION_COLUMN_COPY_SQL),
    (single_steps.rename_column, single_steps.RENAME_COLUMN_SQL),
    (single_steps.copy_column, single_steps.COPY_COLUMN_SQL),
    (single_steps.null_column, single_steps.NULL_COLUMN_SQL),
    (single_steps.constant_column, single_steps.CONSTANT_COLUMN_SQL),
    (single_steps.expression_column, single_steps.EXPRESSION_COLUMN_SQL),
    (single_steps.filter_compare, single_steps.FILTER_COMPARE_SQL),
    (single_steps.filter_compound, single_steps.FILTER_COMPOUND_SQL),
    (single_steps.filter_sql, single_steps.FILTER_SQL_SQL),
    (single_steps.join_left, single_steps.JOIN_LEFT_SQL),
    (single_steps.add, single_steps.ADD_SQL),
    (single_steps.subtract, single_steps.SUBTRACT_SQL),
    (single_steps.arithmetic_expression, single_steps.ARITHMETIC_EXPRESSION_SQL),
    (single_steps.lpad, single_steps.LPAD_SQL),
    (single_steps.substring, single_steps.SUBSTRING_SQL),
    (single_steps.trim, single_steps.TRIM_SQL),
    (single_steps.rtrim, single_steps.RTRIM_SQL),
    (single_steps.ltrim, single_steps.LTRIM_SQL),
    (single_steps.parse_timestamp, single_steps.PARSE_TIMESTAMP_SQL),
    (single_steps.to_utc, single_steps.TO_UTC_SQL),
    (single_steps.etl_job, single_steps.ETL_JOB_SQL),
    (single_steps.mapping_table_job, single_steps.MAPPING_TABLE_JOB_SQL),
    (timelines.status_durations, timelines.STATUS_DURATIONS_SQL),
    (timelines.status_at_work, timelines.STATUS_AT_WORK_SQL),
    (timelines.source_reconciliation, timelines.SOURCE_RECONCILIATION_SQL),
    (timelines.site_changes_during_work, timelines.SITE_CHANGES_DURING_WORK_SQL),
    (timelines.change_bursts, timelines.CHANGE_BURSTS_SQL),
    (timelines.backlog_by_day, timelines.BACKLOG_BY_DAY_SQL),
    (described.changes_by_condition, described.CHANGES_BY_CONDITION_SQL),
    (snapshots.extract_differences, snapshots.EXTRACT_DIFFERENCES_SQL),
    (status_feed.site_samples, status_feed.SITE_SAMPLES_SQL),
    (status_feed.heavy_work_orders, status_feed.HEAVY_WORK_ORDERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_job_matches_sql(spark, request, tables, job, sql):
    root = request.getfixturevalue(tables)
    assert diff(job(spark, root), sql, root) is None


def test_hierarchy_jobs_agree(spark, small_tables):
    tops = {(r["wonum"], r["siteid"]): r for r in snapshots.top_parents(spark, small_tables).collect()}
    costs = {(r["wonum"], r["siteid"]): r for r in snapshots.subtree_costs(spark, small_tables).collect()}
    state = snapshots.current_state(snapshots.snapshot(spark, small_tables))
    assert set(tops) == set(costs) == {(r["wonum"], r["siteid"]) for r in state.collect()}
    roots = [k for k, r in tops.items() if r["depth"] == 0]
    assert all(tops[k]["root_wonum"] == k[0] for k in roots)
    assert sum(costs[k]["descendants"] + 1 for k in roots) == sum(1 for r in tops.values() if r["root_wonum"] is not None)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_approximate_jobs_are_close(spark, request, tables):
    from pyspark.sql import functions as F

    small_tables = request.getfixturevalue(tables)
    feed = status_feed.feed(spark, small_tables)
    exact = dict(
        feed.groupBy(F.upper(F.trim("siteid")).alias("s")).agg(F.countDistinct("wonum")).collect()
    )
    approx = dict(status_feed.distinct_work_orders_by_site(spark, small_tables).collect())
    assert set(exact) == set(approx)
    for site, n in exact.items():
        assert approx[site] == n if n < 100 else abs(approx[site] - n) <= 0.05 * n
    q = status_feed.arrival_lag_quantiles(spark, small_tables).collect()
    assert all(r["p50"] <= r["p90"] <= r["p99"] for r in q)


def test_hierarchy_report_adds_up(spark, small_tables):
    report = snapshots.hierarchy_report(spark, small_tables).collect()
    tops = snapshots.top_parents(spark, small_tables).collect()
    assert sum(r["work_orders"] for r in report) == len(tops)
    assert sum(r["roots"] for r in report) == sum(1 for r in tops if r["depth"] == 0)
    assert all(r["on_cycle"] <= r["unrooted"] for r in report)


def test_landing_by_site_twice_gives_the_same_rows(spark, odd_tables):
    from collections import Counter

    from specrail.session import fresh_dir

    out = fresh_dir(spark, "t_land_twice")
    first = Counter(tuple(r) for r in status_feed.land_by_site(spark, odd_tables, out).collect())
    second = Counter(tuple(r) for r in status_feed.land_by_site(spark, odd_tables, out).collect())
    assert first == second and sum(first.values()) == status_feed.feed(spark, odd_tables).count()


def test_lag_quantile_ranks_are_within_one_percent(spark, small_tables):
    import bisect

    from pyspark.sql import functions as F

    lags = status_feed.arrival_lags(spark, small_tables).select(
        "site_code", (F.col("lag_us") / F.lit(1_000_000.0)).alias("lag")
    )
    by_site = {}
    for r in lags.collect():
        by_site.setdefault(r["site_code"], []).append(r["lag"])
    for r in status_feed.arrival_lag_quantiles(spark, small_tables).collect():
        values = sorted(by_site[r["site_code"]])
        assert r["rows"] == len(values)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            lo = bisect.bisect_left(values, r[name])
            hi = bisect.bisect_right(values, r[name])
            target = q * len(values)
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1
