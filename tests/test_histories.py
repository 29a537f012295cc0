"""The stored histories of the work-order extracts against a plain replay of the extracts."""

import datetime as dt
from collections import defaultdict

import pytest

from specrail.workorders import described, snapshots, status_feed
from specrail.workorders.snapshots import TRACKED, snapshot
from specrail.workorders.tables import TABLES, table


def replay(rows, key, tracked, keep=lambda row, day: True, without=None):
    """Versions {(key, valid_from): (tracked values, changedate, valid_to)} from loading one extract after another."""
    days = defaultdict(lambda: defaultdict(set))
    for r in rows:
        day = r["extract_date"]
        if day != without and keep(r, day) and all(r[k] is not None for k in key):
            days[day][tuple(r[k] for k in key)].add(r)
    versions = defaultdict(list)
    for day in sorted(days):
        for k, found in days[day].items():
            latest = max(r["changedate"] for r in found)
            best = [r for r in found if r["changedate"] == latest]
            values = tuple(best[0][c] for c in tracked)
            if len(best) == 1 and (not versions[k] or versions[k][-1][1] != values):
                versions[k].append((dt.datetime(day.year, day.month, day.day), values, latest))
    out = {}
    for k, v in versions.items():
        for (start, values, changed), end in zip(v, [x[0] for x in v[1:]] + [None]):
            out[k, start] = (values, changed, end)
    return out


def as_versions(history, key, tracked):
    rows = history.collect()
    got = {
        (tuple(r[k] for k in key), r["valid_from"]): (tuple(r[c] for c in tracked), r["changedate"], r["valid_to"])
        for r in rows
    }
    assert len(got) == len(rows) == len({r[0] for r in rows})
    assert all(r["is_current"] == (r["valid_to"] is None) for r in rows)
    return got


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_history_with_and_without_an_extract(spark, request, tables):
    root = request.getfixturevalue(tables)
    rows, key = snapshot(spark, root).collect(), ("wonum", "siteid")
    full = snapshots.scd2_result(spark, root)
    assert as_versions(full, key, TRACKED) == replay(rows, key, TRACKED)
    less = snapshots.history_without_extract(spark, root)
    assert as_versions(less, key, TRACKED) == replay(rows, key, TRACKED, without=dt.date(2024, 12, 3))
    assert less.columns == full.columns


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_described_customer_history(spark, request, tables):
    root = request.getfixturevalue(tables)

    def active_the_day_before(row, day):
        return row["is_active"] == "Y" and row["changedate"].date() == day - dt.timedelta(days=1)

    key, tracked = ("customer_bkey",), ("wonum", "siteid", "status")
    got = as_versions(described.customer_history(spark, root), key, tracked)
    assert got == replay(snapshot(spark, root).collect(), key, tracked, active_the_day_before)


def test_described_loads_report_what_they_did(spark, small_tables):
    report = described.loads_audit(spark, small_tables).collect()
    last = {r["target"]: r for r in report if r["extract_date"] == dt.date(2024, 12, 6)}
    rows = snapshot(spark, small_tables).collect()
    versions = replay(rows, ("wonum", "siteid"), TRACKED)
    assert last["wo_scd2"]["rows_after"] == len(versions)
    assert last["wo_scd2"]["rows_written"] == sum(start == dt.datetime(2024, 12, 6) for _, start in versions)
    assert last["wo_scd1"]["rows_after"] == len({k for k, _ in versions})
    assert last["wo_full"]["rows_after"] == last["wo_full"]["rows_written"] == last["wo_scd1"]["rows_written"]
    assert len(report) == 24 and sum(r["rows_read"] for r in report if r["target"] == "wo_delta") == len(rows)
    assert len({(r["extract_date"], r["rows_rejected"]) for r in report}) == 6


def test_surrogate_keys_follow_the_extracts(spark, small_tables):
    first = {}
    for r in snapshot(spark, small_tables).collect():
        if r["siteid"] is not None:
            key = (r["wonum"], r["siteid"])
            first[key] = min(first.get(key, r["extract_date"]), r["extract_date"])
    rows = sorted(snapshots.surrogate_keys(spark, small_tables).collect(), key=lambda r: r["sk"])
    assert {(r["wonum"], r["siteid"]): r["first_extract_date"] for r in rows} == first
    days = [r["first_extract_date"] for r in rows]
    assert len({r["sk"] for r in rows}) == len(rows) and days == sorted(days)


def test_column_profiles_count_every_column(spark, odd_tables):
    profile = {(r["table_name"], r["column_name"]): r for r in status_feed.column_profiles(spark, odd_tables).collect()}
    assert len(profile) == sum(len(table(spark, odd_tables, name).columns) for name in TABLES)
    for name in ("labor_txn", "employees"):
        frame = table(spark, odd_tables, name)
        rows = frame.collect()
        for column in frame.columns:
            got, values = profile[name, column.lower()], [r[column] for r in rows if r[column] is not None]
            assert (got["rows"], got["nulls"]) == (len(rows), len(rows) - len(values))
            assert got["distinct_values"] == len(set(values))
            assert (got["number_texts"] is None) == (dict(frame.dtypes)[column] != "string")
