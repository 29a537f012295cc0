import datetime as dt

import pytest

from specrail.loads.batches import batches_by
from specrail.loads.targets import scd1_load
from specrail.operators.dedup import first_delivery
from specrail.session import fresh_dir
from specrail.streaming import jobs
from specrail.workorders.status_feed import latest_status

SCHEMA = (
    "wostatusid long, wonum string, siteid string, status string, changedate string, changeby string, "
    "memo string, parent string, orgid string, loaded_at timestamp_ntz"
)


def row(i, wo, status, changed, loaded, memo="m"):
    return (i, wo, " s1 ", status, changed, "u", memo, None, "O", loaded)


def t(day, hour=0):
    return dt.datetime(2024, 3, day, hour)


FILES = [
    [row(1, "W1", "APPR", "01-03-2024 10:00:00", t(1)), row(1, "W1", "APPR", "01-03-2024 10:00:00", t(1)),
     row(2, "W1", "INPRG", "01-03-2024 11:00:00", t(1, 1)), row(3, "W2", "appr", "bad", t(1, 2))],
    [row(4, "W2", "COMP", "02-03-2024 09:00:00", t(2), "x"), row(4, "W2", "COMP", "02-03-2024 09:00:00", t(2), "y"),
     row(1, "W1", "APPR", "01-03-2024 10:00:00", t(2, 1))],  # conflicting first deliveries of 4; 1 re-delivered
    [row(5, "W1", "CLOSE", "28-02-2024 09:00:00", t(3)), row(6, "W1", "COMP", "01-03-2024 11:00:00", t(3, 1))],
]


def land(spark, folder, files):
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/arrival-{i:03d}")


def run_in_two_parts(spark, run):
    folder = fresh_dir(spark, "t_landing")
    land(spark, folder, FILES[:2])
    run(f"{folder}/*")
    spark.createDataFrame(FILES[2], SCHEMA).coalesce(1).write.parquet(f"{folder}/arrival-002")
    run(f"{folder}/*")
    run(f"{folder}/*")  # nothing new: no change


@pytest.fixture
def tables(spark):
    """A schema, a target and a checkpoint for one stream."""
    return spark.createDataFrame([], SCHEMA).schema, fresh_dir(spark, "t_stream"), fresh_dir(spark, "t_stream_ck")


def test_dedup_stream_keeps_first_deliveries(spark, tables):
    schema, target, ck = tables
    run_in_two_parts(spark, lambda src: jobs.current_status_stream(spark, src, schema, target, ck))
    got = sorted((r["wostatusid"], r["loaded_at"]) for r in jobs.first_deliveries(spark, target).collect())
    assert got == [(1, t(1)), (2, t(1, 1)), (3, t(1, 2)), (5, t(3)), (6, t(3, 1))]
    # 5 is later in arrival but earlier in change time; 6 ties with 2 on time and wins on id
    assert [tuple(r) for r in jobs.current_status(spark, target).collect()] == [("W1", "S1", "COMP", dt.datetime(2024, 3, 1, 11), 6)]


@pytest.mark.parametrize("backwards", [False, True])
def test_stream_equals_the_batch_job_whatever_the_files(spark, tables, backwards):
    schema, target, ck = tables
    late = [row(2, "W1", "INPRG", "01-03-2024 11:00:00", dt.datetime(2026, 3, 1)), row(7, "W3", "APPR", "01-03-2024 11:00:00", None)]
    overlapping = [row(5, "W1", "CLOSE", "28-02-2024 09:00:00", t(2, 5)), row(6, "W1", "COMP", "01-03-2024 11:00:00", t(3, 1), "other")]
    files = [*FILES, overlapping, late]
    folder = fresh_dir(spark, "t_landing")
    land(spark, folder, files[::-1] if backwards else files)
    jobs.current_status_stream(spark, f"{folder}/*", schema, target, ck, files_per_trigger=1)
    whole = first_delivery(spark.createDataFrame([r for f in files for r in f], SCHEMA), ["wostatusid"], "loaded_at")
    latest = latest_status(jobs._usable_changes(whole))
    assert sorted(map(str, jobs.current_status(spark, target).collect())) == sorted(map(str, latest.collect()))
    hours = fresh_dir(spark, "t_hours")
    jobs.hourly_counts_stream(spark, f"{folder}/*", schema, hours, f"{ck}-hours", files_per_trigger=1)
    jobs.hourly_counts_stream(spark, f"{folder}/*", schema, target, f"{ck}-again")  # another checkpoint: all once more
    at_once = fresh_dir(spark, "t_once")
    jobs.hourly_counts_stream(spark, f"{folder}/*", schema, at_once, f"{ck}-once")
    assert sorted(map(str, jobs.hourly_counts(spark, hours).collect())) == sorted(map(str, jobs.hourly_counts(spark, at_once).collect()))
    assert sorted(map(str, jobs.first_deliveries(spark, target).collect())) == sorted(map(str, whole.collect()))


def test_a_new_checkpoint_adds_its_rows_to_an_old_target(spark, tables):
    schema, target, ck = tables
    for i, rows in enumerate(FILES):
        folder = fresh_dir(spark, "t_landing")
        land(spark, folder, [rows])
        jobs.dedup_stream(spark, f"{folder}/*", schema, target, f"{ck}-{i}")
    assert jobs.first_deliveries(spark, target).count() == 5


def test_hourly_counts_are_corrected_after_they_were_emitted(spark, tables):
    schema, target, ck = tables
    run_in_two_parts(spark, lambda src: jobs.hourly_counts_stream(spark, src, schema, target, ck, lateness_hours=0))
    counts = {(r["hour_start"], r["status"]): r["changes"] for r in jobs.hourly_counts(spark, target).collect()}
    first, second, early = dt.datetime(2024, 3, 1, 15), dt.datetime(2024, 3, 1, 16), dt.datetime(2024, 2, 28, 14)
    assert counts == {(first, "APPR"): 1, (second, "INPRG"): 1, (early, "CLOSE"): 1, (second, "COMP"): 1}
    again = fresh_dir(spark, "t_landing")
    land(spark, again, [[row(8, "W9", "APPR", "01-03-2024 10:30:00", t(4))]])
    jobs.hourly_counts_stream(spark, f"{again}/*", schema, target, f"{ck}-2", lateness_hours=0)
    emitted = jobs.emitted_counts(spark, target).orderBy("emission").collect()
    assert [(r["hour_start"], r["status"], r["changes"]) for r in emitted] == [(first, "APPR", 1), (early, "CLOSE", 1), (first, "APPR", 2)]


def test_an_extract_in_many_files_is_merged_whole(spark):
    rows = [(f"W{i}", "S1" if i % 7 else None, dt.date(2024, 12, day), f"v{day}", dt.datetime(2024, 12, day)) for day in (1, 2) for i in range(day, 40)]
    rows += [("W5", "S1", dt.date(2024, 12, 2), "conflict", dt.datetime(2024, 12, 2))]
    frame = spark.createDataFrame(rows, "wonum string, siteid string, extract_date date, status string, changedate timestamp_ntz")
    folder, target = fresh_dir(spark, "t_landing"), fresh_dir(spark, "t_scd1")
    frame.repartition(5).write.parquet(f"{folder}/all")
    jobs.snapshot_scd1_stream(spark, f"{folder}/*", frame.schema, target, fresh_dir(spark, "t_ck"), files_per_trigger=1)
    current, quarantine = jobs.merged_extracts(spark, target)
    table = scd1_load(spark, batches_by(frame, "extract_date"), fresh_dir(spark, "t_batch"), ["wonum", "siteid"], "changedate")
    assert sorted(map(str, current.select(*frame.columns).collect())) == sorted(map(str, table.select(*frame.columns).collect()))
    assert {r.reason for r in quarantine.collect()} == {"null_key", "ambiguous_duplicate"}


def test_quarantine_stream_routes_rows(spark):
    schema = spark.createDataFrame([], SCHEMA).schema
    target, ck = fresh_dir(spark, "t_q"), fresh_dir(spark, "t_q_ck")
    run_in_two_parts(spark, lambda src: jobs.quarantine_stream(spark, src, schema, target, ck))
    reasons = {(r["wostatusid"], r["reason"]) for r in jobs.routed_rows(spark, target, "quarantine").collect()}
    assert reasons == {(3, "bad_changedate"), (3, "nonstandard_status")}
    assert jobs.routed_rows(spark, target, "valid").count() == sum(len(f) for f in FILES) - 1
