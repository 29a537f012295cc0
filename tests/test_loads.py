import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from specrail.loads.batches import Batch, batches_by, choose_rows, chosen_rows
from specrail.loads.changes import incremental_checksum_load, incremental_condition_load, label_changes
from specrail.loads.keys import assign_surrogate_keys
from specrail.loads.targets import (
    correct_history,
    data_path,
    full_load,
    latest_checksums,
    opened_keys,
    quarantine_path,
    scd1_load,
    scd2_history,
    scd2_load,
    surrogate_key_load,
)
from specrail.operators.dedup import pick_one_per_key
from specrail.session import fresh_dir
from specrail.sinks.batches import loaded_batches, read_batches

KEYS = ("wonum", "siteid")
SCHEMA = "wonum string, siteid string, extract_date date, status string, cost double, changedate timestamp_ntz"


def d(day):
    return dt.date(2024, 12, day)


def t(day, hour=0):
    return dt.datetime(2024, 12, day, hour)


def extracts(spark):
    rows = [
        # day 1
        ("1", "A", d(1), "APPR", 1.0, t(1)),
        ("2", "A", d(1), "WAPPR", None, t(1)),
        ("3", None, d(1), "APPR", 1.0, t(1)),  # null key
        ("4", "A", d(1), "X", 1.0, t(1)),
        ("4", "A", d(1), "Y", 1.0, t(1)),  # ambiguous
        # day 2: 1 changes, 2 repeats exactly, 5 is new, 4 resolved
        ("1", "A", d(2), "INPRG", 1.0, t(2)),
        ("1", "A", d(2), "APPR", 1.0, t(1)),  # older change of the same key loses
        ("2", "A", d(2), "WAPPR", None, t(1)),
        ("2", "A", d(2), "WAPPR", None, t(1)),
        ("5", "B", d(2), "COMP", 3.0, t(2)),
        ("4", "A", d(2), "Y", 1.0, t(2)),
        # day 3: 1 goes back to APPR (A -> B -> A), 2 missing
        ("1", "A", d(3), "APPR", 1.0, t(3)),
        ("5", "B", d(3), "COMP", 3.0, t(2)),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def as_set(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_scd1_keeps_missing_keys_and_is_idempotent(spark):
    df = extracts(spark)
    root = fresh_dir(spark, "t_scd1")
    batches = batches_by(df, "extract_date")
    table = scd1_load(spark, batches, root, KEYS, "changedate")
    got = {(r["wonum"], r["siteid"]): (r["status"], r["extract_date"]) for r in table.collect()}
    assert got == {
        ("1", "A"): ("APPR", d(3)),
        ("2", "A"): ("WAPPR", d(2)),
        ("4", "A"): ("Y", d(2)),
        ("5", "B"): ("COMP", d(3)),
    }
    before = as_set(table, table.columns)
    again = Batch("again", d(3), batches[-1].rows)
    table = scd1_load(spark, [*batches, again], root, KEYS, "changedate")
    assert as_set(table, table.columns) == before
    rejected = read_batches(spark, quarantine_path(root)).filter("_batch = '2024-12-01'")
    quarantined = as_set(rejected, ["wonum", "reason"])
    assert quarantined == Counter({("3", "null_key"): 1, ("4", "ambiguous_duplicate"): 2})


def test_restart_skips_loaded_batches_and_ignores_unfinished_files(spark):
    df = extracts(spark)
    batches = batches_by(df, "extract_date")
    full = scd1_load(spark, batches, fresh_dir(spark, "t_full"), KEYS, "changedate")
    root = fresh_dir(spark, "t_restart")
    scd1_load(spark, batches, root, KEYS, "changedate", max_batches=1)
    # made up for the test: rows where a stopped write leaves them
    df.limit(1).write.parquet(f"{root}/data/.spark-staging-stopped/_batch=2024-12-02")
    resumed = scd1_load(spark, batches, root, KEYS, "changedate")
    assert as_set(resumed, resumed.columns) == as_set(full, full.columns)


def test_full_load_replaces_everything(spark):
    df = extracts(spark)
    table = full_load(spark, batches_by(df, "extract_date"), fresh_dir(spark, "t_fl"), KEYS, "changedate", ["status"])
    assert sorted(r["wonum"] for r in table.collect()) == ["1", "5"]


def test_scd2_laws(spark):
    df = extracts(spark)
    batches = batches_by(df, "extract_date")
    root = fresh_dir(spark, "t_scd2")
    history = scd2_load(spark, batches, root, KEYS, "changedate", ["status", "cost"], carried=["changedate"])
    assert history.columns == [
        "sk", "wonum", "siteid", "status", "cost", "changedate", "valid_from", "valid_to", "is_current"
    ]
    hist = history.collect()
    by_key = {}
    for r in hist:
        by_key.setdefault((r["wonum"], r["siteid"]), []).append(r)
    assert len({r["sk"] for r in hist}) == len(hist)
    for versions in by_key.values():
        assert sum(1 for v in versions if v["is_current"]) == 1
        versions.sort(key=lambda v: v["valid_from"])
        for a, b in zip(versions, versions[1:]):
            assert a["valid_to"] == b["valid_from"]
        assert versions[-1]["valid_to"] is None
    assert [v["status"] for v in sorted(by_key[("1", "A")], key=lambda v: v["valid_from"])] == ["APPR", "INPRG", "APPR"]
    assert [v["valid_from"] for v in by_key[("5", "B")]] == [dt.datetime(2024, 12, 2)]
    again = Batch("again", d(3), batches[-1].rows)
    table = scd2_load(spark, [*batches, again], root, KEYS, "changedate", ["status", "cost"], carried=["changedate"])
    assert len(table.collect()) == len(hist)


def test_surrogate_keys_are_ordered_by_batch_and_stable(spark):
    df = extracts(spark)
    maps = []
    for parts in (1, 3):
        table = surrogate_key_load(
            spark, batches_by(df.repartition(parts), "extract_date"), fresh_dir(spark, "t_sk"), KEYS, "first_seen"
        )
        maps.append({(r["wonum"], r["siteid"]): (r["first_seen"], r["sk"]) for r in table.collect()})
    assert maps[0] == maps[1]
    firsts = sorted(maps[0].values())
    assert [sk for _, sk in firsts] == sorted(sk for _, sk in firsts)
    assert len({sk for _, sk in firsts}) == len(firsts) == 4


def test_assign_surrogate_keys_ignores_partitioning(spark):
    keys = spark.createDataFrame([(f"k{i}",) for i in range(500)], "k string")
    a = {r["k"]: r["sk"] for r in assign_surrogate_keys(keys.repartition(1), ["k"], 100, buckets=16).collect()}
    b = {r["k"]: r["sk"] for r in assign_surrogate_keys(keys.repartition(7), ["k"], 100, buckets=16).collect()}
    assert a == b and sorted(a.values()) == list(range(101, 601))


def test_change_labels_match_incremental_load(spark):
    df = extracts(spark)
    keyed = df.filter(F.col("siteid").isNotNull())
    chosen, _ = pick_one_per_key(keyed, [*KEYS, "extract_date"], "changedate")
    labels = {
        (r["wonum"], r["extract_date"]): r["change_type"]
        for r in label_changes(chosen, KEYS, "extract_date", ["status", "cost"]).collect()
    }
    assert labels[("1", d(1))] == "new" and labels[("1", d(2))] == "changed" and labels[("1", d(3))] == "changed"
    assert labels[("2", d(2))] == "unchanged" and labels[("5", d(3))] == "unchanged" and labels[("4", d(2))] == "new"
    table = incremental_checksum_load(
        spark, batches_by(df, "extract_date"), fresh_dir(spark, "t_inc"), KEYS, "changedate", ["status", "cost"]
    )
    appended = {(r["wonum"], r["extract_date"]) for r in table.collect()}
    assert appended == {k for k, v in labels.items() if v in ("new", "changed")}


def test_condition_load_binds_parameters_and_is_idempotent(spark):
    df = extracts(spark)
    root = fresh_dir(spark, "t_cond")
    cond = "extract_date = :day AND to_date(changedate) = date_sub(:day, 1)"
    for _ in range(2):
        table = incremental_condition_load(spark, [Batch("2024-12-02", d(2), df)], root, cond, {"day": d(2)}, KEYS)
    got = sorted(r["wonum"] for r in table.collect())
    assert got == ["1", "2"]


def test_a_small_batch_writes_only_its_own_rows(spark):
    big = spark.range(5000).selectExpr("string(id) wonum", "'A' siteid", "date'2024-12-01' extract_date", "'X' status",
                                       "1D cost", "timestamp_ntz'2024-12-01 00:00:00' changedate")
    small = big.limit(3).selectExpr("wonum", "siteid", "date'2024-12-02' extract_date", "'Y' status", "cost", "changedate")
    root = fresh_dir(spark, "t_small")
    table = scd1_load(spark, [Batch("1", d(1), big), Batch("2", d(2), small)], root, KEYS, "changedate")
    sizes = {r["_batch"]: r["count"] for r in read_batches(spark, data_path(root)).groupBy("_batch").count().collect()}
    assert sizes == {"1": 5000, "2": 3}
    rows = as_set(table, big.columns)
    assert sum(rows.values()) == 5000 and sum(n for r, n in rows.items() if r[3] == "Y") == 3


def test_a_small_batch_does_not_move_the_stored_rows(spark):
    root = fresh_dir(spark, "t_moved")
    big = extracts(spark).limit(0).unionByName(spark.range(20_000).selectExpr(
        "string(id) wonum", "'A' siteid", "date'2024-12-01' extract_date", "'X' status", "1D cost", "timestamp_ntz'2024-12-01 00:00:00' changedate"))
    scd2_load(spark, [Batch("2024-12-01", d(1), big)], root, KEYS, "changedate", ["status"])
    stored = read_batches(spark, data_path(root))
    few = big.filter("wonum = '7'")
    moved = latest_checksums(stored, few, KEYS)
    moved.collect()
    plan = moved._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    # the plan lists the last step first: rows of other keys go before anything is shuffled
    assert 0 < plan.rindex("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_only_rows_of_repeated_keys_are_moved_to_choose(spark):
    rows = spark.range(2000).selectExpr("id % 1999 as k", "id as changed", "cast(id as string) as note")
    with chosen_rows(rows, ["k"], "changed") as (chosen, quarantine):
        plan = chosen._jdf.queryExecution().executedPlan().toString()
        single = plan.split("InMemoryTableScan")[0]
        assert "BroadcastHashJoin" in single and "LeftAnti" in single and "Exchange hashpartitioning" not in single
        assert chosen.count() == 1999 and quarantine.count() == 0
        assert chosen.where("k = 0").first().changed == 1999


def test_empty_texts_stay_apart_from_nulls_in_a_partitioned_table(spark):
    rows = [(str(i), "A", d(1), status, 1.0, t(1)) for i, status in enumerate(["", None, "007", "7"])]
    batch = Batch("2024-12-01", d(1), spark.createDataFrame(rows, SCHEMA))
    table = full_load(spark, [batch], fresh_dir(spark, "t_empty"), KEYS, "changedate", ["status"])
    assert sorted(map(str, table.collect())) == sorted(map(str, spark.createDataFrame(rows, SCHEMA).collect()))


def test_a_withdrawn_batch_can_be_delivered_again(spark):
    df, root, tracked = extracts(spark), fresh_dir(spark, "t_again"), ["status", "cost"]
    batches = batches_by(df, "extract_date")
    before = scd2_load(spark, batches, root, KEYS, "changedate", tracked).collect()
    chosen, _ = choose_rows(df, [*KEYS, "extract_date"], "changedate")
    others, faulty = chosen.filter(F.col("extract_date") != d(2)), chosen.filter(F.col("extract_date") == d(2))
    for _ in range(2):
        correct_history(spark, root, d(2), others, "extract_date", KEYS, tracked, touched=faulty)
        without = scd2_load(spark, [batches[0], batches[2]], fresh_dir(spark, "t_less"), KEYS, "changedate", tracked)
        assert as_set(scd2_history(spark, root, KEYS), without.columns[1:]) == as_set(without, without.columns[1:])
    correct_history(spark, root, d(2), chosen, "extract_date", KEYS, tracked)
    after = scd2_history(spark, root, KEYS).collect()
    assert Counter(r[1:] for r in after) == Counter(r[1:] for r in before) and len({r["sk"] for r in after}) == len(after)
    assert loaded_batches(spark, data_path(root)) == {b.id for b in batches}


def test_rows_without_a_batch_are_an_error(spark):
    with pytest.raises(ValueError, match="no batch"):
        batches_by(extracts(spark).withColumn("extract_date", F.expr("nullif(extract_date, date'2024-12-01')")), "extract_date")


def test_a_withdrawal_needs_only_later_rows_of_the_keys_that_the_batch_changed(spark):
    df, root, tracked = extracts(spark), fresh_dir(spark, "t_changed"), ["status", "cost"]
    batches = batches_by(df, "extract_date")
    scd2_load(spark, batches, root, KEYS, "changedate", tracked)
    changed = opened_keys(spark, root, d(2), KEYS)
    # key 2 came unchanged on day 2
    assert sorted(r.wonum for r in changed.collect()) == ["1", "4", "5"]
    later = df.filter(F.col("extract_date") > d(2)).join(changed, list(KEYS), "left_semi")
    correct_history(spark, root, d(2), later, "extract_date", KEYS, tracked)
    without = scd2_load(spark, [batches[0], batches[2]], fresh_dir(spark, "t_less"), KEYS, "changedate", tracked)
    assert as_set(scd2_history(spark, root, KEYS), without.columns[1:]) == as_set(without, without.columns[1:])
