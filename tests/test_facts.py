"""Fact rows, merged files and column overlaps against plain versions."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest

from specrail.loads.facts import with_version
from specrail.operators.overlaps import columns_with_shared_values
from specrail.sinks.compaction import compact_partitions
from specrail.workorders import labor, snapshots, status_feed
from specrail.workorders.tables import TABLES, table


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_facts_point_to_the_valid_version(spark, data_root, tables):
    root = os.path.join(data_root, tables)
    starts = defaultdict(list)
    for v in snapshots.scd2_result(spark, root).collect():
        starts[v.wonum, v.siteid].append(v.valid_from)
    facts, costs = labor.fact_load(spark, root).collect(), {r.labtransid: r.labor_cost for r in labor.labor_cost(spark, root).collect()}
    assert Counter(f.labtransid for f in facts) == Counter(r.labtransid for r in table(spark, root, "labor_txn").collect())
    versions = defaultdict(set)
    for f in facts:
        known = sorted(starts[f.wonum, f.siteid])
        begun = [s for s in known if f.started_at and s <= f.started_at]
        assert f.version_from == (begun[-1] if begun else known[0] if known and f.started_at else None)
        assert (f.work_order_sk is None) == (f.version_from is None) and f.labor_cost == costs[f.labtransid]
        versions[f.work_order_sk].add((f.wonum, f.siteid, f.version_from))
    assert all(len(v) == 1 for k, v in versions.items() if k is not None)
    assert len(versions) > 1


def test_versions_of_odd_facts(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    history = spark.createDataFrame([("a", 1, day(5)), ("a", 2, day(9)), (None, 3, day(1))], "k string, sk long, valid_from timestamp_ntz")
    rows = [("a", day(9), 1), ("a", day(8), 2), ("a", day(1), 3), ("a", None, 4), (None, day(5), 5), ("b", day(5), 6), ("b", day(5), 6)]
    facts = spark.createDataFrame(rows, "k string, at timestamp_ntz, n int")
    found = with_version(facts, history, ["k"], "at")
    assert sorted((r.n, r.sk) for r in found.collect() if r.sk) == [(1, 2), (2, 1), (3, 1)] and found.count() == 7
    assert with_version(facts.limit(0), history, ["k"], "at").count() == 0
    assert with_version(facts, history.limit(0), ["k"], "at").filter("sk is null").count() == 7


@pytest.mark.parametrize("limit", [1_000_000, 7])
def test_merged_files_keep_all_rows(spark, odd_tables, tmp_path, limit):
    out = str(tmp_path / "feed")
    result = status_feed.compacted_feed(spark, odd_tables, out, limit).collect()
    landed = status_feed.feed(spark, odd_tables).collect()
    schema = status_feed.feed(spark, odd_tables).schema.add("site_code", "string")
    assert Counter(tuple(r)[:-1] for r in spark.read.schema(schema).parquet(out).collect()) == Counter(map(tuple, landed))
    months = defaultdict(set)
    for r in landed:
        months[r.siteid.strip(" ").upper()].add((r.loaded_at.year, r.loaded_at.month))
    assert {r.site_code for r in result} == set(months) and sum(r.rows for r in result) == len(landed)
    for r in result:
        assert r.files_after == math.ceil(r.rows / limit) and r.files_before >= len(months[r.site_code])
    assert compact_partitions(spark, out, schema, ["site_code"], limit) == 0


def test_merging_leaves_tidy_partitions_alone(spark, tmp_path):
    out = str(tmp_path / "rows")
    for keys in (["a b/c", "tidy", None], ["a b/c", None]):
        spark.createDataFrame([(1, k) for k in keys], "n int, k string").coalesce(1).write.mode("append").partitionBy("k").parquet(out)
    tidy = set(os.listdir(f"{out}/k=tidy"))
    schema = spark.createDataFrame([], "n int, k string").schema
    assert compact_partitions(spark, out, schema, ["k"]) == 2 and set(os.listdir(f"{out}/k=tidy")) == tidy
    assert Counter(r.k for r in spark.read.schema(schema).parquet(out).collect()) == {"a b/c": 2, None: 2, "tidy": 1}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_columns_with_shared_values(spark, data_root, tables):
    root, values = os.path.join(data_root, tables), {}
    for name in TABLES:
        frame = table(spark, root, name)
        rows = frame.collect()
        for column, kind in frame.dtypes:
            if kind in ("string", "int", "bigint"):
                texts = {str(r[column]).strip(" ").upper() for r in rows if r[column] is not None}
                values[name, column.lower()] = texts - {""}
    plain = {
        (*a, *b): len(values[a] & values[b]) / len(values[a] | values[b])
        for a in values for b in values if a[0] != b[0] and values[a] and values[b]
    }
    found = {tuple(r)[:4]: r.overlap for r in status_feed.mapping_suggestions(spark, root).collect()}
    assert {k for k, v in plain.items() if v >= 0.55} <= set(found) and found
    for pair, overlap in found.items():
        assert abs(overlap - plain[pair]) <= 0.05 and found[pair[2:] + pair[:2]] == overlap


def test_shared_values_of_odd_tables(spark):
    one = spark.createDataFrame([(" a ", 7, 1.0), ("B", None, 2.0), ("", 8, 3.0)], "K string, n int, x double")
    other = spark.createDataFrame([("b", "7"), ("A", "8"), ("A", " ")], "`k.1` string, m string")
    found = columns_with_shared_values({"One": one, "other": other, "none": one.select("x"), "empty": one.limit(0)})
    assert {tuple(r) for r in found.collect()} == {
        ("one", "k", "other", "k.1", 1.0), ("other", "k.1", "one", "k", 1.0), ("one", "n", "other", "m", 1.0), ("other", "m", "one", "n", 1.0)
    }
