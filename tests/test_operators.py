import datetime as dt
from decimal import Decimal
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from specrail.operators.columns import (
    bulk_rename,
    cast_columns,
    constant_column,
    drop_columns,
    parameter_column,
    partition_column_copy,
    rename_column,
    select_columns,
    temporary_columns,
)
from specrail.operators.dedup import flag_ambiguous, pick_one_per_key
from specrail.operators.filters import filter_compare, filter_compound, filter_sql
from specrail.operators.joins import join_frames, join_with_hot_keys
from specrail.operators.profile import approx_distinct_by, preview, quantiles_by, row_counts
from specrail.operators.quality import split_by_reasons, status_feed_checks


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_select_and_drop_name_checks(spark):
    df = spark.createDataFrame([(1, "a", "b")], "id int, x string, y string")
    assert select_columns(df, ["y", "id"]).columns == ["y", "id"]
    assert select_columns(df, []).columns == ["id", "x", "y"]
    with pytest.raises(ValueError):
        select_columns(df, ["nope"])
    assert drop_columns(df, ["x"]).columns == ["id", "y"]
    with pytest.raises(ValueError):
        drop_columns(df, ["nope"])
    assert rename_column(df, "nope", "z").columns == ["id", "x", "y"]


def test_bulk_rename_swaps(spark):
    df = spark.createDataFrame([(1, "m", "p")], "id int, memo string, parent string")
    out = bulk_rename(df, {"memo": "parent", "parent": "memo", "id": "key"})
    assert out.columns == ["key", "parent", "memo"]
    assert out.first() == (1, "m", "p")


def test_cast_columns_turns_bad_text_into_null(spark):
    df = spark.createDataFrame(
        [(" 7.5 ", "12.34", 3), ("7,5", "abc", 0), ("", None, 9), ("1e3", "5", None)], "h string, r string, n int"
    )
    out = cast_columns(df, {"h": "double", "r": "decimal(10,2)", "n": "string"})
    assert [tuple(r) for r in out.collect()] == [
        (7.5, Decimal("12.34"), "3"),
        (None, None, "0"),
        (None, None, "9"),
        (None, Decimal("5.00"), None),
    ]


def test_constant_and_parameter_columns(spark):
    df = spark.range(2)
    out = constant_column(df, "c", "maximo")
    out = parameter_column(out, "d", {"day": "2024-12-04", "bad": "B2024"}, "day", "date")
    out = parameter_column(out, "e", {"day": "2024-12-04", "bad": "B2024"}, "bad", "date")
    assert out.select("c", "d", "e").distinct().collect() == [("maximo", dt.date(2024, 12, 4), None)]
    with pytest.raises(ValueError):
        parameter_column(df, "x", {}, "missing")


def test_temporary_columns_are_dropped(spark):
    df = spark.createDataFrame([("9", "2.5"), ("x", "1")], "h string, r string")
    out = temporary_columns(
        df, [("hrs", "CAST(h AS DOUBLE)"), ("rate", F.col("r").cast("double"))], [("cost", "hrs * rate"), ("long", F.col("hrs") > 8)]
    )
    assert out.columns == ["h", "r", "cost", "long"]


def test_filters(spark):
    df = spark.createDataFrame([("35", 35, "open"), ("36.5", 36, "shut"), ("n/a", None, "open"), (None, 48, "stuck")], "reading string, level int, state string")
    assert filter_compare(df, "level", ">", 35).count() == 2
    assert filter_compare(df, "reading", ">", 35).count() == 1  # text read as a number; junk drops
    assert filter_compound(df, "level > 35 AND state = 'stuck'").count() == 1
    assert filter_sql(df, "state", "IN ('open')").count() == 2


def test_join_suffix_nulls_and_kinds(spark):
    emp = spark.createDataFrame([(1, 10, 100), (2, 20, 200), (3, None, 300), (4, 50, -1)], "emp_id int, dept int, salary int")
    dept = spark.createDataFrame([(10, 100, "A"), (20, 999, "B"), (30, 5, "C")], "dept_id int, salary int, name string")
    left = join_frames(emp, dept, [("dept", "dept_id"), ("salary", "salary")], "left")
    assert left.columns == ["emp_id", "dept", "salary", "dept_id", "salary_right", "name"]
    assert left.count() == 4 and left.filter("name IS NOT NULL").count() == 1
    assert join_frames(emp, dept, [("dept", "dept_id")], "full").count() == 5
    assert join_frames(emp, dept, [("dept", "dept_id")], "semi").columns == emp.columns
    assert sorted(r[0] for r in join_frames(emp, dept, [("dept", "dept_id")], "anti").collect()) == [3, 4]
    cond = join_frames(emp, dept, [("dept", "dept_id")], "inner", condition="salary > salary_right")
    assert [r["emp_id"] for r in cond.collect()] == []
    with pytest.raises(ValueError):
        join_frames(emp, dept, [("dept", "dept_id")], "sideways")


def test_hot_key_join_equals_plain_join(spark):
    # one key holds most rows, some keys are null or unmatched
    big = spark.createDataFrame(
        [(i, "HOT" if i % 10 < 7 else (None if i % 10 == 7 else f"k{i % 5}")) for i in range(400)], "id int, k string"
    )
    small = spark.createDataFrame([("HOT", 1), ("k1", 2), ("k2", 3), ("zz", 4)], "k string, v int")
    for how in ("left", "inner"):
        expected = join_frames(big, small, [("k", "k")], how)
        got = join_with_hot_keys(big, small, [("k", "k")], how, min_share=0.1)
        assert got.columns == expected.columns
        assert rows(got) == rows(expected)


def test_pick_one_per_key(spark):
    t = dt.datetime
    df = spark.createDataFrame(
        [
            ("a", t(2024, 1, 1), "x"),
            ("a", t(2024, 1, 2), "y"),
            ("a", t(2024, 1, 2), "y"),  # exact repeat counts once
            ("b", t(2024, 1, 3), "p"),
            ("b", t(2024, 1, 3), "q"),  # two different rows at the latest time
            ("c", t(2024, 1, 1), None),
        ],
        "k string, ts timestamp_ntz, v string",
    )
    chosen, ambiguous = pick_one_per_key(df, ["k"], "ts")
    assert sorted(tuple(r) for r in chosen.collect()) == [("a", t(2024, 1, 2), "y"), ("c", t(2024, 1, 1), None)]
    assert [r[0] for r in ambiguous.collect()] == ["b"]
    first, _ = pick_one_per_key(df, ["k"], "ts", latest=False)
    assert sorted(r[0] for r in first.collect()) == ["a", "c"]
    flagged = flag_ambiguous(df, ["k"], "ts")
    assert sorted(r["v"] for r in flagged.filter("is_ambiguous").collect()) == ["p", "q"]


def test_status_checks(spark):
    df = spark.createDataFrame(
        [
            (1, "APPR", "01-02-2024 10:00:00"),
            (2, " appr", "31-02-2024 10:00:00"),
            (3, None, "N/A"),
            (4, "DONE", "01-02-2024 10:00:00"),
            (4, "DONE", "01-02-2024 10:00:00"),
        ],
        "wostatusid long, status string, changedate string",
    )
    quarantine, clean = split_by_reasons(status_feed_checks(df))
    got = sorted(set((r["wostatusid"], r["reason"]) for r in quarantine.collect()))
    assert got == [
        (2, "bad_changedate"),
        (2, "nonstandard_status"),
        (3, "bad_changedate"),
        (3, "null_status"),
        (4, "redelivered"),
        (4, "unknown_status"),
    ]
    assert [r["wostatusid"] for r in clean.collect()] == [1]


def test_approx_distinct_is_exact_for_small_groups(spark):
    data = [("s1", f"w{i}") for i in range(90)] + [("s1", "w1")] * 10 + [("s2", f"w{i}") for i in range(20000)]
    df = spark.createDataFrame(data, "site string, wo string")
    got = {r[0]: r[1] for r in approx_distinct_by(df, ["site"], "wo", "n").collect()}
    assert got["s1"] == 90
    assert abs(got["s2"] - 20000) / 20000 < 0.05


def test_quantiles_rank_error_within_one_percent(spark):
    values = np.random.default_rng(7).exponential(1000.0, 5000)
    df = spark.createDataFrame([("s", float(v)) for v in values], "site string, lag double")
    got = quantiles_by(df, ["site"], "lag", {"p50": 0.5, "p90": 0.9, "p99": 0.99}).first()
    ordered = np.sort(values)
    assert got["rows"] == 5000
    for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        rank = np.searchsorted(ordered, got[name], side="right")
        assert abs(rank - q * 5000) <= 50


def test_row_counts_and_preview(spark):
    a = spark.createDataFrame([(1,), (1,), (None,)], "x int")
    assert sorted(tuple(r) for r in row_counts({"A": a, "b": a.limit(1)}).collect()) == [("a", 3), ("b", 1)]
    df = spark.createDataFrame([(2, "b"), (1, None), (1, "a"), (None, "z")], "k int, v string")
    assert [tuple(r) for r in preview(df, ["k"], 3).collect()] == [(None, "z"), (1, None), (1, "a")]


def test_partition_copy(spark):
    df = spark.createDataFrame([("NY", "x")], "state string, v string")
    assert partition_column_copy(df, ["state"]).columns == ["state", "v", "col_state"]


def test_a_known_ordering_value_beats_a_missing_one(spark):
    from specrail.operators.dedup import pick_one_per_key

    df = spark.createDataFrame([(1, 5, "a"), (1, None, "b"), (2, None, "c"), (2, None, "d"), (3, None, "e")], "k int, o int, v string")
    for latest in (True, False):
        chosen, ambiguous = pick_one_per_key(df, ["k"], "o", latest)
        assert sorted(r.v for r in chosen.collect()) == ["a", "e"] and [r.k for r in ambiguous.collect()] == [2]


def test_text_is_cast_by_the_whole_type_name(spark):
    from specrail.operators.columns import cast_columns

    df = spark.createDataFrame([("7\n", "1.5", "3 days")], "a string, b string, c string")
    assert [str(x) for x in cast_columns(df, {"a": "int", "b": "numeric(5,2)"}).first()][:2] == ["None", "1.50"]
    assert cast_columns(df, {"c": "interval day"}).dtypes[2][1].startswith("interval")
