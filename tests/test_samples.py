"""Whole small jobs on invented depots, weighings and crews, with results worked out by hand."""

import datetime as dt

import pytest

from specrail.operators.filters import filter_compare, filter_compound
from specrail.operators.joins import join_frames
from specrail.plans.job import apply_steps, run_job
from specrail.session import fresh_dir

# Depots made up for this test.
DEPOTS = [
    ("K1", "Fens", "007", 12, 4, "Ines Okoro", "15-02-2021 08:00:00"),
    ("K2", "Fens", "12b", 0, 31, "Tomasz W.", "04-07-2022 20:15:00"),
    ("K3", "Moor", "12b", 5, 5, "Li", "31-04-2022 09:00:00"),
]

DEPOT_JOB = {
    "name": "depots",
    "sources": {"d": {"table": "depots"}},
    "steps": [
        {"frame": "d", "op": "add", "columns": ["crates", "pallets"], "target": "units"},
        {"frame": "d", "op": "subtract", "columns": ["crates", "pallets"], "target": "surplus"},
        {"frame": "d", "op": "arithmetic", "expression": "crates * 2 - pallets", "operands": ["crates", "pallets"], "target": "load"},
        {"frame": "d", "op": "substring", "source": "keeper", "position": 3, "length": 4, "target": "mid"},
        {"frame": "d", "op": "lpad", "source": "keeper", "length": 6, "pad": ".", "target": "badge"},
        {"frame": "d", "op": "parse_timestamp", "source": "opened", "target": "opened_utc"},
        {"frame": "d", "op": "to_utc", "source": "opened_utc", "zone": "America/New_York"},
    ],
    "targets": {"out": {"frame": "d", "format": "parquet", "path": "out", "partition": {"columns": ["area", "gate"]}}},
}


def test_partitioned_job(spark):
    root, out = fresh_dir(spark, "t_depots"), fresh_dir(spark, "t_depots_out")
    schema = "depot string, area string, gate string, crates int, pallets int, keeper string, opened string"
    spark.createDataFrame(DEPOTS, schema).write.parquet(f"{root}/depots.parquet")
    assert run_job(spark, DEPOT_JOB, root, out) == {"out": 3}
    rows = {r.depot: r for r in spark.read.parquet(f"{out}/out").collect()}
    derived = {k: (r["units"], r["surplus"], r["load"], r["mid"], r["badge"], r["opened_utc"]) for k, r in rows.items()}
    assert derived == {
        "K1": (16, 8, 20, "es O", "Ines O", dt.datetime(2021, 2, 15, 13)),
        "K2": (31, -31, -31, "masz", "Tomasz", dt.datetime(2022, 7, 5, 0, 15)),
        "K3": (10, 0, 5, "", "....Li", None),
    }
    assert rows["K1"]["col_gate"] == "007"


# Weighings made up for this test, as text the way a feed delivers them.
WEIGHINGS = [("8", 2), (" 2.5 ", 4), ("7\n", 6), ("1,5", 8), (None, 10)]


def test_arithmetic_may_replace_its_own_operand(spark):
    df = spark.createDataFrame(WEIGHINGS, "gross string, n int")
    step = {"frame": "t", "op": "arithmetic", "expression": "gross * 2", "operands": ["gross", "n"], "target": "gross"}
    assert [r.gross for r in apply_steps({"t": df}, [step], {})["t"].collect()] == [16.0, 5.0, None, None, None]
    kept = apply_steps({"t": df}, [dict(step, target="twice")], {})["t"].collect()
    assert [(r.gross, r.twice) for r in kept[:3]] == [("8", 16.0), (" 2.5 ", 5.0), ("7\n", None)]


def test_a_text_literal_is_compared_as_the_number_it_is(spark):
    df = spark.createDataFrame(WEIGHINGS, "gross string, n int")
    assert [r.n for r in filter_compare(df, "n", ">", "4.5").collect()] == [6, 8, 10]
    assert filter_compound(df, "n > 4 AND gross IS NOT NULL").count() == 2
    with pytest.raises(ValueError, match="is not one"):
        filter_compare(df, "n", ">", "many")


# Crews and yards made up for this test: yard 9 is unknown, yard 3 has no crew.
CREWS = [("red", 1, 40), ("blue", 1, 55), ("grey", 2, 40), ("pink", 9, 70), ("lime", None, 55)]
YARDS = [(1, "north", 40), (2, "quay", 45), (3, "hill", 60)]


@pytest.mark.parametrize(
    "on,expected",
    [
        ([("yard", "yard_id")], {"inner": 3, "left": 5, "right": 4, "full": 6, "semi": 3, "anti": 2}),
        ([("yard", "yard_id"), ("Rate", "rate")], {"inner": 1, "left": 5, "right": 3, "full": 7, "semi": 1, "anti": 4}),
    ],
)
def test_join_counts(spark, on, expected):
    crews = spark.createDataFrame(CREWS, "crew string, yard int, Rate int")
    yards = spark.createDataFrame(YARDS, "yard_id int, name string, rate int")
    assert {how: join_frames(crews, yards, on, how).count() for how in expected} == expected
    once = join_frames(crews, yards, on, "left")
    twice = join_frames(once, yards.withColumnRenamed("name", "label"), [("yard", "yard_id")], "left")
    assert once.columns[-1] == "rate_right" and len({c.lower() for c in twice.columns}) == len(twice.columns)
    twice.write.parquet(fresh_dir(spark, "t_joined_twice"))
