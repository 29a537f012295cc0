import json
import os

import pytest

from specrail.plans import loads
from specrail.plans.control import run_control_table
from specrail.operators.filters import filter_compound
from specrail.plans.job import apply_steps, order_steps, run_job, shared_steps, validate_spec
from specrail.plans.mapping import conform
from specrail.session import fresh_dir
from specrail.sinks.batches import read_batches


def test_order_steps_numbered_first_stable():
    steps = [{"id": "a"}, {"id": "b", "order": 2}, {"id": "c", "order": 1}, {"id": "d", "order": 2}, {"id": "e"}]
    assert [s["id"] for s in order_steps(steps)] == ["c", "b", "d", "a", "e"]


def test_later_steps_see_earlier_results(spark):
    df = spark.createDataFrame([(" ab ",), ("abcdefghijkl",)], "code string")
    steps = [
        {"frame": "f", "op": "substring", "source": "code", "position": 1, "length": 4, "target": "sub"},
        {"order": 2, "frame": "f", "op": "trim", "source": "code", "target": "trimmed"},
        {"order": 1, "frame": "f", "op": "lpad", "source": "code", "length": 10, "pad": "x"},
    ]
    out = apply_steps({"f": df}, steps, {})["f"].collect()
    assert [tuple(r) for r in out] == [("xxxxxx ab ", "xxxxxx ab", "xxxx"), ("abcdefghij", "abcdefghij", "abcd")]


def spec(**over):
    base = {
        "name": "t",
        "sources": {"f": {"format": "parquet", "path": "in"}},
        "steps": [{"frame": "f", "op": "trim", "source": "x"}],
        "targets": {"out": {"frame": "f", "format": "parquet", "path": "out"}},
    }
    base.update(over)
    return base


@pytest.mark.parametrize(
    "bad",
    [
        {"steps": [{"frame": "f", "op": "explode"}]},
        {"steps": [{"frame": "nope", "op": "trim", "source": "x"}]},
        {"steps": [{"frame": "f", "op": "lpad", "source": "x"}]},
        {"steps": [{"op": "join", "left": "f", "right": "g", "result": "j"}]},
        {"targets": {"out": {"frame": "f", "format": "csvv", "path": "o"}}},
        {"targets": {"out": {"frame": "f", "format": "parquet", "path": "o", "mode": "merge"}}},
        {"sources": {"f": {"format": "MySqll", "path": "x"}}},
    ],
)
def test_invalid_descriptions_are_rejected(bad):
    with pytest.raises(ValueError):
        validate_spec(spec(**bad))


def test_the_last_frame_that_targets_share_is_kept():
    s = spec(
        sources={"f": {"path": "a"}, "g": {"path": "b"}},
        steps=[
            {"order": 1, "frame": "f", "op": "filter", "expression": "x > 1"},
            {"order": 2, "op": "join", "left": "f", "right": "g", "on": [["x", "x"]], "result": "j"},
            {"order": 3, "frame": "j", "op": "filter", "expression": "x > 2", "result": "k"},
            {"order": 4, "frame": "j", "op": "filter", "expression": "x > 3", "result": "unused"},
        ],
        targets={"a": {"frame": "j", "path": "a"}, "b": {"frame": "k", "path": "b"}},
    )
    assert shared_steps(s) == {1}
    assert shared_steps({**s, "targets": {"a": {"frame": "k", "path": "a"}, "b": {"frame": "g", "path": "b"}}}) == set()


def test_parameters_within_quoted_text_are_bound(spark):
    rows = spark.createDataFrame([("A'1-x",), ("A'1",), ("$$P$$-x",), ("B-x",)], "c string")
    assert [r.c for r in filter_compound(rows, "c LIKE '$$P$$-%'", {"P": "A'1"}).collect()] == ["A'1-x"]
    assert [r.c for r in filter_compound(rows, "c = '$$P$$' OR c = 'it''s :P {x}'", {"P": "A'1"}).collect()] == ["A'1"]
    assert [r.c for r in filter_compound(rows, "c = concat(:P, '-x')", {"P": "B"}).collect()] == ["B-x"]
    for value in ({"Q": 1}, {"P": None}):
        with pytest.raises(ValueError, match="'P' is not set"):
            filter_compound(rows, "c LIKE 'x$$P$$%'", value)


def test_a_load_without_its_parameters_writes_nothing(spark, tmp_path):
    root, out = fresh_dir(spark, "t_params"), str(tmp_path / "out")
    spark.createDataFrame([("1",)], "k string").write.parquet(f"{root}/feed.parquet")
    load = {"type": "DELTA", "keys": ["k"], "order": "k", "batch": "DAY", "change_type": "condition", "change_condition": "k = '$$K$$'"}
    targets = {"plain": {"frame": "feed", "path": "plain"}, "delta": {"frame": "feed", "path": "delta", "load": load}}
    with pytest.raises(ValueError, match="'K' is not set"):
        run_job(spark, {"name": "j", "sources": {"feed": {"table": "feed"}}, "targets": targets}, root, out, {"DAY": "2024-12-01"})
    assert not os.path.exists(out)


def test_run_job_multi_target_counts_rows(spark):
    root = fresh_dir(spark, "t_job_in")
    spark.createDataFrame([(1, "APPR"), (2, "appr"), (3, None), (3, None)], "id int, status string").write.parquet(
        f"{root}/feed.parquet"
    )
    out = fresh_dir(spark, "t_job_out")
    job = {
        "name": "fan",
        "sources": {"feed": {"table": "feed"}},
        "steps": [{"frame": "feed", "op": "filter", "column": "status", "operator": "=", "value": "APPR", "result": "ok"}],
        "targets": {
            "all": {"frame": "feed", "format": "parquet", "path": "all"},
            "ok": {"frame": "ok", "format": "csv", "path": "ok", "partition": {"columns": ["status"]}},
        },
    }
    assert run_job(spark, job, root, out) == {"all": 4, "ok": 1}
    assert spark.read.parquet(f"{out}/all").count() == 4
    assert os.path.isdir(os.path.join(out.replace("file:", ""), "ok", "status=APPR"))


def test_control_table_runs_active_jobs_in_order_and_names_bad_specs(spark, tmp_path):
    root = fresh_dir(spark, "t_ctl_in")
    spark.createDataFrame([(1, " x ")], "id int, v string").write.parquet(f"{root}/t.parquet")
    specs = tmp_path / "specs" / "std"
    specs.mkdir(parents=True)
    good = {
        "name": "g",
        "sources": {"t": {"table": "t"}},
        "steps": [{"frame": "t", "op": "trim", "source": "v"}],
        "targets": {"o": {"frame": "t", "path": "o"}},
    }
    (specs / "good.json").write_text(json.dumps(good))
    (specs / "bad.json").write_text(json.dumps({**good, "steps": [{"frame": "t", "op": "nope"}]}))
    rows = [
        (3, "/specs/std", "good.json", "third", "/nb", "Y"),
        (1, "/specs/std", "good.json", "first", "/nb", "Y"),
        (2, "/specs/std", "bad.json", "skipped", "/nb", " Y"),
        (4, "/specs/std", "bad.json", "skipped2", "/nb", None),
        (5, "/specs/std", "bad.json", "skipped3", "/nb", "y"),
    ]
    schema = "s_no int, grammar_path string, grammar_name string, notebook_name string, notebook_path string, is_active string"
    control = spark.createDataFrame(rows, schema)
    report, written = run_control_table(spark, control, str(tmp_path), root, fresh_dir(spark, "t_ctl_out"))
    assert [tuple(r) for r in report.collect()] == [(1, "good.json", "first", 1), (3, "good.json", "third", 2)]
    assert written == {"first": {"o": 1}, "third": {"o": 1}}
    bad = spark.createDataFrame([(9, "/specs/std", "bad.json", "broken", "/nb", "Y")], schema)
    with pytest.raises(ValueError, match="broken"):
        run_control_table(spark, control.unionByName(bad), str(tmp_path), root, fresh_dir(spark, "t_ctl_out"))


def test_mapping_conforms_a_feed(spark):
    feed = spark.createDataFrame(
        [("APPR", "01-01-2024", "  memo text", "12", "100", "S1", "O1"), ("WAPPR", "x", "m", None, "1", "S2", "O2")],
        "status string, changedate string, memo string, parent string, wonum string, siteid string, orgid string",
    )
    mapping = [
        {"s_no": 1, "source_column": "status", "target_column": None, "kind": "FILTER", "logic": "= 'APPR'", "ord": 1},
        {"s_no": 2, "source_column": "changedate", "target_column": "CHANGEDATE_LOCAL", "kind": "COPY", "logic": None, "ord": 2},
        {"s_no": 3, "source_column": "memo", "target_column": "MEMO_SHORT", "kind": "SUBSTRING", "logic": "substring(memo, 2, 8)", "ord": 3},
        {"s_no": 4, "source_column": None, "target_column": "SPARE_1", "kind": "COPY", "logic": None, "ord": 4},
        {"s_no": 7, "source_column": "parent", "target_column": "AMOUNT", "kind": "ADDITION", "logic": "parent + wonum", "ord": 7},
        {"s_no": 10, "source_column": "orgid", "target_column": "ORG CODE", "kind": "COPY", "logic": None, "ord": 10},
    ]
    out = conform(feed, mapping)
    assert out.columns == ["CHANGEDATE_LOCAL", "MEMO_SHORT", "SPARE_1", "AMOUNT", "ORG CODE"]
    assert [tuple(r) for r in out.collect()] == [("01-01-2024", " memo te", None, 112.0, "O1")]


def test_shipped_descriptions_validate():
    import glob

    from specrail.plans.job import load_spec
    from specrail.workorders.tables import SPEC_ROOT

    paths = glob.glob(os.path.join(SPEC_ROOT, "**", "*.json"), recursive=True)
    assert len(paths) >= 6
    for path in paths:
        validate_spec(load_spec(path))


def test_loads_by_the_same_keys_choose_their_rows_once(spark, monkeypatch):
    chosen, choose = [], loads.chosen_rows
    monkeypatch.setattr(loads, "chosen_rows", lambda *a: chosen.append(a[1:]) or choose(*a))
    source, out = fresh_dir(spark, "t_source"), fresh_dir(spark, "t_shared_choice")
    spark.sql("select * from values (1, 1, 'a'), (1, 2, 'b'), (2, 1, 'c'), (2, 1, 'd'), (3, 1, 'e') t(k, n, v)").write.parquet(source)
    load = {"keys": ["k"], "order": "n", "batch": "DAY", "checksum_columns": ["v"]}
    targets = {t: {"frame": "rows", "path": t, "load": load | {"type": t}} for t in ("FULL", "DELTA", "SCD1", "SCD2")}
    spec = {"name": "shared", "sources": {"rows": {"path": source}}, "targets": targets}
    assert run_job(spark, spec, out, out, {"DAY": "2024-12-01"}) == dict.fromkeys(targets, 2)
    assert chosen == [(["k"], "n")]
    for name, target in targets.items():
        table = loads.loaded_table(spark, target["load"], f"{out}/{name}")
        assert sorted((r.k, r.v) for r in table.collect()) == [(1, "b"), (3, "e")]
        assert read_batches(spark, f"{out}/{name}/quarantine").count() == 2
