"""Running a job description.

A description is a dict (or a JSON file) with three parts::

    {"name": "...",
     "sources": {"frame": {"format": "parquet", "table": "labor_txn", "columns": [...]}},
     "steps": [{"op": "filter", "frame": "frame", "column": "score", "operator": ">", "value": 20,
                "order": 1}, ...],
     "targets": {"out": {"frame": "frame", "format": "parquet", "path": "labor_std",
                         "columns": [...], "partition": {"columns": [...], "overwrite": "dynamic",
                                                         "max_records_per_file": 1000000},
                         "mode": "replace"}}}

Steps run by ascending ``order``; steps without one run last, in list order,
and later steps see earlier results. A ``join`` step binds its ``result``
name, which later steps may use; any other step may also name a ``result`` to
branch a new frame off its input instead of changing it. Sources name a ``table`` (``<table>.parquet``
or ``<table>.csv`` under the input root, or a database table) or a ``path``; relative target paths land
under the output root. A target with a ``load`` block is loaded batch by batch (see ``plans.loads``).
Filters may name run parameters as ``$$NAME$$``. The whole description is checked before anything is read or
written, and every problem names the job and the step.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from functools import partial
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from specrail.operators.columns import partition_column_copy, select_columns
from specrail.operators.joins import join_frames, join_type
from specrail.plans.loads import check_load, check_parameters, run_load, shared_choices
from specrail.plans.steps import apply_step, check_step
from specrail.sinks.writers import write_mode, write_target
from specrail.sources.readers import read_source

_DATABASES = {"jdbc", "mysql"}
_SOURCE_FORMATS = {"parquet", "csv", "delimited", "text"} | _DATABASES


def load_spec(path: str) -> dict[str, Any]:
    """Read a job description from a JSON file."""
    with open(path, encoding="utf-8") as fh:
        return json.load(fh)


def order_steps(steps: Sequence[Mapping[str, Any]]) -> list[Mapping[str, Any]]:
    """Steps by ascending order number (stable), unnumbered steps last in list order."""
    indexed = list(enumerate(steps))
    indexed.sort(key=lambda p: (p[1].get("order") is None, p[1].get("order") or 0, p[0]))
    return [s for _, s in indexed]


def validate_spec(spec: Mapping[str, Any]) -> None:
    """Check a description without touching data; raise ``ValueError`` naming the problem."""
    name = spec.get("name", "<unnamed job>")
    sources = spec.get("sources") or {}
    if not sources:
        raise ValueError(f"job {name}: no sources")
    for sname, src in sources.items():
        fmt = str(src.get("format", "parquet")).lower()
        if fmt not in _SOURCE_FORMATS:
            raise ValueError(f"job {name}: source {sname} has unknown format {src.get('format')!r}")
        if "table" not in src and "path" not in src:
            raise ValueError(f"job {name}: source {sname} names no table or path")
    frames = set(sources)
    for i, step in enumerate(order_steps(spec.get("steps", []))):
        where = f"job {name}, step {i + 1}"
        check_step(step, where)
        if step["op"] == "join":
            for side in ("left", "right"):
                if step[side] not in frames:
                    raise ValueError(f"{where}: join names unknown frame {step[side]!r}")
            join_type(step.get("how", "inner"))
            frames.add(step["result"])
        elif step["frame"] not in frames:
            raise ValueError(f"{where}: unknown frame {step['frame']!r}")
        else:
            frames.add(step.get("result", step["frame"]))
    mapping = spec.get("mapping")
    if mapping:
        if mapping.get("frame") not in frames:
            raise ValueError(f"job {name}: mapping names unknown frame {mapping.get('frame')!r}")
        if "table" not in mapping:
            raise ValueError(f"job {name}: mapping names no mapping table")
        frames.add(mapping.get("result", mapping["frame"]))
    targets = spec.get("targets") or {}
    if not targets:
        raise ValueError(f"job {name}: no targets")
    for tname, tgt in targets.items():
        if tgt.get("frame") not in frames:
            raise ValueError(f"job {name}: target {tname} names unknown frame {tgt.get('frame')!r}")
        if str(tgt.get("format", "parquet")).lower() not in _SOURCE_FORMATS:
            raise ValueError(f"job {name}: target {tname} has unknown format {tgt.get('format')!r}")
        write_mode(tgt.get("mode", "replace"))
        if "path" not in tgt:
            raise ValueError(f"job {name}: target {tname} has no path")
        if "load" in tgt:
            check_load(tgt["load"], f"job {name}: target {tname}")


def _resolve(root: str, path: str) -> str:
    if "://" in path or path.startswith("/") or path.startswith("file:"):
        return path
    return f"{root.rstrip('/')}/{path}"


def _source_path(src: Mapping[str, Any], input_root: str) -> str:
    """Where a source lies: a database table's own name, else a file or folder."""
    kind = str(src.get("format", "parquet")).lower()
    if kind in _DATABASES:
        return src.get("table") or src["path"]
    if "table" in src:
        return f"{input_root.rstrip('/')}/{src['table']}.{'parquet' if kind == 'parquet' else 'csv'}"
    return _resolve(input_root, src["path"])


def read_sources(spark: SparkSession, spec: Mapping[str, Any], input_root: str) -> dict[str, DataFrame]:
    """Read every source of a description, projected to its listed columns."""
    frames = {}
    for sname, src in spec["sources"].items():
        path = _source_path(src, input_root)
        frames[sname] = read_source(
            spark,
            src.get("format", "parquet"),
            path,
            src.get("columns", []),
            src.get("delimiter"),
            src.get("options"),
        )
    return frames


def apply_steps(
    frames: dict[str, DataFrame],
    steps: Sequence[Mapping[str, Any]],
    params: Mapping[str, Any],
    keep: Mapping[int, list[DataFrame]] | None = None,
) -> dict[str, DataFrame]:
    """Apply steps in run order to the named frames; results of the steps numbered in ``keep`` are added to it."""
    out = dict(frames)
    for number, step in enumerate(order_steps(steps)):
        result = step.get("result", step.get("frame"))
        if step["op"] == "join":
            out[result] = join_frames(
                out[step["left"]],
                out[step["right"]],
                [tuple(p) if not isinstance(p, str) else p for p in step.get("on", [])],
                step.get("how", "inner"),
                step.get("condition"),
                step.get("suffix", "_right"),
            )
        else:
            out[result] = apply_step(out[step["frame"]], step, params)
        if number in (keep or {}):
            keep[number].append(out[result])
    return out


def shared_steps(spec: Mapping[str, Any]) -> set[int]:
    """Numbers, in run order, of the steps whose result is the last that several targets have in common.

    Sources are not among them: each target reads only the columns and rows it needs from those.
    """
    latest: dict[str, int | None] = dict.fromkeys(spec["sources"])
    inputs: list[list[int | None]] = []
    for step in order_steps(spec.get("steps", [])):
        inputs.append([latest[n] for n in ([step["left"], step["right"]] if step["op"] == "join" else [step["frame"]])])
        latest[step.get("result", step.get("frame"))] = len(inputs) - 1
    mapping = spec.get("mapping")
    if mapping:
        latest[mapping.get("result", mapping["frame"])] = latest[mapping["frame"]]
    uses = Counter(latest[t["frame"]] for t in spec["targets"].values())
    for number in reversed(range(len(inputs))):
        if uses[number]:
            uses.update(inputs[number])
    return {n for n, times in uses.items() if n is not None and times > 1}


def prepare_target(df: DataFrame, target: Mapping[str, Any]) -> DataFrame:
    """Partition copies first, then the target's column list (which must list copies to keep them)."""
    part = target.get("partition") or {}
    pcols = list(part.get("columns") or [])
    if pcols and part.get("copy", True):
        df = partition_column_copy(df, pcols)
    return select_columns(df, list(target.get("columns") or []))


def run_job(
    spark: SparkSession,
    spec: Mapping[str, Any],
    input_root: str,
    output_root: str,
    params: Mapping[str, Any] | None = None,
) -> dict[str, int]:
    """Run a job description; return the rows written per target.

    The last frame that several targets have in common is persisted, so the steps up to it run once. So does the
    choice of one row per key for loads of the same frame by the same keys.
    """
    from specrail.plans.mapping import apply_mapping

    validate_spec(spec)
    params = dict(spec.get("params", {}), **(params or {}))
    sources = read_sources(spark, spec, input_root)
    kept = {n: [] for n in shared_steps(spec)}
    frames = apply_steps(sources, spec.get("steps", []), params, kept)
    shared = [df.persist(StorageLevel.MEMORY_AND_DISK) for found in kept.values() for df in found]
    if spec.get("mapping"):
        frames = apply_mapping(spark, spec["mapping"], frames, input_root)
    for target in spec["targets"].values():
        check_parameters(target.get("load", {}), params)
    written = {}
    choices = ExitStack()
    choose = choices.enter_context(shared_choices())
    try:
        for tname, tgt in spec["targets"].items():
            df = prepare_target(frames[tgt["frame"]], tgt)
            part = tgt.get("partition") or {}
            kind = str(tgt.get("format", "parquet")).lower()
            path = tgt["path"] if kind in _DATABASES else _resolve(output_root, tgt["path"])
            if "load" in tgt:
                written[tname] = run_load(spark, df, tgt["load"], path, params, partial(choose, df, tgt, tgt["load"]))
                continue
            written[tname] = write_target(
                df,
                kind,
                path,
                mode=tgt.get("mode", "replace"),
                partition_by=list(part.get("columns") or []),
                partition_overwrite=part.get("overwrite", "dynamic"),
                max_records_per_file=part.get("max_records_per_file"),
                hash_columns=list(part.get("hash_columns") or []),
                num_files=part.get("num_files"),
                delimiter=tgt.get("delimiter", ","),
                options=tgt.get("options"),
            )
    finally:
        choices.close()
        for df in shared:
            df.unpersist()
    return written
