"""The step kinds a job description may use, each mapped to an operator.

A step is a dict with ``op``, the ``frame`` it changes and the operator's
arguments. ``apply_step`` returns the new frame; joins are handled by the job
runner because they read two frames.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specrail.functions import numbers, text, times
from specrail.operators import columns as cols
from specrail.operators import filters

# Required arguments of each step kind.
REQUIRED: dict[str, tuple[str, ...]] = {
    "select": ("columns",),
    "drop": ("columns",),
    "rename": ("source", "target"),
    "bulk_rename": ("mapping",),
    "copy": ("source", "target"),
    "null_column": ("target",),
    "constant": ("target", "value"),
    "parameter": ("target", "name"),
    "expression": ("target", "expression"),
    "cast": ("types",),
    "temporary": ("intermediates", "outputs"),
    "filter": (),
    "add": ("columns", "target"),
    "subtract": ("columns", "target"),
    "multiply": ("columns", "target"),
    "divide": ("columns", "target"),
    "arithmetic": ("expression", "target"),
    "lpad": ("source", "length"),
    "substring": ("source", "position", "length"),
    "substring_to_end": ("source", "position"),
    "trim": ("source",),
    "rtrim": ("source",),
    "ltrim": ("source",),
    "parse_timestamp": ("source",),
    "to_utc": ("source", "zone"),
    "convert_timezone": ("source", "source_zone", "target_zone"),
    "format_timestamp": ("source", "format"),
    "join": ("left", "right", "result"),
}

_FOLDS = {
    "add": numbers.add,
    "subtract": numbers.subtract,
    "multiply": numbers.multiply,
    "divide": numbers.divide,
}


def check_step(step: Mapping[str, Any], where: str) -> None:
    """Raise ``ValueError`` naming the step when its kind or arguments are wrong."""
    op = step.get("op")
    if op not in REQUIRED:
        raise ValueError(f"{where}: unknown step kind {op!r}")
    missing = [a for a in REQUIRED[op] if a not in step]
    if missing:
        raise ValueError(f"{where}: step {op!r} lacks {missing}")
    if op != "join" and "frame" not in step:
        raise ValueError(f"{where}: step {op!r} names no frame")
    if op == "filter" and not (
        "expression" in step or {"column", "operator", "value"} <= set(step) or {"column", "sql"} <= set(step)
    ):
        raise ValueError(f"{where}: a filter needs an expression, a column comparison or a column and SQL")


def _arithmetic(df: DataFrame, expression: str, operands: list[str], target: str) -> DataFrame:
    """Evaluate SQL arithmetic with text operands read as plain numbers.

    Operands stay as they were, unless one is the target.
    """
    text_ops = [o for o in operands if o in df.columns and dict(df.dtypes)[o] == "string" and o != target]
    saved = {f"__orig_{o}": F.col(f"`{o}`") for o in text_ops}
    as_numbers = [o for o in operands if o in df.columns and dict(df.dtypes)[o] == "string"]
    out = df.withColumns(saved).withColumns({o: numbers.plain_number(o) for o in as_numbers})
    out = out.withColumn(target, F.expr(expression))
    return out.withColumns({o: F.col(f"`__orig_{o}`") for o in text_ops}).drop(*saved)


def apply_step(df: DataFrame, step: Mapping[str, Any], params: Mapping[str, Any]) -> DataFrame:
    """Apply one non-join step to its frame."""
    op = step["op"]
    src = step.get("source")
    tgt = step.get("target") or src
    if op == "select":
        return cols.select_columns(df, step["columns"])
    if op == "drop":
        return cols.drop_columns(df, step["columns"])
    if op == "rename":
        return cols.rename_column(df, step["source"], step["target"])
    if op == "bulk_rename":
        return cols.bulk_rename(df, step["mapping"])
    if op == "copy":
        return cols.copy_column(df, step["source"], step["target"])
    if op == "null_column":
        return cols.null_column(df, step["target"], step.get("datatype", "string"))
    if op == "constant":
        return cols.constant_column(df, step["target"], step["value"], step.get("datatype", "string"))
    if op == "parameter":
        return cols.parameter_column(df, step["target"], params, step["name"], step.get("datatype", "string"))
    if op == "expression":
        return cols.expression_column(df, step["target"], step["expression"])
    if op == "cast":
        return cols.cast_columns(df, step["types"])
    if op == "temporary":
        return cols.temporary_columns(df, step["intermediates"], step["outputs"])
    if op == "filter":
        if "expression" in step:
            return filters.filter_compound(df, step["expression"], params)
        if "sql" in step:
            return filters.filter_sql(df, step["column"], step["sql"], params)
        return filters.filter_compare(df, step["column"], step["operator"], step["value"])
    if op in _FOLDS:
        operands = [numbers.as_number(df, c) for c in step["columns"]]
        return df.withColumn(step["target"], _FOLDS[op](*operands))
    if op == "arithmetic":
        return _arithmetic(df, step["expression"], list(step.get("operands", [])), step["target"])
    if op == "lpad":
        return df.withColumn(tgt, text.lpad_cut(src, step["length"], step.get("pad", " ")))
    if op == "substring":
        return df.withColumn(tgt, text.substring(src, step["position"], step["length"]))
    if op == "substring_to_end":
        return df.withColumn(tgt, text.substring_to_end(src, step["position"]))
    if op == "trim":
        return df.withColumn(tgt, text.trim_spaces(src))
    if op == "rtrim":
        return df.withColumn(tgt, text.rtrim_spaces(src))
    if op == "ltrim":
        return df.withColumn(tgt, text.ltrim_spaces(src))
    if op == "parse_timestamp":
        return df.withColumn(tgt, times.parse_wall_clock(src, step.get("format", times.WALL_CLOCK_FORMAT)))
    if op == "to_utc":
        return df.withColumn(tgt, times.to_utc(src, step["zone"]))
    if op == "convert_timezone":
        return df.withColumn(tgt, times.convert_zone(src, step["source_zone"], step["target_zone"]))
    if op == "format_timestamp":
        return df.withColumn(tgt, times.format_timestamp(src, step["format"]))
    raise ValueError(f"unknown step kind {op!r}")
