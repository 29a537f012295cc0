"""Column operators: projection, renaming, derived, constant and cast columns."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from specrail.functions.numbers import PLAIN_DECIMAL


def _missing(df: DataFrame, names: Sequence[str]) -> list[str]:
    present = set(df.columns)
    return [n for n in names if n not in present]


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the listed columns in the listed order; an empty list keeps everything."""
    if not columns:
        return df
    missing = _missing(df, columns)
    if missing:
        raise ValueError(f"cannot select missing columns {missing}; frame has {df.columns}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove the listed columns; naming a column the frame lacks is an error."""
    missing = _missing(df, columns)
    if missing:
        raise ValueError(f"cannot drop missing columns {missing}; frame has {df.columns}")
    return df.drop(*columns)


def rename_column(df: DataFrame, source: str, target: str) -> DataFrame:
    """Rename one column in place; a missing source column leaves the frame as it is."""
    return df.withColumnRenamed(source, target)


def bulk_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename many columns at once, so swaps such as ``{a: b, b: a}`` work; order is kept."""
    missing = _missing(df, list(mapping))
    if missing:
        raise ValueError(f"cannot rename missing columns {missing}")
    names = [mapping.get(c, c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"renaming gives duplicate column names: {names}")
    return df.toDF(*names)


def copy_column(df: DataFrame, source: str, target: str) -> DataFrame:
    """Duplicate a column under another name (or onto itself)."""
    return df.withColumn(target, F.col(f"`{source}`"))


def null_column(df: DataFrame, target: str, datatype: str = "string") -> DataFrame:
    """Add a typed null column, used where a mapping has no source."""
    return df.withColumn(target, F.lit(None).cast(datatype))


def constant_column(df: DataFrame, target: str, value: Any, datatype: str = "string") -> DataFrame:
    """Add a literal cast to a named type; a value that does not convert gives null."""
    return df.withColumn(target, F.lit(value).try_cast(datatype))


def parameter_column(
    df: DataFrame, target: str, params: Mapping[str, Any], name: str, datatype: str = "string"
) -> DataFrame:
    """Add a column holding run parameter ``name`` cast to ``datatype`` (null if it does not convert)."""
    if name not in params:
        raise ValueError(f"run parameter {name!r} is not set")
    return df.withColumn(target, F.lit(params[name]).try_cast(datatype))


def expression_column(df: DataFrame, target: str, expression: str) -> DataFrame:
    """Add a column from Spark SQL expression text."""
    return df.withColumn(target, F.expr(expression))


_NUMERIC_TYPES = re.compile(r"(byte|tinyint|short|smallint|int|integer|long|bigint|float|real|double|dec|decimal|numeric)\s*(\(.*\))?")


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to named types; values that do not convert become null.

    Text cast to a number must be a plain decimal number once surrounding
    spaces are removed, so '7,5', 'abc', '' and exponent forms give null.
    """
    missing = _missing(df, list(types))
    if missing:
        raise ValueError(f"cannot cast missing columns {missing}")
    out = {}
    for name, target in types.items():
        src = F.col(f"`{name}`")
        numeric_target = bool(_NUMERIC_TYPES.fullmatch(target.strip().lower()))
        if isinstance(df.schema[name].dataType, StringType) and numeric_target:
            text = F.trim(src)
            out[name] = F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(target))
        else:
            out[name] = src.try_cast(target)
    return df.withColumns(out)


def temporary_columns(
    df: DataFrame, intermediates: Sequence[tuple[str, Any]], outputs: Sequence[tuple[str, Any]]
) -> DataFrame:
    """Compute named intermediates, derive outputs from them, then drop the intermediates.

    Each entry is ``(name, expression)`` where the expression is SQL text or a
    Column; later entries may use earlier names.
    """
    def as_col(e: Any):
        return F.expr(e) if isinstance(e, str) else e

    out = df
    for name, expr in intermediates:
        out = out.withColumn(name, as_col(expr))
    for name, expr in outputs:
        out = out.withColumn(name, as_col(expr))
    return out.drop(*[n for n, _ in intermediates])


def partition_column_copy(df: DataFrame, columns: Sequence[str], prefix: str = "col_") -> DataFrame:
    """Copy each partition column ``c`` to ``col_c`` so the value also stays inside the data files."""
    return df.withColumns({f"{prefix}{c}": F.col(f"`{c}`") for c in columns})
