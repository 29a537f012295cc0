"""Row filters: a comparison with a literal, a compound SQL predicate, a SQL fragment."""

from __future__ import annotations

import re
from collections.abc import Mapping
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from specrail.functions.numbers import PLAIN_DECIMAL, plain_number

_COMPARISONS = {
    "=": lambda a, b: a == b,
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "<>": lambda a, b: a != b,
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
    ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b,
}


def filter_compare(df: DataFrame, column: str, operator: str, value: Any) -> DataFrame:
    """Keep rows where ``column operator value`` is true; a null comparison drops the row.

    A text column compared with a number is read as a plain decimal number, so
    junk text drops the row instead of failing the job.
    """
    if operator not in _COMPARISONS:
        raise ValueError(f"unknown comparison {operator!r}")
    left = F.col(f"`{column}`")
    dtype = df.schema[column].dataType
    if isinstance(dtype, StringType) and isinstance(value, (int, float)) and not isinstance(value, bool):
        left = plain_number(left)
    elif isinstance(dtype, NumericType) and isinstance(value, str):
        if not re.fullmatch(PLAIN_DECIMAL.replace(r"\z", ""), value.strip()):
            raise ValueError(f"column {column} holds numbers; {value!r} is not one")
        value = F.lit(Decimal(value.strip()))
    return df.filter(_COMPARISONS[operator](left, value if not isinstance(value, str) else F.lit(value)))


_QUOTED = r"'(?:[^']|'')*'"
_PARAMETER = re.compile(rf"({_QUOTED})|\$\$(\w+)\$\$|(?<![:\w]):([A-Za-z_]\w*)")
_NAMED = re.compile(r"\$\$(\w+)\$\$")


def bound_parameters(expression: str, params: Mapping[str, Any]) -> tuple[str, dict[str, Any]]:
    """Replace run parameters in a predicate by markers; return it with the values to bind.

    Parameters are written ``$$NAME$$`` or ``:NAME``. Within quoted text, ``$$NAME$$`` stands for the value as
    text. One without a value is an error.
    """
    used = {}

    def marker(name: str) -> str:
        if params.get(name) is None:
            raise ValueError(f"run parameter {name!r} is not set")
        used[name] = params[name]
        return f":{name}"

    def replaced(match: re.Match) -> str:
        quoted, name, short = match.groups()
        if quoted is None:
            return marker(name) if name else marker(short) if short in params else match.group(0)
        parts = _NAMED.split(quoted[1:-1])
        if len(parts) == 3 and not parts[0] and not parts[2]:
            return marker(parts[1])
        texts = [f"string({marker(part)})" if i % 2 else f"'{part}'" for i, part in enumerate(parts)]
        return texts[0] if len(texts) == 1 else f"concat({', '.join(texts)})"

    return _PARAMETER.sub(replaced, expression), used


def filter_compound(df: DataFrame, expression: str, params: Mapping[str, Any] | None = None) -> DataFrame:
    """Keep rows matching a Spark SQL predicate, such as ``score > 20 AND approved = 'Y'``.

    With ``params`` the predicate may name run parameters, see :func:`bound_parameters`. Their values are
    bound, never pasted into the text.
    """
    condition, used = bound_parameters(expression, params) if params else (expression, {})
    if not used:
        return df.filter(F.expr(expression))
    condition = condition.replace("{", "{{").replace("}", "}}")
    return df.sparkSession.sql(f"SELECT * FROM {{rows}} WHERE {condition}", args=used, rows=df)


def filter_sql(df: DataFrame, column: str, fragment: str, params: Mapping[str, Any] | None = None) -> DataFrame:
    """Keep rows matching ``<column> <fragment>``, such as ``status`` + ``= 'APPR'`` or ``IN (...)``."""
    return filter_compound(df, f"`{column}` {fragment}", params)
