"""Arithmetic on columns that may hold numbers as text.

Feeds land with every column as text, so arithmetic first reads text operands
as plain decimal numbers: optional sign, digits, optional fraction, with
surrounding spaces ignored. Anything else ('7,5', 'abc', '', '1e3', 'NaN')
becomes null instead of failing the job, whatever the session's ANSI setting.
Numeric columns are used as they are. All folds use the ``try_*`` functions,
so overflow and a zero divisor give null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

# A plain decimal number: sign, digits, optional fraction; no exponent, no grouping.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(c: str | Column) -> Column:
    """True when the text, spaces trimmed, is a plain decimal number."""
    return F.trim(_col(c)).rlike(PLAIN_DECIMAL)


def plain_number(c: str | Column, dtype: str = "double") -> Column:
    """Text read as a plain decimal number of ``dtype``; null when it is not one."""
    text = F.trim(_col(c))
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(dtype))


def as_number(df: DataFrame, name: str, dtype: str = "double") -> Column:
    """A column of ``df`` as a number: text is parsed, numeric types pass through."""
    field = df.schema[name].dataType
    if isinstance(field, StringType):
        return plain_number(name, dtype)
    if isinstance(field, NumericType):
        return F.col(name)
    return F.col(name).try_cast(dtype)


def add(*cols: Column) -> Column:
    """Sum of the operands; null if any is null or the sum overflows."""
    return reduce(F.try_add, cols)


def subtract(*cols: Column) -> Column:
    """Left fold ``(a - b) - c``."""
    return reduce(F.try_subtract, cols)


def multiply(*cols: Column) -> Column:
    """Product of the operands."""
    return reduce(F.try_multiply, cols)


def divide(*cols: Column) -> Column:
    """Left fold of true division ``(a / b) / c``; a zero divisor gives null."""
    return reduce(F.try_divide, cols)
