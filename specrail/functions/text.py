"""String functions used by string steps. Lengths count characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lpad_cut(c: str | Column, length: int, pad: str = " ") -> Column:
    """Left-pad to ``length`` with ``pad``; longer values are cut to their first ``length``."""
    return F.lpad(_col(c), int(length), pad)


def substring(c: str | Column, position: int, count: int) -> Column:
    """``count`` characters from 1-based ``position``; a negative position counts from the end."""
    return F.substring(_col(c), int(position), int(count))


def substring_to_end(c: str | Column, position: int) -> Column:
    """Everything from ``position`` on; ``-5`` gives the last five characters, or all of a shorter value."""
    return F.substr(_col(c), F.lit(int(position)))


def trim_spaces(c: str | Column) -> Column:
    """Strip spaces (not tabs) from both ends."""
    return F.trim(_col(c))


def rtrim_spaces(c: str | Column) -> Column:
    """Strip trailing spaces."""
    return F.rtrim(_col(c))


def ltrim_spaces(c: str | Column) -> Column:
    """Strip leading spaces."""
    return F.ltrim(_col(c))


def normalise_code(c: str | Column) -> Column:
    """A code such as a site or status without surrounding spaces, upper-cased."""
    return F.upper(F.trim(_col(c)))
