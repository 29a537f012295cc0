"""Null-safe row checksums for change detection.

Each value is encoded with an explicit null marker and a length prefix before
hashing, so ``('a', null)`` and ``(null, 'a')`` differ, a null differs from
every text including the empty string, and no separator inside a value can
make two rows collide.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType


def _encode(name: str, schema: StructType | None) -> list[Column]:
    """What stands before a value, and the value as text (null for null, which ``concat_ws`` leaves out)."""
    col = F.col(f"`{name}`")
    if schema is not None and isinstance(schema[name].dataType, TimestampType):
        # instants as microseconds: their text form depends on the session zone and repeats in autumn
        col = F.unix_micros(col)
    text = col.cast("string")
    return [F.coalesce(F.concat(F.lit("V"), F.length(text).cast("string"), F.lit(":")), F.lit("N")), text]


def row_checksum(*names: str, schema: StructType | None = None) -> Column:
    """SHA-256 of the encoded values of ``names``, as hex text.

    Pass the frame's ``schema`` so that ``TIMESTAMP`` values are encoded as
    instants rather than as session-zone text. All values are joined by one
    flat ``concat_ws``: a nested ``concat`` per value makes the generated code of
    a wide row too long for the JVM to compile, and every row of the scan slow.
    """
    return F.sha2(F.concat_ws("", *[part for n in names for part in _encode(n, schema)]), 256)
