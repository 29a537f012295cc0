"""Choosing one row per key: first delivery, latest version, ambiguity.

Both choices run as a single aggregation per key (one shuffle, combined on the
map side), not as a window that gathers every row of a key into one task, so a
key holding a large share of the rows is reduced before the shuffle. For each
key the aggregation keeps the best row with the largest row digest, and the
smallest digest among rows at the same ordering value; when the two digests are
equal, all rows at the best ordering value are identical and the key is
unambiguous. Only one copy of the row travels through the shuffle. Digests are
SHA-256 of a null-safe, length-prefixed encoding of the row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from specrail.functions.checksum import row_checksum
from specrail.functions.times import wall_clock_micros



def order_number(df: DataFrame, name: str) -> Column:
    """A number that orders like column ``name`` and does not depend on the session time zone."""
    dtype = df.schema[name].dataType
    col = F.col(f"`{name}`")
    if isinstance(dtype, TimestampNTZType):
        return wall_clock_micros(col)
    if isinstance(dtype, TimestampType):
        return F.unix_micros(col)
    if isinstance(dtype, DateType):
        return F.unix_date(col).cast("long")
    if isinstance(dtype, NumericType):
        return col
    raise TypeError(f"cannot order by column {name} of type {dtype}")


def best_rows(df: DataFrame, keys: Sequence[str], order: str, latest: bool = True) -> DataFrame:
    """The per-key aggregation behind ``pick_one_per_key`` (to reuse it for several outputs)."""
    return _best(df, keys, order, latest)


def _best(df: DataFrame, keys: Sequence[str], order: str, latest: bool) -> DataFrame:
    rest = [c for c in df.columns if c not in keys]
    num = order_number(df, order)
    primary = num if latest else -num
    row = F.struct(*[F.col(f"`{c}`") for c in rest])
    digest = row_checksum(*rest, schema=df.schema)
    hi = F.max(F.struct(primary.isNotNull().alias("known"), primary.alias("o"), digest.alias("h"), row.alias("r")))
    lo = F.min(F.struct(primary.isNull().alias("unknown"), (-primary).alias("o"), digest.alias("h")))
    return df.groupBy(*keys).agg(hi.alias("_hi"), lo.alias("_lo"))


def pick_one_per_key(
    df: DataFrame, keys: Sequence[str], order: str, latest: bool = True, aggregated: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """One row per key: the one with the latest (or earliest) ``order`` value.

    Exact repeats count once. A key whose rows at the best ``order`` value still
    differ is ambiguous: it is left out of the first result and its key columns
    are returned in the second. ``aggregated`` may pass in ``best_rows`` of
    the same arguments, computed once for several uses.
    """
    agg = aggregated if aggregated is not None else _best(df, keys, order, latest)
    same = F.col("_hi.h") == F.col("_lo.h")
    chosen = agg.filter(same).select(*keys, "_hi.r.*").select(*[F.col(f"`{c}`") for c in df.columns])
    ambiguous = agg.filter(~same).select(*keys)
    return chosen, ambiguous


def first_delivery(df: DataFrame, key: Sequence[str], arrival: str) -> DataFrame:
    """The earliest-arriving row per key; keys whose earliest deliveries differ are left out."""
    chosen, _ = pick_one_per_key(df, key, arrival, latest=False)
    return chosen


def flag_ambiguous(df: DataFrame, keys: Sequence[str], order: str, flag: str = "is_ambiguous") -> DataFrame:
    """Mark rows that share their key and the key's latest ``order`` value with a different row.

    Rows with a null key column are never ambiguous (null keys do not match).
    """
    by_key = Window.partitionBy(*keys)
    by_key_order = Window.partitionBy(*keys, order)
    rest = [c for c in df.columns if c not in keys and c != order]
    row = F.struct(*[F.col(f"`{c}`") for c in rest])
    has_key = None
    for k in keys:
        t = F.col(f"`{k}`").isNotNull()
        has_key = t if has_key is None else has_key & t
    at_latest = F.col(f"`{order}`") == F.max(f"`{order}`").over(by_key)
    differs = ~F.max(row).over(by_key_order).eqNullSafe(F.min(row).over(by_key_order))
    return df.withColumn(flag, F.coalesce(has_key & at_latest & differs, F.lit(False)))
