"""Joins between named frames.

Keys are pairs ``(left column, right column)``; plain equality is used, so
null keys never match. Right-side columns whose names clash with the left side
are kept under a suffix (``salary`` becomes ``salary_right``) so the result can
always be written. An extra predicate may mix in inequalities; keep at least one
equality pair so Spark can use a hash or sort-merge join rather than a nested
loop.

``join_with_hot_keys`` handles a large side in which a few keys hold a big share
of the rows: it deals those keys' rows over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specrail.operators.profile import frequent_keys

_HOW = {
    "inner": "inner",
    "left": "left",
    "leftouter": "left",
    "left_outer": "left",
    "right": "right",
    "rightouter": "right",
    "right_outer": "right",
    "full": "full",
    "outer": "full",
    "fullouter": "full",
    "full_outer": "full",
    "semi": "left_semi",
    "leftsemi": "left_semi",
    "left_semi": "left_semi",
    "anti": "left_anti",
    "leftanti": "left_anti",
    "left_anti": "left_anti",
}

KeyPairs = Sequence[tuple[str, str]] | Sequence[str]


def join_type(how: str) -> str:
    """Normalise a join type name; unknown names are an error."""
    key = how.strip().lower()
    if key not in _HOW:
        raise ValueError(f"unknown join type {how!r}")
    return _HOW[key]


def _pairs(on: KeyPairs) -> list[tuple[str, str]]:
    return [(k, k) if isinstance(k, str) else (k[0], k[1]) for k in on]


def _suffixed(left: DataFrame, right: DataFrame, suffix: str) -> tuple[DataFrame, dict[str, str]]:
    """Rename right columns that clash with a left one, whatever the case, to a name not yet in use."""
    taken = {c.lower() for c in left.columns}
    free = taken | {c.lower() for c in right.columns if c.lower() not in taken}
    names = {}
    for c in right.columns:
        name = c
        if c.lower() in taken:
            while (name := f"{name}{suffix}").lower() in free:
                pass
            free.add(name.lower())
        names[c] = name
    return right.toDF(*[names[c] for c in right.columns]), names


def join_frames(
    left: DataFrame,
    right: DataFrame,
    on: KeyPairs = (),
    how: str = "inner",
    condition: str | None = None,
    suffix: str = "_right",
) -> DataFrame:
    """Join two frames on key pairs and an optional extra SQL predicate.

    Clashing right-side columns are renamed with ``suffix`` before the join, so
    ``condition`` refers to them by their new names (``salary > salary_right``).
    Semi and anti joins return left columns only.
    """
    kind = join_type(how)
    pairs = _pairs(on)
    if not pairs and not condition:
        raise ValueError("a join needs key pairs or a condition")
    renamed, names = _suffixed(left, right, suffix)
    cond = None
    for lcol, rcol in pairs:
        term = left[f"`{lcol}`"] == renamed[f"`{names[rcol]}`"]
        cond = term if cond is None else cond & term
    if condition:
        cond = F.expr(condition) if cond is None else cond & F.expr(condition)
    return left.join(renamed, on=cond, how=kind)


def join_with_hot_keys(
    big: DataFrame,
    small: DataFrame,
    on: KeyPairs,
    how: str = "left",
    suffix: str = "_right",
    min_share: float = 0.01,
    slices: int = 64,
) -> DataFrame:
    """Inner or left join of a large, possibly skewed side with a smaller side.

    The rows of a hot key, and those without a key, are dealt over ``slices`` by a hash of the row.
    The other side's rows of hot keys are repeated once per slice, so that a single join on key and
    slice finds every pair and no task receives all rows of a key.
    """
    kind = join_type(how)
    if kind not in ("inner", "left"):
        raise ValueError("join_with_hot_keys supports inner and left joins")
    pairs = _pairs(on)
    lkeys, rkeys = [lk for lk, _ in pairs], [rk for _, rk in pairs]
    hot = frequent_keys(big, lkeys, min_share).select(*lkeys).withColumn("_hot", F.lit(True))
    no_key = F.lit(False)
    for k in lkeys:
        no_key = no_key | F.col(f"`{k}`").isNull()
    dealt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in big.columns]), F.lit(slices)).cast("int")
    sliced = big.join(F.broadcast(hot), lkeys, "left").select(
        *big.columns, F.when(F.col("_hot") | no_key, dealt).otherwise(0).alias("_slice")
    )
    every = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(slices - 1))).otherwise(F.array(F.lit(0)))
    repeated = small.join(F.broadcast(hot.toDF(*rkeys, "_hot")), rkeys, "left").select(
        *small.columns, F.explode(every).alias("_part")
    )
    return join_frames(sliced, repeated, [*pairs, ("_slice", "_part")], kind, suffix=suffix).drop("_slice", "_part")
