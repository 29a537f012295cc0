"""Validation rules that send rows to quarantine with a reason.

Rules add an array column of reasons; ``split_by_reasons`` turns it into a
quarantine frame (the full row plus one ``reason`` per failed rule) and a clean
frame (rows with no reason, unchanged).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specrail.functions.numbers import is_plain_decimal
from specrail.functions.text import normalise_code
from specrail.functions.times import WALL_CLOCK_FORMAT, parse_wall_clock
from specrail.operators.dedup import flag_ambiguous

# The work-order status codes a status feed may carry.
STATUS_CODES = ("WAPPR", "APPR", "WSCH", "WMATL", "INPRG", "COMP", "CLOSE", "CAN")

REASONS = "reasons"


def _reasons(*pairs: tuple[str, Column]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]))


def status_row_reasons(df: DataFrame, fmt: str = WALL_CLOCK_FORMAT) -> list[tuple[str, Column]]:
    """Row-level checks of a status change: its time text and its status code."""
    status = F.col("status")
    norm = normalise_code(status)
    codes = list(STATUS_CODES)
    return [
        ("bad_changedate", parse_wall_clock("changedate", fmt).isNull()),
        ("null_status", status.isNull()),
        ("nonstandard_status", status.isNotNull() & ~status.isin(codes) & norm.isin(codes)),
        ("unknown_status", status.isNotNull() & ~norm.isin(codes)),
    ]


def status_feed_checks(df: DataFrame, with_redelivery: bool = True) -> DataFrame:
    """Add the reasons a status change is rejected or suspect.

    ``redelivered`` (the id occurs in more than one row) needs every delivery
    of an id, so it is computed per id; stream jobs, which see one batch at a
    time, leave it out.
    """
    pairs = status_row_reasons(df)
    if with_redelivery:
        deliveries = F.count(F.lit(1)).over(Window.partitionBy("wostatusid"))
        pairs.append(("redelivered", deliveries > 1))
    return df.withColumn(REASONS, _reasons(*pairs))


def snapshot_checks(
    df: DataFrame,
    keys: Sequence[str] = ("wonum", "siteid"),
    batch: str = "extract_date",
    order: str = "changedate",
) -> DataFrame:
    """Add the reasons a work-order extract row is rejected or suspect."""
    flagged = flag_ambiguous(df, [*keys, batch], order, flag="_ambiguous")
    key_null = None
    for k in keys:
        t = F.col(k).isNull()
        key_null = t if key_null is None else key_null | t
    hrs = F.col("est_labor_hrs")
    return flagged.withColumn(
        REASONS,
        _reasons(
            ("null_key", key_null),
            ("ambiguous_duplicate", F.col("_ambiguous")),
            ("bad_est_labor_hrs", hrs.isNotNull() & ~is_plain_decimal(hrs)),
            ("bad_reportdate", parse_wall_clock("reportdate").isNull()),
        ),
    ).drop("_ambiguous")


def split_by_reasons(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantine rows with one ``reason`` each, clean rows without the reasons column)."""
    quarantine = df.filter(F.size(REASONS) > 0).select(
        *[c for c in df.columns if c != REASONS], F.explode(REASONS).alias("reason")
    )
    clean = df.filter(F.size(REASONS) == 0).drop(REASONS)
    return quarantine, clean
