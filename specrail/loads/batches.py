"""Splitting an input into ordered batches and choosing one row per key in each."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specrail.operators.dedup import best_rows, pick_one_per_key


@dataclass
class Batch:
    """One batch of an input: its id, its value in the batch column, its rows.

    Loads compare ids as text to tell which batch is earlier, as fits dates. ``choice`` may hold the rows to load
    and to quarantine, as ``choose_rows`` gives them, when several targets with the same keys load the batch.
    """

    id: str
    value: Any
    rows: DataFrame
    choice: tuple[DataFrame, DataFrame] | None = None


def batches_by(df: DataFrame, column: str) -> list[Batch]:
    """One batch per distinct value of ``column``, in ascending order.

    Only the distinct batch values reach the driver (one per extract or day);
    each batch is a filter that Spark pushes down to the scan. A row without a
    batch value belongs to no batch, so it is an error.
    """
    values = [r[0] for r in df.select(column).distinct().collect()]
    if None in values:
        raise ValueError(f"rows without {column} belong to no batch")
    values.sort()
    return [Batch(str(v), v, df.filter(F.col(column) == F.lit(v))) for v in values]


def no_null_key(keys: Sequence[str]) -> Column:
    """True for rows that have a value in every key column."""
    return reduce(and_, [F.col(f"`{k}`").isNotNull() for k in keys])


def _repeated_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.filter(no_null_key(keys)).groupBy(*keys).agg(F.count("*").alias("_n")).filter("_n > 1")


def _doubtful(rows: DataFrame, keys: Sequence[str], repeated: DataFrame) -> DataFrame:
    """The rows that have a null key column or share their key, found in one pass over ``rows``."""
    marked = rows.join(repeated, list(keys), "left")
    return marked.filter(F.col("_n").isNotNull() | ~no_null_key(keys)).select(*rows.columns)


def _split(
    rows: DataFrame, keys: Sequence[str], order: str, repeated: DataFrame, doubtful: DataFrame, best: DataFrame
) -> tuple[DataFrame, DataFrame]:
    picked, _ = pick_one_per_key(doubtful, keys, order, latest=True, aggregated=best)
    single = rows.filter(no_null_key(keys)).join(repeated, list(keys), "left_anti").select(*rows.columns)
    tied = best.filter(F.col("_hi.h") != F.col("_lo.h")).select(*keys, F.col(f"_hi.r.{order}").alias("_latest"))
    differing = doubtful.join(tied, list(keys)).filter(F.col(order).eqNullSafe(F.col("_latest"))).select(*rows.columns)
    quarantine = (
        doubtful.filter(~no_null_key(keys)).withColumn("reason", F.lit("null_key"))
        .unionByName(differing.withColumn("reason", F.lit("ambiguous_duplicate")))
        .distinct()
    )
    return single.unionByName(picked), quarantine


def choose_rows(rows: DataFrame, keys: Sequence[str], order: str) -> tuple[DataFrame, DataFrame]:
    """The row to load per key, and the rows to quarantine.

    Exact repeats count once. Rows with a null key column are quarantined as
    ``null_key``. Of different rows sharing a key the one with the latest
    ``order`` wins; if different rows share that latest ``order`` too, the key
    is not loaded and those rows are quarantined as ``ambiguous_duplicate``.
    """
    repeated = _repeated_keys(rows, keys)
    doubtful = _doubtful(rows, keys, repeated)
    return _split(rows, keys, order, repeated, doubtful, best_rows(doubtful.filter(no_null_key(keys)), keys, order))


@contextmanager
def chosen_rows(rows: DataFrame, keys: Sequence[str], order: str) -> Iterator[tuple[DataFrame, DataFrame]]:
    """``choose_rows`` with the keys that have several rows, those rows and their choice kept for the duration of the block.

    Those keys are counted out first. If they are few, as in most extracts, Spark sends them to
    every task, and the rows of all other keys are taken as they are, without being moved.
    """
    repeated = _repeated_keys(rows, keys).persist(StorageLevel.MEMORY_AND_DISK)
    repeated.count()
    doubtful = _doubtful(rows, keys, repeated).persist(StorageLevel.MEMORY_AND_DISK)
    best = best_rows(doubtful.filter(no_null_key(keys)), keys, order).persist(StorageLevel.MEMORY_AND_DISK)
    best.count()
    try:
        yield _split(rows, keys, order, repeated, doubtful, best)
    finally:
        for kept in (best, doubtful, repeated):
            kept.unpersist()


@contextmanager
def choice_of(batch: Batch, keys: Sequence[str], order: str) -> Iterator[tuple[DataFrame, DataFrame]]:
    """The rows of ``batch`` to load and to quarantine: those it came with, else those of ``chosen_rows``."""
    if batch.choice is not None:
        yield batch.choice
    else:
        with chosen_rows(batch.rows, keys, order) as choice:
            yield choice
