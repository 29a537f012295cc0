"""Targets that a job description loads batch by batch.

A target's ``load`` block says how one run changes the stored table::

    {"type": "SCD2", "keys": ["customer_bkey"], "order": "changedate", "batch": "EXTRACT_DATE",
     "checksum_columns": ["wonum", "siteid", "status"], "surrogate_key": "sur_customer_bkey"}

``type`` is ``FULL`` (replace the table), ``DELTA`` (append some rows), ``SCD1`` (replace the row of each
key) or ``SCD2`` (keep every version). ``batch`` names the run parameter that holds the run's date; a date
that is already loaded is skipped. ``order`` decides which row of a key counts. A ``DELTA`` appends rows
that are new or differ in ``checksum_columns``, or, with ``"change_type": "condition"``, those that meet
``change_condition``, a predicate in which ``$$NAME$$`` stands for a run parameter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from itertools import accumulate
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specrail.loads.batches import Batch, chosen_rows
from specrail.loads.changes import appended_table, incremental_checksum_load, incremental_condition_load
from specrail.loads.targets import (
    data_path,
    full_load,
    full_table,
    quarantine_path,
    scd1_load,
    scd1_table,
    scd2_history,
    scd2_load,
)
from specrail.operators.filters import bound_parameters
from specrail.sinks.batches import BATCH, loaded_batches, read_batches

_NEEDED = {
    "FULL": ("keys", "order", "batch"),
    "DELTA": ("keys", "order", "batch", "checksum_columns"),
    "SCD1": ("keys", "order", "batch"),
    "SCD2": ("keys", "order", "batch", "checksum_columns"),
}


def _by_condition(load: Mapping[str, Any]) -> bool:
    return str(load.get("change_type", "checksum")).lower() == "condition"


def check_load(load: Mapping[str, Any], where: str) -> None:
    """Raise ``ValueError`` naming the target when its load type or settings are wrong."""
    kind = str(load.get("type")).upper()
    if kind not in _NEEDED:
        raise ValueError(f"{where} has unknown load type {load.get('type')!r}")
    if str(load.get("change_type", "checksum")).lower() not in ("checksum", "condition"):
        raise ValueError(f"{where} has unknown change type {load['change_type']!r}")
    needed = ("keys", "order", "batch", "change_condition") if kind == "DELTA" and _by_condition(load) else _NEEDED[kind]
    missing = [n for n in needed if not load.get(n)]
    if missing:
        raise ValueError(f"{where}: load {kind} lacks {missing}")


def check_parameters(load: Mapping[str, Any], params: Mapping[str, Any]) -> None:
    """Raise ``ValueError`` when a load names a run parameter that has no value."""
    if load and params.get(load["batch"]) is None:
        raise ValueError(f"run parameter {load['batch']!r} is not set")
    bound_parameters(load.get("change_condition", ""), params)


#: The rows of a frame to load and to quarantine.
Choice = tuple[DataFrame, DataFrame]


@contextmanager
def shared_choices() -> Iterator[Callable[[DataFrame, Mapping[str, Any], Mapping[str, Any]], Choice]]:
    """A function that chooses one row per key for a target, once for all targets that take the same rows by the same keys."""
    with ExitStack() as kept:
        known: dict[str, Choice] = {}

        def choose(rows: DataFrame, target: Mapping[str, Any], load: Mapping[str, Any]) -> Choice:
            same = repr([target["frame"], target.get("columns"), target.get("partition"), load["keys"], load["order"]])
            if same not in known:
                chosen, quarantine = kept.enter_context(chosen_rows(rows, load["keys"], load["order"]))
                known[same] = chosen, quarantine.persist(StorageLevel.MEMORY_AND_DISK)
                kept.callback(quarantine.unpersist)
            return known[same]

        yield choose


def run_load(
    spark: SparkSession,
    rows: DataFrame,
    load: Mapping[str, Any],
    root: str,
    params: Mapping[str, Any],
    choose: Callable[[], Choice] | None = None,
) -> int:
    """Load ``rows`` as one batch into the table at ``root``; return the rows that the batch wrote.

    ``choose`` may give the choice of one row per key, if other targets need it too.
    """
    check_parameters(load, params)
    date = params[load["batch"]]
    date = dt.date.fromisoformat(date) if isinstance(date, str) else date
    kind, batches, keys, order = load["type"].upper(), [Batch(str(date), date, rows)], load["keys"], load["order"]
    if str(date) in loaded_batches(spark, quarantine_path(root) if kind == "FULL" else data_path(root)):
        return 0
    if choose and not (kind == "DELTA" and _by_condition(load)):
        batches[0].choice = choose()
    if kind == "FULL":
        return full_load(spark, batches, root, keys, order, load.get("partition_by", ())).count()
    if kind == "DELTA" and _by_condition(load):
        incremental_condition_load(spark, batches, root, load["change_condition"], params, keys, order)
    elif kind == "DELTA":
        incremental_checksum_load(spark, batches, root, keys, order, load["checksum_columns"])
    elif kind == "SCD1":
        scd1_load(spark, batches, root, keys, order)
    else:
        surrogate = load.get("surrogate_key", "sk")
        scd2_load(spark, batches, root, keys, order, load["checksum_columns"], [order], surrogate=surrogate)
    return batch_rows(spark, data_path(root), str(date)).count()


def batch_rows(spark: SparkSession, path: str, batch: str) -> DataFrame:
    """What one batch wrote to a table of batches."""
    return read_batches(spark, path).filter(F.col(BATCH) == batch)


def rows_after_batches(spark: SparkSession, load: Mapping[str, Any], root: str) -> dict[str, int]:
    """How many rows the table at ``root`` had after each of its batches, from what each batch added.

    Not for ``FULL`` loads, which keep their last batch only.
    """
    stored = read_batches(spark, data_path(root))
    if load["type"].upper() == "SCD1":
        stored = stored.groupBy(*load["keys"]).agg(F.min(BATCH).alias(BATCH))
    added = dict(stored.groupBy(BATCH).count().collect())
    batches = sorted(loaded_batches(spark, data_path(root)))
    return dict(zip(batches, accumulate(added.get(b, 0) for b in batches)))


def loaded_table(spark: SparkSession, load: Mapping[str, Any], root: str) -> DataFrame | None:
    """The table at ``root`` as it stands after its latest load."""
    kind = load["type"].upper()
    if kind == "FULL":
        return full_table(spark, root)
    if kind == "SCD1":
        return scd1_table(spark, root, load["keys"])
    if kind == "SCD2":
        return scd2_history(spark, root, load["keys"], load.get("surrogate_key", "sk"))
    return appended_table(spark, root)
