"""Change detection and incremental (append-only) loads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from specrail.functions.checksum import row_checksum
from specrail.loads.batches import Batch, choice_of, choose_rows, no_null_key
from specrail.loads.targets import CHECKSUM, changed_rows, data_path, pending, quarantine_path
from specrail.operators.filters import filter_compound
from specrail.sinks.batches import BATCH, read_batches, write_batch


def label_changes(
    chosen: DataFrame, keys: Sequence[str], batch: str, columns: Sequence[str], label: str = "change_type"
) -> DataFrame:
    """Label each key in each batch ``new``, ``changed`` or ``unchanged`` by checksum.

    ``chosen`` holds at most one row per key per batch, for all batches at once.
    A row counts as stored when it is new or changed, so the checksum stored
    for a key is always that of its previous appearance; comparing with the
    previous appearance (a window per key, ordered by batch) gives the same
    labels as loading batch by batch, in one pass.
    """
    summed = chosen.withColumn("_sum", row_checksum(*columns, schema=chosen.schema))
    prev = F.lag("_sum").over(Window.partitionBy(*keys).orderBy(batch))
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(batch)) == 1
    return summed.withColumn(
        label,
        F.when(first, F.lit("new")).when(F.col("_sum") != prev, F.lit("changed")).otherwise(F.lit("unchanged")),
    ).drop("_sum")


def incremental_checksum_load(
    spark: SparkSession,
    batches: Sequence[Batch],
    root: str,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str],
    stamp: str = "load_date",
    max_batches: int | None = None,
) -> DataFrame | None:
    """Append each batch's new and changed rows, stamped with the batch value; returns the target.

    Each row is stored with its checksum, so a batch reads back only keys and checksums. Stored rows
    are never rewritten. Re-sending the same rows as a new batch appends nothing, because they are unchanged.
    """
    path = data_path(root)
    for batch in pending(spark, batches, path, max_batches):
        with choice_of(batch, keys, order) as (chosen, quarantine):
            rows = changed_rows(chosen, read_batches(spark, path, batch.id), keys, columns)
            write_batch(quarantine, quarantine_path(root), batch.id)
            write_batch(rows.select(*chosen.columns, F.lit(batch.value).alias(stamp), CHECKSUM), path, batch.id)
    return appended_table(spark, root)


def appended_table(spark: SparkSession, root: str) -> DataFrame | None:
    """Every row that an incremental load has appended."""
    stored = read_batches(spark, data_path(root))
    return None if stored is None else stored.drop(BATCH, CHECKSUM)


def incremental_condition_load(
    spark: SparkSession,
    batches: Sequence[Batch],
    root: str,
    condition: str,
    params: Mapping[str, Any],
    keys: Sequence[str],
    order: str | None = None,
    stamp: str = "load_date",
) -> DataFrame | None:
    """Append the distinct rows of each batch that a parameterised condition selects; returns the target.

    With ``order``, a key's latest selected row is loaded, and none if different rows are the latest. Rows that have
    a null key column, or lose in this way, are quarantined.
    """
    path = data_path(root)
    for batch in pending(spark, batches, path):
        picked = filter_compound(batch.rows, condition, params).distinct()
        if order:
            loaded, quarantine = choose_rows(picked, keys, order)
        else:
            loaded = picked.filter(no_null_key(keys))
            quarantine = picked.filter(~no_null_key(keys)).withColumn("reason", F.lit("null_key"))
        write_batch(quarantine, quarantine_path(root), batch.id)
        write_batch(loaded.withColumn(stamp, F.lit(batch.value)), path, batch.id)
    return appended_table(spark, root)
