"""Batch loads into stored targets.

Each loader takes batches in the order of their ids and a target root. ``<root>/data`` holds the
table and ``<root>/quarantine`` the rejected rows, both in one partition per batch. A batch is compared
with earlier ones only, so loading it again gives the same rows. A batch that is already loaded is
skipped; a stopped run can simply be started again.

* ``full_load``: each batch replaces the whole target.
* ``scd1_load``: incoming rows replace their key; other keys stay.
* ``scd2_load``: a changed key closes its open version and opens a new one.
* ``surrogate_key_load``: a key map that only ever gains keys.

All but the full load write only what a batch brings: which row of a key counts, and when a version
ends, is worked out when the table is read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from specrail.functions.checksum import row_checksum
from specrail.loads.batches import Batch, choice_of, no_null_key
from specrail.loads.keys import number_keys
from specrail.sinks.batches import BATCH, LOADED, WITHDRAWN, loaded_batches, read_batches, write_batch, write_batches
from specrail.sinks.writers import write_target

#: Checksum of the columns by which a stored row is compared with later ones.
CHECKSUM = "row_checksum"
#: Ending of the columns that name the folders of a partitioned full load.
FOLDER = "_folder"


def data_path(root: str) -> str:
    return f"{root}/data"


def quarantine_path(root: str) -> str:
    return f"{root}/quarantine"


def pending(spark: SparkSession, batches: Sequence[Batch], path: str, most: int | None = None) -> list[Batch]:
    """The batches that are not yet loaded, at most ``most`` of them."""
    done = loaded_batches(spark, path)
    return [b for b in batches if b.id not in done][:most]


def latest_checksums(stored: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For the keys of ``rows``, the checksum (``_stored``) that was stored last.

    Only keys, batches and checksums are read. Rows of other keys are dropped before the aggregation; Spark
    does so without moving the stored rows if ``rows`` is small.
    """
    wanted = stored.select(*keys, BATCH, CHECKSUM).join(rows.select(*keys), list(keys), "left_semi")
    return wanted.groupBy(*keys).agg(F.max_by(CHECKSUM, BATCH).alias("_stored"))


def changed_rows(rows: DataFrame, stored: DataFrame | None, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``rows`` that are new or differ in ``columns`` from the row stored last, with their checksum."""
    summed = rows.withColumn(CHECKSUM, row_checksum(*columns, schema=rows.schema))
    if stored is None:
        return summed
    known = summed.join(latest_checksums(stored, rows, keys), list(keys), "left")
    return known.filter(~F.col(CHECKSUM).eqNullSafe(F.col("_stored"))).select(*summed.columns)


def full_load(
    spark: SparkSession,
    batches: Sequence[Batch],
    root: str,
    keys: Sequence[str],
    order: str,
    partition_by: Sequence[str] = (),
    max_batches: int | None = None,
) -> DataFrame | None:
    """Each batch becomes the whole target; returns the target.

    Folders are named by copies of the ``partition_by`` columns. A folder's name cannot tell an empty text
    from null, so the values themselves stay in the files.
    """
    for batch in pending(spark, batches, quarantine_path(root), max_batches):
        with choice_of(batch, keys, order) as (chosen, quarantine):
            placed = chosen.select("*", *[F.col(f"`{c}`").alias(c + FOLDER) for c in partition_by])
            write_target(placed, "parquet", data_path(root), "replace", [c + FOLDER for c in partition_by], "static")
            write_batch(quarantine, quarantine_path(root), batch.id)
    return full_table(spark, root)


def full_table(spark: SparkSession, root: str) -> DataFrame:
    """The target of :func:`full_load` as the last batch left it."""
    stored = spark.read.parquet(data_path(root))
    return stored.select(*[f"`{c}`" for c in stored.columns if not c.endswith(FOLDER)])


def scd1_load(
    spark: SparkSession, batches: Sequence[Batch], root: str, keys: Sequence[str], order: str, max_batches: int | None = None
) -> DataFrame | None:
    """Type 1 upsert: each batch adds its chosen rows, which then count for their keys; returns the target."""
    for batch in pending(spark, batches, data_path(root), max_batches):
        with choice_of(batch, keys, order) as (chosen, quarantine):
            write_batch(quarantine, quarantine_path(root), batch.id)
            write_batch(chosen, data_path(root), batch.id)
    return scd1_table(spark, root, keys)


def scd1_table(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame | None:
    """One row per key: the one that the last batch with that key brought."""
    stored = read_batches(spark, data_path(root))
    if stored is None:
        return None
    columns = [c for c in stored.columns if c != BATCH]
    last = F.max_by(F.struct(*[F.col(f"`{c}`") for c in columns if c not in keys]), BATCH).alias("_row")
    return stored.groupBy(*keys).agg(last).select(*keys, "_row.*").select(*columns)


def _midnight(value: dt.date) -> Column:
    return F.lit(dt.date(value.year, value.month, value.day)).cast("timestamp_ntz")


def _last_key(stored: DataFrame | None, surrogate: str) -> int:
    return 0 if stored is None else int(stored.agg(F.max(surrogate)).first()[0] or 0)


def scd2_load(
    spark: SparkSession,
    batches: Sequence[Batch],
    root: str,
    keys: Sequence[str],
    order: str,
    tracked: Sequence[str],
    carried: Sequence[str] = (),
    max_batches: int | None = None,
    surrogate: str = "sk",
) -> DataFrame | None:
    """Type 2 history; returns the table as :func:`scd2_history` reads it.

    A version opens for a key that has none, or whose latest version differs in
    a ``tracked`` column (nulls compare equal). ``valid_from`` is midnight of the
    batch value, never the clock. ``carried`` columns (such as the source change
    time) come from the opening row but do not open versions. Each version gets
    a ``surrogate`` key once.
    """
    path = data_path(root)
    for batch in pending(spark, batches, path, max_batches):
        earlier = read_batches(spark, path, batch.id)
        with choice_of(batch, keys, order) as (chosen, quarantine):
            opened = changed_rows(chosen.select(*keys, *tracked, *carried), earlier, keys, tracked)
            opened = opened.persist(StorageLevel.MEMORY_AND_DISK)
            numbered, _ = number_keys(opened, keys, _last_key(earlier, surrogate), surrogate)
            write_batch(quarantine, quarantine_path(root), batch.id)
            versions = numbered.select(surrogate, *keys, *tracked, *carried, _midnight(batch.value).alias("valid_from"), CHECKSUM)
            write_batch(versions, path, batch.id)
            opened.unpersist()
    return scd2_history(spark, root, keys, surrogate)


def scd2_history(spark: SparkSession, root: str, keys: Sequence[str], surrogate: str = "sk") -> DataFrame | None:
    """Every version with ``valid_to``, the start of its key's next one (null while open), and ``is_current``.

    A key has at most one version per batch, which bounds what the window gathers.
    """
    stored = read_batches(spark, data_path(root))
    if stored is None:
        return None
    following = F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("valid_from", surrogate))
    versions = stored.withColumn("valid_to", following).withColumn("is_current", F.col("valid_to").isNull())
    return versions.drop(BATCH, CHECKSUM)


def opened_keys(spark: SparkSession, root: str, value: dt.date, keys: Sequence[str]) -> DataFrame:
    """The keys for which the batch of ``value`` opened a version in a type 2 history."""
    return read_batches(spark, data_path(root)).filter(F.col(BATCH) == str(value)).select(*keys)


def correct_history(
    spark: SparkSession,
    root: str,
    value: dt.date,
    chosen: DataFrame,
    batch: str,
    keys: Sequence[str],
    tracked: Sequence[str],
    carried: Sequence[str] = (),
    surrogate: str = "sk",
    touched: DataFrame | None = None,
) -> None:
    """Work a type 2 history out again from the batch ``value`` on, after that batch was withdrawn or corrected.

    ``chosen`` holds the row to load for each key in each batch from ``value`` on, with the batch value (whose text is
    the batch's id) in column ``batch``; earlier rows are not needed, since the history tells what was valid before.
    Without rows of ``value`` that batch is withdrawn; it can be delivered again later, with its rows in ``chosen``.
    ``touched`` holds the keys to work out again, by default those that the batch has now and those for which it had
    opened a version (see :func:`opened_keys`): without a row that changed nothing, a key's history is the same.
    Other keys' versions stay as they are, and batches before ``value`` are not written. Versions that
    start when they did keep their surrogate key, others get an unused one. All batches change at once, when the
    corrected ones are complete.
    """
    path, first = data_path(root), str(value)
    stored = read_batches(spark, path)
    now = chosen.filter(F.col(batch) == F.lit(value))
    if touched is None:
        touched = now.select(*keys).unionByName(opened_keys(spark, root, value, keys))
    touched = touched.select(*keys).distinct()
    valid = touched.join(latest_checksums(stored.filter(F.col(BATCH) < first), touched, keys), list(keys), "left")
    before = F.coalesce(F.lag(CHECKSUM).over(Window.partitionBy(*keys).orderBy(batch)), F.col("_stored"))
    mine = chosen.filter(F.col(batch) >= F.lit(value)).join(valid, list(keys))
    opened = (
        mine.withColumn(CHECKSUM, row_checksum(*tracked, schema=chosen.schema))
        .withColumn("_before", before)
        .filter(~F.col(CHECKSUM).eqNullSafe(F.col("_before")))
        .select(*keys, *tracked, *carried, F.col(batch).cast("timestamp_ntz").alias("valid_from"), CHECKSUM, F.col(batch).cast("string").alias(BATCH))
    )
    placed = opened.join(stored.select(surrogate, *keys, "valid_from"), [*keys, "valid_from"], "left").persist(StorageLevel.MEMORY_AND_DISK)
    fresh = placed.filter(F.col(surrogate).isNull()).drop(surrogate)
    numbered, _ = number_keys(fresh, [*keys, "valid_from"], _last_key(stored, surrogate), surrogate)
    later = stored.filter(F.col(BATCH) >= first)
    corrected = (
        later.join(touched, list(keys), "left_anti").unionByName(placed.filter(F.col(surrogate).isNotNull())).unionByName(numbered)
    )
    states = {b: LOADED for b in loaded_batches(spark, path) if b >= first}
    write_batches(corrected.select(*stored.columns), path, {**states, first: WITHDRAWN if now.isEmpty() else LOADED})
    placed.unpersist()


def surrogate_key_load(
    spark: SparkSession,
    batches: Sequence[Batch],
    root: str,
    keys: Sequence[str],
    first_seen: str = "first_seen",
    max_batches: int | None = None,
) -> DataFrame | None:
    """A key map: every key ever seen, its first batch value and a stable ``sk``; returns the map.

    Keys first seen in a later batch get larger keys than all earlier ones, and existing entries never change.
    """
    path = data_path(root)
    for batch in pending(spark, batches, path, max_batches):
        seen = batch.rows.filter(no_null_key(keys)).select(*keys).distinct()
        known = read_batches(spark, path, batch.id)
        new = seen if known is None else seen.join(known.select(*keys), list(keys), "left_anti")
        new = new.persist(StorageLevel.MEMORY_AND_DISK)
        numbered, _ = number_keys(new, keys, _last_key(known, "sk"))
        write_batch(numbered.select(*keys, F.lit(batch.value).alias(first_seen), "sk"), path, batch.id)
        new.unpersist()
    stored = read_batches(spark, path)
    return None if stored is None else stored.drop(BATCH)
