"""Stream jobs: first-delivery dedup, current status, type 1 merge, hourly counts, quarantine.

Each micro-batch writes one partition of every table that the job keeps, under its own id, and a
micro-batch that is delivered again replaces its own rows. Derived tables are brought up to date for the keys that
a micro-batch touches; the others are not read. What a job answers does not depend on how files were spread
over micro-batches, on their order, or on how late a row came.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from specrail.functions.text import normalise_code
from specrail.functions.times import hour_start, parse_wall_clock, to_utc
from specrail.loads.batches import chosen_rows
from specrail.operators.dedup import best_rows
from specrail.operators.quality import split_by_reasons, status_feed_checks
from specrail.sinks.batches import BATCH, loaded_batches, read_batches, write_batch

KEY, ARRIVAL = ("wostatusid",), "loaded_at"
CONFLICT = "_conflict"
#: How many micro-batches had been taken in when a row was worked out: of a key's rows, the highest counts.
TURN = "_turn"
ORDER_KEY = ["wonum", "site_code"]


def landed_stream(spark: SparkSession, folder: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _run(writer, checkpoint: str) -> dict:
    """Process everything available now, then stop; return the last progress report."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return {"progress": query.recentProgress}


def _batch_id(checkpoint: str, epoch: int) -> str:
    """Names a micro-batch by its number and its stream, as each checkpoint counts from 0."""
    return f"{hashlib.sha256(checkpoint.encode()).hexdigest()[:12]}-{epoch:010d}"


def _each_batch(source: DataFrame, checkpoint: str, *steps: Callable[[DataFrame, str], None]) -> dict:
    """Hand each micro-batch and its id to every step in turn."""

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        for step in steps:
            step(batch, _batch_id(checkpoint, epoch))
        batch.unpersist()

    return _run(source.writeStream.foreachBatch(handle), checkpoint)


def _newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of each key that was worked out last."""
    rest = [c for c in rows.columns if c not in (*keys, BATCH, TURN)]
    last = F.max_by(F.struct(*rest), F.struct(TURN, BATCH)).alias("_row")
    return rows.groupBy(*keys).agg(last).select(*keys, "_row.*")


# First delivery per status change.


def _deliveries(batch: DataFrame) -> DataFrame:
    """Each key's earliest delivery, marked where different rows arrived at that same time."""
    best = best_rows(batch.withColumn(CONFLICT, F.lit(False)) if CONFLICT not in batch.columns else batch, KEY, ARRIVAL, latest=False)
    rows = best.select(*KEY, "_hi.r.*", (F.col("_hi.h") != F.col("_lo.h")).alias("_differ"))
    rows = rows.withColumn(CONFLICT, F.col(CONFLICT) | F.col("_differ"))
    return rows.select(*[c for c in batch.columns if c != CONFLICT], CONFLICT)


def _first(stored: DataFrame) -> DataFrame:
    return _deliveries(stored.drop(BATCH)).where(~F.col(CONFLICT)).drop(CONFLICT)


def first_deliveries(spark: SparkSession, target: str) -> DataFrame | None:
    """The first delivery of each status change in a table that a feed stream keeps."""
    stored = read_batches(spark, f"{target}/deliveries")
    return None if stored is None else _first(stored)


def _keep_deliveries(target: str) -> Callable[[DataFrame, str], None]:
    return lambda batch, bid: write_batch(_deliveries(batch), f"{target}/deliveries", bid)


def dedup_stream(
    spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str, files_per_trigger: int | None = None
) -> dict:
    """Keep the first delivery of each status change; read it with :func:`first_deliveries`."""
    return _each_batch(landed_stream(spark, source, schema, files_per_trigger), checkpoint, _keep_deliveries(target))


# Current status per work order.


def _usable_changes(df: DataFrame) -> DataFrame:
    return df.select(
        "wonum",
        normalise_code("siteid").alias("site_code"),
        normalise_code("status").alias("status"),
        parse_wall_clock("changedate").alias("changed_at"),
        "wostatusid",
    ).filter(F.col("status").isNotNull() & F.col("changed_at").isNotNull())


def _latest(changes: DataFrame) -> DataFrame:
    best = F.max(F.struct("changed_at", "wostatusid", "status")).alias("change")
    return changes.groupBy(*ORDER_KEY).agg(best)


def current_status_stream(
    spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str, files_per_trigger: int | None = None
) -> dict:
    """Keep the latest status of each work order, read with :func:`current_status`, as changes come in.

    A change replaces the stored one if it is later. Only if the stored change itself no longer counts, because an
    earlier or a conflicting delivery of it came, is the work order's history read again.
    """
    stored_path, path = f"{target}/deliveries", f"{target}/current"

    def upsert(batch: DataFrame, bid: str) -> None:
        stored = read_batches(spark, stored_path)
        ids = batch.select(*KEY).distinct()
        changes = _usable_changes(_first(stored.join(ids, list(KEY), "left_semi"))).persist(StorageLevel.MEMORY_AND_DISK)
        kept = read_batches(spark, path)
        updated = _latest(changes)
        if kept is not None:
            kept = _newest(kept.where(F.col(BATCH) != bid), ORDER_KEY).where("change is not null")
            named = kept.select(*ORDER_KEY, "change.*")
            again = named.join(ids, list(KEY), "left_semi").join(changes, changes.columns, "left_anti").select(*ORDER_KEY).distinct()
            again = again.persist(StorageLevel.MEMORY_AND_DISK)
            touched = updated.select(*ORDER_KEY).unionByName(again).distinct()
            both = updated.unionByName(kept.join(touched, ORDER_KEY, "left_semi")).join(again, ORDER_KEY, "left_anti")
            updated = both.groupBy(*ORDER_KEY).agg(F.max("change").alias("change"))
            if not again.isEmpty():
                placed = stored.withColumn("site_code", normalise_code("siteid")).join(again, ORDER_KEY, "left_semi")
                history = stored.join(placed.select(*KEY).distinct(), list(KEY), "left_semi")
                updated = updated.unionByName(again.join(_latest(_usable_changes(_first(history))), ORDER_KEY, "left"))
        turn = F.lit(len(loaded_batches(spark, stored_path))).alias(TURN)
        write_batch(updated.select("*", turn), path, bid)
        changes.unpersist()

    landed = landed_stream(spark, source, schema, files_per_trigger)
    return _each_batch(landed, checkpoint, _keep_deliveries(target), upsert)


def current_status(spark: SparkSession, target: str) -> DataFrame | None:
    """The latest status per (wonum, site_code) in a table that :func:`current_status_stream` keeps."""
    kept = read_batches(spark, f"{target}/current")
    if kept is None:
        return None
    rows = _newest(kept, ORDER_KEY).where("change is not null")
    return rows.select(*ORDER_KEY, "change.status", "change.changed_at", "change.wostatusid")


# Type 1 merge of whole extracts.


def snapshot_scd1_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    target: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    keys: Sequence[str] = ("wonum", "siteid"),
    extract: str = "extract_date",
    order: str = "changedate",
) -> dict:
    """Merge extracts into a type 1 target as their files land; read it with :func:`merged_extracts`.

    Rows that are not loaded go to a quarantine. If an extract comes in several micro-batches, the choice for its keys is
    made again over all its rows so far; one that comes whole is not compared with what is stored.
    """
    path, rule = f"{target}/landed", [extract, *keys]

    def merge(batch: DataFrame, bid: str) -> None:
        write_batch(batch, path, bid)
        days = [r[0] for r in batch.select(extract).distinct().collect()]
        of_days = read_batches(spark, path).where(F.col(extract).isin(days))
        more = not of_days.where(F.col(BATCH) != bid).isEmpty()
        touched = batch.select(*rule).dropna().distinct()
        rows = batch
        if more:
            rows = of_days.drop(BATCH).join(touched, rule, "left_semi").unionByName(batch.where(" or ".join(f"`{k}` is null" for k in rule)))
        turn = F.lit(len(loaded_batches(spark, path))).alias(TURN)
        with chosen_rows(rows, rule, order) as (chosen, quarantine):
            settled = chosen.select(*rule, F.struct(*[c for c in chosen.columns if c not in rule]).alias("row"))
            settled = touched.join(settled, rule, "left") if more else settled
            write_batch(quarantine.select("*", turn), f"{target}/quarantine", bid)
            write_batch(settled.select("*", turn), f"{target}/current", bid)

    return _each_batch(landed_stream(spark, source, schema, files_per_trigger), checkpoint, merge)


def merged_extracts(
    spark: SparkSession, target: str, keys: Sequence[str] = ("wonum", "siteid"), extract: str = "extract_date"
) -> tuple[DataFrame, DataFrame] | None:
    """The type 1 target, and the rows of each extract kept out of it with their reason.

    Of a key's extracts, the latest one in which it was loaded wins.
    """
    kept = read_batches(spark, f"{target}/current")
    if kept is None:
        return None
    # Dealt by key once, the rows are in place for both choices.
    rows = _newest(kept.repartition(*keys), [extract, *keys]).where("row is not null")
    last = F.max_by(F.struct(extract, "row"), extract).alias("last")
    current = rows.groupBy(*keys).agg(last).select(f"last.{extract}", *keys, "last.row.*")
    return current, read_batches(spark, f"{target}/quarantine").drop(BATCH, TURN).distinct()


# Hourly counts.


def hourly_counts(spark: SparkSession, target: str) -> DataFrame | None:
    """Changes per UTC hour and status over all first deliveries so far."""
    moves = read_batches(spark, f"{target}/hours")
    if moves is None:
        return None
    return moves.groupBy("hour_start", "status").agg(F.sum("changes").alias("changes")).where("changes > 0")


def hourly_counts_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    target: str,
    checkpoint: str,
    zone: str = "America/New_York",
    lateness_hours: int = 45 * 24,
    files_per_trigger: int | None = None,
) -> dict:
    """Count changes for :func:`hourly_counts`, and emit counts as hours close.

    A micro-batch adds the changes that it brings and takes back those whose first delivery it corrects, so only
    earlier deliveries of its own changes are read. An hour is emitted when the watermark (the latest hour seen less
    ``lateness_hours``) has passed its end. If a later row changes its count, the hour is emitted
    again with the right one; an hour first seen behind the watermark is emitted then.
    """
    keys, path = ["hour_start", "status"], f"{target}/emitted"

    def by_hour(deliveries: DataFrame, sign: int) -> DataFrame:
        event = to_utc(parse_wall_clock("changedate"), zone)
        hours = _first(deliveries).select(hour_start(event).alias("hour_start"), normalise_code("status").alias("status"))
        return hours.dropna().withColumn("changes", F.lit(sign))

    def count(batch: DataFrame, bid: str) -> None:
        stored = read_batches(spark, f"{target}/deliveries").join(batch.select(*KEY).distinct(), list(KEY), "left_semi")
        moves = by_hour(stored, 1).unionByName(by_hour(stored.where(F.col(BATCH) != bid), -1))
        moves = moves.groupBy(*keys).agg(F.sum("changes").alias("changes")).where("changes != 0")
        write_batch(moves, f"{target}/hours", bid)

    def emit(batch: DataFrame, bid: str) -> None:
        counts = hourly_counts(spark, target)
        latest = counts.agg(F.max("hour_start")).first()[0]
        if latest is None:
            return
        watermark = (latest - dt.timedelta(hours=lateness_hours)).isoformat(sep=" ")
        closed = counts.where(F.col("hour_start") + F.expr("interval 1 hour") <= F.lit(watermark).cast("timestamp_ntz"))
        before = read_batches(spark, path)
        if before is not None:
            last = before.where(F.col(BATCH) != bid).groupBy(*keys).agg(F.max_by("changes", "emission").alias("was"))
            closed = closed.join(last, keys, "full").withColumn("changes", F.coalesce("changes", F.lit(0).cast("long")))
            closed = closed.where(~F.col("changes").eqNullSafe(F.col("was"))).drop("was")
        turn = F.lit(len(loaded_batches(spark, f"{target}/hours"))).cast("long")
        write_batch(closed.withColumn("emission", turn), path, bid)

    landed = landed_stream(spark, source, schema, files_per_trigger)
    return _each_batch(landed, checkpoint, _keep_deliveries(target), count, emit)


def emitted_counts(spark: SparkSession, target: str) -> DataFrame | None:
    """Every count that :func:`hourly_counts_stream` has emitted, in the order of ``emission``."""
    emitted = read_batches(spark, f"{target}/emitted")
    return None if emitted is None else emitted.drop(BATCH)


# Row-level quarantine.


def quarantine_stream(spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str) -> dict:
    """Route each micro-batch's invalid rows (with reasons) and valid rows to ``quarantine`` and ``valid``."""

    def route(batch: DataFrame, bid: str) -> None:
        quarantine, valid = split_by_reasons(status_feed_checks(batch, with_redelivery=False))
        write_batch(quarantine, f"{target}/quarantine", bid)
        write_batch(valid, f"{target}/valid", bid)

    return _each_batch(landed_stream(spark, source, schema), checkpoint, route)


def routed_rows(spark: SparkSession, target: str, part: str) -> DataFrame | None:
    """The ``quarantine`` or the ``valid`` rows that :func:`quarantine_stream` has written."""
    rows = read_batches(spark, f"{target}/{part}")
    return None if rows is None else rows.drop(BATCH)
