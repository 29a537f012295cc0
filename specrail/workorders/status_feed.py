"""Jobs over the work-order status feed: cleaning, current status, monitoring, landing."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from specrail.functions.text import substring_to_end
from specrail.functions.times import wall_clock_micros
from specrail.operators.columns import bulk_rename, drop_columns
from specrail.operators.dedup import first_delivery
from specrail.operators.joins import join_with_hot_keys
from specrail.operators.overlaps import columns_with_shared_values
from specrail.operators.profile import (
    approx_distinct_by,
    column_profile,
    frequent_keys,
    preview,
    quantiles_by,
    row_counts,
    time_layout_shares,
)
from specrail.operators.quality import split_by_reasons, status_feed_checks
from specrail.plans.job import load_spec, run_job
from specrail.session import fresh_dir
from specrail.sinks.clustered import read_with_file_number, write_clustered
from specrail.sinks.compaction import compact_partitions, partition_files
from specrail.sinks.writers import write_target
from specrail.sources.readers import LINE_BREAKS, read_csv
from specrail.workorders.snapshots import latest_extract_rows
from specrail.workorders import sqltext as sql
from specrail.workorders.tables import SPEC_ROOT, TABLES, change_instant_utc, change_time, site_code, table


#: Rows per text file where values may hold line breaks, as one task then reads a whole file.
TEXT_FILE_ROWS = 200_000


def feed(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "wo_status_feed")


def feed_without_notes(spark: SparkSession, root: str) -> DataFrame:
    """The feed with memo and changeby removed, other columns in order."""
    return drop_columns(feed(spark, root), ["memo", "changeby"])


# Renames applied together; memo and parent swap names.
FEED_RENAMES = {
    "wonum": "work_order",
    "siteid": "site",
    "status": "wo_status",
    "changeby": "changed_by",
    "memo": "parent",
    "parent": "memo",
}


def renamed_feed(spark: SparkSession, root: str) -> DataFrame:
    """The feed with its columns renamed at once, swaps included."""
    return bulk_rename(feed(spark, root), FEED_RENAMES)


def memo_tails(spark: SparkSession, root: str, length: int = 5) -> DataFrame:
    """The last characters of each memo (all of a shorter one)."""
    return feed(spark, root).select("wostatusid", "memo", substring_to_end("memo", -length).alias("memo_tail"))


def quarantine_feed(spark: SparkSession, root: str) -> DataFrame:
    """Validate the feed: write rejected rows in full to a quarantine table and clean rows on.

    Returns the distinct (wostatusid, reason) pairs of the quarantine table.
    """
    checked = status_feed_checks(feed(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)
    quarantine, clean = split_by_reasons(checked)
    out = fresh_dir(spark, "status_feed_quarantine")
    write_target(quarantine, "parquet", f"{out}/quarantine")
    write_target(clean, "parquet", f"{out}/clean")
    checked.unpersist()
    return spark.read.parquet(f"{out}/quarantine").select("wostatusid", "reason").distinct()


def deduplicated_feed(spark: SparkSession, root: str) -> DataFrame:
    """One row per status change: its first delivery; changes whose first deliveries differ are left out."""
    return first_delivery(feed(spark, root), ["wostatusid"], "loaded_at")


def usable_changes(spark: SparkSession, root: str) -> DataFrame:
    """First deliveries with a status and a change time that parses, with site and status normalised."""
    rows = deduplicated_feed(spark, root)
    return rows.select(
        "wonum",
        site_code().alias("site_code"),
        site_code("status").alias("status"),
        change_time().alias("changed_at"),
        "wostatusid",
        "loaded_at",
    ).filter(F.col("status").isNotNull() & F.col("changed_at").isNotNull())


def latest_status(changes: DataFrame) -> DataFrame:
    """Per (wonum, site_code) the change with the latest time, ties to the larger id.

    A single aggregation per work order, combined on the map side, so a work
    order holding a large share of the changes costs no more than the others.
    """
    best = F.max(F.struct("changed_at", "wostatusid", "status")).alias("b")
    return changes.groupBy("wonum", "site_code").agg(best).select(
        "wonum", "site_code", "b.status", "b.changed_at", "b.wostatusid"
    )


def current_status(spark: SparkSession, root: str) -> DataFrame:
    """Current status of every work order from its status history."""
    return latest_status(usable_changes(spark, root))


def distinct_work_orders_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct work orders per site code, exact for small sites."""
    rows = feed(spark, root).select(site_code().alias("site_code"), "wonum")
    return approx_distinct_by(rows, ["site_code"], "wonum", "approx_work_orders")


def arrival_lags(spark: SparkSession, root: str) -> DataFrame:
    """First deliveries with a parseable change time: site code, change instant and arrival lag."""
    rows = deduplicated_feed(spark, root).select(
        "wostatusid", "wonum", site_code().alias("site_code"), change_instant_utc().alias("changed_utc"), "loaded_at"
    )
    lag_us = wall_clock_micros("loaded_at") - wall_clock_micros("changed_utc")
    return rows.filter(F.col("changed_utc").isNotNull()).withColumn("lag_us", lag_us)


def arrival_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per site, how late status changes arrive: row count and approximate 50th, 90th, 99th percentiles in seconds."""
    lags = arrival_lags(spark, root).withColumn("lag", F.col("lag_us") / F.lit(1_000_000.0))
    return quantiles_by(lags, ["site_code"], "lag", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def late_changes(spark: SparkSession, root: str, max_lag_seconds: int = 86_400) -> DataFrame:
    """Status changes that arrived more than ``max_lag_seconds`` after they happened, written to their own table."""
    late = arrival_lags(spark, root).filter(F.col("lag_us") > F.lit(max_lag_seconds * 1_000_000)).select(
        "wostatusid",
        "wonum",
        "changed_utc",
        "loaded_at",
        F.floor(F.col("lag_us") / F.lit(1_000_000)).cast("long").alias("lag_seconds"),
    )
    out = fresh_dir(spark, "status_feed_late_rows")
    write_target(late, "parquet", out)
    return spark.read.parquet(out)


def site_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per registered site: feed rows, labour rows and distinct work orders in the feed.

    Each source is aggregated to one row per site before the join, so only
    small aggregates meet the site register.
    """
    sites = table(spark, root, "sites").select("siteid", "state", "city")
    status = feed(spark, root).select(site_code().alias("siteid"), "wonum")
    status_rows = status.groupBy("siteid").agg(F.count(F.lit(1)).alias("status_rows"))
    work_orders = (
        status.filter(F.col("wonum").isNotNull())
        .distinct()
        .groupBy("siteid")
        .agg(F.count(F.lit(1)).alias("status_work_orders"))
    )
    labor_rows = table(spark, root, "labor_txn").groupBy("siteid").agg(F.count(F.lit(1)).alias("labor_rows"))
    out = sites.join(status_rows, "siteid", "left").join(labor_rows, "siteid", "left").join(work_orders, "siteid", "left")
    return out.select(
        "siteid",
        "state",
        "city",
        F.coalesce("status_rows", F.lit(0)).cast("long").alias("status_rows"),
        F.coalesce("labor_rows", F.lit(0)).cast("long").alias("labor_rows"),
        F.coalesce("status_work_orders", F.lit(0)).cast("long").alias("status_work_orders"),
    )


def land_by_site(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land the whole feed as Parquet in site_code= folders (partition-wise overwrite, capped files); read back."""
    out = out or fresh_dir(spark, "status_feed_by_site")
    rows = feed(spark, root).withColumn("site_code", site_code())
    rows = rows.withColumn("col_site_code", F.col("site_code"))
    cols = [c for c in feed(spark, root).columns] + ["col_site_code", "site_code"]
    write_target(
        rows.select(*cols),
        "parquet",
        out,
        partition_by=["site_code"],
        partition_overwrite="dynamic",
        max_records_per_file=1_000_000,
    )
    schema = rows.select(*cols).schema
    return spark.read.schema(schema).parquet(out).select(*cols)


def land_by_month(spark: SparkSession, root: str, out: str) -> StructType:
    """Land the feed in site_code= folders by one load per month of arrival, each adding files; returns the schema."""
    rows = feed(spark, root).withColumn("site_code", site_code())
    month = F.date_trunc("month", "loaded_at").cast("date")
    for (first,) in sorted(rows.select(month).distinct().collect()):
        following = (first.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
        start, end = [F.lit(d).cast("timestamp_ntz") for d in (first, following)]
        arrived = rows.filter((F.col("loaded_at") >= start) & (F.col("loaded_at") < end))
        write_target(arrived, "parquet", out, "append", ["site_code"])
    return rows.schema


def compacted_feed(spark: SparkSession, root: str, out: str | None = None, max_records_per_file: int = 1_000_000) -> DataFrame:
    """Merge the files that monthly loads of the feed left in each site's folder; rows and files per site."""
    out = out or fresh_dir(spark, "status_feed_monthly")
    schema = land_by_month(spark, root, out)
    count = lambda name: partition_files(spark, out, schema, ["site_code"]).groupBy("site_code").agg(
        F.sum("rows").alias("rows"), F.count("*").alias(name)
    )
    before = count("files_before").drop("rows").checkpoint()
    compact_partitions(spark, out, schema, ["site_code"], max_records_per_file)
    joined = count("files_after").alias("a").join(before.alias("b"), F.col("a.site_code").eqNullSafe(F.col("b.site_code")))
    return joined.select("a.site_code", "rows", "files_before", "files_after")


# One frame of the feed written to two targets with their own filters and formats.
MULTI_TARGET_SPEC = {
    "name": "feed_fanout",
    "sources": {"feed": {"format": "parquet", "table": "wo_status_feed"}},
    "steps": [
        {"frame": "feed", "op": "filter", "column": "status", "operator": "=", "value": "APPR", "result": "approved"}
    ],
    "targets": {
        "feed_all": {"frame": "feed", "format": "parquet", "path": "feed_all", "mode": "replace"},
        "feed_approved": {"frame": "approved", "format": "csv", "path": "feed_approved", "mode": "replace"},
    },
}

REPORT_SCHEMA = StructType([StructField("target", StringType(), False), StructField("rows_written", LongType(), False)])


def fan_out(spark: SparkSession, root: str) -> DataFrame:
    """Write the feed to two targets, reading it once, and report rows written per target."""
    written = run_job(spark, MULTI_TARGET_SPEC, root, fresh_dir(spark, "multi_target_job"))
    return spark.createDataFrame(sorted(written.items()), REPORT_SCHEMA)


def utc_load(spark: SparkSession, root: str) -> DataFrame:
    """Run the status-feed UTC load description and read its target back."""
    spec = load_spec(os.path.join(SPEC_ROOT, "standard", "wostatus_spec.json"))
    out = fresh_dir(spark, "status_feed_utc_load")
    run_job(spark, spec, root, out)
    return spark.read.parquet(f"{out}/wostatus_utc")


def enriched_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every status change with its work order's attributes from the latest extract.

    The feed side is skewed (a standing work order holds a large share of the
    changes), so the changes of hot work orders are dealt over many tasks.
    """
    wo = latest_extract_rows(spark, root).select(
        F.col("wonum").alias("wo_wonum"), F.col("siteid").alias("wo_siteid"), "worktype", "assetnum", "location", "customer_bkey"
    )
    rows = feed(spark, root).select("wostatusid", "wonum", "siteid", "status", "loaded_at", site_code().alias("_site"))
    joined = join_with_hot_keys(rows, wo, [("wonum", "wo_wonum"), ("_site", "wo_siteid")], "left")
    return joined.select("wostatusid", "wonum", "siteid", "status", "loaded_at", "worktype", "assetnum", "location", "customer_bkey")


def eight_files(spark: SparkSession, root: str, files: int = 8) -> DataFrame:
    """Write the feed into a fixed number of files, read it back, count files and rows."""
    out = fresh_dir(spark, "fixed_partition_sink")
    write_target(feed(spark, root), "parquet", out, num_files=files)
    back = spark.read.parquet(out)
    return back.agg(
        F.countDistinct(F.col("_metadata.file_path")).cast("int").alias("files"),
        F.count(F.lit(1)).alias("rows"),
    )


def csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the feed as CSV with a header, values kept exactly, and read it back as text."""
    out = fresh_dir(spark, "status_feed_csv")
    write_target(feed(spark, root), "csv", out, mode="replace", max_records_per_file=TEXT_FILE_ROWS)
    return read_csv(spark, out, options=LINE_BREAKS)


def replace_then_append(spark: SparkSession, root: str, org: str = "ORG_A") -> DataFrame:
    """Replace an empty target with the feed, append one organisation's rows, read back."""
    out = fresh_dir(spark, "write_mode")
    rows = feed(spark, root)
    write_target(rows, "parquet", out, mode="replace")
    write_target(rows.filter(F.col("orgid") == F.lit(org)), "parquet", out, mode="append")
    return spark.read.parquet(out)


def first_page(spark: SparkSession, root: str) -> DataFrame:
    """The first 20 feed rows by id, then arrival, then every other column."""
    return preview(feed(spark, root), ["wostatusid", "loaded_at"], 20)


def clustered_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the feed so that a work order or an arrival time lies in few files; each row with its file's number."""
    path = fresh_dir(spark, "clustered_feed")
    write_clustered(feed(spark, root), path, "wonum", "loaded_at")
    return read_with_file_number(spark, path).select("wostatusid", "wonum", "loaded_at", "file")


def site_samples(spark: SparkSession, root: str, rows: int = 100, seed: str = "S1") -> DataFrame:
    """A repeatable sample of each site's status changes: those with the smallest hashes of seed and id.

    Tasks keep only their own smallest draws of a site before the shuffle.
    """
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("wostatusid").cast("string")), 256)
    drawn = deduplicated_feed(spark, root).select(site_code().alias("site_code"), draw.alias("draw"), "*")
    place = F.row_number().over(Window.partitionBy("site_code").orderBy("draw"))
    return drawn.withColumn("_place", place).filter(F.col("_place") <= rows).drop("_place")


def heavy_work_orders(spark: SparkSession, root: str) -> DataFrame:
    """The work orders that hold more than 1 % of a table's rows, for each table with work orders."""
    found = [
        frequent_keys(table(spark, root, name), ["wonum"]).select(F.lit(name).alias("table_name"), "wonum", "rows", "share")
        for name in ("wo_status_feed", "wo_snapshot", "labor_txn")
    ]
    return reduce(DataFrame.unionByName, found)


def time_layouts_of_tables(spark: SparkSession, root: str) -> DataFrame:
    """The time layouts found in each text column, to choose a parsing pattern by."""
    return reduce(DataFrame.unionByName, [time_layout_shares(table(spark, root, name), name) for name in TABLES])


def mapping_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Which columns of other tables could feed each column, by the values they share."""
    return columns_with_shared_values({name: table(spark, root, name) for name in TABLES})


def table_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows in every ingestion table."""
    return row_counts({name: table(spark, root, name) for name in TABLES})


def column_profiles(spark: SparkSession, root: str) -> DataFrame:
    """A profile of every column of the ingestion tables, for choosing types, keys and filters of a new job."""
    return reduce(DataFrame.unionByName, [column_profile(table(spark, root, name), name) for name in TABLES])


# DuckDB statements of what the jobs above return (used by the tests).

FEED_WITHOUT_NOTES_SQL = (
    "SELECT wostatusid, wonum, siteid, status, changedate, parent, orgid, loaded_at FROM wo_status_feed"
)

RENAMED_FEED_SQL = """
SELECT wostatusid, wonum AS work_order, siteid AS site, status AS wo_status, changedate, changeby AS changed_by,
       memo AS parent, parent AS memo, orgid, loaded_at
FROM wo_status_feed
"""

MEMO_TAILS_SQL = """
SELECT wostatusid, memo,
       CASE WHEN length(memo) <= 5 THEN memo ELSE substring(memo, length(memo) - 4) END AS memo_tail
FROM wo_status_feed
"""


def _feed_reasons(with_redelivery: bool) -> str:
    redelivered = (
        "UNION ALL SELECT wostatusid, 'redelivered' FROM f WHERE n > 1" if with_redelivery else ""
    )
    return f"""
WITH f AS (SELECT *, count(*) OVER (PARTITION BY wostatusid) AS n FROM wo_status_feed),
     r AS (
       SELECT wostatusid, 'bad_changedate' AS reason FROM f WHERE {sql.parse('changedate')} IS NULL
       UNION ALL SELECT wostatusid, 'null_status' FROM f WHERE status IS NULL
       UNION ALL SELECT wostatusid, 'nonstandard_status' FROM f
         WHERE status IS NOT NULL AND status NOT IN {sql.STATUS_LIST} AND upper(trim(status)) IN {sql.STATUS_LIST}
       UNION ALL SELECT wostatusid, 'unknown_status' FROM f
         WHERE status IS NOT NULL AND upper(trim(status)) NOT IN {sql.STATUS_LIST}
       {redelivered})
SELECT DISTINCT wostatusid, reason FROM r
"""


QUARANTINE_FEED_SQL = _feed_reasons(True)
ROW_REASONS_SQL = _feed_reasons(False)

DEDUPLICATED_FEED_SQL = f"SELECT * FROM {sql.dedup_feed()}"

CURRENT_STATUS_SQL = f"""
WITH u AS (
  SELECT wonum, upper(trim(siteid)) AS site_code, upper(trim(status)) AS status,
         {sql.parse('changedate')} AS changed_at, wostatusid
  FROM {sql.dedup_feed()}
  WHERE status IS NOT NULL AND {sql.parse('changedate')} IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY wonum, site_code ORDER BY changed_at DESC, wostatusid DESC) AS rn
      FROM u)
SELECT wonum, site_code, status, changed_at, wostatusid FROM r WHERE rn = 1
"""

LATE_CHANGES_SQL = f"""
WITH u AS (
  SELECT wostatusid, wonum, {sql.local_to('UTC', sql.parse('changedate'))} AS changed_utc, loaded_at
  FROM {sql.dedup_feed()})
SELECT wostatusid, wonum, changed_utc, loaded_at,
       (epoch_us(loaded_at) - epoch_us(changed_utc)) // 1000000 AS lag_seconds
FROM u
WHERE changed_utc IS NOT NULL AND epoch_us(loaded_at) - epoch_us(changed_utc) > 86400000000
"""

SITE_ACTIVITY_SQL = """
SELECT s.siteid, s.state, s.city, coalesce(f.n, 0) AS status_rows, coalesce(l.n, 0) AS labor_rows,
       coalesce(f.w, 0) AS status_work_orders
FROM sites s
LEFT JOIN (SELECT upper(trim(siteid)) AS sc, count(*) AS n, count(DISTINCT wonum) AS w
           FROM wo_status_feed GROUP BY 1) f ON f.sc = s.siteid
LEFT JOIN (SELECT siteid, count(*) AS n FROM labor_txn GROUP BY 1) l ON l.siteid = s.siteid
"""

LAND_BY_SITE_SQL = """
SELECT *, upper(trim(siteid)) AS col_site_code, upper(trim(siteid)) AS site_code FROM wo_status_feed
"""

FAN_OUT_SQL = """
SELECT 'feed_all' AS target, count(*) AS rows_written FROM wo_status_feed
UNION ALL
SELECT 'feed_approved', count(*) FROM wo_status_feed WHERE status = 'APPR'
"""

UTC_LOAD_SQL = f"""
SELECT wostatusid, changedate, {sql.local_to('UTC', sql.parse('changedate'))} AS changedate_utc,
       {sql.local_to('UTC', sql.parse('changedate'))} IS NOT NULL AS parse_ok
FROM wo_status_feed
"""

ENRICHED_FEED_SQL = f"""
WITH dim AS (SELECT * FROM {sql.chosen_snapshot("extract_date = (SELECT max(extract_date) FROM wo_snapshot)")})
SELECT f.wostatusid, f.wonum, f.siteid, f.status, f.loaded_at, d.worktype, d.assetnum, d.location, d.customer_bkey
FROM wo_status_feed f
LEFT JOIN dim d ON f.wonum = d.wonum AND upper(trim(f.siteid)) = d.siteid
"""

EIGHT_FILES_SQL = "SELECT 8 AS files, count(*) AS rows FROM wo_status_feed"

CSV_EXPORT_SQL = """
SELECT CAST(wostatusid AS VARCHAR) AS wostatusid, nullif(wonum, '') AS wonum, nullif(siteid, '') AS siteid,
       nullif(status, '') AS status, nullif(changedate, '') AS changedate, nullif(changeby, '') AS changeby,
       nullif(memo, '') AS memo, nullif(parent, '') AS parent, nullif(orgid, '') AS orgid,
       strftime(loaded_at, '%Y-%m-%d %H:%M:%S.%f') AS loaded_at
FROM wo_status_feed
"""

REPLACE_THEN_APPEND_SQL = """
SELECT * FROM wo_status_feed UNION ALL SELECT * FROM wo_status_feed WHERE orgid = 'ORG_A'
"""

FIRST_PAGE_SQL = """
SELECT * FROM wo_status_feed
ORDER BY wostatusid NULLS FIRST, loaded_at NULLS FIRST, wonum NULLS FIRST, siteid NULLS FIRST, status NULLS FIRST,
         changedate NULLS FIRST, changeby NULLS FIRST, memo NULLS FIRST, parent NULLS FIRST, orgid NULLS FIRST
LIMIT 20
"""

TABLE_SIZES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM {name}" for name in TABLES
)

HOURLY_COUNTS_SQL = f"""
WITH u AS (SELECT upper(trim(status)) AS status, {sql.local_to('UTC', sql.parse('changedate'))} AS t
           FROM {sql.dedup_feed()} WHERE status IS NOT NULL)
SELECT date_trunc('hour', t) AS hour_start, status, count(*) AS changes FROM u WHERE t IS NOT NULL GROUP BY ALL
"""

SITE_SAMPLES_SQL = f"""
SELECT upper(trim(siteid)) AS site_code, sha256('S1:' || wostatusid) AS draw, * FROM {sql.dedup_feed()}
QUALIFY row_number() OVER (PARTITION BY site_code ORDER BY draw) <= 100
"""

HEAVY_WORK_ORDERS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, wonum, count(*) AS rows, count(*) / (SELECT count(*) FROM {t}) AS share
FROM {t} GROUP BY wonum HAVING wonum IS NOT NULL AND count(*) * 100 > (SELECT count(*) FROM {t})"""
    for t in ("wo_status_feed", "wo_snapshot", "labor_txn")
)
