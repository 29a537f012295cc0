"""Jobs that follow work orders through time and check their sources against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from specrail.functions.numbers import plain_number
from specrail.functions.times import parse_wall_clock, seconds_of, to_utc, wall_clock_micros
from specrail.operators.intervals import count_events_within
from specrail.operators.timeline import with_earlier
from specrail.workorders import sqltext as sql
from specrail.workorders.snapshots import BATCH, latest_extract_rows, snapshot
from specrail.workorders.status_feed import deduplicated_feed, latest_status, usable_changes
from specrail.workorders.tables import FEED_ZONE, change_instant_utc, change_time, site_code, table

ORDER_KEY = ["wonum", "site_code"]


def status_durations(spark: SparkSession, root: str) -> DataFrame:
    """How often and how long each work order stayed in each status it has left.

    A stay lasts from the change that enters a status to the next change to another one. Its length is
    the time of leaving less the time of entering, so both are summed per status and no change has to
    meet the one that ends it; the entry into the present status is taken out again.
    """
    changes = usable_changes(spark, root).select(
        *ORDER_KEY, "status", to_utc("changed_at", FEED_ZONE).alias("at"), "wostatusid"
    )
    moves = with_earlier(changes, ORDER_KEY, "at", ["at", "wostatusid"], "status", "left_status").filter(
        ~F.col("status").eqNullSafe(F.col("left_status"))
    )
    seconds = F.floor(wall_clock_micros("at") / F.lit(1_000_000)).cast("long")
    moves = moves.withColumn("s", seconds)
    entered = moves.select(*ORDER_KEY, "status", F.lit(0).alias("stays"), (-F.col("s")).alias("seconds"))
    left = moves.filter(F.col("left_status").isNotNull()).select(
        *ORDER_KEY, F.col("left_status").alias("status"), F.lit(1).alias("stays"), F.col("s").alias("seconds")
    )
    present = (
        moves.groupBy(*ORDER_KEY)
        .agg(F.max(F.struct("at", "wostatusid", "status", "s")).alias("m"))
        .select(*ORDER_KEY, "m.status", F.lit(0).alias("stays"), F.col("m.s").alias("seconds"))
    )
    totals = entered.unionByName(left).unionByName(present).groupBy(*ORDER_KEY, "status")
    return totals.agg(F.sum("stays").alias("stays"), F.sum("seconds").alias("seconds")).filter("stays > 0")


def status_at_work(spark: SparkSession, root: str) -> DataFrame:
    """Each labour transaction with the status its work order had when the work began."""
    labor = table(spark, root, "labor_txn").select(
        "labtransid", "wonum", site_code().alias("site_code"), parse_wall_clock("startdate").alias("started_at")
    )
    changes = usable_changes(spark, root).select(
        *ORDER_KEY,
        F.col("changed_at").alias("at"),
        F.lit(0).alias("rank"),
        "wostatusid",
        F.struct("status", "changed_at", "wostatusid").alias("change"),
    )
    work = labor.filter(F.col("started_at").isNotNull()).select(
        "*", F.col("started_at").alias("at"), F.lit(1).alias("rank")
    )
    events = changes.unionByName(work, allowMissingColumns=True)
    known = with_earlier(events, ORDER_KEY, "at", ["at", "rank", "wostatusid"], "change", "latest")
    untimed = labor.filter(F.col("started_at").isNull())
    found = known.filter(F.col("rank") == 1).select(*labor.columns, "latest").unionByName(untimed, allowMissingColumns=True)
    return found.select(*labor.columns, "latest.status", "latest.changed_at", "latest.wostatusid")


def source_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Which work orders of the latest extract and of the status feed up to that day agree, differ or lack a side."""
    day = snapshot(spark, root).agg(F.max(BATCH)).first()[0]
    extract = latest_extract_rows(spark, root).select(
        "wonum", "siteid", site_code("status").alias("extract_status"), F.lit(True).alias("in_extract")
    )
    before = usable_changes(spark, root).filter(F.col("changed_at") < F.lit(day).cast("timestamp_ntz"))
    feed = latest_status(before).select(
        "wonum", F.col("site_code").alias("siteid"), F.col("status").alias("feed_status"), F.lit(True).alias("in_feed")
    )
    result = (
        F.when(F.col("in_feed").isNull(), "extract_only")
        .when(F.col("in_extract").isNull(), "feed_only")
        .when(F.col("extract_status").eqNullSafe(F.col("feed_status")), "equal")
        .otherwise("different")
    )
    both = extract.join(feed, ["wonum", "siteid"], "full")
    return both.select("wonum", "siteid", "extract_status", "feed_status", result.alias("result"))


def site_changes_during_work(spark: SparkSession, root: str) -> DataFrame:
    """Each labour booking with the number of status changes at its site while the work lasted."""
    labor = table(spark, root, "labor_txn").select(
        "labtransid",
        site_code().alias("site_code"),
        parse_wall_clock("startdate").alias("started_at"),
        plain_number("regularhrs", "decimal(38,15)").alias("hours"),
    )
    start = seconds_of("started_at")
    # Changes fall on whole seconds: one before the end lies before the next whole second, too.
    intervals = labor.select(
        "labtransid", "site_code", "started_at", start.alias("_start"), (start + F.ceil(F.col("hours") * 3600)).cast("long").alias("_end")
    )
    changes = deduplicated_feed(spark, root).select(site_code().alias("site_code"), seconds_of(change_time()).alias("second"))
    counted = count_events_within(
        intervals, changes.filter("second is not null"), ["site_code"], "_start", "_end", "second", "site_changes"
    )
    return counted.select("labtransid", "site_code", "started_at", "site_changes")


def change_bursts(spark: SparkSession, root: str, gap_seconds: int = 3600) -> DataFrame:
    """Runs of at least two status changes of a work order, each less than ``gap_seconds`` after the one before."""
    changes = deduplicated_feed(spark, root).select(
        *["wonum", site_code().alias("site_code")], change_instant_utc().alias("at"), "wostatusid", "changeby"
    )
    order = ["at", "wostatusid"]
    seen = with_earlier(changes.filter("at is not null"), ORDER_KEY, "at", order, "at", "previous")
    near = F.coalesce(seconds_of("at") - seconds_of("previous") < gap_seconds, F.lit(False))
    starts = seen.withColumn("start", F.when(~near, F.col("at")))
    placed = with_earlier(starts, ORDER_KEY, "at", order, "start", "running").withColumn(
        "first_change", F.coalesce("start", "running")
    )
    by_user = placed.groupBy(*ORDER_KEY, "first_change", "changeby").agg(F.max("at").alias("last"), F.count("*").alias("n"))
    bursts = by_user.groupBy(*ORDER_KEY, "first_change").agg(
        F.max("last").alias("last_change"), F.sum("n").alias("changes"), F.count("changeby").alias("users")
    )
    return bursts.filter("changes > 1")


def backlog_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per site and day with changes: work orders open at its end, and how many were opened and finished.

    Each work order is reduced to its last status of a day first, so what follows grows with days, not changes.
    """
    last = F.max_by("status", F.struct("changed_at", "wostatusid"))
    days = usable_changes(spark, root).groupBy(*ORDER_KEY, F.to_date("changed_at").alias("day")).agg(last.alias("status"))
    opened = F.when(~F.col("status").isin("COMP", "CLOSE", "CAN"), 1).otherwise(0)
    before = F.lag("open", 1, 0).over(Window.partitionBy(*ORDER_KEY).orderBy("day"))
    moves = days.withColumn("open", opened).withColumn("move", F.col("open") - before)
    sites = moves.groupBy("site_code", "day").agg(
        F.count_if(F.col("move") > 0).alias("opened"), F.count_if(F.col("move") < 0).alias("finished")
    )
    so_far = Window.partitionBy("site_code").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return sites.select("site_code", "day", F.sum(F.col("opened") - F.col("finished")).over(so_far).alias("open_orders"), "opened", "finished")


# DuckDB statements of what the jobs above return (used by the tests).

_CHANGES = f"""
(SELECT wonum, upper(trim(siteid)) AS site_code, upper(trim(status)) AS status,
        {sql.parse('changedate')} AS changed_at, wostatusid
 FROM {sql.dedup_feed()} WHERE status IS NOT NULL AND {sql.parse('changedate')} IS NOT NULL)
"""

STATUS_DURATIONS_SQL = f"""
WITH c AS (SELECT *, {sql.local_to('UTC', 'changed_at')} AS t FROM {_CHANGES}),
     p AS (SELECT *, lag(status) OVER (PARTITION BY wonum, site_code ORDER BY t, wostatusid) AS prev FROM c),
     s AS (SELECT *, lead(t) OVER (PARTITION BY wonum, site_code ORDER BY t, wostatusid) AS until
           FROM p WHERE prev IS DISTINCT FROM status)
SELECT wonum, site_code, status, count(*) AS stays, CAST(sum(epoch_us(until) - epoch_us(t)) // 1000000 AS BIGINT) AS seconds
FROM s WHERE until IS NOT NULL GROUP BY ALL
"""

STATUS_AT_WORK_SQL = f"""
WITH l AS (SELECT labtransid, wonum, upper(trim(siteid)) AS site_code, {sql.parse('startdate')} AS started_at FROM labor_txn),
     m AS (SELECT l.labtransid, c.status, c.changed_at, c.wostatusid,
                  row_number() OVER (PARTITION BY l.labtransid ORDER BY c.changed_at DESC, c.wostatusid DESC) AS rn
           FROM l JOIN {_CHANGES} c ON c.wonum = l.wonum AND c.site_code = l.site_code AND c.changed_at <= l.started_at)
SELECT l.*, m.status, m.changed_at, m.wostatusid FROM l LEFT JOIN m ON m.labtransid = l.labtransid AND m.rn = 1
"""

SOURCE_RECONCILIATION_SQL = f"""
WITH e AS (SELECT wonum, siteid, upper(trim(status)) AS s
           FROM {sql.chosen_snapshot("extract_date = (SELECT max(extract_date) FROM wo_snapshot)")}),
     f AS (SELECT wonum, site_code, arg_max(status, (changed_at, wostatusid)) AS s FROM {_CHANGES}
           WHERE changed_at < (SELECT max(extract_date) FROM wo_snapshot) GROUP BY ALL)
SELECT coalesce(e.wonum, f.wonum) AS wonum, coalesce(e.siteid, f.site_code) AS siteid, e.s AS extract_status, f.s AS feed_status,
       CASE WHEN f.wonum IS NULL THEN 'extract_only' WHEN e.wonum IS NULL THEN 'feed_only'
            WHEN e.s = f.s THEN 'equal' ELSE 'different' END AS result
FROM e FULL JOIN f ON e.wonum = f.wonum AND e.siteid = f.site_code
"""

SITE_CHANGES_DURING_WORK_SQL = f"""
WITH l AS (SELECT labtransid, upper(trim(siteid)) AS site_code, {sql.parse('startdate')} AS started_at,
                  CASE WHEN {sql.is_number('regularhrs')} THEN CAST(trim(regularhrs) AS DECIMAL(30, 9)) END AS hours FROM labor_txn),
     c AS (SELECT upper(trim(siteid)) AS site_code, {sql.parse('changedate')} AS t FROM {sql.dedup_feed()}),
     n AS (SELECT labtransid, count(*) AS n FROM l JOIN c ON c.site_code = l.site_code AND t >= started_at
                  AND epoch_us(t) < epoch_us(started_at) + hours * 3600000000 GROUP BY 1)
SELECT l.labtransid, site_code, started_at,
       CASE WHEN started_at IS NOT NULL AND hours IS NOT NULL THEN coalesce(n, 0) END AS site_changes
FROM l LEFT JOIN n USING (labtransid)
"""

CHANGE_BURSTS_SQL = f"""
WITH c AS (SELECT wonum, upper(trim(siteid)) AS site_code, {sql.local_to('UTC', sql.parse('changedate'))} AS t, wostatusid, changeby
           FROM {sql.dedup_feed()} WHERE {sql.parse('changedate')} IS NOT NULL),
     s AS (SELECT *, CASE WHEN t - lag(t) OVER w < INTERVAL 1 HOUR THEN 0 ELSE 1 END AS starts FROM c
           WINDOW w AS (PARTITION BY wonum, site_code ORDER BY t, wostatusid)),
     b AS (SELECT *, sum(starts) OVER (PARTITION BY wonum, site_code ORDER BY t, wostatusid ROWS UNBOUNDED PRECEDING) AS burst FROM s)
SELECT wonum, site_code, min(t) AS first_change, max(t) AS last_change, count(*) AS changes, count(DISTINCT changeby) AS users
FROM b GROUP BY wonum, site_code, burst HAVING count(*) > 1
"""

BACKLOG_BY_DAY_SQL = f"""
WITH c AS (SELECT * FROM {_CHANGES}),
     days AS (SELECT DISTINCT site_code, CAST(changed_at AS DATE) AS day FROM c),
     ends AS (SELECT d.site_code, d.day, c.wonum,
                     arg_max(status, (changed_at, wostatusid)) NOT IN ('COMP', 'CLOSE', 'CAN') AS is_open,
                     coalesce(arg_max(status, (changed_at, wostatusid)) FILTER (CAST(changed_at AS DATE) < d.day)
                              NOT IN ('COMP', 'CLOSE', 'CAN'), false) AS was_open
              FROM days d JOIN c ON c.site_code = d.site_code AND CAST(c.changed_at AS DATE) <= d.day GROUP BY ALL)
SELECT site_code, day, count(*) FILTER (is_open) AS open_orders, count(*) FILTER (is_open AND NOT was_open) AS opened,
       count(*) FILTER (was_open AND NOT is_open) AS finished FROM ends GROUP BY ALL
"""
