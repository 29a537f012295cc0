"""Jobs over the daily work-order extracts: loads, history, keys, changes, hierarchy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specrail.functions.times import WALL_CLOCK_FORMAT, format_timestamp
from specrail.loads.batches import Batch, batches_by, choose_rows, chosen_rows, no_null_key
from specrail.loads.changes import incremental_checksum_load, incremental_condition_load, label_changes
from specrail.loads.targets import correct_history, full_load, opened_keys, scd1_load, scd2_history, scd2_load, surrogate_key_load
from specrail.operators.dedup import pick_one_per_key
from specrail.operators.differences import batch_differences
from specrail.operators.hierarchy import resolve_hierarchy
from specrail.operators.quality import snapshot_checks, split_by_reasons
from specrail.session import fresh_dir
from specrail.sinks.writers import write_target
from specrail.workorders import sqltext as sql
from specrail.workorders.tables import WO_KEY, table

BATCH = "extract_date"
ORDER = "changedate"
# Columns compared to decide whether a work order changed.
CHECKSUM_COLUMNS = ("status", "actual_cost")


def snapshot(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "wo_snapshot")


def change_times_as_text(spark: SparkSession, root: str) -> DataFrame:
    """Extract rows with their change time rendered as house-format text, without a zone shift."""
    wo = snapshot(spark, root)
    return wo.select(
        "wonum", "siteid", "extract_date", "changedate",
        format_timestamp("changedate", WALL_CLOCK_FORMAT).alias("changedate_text"),
    )


def latest_extract_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per work order of the latest extract, chosen as a load would choose it."""
    wo = snapshot(spark, root)
    latest = wo.agg(F.max(BATCH)).first()[0]
    chosen, _ = choose_rows(wo.filter(F.col(BATCH) == F.lit(latest)), WO_KEY, ORDER)
    return chosen


def current_state(wo: DataFrame) -> DataFrame:
    """The type 1 target after loading every extract, computed in one pass.

    Per key and extract the load's choice is made (latest change wins,
    ambiguous keys and null keys left out); the key then keeps the row of the
    last extract in which it was chosen. This equals loading the extracts one
    by one.
    """
    has_key = F.col("wonum").isNotNull() & F.col("siteid").isNotNull()
    chosen, _ = pick_one_per_key(wo.filter(has_key), [*WO_KEY, BATCH], ORDER)
    last, _ = pick_one_per_key(chosen, WO_KEY, BATCH)
    return last


def extract_differences(spark: SparkSession, root: str) -> DataFrame:
    """Work orders that were added, removed or changed from each extract to the next, and in which columns."""
    wo = snapshot(spark, root)
    dates = sorted(r[0] for r in wo.select(BATCH).distinct().collect())
    chosen, _ = pick_one_per_key(wo.filter(no_null_key(WO_KEY)), [*WO_KEY, BATCH], ORDER)
    return batch_differences(chosen, WO_KEY, BATCH, dates)


def _batches(spark: SparkSession, root: str):
    return batches_by(snapshot(spark, root), BATCH)


def full_load_result(spark: SparkSession, root: str) -> DataFrame:
    """Load every extract in turn, each replacing the whole target partitioned by work type."""
    return full_load(spark, _batches(spark, root), fresh_dir(spark, "wo_full_load"), WO_KEY, ORDER, ["worktype"])


def scd1_result(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Type 1 load of every extract in order; the stored target afterwards."""
    return scd1_load(spark, _batches(spark, root), target_root or fresh_dir(spark, "wo_scd1"), WO_KEY, ORDER)


TRACKED = (
    "description", "status", "worktype", "wopriority", "parent", "assetnum", "location",
    "customer_bkey", "est_labor_hrs", "est_mat_cost", "actual_cost", "reportdate", "is_active",
)


def scd2_result(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Type 2 history of every extract: one row per version with validity and a surrogate key."""
    target_root = target_root or fresh_dir(spark, "wo_scd2")
    return scd2_load(spark, _batches(spark, root), target_root, WO_KEY, ORDER, TRACKED, carried=[ORDER])


def history_without_extract(spark: SparkSession, root: str, extract_date: str = "2024-12-03") -> DataFrame:
    """The type 2 history of every extract after one of them, found faulty, was taken out again.

    Only the work orders that the faulty extract had changed are looked up again, in the extracts after it.
    """
    target_root, day = fresh_dir(spark, "wo_scd2"), dt.date.fromisoformat(extract_date)
    scd2_result(spark, root, target_root)
    later = snapshot(spark, root).filter(F.col(BATCH) > F.lit(day))
    affected = later.join(opened_keys(spark, target_root, day, WO_KEY), list(WO_KEY), "left_semi").select(*later.columns)
    with chosen_rows(affected, [*WO_KEY, BATCH], ORDER) as (chosen, _):
        correct_history(spark, target_root, day, chosen, BATCH, WO_KEY, TRACKED, carried=[ORDER])
    return scd2_history(spark, target_root, WO_KEY)


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key map: every work order ever seen, its first extract and a stable surrogate key."""
    return surrogate_key_load(
        spark, _batches(spark, root), fresh_dir(spark, "wo_keys"), WO_KEY, first_seen="first_extract_date"
    )


def change_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each key in each extract labelled new, changed or unchanged by a checksum of status and cost."""
    wo = snapshot(spark, root)
    has_key = F.col("wonum").isNotNull() & F.col("siteid").isNotNull()
    chosen, _ = pick_one_per_key(wo.filter(has_key), [*WO_KEY, BATCH], ORDER)
    labelled = label_changes(chosen, WO_KEY, BATCH, CHECKSUM_COLUMNS)
    return labelled.select("wonum", "siteid", BATCH, "change_type")


def incremental_by_checksum(spark: SparkSession, root: str) -> DataFrame:
    """Append-only load of new and changed rows per extract, stamped with the extract date."""
    return incremental_checksum_load(
        spark, _batches(spark, root), fresh_dir(spark, "wo_incremental"), WO_KEY, ORDER, CHECKSUM_COLUMNS
    )


# Rows of the business-date extract that changed on the previous calendar day.
CHANGED_DAY_BEFORE = "extract_date = :business_date AND to_date(changedate) = date_sub(:business_date, 1)"


def incremental_by_condition(spark: SparkSession, root: str, business_date: str = "2024-12-04") -> DataFrame:
    """Append the rows a business-date condition selects, with the date bound as a parameter."""
    day = dt.date.fromisoformat(business_date)
    return incremental_condition_load(
        spark,
        [Batch(business_date, day, snapshot(spark, root))],
        fresh_dir(spark, "wo_condition"),
        condition=CHANGED_DAY_BEFORE,
        params={"business_date": day},
        keys=WO_KEY,
    )


def quarantine_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Validate the extracts: write rejected rows in full to a quarantine table; list row and reason."""
    quarantine, _ = split_by_reasons(snapshot_checks(snapshot(spark, root)))
    out = fresh_dir(spark, "wo_snapshot_quarantine")
    write_target(quarantine, "parquet", out)
    back = spark.read.parquet(out).distinct()
    return back.select("wonum", "siteid", "extract_date", "changedate", "reason")


def hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Root, depth, descendants and subtree cost of every work order of the current state."""
    state = current_state(snapshot(spark, root)).select("wonum", "siteid", "parent", "actual_cost")
    return resolve_hierarchy(state, "wonum", "parent", scope=["siteid"], weight="actual_cost")


def top_parents(spark: SparkSession, root: str) -> DataFrame:
    """Each work order's top-level ancestor and the number of links to it."""
    return hierarchy(spark, root).select(
        "wonum", "siteid", F.col("root").alias("root_wonum"), F.col("depth").cast("int").alias("depth")
    )


def hierarchy_report(spark: SparkSession, root: str) -> DataFrame:
    """Per site: work orders, hierarchy roots, the deepest chain, and work orders on or below a parent cycle."""
    h = hierarchy(spark, root)
    return h.groupBy("siteid").agg(
        F.count(F.lit(1)).alias("work_orders"),
        F.count(F.when(F.col("depth") == 0, True)).alias("roots"),
        F.max("depth").cast("int").alias("max_depth"),
        F.count(F.when(F.col("on_cycle"), True)).alias("on_cycle"),
        F.count(F.when(F.col("root").isNull(), True)).alias("unrooted"),
    )


def subtree_costs(spark: SparkSession, root: str) -> DataFrame:
    """Each work order's descendants and its cost plus theirs (null on a cycle)."""
    return hierarchy(spark, root).select(
        "wonum", "siteid", F.col("descendants").cast("long"), F.col("subtree_weight").cast("double").alias("subtree_cost")
    )


# DuckDB statements of what the jobs above return (used by the tests).

_ALL = (
    "wonum, siteid, extract_date, description, status, worktype, wopriority, parent, assetnum, location, "
    "customer_bkey, est_labor_hrs, est_mat_cost, actual_cost, reportdate, changedate, is_active"
)

CHANGE_TIMES_AS_TEXT_SQL = """
SELECT wonum, siteid, extract_date, changedate, strftime(changedate, '%d-%m-%Y %H:%M:%S') AS changedate_text
FROM wo_snapshot
"""

FULL_LOAD_SQL = f"""
SELECT {_ALL} FROM {sql.chosen_snapshot("extract_date = (SELECT max(extract_date) FROM wo_snapshot)")}
"""

CURRENT_STATE_SQL = f"""
WITH c AS (SELECT * FROM {sql.chosen_snapshot()}),
     r AS (SELECT *, row_number() OVER (PARTITION BY wonum, siteid ORDER BY extract_date DESC) AS rn FROM c)
SELECT {_ALL} FROM r WHERE rn = 1
"""

_LABELLED = f"""
(WITH c AS (SELECT * FROM {sql.chosen_snapshot()}),
      l AS (SELECT *, row_number() OVER w AS rn, lag(status) OVER w AS prev_status,
                   lag(actual_cost) OVER w AS prev_cost
            FROM c WINDOW w AS (PARTITION BY wonum, siteid ORDER BY extract_date))
 SELECT *, CASE WHEN rn = 1 THEN 'new'
                WHEN status IS DISTINCT FROM prev_status OR actual_cost IS DISTINCT FROM prev_cost THEN 'changed'
                ELSE 'unchanged' END AS change_type
 FROM l)
"""

CHANGE_LABELS_SQL = f"SELECT wonum, siteid, extract_date, change_type FROM {_LABELLED}"

INCREMENTAL_BY_CHECKSUM_SQL = f"""
SELECT {_ALL}, extract_date AS load_date FROM {_LABELLED} WHERE change_type IN ('new', 'changed')
"""

INCREMENTAL_BY_CONDITION_SQL = f"""
SELECT DISTINCT {_ALL}, DATE '2024-12-04' AS load_date
FROM wo_snapshot
WHERE extract_date = DATE '2024-12-04' AND CAST(changedate AS DATE) = DATE '2024-12-03'
  AND siteid IS NOT NULL AND wonum IS NOT NULL
"""

QUARANTINE_EXTRACTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM wo_snapshot),
     m AS (SELECT wonum, siteid, extract_date, max(changedate) AS mc FROM d
           WHERE siteid IS NOT NULL AND wonum IS NOT NULL GROUP BY ALL),
     top AS (SELECT d.* FROM d JOIN m USING (wonum, siteid, extract_date) WHERE d.changedate = m.mc),
     amb AS (SELECT wonum, siteid, extract_date FROM top GROUP BY ALL HAVING count(*) > 1)
SELECT wonum, siteid, extract_date, changedate, 'null_key' AS reason FROM d WHERE siteid IS NULL OR wonum IS NULL
UNION ALL
SELECT top.wonum, top.siteid, top.extract_date, top.changedate, 'ambiguous_duplicate'
FROM top JOIN amb USING (wonum, siteid, extract_date)
UNION ALL
SELECT wonum, siteid, extract_date, changedate, 'bad_est_labor_hrs' FROM d
WHERE est_labor_hrs IS NOT NULL AND NOT {sql.is_number('est_labor_hrs')}
UNION ALL
SELECT wonum, siteid, extract_date, changedate, 'bad_reportdate' FROM d WHERE {sql.parse('reportdate')} IS NULL
"""

_WALK = f"""
WITH RECURSIVE state AS ({CURRENT_STATE_SQL}),
nodes AS (
  SELECT s.wonum, s.siteid, s.actual_cost,
         CASE WHEN s.parent IS NOT NULL AND EXISTS (
           SELECT 1 FROM state t WHERE t.wonum = s.parent AND t.siteid = s.siteid) THEN s.parent END AS p
  FROM state s),
walk(wonum, siteid, cur, depth) AS (
  SELECT wonum, siteid, wonum, 0 FROM nodes
  UNION ALL
  SELECT w.wonum, w.siteid, n.p, w.depth + 1
  FROM walk w JOIN nodes n ON n.wonum = w.cur AND n.siteid = w.siteid
  WHERE n.p IS NOT NULL AND w.depth < (SELECT count(*) FROM nodes)),
cycle AS (SELECT DISTINCT wonum, siteid FROM walk WHERE depth > 0 AND cur = wonum)
"""

TOP_PARENTS_SQL = _WALK + """
SELECT n.wonum, n.siteid, r.cur AS root_wonum, CAST(r.depth AS INTEGER) AS depth
FROM nodes n
LEFT JOIN (SELECT w.* FROM walk w JOIN nodes m ON m.wonum = w.cur AND m.siteid = w.siteid WHERE m.p IS NULL) r
  USING (wonum, siteid)
"""

SUBTREE_COSTS_SQL = _WALK + """
, below AS (
  SELECT w.cur AS wonum, w.siteid, count(DISTINCT w.wonum) AS descendants,
         sum(coalesce(n.actual_cost, 0)) AS cost
  FROM (SELECT DISTINCT wonum, siteid, cur FROM walk WHERE depth > 0) w
  JOIN nodes n ON n.wonum = w.wonum AND n.siteid = w.siteid
  GROUP BY ALL)
SELECT n.wonum, n.siteid,
       CASE WHEN c.wonum IS NULL THEN coalesce(b.descendants, 0) END AS descendants,
       CASE WHEN c.wonum IS NULL THEN coalesce(n.actual_cost, 0) + coalesce(b.cost, 0) END AS subtree_cost
FROM nodes n
LEFT JOIN below b USING (wonum, siteid)
LEFT JOIN cycle c USING (wonum, siteid)
"""

_COMPARED = (
    "description", "status", "worktype", "wopriority", "parent", "assetnum", "location", "customer_bkey",
    "est_labor_hrs", "est_mat_cost", "actual_cost", "reportdate", "changedate", "is_active",
)

EXTRACT_DIFFERENCES_SQL = f"""
WITH c AS (SELECT * FROM {sql.chosen_snapshot()}),
     d AS (SELECT day, lag(day) OVER (ORDER BY day) AS before FROM (SELECT DISTINCT extract_date AS day FROM wo_snapshot)),
     a AS (SELECT d.day, c.* FROM d JOIN c ON c.extract_date = d.day WHERE before IS NOT NULL),
     b AS (SELECT d.day, c.* FROM d JOIN c ON c.extract_date = d.before),
     f AS (SELECT coalesce(a.day, b.day) AS extract_date, coalesce(a.wonum, b.wonum) AS wonum, coalesce(a.siteid, b.siteid) AS siteid,
                  CASE WHEN b.day IS NULL THEN 'added' WHEN a.day IS NULL THEN 'removed' ELSE 'changed' END AS change,
                  CASE WHEN a.day IS NOT NULL AND b.day IS NOT NULL THEN concat_ws(',',
                  {", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _COMPARED)}) END AS changed_columns
           FROM a FULL JOIN b ON a.day = b.day AND a.wonum = b.wonum AND a.siteid = b.siteid)
SELECT * FROM f WHERE changed_columns IS NULL OR changed_columns != ''
"""
