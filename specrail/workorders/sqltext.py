"""Building blocks of the DuckDB SQL that states what the jobs return.

The jobs run on Spark; this SQL is an independent statement of their results,
used by the tests. The fragments mirror the library's rules: plain decimal
numbers only, exact house-format times, and local times converted with the
daylight offset in the repeated autumn hour (DuckDB would pick standard time
there, so the fragment checks for that hour explicitly).
"""

from __future__ import annotations

# Status codes, as in specrail.operators.quality.STATUS_CODES.
STATUS_LIST = "('WAPPR', 'APPR', 'WSCH', 'WMATL', 'INPRG', 'COMP', 'CLOSE', 'CAN')"


def number(x: str) -> str:
    """Text read as a plain decimal number (DOUBLE), else NULL."""
    return (
        f"(CASE WHEN regexp_full_match(trim({x}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN CAST(trim({x}) AS DOUBLE) END)"
    )


def is_number(x: str) -> str:
    return f"regexp_full_match(trim({x}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')"


def parse(x: str) -> str:
    """House-format text ('dd-MM-yyyy HH:mm:ss') as a TIMESTAMP, NULL unless exact and real."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({x}, '%d-%m-%Y %H:%M:%S') END)"
    )


def local_to(zone: str, t: str, source: str = "America/New_York") -> str:
    """Wall clock ``t`` in ``source`` as the wall clock in ``zone`` (daylight time in the repeated hour)."""
    inst = f"timezone('{source}', {t})"
    earlier = f"({inst} - INTERVAL 1 HOUR)"
    return (
        f"(CASE WHEN timezone('{source}', {earlier}) = {t} THEN timezone('{zone}', {earlier}) "
        f"ELSE timezone('{zone}', {inst}) END)"
    )


def dedup_feed() -> str:
    """First deliveries of the status feed: earliest arrival, identical at that arrival."""
    return """
    (WITH d AS (SELECT DISTINCT * FROM wo_status_feed),
          m AS (SELECT wostatusid, min(loaded_at) AS mn FROM d GROUP BY wostatusid),
          e AS (SELECT d.* FROM d JOIN m ON d.wostatusid = m.wostatusid AND d.loaded_at = m.mn),
          one AS (SELECT wostatusid FROM e GROUP BY wostatusid HAVING count(*) = 1)
     SELECT e.* FROM e JOIN one USING (wostatusid))
    """


def chosen_snapshot(where: str = "TRUE") -> str:
    """One row per (wonum, siteid, extract_date): latest change, unambiguous, non-null key."""
    return f"""
    (WITH d AS (SELECT DISTINCT * FROM wo_snapshot WHERE siteid IS NOT NULL AND wonum IS NOT NULL AND {where}),
          m AS (SELECT wonum, siteid, extract_date, max(changedate) AS mc FROM d GROUP BY ALL),
          top AS (SELECT d.* FROM d JOIN m USING (wonum, siteid, extract_date) WHERE d.changedate = m.mc),
          one AS (SELECT wonum, siteid, extract_date FROM top GROUP BY ALL HAVING count(*) = 1)
     SELECT top.* FROM top JOIN one USING (wonum, siteid, extract_date))
    """
