"""Conforming a feed to a target layout from a source-to-target mapping table.

Mapping rows (serial number, frame, source column, target column, kind, logic,
order) are applied in order: ``FILTER`` keeps rows matching
``<source> <logic>``; ``COPY`` copies the source to the target, or adds a null
text column when there is no source; ``SUBSTRING`` evaluates its logic as SQL;
``ADDITION`` adds the columns named in its logic (``a + b``), reading text as
plain numbers. The output holds the target columns in mapping order.
The mapping table is metadata of a few rows per feed, so it is read to the
driver; the feed itself is only transformed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specrail.functions.numbers import add, as_number
from specrail.operators import columns as cols
from specrail.operators.filters import filter_sql


def conform(df: DataFrame, rows: Sequence[Mapping[str, Any]]) -> DataFrame:
    """Apply mapping rows (dicts with source_column, target_column, kind, logic, ord) to ``df``."""
    out = df
    targets: list[str] = []
    for r in sorted(rows, key=lambda r: (r.get("ord") is None, r.get("ord") or 0, r.get("s_no") or 0)):
        kind = str(r["kind"]).strip().upper()
        source, target, logic = r.get("source_column"), r.get("target_column"), r.get("logic")
        if kind == "FILTER":
            out = filter_sql(out, source, logic)
            continue
        if not target:
            raise ValueError(f"mapping row {r.get('s_no')}: {kind} needs a target column")
        if kind == "COPY":
            out = cols.copy_column(out, source, target) if source else cols.null_column(out, target)
        elif kind == "SUBSTRING":
            out = out.withColumn(target, F.expr(logic))
        elif kind == "ADDITION":
            operands = [t.strip() for t in str(logic).split("+")]
            if all(o in out.columns for o in operands):
                out = out.withColumn(target, add(*[as_number(out, o) for o in operands]))
            else:
                out = out.withColumn(target, F.expr(logic))
        else:
            raise ValueError(f"mapping row {r.get('s_no')}: unknown kind {kind!r}")
        targets.append(target)
    return cols.select_columns(out, targets)


def apply_mapping(
    spark: SparkSession, mapping: Mapping[str, Any], frames: dict[str, DataFrame], input_root: str
) -> dict[str, DataFrame]:
    """Conform ``mapping['frame']`` by the rows of the mapping table named in the description."""
    table = spark.read.parquet(f"{input_root.rstrip('/')}/{mapping['table']}.parquet")
    frame = mapping["frame"]
    rows = [r.asDict() for r in table.filter(F.col("frame") == F.lit(frame)).collect()]
    if not rows:
        raise ValueError(f"mapping table {mapping['table']} has no rows for frame {frame!r}")
    out = dict(frames)
    out[mapping.get("result", frame)] = conform(frames[frame], rows)
    return out
