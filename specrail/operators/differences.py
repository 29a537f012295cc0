"""What changed between successive versions of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def batch_differences(rows: DataFrame, keys: Sequence[str], batch: str, batches: Sequence) -> DataFrame:
    """Compare each batch with the one before: keys that were added, removed or changed.

    ``rows`` has at most one row per key and batch; ``batches`` lists all batch values in ascending order.
    All comparisons run at once: each row looks at its key's row before and after, and a key has no more rows
    than there are batches. Returns the batch, the keys, ``change`` and ``changed_columns`` (for ``changed``: the
    names of the differing columns, joined by commas). Nulls are equal to each other and to nothing else.
    """
    if len(batches) < 2:
        batches = [None, None]
    compared = [c for c in rows.columns if c not in keys and c != batch]
    number = F.array_position(F.array(*[F.lit(b) for b in batches]), F.col(batch))
    by_key = Window.partitionBy(*keys).orderBy("_number")
    values = F.struct(*[F.col(f"`{c}`") for c in compared])
    seen = rows.withColumn("_number", number).select(
        *keys,
        "_number",
        values.alias("_now"),
        F.lag(F.struct(F.col("_number").alias("number"), values.alias("row"))).over(by_key).alias("_last"),
        F.lead("_number").over(by_key).alias("_next"),
    )
    follows = F.coalesce(F.col("_last.number") == F.col("_number") - 1, F.lit(False))
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"_now.`{c}`").eqNullSafe(F.col(f"_last.row.`{c}`")), F.lit(c)) for c in compared])
    )
    came = F.when(F.col("_number") > 1, F.when(~follows, "added").when(F.size(differing) > 0, "changed"))
    went = (F.col("_number") < len(batches)) & ~F.coalesce(F.col("_next") == F.col("_number") + 1, F.lit(False))
    found = F.array(
        F.struct(F.col("_number").alias("number"), came.alias("change"), F.when(follows, F.array_join(differing, ",")).alias("changed_columns")),
        F.struct((F.col("_number") + 1).alias("number"), F.when(went, "removed").alias("change"), F.lit(None).alias("changed_columns")),
    )
    changes = seen.select(*keys, F.inline(found)).filter(F.col("change").isNotNull())
    value = F.element_at(F.array(*[F.lit(b) for b in batches]), F.col("number").cast("int"))
    return changes.select(value.alias(batch), *keys, "change", "changed_columns")
