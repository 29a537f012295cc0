"""Profiling aggregates: approximate distinct counts and quantiles, row counts, previews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from specrail.functions.times import parse_wall_clock


def approx_distinct_by(
    df: DataFrame, group: Sequence[str], column: str, alias: str, lg_nom_entries: int = 14
) -> DataFrame:
    """Estimated distinct values of ``column`` per group, from mergeable theta sketches.

    A theta sketch is exact until it holds ``2**lg_nom_entries`` values and
    beyond that has a relative standard error of about
    ``1 / sqrt(2**lg_nom_entries)`` (0.8% at the default), so small groups
    are counted exactly and large ones stay within a few percent. Sketches
    combine on the map side, so a group holding many rows is no bottleneck.
    """
    sketch = F.theta_sketch_agg(F.col(column).cast("string"), lg_nom_entries)
    return df.groupBy(*group).agg(F.theta_sketch_estimate(sketch).cast("long").alias(alias))


def quantiles_by(
    df: DataFrame,
    group: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    accuracy: int = 10000,
    count_alias: str | None = "rows",
) -> DataFrame:
    """Approximate quantiles of ``column`` per group, with the rank error at most ``1/accuracy`` of the rows."""
    probs = list(quantiles.values())
    aggs = [F.percentile_approx(column, probs, accuracy).alias("_q")]
    if count_alias:
        aggs.insert(0, F.count(F.col(column)).alias(count_alias))
    out = df.groupBy(*group).agg(*aggs)
    return out.select(
        *group,
        *([count_alias] if count_alias else []),
        *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(quantiles)],
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: its lower-case name and its number of rows, repeats included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name.lower()).alias("table_name"), "rows"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def frequent_keys(df: DataFrame, keys: Sequence[str], min_share: float = 0.01) -> DataFrame:
    """Non-null keys that hold more than ``min_share`` of all rows, with their exact ``rows`` and ``share``.

    A first pass keeps a small sketch of the most frequent keys, which can be merged in any order and
    misses none above the share; a second one counts those few. There are fewer than ``1 / min_share`` of them.
    """
    named = df.select(*keys).dropna()
    hashed = F.xxhash64(*[F.col(f"`{k}`") for k in keys])
    most = int(4 / min_share)
    tracked = 1 << max(10, (32 * most).bit_length())
    sketch = F.expr(f"approx_top_k(_hash, {most}, {tracked})").alias("top")
    total = df.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    top = named.select(hashed.alias("_hash")).agg(sketch).first()["top"]
    likely = [r["item"] for r in top or [] if r["count"] > total * min_share / 2]
    counted = named.filter(hashed.isin(likely)).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    share = F.col("rows") / F.lit(max(1, total))
    return counted.filter(F.col("rows") > F.lit(total * min_share)).withColumn("share", share)


#: A date (three numbers joined by the same mark), then a space or T, then a time.
DATE_AND_TIME = r"\A(\d{1,4})([-/.])(\d{1,2})\2(\d{1,4})([ T])(\d{1,2}):([0-5]\d)(:[0-5]\d)?\z"


def time_layouts(value: Column) -> Column:
    """The layouts, such as ``d/M/yyyy H:mm``, in which a text is a real date and time; a day order may be open."""
    first, mark, middle, last, joint, hour, _, seconds = [F.regexp_extract(value, DATE_AND_TIME, i) for i in range(1, 9)]
    time = F.concat(joint, F.lit("H:mm"), F.when(seconds != "", ":ss").otherwise(""))
    found = []
    for order, year, month, day in (("d M yyyy", last, middle, first), ("M d yyyy", last, first, middle), ("yyyy M d", first, middle, last)):
        fits = (F.length(year) == 4) & (F.length(day) <= 2) & (F.length(month) <= 2) & (year != "0000") & (hour.cast("int") < 24)
        real = F.try_make_timestamp_ntz(year.cast("int"), month.cast("int"), day.cast("int"), F.lit(0), F.lit(0), F.lit(0)).isNotNull()
        found.append(F.when(fits & real, F.concat(F.replace(F.lit(order), F.lit(" "), mark), time)))
    return F.when(value.rlike(DATE_AND_TIME), F.array_compact(F.array(*found)))


def time_layout_shares(df: DataFrame, name: str) -> DataFrame:
    """For each text column and time layout found in it: its ``rows`` and their ``share`` of the non-null ones.

    The table is read once; tasks add up their own rows first.
    """
    texts = [f.name for f in df.schema if isinstance(f.dataType, StringType)]
    columns = F.array(*[F.struct(F.lit(c.lower()).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in texts])
    values = df.select(F.inline(columns)).filter(F.col("value").isNotNull())
    # The empty layout stands for every value, so that one aggregation counts both.
    layouts = F.concat(F.array(F.lit("")), F.coalesce(time_layouts(F.col("value")), F.array().cast("array<string>")))
    counts = values.select("column_name", F.explode(layouts).alias("layout")).groupBy("column_name", "layout").agg(F.count(F.lit(1)).alias("rows"))
    by_column = counts.groupBy("column_name").agg(
        F.sum(F.when(F.col("layout") == "", F.col("rows"))).alias("all"),
        F.collect_list(F.when(F.col("layout") != "", F.struct("layout", "rows"))).alias("found"),
    )
    return by_column.select(F.lit(name.lower()).alias("table_name"), "column_name", "all", F.inline("found")).select(
        "table_name", "column_name", "layout", "rows", (F.col("rows") / F.col("all")).alias("share")
    )


def column_profile(df: DataFrame, name: str) -> DataFrame:
    """One row per column: rows, nulls, estimated distinct values, and how many texts are numbers or times.

    The table is read once. ``number_texts`` counts texts that are wholly a plain number, ``time_texts``
    those in the house layout that name a real date; both are null for columns of other types.
    """
    columns = []
    for field in df.schema:
        value, text = F.col(f"`{field.name}`"), F.lit(None).cast("long")
        numbers = times = text
        if isinstance(field.dataType, StringType):
            numbers = F.count(F.when(value.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), True))
            times = F.count(parse_wall_clock(F.when(value.rlike(r"\A[0-9: -]{19}\z"), value)))
        # a sketch leaves out empty texts, so each value gets a letter in front
        sketch = F.theta_sketch_agg(F.concat(F.lit("v"), value.cast("string")), 14)
        columns.append(
            F.struct(
                F.lit(name.lower()).alias("table_name"),
                F.lit(field.name.lower()).alias("column_name"),
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when(value.isNull(), True)).alias("nulls"),
                F.coalesce(F.theta_sketch_estimate(sketch).cast("long"), F.lit(0).cast("long")).alias("distinct_values"),
                numbers.alias("number_texts"),
                times.alias("time_texts"),
            )
        )
    return df.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))


def preview(df: DataFrame, order: Sequence[str] = (), n: int = 20) -> DataFrame:
    """A repeatable first page: ``n`` rows ordered by ``order`` and then every other column, nulls first."""
    keys = list(order) + [c for c in df.columns if c not in order]
    return df.orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in keys]).limit(n)
