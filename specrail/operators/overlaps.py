"""Columns of different tables that hold the same values."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from specrail.functions.text import normalise_code


def value_sketches(df: DataFrame, table: str, lg_nom_entries: int = 14) -> DataFrame:
    """A theta sketch of the different values of each text and whole-number column: one row per column.

    Values are compared as text without surrounding spaces, in upper case; nulls and empty texts do not count.
    All columns are read in one pass and sketches combine on the map side, so no values are shuffled.
    """
    kinds = (StringType, IntegerType, LongType)
    names = [f.name for f in df.schema if isinstance(f.dataType, kinds)]
    values = [F.nullif(normalise_code(F.col(f"`{n}`").cast("string")), F.lit("")) for n in names]
    sketches = df.agg(*[F.theta_sketch_agg(v, lg_nom_entries).alias(f"s{i}") for i, v in enumerate(values)] or [F.count("*")])
    rows = [F.struct(F.lit(n.lower()).alias("column"), F.col(f"s{i}").alias("sketch")) for i, n in enumerate(names)]
    listed = F.array(*rows) if rows else F.array().cast("array<struct<column:string,sketch:binary>>")
    return sketches.select(F.lit(table.lower()).alias("table"), F.inline(listed))


def columns_with_shared_values(tables: Mapping[str, DataFrame], least: float = 0.5) -> DataFrame:
    """Pairs of columns of different tables whose values overlap by ``least`` or more.

    ``overlap`` is the number of values in both columns divided by the number in either. It is exact up to
    16,384 values and has a standard error below 0.01 beyond. Each pair is given in both directions. What is
    compared is one sketch per column, however many rows the tables have.
    """
    sketches = reduce(DataFrame.unionByName, [value_sketches(df, name) for name, df in tables.items()])
    sketches = sketches.filter(F.theta_sketch_estimate("sketch") > 0)
    one = sketches.select(*[F.col(c).alias(f"one_{c}") for c in sketches.columns])
    other = sketches.select(*[F.col(c).alias(f"other_{c}") for c in sketches.columns])
    both = F.theta_sketch_estimate(F.theta_intersection("one_sketch", "other_sketch"))
    either = F.theta_sketch_estimate(F.theta_union("one_sketch", "other_sketch", F.lit(14)))
    pairs = one.join(other, F.col("one_table") < F.col("other_table")).withColumn("overlap", both / either)
    ends = [("one", "other"), ("other", "one")]
    directed = F.array(*[
        F.struct(
            F.col(f"{target}_table").alias("target_table"), F.col(f"{target}_column").alias("target_column"),
            F.col(f"{source}_table").alias("source_table"), F.col(f"{source}_column").alias("source_column"), "overlap",
        )
        for target, source in ends
    ])
    return pairs.filter(F.col("overlap") >= least).select(F.inline(directed))
