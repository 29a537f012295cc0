"""Names and readers of the ingestion tables, and their common derived columns."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession

from specrail.functions.text import normalise_code
from specrail.functions.times import to_utc, parse_wall_clock
from specrail.sources.readers import read_table

# Zone of the wall-clock text times in the feeds.
FEED_ZONE = "America/New_York"

# The tables a work-order ingestion reads.
TABLES = (
    "wo_status_feed",
    "wo_snapshot",
    "labor_txn",
    "employees",
    "departments",
    "sites",
    "job_control",
    "column_mapping",
)

WO_KEY = ("wonum", "siteid")

SPEC_ROOT = os.path.join(os.path.dirname(os.path.dirname(__file__)), "specs")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def site_code(col: str = "siteid") -> Column:
    """Site code as registered: no surrounding spaces, upper case."""
    return normalise_code(col)


def change_time(col: str = "changedate") -> Column:
    """The feed's text change time as New York wall clock (null when it does not parse)."""
    return parse_wall_clock(col)


def change_instant_utc(col: str = "changedate") -> Column:
    """The feed's text change time as UTC wall clock."""
    return to_utc(parse_wall_clock(col), FEED_ZONE)


def with_site_code(df: DataFrame, name: str = "site_code") -> DataFrame:
    return df.withColumn(name, site_code())
