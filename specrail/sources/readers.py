"""Source readers.

CSV and other delimited text is read the way feeds land: a header, no schema
and no type inference, so every column is text; values keep their surrounding
spaces and tabs, and an empty field reads as null. Quoted values may hold the
delimiter and quotes (doubled). Large files are read by many tasks. Where values
may hold line breaks, pass ``LINE_BREAKS`` as options: each file is then read
by one task, so write such feeds with a cap on the rows of a file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from specrail.operators.columns import select_columns

# Reader options that keep delimited text exactly as written.
TEXT_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
}

LINE_BREAKS = {"multiLine": "true"}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def read_csv(
    spark: SparkSession, path: str, delimiter: str = ",", options: Mapping[str, Any] | None = None
) -> DataFrame:
    """Delimited text with a header, every column as text."""
    opts = dict(TEXT_READ_OPTIONS, sep=delimiter)
    opts.update({k: str(v) for k, v in (options or {}).items()})
    return spark.read.options(**opts).csv(path)


def read_csv_folders(spark: SparkSession, folders: Sequence[str], schema: StructType) -> DataFrame:
    """Folders of delimited text whose columns differ in number or order, as one frame of ``schema``.

    Each folder's columns are matched by the names in its own header. A column that a folder lacks is
    null there, one that ``schema`` lacks is left out, and text that does not convert becomes null.
    """
    parts = []
    for folder in folders:
        landed = read_csv(spark, folder, options=LINE_BREAKS)
        names = {c.lower() for c in landed.columns}
        parts.append(
            landed.select(
                *[
                    (F.col(f"`{f.name}`") if f.name.lower() in names else F.lit(None)).try_cast(f.dataType).alias(f.name)
                    for f in schema
                ]
            )
        )
    return reduce(DataFrame.unionAll, parts)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """A database table, read in parallel ranges of a numeric column when one is given.

    Spark splits ``[lower_bound, upper_bound)`` into ``num_partitions``
    strides and issues one query per stride; the first and last strides are
    open-ended, so ids outside the bounds are still read exactly once.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned JDBC read needs bounds and a partition count")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def read_source(
    spark: SparkSession,
    fmt: str,
    path: str,
    columns: Sequence[str] = (),
    delimiter: str | None = None,
    options: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Read one job source and keep the listed columns (all when empty).

    ``fmt`` is ``parquet``, ``csv``, ``delimited`` (with ``delimiter``) or
    ``jdbc`` (``path`` is the table; ``options`` carry the URL and the optional
    range split). Format names are case-insensitive; an unknown one is an error.
    """
    kind = fmt.strip().lower()
    opts = dict(options or {})
    if kind == "parquet":
        df = spark.read.parquet(path)
    elif kind == "csv":
        df = read_csv(spark, path, delimiter or ",", opts)
    elif kind in ("delimited", "text"):
        if not delimiter:
            raise ValueError("a delimited source needs a delimiter")
        df = read_csv(spark, path, delimiter, opts)
    elif kind in ("jdbc", "mysql"):
        url = opts.pop("url", None)
        if not url:
            raise ValueError("a JDBC source needs a url option")
        df = read_jdbc(
            spark,
            url,
            path,
            opts.pop("partition_column", None),
            opts.pop("lower_bound", None),
            opts.pop("upper_bound", None),
            opts.pop("num_partitions", None),
            opts,
        )
    else:
        raise ValueError(f"unknown source format {fmt!r}")
    return select_columns(df, list(columns))
