"""Target writers.

One call writes one target and reports how many rows it received, counted
while writing (no second pass over the data).

Layout choices:

* ``partition_by``: one folder level per column. Rows are rebalanced by those
  columns first, so each folder is written by few tasks (few small files) and
  adaptive execution splits a folder that holds a large share of the rows.
* ``partition_overwrite="dynamic"`` replaces only the folders present in the
  new data; ``"static"`` replaces the whole target.
* ``max_records_per_file`` caps rows per file.
* ``hash_columns`` with ``num_files``: rows with equal keys land in the same
  file, in at most ``num_files`` files.
* ``num_files`` alone: exactly that many files (when there are enough rows).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

# Writer options that keep text exactly: no trimming, quotes doubled, fixed time layouts.
TEXT_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}

_MODES = {"replace": "overwrite", "overwrite": "overwrite", "append": "append", "error": "errorifexists"}


def write_mode(strategy: str) -> str:
    """Map a target's write strategy (``replace`` or ``append``) to a Spark save mode."""
    key = strategy.strip().lower()
    if key not in _MODES:
        raise ValueError(f"unknown write strategy {strategy!r}")
    return _MODES[key]


def lay_out(
    df: DataFrame,
    partition_by: Sequence[str] = (),
    hash_columns: Sequence[str] = (),
    num_files: int | None = None,
) -> DataFrame:
    """Arrange rows into write tasks for the requested file layout."""
    if hash_columns:
        return df.repartition(int(num_files or df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *hash_columns)
    if num_files:
        return df.repartition(int(num_files))
    if partition_by:
        return df.hint("rebalance", *partition_by)
    return df


def write_target(
    df: DataFrame,
    fmt: str,
    path: str,
    mode: str = "replace",
    partition_by: Sequence[str] = (),
    partition_overwrite: str = "dynamic",
    max_records_per_file: int | None = None,
    hash_columns: Sequence[str] = (),
    num_files: int | None = None,
    delimiter: str = ",",
    options: Mapping[str, Any] | None = None,
) -> int:
    """Write ``df`` to ``path`` and return the number of rows written.

    ``fmt`` is ``parquet``, ``csv``, ``delimited`` or ``jdbc`` (``path`` is
    then the table name and ``options`` carry the URL and column types).
    """
    kind = fmt.strip().lower()
    obs = Observation()
    counted = lay_out(df, partition_by, hash_columns, num_files).observe(obs, F.count(F.lit(1)).alias("rows"))
    if kind in ("jdbc", "mysql"):
        opts = dict(options or {})
        url = opts.pop("url")
        writer = counted.write.mode(write_mode(mode)).format("jdbc").option("url", url).option("dbtable", path)
        for k, v in opts.items():
            writer = writer.option(k, str(v))
        writer.save()
        return int(obs.get["rows"])
    writer = counted.write.mode(write_mode(mode))
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", partition_overwrite)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    if kind == "parquet":
        writer.parquet(path)
    elif kind in ("csv", "delimited", "text"):
        opts = dict(TEXT_WRITE_OPTIONS, sep=delimiter)
        opts.update({k: str(v) for k, v in (options or {}).items()})
        writer.options(**opts).csv(path)
    else:
        raise ValueError(f"unknown target format {fmt!r}")
    return int(obs.get["rows"])
