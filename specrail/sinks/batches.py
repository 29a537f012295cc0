"""Parquet tables that grow by one partition per batch.

A batch is written with Spark's dynamic partition overwrite: its rows appear all at once when the
write is complete, and writing the batch again replaces its own rows and no others. One more row in each
partition marks the batch as loaded, so a batch that brought no rows is known, too.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from specrail.sinks.writers import lay_out

#: The partition column: ids of batches, which are compared as text.
BATCH = "_batch"
#: ``loaded`` or ``withdrawn`` in the row that stands for a whole batch, null in the rows of the table.
STATE = "_state"
LOADED, WITHDRAWN = "loaded", "withdrawn"


def write_batches(rows: DataFrame, path: str, states: dict[str, str]) -> None:
    """Replace the batches named in ``states``; ``rows`` has their rows, with the batch in column ``BATCH``."""
    marks = rows.sparkSession.createDataFrame(list(states.items()), f"{BATCH} string, {STATE} string")
    whole = lay_out(rows, [BATCH]).unionByName(marks, allowMissingColumns=True)
    whole.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path)


def write_batch(rows: DataFrame, path: str, batch: str) -> None:
    """Write the rows of one batch, in place of what it wrote before."""
    marks = rows.sparkSession.createDataFrame([(LOADED,)], f"{STATE} string")
    whole = rows.select("*").unionByName(marks, allowMissingColumns=True).withColumn(BATCH, F.lit(batch))
    whole.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path)


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        schema = spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    fields = [f for f in schema if f.name != BATCH]
    return spark.read.schema(StructType([*fields, StructField(BATCH, StringType())])).parquet(path)


def loaded_batches(spark: SparkSession, path: str) -> set[str]:
    """The ids of the batches that are completely written (one short text per batch)."""
    stored = _stored(spark, path)
    return set() if stored is None else {r[0] for r in stored.filter(F.col(STATE) == LOADED).select(BATCH).collect()}


def read_batches(spark: SparkSession, path: str, before: str | None = None) -> DataFrame | None:
    """All rows with their batch in column ``BATCH``, or those of batches ``before`` one; null if nothing is stored.

    Filters on the batch choose folders, so other batches are not read.
    """
    stored = _stored(spark, path)
    if stored is None:
        return None
    rows = stored.filter(F.col(STATE).isNull()).drop(STATE)
    return rows if before is None else rows.filter(F.col(BATCH) < before)
