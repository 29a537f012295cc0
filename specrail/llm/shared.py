"""What the text operators share: stored intermediate tables, labelled samples, checks on columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specrail.session import fresh_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to the session's shared folder and read it back.

    Later steps start from the written table, so they neither repeat the work before it nor
    depend on the executors that did it.
    """
    spark = frame.sparkSession
    path = fresh_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def placed(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Give each row its ``position`` in its group, from 0 in the given order, and the group's ``size``.

    Rows are dealt by ranges of the order, so only the number of rows of each group in each range
    has to be added up. Equal rows are told apart by a running number and spread like others.
    """
    keys = [group, *order, "tie"]
    ranges = rows.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered = stored(ranges.drop("tie").withColumn("at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("at", 33)
    runs = ordered.groupBy(group, part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col(group).alias("of"),
        F.col("part").alias("in"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("size"),
    )
    found = ordered.join(stored(runs, "runs"), F.col(group).eqNullSafe(F.col("of")) & (part == F.col("in")))
    return found.select(*rows.columns, (F.col("at") + F.col("shift")).alias("position"), "size")


def whole_text(column: str) -> Column:
    """A text column in which null counts as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def fair_shares(counts: Sequence[int], rows: int) -> list[float]:
    """The share to draw of each label's rows so that all labels give equally many; a rare label is taken whole."""
    shares, left = [0.0] * len(counts), rows
    for place, i in enumerate(sorted(range(len(counts)), key=lambda i: counts[i])):
        drawn = min(counts[i], left / (len(counts) - place))
        shares[i], left = drawn / counts[i], left - drawn
    return shares


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, id_col: str, text_col: str, rows: int, longest: int, by_label: bool = False
) -> list[tuple[str, object]]:
    """About ``rows`` (text, label) pairs to fit a model on, the same ones on every run.

    Ids are drawn by a hash, so the sample is spread over the table; an unlabelled row is never
    drawn. With ``by_label``, each value of the label gives equally many rows or all it has, so that rare ones are
    learned, too. Texts of more than ``longest`` characters are left out. What reaches the fitting process
    is thus bounded by ``rows * longest`` characters, however large the table is.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label).alias("label")).where("id is not null and label is not null")
    counts = known.groupBy((F.col("label") if by_label else F.lit(0)).alias("part")).count().orderBy("part").collect()
    shares = fair_shares([r["count"] for r in counts], rows)
    least = F.lit(0)
    if by_label and counts:
        least = F.element_at(F.array(*[F.lit(int(x * (1 << 30))) for x in shares]), F.array_position(F.array(*[F.lit(r["part"]) for r in counts]), F.col("label")).cast("int"))
    elif counts:
        least = F.lit(int(shares[0] * (1 << 30)))
    drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < least).distinct()
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text")).where(F.length("text") <= longest)
    return sorted((r["text"], r["label"]) for r in texts.join(F.broadcast(drawn), "id").select("text", "label").toLocalIterator())
