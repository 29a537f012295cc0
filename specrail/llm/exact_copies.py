"""Exact copies of a text, found by refining groups step by step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specrail.llm.shared import WHITE_SPACE, stored, whole_text

PREFIX_CHARS = 64
FILTER_BITS = 1 << 23


def exact_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest_all: bool = False,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Group texts that are equal apart from white space, and choose the one to keep.

    Texts are first grouped by length, then by a hash of their first characters; only texts
    whose length and prefix both repeat are hashed in full. What repeats is noted in a bitmap of
    ``filter_bits`` bits (1 MB by default), which is small enough to send to every task however
    large the corpus is. Two groups may share a bit; that costs a needless hash and changes no
    result. No text is ever shuffled.

    Returns one row per input row: ``<id_col>``, ``keep_id`` (the row with the most characters,
    then the smallest id), ``group_size``, ``kept`` and ``text_sha256`` of the text without white
    space (null where no other text could be equal, unless ``digest_all``). A null text counts as
    empty. An id found on several rows is one document, whose rows are kept or dropped together;
    other columns of ``docs`` are not read. An empty table gives an empty result.
    """
    text = whole_text(text_col)
    bare = docs.select(
        F.col(id_col).alias("id"), F.length(text).alias("chars"), F.regexp_replace(text, WHITE_SPACE, "").alias("bare")
    )
    keyed = bare.withColumn("length", F.length("bare")).withColumn("prefix", F.xxhash64(F.substring("bare", 1, PREFIX_CHARS)))
    slot = F.pmod(F.xxhash64("length", "prefix"), F.lit(filter_bits))

    same_prefix = keyed.groupBy("length", "prefix").agg(F.count("*").alias("n")).where("n > 1")
    bitmaps = (
        same_prefix.select(slot.alias("slot"))
        .groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap"))
    )

    position = F.bitmap_bit_position("slot")
    byte = F.conv(F.hex(F.substring("bitmap", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    repeats = F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))
    digest = F.sha2("bare", 256)
    rows = stored(
        keyed.withColumn("slot", slot)
        .withColumn("bucket", F.bitmap_bucket_number("slot"))
        .join(F.broadcast(bitmaps), "bucket", "left")
        .withColumn("repeats", repeats)
        .select("id", "chars", "repeats", (digest if digest_all else F.when(F.col("repeats"), digest)).alias("text_sha256")),
        "exact-copies",
    )

    # Written first, so that the join below shuffles both sides and Spark can split a large group.
    groups = stored(
        rows.where("repeats")
        .groupBy("text_sha256")
        .agg(F.min(F.struct((-F.col("chars")).alias("chars"), "id"))["id"].alias("keep_id"), F.count("*").alias("group_size")),
        "copy-groups",
    )
    single = rows.where("not repeats").withColumn("keep_id", F.col("id")).withColumn("group_size", F.lit(1).cast("long"))
    grouped = rows.where("repeats").join(groups, "text_sha256")
    columns = ["id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"]
    return grouped.select(*columns).unionByName(single.select(*columns)).withColumnRenamed("id", id_col)
