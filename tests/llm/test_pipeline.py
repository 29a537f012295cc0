"""The corpus pipeline on a small table made up for the test, with planted copies and benchmark items."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good texts are made of words, bad ones of marks and digits; ids from 500 on are planted."""
    draw, out = random.Random(8), str(tmp_path_factory.mktemp("corpus"))
    words = ["".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 9))) for _ in range(3000)]
    good = [" ".join(draw.choices(words, k=120)) for _ in range(200)]
    bad = [" ".join("".join(draw.choice("#$%0123!!") for _ in range(6)) for _ in range(120)) for _ in range(100)]
    item = " ".join(draw.choices(words, k=30))
    texts = dict(enumerate(good + bad))
    planted = {
        500: good[0] + " \n",  # an exact copy, longer by white space: it stays and 0 goes
        501: " ".join([*good[1].split(), "more"]),  # a near copy: 1 stays
        502: f"{good[2][:300]} {item} {good[3][:300]}",
    }
    rows = [(i, t, "en", "s", len(t), "clash") for i, t in (texts | planted).items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(out, "documents.parquet"))
    labels = [(i, int(i < 200), 0) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(out, "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(out, "benchmark.parquet"))
    return out


def test_what_is_kept_and_packed(spark, folder):
    windows = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in windows.select("doc_id").distinct().collect()}
    assert kept == set(range(1, 200)) | {500}
    assert windows.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_stages_keep_all_columns_and_take_nulls(spark, folder):
    docs = spark.createDataFrame([(1, None, None, None, None, None), (2, "", "en", "s", 0, "x"), (3, "some words here", "en", "s", 15, "x")], SCHEMA)
    # Null and empty texts are copies of each other, and hold no benchmark item.
    for (_, stage), ids in zip(corpus_pipeline.STAGES[1:4], ({1, 3}, {1, 3}, {1, 2, 3})):
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns
        assert {r.doc_id for r in left.collect()} == ids
