"""From raw documents to packed training windows, stage by stage.

Each stage takes (spark, documents, tables_folder) and works on all that the one before it kept.
All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specrail.llm import corpus
from specrail.llm.decontamination import benchmark_matches
from specrail.llm.exact_copies import exact_copies
from specrail.llm.near_copies import near_copies
from specrail.llm.packing import pack_documents
from specrail.llm.quality import quality_score
from specrail.llm.shared import stored

#: Documents that are less likely than this to be of good quality go.
LEAST_QUALITY = 0.3


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents whose id is not among those that go; a null id stays."""
    return docs.join(gone.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return docs.where(quality_score(corpus.fitted_quality(spark, folder)) >= LEAST_QUALITY)


def no_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return _without(docs, exact_copies(docs).where("not kept"))


def no_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return _without(docs, near_copies(docs).where("doc_id != component_id"))


def no_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return _without(docs, benchmark_matches(docs, corpus.table(spark, folder, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_documents(docs, corpus.tokenizer_file(), corpus.END_OF_DOCUMENT)


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", no_exact_copies),
    ("near dedup", no_near_copies),
    ("benchmark decontamination", no_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = corpus.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
