"""The text operators applied to whole tables: each job is ``(spark, tables_folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specrail.llm import language_id, quality, toxicity
from specrail.llm.chat_format import canonical_turns, chat_format, learned_text, read_turns
from specrail.llm.decontamination import benchmark_matches
from specrail.llm.exact_copies import exact_copies
from specrail.llm.html_text import extracted_text
from specrail.llm.license_scan import license_scan
from specrail.llm.likelihood import text_likelihood
from specrail.llm.manifest import folded, merkle_manifest, siblings
from specrail.llm.near_copies import near_copies
from specrail.llm.packing import pack_documents
from specrail.llm.shared import labelled_sample

#: One document in so many is kept from fitting, to measure a model on.
FOLDS = 5
END_OF_DOCUMENT = 1


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(id_col: str = "doc_id"):
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS == 0


def copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are equal apart from white space, and which of them stays."""
    return exact_copies(table(spark, folder, "documents"), digest_all=True)


def documents_with_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that repeat or paraphrase benchmark items, with the items."""
    return benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training windows of 2048 tokens."""
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer_file(), END_OF_DOCUMENT)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def fitted_toxicity(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    labels = table(spark, folder, "labels").where(~held_out())
    docs = table(spark, folder, "documents")
    return toxicity.fit_toxicity(labelled_sample(docs, labels, "toxic", "doc_id", "text", toxicity.SAMPLE_ROWS, toxicity.LONGEST, by_label=True))


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document has a toxic passage."""
    score = toxicity.toxicity_score(fitted_toxicity(spark, folder))
    scored = table(spark, folder, "documents").select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return table(spark, folder, "pages").select("page_id", "url", extracted_text().alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def checked_chats(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back, and sum up what came back."""
    made = chat_format(canonical_turns(conversations))
    read = made.select("conv_id", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned"), "formatted")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document."""
    docs = table(spark, folder, "documents")
    sample = labelled_sample(docs, docs.where(~held_out()), "lang", "doc_id", "text", language_id.SAMPLE_ROWS, language_id.LONGEST, by_label=True)
    predicted = language_id.language(language_id.fit_languages(sample))
    return docs.select("doc_id", held_out().alias("held_out"), predicted.alias("p")).select("doc_id", "held_out", "p.lang_pred", "p.score")


def licenses_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licence statements in each document."""
    return license_scan(table(spark, folder, "documents"))


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly equal fingerprints."""
    return near_copies(table(spark, folder, "documents"))


def fitted_quality(spark: SparkSession, folder: str) -> quality.QualityModel:
    labels = table(spark, folder, "labels").where(~held_out())
    docs = table(spark, folder, "documents")
    return quality.fit_quality(labelled_sample(docs, labels, "quality", "doc_id", "text", quality.SAMPLE_ROWS, quality.LONGEST))


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality."""
    score = quality.quality_score(fitted_quality(spark, folder))
    scored = table(spark, folder, "documents").select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def checked_leaves(leaves: DataFrame) -> DataFrame:
    """Check rows as they are ``found`` now against the manifest of what they were: ``leaf``."""
    made = merkle_manifest(leaves).withColumn("folded_root", folded(F.col("found"), F.col("witness")))
    proof = F.sha2(siblings(F.col("witness")), 256).alias("proof_sha256")
    same = (F.col("folded_root") == F.col("root")).alias("verified")
    return made.select("doc_id", "leaf", "subroot", "root", proof, "folded_root", same)


def likelihood_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is by what the others teach; one in seven is not learnt from."""
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    scored = text_likelihood(table(spark, folder, "documents"), learn)
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")
