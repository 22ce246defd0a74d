"""The text operators applied to a folder of tables: each job is ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linktrail.llm import decontaminate, jaccard, language, mixing, privacy, simhash, tokens, topk, toxicity, warc
from linktrail.session import work_dir
from linktrail.sources.tables import table_path

# The secret behind surrogates; set the variable to get the same ones in every run.
SURROGATE_KEY_VARIABLE = "SURROGATE_KEY"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document is kept for testing: a remainder of its id's checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def surrogate_key() -> str:
    """The key of the environment, or else a new one that nobody keeps."""
    return os.environ.get(SURROGATE_KEY_VARIABLE) or secrets.token_hex(16)


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and which are longer than a context of 2,048."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokens.count_tokens(read(spark, folder, "documents"), vocabulary, limit=2048)


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents from labels of three quarters of them."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(~held_out("doc_id", 4, 2)))
    scored = toxicity.score_toxicity(docs, model, threshold=0.3)
    return scored.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", "predicted", "terms")


def top_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding."""
    return topk.top_products(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64.0)


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learned from four fifths of them."""
    docs = read(spark, folder, "documents")
    model = language.fit_language(docs.where(~held_out("doc_id", 5, 0)))
    labelled = language.label_language(docs, model)
    return labelled.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "lang_pred", "score", "spans")


def mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix takes that is half as large again as the corpus."""
    return mixing.mix_sources(read(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, most=2.0)


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates for personal data: ``doc_id, text, n_replaced``."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return privacy.replace_personal_data(docs, surrogate_key(), count_column="n_replaced")


def archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives and report what reading them back gives."""
    path = work_dir(spark, "archives")
    warc.write_archives(read(spark, folder, "pages"), path)
    return warc.archived_pages(warc.read_chunks(spark, path))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by three-word shingles and three bits."""
    return simhash.near_duplicate_groups(read(spark, folder, "documents"), shingle_words=3, max_bits=3)


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the alignment score."""
    return decontaminate.contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard.jaccard_groups(read(spark, folder, "documents"), shingle_words=3, percent=90)
