"""A corpus pipeline: from raw documents to a training mix.

Each stage takes the documents that the one before kept, as a table with the
columns of ``documents``. Its result is written before the next stage starts, so a
lost executor never sets the pipeline back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linktrail.llm import decontaminate, language, mixing, privacy, queries, simhash
from linktrail.session import work_dir


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts and those without a letter.

    If no document has a ``lang`` to learn from, all texts with a letter stay.
    """
    model = language.fit_language(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.language_of(docs, model) != language.UNKNOWN)


def document_key() -> Column:
    """The id of a document; without one, a number drawn from its text, far above the ids in use."""
    drawn = F.xxhash64("text", F.lit("no id")).bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62)
    return F.coalesce("doc_id", drawn)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and one of equal rows.

    Different texts that share an id stay together. Rows without an id count as one
    document if their texts are equal.
    """
    rows = docs.select(document_key().alias("doc_id"), "text", F.struct("*").alias("row"))
    groups = simhash.near_duplicate_groups(rows, shingle_words=3, max_bits=3)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    texts = rows.select("doc_id", F.md5("text").alias("digest"), "row")
    return texts.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "digest"]).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also those without an id."""
    rows = docs.select(document_key().alias("doc_id"), "text", F.struct("*").alias("row"))
    found = decontaminate.contaminated(rows, queries.read(spark, folder, "benchmark"))
    return rows.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select("row.*")


def replace_personal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and secrets by surrogates."""
    return privacy.replace_personal_data(docs, queries.surrogate_key())


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that the sources meet their target weights."""
    return mixing.mixed_documents(docs, weights=(5, 2, 1), share=1.5, most=2.0)


STAGES = [
    ("language", keep_identified),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("personal data", replace_personal),
    ("mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = queries.read(spark, folder, "documents")
    for _, stage in STAGES:
        path = work_dir(spark, "stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
