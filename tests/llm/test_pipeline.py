"""The corpus pipeline on a few made-up documents: every stage's decision takes effect."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from linktrail.llm import queries
from linktrail.session import work_dir

import corpus_pipeline


def test_stages_drop_what_they_should_and_keep_the_columns(spark):
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)]

    def text() -> str:
        return " ".join(rng.choices(words, k=60))

    item = text()
    rows = [(i, text(), "en", f"s{i % 2}", 1) for i in range(40)]
    rows += [(100, None, None, None, 0), (101, "12 34", "en", "s0", 5), (102, rows[3][1], "en", "s1", 1), rows[5]]
    rows += [(103, text() + " " + item, "en", "s0", 1), (104, text() + " mail joe@mail.test.com", "en", "s1", 1)]
    folder = work_dir(spark, "t-pipeline")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    left = queries.read(spark, folder, "documents")
    kept = []
    for _, stage in corpus_pipeline.STAGES:
        path = work_dir(spark, "t-stage")
        stage(spark, left, folder).write.parquet(path)
        left = spark.read.parquet(path)
        assert left.columns == docs.columns
        kept.append(sorted(r["doc_id"] for r in left.select("doc_id").collect()))
    clean = list(range(40))
    assert kept[0] == sorted([*clean, 5, 102, 103, 104])
    assert kept[1] == [*clean, 103, 104]
    assert kept[2] == kept[3] == [*clean, 104]
    assert set(kept[4]) <= set(kept[3]) and len(kept[4]) > len(kept[3])
    assert left.where("text LIKE '%mail.test.com%'").count() == 0
    assert corpus_pipeline.run(spark, folder).count() == len(kept[4])


def test_a_corpus_without_language_labels_is_kept(spark):
    rows = [(1, "plain words", None), (2, "слова", None), (3, None, None), (4, "12 - 34", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_identified(spark, docs, "").collect()) == [1, 2]


def test_rows_without_an_id_and_texts_that_share_one(spark):
    rng = random.Random(12)
    a, b, c, item = (" ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(40)) for _ in range(4))
    rows = [(1, a), (1, a), (1, b), (None, a), (None, c), (None, c), (None, item + " " + b), (None, None)]
    folder = work_dir(spark, "t-ids")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one_each = corpus_pipeline.keep_one_of_each(spark, docs, folder)
    assert sorted(map(str, one_each.collect())) == sorted(
        str(r) for r in spark.createDataFrame([rows[i] for i in (0, 2, 4, 6, 7)], docs.schema).collect()
    )
    clean = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert clean.count() == 7 and clean.where(F.col("text").startswith(item)).isEmpty()


def test_empty_documents_pass_through_every_stage(spark):
    folder = work_dir(spark, "t-empty")
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    left = corpus_pipeline.run(spark, folder)
    assert left.columns == docs.columns and left.isEmpty()
