"""Loss masks are read where the examples put them, and a language needs a letter. All texts are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from linktrail.llm import chat, language
from linktrail.session import work_dir


def test_a_shifted_mask_changes_the_digest(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "hello there")], "conv_id long, turn int, role string, text string")
    segments = chat.format_turns(turns)
    examples = chat.prefix_examples(segments)
    moved = examples.withColumns({"loss_start": F.col("loss_start") - 1, "loss_end": F.col("loss_end") - 1})
    right, wrong = (chat.conversation_digests(segments, e).first() for e in (examples, moved))
    assert right["loss_chars"] == wrong["loss_chars"] == len("hello there")
    assert right["loss_sha256"] != wrong["loss_sha256"] and right["turns_sha256"] == wrong["turns_sha256"]


def test_examples_are_written_with_their_whole_text(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "more"), (1, 3, "assistant", "bye"), (1, 4, "user", "?")]
    turns, path = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), work_dir(spark, "t-texts")
    chat.written_digests(turns, path).collect()
    segments = [r["segment"] for r in spark.read.parquet(f"{path}/segments").orderBy("place").collect()]
    texts = [r["text"] for r in spark.read.parquet(f"{path}/examples").orderBy("target").collect()]
    assert texts == ["".join(segments[:2]), "".join(segments[:4])]


def test_signs_without_a_letter_have_no_language():
    model = language.LanguageModel(["en"], {}, [-1.0], {"latin": [True]})
    assert [model.label(t)[0] for t in ("\u00bd \u00b2", "\u2167 12", None, "", "a \u00bd")] == ["und"] * 4 + ["en"]
