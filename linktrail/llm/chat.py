"""Formatting conversations as training examples, one for each assistant turn.

An example is everything up to and including one assistant turn, and only that
turn's text is trainable. Each example is stored with its whole text and its loss mask,
ready for training. The formatted turns are stored once more by themselves, since
turns after the last reply are in no example.

Control strings inside texts are escaped by a backslash after each ``<`` that
stands before ``|``, with or without other backslashes between. Taking one away
again restores the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linktrail.llm.arrow import map_rows

START, END = "<|im_start|>", "<|im_end|>"
TRAINABLE_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def format_turns(turns: DataFrame) -> DataFrame:
    """Segments of formatted text: ``conv_id, place, segment``, with ``place`` from 1.

    ``turns`` has ``conv_id, turn, role, text``. Turns come in order of ``turn``
    (null first), equal ones by role and text. Null roles and texts are empty, and
    line breaks in roles are escaped too.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    header = F.replace(F.replace(escaped(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return turns.select(
        "conv_id",
        place.alias("place"),
        F.concat(F.lit(START), header, F.lit("\n"), escaped(text), F.lit(END + "\n")).alias("segment"),
    )


def parse_segments(segments: DataFrame) -> DataFrame:
    """The turns behind the segments: ``conv_id, place, segment, role, text, n_chars, header_chars``."""
    body = F.substring(
        "segment", F.lit(len(START) + 1), F.length("segment") - len(START) - len(END) - 1
    )
    header = F.substring_index(body, "\n", 1)
    role = F.replace(F.replace(header, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
    return segments.select(
        "conv_id",
        "place",
        "segment",
        unescaped(role).alias("role"),
        unescaped(F.substring(body, F.length(header) + 2, F.length(body))).alias("text"),
        F.length("segment").cast("long").alias("n_chars"),
        (F.length(header) + len(START) + 1).alias("header_chars"),
    )


def prefix_examples(segments: DataFrame) -> DataFrame:
    """One example for each assistant turn: ``conv_id, target, text, n_chars, loss_start, loss_end``.

    ``target`` is the place of the assistant turn. ``text`` joins all segments up to it
    and is ``n_chars`` long; the loss mask covers the characters from ``loss_start``
    (counted from 0) to before ``loss_end``.
    """
    upto = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        parse_segments(segments)
        .select(
            "conv_id",
            F.col("place").alias("target"),
            "role",
            F.collect_list("segment").over(upto).alias("parts"),
            F.sum("n_chars").over(upto).alias("n_chars"),
            F.col("n_chars").alias("own"),
            "header_chars",
        )
        .where(F.col("role") == TRAINABLE_ROLE)
        .select(
            "conv_id",
            "target",
            F.array_join("parts", "").alias("text"),
            "n_chars",
            (F.col("n_chars") - F.col("own") + F.col("header_chars")).alias("loss_start"),
            (F.col("n_chars") - len(END) - 1).alias("loss_end"),
        )
    )


def written_digests(turns: DataFrame, path: str) -> DataFrame:
    """Write segments and examples of ``turns`` under ``path`` and return the digests of what is there."""
    spark = turns.sparkSession
    format_turns(turns).write.parquet(f"{path}/segments")
    segments = spark.read.parquet(f"{path}/segments")
    prefix_examples(segments).write.parquet(f"{path}/examples")
    return conversation_digests(segments, spark.read.parquet(f"{path}/examples"))


def render_examples(examples: DataFrame, segments: DataFrame) -> DataFrame:
    """``examples`` with the whole ``text`` that ``segments`` give them; for examples kept without it."""
    examples = examples.drop("text")
    parts = segments.select("conv_id", "place", "segment")
    joined = examples.join(parts, "conv_id").where("place <= target")
    text = F.array_join(F.sort_array(F.collect_list(F.struct("place", "segment")))["segment"], "")
    return joined.groupBy(*examples.columns).agg(text.alias("text"))


def conversation_digests(segments: DataFrame, examples: DataFrame) -> DataFrame:
    """What the output holds for each conversation, read back from it.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``: the
    first digest covers role, line break, text and line break of every turn; the
    second the text under the loss masks of the examples. ``formatted_chars`` adds up all
    examples and the turns after the last one. Conversations are streamed turn by turn.
    """
    masked = F.substring("text", (F.col("loss_start") + 1).cast("int"), (F.col("loss_end") - F.col("loss_start")).cast("int"))
    marks = examples.select(
        "conv_id", F.col("target").alias("place"), F.length("text").cast("long").alias("example_chars"), unescaped(masked).alias("loss_text")
    )
    turns = parse_segments(segments).join(marks, ["conv_id", "place"], "left")
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    columns = "conv_id", "role", "text", "loss_text", "n_chars", "example_chars"
    schema = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
    return map_rows(ordered.select(*columns), digest_rows, schema)


def digest_rows(turns: Iterator[tuple]) -> Iterator[tuple]:
    """Digests of conversations whose turns follow one another in order."""
    none = object()
    conv = none
    for conv_id, role, text, loss_text, n_chars, example_chars in turns:
        if conv is none or conv_id != conv:
            if conv is not none:
                yield conv, n, every.hexdigest(), loss_chars, loss.hexdigest(), formatted + open_chars
            conv, n, loss_chars, formatted, open_chars = conv_id, 0, 0, 0, 0
            every, loss = hashlib.sha256(), hashlib.sha256()
        n += 1
        every.update(f"{role}\n{text}\n".encode())
        open_chars += n_chars
        if example_chars is not None:
            loss.update(loss_text.encode())
            loss_chars += len(loss_text)
            formatted, open_chars = formatted + example_chars, 0
    if conv is not none:
        yield conv, n, every.hexdigest(), loss_chars, loss.hexdigest(), formatted + open_chars
