"""Mixing sources to target sizes with hash thresholds.

Each document has a fixed pseudo-random hash. Taking the documents of a source
below a threshold takes a random share of it, and a larger share contains every
smaller one. To find the threshold that meets a source's budget, sizes are
summed by source and hash bucket; only the bucket in which the budget runs out
is split further. Nothing is sorted but these sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linktrail.session import work_dir

BUCKET_BITS = 12
LEVELS = 3  # 36 bits: more thresholds than a source has documents


def word_count(text: Column | str) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def draw(doc_id: Column | str, seed: int) -> Column:
    """The document's place from 0 to 2**36 in the drawing order; the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 64 - BUCKET_BITS * LEVELS)


def source_key(source: Column | str) -> Column:
    """A never-null key of a source, in code-point order with null last."""
    source = F.col(source) if isinstance(source, str) else source
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source))


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``key, source_size``.

    All targets sum to ``share`` times the total size and are in proportion to the
    weights, which repeat over the sources in order. No target exceeds ``most``
    times its source; what is above goes to the others by weight. The sources are
    ordered by how much of them one unit of weight takes, so one pass finds the
    level at which the rest fits.
    """
    place = F.row_number().over(Window.orderBy("key")) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    rows = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
    everything = Window.partitionBy()
    earlier = Window.orderBy(F.col("cap") / F.col("weight"), "key").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    rows = rows.withColumn("level", left / open_weight)
    ratio = F.col("cap") / F.col("weight")
    first = F.min(F.when(F.col("level") <= ratio, F.struct(ratio, "key", "level"))).over(everything)
    rows = rows.withColumn("level", first["level"])
    return rows.select("key", "source_size", F.least("cap", F.coalesce(F.col("weight") * F.col("level"), "cap")).alias("target"))


def mixing_plan(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 17
) -> DataFrame:
    """How to mix ``docs`` (doc_id, source, text): one row for each source.

    Returns ``key, source_size, target, copies, threshold``: every document of the
    source is taken ``copies`` times, and once more if it is drawn below ``threshold``.
    An empty table gives an empty plan.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "mixing")
    docs.select(
        source_key("source").alias("key"), draw("doc_id", seed).alias("draw"), word_count("text").alias("size")
    ).groupBy("key", "draw").agg(F.sum("size").alias("size")).write.parquet(path)
    sizes = spark.read.parquet(path)
    targets = source_targets(sizes.groupBy("key").agg(F.sum("size").alias("source_size")), weights, share, most)
    copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = targets.withColumn("copies", copies)
    open_part = targets.select(
        "key", (F.col("target") - F.col("copies") * F.col("source_size")).alias("left"), F.lit(0).cast("long").alias("at")
    )
    for level in range(1, LEVELS + 1):
        below = BUCKET_BITS * (LEVELS - level)
        bucket = F.shiftright("draw", below)
        sums = (
            sizes.join(open_part, "key")
            .where(F.shiftright("draw", below + BUCKET_BITS) == F.col("at"))
            .groupBy("key", "left", bucket.alias("at"))
            .agg(F.sum("size").alias("size"))
        )
        so_far = F.sum("size").over(Window.partitionBy("key").orderBy("at"))
        open_part = (
            sums.withColumn("before", so_far - F.col("size"))
            .where((F.col("before") <= F.col("left")) & (F.col("left") < F.col("before") + F.col("size")))
            .select("key", (F.col("left") - F.col("before")).alias("left"), "at", F.col("size").alias("last_size"))
        )
    # The last bucket is one document: it is taken if that comes nearer to the target.
    threshold = F.col("at") + F.when(F.col("left") * 2 >= F.col("last_size"), 1).otherwise(0)
    found = open_part.select("key", threshold.alias("threshold"))
    plan = targets.join(found, "key", "left").withColumn("threshold", F.coalesce("threshold", F.lit(0).cast("long")))
    # Stored, its size is known: a small plan then joins without moving any document.
    path = work_dir(spark, "mixing-plan")
    plan.coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def taken_copies(doc_id: Column | str, seed: int = 17) -> Column:
    """Copies of a document that the mix takes, beside the columns of its source's plan row."""
    return F.col("copies") + F.when(draw(doc_id, seed) < F.col("threshold"), 1).otherwise(0)


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """Sizes and shares of all documents: ``doc_id, size, source_size, target, taken``.

    Sizes count words; null texts have none and are never missed. Null sources form
    one source, the last. Repeated rows are drawn together. Options as in
    ``mixing_plan``.
    """
    plan = mixing_plan(docs, **options)
    rows = docs.select("doc_id", word_count("text").alias("size"), source_key("source").alias("key"))
    taken = (F.col("size") * taken_copies("doc_id", options.get("seed", 17))).cast("long")
    return rows.join(plan, "key").select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as its source's share takes it."""
    plan = mixing_plan(docs, **options)
    whole = docs.select(F.struct("*").alias("row"), source_key("source").alias("key"))
    times = F.array_repeat(F.lit(1), taken_copies("row.doc_id", options.get("seed", 17)).cast("int"))
    return whole.join(plan, "key").select("row", F.explode(times)).select("row.*")
