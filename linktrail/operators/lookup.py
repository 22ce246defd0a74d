"""Pending URLs, observation order and the lookup of first observations.

The lookup keeps, per URL, its earliest expansion record. It is computed as a
grouped minimum over a sort key that puts NULLs last, so the aggregate is
partial on the map side: a URL that appears in millions of log rows is reduced
to one candidate per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linktrail.schemas import LOG, LOG_COLUMNS

# The lookup has the six log columns, unique on url.
LOOKUP_SCHEMA = LOG

# Observation order: created_at, then the other fields as tie-breakers,
# each ascending with NULLs last.
ORDER_COLUMNS = ["created_at", "validated_url", "status_code", "content_type", "content_length"]


def observation_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in ORDER_COLUMNS]


def _sort_key() -> Column:
    """A struct of a record's fields whose natural ascending order is the observation order."""
    parts = []
    for c in ORDER_COLUMNS:
        parts += [F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c)]
    return F.struct(*parts)


def usable_urls(links: DataFrame) -> DataFrame:
    """Distinct URLs that can be expanded: exact strings, no NULL or ``''``."""
    return links.select("url").where(F.col("url").isNotNull() & (F.col("url") != "")).distinct()


def pending_urls(links: DataFrame, lookup: DataFrame | None) -> DataFrame:
    """Distinct usable URLs of ``links`` that the lookup does not know.

    A left anti join, not ``NOT IN``: a NULL key in the lookup excludes
    nothing, and the lookup side (bucketed on ``url``) is not broadcast.
    """
    urls = usable_urls(links)
    if lookup is None:
        return urls
    return urls.join(lookup.select("url").where(F.col("url").isNotNull()), "url", "left_anti")


def count_pending(pending: DataFrame) -> DataFrame:
    """One row, ``link_count``: 0 when nothing is pending."""
    return pending.agg(F.count(F.lit(1)).cast("long").alias("link_count"))


def first_observation(log: DataFrame) -> DataFrame:
    """Earliest record per URL (NULL times last, ties on the other fields)."""
    best = (
        log.where(F.col("url").isNotNull())
        .groupBy("url")
        .agg(F.min(_sort_key()).alias("best"))
    )
    return best.select("url", *[F.col(f"best.{c}").alias(c) for c in LOG_COLUMNS[1:]])


def build_lookup(log: DataFrame) -> DataFrame:
    """The lookup: one row per non-NULL URL of the log, its first observation."""
    return first_observation(log)


def number_observations(log: DataFrame) -> DataFrame:
    """Every log row with ``seqnum``, its 1-based rank within its URL.

    Identical rows are first counted together, so the window sorts distinct
    records only (a URL seen in every batch has about one record per batch),
    then each record expands back into its copies with consecutive numbers.
    """
    counted = log.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    w = Window.partitionBy("url").orderBy(*observation_order())
    start = F.sum("_copies").over(w.rowsBetween(Window.unboundedPreceding, -1))
    ranged = counted.withColumn("_start", F.coalesce(start, F.lit(0)) + 1)
    seq = F.sequence(F.col("_start"), F.col("_start") + F.col("_copies") - 1)
    return ranged.select(*LOG_COLUMNS, F.explode(seq.cast("array<int>")).alias("seqnum"))


def merge_into_lookup(lookup: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch: the earlier of the kept row and the batch's first row.

    Untouched lookup rows pass through unchanged. For URLs of the batch the
    existing row and the batch's first record compete under the observation
    order, which makes the result equal to rebuilding from log plus batch.
    """
    batch_first = first_observation(batch)
    touched = lookup.join(batch_first.select("url"), "url", "left_semi")
    untouched = lookup.join(batch_first.select("url"), "url", "left_anti")
    merged = first_observation(touched.unionByName(batch_first))
    return untouched.unionByName(merged)


def lookup_after_each(lookup: DataFrame, records: DataFrame, first: int, last: int) -> DataFrame:
    """The lookup as it stands after each of the log batches ``first`` to ``last``, with its ``batch``.

    ``records`` are those of the batches, with ``batch``. Equal to merging one batch
    after another: a URL keeps its row until a batch brings an earlier observation.
    """
    rows = lookup.withColumn("batch", F.lit(first - 1)).unionByName(records.select(*LOG_COLUMNS, "batch"))
    best = rows.where(F.col("url").isNotNull()).groupBy("url", "batch").agg(F.min(_sort_key()).alias("best"))
    in_order = Window.partitionBy("url").orderBy("batch")
    so_far = best.select(
        "url",
        F.min("best").over(in_order).alias("best"),
        F.greatest("batch", F.lit(first)).alias("since"),
        F.lead("batch", 1, last + 1).over(in_order).alias("until"),
    )
    standing = so_far.where("since < until").withColumn("batch", F.explode(F.sequence("since", F.col("until") - 1)))
    return standing.select("url", *[F.col(f"best.{c}").alias(c) for c in LOG_COLUMNS[1:]], "batch")


def log_duplicates(log: DataFrame) -> DataFrame:
    """Records stored more than once, compared on all six columns."""
    return (
        log.groupBy(*LOG_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def lookup_drift(log: DataFrame) -> DataFrame:
    """URLs whose latest timed observation differs from the first one kept.

    ``first`` is the minimum under the observation order; ``last`` is the
    maximum among rows with a timestamp. Both come from one grouped pass.
    """
    payload = [F.col("validated_url"), F.col("status_code"), F.col("created_at").alias("ts")]
    rec = F.struct(_sort_key().alias("k"), *payload)
    agg = (
        log.where(F.col("url").isNotNull())
        .groupBy("url")
        .agg(
            F.min(rec).alias("first"),
            F.max(F.when(F.col("created_at").isNotNull(), rec)).alias("last"),
        )
        .where(F.col("last").isNotNull())
    )
    differs = ~F.col("first.validated_url").eqNullSafe(F.col("last.validated_url")) | ~F.col(
        "first.status_code"
    ).eqNullSafe(F.col("last.status_code"))
    return agg.where(differs).select(
        "url",
        F.col("first.validated_url").alias("first_validated_url"),
        F.col("first.status_code").alias("first_status"),
        F.col("last.validated_url").alias("last_validated_url"),
        F.col("last.status_code").alias("last_status"),
        F.col("last.ts").alias("last_created_at"),
    )
