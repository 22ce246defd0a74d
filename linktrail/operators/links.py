"""Flatten posts into the link table.

``extract_links`` is one declarative plan: the day filter reaches the Parquet
scan, only four leaf fields of the nested post are read, the link array is
flattened with a generator, and the self-link test runs on the flattened rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linktrail.session import checkpoint_root

# Links to the platform itself are recognised by this display prefix
# (case-sensitive, as the display text is written by the platform).
SELF_LINK_PREFIX = "twitter.com/"


def _elements(posts: DataFrame, with_position: bool, extra: Sequence[str] = ()) -> DataFrame:
    """One row per element of ``entities.urls``; NULL or empty arrays give none.

    Only the leaf fields are selected before the generator, so the scan reads
    ``entities.urls.expanded_url`` and ``entities.urls.display_url`` and no
    other field of the nested columns.
    """
    narrow = posts.select(
        F.col("id_str").alias("tweet_id"),
        F.col("user.id_str").alias("user_id"),
        "creation_date",
        *extra,
        F.arrays_zip(
            F.col("entities.urls.expanded_url").alias("expanded_url"),
            F.col("entities.urls.display_url").alias("display_url"),
        ).alias("links"),
    )
    keep = ["tweet_id", "user_id", "creation_date", *extra]
    if with_position:
        flat = narrow.select(*keep, F.posexplode("links").alias("i", "link"))
        return flat.select(
            *keep,
            F.col("i").cast("int").alias("i"),
            F.col("link.expanded_url").alias("expanded_url"),
            F.col("link.display_url").alias("display_url"),
        )
    return narrow.select(*keep, F.inline("links"))


def unnest_links(posts: DataFrame) -> DataFrame:
    """Every link element of every post, with its 0-based position ``i``."""
    return _elements(posts, with_position=True).select(
        "tweet_id", "user_id", "creation_date", "i", "expanded_url", "display_url"
    )


def is_self_link(display_url, prefix: str = SELF_LINK_PREFIX) -> Column:
    """True for a link to the platform itself; NULL when the display is NULL."""
    d = F.col(display_url) if isinstance(display_url, str) else display_url
    return d.startswith(prefix)


def link_count() -> Column:
    """Elements of a post's link array; 0 when the array or ``entities`` is NULL."""
    return F.coalesce(F.size(F.col("entities.urls")), F.lit(0)).cast("int")


def kept_link_count(prefix: str = SELF_LINK_PREFIX) -> Column:
    """Elements of a post's array that ``extract_links`` keeps, without flattening."""
    urls = F.coalesce(F.col("entities.urls"), F.array())
    return F.size(F.filter(urls, lambda e: ~e["display_url"].startswith(prefix))).cast("long")


def drop_self_links(elements: DataFrame, prefix: str = SELF_LINK_PREFIX) -> DataFrame:
    """Keep elements whose display text does not start with ``prefix``.

    A NULL display text fails the test and is dropped.
    """
    return elements.where(~is_self_link("display_url", prefix))


def day_filter(df: DataFrame, day: str | None = None, first: str | None = None, last: str | None = None) -> DataFrame:
    """Rows of one day, or of an inclusive range of days, by string comparison."""
    if day is not None:
        return df.where(F.col("creation_date") == F.lit(day))
    if first is not None and last is not None:
        return df.where(F.col("creation_date").between(F.lit(first), F.lit(last)))
    return df


def extract_links(
    posts: DataFrame,
    day: str | None = None,
    first: str | None = None,
    last: str | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Who posted which outside link: ``tweet_id, user_id, url, creation_date``.

    With ``day`` (or ``first``/``last``) only those days are read. ``url`` is
    the posted address exactly as stored, NULL and empty kept; repeats stay.
    ``extra`` names further post columns to carry along.
    """
    elements = _elements(day_filter(posts, day, first, last), with_position=False, extra=extra)
    return drop_self_links(elements).select(
        "tweet_id", "user_id", F.col("expanded_url").alias("url"), "creation_date", *extra
    )


def link_order(cols: Sequence[str] = ("tweet_id", "user_id", "url")) -> list[Column]:
    """Ascending text order with NULLs last, as the stored files are sorted."""
    return [F.col(c).asc_nulls_last() for c in cols]


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "n", partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in a total order without a single-task window.

    The rows are range-partitioned and sorted on ``order`` and checkpointed,
    so each partition holds a contiguous, sorted slice. Per-partition row
    counts (one small row per partition) give each slice its offset; the
    position is the offset plus the row's index within its slice.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    ordered = ordered.checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_pid",
        (F.sum("_rows").over(_running()) - F.col("_rows")).alias("_offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    pos = F.col("_offset") + (F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)) + F.lit(1)
    return numbered.withColumn(name, pos.cast("long")).drop("_pid", "_mid", "_offset")


def _running():
    from pyspark.sql import Window

    # One row per partition: the running sum covers at most the partition count.
    return Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
