"""Per-day link share counts over the post stream, with a two-day lateness bound.

A delivery counts for its ``creation_date`` only if it was received before
that day's deadline, the day plus three days at 00:00 UTC (two days after
the day ends); later deliveries are dropped and only tallied as ``dropped``.

Every count is kept additive so that no micro-batch has to re-read a whole
day. Per batch and day the job records shares, dropped rows and the number
of (day, user) and (day, url) pairs it sees for the first time: the batch's
distinct pairs minus those of earlier batches (a left anti join). Summing
the batch rows of a day then gives exact distinct counts. Pair state is
needed only while a day is open; once a day is final no pair of it is
looked up again.

The stream arrives in ``received_at`` order, so the largest ``received_at``
seen so far is the watermark: a day whose deadline it has passed can get no
further counted delivery and its row is written to the table of final days,
once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from linktrail.operators.links import extract_links
from linktrail.streaming.batches import BatchFolders

LATENESS_DAYS = 2

COUNT_COLUMNS = ["creation_date", "shares", "users", "urls", "dropped"]
DAILY_COUNTS = T.StructType(
    [
        T.StructField("creation_date", T.StringType()),
        T.StructField("shares", T.LongType()),
        T.StructField("users", T.LongType()),
        T.StructField("urls", T.LongType()),
        T.StructField("dropped", T.LongType()),
    ]
)
PAIRS = T.StructType(
    [
        T.StructField("creation_date", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
PROGRESS = T.StructType([T.StructField("seen_until", T.TimestampType())])
FINAL = T.StructType(DAILY_COUNTS.fields[:4])


def deadline(day: Column, lateness_days: int = LATENESS_DAYS) -> Column:
    """The first instant at which a delivery for ``day`` no longer counts."""
    return F.to_timestamp(F.date_add(F.to_date(day), lateness_days + 1))


def counted_links(posts: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Link rows with a ``counted`` flag from the delivery's lateness."""
    links = extract_links(posts, extra=["received_at"])
    return links.withColumn("counted", F.col("received_at") < deadline(F.col("creation_date"), lateness_days))


def batch_pairs(links: DataFrame) -> DataFrame:
    """Distinct (day, user) and (day, url) pairs of counted rows."""
    counted = links.where("counted")
    users = counted.where(F.col("user_id").isNotNull()).select(
        "creation_date", F.lit("user").alias("kind"), F.col("user_id").alias("value")
    )
    urls = counted.where(F.col("url").isNotNull() & (F.col("url") != "")).select(
        "creation_date", F.lit("url").alias("kind"), F.col("url").alias("value")
    )
    return users.unionByName(urls).distinct()


def batch_counts(links: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """One row per day of the batch: shares, new users, new urls, dropped."""
    rows = links.groupBy("creation_date").agg(
        F.count(F.when(F.col("counted"), 1)).alias("shares"),
        F.count(F.when(~F.col("counted"), 1)).alias("dropped"),
    )
    firsts = new_pairs.groupBy("creation_date").agg(
        F.count(F.when(F.col("kind") == "user", 1)).alias("users"),
        F.count(F.when(F.col("kind") == "url", 1)).alias("urls"),
    )
    joined = rows.join(firsts, "creation_date", "left")
    return joined.select(
        "creation_date",
        F.col("shares").cast("long"),
        F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        F.coalesce("urls", F.lit(0)).cast("long").alias("urls"),
        F.col("dropped").cast("long"),
    )


def day_totals(counts: DataFrame) -> DataFrame:
    """Sum the additive batch rows of each day."""
    return counts.groupBy("creation_date").agg(*[F.sum(c).cast("long").alias(c) for c in COUNT_COLUMNS[1:]])


class DailyShareCounts:
    """State folders of the per-day share counts stream."""

    def __init__(self, spark: SparkSession, root: str, lateness_days: int = LATENESS_DAYS):
        self.spark = spark
        self.lateness_days = lateness_days
        self.pairs = BatchFolders(spark, f"{root}/pairs")
        self.counts = BatchFolders(spark, f"{root}/counts")
        self.progress = BatchFolders(spark, f"{root}/progress")
        self.final = BatchFolders(spark, f"{root}/final")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.final.is_committed(batch_id):
            return
        # Two aggregate values of the batch: the oldest day it can still count
        # for, and its last received_at.
        oldest_day = F.date_format(F.date_sub(F.to_date(F.min("received_at")), self.lateness_days + 1), "yyyy-MM-dd")
        oldest, last = batch.agg(oldest_day, F.max("received_at")).first()
        links = counted_links(batch, self.lateness_days).persist()
        try:
            pairs = batch_pairs(links)
            earlier = self.pairs.read(PAIRS, below=batch_id)
            if oldest is not None:
                # Only open days can be counted: skip pair files of older days.
                earlier = earlier.where(F.col("creation_date") >= F.lit(oldest))
            new_pairs = pairs.join(earlier, ["creation_date", "kind", "value"], "left_anti")
            path = self.pairs.write(new_pairs.sortWithinPartitions("creation_date"), batch_id)
            stored = self.spark.read.schema(PAIRS).parquet(path)
            self.counts.write(batch_counts(links, stored), batch_id)
            seen = self.spark.createDataFrame([(last,)] if last is not None else [], PROGRESS)
            self.progress.write(seen, batch_id)
        finally:
            links.unpersist()
        self.finalize(batch_id)

    def finalize(self, batch_id: int) -> None:
        """Write the days whose deadline the watermark has passed, once."""
        # One aggregate value: the largest received_at of all batches so far.
        watermark = self.progress.read(PROGRESS, below=batch_id + 1).agg(F.max("seen_until")).first()[0]
        done = self.final.read(FINAL, below=batch_id).select("creation_date")
        totals = day_totals(self.counts.read(DAILY_COUNTS, below=batch_id + 1)).where(F.col("shares") > 0)
        closing = totals.join(done, "creation_date", "left_anti")
        if watermark is None:
            closing = closing.limit(0)
        else:
            closing = closing.where(deadline(F.col("creation_date"), self.lateness_days) <= F.lit(watermark))
        self.final.write(closing.select(*FINAL.fieldNames()).coalesce(1), batch_id)

    def result(self, include_open: bool = True) -> DataFrame:
        """Final day rows with their dropped totals; open days too if asked.

        After the whole stream has been read every remaining day is as final
        as it will get, which ``include_open`` reports.
        """
        totals = day_totals(self.counts.read(DAILY_COUNTS))
        final = self.final.read(FINAL)
        rows = final
        if include_open:
            open_days = (
                totals.where(F.col("shares") > 0)
                .join(final.select("creation_date"), "creation_date", "left_anti")
                .select(*FINAL.fieldNames())
            )
            rows = final.unionByName(open_days)
        dropped = totals.select("creation_date", "dropped")
        return rows.join(dropped, "creation_date", "left").select(*COUNT_COLUMNS)


def start_daily_count_stream(posts: DataFrame, state_path: str, checkpoint: str) -> tuple[StreamingQuery, DailyShareCounts]:
    """Start the counting stream; returns the query and its state."""
    state = DailyShareCounts(posts.sparkSession, state_path)
    query = (
        posts.writeStream.foreachBatch(state.handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return query, state
