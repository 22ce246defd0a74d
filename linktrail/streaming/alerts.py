"""Alerts over the post stream: a link's first appearance, and links that go viral.

For first appearances, what earlier micro-batches saw of a link is kept in Spark's
state store under its URL, so a micro-batch reads its own posts and nothing else. For
very many links, set the session's state store provider to RocksDB, which keeps state
on disk. For viral links, each micro-batch stores the shares that still count. The
alerts of a micro-batch are committed once: a restart from the checkpoint loses no
alert and raises none twice.

Posts must arrive in ``received_at`` order, those of one instant in one micro-batch.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from linktrail.operators.links import extract_links
from linktrail.streaming.batches import BatchFolders

ALERT_COLUMNS = ["url", "tweet_id", "user_id", "creation_date", "received_at"]
ALERTS = T.StructType([T.StructField(c, T.StringType()) for c in ALERT_COLUMNS[:-1]]).add("received_at", T.TimestampType())
SHARES = T.StructType().add("url", "string").add("user_id", "string").add("at", "long")
VIRAL_ALERTS = T.StructType().add("url", "string").add("alert_at", "timestamp").add("accounts", "long")


def arrivals(posts: DataFrame) -> DataFrame:
    """Outside links with a usable URL and ``received_at``."""
    return extract_links(posts, extra=["received_at"]).where(F.col("url").isNotNull() & (F.col("url") != ""))


def first_appearances(links: DataFrame) -> DataFrame:
    """For each URL never seen before, its delivery with the smallest ``(received_at, tweet_id)``.

    The state of a URL also has the times of the first and the last micro-batch that
    brought it; they are one and the same for a new URL.
    """
    delivery = ["received_at", "tweet_id", "user_id", "creation_date"]
    seen = links.withColumn("batch", F.current_timestamp()).groupBy("url").agg(
        F.min(F.struct(*delivery)).alias("first"), F.min("batch").alias("since"), F.max("batch").alias("until")
    )
    return seen.where("since = until").select("url", *(F.col(f"first.{c}").alias(c) for c in ALERT_COLUMNS[1:]))


def viral_moments(shares: DataFrame, accounts: int, window: timedelta) -> DataFrame:
    """``url, at, accounts``: when enough accounts had first shared a URL within the window, and how many.

    An account counts from each share until the window has passed or it shares the URL
    again. So the accounts at a moment are a running sum, however popular the URL is.
    """
    again = F.lead("at").over(Window.partitionBy("url", "user_id").orderBy("at"))
    counts = shares.withColumn("until", F.least(F.col("at") + _micros(window), again))
    changes = F.explode(F.array(*(F.struct(F.col(c).alias("at"), F.lit(n).alias("by")) for c, n in (("at", 1), ("until", -1)))))
    by_moment = counts.select("url", changes.alias("change")).groupBy("url", "change.at").agg(F.sum("change.by").alias("by"))
    so_far = by_moment.select("url", "at", F.sum("by").over(Window.partitionBy("url").orderBy("at")).alias("accounts"))
    first = so_far.where(F.col("accounts") >= accounts).groupBy("url").agg(F.min(F.struct("at", "accounts")).alias("first"))
    return first.select("url", "first.*")


def _micros(length: timedelta) -> int:
    return int(length.total_seconds() * 1_000_000)


class ViralLinks:
    """Raises an alert for each URL once enough accounts have shared it within the window.

    A micro-batch stores its shares of URLs without an alert, together with those of the
    one before that the window still reaches. It reads nothing else of the past but
    which URLs have an alert.
    """

    def __init__(self, spark: SparkSession, alerts_path: str, accounts: int, window: timedelta):
        self.accounts, self.window = accounts, window
        self.alerts = BatchFolders(spark, alerts_path)
        self.shares = BatchFolders(spark, f"{alerts_path}/shares")

    def handle(self, batch: DataFrame, number: int) -> None:
        if self.alerts.is_committed(number):
            return
        spark, shares = self.alerts.spark, batch
        if earlier := [path for n, path in self.shares.committed().items() if n == number - 1]:
            before = spark.read.schema(SHARES).parquet(*earlier)
            # One aggregate value: this micro-batch begins at its time or later.
            last = before.agg(F.max("at")).first()[0]
            if last is not None:
                shares = shares.unionByName(before.where(F.col("at") > last - _micros(self.window)))
        alerted = self.alerts.read(VIRAL_ALERTS, below=number)
        path = self.shares.write(shares.distinct().join(alerted, "url", "left_anti"), number)
        found = viral_moments(spark.read.schema(SHARES).parquet(path), self.accounts, self.window)
        self.alerts.write(found.select("url", F.timestamp_micros("at").alias("alert_at"), "accounts"), number)


def start_first_sharer_stream(posts: DataFrame, alerts_path: str, checkpoint: str) -> StreamingQuery:
    """Append one alert for each new URL to the folders at ``alerts_path``."""
    folders = BatchFolders(posts.sparkSession, alerts_path)
    writer = first_appearances(arrivals(posts)).writeStream.outputMode("update").foreachBatch(folders.write)
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The alerts of all committed micro-batches."""
    return BatchFolders(spark, alerts_path).read(ALERTS).select(*ALERT_COLUMNS)


def start_viral_link_stream(
    posts: DataFrame, alerts_path: str, checkpoint: str, accounts: int = 5, window: timedelta = timedelta(days=1)
) -> StreamingQuery:
    """Append one alert for each URL once ``accounts`` accounts have shared it within ``window``."""
    shares = arrivals(posts).where("user_id IS NOT NULL AND received_at IS NOT NULL")
    links = ViralLinks(posts.sparkSession, alerts_path, accounts, window)
    writer = shares.select("url", "user_id", F.unix_micros("received_at").alias("at")).writeStream.foreachBatch(links.handle)
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_viral_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    return BatchFolders(spark, alerts_path).read(VIRAL_ALERTS)
