"""Reports over the post stream, the link table and the resolved lookup.

Every report is a declarative plan. Link rows are first reduced to one row per
key that the report needs (usually ``creation_date, url`` with a share count)
before they meet the lookup, so a viral link posted millions of times costs
one partial aggregate, not a skewed join. Distinct counts use Spark's
two-phase distinct aggregation, which also combines on the map side.

Reports that follow links to their destinations use the lookup that running
the daily job over every day of the stream leaves behind (see
``linktrail.plans.history``), computed with one expansion of the stream's
first-posted links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linktrail.functions import urls as U
from linktrail.functions.days import run_start
from linktrail.operators import links as L
from linktrail.operators import lookup as K
from linktrail.operators.expand import DEFAULT_MAX_HOPS, chain_paths
from linktrail.operators.predict import dead_labels, dead_link_model, score_links
from linktrail.operators.rank import top_k
from linktrail.plans.history import replay_lookup
from linktrail.plans.jobs import (
    DEFAULT_DAY,
    LINKS_OF_ALL_DAYS_SQL,
    PENDING_URLS_SQL,
    RESOLVED_RESPONSES_SQL,
    RUN_ALL_DAYS_SQL,
    STREAM_FIRST_DAY,
    STREAM_LAST_DAY,
    Inputs,
)
from linktrail.session import kept_dir, work_dir
from linktrail.sources import fs
from linktrail.sources import tables as T

# Share of all links a host must carry to be reported as a top host, and the
# lower share a candidate host must reach in the frequent-items pass.
TOP_HOST_SHARE = 0.01
TOP_HOST_SUPPORT = 0.005
# Relative standard deviation of the distinct-count sketches.
SKETCH_RSD = 0.01
# Quantiles of the content length report, and the percentile accuracy.
LENGTH_QUANTILES = (0.5, 0.9, 0.99)
PERCENTILE_ACCURACY = 10000
AUDIT_FRACTION = 0.01
AUDIT_SEED = 7


def usable(url: str | Column = "url") -> Column:
    u = F.col(url) if isinstance(url, str) else url
    return u.isNotNull() & (u != "")


def ratio(num, den) -> Column:
    """``num / den`` as a double; NULL when ``den`` is 0."""
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def stream_lookup(inp: Inputs, first: str = STREAM_FIRST_DAY, last: str = STREAM_LAST_DAY) -> DataFrame:
    """The lookup after daily runs of ``first`` to ``last`` from the stored log.

    It is computed once for each state of the input files and kept for later reports.
    """
    spark = inp.spark
    state = fs.fingerprint(spark, *(T.table_path(inp.folder, t) for t in ("posts", "expansion_log", "http_responses")))
    note = kept_dir(spark, f"lookup-{first}-{last}-{state}")
    path = fs.read_text(spark, note) if fs.exists(spark, note) else ""
    if not path or not fs.exists(spark, f"{path}/_SUCCESS"):
        work = work_dir(spark, "stream-lookup")
        path = f"{work}/lookup"
        replay_lookup(inp.posts(), inp.expansion_log(), inp.transport(), first, last, work).write.parquet(path)
        fs.publish_text(spark, note, path)
    return spark.read.schema(K.LOOKUP_SCHEMA).parquet(path)


def url_shares(links: DataFrame, *keys: str) -> DataFrame:
    """``*keys, url, shares``: link rows with a usable url, counted per key."""
    return links.where(usable()).groupBy(*keys, "url").agg(F.count(F.lit(1)).alias("shares"))


def with_destination(per_url: DataFrame, lookup: DataFrame) -> DataFrame:
    """Adds ``validated_url``; rows whose chain never ended are dropped."""
    dest = lookup.select("url", "validated_url").where(F.col("validated_url").isNotNull())
    return per_url.join(dest, "url")


def with_final_status(per_url: DataFrame, lookup: DataFrame) -> DataFrame:
    """Adds ``validated_url`` and ``final_status``, the destination's own status."""
    dest = lookup.select("url", "validated_url")
    final = lookup.select(F.col("url").alias("_dest"), F.col("status_code").alias("final_status"))
    hop = per_url.join(dest, "url", "left")
    return hop.join(final, hop["validated_url"] == final["_dest"], "left").drop("_dest")


def is_dead() -> Column:
    return F.col("validated_url").isNull() | F.col("final_status").isNull() | (F.col("final_status") >= 400)


# ------------------------------------------------------------- destinations
def shares_per_destination(links: DataFrame, lookup: DataFrame) -> DataFrame:
    per_post = links.where(usable()).groupBy("url", "tweet_id", "user_id").agg(F.count(F.lit(1)).alias("shares"))
    joined = with_destination(per_post, lookup)
    return joined.groupBy("validated_url").agg(
        F.sum("shares").cast("long").alias("shares"),
        F.count_distinct("tweet_id").alias("posts"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("url").alias("urls"),
    )


def shares_per_destination_job(
    spark: SparkSession, folder: str, first: str = STREAM_FIRST_DAY, last: str = STREAM_LAST_DAY
) -> DataFrame:
    inp = Inputs(spark, folder)
    return shares_per_destination(L.extract_links(inp.posts()), stream_lookup(inp, first, last))


def destination_hosts_per_day(links: DataFrame, lookup: DataFrame) -> DataFrame:
    per_user = links.where(usable()).groupBy("creation_date", "url", "user_id").agg(F.count(F.lit(1)).alias("shares"))
    joined = with_destination(per_user, lookup).withColumn("host", U.host("validated_url"))
    return joined.groupBy("creation_date", "host").agg(
        F.sum("shares").cast("long").alias("shares"), F.count_distinct("user_id").alias("users")
    )


def destination_hosts_per_day_job(
    spark: SparkSession, folder: str, first: str = STREAM_FIRST_DAY, last: str = STREAM_LAST_DAY
) -> DataFrame:
    inp = Inputs(spark, folder)
    return destination_hosts_per_day(L.extract_links(inp.posts()), stream_lookup(inp, first, last))


def new_destination_hosts_per_day(per_day_hosts: DataFrame) -> DataFrame:
    """``creation_date, hosts, new_hosts, new_host_shares`` from per-day host rows.

    A host is new on the first day any link reached it; ``new_host_shares``
    counts that day's shares of the hosts new on it. Rows without a host are
    left out. The input has one row per day and host, so the first-day
    minimum and the join back stay at that size whatever the share volume.
    """
    per_host = per_day_hosts.where(F.col("host").isNotNull()).select("creation_date", "host", "shares")
    first = per_host.groupBy("host").agg(F.min("creation_date").alias("_first"))
    is_new = F.col("creation_date") == F.col("_first")
    return (
        per_host.join(first, "host")
        .groupBy("creation_date")
        .agg(
            F.count(F.lit(1)).alias("hosts"),
            F.sum(F.when(is_new, 1).otherwise(0)).cast("long").alias("new_hosts"),
            F.sum(F.when(is_new, F.col("shares")).otherwise(0)).cast("long").alias("new_host_shares"),
        )
    )


def new_destination_hosts_per_day_job(
    spark: SparkSession, folder: str, first: str = STREAM_FIRST_DAY, last: str = STREAM_LAST_DAY
) -> DataFrame:
    inp = Inputs(spark, folder)
    return new_destination_hosts_per_day(destination_hosts_per_day(L.extract_links(inp.posts()), stream_lookup(inp, first, last)))


def top_destinations_per_day(links: DataFrame, lookup: DataFrame, k: int = 10) -> DataFrame:
    per_user = links.where(usable()).groupBy("creation_date", "url", "user_id").agg(F.count(F.lit(1)).alias("shares"))
    per_dest = (
        with_destination(per_user, lookup)
        .groupBy("creation_date", "validated_url")
        .agg(F.sum("shares").cast("long").alias("shares"), F.count_distinct("user_id").alias("users"))
    )
    order = [F.col("shares").desc(), F.col("validated_url").asc()]
    ranked = top_k(per_dest, ["creation_date"], order, k, spread="validated_url")
    return ranked.select("creation_date", "rank", "validated_url", "shares", "users")


def top_destinations_per_day_job(
    spark: SparkSession, folder: str, first: str = STREAM_FIRST_DAY, last: str = STREAM_LAST_DAY
) -> DataFrame:
    inp = Inputs(spark, folder)
    return top_destinations_per_day(L.extract_links(inp.posts()), stream_lookup(inp, first, last))


def dead_link_report(links: DataFrame, lookup: DataFrame) -> DataFrame:
    judged = with_final_status(url_shares(links, "creation_date"), lookup)
    per_day = judged.groupBy("creation_date").agg(
        F.sum("shares").cast("long").alias("links"),
        F.coalesce(F.sum(F.when(is_dead(), F.col("shares"))), F.lit(0)).cast("long").alias("dead"),
    )
    return per_day.withColumn("dead_share", ratio("dead", "links"))


def dead_link_report_job(
    spark: SparkSession, folder: str, first: str = STREAM_FIRST_DAY, last: str = STREAM_LAST_DAY
) -> DataFrame:
    inp = Inputs(spark, folder)
    return dead_link_report(L.extract_links(inp.posts()), stream_lookup(inp, first, last))


def status_code_mix(links: DataFrame, lookup: DataFrame) -> DataFrame:
    judged = with_final_status(url_shares(links, "creation_date"), lookup)
    return judged.groupBy("creation_date", "final_status").agg(F.sum("shares").cast("long").alias("links"))


def status_code_mix_job(
    spark: SparkSession, folder: str, first: str = STREAM_FIRST_DAY, last: str = STREAM_LAST_DAY
) -> DataFrame:
    inp = Inputs(spark, folder)
    return status_code_mix(L.extract_links(inp.posts()), stream_lookup(inp, first, last))


def content_type_mix(links: DataFrame, lookup: DataFrame) -> DataFrame:
    per_dest = with_destination(url_shares(links), lookup).groupBy("validated_url").agg(
        F.sum("shares").cast("long").alias("shares")
    )
    types = lookup.select(F.col("url").alias("validated_url"), U.media_type("content_type").alias("media_type"))
    typed = per_dest.join(types, "validated_url", "left").withColumn(
        "media_type", F.coalesce("media_type", F.lit("unknown"))
    )
    return typed.groupBy("media_type").agg(
        F.count(F.lit(1)).alias("destinations"), F.sum("shares").cast("long").alias("shares")
    )


def content_type_mix_job(
    spark: SparkSession, folder: str, first: str = STREAM_FIRST_DAY, last: str = STREAM_LAST_DAY
) -> DataFrame:
    inp = Inputs(spark, folder)
    return content_type_mix(L.extract_links(inp.posts()), stream_lookup(inp, first, last))


def shortener_host_stats(links: DataFrame, responses: DataFrame, lookup: DataFrame) -> DataFrame:
    per_url = url_shares(links)
    redirects = responses.select(
        "url",
        (F.col("status_code").isin(*U.REDIRECT_STATUSES) & usable("location")).alias("redirecting"),
    )
    unresolved = lookup.select("url", F.col("validated_url").isNull().alias("unresolved"))
    joined = per_url.join(redirects, "url", "left").join(unresolved, "url", "left")
    per_host = joined.withColumn("host", U.host("url")).groupBy("host").agg(
        F.count(F.lit(1)).alias("urls"),
        F.sum("shares").cast("long").alias("shares"),
        F.sum(F.when(F.col("redirecting"), 1).otherwise(0)).alias("_redirecting"),
        F.sum(F.when(F.col("unresolved"), 1).otherwise(0)).alias("_unresolved"),
    )
    return per_host.select(
        "host", "urls", "shares", ratio("_redirecting", "urls").alias("redirecting"),
        ratio("_unresolved", "urls").alias("unresolved"),
    )


def shortener_host_stats_job(
    spark: SparkSession, folder: str, first: str = STREAM_FIRST_DAY, last: str = STREAM_LAST_DAY
) -> DataFrame:
    inp = Inputs(spark, folder)
    return shortener_host_stats(L.extract_links(inp.posts()), inp.responses(), stream_lookup(inp, first, last))


def host_path(path: str | Column = "path") -> Column:
    """The hosts a chain passes through, joined by ``" > "``, repeats in a row merged."""
    p = F.col(path) if isinstance(path, str) else path
    hosts = F.transform(p, lambda u: F.coalesce(U.host(u), F.lit("")))
    merged = F.filter(hosts, lambda h, i: (i == 0) | (h != hosts[i - 1]))
    return F.array_join(merged, " > ")


def redirect_host_paths(links: DataFrame, paths: DataFrame) -> DataFrame:
    """``posted_host, host_path, urls, shares`` over every posted link.

    ``host_path`` is NULL for links whose chain never ends. Links are counted
    per url before they meet the chains, so a link shared millions of times
    is one row in the join.
    """
    per_url = url_shares(links)
    joined = per_url.join(paths, "url", "left")
    return (
        joined.select(U.host("url").alias("posted_host"), host_path().alias("host_path"), "shares")
        .groupBy("posted_host", "host_path")
        .agg(F.count(F.lit(1)).alias("urls"), F.sum("shares").cast("long").alias("shares"))
    )


def redirect_host_paths_job(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    paths = chain_paths(inp.responses(), work_dir(spark, "paths"))
    return redirect_host_paths(L.extract_links(inp.posts()), paths)


def approx_users_per_destination(links: DataFrame, lookup: DataFrame) -> DataFrame:
    per_user = links.where(usable()).groupBy("url", "user_id").agg(F.count(F.lit(1)).alias("shares"))
    return (
        with_destination(per_user, lookup)
        .groupBy("validated_url")
        .agg(F.approx_count_distinct("user_id", SKETCH_RSD).cast("long").alias("approx_users"))
    )


def approx_users_per_destination_job(
    spark: SparkSession, folder: str, first: str = STREAM_FIRST_DAY, last: str = STREAM_LAST_DAY
) -> DataFrame:
    inp = Inputs(spark, folder)
    return approx_users_per_destination(L.extract_links(inp.posts()), stream_lookup(inp, first, last))


# ------------------------------------------------------------------ authors
def user_link_counts(posts: DataFrame) -> DataFrame:
    authored = posts.select(F.col("user.id_str").alias("user_id"), "id_str", "creation_date").where(
        F.col("user_id").isNotNull()
    )
    per_user = authored.groupBy("user_id").agg(
        F.count_distinct("id_str").alias("posts"), F.count_distinct("creation_date").alias("days")
    )
    links = L.extract_links(posts).where(F.col("user_id").isNotNull())
    shared = links.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("shares"), F.count_distinct(F.when(usable(), F.col("url"))).alias("urls")
    )
    out = per_user.join(shared, "user_id", "left")
    return out.select(
        "user_id", "posts",
        F.coalesce("shares", F.lit(0)).cast("long").alias("shares"),
        F.coalesce("urls", F.lit(0)).cast("long").alias("urls"),
        "days",
    )


def user_link_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_link_counts(Inputs(spark, folder).posts())


def bot_share_per_day(posts: DataFrame) -> DataFrame:
    rows = posts.select("creation_date", "id_str", F.col("user.id_str").alias("user_id"))
    per_author = (
        rows.where(F.col("user_id").isNotNull())
        .groupBy("creation_date", "user_id")
        .agg(F.count_distinct("id_str").alias("posts"))
    )
    top = per_author.groupBy("creation_date").agg(
        F.min(F.struct((-F.col("posts")).alias("neg"), F.col("user_id"))).alias("top")
    )
    totals = rows.groupBy("creation_date").agg(F.count_distinct("id_str").alias("total"))
    out = totals.join(top, "creation_date", "left").select(
        "creation_date",
        F.col("top.user_id").alias("user_id"),
        F.coalesce(-F.col("top.neg"), F.lit(0)).cast("long").alias("posts"),
        "total",
    )
    return out.withColumn("share", ratio("posts", "total"))


def bot_share_per_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return bot_share_per_day(Inputs(spark, folder).posts())


def top_posters_per_day(links: DataFrame, k: int = 10) -> DataFrame:
    per_author = (
        links.where(F.col("user_id").isNotNull())
        .groupBy("creation_date", "user_id")
        .agg(F.count(F.lit(1)).alias("shares"), F.count_distinct(F.when(usable(), F.col("url"))).alias("urls"))
    )
    order = [F.col("shares").desc(), F.col("user_id").asc()]
    ranked = top_k(per_author, ["creation_date"], order, k, spread="user_id")
    return ranked.select("creation_date", "rank", "user_id", "shares", "urls")


def top_posters_per_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_posters_per_day(L.extract_links(Inputs(spark, folder).posts()))


def shares_by_language(posts: DataFrame) -> DataFrame:
    links = L.extract_links(posts, extra=["lang"])
    return links.groupBy("creation_date", "lang").agg(
        F.count(F.lit(1)).alias("shares"),
        F.count_distinct("tweet_id").alias("posts"),
        F.count_distinct(F.when(usable(), F.col("url"))).alias("urls"),
    )


def shares_by_language_job(spark: SparkSession, folder: str) -> DataFrame:
    return shares_by_language(Inputs(spark, folder).posts())


# --------------------------------------------------------- deliveries, days
def dedupe_posts(posts: DataFrame) -> DataFrame:
    kept = F.struct(
        "received_at", "creation_date", F.col("user.id_str").alias("user_id"), L.link_count().alias("links")
    )
    per_post = posts.groupBy("id_str").agg(F.min(kept).alias("k"), F.count(F.lit(1)).alias("deliveries"))
    return per_post.select(
        "id_str", F.col("k.received_at").alias("received_at"), "deliveries",
        F.col("k.creation_date").alias("creation_date"), F.col("k.user_id").alias("user_id"),
        F.col("k.links").alias("links"),
    )


def dedupe_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_posts(Inputs(spark, folder).posts())


def dedupe_posts_raw(posts_raw: DataFrame) -> DataFrame:
    first = F.struct("collected_at", "creation_date", F.col("user.id_str").alias("user_id"))
    per_post = posts_raw.groupBy("id_str").agg(
        F.min(first).alias("k"), F.max("collected_at").alias("last_collected"), F.count(F.lit(1)).alias("copies")
    )
    return per_post.select(
        "id_str", F.col("k.collected_at").alias("first_collected"), "last_collected", "copies",
        F.col("k.creation_date").alias("creation_date"), F.col("k.user_id").alias("user_id"),
    )


def dedupe_posts_raw_job(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_posts_raw(Inputs(spark, folder).posts_raw())


def late_posts_per_day(posts: DataFrame) -> DataFrame:
    """Posts whose first delivery came at or after their day's default run."""
    per_post = posts.groupBy("creation_date", "id_str").agg(
        F.min("received_at").alias("arrival"),
        F.min("created_at").alias("created_at"),
        F.sum(L.kept_link_count()).alias("links"),
    )
    late = F.col("arrival") >= run_start("creation_date")
    delay = (F.unix_micros("arrival") - F.unix_micros("created_at")) / F.lit(3_600_000_000.0)
    return per_post.groupBy("creation_date").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("late"),
        F.coalesce(F.sum(F.when(late, F.col("links"))), F.lit(0)).cast("long").alias("late_links"),
        F.max(F.when(late, delay)).alias("max_delay_hours"),
    )


def late_posts_per_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_posts_per_day(Inputs(spark, folder).posts())


def missed_late_links(posts: DataFrame) -> DataFrame:
    """Link rows of deliveries that came at or after their day's default run."""
    links = L.extract_links(posts, extra=["received_at"])
    return links.where(F.col("received_at") >= run_start("creation_date"))


def days_to_rerun(missed: DataFrame) -> DataFrame:
    """The days whose link partitions lack late links and must be run again."""
    return missed.select("creation_date").distinct()


def missed_late_links_job(spark: SparkSession, folder: str) -> DataFrame:
    return missed_late_links(Inputs(spark, folder).posts())


def daily_link_counts(posts: DataFrame) -> DataFrame:
    """Per day: deliveries, link elements and what each rule removes.

    The element counts come from higher-order functions over each post's
    array, so they need no flattening; only the distinct count flattens.
    """
    urls = F.coalesce(F.col("entities.urls"), F.array())

    def self_link(e):
        return e["display_url"].startswith(L.SELF_LINK_PREFIX)

    counted = posts.select(
        "creation_date",
        F.size(urls).alias("elements"),
        F.size(F.filter(urls, self_link)).alias("self_links"),
        F.size(F.filter(urls, lambda e: e["display_url"].isNull())).alias("no_display"),
        F.size(F.filter(urls, lambda e: ~self_link(e) & ~usable(e["expanded_url"]))).alias("no_url"),
    )
    per_day = counted.groupBy("creation_date").agg(
        F.count(F.lit(1)).alias("post_rows"),
        *[F.sum(c).cast("long").alias(c) for c in ("elements", "self_links", "no_display", "no_url")],
    )
    distinct = (
        L.extract_links(posts).where(usable()).groupBy("creation_date").agg(F.count_distinct("url").alias("distinct_urls"))
    )
    out = per_day.join(distinct, "creation_date", "left")
    return out.select(
        "creation_date", "post_rows", "elements", "self_links", "no_display",
        (F.col("elements") - F.col("self_links") - F.col("no_display")).alias("links"),
        "no_url", F.coalesce("distinct_urls", F.lit(0)).cast("long").alias("distinct_urls"),
    )


def daily_link_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_link_counts(Inputs(spark, folder).posts())


def self_link_share_per_day(posts: DataFrame) -> DataFrame:
    elements = L.unnest_links(posts)
    self_link = F.col("display_url").startswith(L.SELF_LINK_PREFIX)
    kept = F.col("display_url").isNotNull() & ~self_link
    near = kept & F.lower("display_url").contains("twitter.com")
    per_day = elements.groupBy("creation_date").agg(
        F.count(F.lit(1)).alias("elements"),
        F.sum(F.when(self_link, 1).otherwise(0)).cast("long").alias("self_links"),
        F.sum(F.when(near, 1).otherwise(0)).cast("long").alias("near_misses"),
    )
    return per_day.withColumn("share", ratio("self_links", "elements"))


def self_link_share_per_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return self_link_share_per_day(Inputs(spark, folder).posts())


# -------------------------------------------------------------- first posts
def first_posted_urls_per_day(links: DataFrame, log: DataFrame) -> DataFrame:
    day_urls = links.where(usable()).select("creation_date", "url").distinct()
    first = day_urls.withColumn("_first", F.min("creation_date").over(Window.partitionBy("url")))
    known = log.select("url").where(F.col("url").isNotNull()).distinct().withColumn("_known", F.lit(True))
    flagged = first.join(known, "url", "left")
    is_first = F.col("creation_date") == F.col("_first")
    return flagged.groupBy("creation_date").agg(
        F.count(F.lit(1)).alias("distinct_urls"),
        F.sum(F.when(is_first, 1).otherwise(0)).cast("long").alias("first_posted"),
        F.sum(F.when(is_first & F.col("_known").isNull(), 1).otherwise(0)).cast("long").alias("unseen"),
    )


def first_posted_urls_per_day_job(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return first_posted_urls_per_day(L.extract_links(inp.posts()), inp.expansion_log())


def url_first_seen(posts: DataFrame) -> DataFrame:
    links = L.extract_links(posts, extra=["created_at"]).where(usable())
    first = F.struct("created_at", "tweet_id", "user_id")
    per_url = links.groupBy("url").agg(
        F.min(first).alias("f"), F.count(F.lit(1)).alias("shares"), F.count_distinct("creation_date").alias("days")
    )
    return per_url.select(
        "url", F.col("f.tweet_id").alias("first_tweet_id"), F.col("f.user_id").alias("first_user_id"),
        F.col("f.created_at").alias("first_at"), "shares", "days",
    )


def url_first_seen_job(spark: SparkSession, folder: str) -> DataFrame:
    return url_first_seen(Inputs(spark, folder).posts())


def url_variant_groups(links: DataFrame) -> DataFrame:
    grouped = url_shares(links).groupBy(U.normal_url("url").alias("normal_url")).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("shares").cast("long").alias("shares")
    )
    return grouped.where(F.col("variants") >= 2)


def url_variant_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    return url_variant_groups(L.extract_links(Inputs(spark, folder).posts()))


# ------------------------------------------------------------ pending hosts
def with_total(per_key: DataFrame, value: str, name: str = "_total") -> DataFrame:
    """Adds the column total of ``value``, from a one-row aggregate."""
    total = per_key.agg(F.sum(value).alias(name)).withColumn("_one", F.lit(1))
    return per_key.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").drop("_one")


def pending_per_host(pending: DataFrame) -> DataFrame:
    per_host = pending.groupBy(U.host("url").alias("host")).agg(F.count(F.lit(1)).alias("pending"))
    return with_total(per_host, "pending").select("host", "pending", ratio("pending", "_total").alias("share"))


def pending_per_host_job(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    inp = Inputs(spark, folder)
    return pending_per_host(K.pending_urls(L.extract_links(inp.posts(), day), inp.known_lookup()))


# ----------------------------------------------------------- approximations
def approx_distinct_urls_per_day(links: DataFrame) -> DataFrame:
    return links.where(usable()).groupBy("creation_date").agg(
        F.approx_count_distinct("url", SKETCH_RSD).cast("long").alias("approx_urls")
    )


def approx_distinct_urls_per_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_urls_per_day(L.extract_links(Inputs(spark, folder).posts()))


def approx_top_hosts(links: DataFrame, share: float = TOP_HOST_SHARE, support: float = TOP_HOST_SUPPORT) -> DataFrame:
    """Heavy-hitter hosts in two passes.

    The frequent-items sketch (Karp, Shenker and Papadimitriou) keeps at most
    ``1 / support`` counters per partition and returns every host above
    ``support`` of the rows, with some false positives. The second pass
    counts only those candidates, a bounded broadcast list, and keeps the
    ones with at least ``share`` of all links.
    """
    hosts = links.where(usable()).select(U.host("url").alias("host"))
    candidates = hosts.where(F.col("host").isNotNull()).freqItems(["host"], support).select(
        F.explode("host_freqItems").alias("_cand")
    )
    tagged = hosts.join(F.broadcast(candidates), hosts["host"] == candidates["_cand"], "left")
    buckets = tagged.groupBy("_cand").agg(F.count(F.lit(1)).alias("approx_shares"))
    counted = with_total(buckets, "approx_shares")
    return counted.where(
        F.col("_cand").isNotNull() & (F.col("approx_shares") >= F.lit(share) * F.col("_total"))
    ).select(F.col("_cand").alias("host"), "approx_shares")


def approx_top_hosts_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_hosts(L.extract_links(Inputs(spark, folder).posts()))


def approx_content_length_quantiles(responses: DataFrame) -> DataFrame:
    sized = responses.where(
        ~F.col("status_code").isin(*U.REDIRECT_STATUSES) & F.col("content_length").isNotNull()
    ).select(U.media_type("content_type").alias("media_type"), "content_length")
    per_type = sized.groupBy("media_type").agg(
        F.percentile_approx("content_length", list(LENGTH_QUANTILES), PERCENTILE_ACCURACY).alias("values"),
        F.count(F.lit(1)).alias("n"),
    )
    qs = F.array(*[F.lit(q) for q in LENGTH_QUANTILES])
    return per_type.select(
        "media_type", F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))), "n"
    ).select("media_type", "q", F.col("value").cast("long").alias("value"), "n")


def approx_content_length_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_content_length_quantiles(Inputs(spark, folder).responses())


def sample_links_for_audit(links: DataFrame, fraction: float = AUDIT_FRACTION, seed: int = AUDIT_SEED) -> DataFrame:
    """Each link row is kept independently with probability ``fraction``.

    A hash of the row, its copy number and the seed decides, so the same links give
    the same sample however their files are split.
    """
    columns = links.columns
    copies = links.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    numbered = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
    # Null fields are written out, since a hash skips them.
    fields = [F.coalesce(F.col(c), F.lit("\x00")) for c in columns]
    draw = F.pmod(F.xxhash64(F.lit(seed), *fields, "_copy"), F.lit(1_000_000_000))
    return numbered.where(draw < F.lit(int(fraction * 1_000_000_000))).select(*columns)


def sample_links_for_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return sample_links_for_audit(L.extract_links(Inputs(spark, folder).posts()))


# ---------------------------------------------------------------- prediction
def predict_dead_links_job(spark: SparkSession, folder: str) -> DataFrame:
    """Failure risk of every posted link the log does not know yet."""
    inp = Inputs(spark, folder)
    lookup = inp.known_lookup()
    model = dead_link_model(dead_labels(lookup))
    new = K.pending_urls(L.extract_links(inp.posts()), lookup)
    return score_links(new, model)


# ----------------------------------------------------------- reference SQL
# DuckDB statements over the input tables registered as views under their
# names, for the reports whose result plain SQL states. Tests compare the
# reports above with them.

LINK_ROWS_SQL = """
SELECT p.id_str AS tweet_id, p."user".id_str AS user_id, e.expanded_url AS url, p.creation_date, p.lang
FROM posts p, unnest(p.entities.urls) AS t(e)
WHERE NOT starts_with(e.display_url, 'twitter.com/')
"""

USER_LINK_COUNTS_SQL = f"""
WITH authors AS (
  SELECT "user".id_str AS user_id, count(DISTINCT id_str) AS posts, count(DISTINCT creation_date) AS days
  FROM posts WHERE "user".id_str IS NOT NULL GROUP BY 1
), shared AS (
  SELECT user_id, count(*) AS shares, count(DISTINCT url) FILTER (WHERE url <> '') AS urls
  FROM ({LINK_ROWS_SQL}) WHERE user_id IS NOT NULL GROUP BY 1
)
SELECT a.user_id, a.posts, coalesce(s.shares, 0) AS shares, coalesce(s.urls, 0) AS urls, a.days
FROM authors a LEFT JOIN shared s USING (user_id)
"""

BOT_SHARE_PER_DAY_SQL = """
WITH r AS (SELECT creation_date, id_str, "user".id_str AS user_id FROM posts),
per_author AS (
  SELECT creation_date, user_id, count(DISTINCT id_str) AS posts FROM r WHERE user_id IS NOT NULL GROUP BY 1, 2
), top AS (
  SELECT creation_date, user_id, posts FROM (
    SELECT *, row_number() OVER (PARTITION BY creation_date ORDER BY posts DESC, user_id) AS k FROM per_author
  ) WHERE k = 1
), totals AS (SELECT creation_date, count(DISTINCT id_str) AS total FROM r GROUP BY 1)
SELECT t.creation_date, top.user_id, coalesce(top.posts, 0) AS posts, t.total,
       coalesce(top.posts, 0) / t.total AS share
FROM totals t LEFT JOIN top USING (creation_date)
"""

TOP_POSTERS_PER_DAY_SQL = f"""
WITH per_author AS (
  SELECT creation_date, user_id, count(*) AS shares, count(DISTINCT url) FILTER (WHERE url <> '') AS urls
  FROM ({LINK_ROWS_SQL}) WHERE user_id IS NOT NULL GROUP BY 1, 2
)
SELECT creation_date, CAST(rank AS INTEGER) AS rank, user_id, shares, urls FROM (
  SELECT *, row_number() OVER (PARTITION BY creation_date ORDER BY shares DESC, user_id) AS rank FROM per_author
) WHERE rank <= 10
"""

SHARES_BY_LANGUAGE_SQL = f"""
SELECT creation_date, lang, count(*) AS shares, count(DISTINCT tweet_id) AS posts,
       count(DISTINCT url) FILTER (WHERE url <> '') AS urls
FROM ({LINK_ROWS_SQL}) GROUP BY 1, 2
"""

DAILY_LINK_COUNTS_SQL = """
WITH rows_per_day AS (SELECT creation_date, count(*) AS post_rows FROM posts GROUP BY 1),
elements AS (
  SELECT p.creation_date, e.display_url AS d, e.expanded_url AS u FROM posts p, unnest(p.entities.urls) AS t(e)
), per_day AS (
  SELECT creation_date, count(*) AS elements,
         count(*) FILTER (WHERE starts_with(d, 'twitter.com/')) AS self_links,
         count(*) FILTER (WHERE d IS NULL) AS no_display,
         count(*) FILTER (WHERE NOT starts_with(d, 'twitter.com/') AND (u IS NULL OR u = '')) AS no_url,
         count(DISTINCT u) FILTER (WHERE NOT starts_with(d, 'twitter.com/') AND u <> '') AS distinct_urls
  FROM elements GROUP BY 1
)
SELECT r.creation_date, r.post_rows, coalesce(elements, 0) AS elements, coalesce(self_links, 0) AS self_links,
       coalesce(no_display, 0) AS no_display,
       coalesce(elements, 0) - coalesce(self_links, 0) - coalesce(no_display, 0) AS links,
       coalesce(no_url, 0) AS no_url, coalesce(distinct_urls, 0) AS distinct_urls
FROM rows_per_day r LEFT JOIN per_day USING (creation_date)
"""

DEDUPE_POSTS_RAW_SQL = """
SELECT id_str, first_collected, last_collected, copies, creation_date, user_id FROM (
  SELECT id_str, creation_date, "user".id_str AS user_id,
         min(collected_at) OVER w AS first_collected, max(collected_at) OVER w AS last_collected,
         count(*) OVER w AS copies,
         row_number() OVER (PARTITION BY id_str ORDER BY collected_at, creation_date, "user".id_str) AS k
  FROM posts_raw WINDOW w AS (PARTITION BY id_str)
) WHERE k = 1
"""

LINK_ROWS_WITH_TIMES_SQL = """
SELECT p.id_str AS tweet_id, p."user".id_str AS user_id, e.expanded_url AS url, p.creation_date,
       p.created_at, p.received_at
FROM posts p, unnest(p.entities.urls) AS t(e)
WHERE NOT starts_with(e.display_url, 'twitter.com/')
"""

# 00:00:00 UTC of the day after creation_date: when that day's default run starts.
RUN_START_SQL = "(CAST(creation_date AS DATE) + INTERVAL 1 DAY)"

LATE_POSTS_PER_DAY_SQL = f"""
WITH per_post AS (
  SELECT creation_date, id_str, min(received_at) AS arrival, min(created_at) AS created_at
  FROM posts GROUP BY 1, 2
), links AS (
  SELECT creation_date, tweet_id AS id_str, count(*) AS n FROM ({LINK_ROWS_WITH_TIMES_SQL}) GROUP BY 1, 2
), flagged AS (
  SELECT pp.*, coalesce(l.n, 0) AS n, arrival >= {RUN_START_SQL} AS late
  FROM per_post pp LEFT JOIN links l USING (creation_date, id_str)
)
SELECT creation_date, count(*) AS posts, count(*) FILTER (WHERE late) AS late,
       coalesce(sum(n) FILTER (WHERE late), 0) AS late_links,
       max(epoch_us(arrival) - epoch_us(created_at)) FILTER (WHERE late) / 3600000000.0 AS max_delay_hours
FROM flagged GROUP BY 1
"""

MISSED_LATE_LINKS_SQL = f"""
SELECT tweet_id, user_id, url, creation_date, received_at FROM ({LINK_ROWS_WITH_TIMES_SQL})
WHERE received_at >= {RUN_START_SQL}
"""

SELF_LINK_SHARE_PER_DAY_SQL = """
SELECT creation_date, elements, self_links, near_misses, self_links / elements AS share FROM (
  SELECT p.creation_date, count(*) AS elements,
         count(*) FILTER (WHERE starts_with(e.display_url, 'twitter.com/')) AS self_links,
         count(*) FILTER (WHERE NOT starts_with(e.display_url, 'twitter.com/')
                          AND contains(lower(e.display_url), 'twitter.com')) AS near_misses
  FROM posts p, unnest(p.entities.urls) AS t(e) GROUP BY 1
)
"""

FIRST_POSTED_URLS_PER_DAY_SQL = f"""
WITH day_urls AS (SELECT DISTINCT creation_date, url FROM ({LINK_ROWS_SQL}) WHERE url <> ''),
firsts AS (SELECT url, min(creation_date) AS first_day FROM day_urls GROUP BY 1),
known AS (SELECT DISTINCT url FROM expansion_log WHERE url IS NOT NULL)
SELECT d.creation_date, count(*) AS distinct_urls,
       count(*) FILTER (WHERE d.creation_date = f.first_day) AS first_posted,
       count(*) FILTER (WHERE d.creation_date = f.first_day AND k.url IS NULL) AS unseen
FROM day_urls d JOIN firsts f USING (url) LEFT JOIN known k ON k.url = d.url
GROUP BY 1
"""

URL_FIRST_SEEN_SQL = f"""
WITH l AS (SELECT * FROM ({LINK_ROWS_WITH_TIMES_SQL}) WHERE url <> ''),
totals AS (SELECT url, count(*) AS shares, count(DISTINCT creation_date) AS days FROM l GROUP BY 1),
firsts AS (
  SELECT url, tweet_id, user_id, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY created_at, tweet_id, user_id NULLS FIRST) AS k FROM l
  ) WHERE k = 1
)
SELECT f.url, f.tweet_id AS first_tweet_id, f.user_id AS first_user_id, f.created_at AS first_at, t.shares, t.days
FROM firsts f JOIN totals t USING (url)
"""

# Lower-cased host of a URL: after '://', without 'user@' and ':port'; NULL without '://'.
HOST_SQL = (
    "CASE WHEN instr(url, '://') > 0 THEN lower(regexp_replace(regexp_replace("
    "regexp_extract(url, '://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '')) END"
)

PENDING_PER_HOST_SQL = f"""
SELECT host, count(*) AS pending, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT {HOST_SQL} AS host FROM ({PENDING_URLS_SQL}))
GROUP BY 1
"""

URL_VARIANT_GROUPS_SQL = f"""
WITH shares AS (SELECT url, count(*) AS shares FROM ({LINK_ROWS_SQL}) WHERE url <> '' GROUP BY 1),
trimmed AS (SELECT shares, regexp_replace(url, '^\\s+|\\s+$', '', 'g') AS u FROM shares),
normal AS (
  SELECT shares, CASE WHEN instr(u, '://') > 0 THEN regexp_replace(
           lower(regexp_extract(u, '(?s)^(.*?://[^/?#]*)', 1)) || regexp_extract(u, '(?s)^.*?://[^/?#]*(.*)$', 1),
           '/$', '')
         ELSE u END AS normal_url
  FROM trimmed
)
SELECT normal_url, count(*) AS variants, sum(shares) AS shares FROM normal GROUP BY 1 HAVING count(*) >= 2
"""

# The lookup after daily runs of every day of the stream.
REPLAYED_LOOKUP_SQL = RUN_ALL_DAYS_SQL

USABLE_LINKS_SQL = f"SELECT * FROM ({LINK_ROWS_SQL}) WHERE url <> ''"

SHARES_PER_DESTINATION_SQL = f"""
WITH lookup AS ({REPLAYED_LOOKUP_SQL})
SELECT k.validated_url, count(*) AS shares, count(DISTINCT l.tweet_id) AS posts,
       count(DISTINCT l.user_id) AS users, count(DISTINCT l.url) AS urls
FROM ({USABLE_LINKS_SQL}) l JOIN lookup k ON l.url = k.url
WHERE k.validated_url IS NOT NULL
GROUP BY 1
"""

DESTINATION_HOSTS_PER_DAY_SQL = f"""
WITH lookup AS ({REPLAYED_LOOKUP_SQL}),
dest AS (
  SELECT l.creation_date, l.user_id, k.validated_url AS url
  FROM ({USABLE_LINKS_SQL}) l JOIN lookup k ON l.url = k.url WHERE k.validated_url IS NOT NULL
)
SELECT creation_date, {HOST_SQL} AS host, count(*) AS shares, count(DISTINCT user_id) AS users
FROM dest GROUP BY 1, 2
"""

TOP_DESTINATIONS_PER_DAY_SQL = f"""
WITH lookup AS ({REPLAYED_LOOKUP_SQL}),
per_dest AS (
  SELECT l.creation_date, k.validated_url, count(*) AS shares, count(DISTINCT l.user_id) AS users
  FROM ({USABLE_LINKS_SQL}) l JOIN lookup k ON l.url = k.url WHERE k.validated_url IS NOT NULL
  GROUP BY 1, 2
)
SELECT creation_date, CAST(rank AS INTEGER) AS rank, validated_url, shares, users FROM (
  SELECT *, row_number() OVER (PARTITION BY creation_date ORDER BY shares DESC, validated_url) AS rank FROM per_dest
) WHERE rank <= 10
"""

JUDGED_LINKS_SQL = f"""
WITH lookup AS ({REPLAYED_LOOKUP_SQL})
SELECT l.creation_date, l.url, k.validated_url, d.status_code AS final_status
FROM ({USABLE_LINKS_SQL}) l
LEFT JOIN lookup k ON l.url = k.url
LEFT JOIN lookup d ON d.url = k.validated_url
"""

DEAD_LINK_REPORT_SQL = f"""
SELECT creation_date, links, dead, dead / links AS dead_share FROM (
  SELECT creation_date, count(*) AS links,
         count(*) FILTER (WHERE validated_url IS NULL OR final_status IS NULL OR final_status >= 400) AS dead
  FROM ({JUDGED_LINKS_SQL}) GROUP BY 1
)
"""

STATUS_CODE_MIX_SQL = f"""
SELECT creation_date, final_status, count(*) AS links FROM ({JUDGED_LINKS_SQL}) GROUP BY 1, 2
"""

CONTENT_TYPE_MIX_SQL = f"""
WITH lookup AS ({REPLAYED_LOOKUP_SQL}),
dest AS (
  SELECT k.validated_url FROM ({USABLE_LINKS_SQL}) l JOIN lookup k ON l.url = k.url
  WHERE k.validated_url IS NOT NULL
),
typed AS (
  SELECT d.validated_url,
         coalesce(nullif(lower(trim(split_part(t.content_type, ';', 1))), ''), 'unknown') AS media_type
  FROM dest d LEFT JOIN lookup t ON t.url = d.validated_url
)
SELECT media_type, count(DISTINCT validated_url) AS destinations, count(*) AS shares FROM typed GROUP BY 1
"""

SHORTENER_HOST_STATS_SQL = f"""
WITH lookup AS ({REPLAYED_LOOKUP_SQL}),
per_url AS (SELECT url, count(*) AS shares FROM ({USABLE_LINKS_SQL}) GROUP BY 1),
flagged AS (
  SELECT p.url, p.shares,
         coalesce(h.status_code IN (301, 302, 303, 307, 308) AND h.location <> '', false) AS redirecting,
         coalesce(k.validated_url IS NULL AND k.url IS NOT NULL, false) AS unresolved
  FROM per_url p LEFT JOIN http_responses h ON h.url = p.url LEFT JOIN lookup k ON k.url = p.url
)
SELECT {HOST_SQL} AS host, count(*) AS urls, sum(shares) AS shares,
       count(*) FILTER (WHERE redirecting) / count(*) AS redirecting,
       count(*) FILTER (WHERE unresolved) / count(*) AS unresolved
FROM flagged GROUP BY 1
"""

# Deliveries that tie on the earliest received_at are told apart by day, author
# and link count, ascending with NULLs first, as the report keeps them.
DEDUPE_POSTS_SQL = """
SELECT id_str, received_at, deliveries, creation_date, user_id, links FROM (
  SELECT id_str, received_at, creation_date, "user".id_str AS user_id,
         CAST(coalesce(len(entities.urls), 0) AS INTEGER) AS links,
         count(*) OVER (PARTITION BY id_str) AS deliveries,
         row_number() OVER (
           PARTITION BY id_str
           ORDER BY received_at, creation_date, "user".id_str NULLS FIRST, coalesce(len(entities.urls), 0)
         ) AS k
  FROM posts
) WHERE k = 1
"""

NEW_DESTINATION_HOSTS_PER_DAY_SQL = f"""
WITH per AS (SELECT creation_date, host, shares FROM ({DESTINATION_HOSTS_PER_DAY_SQL}) WHERE host IS NOT NULL),
first AS (SELECT host, min(creation_date) AS first_day FROM per GROUP BY 1)
SELECT p.creation_date, count(*) AS hosts,
       count(*) FILTER (WHERE p.creation_date = f.first_day) AS new_hosts,
       CAST(coalesce(sum(p.shares) FILTER (WHERE p.creation_date = f.first_day), 0) AS BIGINT) AS new_host_shares
FROM per p JOIN first f ON p.host = f.host
GROUP BY 1
"""

# Every recorded chain walked hop by hop, keeping the addresses it visits.
REDIRECT_HOST_PATHS_SQL = f"""
WITH RECURSIVE r AS ({RESOLVED_RESPONSES_SQL}),
walk(start, cur, depth, visited) AS (
  SELECT url, url, 0, [url] FROM r
  UNION ALL
  SELECT w.start, r.location, w.depth + 1, list_append(w.visited, r.location)
  FROM walk w JOIN r ON w.cur = r.url
  WHERE r.status_code IN (301, 302, 303, 307, 308) AND r.location IS NOT NULL
    AND NOT list_contains(w.visited, r.location) AND w.depth < {DEFAULT_MAX_HOPS}
),
ends AS (
  SELECT w.start, w.visited FROM walk w JOIN r ON w.cur = r.url
  WHERE NOT (r.status_code IN (301, 302, 303, 307, 308) AND r.location IS NOT NULL)
),
steps AS (SELECT start, unnest(visited) AS url, generate_subscripts(visited, 1) AS pos FROM ends),
hosts AS (SELECT start, pos, coalesce({HOST_SQL}, '') AS host FROM steps),
kept AS (SELECT *, lag(host) OVER (PARTITION BY start ORDER BY pos) AS prev FROM hosts),
paths AS (
  SELECT start, string_agg(host, ' > ' ORDER BY pos) AS host_path FROM kept
  WHERE prev IS NULL OR host <> prev GROUP BY 1
),
per_url AS (
  SELECT url, {HOST_SQL} AS posted_host, count(*) AS shares
  FROM ({LINKS_OF_ALL_DAYS_SQL}) WHERE url <> '' GROUP BY 1, 2
)
SELECT p.posted_host, h.host_path, count(*) AS urls, sum(p.shares) AS shares
FROM per_url p LEFT JOIN paths h ON h.start = p.url
GROUP BY 1, 2
"""
