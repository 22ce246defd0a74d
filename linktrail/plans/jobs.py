"""Jobs over a folder of input tables: each takes ``(spark, folder)``.

The folder holds ``<name>.parquet`` tables: ``posts``, ``posts_raw``,
``link_history`` (a link table written by earlier runs), ``expansion_log``
(the log of earlier runs), ``http_responses`` (recorded answers of the web,
used as the transport) and ``run_requests``. Jobs that advance state start a
new store under the session's checkpoint folder, seeded from the stored link
table and log, and return the table that the job produces.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linktrail import schemas
from linktrail.functions import days as D
from linktrail.operators import links as L
from linktrail.operators import lookup as K
from linktrail.operators.expand import DEFAULT_MAX_HOPS, answers_for, expand_urls, hops_to_destination, request_record
from linktrail.operators.graph import redirect_components
from linktrail.operators.probe import RecordedWeb, ResponseTable, probe_urls
from linktrail.plans import daily as run
from linktrail.session import configure, kept_dir, work_dir
from linktrail.sources import csv_layout
from linktrail.sources import tables as T
from linktrail.sources.store import LinkStore

DEFAULT_DAY = "2026-03-02"
STREAM_FIRST_DAY = "2026-03-01"
STREAM_LAST_DAY = "2026-03-30"
RAW_FIRST_DAY = "2026-01-25"
RAW_LAST_DAY = "2026-02-28"


def midnight_after(day: str) -> datetime:
    return datetime.combine(run.check_day(day) + timedelta(days=1), datetime.min.time(), timezone.utc)


class Inputs:
    """Lazy readers for the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder

    def posts(self) -> DataFrame:
        return T.read_posts(self.spark, T.table_path(self.folder, "posts"))

    def posts_raw(self) -> DataFrame:
        return T.read_posts_raw(self.spark, T.table_path(self.folder, "posts_raw"))

    def link_history(self) -> DataFrame:
        return T.read_links(self.spark, T.table_path(self.folder, "link_history"))

    def expansion_log(self) -> DataFrame:
        return T.read_log(self.spark, T.table_path(self.folder, "expansion_log"))

    def responses(self) -> DataFrame:
        return T.read_responses(self.spark, T.table_path(self.folder, "http_responses"))

    def transport(self) -> ResponseTable:
        source = hashlib.sha1(T.table_path(self.folder, "http_responses").encode()).hexdigest()[:12]
        return ResponseTable(self.responses(), kept_dir(self.spark, f"redirects-{source}"))

    def run_requests(self) -> DataFrame:
        return T.read_run_requests(self.spark, T.table_path(self.folder, "run_requests"))

    def known_lookup(self) -> DataFrame:
        return K.build_lookup(self.expansion_log())

    def new_store(self, label: str) -> LinkStore:
        return LinkStore(self.spark, work_dir(self.spark, label))

    def seeded_store(self, label: str) -> LinkStore:
        """A store holding the stored link table, the log and its lookup."""
        store = self.new_store(label)
        store.seed(self.link_history(), self.expansion_log(), K.build_lookup)
        return store


# ---------------------------------------------------------------- link table
def extract_links_job(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    return L.extract_links(Inputs(spark, folder).posts(), day)


def unnest_links_job(spark: SparkSession, folder: str) -> DataFrame:
    return L.unnest_links(Inputs(spark, folder).posts())


def sort_links_job(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    links = L.extract_links(Inputs(spark, folder).posts(), day).select("tweet_id", "user_id", "url")
    return L.number_rows(links, L.link_order()).select("n", "tweet_id", "user_id", "url")


# ------------------------------------------------------------ pending, lookup
def pending_urls_job(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    inp = Inputs(spark, folder)
    return K.pending_urls(L.extract_links(inp.posts(), day), inp.known_lookup())


def count_pending_urls_job(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    return K.count_pending(pending_urls_job(spark, folder, day))


def pending_from_stored_links_job(spark: SparkSession, folder: str, day: str = "2026-01-05") -> DataFrame:
    inp = Inputs(spark, folder)
    stored = inp.link_history().where(F.col("creation_date") == day)
    return K.pending_urls(stored, inp.known_lookup())


def number_observations_job(spark: SparkSession, folder: str) -> DataFrame:
    return K.number_observations(Inputs(spark, folder).expansion_log())


def build_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the lookup from the whole log and publish it as a bucketed version."""
    inp = Inputs(spark, folder)
    store = inp.new_store("lookup")
    number = store.append_log(inp.expansion_log())
    store.publish_lookup(K.build_lookup(store.log()), number)
    return store.lookup()


def log_duplicate_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return K.log_duplicates(Inputs(spark, folder).expansion_log())


def lookup_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    return K.lookup_drift(Inputs(spark, folder).expansion_log())


def merge_batch_into_lookup_job(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, max_hops: int = DEFAULT_MAX_HOPS) -> DataFrame:
    """Append one day's batch to the log and upsert it into the lookup."""
    inp = Inputs(spark, folder)
    store = inp.new_store("merge")
    base = store.append_log(inp.expansion_log())
    store.publish_lookup(K.build_lookup(store.log()), base)
    lookup = store.lookup()
    work = work_dir(spark, "merge-run")
    pending = K.pending_urls(L.extract_links(inp.posts(), day), lookup)
    pending.write.parquet(f"{work}/pending")
    staged = spark.read.schema("url string").parquet(f"{work}/pending")
    number = store.append_log(expand_urls(staged, inp.transport(), midnight_after(day), f"{work}/expand", max_hops))
    store.merge_lookup(store.batch(number), K.merge_into_lookup, number)
    return store.lookup()


# --------------------------------------------------------------- resolution
def probe_urls_job(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    inp = Inputs(spark, folder)
    return probe_urls(L.extract_links(inp.posts(), day), inp.transport())


def expand_urls_job(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, max_hops: int = DEFAULT_MAX_HOPS) -> DataFrame:
    inp = Inputs(spark, folder)
    work = work_dir(spark, "expand")
    K.pending_urls(L.extract_links(inp.posts(), day), inp.known_lookup()).write.parquet(f"{work}/pending")
    pending = spark.read.schema("url string").parquet(f"{work}/pending")
    return expand_urls(pending, inp.transport(), midnight_after(day), f"{work}/rounds", max_hops)


def hops_to_destination_job(spark: SparkSession, folder: str, max_hops: int = DEFAULT_MAX_HOPS) -> DataFrame:
    return hops_to_destination(Inputs(spark, folder).responses(), work_dir(spark, "hops"), max_hops)


def redirect_components_job(spark: SparkSession, folder: str) -> DataFrame:
    return redirect_components(Inputs(spark, folder).responses(), work_dir(spark, "components"))


def redirect_chain_lengths_job(spark: SparkSession, folder: str, max_hops: int = DEFAULT_MAX_HOPS) -> DataFrame:
    """Posted URLs and shares per number of redirects to the destination."""
    inp = Inputs(spark, folder)
    links = L.extract_links(inp.posts()).where(F.col("url").isNotNull() & (F.col("url") != ""))
    per_url = links.groupBy("url").agg(F.count(F.lit(1)).alias("shares"))
    hops = hops_to_destination(inp.responses(), work_dir(spark, "hops"), max_hops).select("url", "hops")
    joined = per_url.join(hops, "url", "left")
    return joined.groupBy("hops").agg(F.count(F.lit(1)).alias("urls"), F.sum("shares").cast("long").alias("shares"))


# ------------------------------------------------------------- run requests
def validate_run_days(requests: DataFrame) -> DataFrame:
    """``run_id, valid, first_date, last_date, reason`` for every request."""
    kind = F.col("kind")
    first = D.parse_day("first_day")
    last = D.parse_day("last_day")
    daily, backfill = kind == "daily", kind == "backfill"
    resolved_first = F.when(daily & F.col("first_day").isNull(), F.date_sub(F.to_date("run_ts"), 1)).otherwise(first)
    bad_first = resolved_first.isNull()
    bad_last = backfill & last.isNull()
    reversed_range = backfill & (last < resolved_first)
    bad_kind = ~F.coalesce(daily | backfill, F.lit(False))
    reason = (
        F.when(bad_first, F.lit("bad_first_day"))
        .when(bad_last, F.lit("bad_last_day"))
        .when(reversed_range, F.lit("reversed_range"))
        .when(bad_kind, F.lit("bad_kind"))
    )
    checked = requests.select("run_id", resolved_first.alias("_first"), F.when(backfill, last).alias("_last"), reason.alias("reason"))
    valid = F.col("reason").isNull()
    return checked.select(
        "run_id",
        valid.alias("valid"),
        F.when(valid, F.col("_first")).alias("first_date"),
        F.when(valid, F.col("_last")).alias("last_date"),
        "reason",
    )


def validate_run_days_job(spark: SparkSession, folder: str) -> DataFrame:
    return validate_run_days(Inputs(spark, folder).run_requests())


def default_days(requests: DataFrame) -> DataFrame:
    daily = requests.where(F.col("kind") == "daily")
    day = D.default_day("first_day", "run_ts")
    return daily.select(
        "run_id", day.alias("creation_date"), F.coalesce(day == D.yesterday("run_ts"), F.lit(False)).alias("is_yesterday")
    )


def default_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return default_days(Inputs(spark, folder).run_requests())


def label_batches(requests: DataFrame, posts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Batch label of every valid daily request, each judged against ``lookup``.

    The requested days (one row per request) are joined to the links, so the
    pending counts of all requests come from one distributed aggregation.
    """
    valid = validate_run_days(requests).where(F.col("valid"))
    daily = (
        requests.where(F.col("kind") == "daily")
        .join(valid.select("run_id"), "run_id")
        .select("run_id", "run_ts", D.default_day("first_day", "run_ts").alias("creation_date"))
    )
    wanted = daily.select("creation_date").distinct()
    links = L.extract_links(posts).join(F.broadcast(wanted), "creation_date", "left_semi")
    usable = links.where(F.col("url").isNotNull() & (F.col("url") != "")).select("creation_date", "url").distinct()
    pending = usable.join(lookup.select("url"), "url", "left_anti")
    counts = pending.groupBy("creation_date").agg(F.count(F.lit(1)).alias("_n"))
    labelled = daily.join(counts, "creation_date", "left").withColumn("link_count", F.coalesce("_n", F.lit(0)).cast("long"))
    return labelled.select(
        "run_id", "creation_date", "link_count", D.batch_label("creation_date", "run_ts", "link_count").alias("batch_label")
    )


def label_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return label_batches(inp.run_requests(), inp.posts(), inp.known_lookup())


# --------------------------------------------------------------- daily runs
def daily_run_job(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, max_hops: int = DEFAULT_MAX_HOPS) -> DataFrame:
    inp = Inputs(spark, folder)
    store = inp.seeded_store("daily")
    run.daily_run(store, inp.posts(), inp.transport(), midnight_after(day), day, max_hops)
    return store.lookup()


def first_run_job(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, max_hops: int = DEFAULT_MAX_HOPS) -> DataFrame:
    inp = Inputs(spark, folder)
    store = inp.new_store("first")
    run.daily_run(store, inp.posts(), inp.transport(), midnight_after(day), day, max_hops)
    return store.log()


def rerun_day_job(spark: SparkSession, folder: str, day: str = "2026-03-04", write_mode: str = "replace") -> DataFrame:
    inp = Inputs(spark, folder)
    store = inp.seeded_store("rerun")
    for _ in range(2):
        run.daily_run(store, inp.posts(), inp.transport(), midnight_after(day), day, write_mode=write_mode)
    stored = store.links().where(F.col("creation_date") == day)
    numbered = L.number_rows(stored, L.link_order())
    return numbered.select(*schemas.LINK_COLUMNS, "n")


def resume_after_crash_job(spark: SparkSession, folder: str, crashed: str = DEFAULT_DAY, next_day: str = "2026-03-03") -> DataFrame:
    """Pending URLs of the day after a run that stopped before publishing."""
    inp = Inputs(spark, folder)
    store = inp.seeded_store("crash")
    posts, transport = inp.posts(), inp.transport()
    run.write_day_links(store, posts, crashed)
    run.expand_day(store, crashed, transport, midnight_after(crashed), work_dir(spark, "crashed"), DEFAULT_MAX_HOPS)
    # The restart: the log is ahead of the published lookup.
    run.recover(store)
    run.write_day_links(store, posts, next_day)
    pending, _ = run.stage_pending(store, next_day, work_dir(spark, "restart"))
    return pending


def resume_interrupted_expansion_job(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Requests of a daily run whose first attempt stopped once every pending link was asked."""
    inp = Inputs(spark, folder)
    store, posts, work = inp.seeded_store("interrupted"), inp.posts(), work_dir(spark, "interrupted-run")
    web = RecordedWeb(responses=inp.responses())
    run.write_day_links(store, posts, day)
    pending, _ = run.stage_pending(store, day, work)
    answers_for(pending.withColumnRenamed("url", "cur"), web, f"{work}/expand")
    # The second attempt knows the work folder of the first.
    run.daily_run(store, posts, web, midnight_after(day), day, work=work)
    return request_record(spark, f"{work}/expand")


def backfill_links_job(spark: SparkSession, folder: str, first: str = RAW_FIRST_DAY, last: str = RAW_LAST_DAY) -> DataFrame:
    inp = Inputs(spark, folder)
    store = inp.new_store("backfill")
    run.backfill_links(store, inp.posts_raw(), first, last)
    return store.links().where(F.col("creation_date").between(first, last)).select(*schemas.LINK_COLUMNS)


def run_all_days_job(spark: SparkSession, folder: str, first: str = STREAM_FIRST_DAY, last: str = STREAM_LAST_DAY) -> DataFrame:
    inp = Inputs(spark, folder)
    store = inp.seeded_store("all-days")
    run.run_days(store, inp.posts(), inp.transport(), run.day_range(first, last))
    return store.lookup()


def run_scheduled_requests(
    store: LinkStore, requests: DataFrame, posts: DataFrame, posts_raw: DataFrame, transport
) -> list[tuple]:
    """Carry out the requests in start order; one summary tuple per request.

    The requests are the control plane: their count is what the scheduler
    received, so they are collected and carried out as one series.
    """
    checked = validate_run_days(requests).join(requests, "run_id")
    plan = checked.select(
        "run_id", "kind", "valid", F.date_format("first_date", "yyyy-MM-dd").alias("first"),
        F.date_format("last_date", "yyyy-MM-dd").alias("last"), F.unix_micros("run_ts").alias("ts"), "write_mode",
    ).orderBy("ts", "run_id").collect()
    starts = [datetime.fromtimestamp(req["ts"] / 1_000_000, timezone.utc) for req in plan]
    if starts:
        run.recover(store, starts[0])
    with run.RunSeries(store, transport) as series:

        def write_links(req, run_ts: datetime):
            if not req["valid"]:
                return None
            if req["kind"] == "daily":
                return series.write_links(posts, req["first"], run_ts, req["write_mode"])
            return series.backfill(posts_raw, req["first"], req["last"], req["write_mode"])

        out = []
        for req, run_ts, links in zip(plan, starts, list(map(write_links, plan, starts))):
            if not req["valid"]:
                out.append((req["run_id"], False, None, None, None))
            elif req["kind"] == "daily":
                s = series.expand(req["first"], run_ts, links)
                out.append((req["run_id"], True, s.creation_date, s.link_count, s.batch_label))
            else:
                out.append((req["run_id"], True, req["first"], None, None))
        return out


def run_scheduled_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    store = inp.seeded_store("scheduled")
    rows = run_scheduled_requests(store, inp.run_requests(), inp.posts(), inp.posts_raw(), inp.transport())
    return spark.createDataFrame(
        rows, "run_id bigint, accepted boolean, creation_date string, link_count bigint, batch_label string"
    )


# ---------------------------------------------------------- stored link table
def register_link_partitions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Register a stored link table twice and count each discovered day."""
    inp = Inputs(spark, folder)
    writer = inp.new_store("stored")
    writer.seed(inp.link_history(), None, K.build_lookup)
    reader = LinkStore(spark, writer.root)
    reader.links_table = f"{reader.name}_registered"
    reader.register_links()
    reader.register_links()
    return reader.links().groupBy("creation_date").agg(F.count(F.lit(1)).alias("row_count"))


def export_link_table_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    path = f"{work_dir(spark, 'links-csv')}/links"
    csv_layout.write_links_csv(inp.link_history(), path)
    return csv_layout.read_links_csv(spark, path)


def export_log_csv_job(spark: SparkSession, folder: str, batches: int = 2) -> DataFrame:
    """Append the log as several batches plus an empty one, then read it back."""
    inp = Inputs(spark, folder)
    path = f"{work_dir(spark, 'log-csv')}/validated_url_raw"
    log = inp.expansion_log().withColumn("_b", F.pmod(F.xxhash64(*schemas.LOG_COLUMNS), F.lit(batches)))
    for b in range(batches):
        csv_layout.append_log_csv(log.where(F.col("_b") == b).drop("_b"), path)
    csv_layout.append_log_csv(log.where(F.lit(False)).drop("_b"), path)
    return csv_layout.read_log_csv(spark, path)


def compact_link_table_job(spark: SparkSession, folder: str, max_files: int = 1) -> DataFrame:
    inp = Inputs(spark, folder)
    store = inp.new_store("compact")
    store.seed(inp.link_history().repartition(4), None, K.build_lookup)
    store.compact(max_files)
    return store.links().select(*schemas.LINK_COLUMNS)


def duplicate_days(links: DataFrame) -> DataFrame:
    """Days whose every distinct row is stored an even number of times."""
    counted = links.groupBy(*schemas.LINK_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    per_day = counted.groupBy("creation_date").agg(
        F.sum("_c").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min(F.col("_c") % 2 == 0).alias("_even"),
    )
    return per_day.where(F.col("_even")).select(
        "creation_date", "row_count", "distinct_rows", (F.col("row_count") / 2).cast("long").alias("kept_rows")
    )


def halve_days(links: DataFrame, days: DataFrame) -> DataFrame:
    """Rows of the given days with one copy of each pair removed."""
    counted = (
        links.join(F.broadcast(days.select("creation_date")), "creation_date", "left_semi")
        .groupBy(*schemas.LINK_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    return counted.select(*schemas.LINK_COLUMNS, F.explode(F.sequence(F.lit(1), (F.col("_c") / 2).cast("int"))).alias("_k")).drop("_k")


def rerun_duplicate_days_job(spark: SparkSession, folder: str) -> DataFrame:
    """Flag twice-written days and rewrite them with one copy."""
    inp = Inputs(spark, folder)
    store = inp.new_store("dedupe-days")
    store.seed(inp.link_history(), None, K.build_lookup)
    flagged_path = f"{work_dir(spark, 'flagged')}/days"
    duplicate_days(store.links()).write.parquet(flagged_path)
    flagged = spark.read.schema("creation_date string, row_count bigint, distinct_rows bigint, kept_rows bigint").parquet(
        flagged_path
    )
    days = [r["creation_date"] for r in flagged.select("creation_date").collect()]
    if days:
        halved_path = f"{work_dir(spark, 'halved')}/links"
        halve_days(store.links(), flagged).write.parquet(halved_path)
        store.write_days(T.read_links(spark, halved_path), days)
    return flagged


# ----------------------------------------------------------- reference SQL
# DuckDB statements over the input tables registered as views under their
# names. Tests compare the jobs above with them.

LINKS_OF_ALL_DAYS_SQL = """
SELECT p.id_str AS tweet_id, p."user".id_str AS user_id, e.expanded_url AS url, p.creation_date
FROM posts p, unnest(p.entities.urls) AS t(e)
WHERE NOT starts_with(e.display_url, 'twitter.com/')
"""

EXTRACT_LINKS_SQL = f"""
SELECT * FROM ({LINKS_OF_ALL_DAYS_SQL}) WHERE creation_date = '2026-03-02'
"""

UNNEST_LINKS_SQL = """
SELECT tweet_id, user_id, creation_date, CAST(i AS INTEGER) AS i, e.expanded_url AS expanded_url,
       e.display_url AS display_url
FROM (
  SELECT p.id_str AS tweet_id, p."user".id_str AS user_id, p.creation_date,
         unnest(range(len(p.entities.urls))) AS i, unnest(p.entities.urls) AS e
  FROM posts p
)
"""

SORT_LINKS_SQL = f"""
SELECT row_number() OVER (ORDER BY tweet_id ASC NULLS LAST, user_id ASC NULLS LAST, url ASC NULLS LAST) AS n,
       tweet_id, user_id, url
FROM ({EXTRACT_LINKS_SQL})
"""

KNOWN_URLS_SQL = "SELECT DISTINCT url FROM expansion_log WHERE url IS NOT NULL"

PENDING_URLS_SQL = f"""
SELECT DISTINCT url FROM ({EXTRACT_LINKS_SQL})
WHERE url IS NOT NULL AND url <> '' AND url NOT IN ({KNOWN_URLS_SQL})
"""

COUNT_PENDING_URLS_SQL = f"SELECT count(*) AS link_count FROM ({PENDING_URLS_SQL})"

PENDING_FROM_STORED_LINKS_SQL = f"""
SELECT DISTINCT url FROM link_history
WHERE creation_date = '2026-01-05' AND url IS NOT NULL AND url <> '' AND url NOT IN ({KNOWN_URLS_SQL})
"""

OBSERVATION_ORDER_SQL = (
    "created_at ASC NULLS LAST, validated_url ASC NULLS LAST, status_code ASC NULLS LAST, "
    "content_type ASC NULLS LAST, content_length ASC NULLS LAST"
)

NUMBER_OBSERVATIONS_SQL = f"""
SELECT url, validated_url, status_code, content_type, content_length, created_at,
       CAST(row_number() OVER (PARTITION BY url ORDER BY {OBSERVATION_ORDER_SQL}) AS INTEGER) AS seqnum
FROM expansion_log
"""

BUILD_LOOKUP_SQL = f"""
SELECT url, validated_url, status_code, content_type, content_length, created_at
FROM ({NUMBER_OBSERVATIONS_SQL}) WHERE seqnum = 1 AND url IS NOT NULL
"""

LOG_DUPLICATE_ROWS_SQL = """
SELECT url, validated_url, status_code, content_type, content_length, created_at, count(*) AS copies
FROM expansion_log GROUP BY ALL HAVING count(*) >= 2
"""

LOOKUP_DRIFT_SQL = f"""
WITH n AS ({NUMBER_OBSERVATIONS_SQL}),
f AS (SELECT * FROM n WHERE seqnum = 1 AND url IS NOT NULL),
l AS (SELECT url, validated_url, status_code, created_at,
             row_number() OVER (PARTITION BY url ORDER BY seqnum DESC) AS r
      FROM n WHERE created_at IS NOT NULL AND url IS NOT NULL)
SELECT f.url, f.validated_url AS first_validated_url, f.status_code AS first_status,
       l.validated_url AS last_validated_url, l.status_code AS last_status, l.created_at AS last_created_at
FROM f JOIN l ON f.url = l.url AND l.r = 1
WHERE f.validated_url IS DISTINCT FROM l.validated_url OR f.status_code IS DISTINCT FROM l.status_code
"""

DEFAULT_DAY_SQL = """
SELECT run_id, creation_date, creation_date = yesterday AS is_yesterday FROM (
  SELECT run_id, coalesce(first_day, strftime(CAST(timezone('UTC', run_ts) AS DATE) - 1, '%Y-%m-%d')) AS creation_date,
         strftime(CAST(timezone('UTC', run_ts) AS DATE) - 1, '%Y-%m-%d') AS yesterday
  FROM run_requests WHERE kind = 'daily'
)
"""

VALIDATE_RUN_DAYS_SQL = """
WITH r AS (
  SELECT run_id, kind, run_ts,
    CASE WHEN regexp_full_match(first_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(first_day, '%Y-%m-%d') AS DATE) END AS f,
    CASE WHEN regexp_full_match(last_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(last_day, '%Y-%m-%d') AS DATE) END AS l,
    first_day
  FROM run_requests
), s AS (
  SELECT run_id, kind, l,
    CASE WHEN kind = 'daily' AND first_day IS NULL THEN CAST(timezone('UTC', run_ts) AS DATE) - 1 ELSE f END AS f
  FROM r
), c AS (
  SELECT run_id, f, CASE WHEN kind = 'backfill' THEN l END AS l,
    CASE WHEN f IS NULL THEN 'bad_first_day'
         WHEN kind = 'backfill' AND l IS NULL THEN 'bad_last_day'
         WHEN kind = 'backfill' AND l < f THEN 'reversed_range'
         WHEN kind IS NULL OR kind NOT IN ('daily', 'backfill') THEN 'bad_kind' END AS reason
  FROM s
)
SELECT run_id, reason IS NULL AS valid, CASE WHEN reason IS NULL THEN f END AS first_date,
       CASE WHEN reason IS NULL THEN l END AS last_date, reason
FROM c
"""

LABEL_BATCH_SQL = f"""
WITH v AS ({VALIDATE_RUN_DAYS_SQL}),
d AS (
  SELECT r.run_id, r.run_ts,
         coalesce(r.first_day, strftime(CAST(timezone('UTC', r.run_ts) AS DATE) - 1, '%Y-%m-%d')) AS creation_date,
         strftime(CAST(timezone('UTC', r.run_ts) AS DATE) - 1, '%Y-%m-%d') AS yesterday
  FROM run_requests r JOIN v ON r.run_id = v.run_id AND v.valid WHERE r.kind = 'daily'
),
links AS ({LINKS_OF_ALL_DAYS_SQL}),
p AS (
  SELECT creation_date, count(DISTINCT url) AS n FROM links
  WHERE url IS NOT NULL AND url <> '' AND url NOT IN ({KNOWN_URLS_SQL}) GROUP BY creation_date
)
SELECT d.run_id, d.creation_date, coalesce(p.n, 0) AS link_count,
       CASE WHEN d.creation_date = d.yesterday
            THEN strftime(timezone('UTC', d.run_ts), '%Y-%m-%d-%H-%M-%S') || '-' || CAST(coalesce(p.n, 0) AS VARCHAR)
            ELSE d.creation_date || '-23-59-59-' || CAST(coalesce(p.n, 0) AS VARCHAR) END AS batch_label
FROM d LEFT JOIN p ON d.creation_date = p.creation_date
"""

BACKFILL_LINKS_SQL = """
SELECT p.id_str AS tweet_id, p."user".id_str AS user_id, e.expanded_url AS url, p.creation_date
FROM posts_raw p, unnest(p.entities.urls) AS t(e)
WHERE NOT starts_with(e.display_url, 'twitter.com/') AND p.creation_date BETWEEN '2026-01-25' AND '2026-02-28'
"""

REGISTER_LINK_PARTITIONS_SQL = "SELECT creation_date, count(*) AS row_count FROM link_history GROUP BY creation_date"

EXPORT_LINK_TABLE_CSV_SQL = "SELECT tweet_id, user_id, nullif(url, '') AS url, creation_date FROM link_history"

EXPORT_LOG_CSV_SQL = """
SELECT nullif(url, '') AS url, nullif(validated_url, '') AS validated_url, status_code,
       nullif(content_type, '') AS content_type, content_length, created_at FROM expansion_log
"""

COMPACT_LINK_TABLE_SQL = "SELECT tweet_id, user_id, url, creation_date FROM link_history"

RERUN_DUPLICATE_DAYS_SQL = """
WITH c AS (SELECT creation_date, tweet_id, user_id, url, count(*) AS n FROM link_history GROUP BY ALL)
SELECT creation_date, sum(n) AS row_count, count(*) AS distinct_rows, sum(n) // 2 AS kept_rows
FROM c GROUP BY creation_date HAVING bool_and(n % 2 = 0)
"""

# RFC 3986 resolution of a Location header against the requested URL, for
# the forms recorded in the responses (absolute, //host/path, /path, path).
RESOLVED_RESPONSES_SQL = """
SELECT url, status_code, content_type, content_length,
  CASE
    WHEN location IS NULL OR location = '' THEN NULL
    WHEN regexp_matches(location, '^[A-Za-z][A-Za-z0-9+.\\-]*:') THEN location
    WHEN starts_with(location, '//') THEN regexp_extract(url, '^([^:/?#]+):', 1) || ':' || location
    WHEN starts_with(location, '/') THEN regexp_extract(url, '^([^:/?#]+://[^/?#]*)', 1) || location
    WHEN starts_with(location, '?') THEN regexp_extract(url, '^([^?#]*)', 1) || location
    WHEN starts_with(location, '#') THEN regexp_extract(url, '^([^#]*)', 1) || location
    WHEN regexp_extract(url, '^[^:/?#]+://[^/?#]*([^?#]*)', 1) = ''
      THEN regexp_extract(url, '^([^:/?#]+://[^/?#]*)', 1) || '/' || location
    ELSE regexp_extract(url, '^([^:/?#]+://[^/?#]*[^?#]*/)', 1) || location
  END AS location
FROM http_responses
"""

PROBE_URLS_SQL = f"""
WITH asked AS (SELECT DISTINCT url FROM ({EXTRACT_LINKS_SQL}) WHERE url IS NOT NULL AND url <> ''),
r AS ({RESOLVED_RESPONSES_SQL})
SELECT a.url, r.status_code, r.location, r.content_type, r.content_length
FROM asked a LEFT JOIN r ON a.url = r.url AND lower(regexp_extract(a.url, '^([^:/?#]+):', 1)) IN ('http', 'https')
"""


def chains_sql(starts_sql: str, max_hops: int = DEFAULT_MAX_HOPS) -> str:
    """Recursive DuckDB walk of every start's chain; ``starts_sql`` gives
    ``url, created_at``. Returns the log records of the chains."""
    return f"""
WITH RECURSIVE r AS ({RESOLVED_RESPONSES_SQL}),
s AS ({starts_sql}),
walk(start, cur, stamp, depth, visited, hops) AS (
  SELECT url, url, created_at, 0, [url], CAST([] AS STRUCT(url VARCHAR, status_code INTEGER,
         content_type VARCHAR, content_length BIGINT)[]) FROM s
  UNION ALL
  SELECT w.start, r.location, w.stamp, w.depth + 1, list_append(w.visited, r.location),
         list_append(w.hops, {{'url': r.url, 'status_code': r.status_code, 'content_type': r.content_type,
                              'content_length': r.content_length}})
  FROM walk w JOIN r ON w.cur = r.url
  WHERE r.status_code IN (301, 302, 303, 307, 308) AND r.location IS NOT NULL
    AND NOT list_contains(w.visited, r.location) AND w.depth < {max_hops}
),
ends AS (
  SELECT w.start, w.stamp, w.cur, w.hops, r.url AS answered, r.status_code, r.location, r.content_type, r.content_length
  FROM walk w LEFT JOIN r ON w.cur = r.url
),
done AS (
  SELECT * FROM ends
  WHERE answered IS NOT NULL AND NOT (status_code IN (301, 302, 303, 307, 308) AND location IS NOT NULL)
),
ok AS (
  SELECT start, stamp, cur AS dest,
         list_append(hops, {{'url': cur, 'status_code': status_code, 'content_type': content_type,
                             'content_length': content_length}}) AS hops
  FROM done
)
SELECT h.url, ok.dest AS validated_url, h.status_code, h.content_type, h.content_length, ok.stamp AS created_at
FROM ok, unnest(ok.hops) AS t(h)
UNION ALL
SELECT s.url, NULL, r.status_code, r.content_type, r.content_length, s.created_at
FROM s LEFT JOIN r ON s.url = r.url
WHERE s.url NOT IN (SELECT start FROM ok)
"""


EXPAND_URLS_SQL = chains_sql(
    f"SELECT url, TIMESTAMPTZ '2026-03-03 00:00:00+00' AS created_at FROM ({PENDING_URLS_SQL})"
)

# Every address that the run of 2026-03-02 has to ask, over both of its attempts.
RESUME_INTERRUPTED_EXPANSION_SQL = f"""
WITH RECURSIVE r AS ({RESOLVED_RESPONSES_SQL}),
needed(url, depth) AS (
  SELECT url, 0 FROM ({PENDING_URLS_SQL})
  UNION
  SELECT r.location, n.depth + 1 FROM needed n JOIN r ON n.url = r.url
  WHERE r.status_code IN (301, 302, 303, 307, 308) AND r.location IS NOT NULL AND n.depth < {DEFAULT_MAX_HOPS}
),
asked AS (SELECT DISTINCT url, lower(regexp_extract(url, '^([^:/?#]+):', 1)) IN ('http', 'https') AS web FROM needed)
SELECT a.url, CAST(a.web AS BIGINT) AS requests, r.status_code FROM asked a LEFT JOIN r ON a.web AND a.url = r.url
"""

HOPS_TO_DESTINATION_SQL = f"""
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
  SELECT w.start, w.cur, w.depth FROM walk w JOIN r ON w.cur = r.url
  WHERE NOT (r.status_code IN (301, 302, 303, 307, 308) AND r.location IS NOT NULL)
)
SELECT h.url, CAST(e.depth AS INTEGER) AS hops, e.cur AS destination
FROM http_responses h LEFT JOIN ends e ON h.url = e.start
"""

REDIRECT_CHAIN_LENGTHS_SQL = f"""
WITH per_url AS (SELECT url, count(*) AS shares FROM ({LINKS_OF_ALL_DAYS_SQL}) WHERE url <> '' GROUP BY 1),
hops AS ({HOPS_TO_DESTINATION_SQL})
SELECT h.hops, count(*) AS urls, sum(p.shares) AS shares FROM per_url p LEFT JOIN hops h ON h.url = p.url GROUP BY 1
"""

LOOKUP_COLUMNS_SQL = "url, validated_url, status_code, content_type, content_length, created_at"


def first_observations_sql(log_sql: str) -> str:
    """The lookup of a log given as SQL: each url's earliest row, NULL urls left out."""
    return f"""
SELECT {LOOKUP_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY {OBSERVATION_ORDER_SQL}) AS k FROM ({log_sql})
) WHERE k = 1 AND url IS NOT NULL
"""


# Log after one daily run of 2026-03-02: the stored log plus that day's batch.
DAILY_RUN_SQL = first_observations_sql(
    f"SELECT {LOOKUP_COLUMNS_SQL} FROM expansion_log UNION ALL SELECT * FROM ({EXPAND_URLS_SQL})"
)

MERGE_BATCH_INTO_LOOKUP_SQL = DAILY_RUN_SQL

FIRST_RUN_SQL = chains_sql(
    "SELECT DISTINCT url, TIMESTAMPTZ '2026-03-03 00:00:00+00' AS created_at "
    f"FROM ({EXTRACT_LINKS_SQL}) WHERE url <> ''"
)

# Every url first posted in the stream and unknown to the stored log, stamped
# with the run start of the day it was first posted.
REPLAYED_STARTS_SQL = f"""
SELECT url, CAST(CAST(min(creation_date) AS DATE) + INTERVAL 1 DAY AS TIMESTAMPTZ) AS created_at
FROM ({LINKS_OF_ALL_DAYS_SQL})
WHERE url <> '' AND url NOT IN (SELECT url FROM expansion_log WHERE url IS NOT NULL)
GROUP BY url
"""

RUN_ALL_DAYS_SQL = first_observations_sql(
    f"SELECT {LOOKUP_COLUMNS_SQL} FROM expansion_log UNION ALL SELECT * FROM ({chains_sql(REPLAYED_STARTS_SQL)})"
)

RESUME_AFTER_CRASH_SQL = f"""
SELECT DISTINCT url FROM ({LINKS_OF_ALL_DAYS_SQL})
WHERE creation_date = '2026-03-03' AND url <> ''
  AND url NOT IN (SELECT url FROM expansion_log WHERE url IS NOT NULL)
  AND url NOT IN (SELECT url FROM ({EXPAND_URLS_SQL}))
"""

RERUN_DAY_SQL = f"""
SELECT tweet_id, user_id, url, creation_date,
       row_number() OVER (ORDER BY tweet_id ASC NULLS LAST, user_id ASC NULLS LAST, url ASC NULLS LAST) AS n
FROM ({LINKS_OF_ALL_DAYS_SQL}) WHERE creation_date = '2026-03-04'
"""

# Connected components by reachability: the graph's components are small
# (a short link, its hops and its destination), so listing reachable pairs
# states the result directly.
REDIRECT_COMPONENTS_SQL = f"""
WITH RECURSIVE r AS ({RESOLVED_RESPONSES_SQL}),
e AS (SELECT url AS src, location AS dst FROM r WHERE status_code IN (301, 302, 303, 307, 308) AND location IS NOT NULL),
und AS (SELECT src, dst FROM e UNION SELECT dst, src FROM e),
nodes AS (SELECT url AS node FROM http_responses UNION SELECT dst FROM e),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT x.node, und.dst FROM reach x JOIN und ON x.other = und.src
),
comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT node, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""
