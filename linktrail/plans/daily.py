"""The daily job and its variants.

One daily run is three writes, each a plan Catalyst optimises:

1. the day's links replace (or are appended to) the day's partition;
2. the day's never-expanded URLs are expanded and appended to the log as one
   batch;
3. the lookup is rebuilt from the whole log (or the batch merged into it)
   and published as a new version.

Only the run summary (day, pending count, batch label) reaches the driver.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linktrail import schemas
from linktrail.functions.days import BACKDATED_SUFFIX, run_start
from linktrail.operators.expand import DEFAULT_MAX_HOPS, expand_urls, not_met_before
from linktrail.operators.links import extract_links
from linktrail.operators.lookup import build_lookup, lookup_after_each, merge_into_lookup, pending_urls
from linktrail.session import work_dir
from linktrail.sources.snapshots import Snapshot
from linktrail.sources.store import LinkStore

_DAY = re.compile(r"^\d{4}-\d{2}-\d{2}$")
WRITE_MODES = ("replace", "append")
REFRESH_MODES = ("rebuild", "merge")


@dataclass(frozen=True)
class RunSummary:
    creation_date: str
    link_count: int
    batch_label: str


def check_day(day: str) -> date:
    """The date named by an exact ``YYYY-MM-DD`` string; ValueError otherwise."""
    if not isinstance(day, str) or not _DAY.match(day):
        raise ValueError(f"not a YYYY-MM-DD day: {day!r}")
    return date.fromisoformat(day)


def utc(ts: datetime) -> datetime:
    """A timezone-aware UTC datetime (naive input is taken as UTC)."""
    return ts.replace(tzinfo=timezone.utc) if ts.tzinfo is None else ts.astimezone(timezone.utc)


def yesterday_of(run_ts: datetime) -> str:
    return (utc(run_ts).date() - timedelta(days=1)).isoformat()


def label_for(day: str, run_ts: datetime, link_count: int) -> str:
    """Batch label: run time for a run of yesterday, else the day at 23:59:59."""
    if day == yesterday_of(run_ts):
        return f"{utc(run_ts).strftime('%Y-%m-%d-%H-%M-%S')}-{link_count}"
    return f"{day}{BACKDATED_SUFFIX}{link_count}"


def day_range(first: str, last: str) -> list[str]:
    """Every day from ``first`` to ``last``, both included."""
    a, b = check_day(first), check_day(last)
    return [(a + timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]


def recover(store: LinkStore, moment: datetime | None = None) -> bool:
    """Rebuild the lookup if a run stopped after its log append."""
    if store.log_ahead_of_lookup():
        store.publish_lookup(build_lookup(store.log()), max(store.log_batches()), moment)
        return True
    return False


def write_day_links(
    store: LinkStore, posts: DataFrame, day: str, write_mode: str = "replace", moment: datetime | None = None
) -> Snapshot:
    return store.write_day(extract_links(posts, day), day, write_mode, moment)


def stage_pending(store: LinkStore, day: str, work: str, written: Snapshot | None = None) -> tuple[DataFrame, int]:
    """The day's pending URLs, read from the stored links, written once.

    ``written`` is the link table after the run's own write, the newest one by default.
    What the log has beyond the published lookup is known as well.

    Writing them cuts the plan: the count and the expansion read the same
    files instead of computing the anti join twice.
    """
    spark = store.spark
    version = store.lookup_snapshots.current()
    pending = pending_urls(store.day_links(day, written), store.lookup(version) if version else None)
    covered = version.info["batch"] if version else -1
    if any(n > covered for n in store.log_batches()):
        pending = pending_urls(pending, store.log(after=covered))
    seen = Observation("pending")
    pending.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{work}/pending")
    count = int(seen.get.get("n") or 0)
    return spark.read.schema("url string").parquet(f"{work}/pending"), count


def expand_day(
    store: LinkStore, day: str, transport, run_ts: datetime, work: str, max_hops: int, written: Snapshot | None = None
) -> tuple[int, int]:
    """Expand the day's pending URLs and append them as one log batch."""
    pending, count = stage_pending(store, day, work, written)
    batch = expand_urls(pending, transport, utc(run_ts), f"{work}/expand", max_hops)
    number = store.append_log(batch)
    return count, number


def daily_run(
    store: LinkStore,
    posts: DataFrame,
    transport,
    run_ts: datetime,
    day: str | None = None,
    max_hops: int = DEFAULT_MAX_HOPS,
    write_mode: str | None = "replace",
    refresh: str = "rebuild",
    work: str | None = None,
) -> RunSummary:
    """Advance the link table, log and lookup by one day.

    ``work`` is the run's own folder, a new one by default. A run that stopped is
    finished by another one with the same folder, which asks the web only for what
    the first had not asked yet.

    ``refresh`` says how the lookup follows the new log batch: ``rebuild``
    recomputes it from the whole log; ``merge`` upserts only the batch into
    the published lookup, which gives the same rows and reads far less.
    """
    recover(store, run_ts)
    with RunSeries(store, transport, max_hops, refresh) as series:
        day = day if day is not None else yesterday_of(run_ts)
        return series.expand(day, run_ts, series.write_links(posts, day, run_ts, write_mode), work)


class RunSeries:
    """Daily runs and backfills in order, with the same result as one after another.

    Only the expansions depend on one another: each must know what the earlier ones
    found, which their log batches tell. So all links are written in order beside them,
    and so are the lookups, each from the log up to its own batch. Leaving the series
    waits for both.
    """

    def __init__(self, store: LinkStore, transport, max_hops: int = DEFAULT_MAX_HOPS, refresh: str = "rebuild"):
        if refresh not in REFRESH_MODES:
            raise ValueError(f"unknown lookup refresh {refresh!r}")
        self.store, self.transport, self.max_hops, self.refresh = store, transport, max_hops, refresh
        self.links, self.lookups = ThreadPoolExecutor(1), ThreadPoolExecutor(1)
        self.written: list[Future] = []

    def __enter__(self) -> RunSeries:
        return self

    def __exit__(self, failed, *_) -> None:
        # After a failure, what has not begun stays undone, as if the runs had stopped there.
        self.links.shutdown(cancel_futures=bool(failed))
        self.lookups.shutdown()
        if not failed:
            for write in self.written:
                write.result()

    def _after_others(self, worker: ThreadPoolExecutor, write: Callable, *args) -> Future:
        self.written.append(worker.submit(write, *args))
        return self.written[-1]

    def write_links(self, posts: DataFrame, day: str, run_ts: datetime, write_mode: str | None = "replace") -> Future:
        """Write the links of a day's run, for ``expand``."""
        mode = write_mode or "replace"
        if mode not in WRITE_MODES:
            raise ValueError(f"unknown write mode {write_mode!r}")
        check_day(day)
        return self._after_others(self.links, write_day_links, self.store, posts, day, mode, run_ts)

    def backfill(self, posts: DataFrame, first: str, last: str, write_mode: str | None = "replace") -> Future:
        return self._after_others(self.links, backfill_links, self.store, posts, first, last, write_mode)

    def expand(self, day: str, run_ts: datetime, links: Future, work: str | None = None) -> RunSummary:
        """Expand what the run's ``links`` bring and publish the lookup after it."""
        work = work or work_dir(self.store.spark, f"run-{day}")
        count, number = expand_day(self.store, day, self.transport, run_ts, work, self.max_hops, links.result())
        self._after_others(self.lookups, publish_after_batch, self.store, number, self.refresh, run_ts)
        return RunSummary(day, count, label_for(day, run_ts, count))


def publish_after_batch(
    store: LinkStore, number: int, refresh: str = "rebuild", moment: datetime | None = None
) -> None:
    """Publish the lookup that covers log batch ``number``.

    With ``merge`` the current lookup, which covers every earlier batch
    (``recover`` saw to that), takes in only the new batch's URLs, and only their
    buckets are written again; the whole log is read only when there is no lookup yet.
    """
    if refresh not in REFRESH_MODES:
        raise ValueError(f"unknown lookup refresh {refresh!r}")
    if store.lookup_version() is None or refresh == "rebuild":
        store.publish_lookup(build_lookup(store.log(upto=number)), number, moment)
    else:
        store.merge_lookup(store.batch(number), merge_into_lookup, number, moment)


def backfill_links(store: LinkStore, posts: DataFrame, first: str, last: str, write_mode: str | None = "replace") -> list[str]:
    """Build the link table for ``first`` to ``last`` in one partitioned write.

    Nothing is expanded; the log and lookup are untouched. Days of the range
    without links end with an empty partition. Returns the days written.
    """
    days = day_range(first, last)
    if not days:
        raise ValueError(f"last day {last} precedes first day {first}")
    links = extract_links(posts, first=first, last=last)
    store.write_days(links, days, write_mode or "replace")
    store.register_links()
    return days


def run_days(
    store: LinkStore,
    posts: DataFrame,
    transport,
    days: list[str],
    max_hops: int = DEFAULT_MAX_HOPS,
    refresh: str = "rebuild",
) -> list[RunSummary]:
    """Run the daily job for each day in order, each at the next midnight.

    With recorded answers, all days are caught up with at once.
    """
    starts = {d: datetime.combine(check_day(d) + timedelta(days=1), datetime.min.time(), timezone.utc) for d in days}
    if days:
        recover(store, starts[days[0]])
    in_order = days == sorted(set(days))
    if len(days) > 1 and in_order and not transport.live and store.lookup_version() is not None:
        return catch_up(store, posts, transport, starts, max_hops, refresh)
    with RunSeries(store, transport, max_hops, refresh) as series:
        links = [series.write_links(posts, d, starts[d]) for d in days]
        return [series.expand(d, starts[d], written) for d, written in zip(days, links)]


def catch_up(
    store: LinkStore, posts: DataFrame, transport, starts: dict[str, datetime], max_hops: int, refresh: str
) -> list[RunSummary]:
    """Daily runs for past days, in order, with one write for each step instead of one for each day.

    ``starts`` has the time of each day's run. Links, log batches and lookups end as if
    the days had been run one by one, and each day's state can be read as well.
    """
    if refresh not in REFRESH_MODES:
        raise ValueError(f"unknown lookup refresh {refresh!r}")
    spark, work, days = store.spark, work_dir(store.spark, "catch-up"), list(starts)
    store.write_each_day(extract_links(posts, first=days[0], last=days[-1]), starts)
    links = store.link_snapshots.read(store.link_snapshots.current(), days).where("url <> ''")
    posted = links.groupBy("url").agg(run_start(F.min("creation_date")).alias("created_at"))
    known = store.lookup().select("url").where("url IS NOT NULL")
    posted.join(known, "url", "left_anti").write.parquet(f"{work}/unknown")
    unknown = spark.read.schema("url string, created_at timestamp").parquet(f"{work}/unknown")
    not_met_before(unknown, transport, work, max_hops).write.parquet(f"{work}/pending")
    pending = spark.read.schema(unknown.schema).parquet(f"{work}/pending")
    # One row for each day.
    counted = pending.groupBy(F.unix_seconds("created_at")).count().collect()
    counts = {datetime.fromtimestamp(second, timezone.utc): n for second, n in counted}

    first = store.next_batch()
    moments = {first + i: starts[day] for i, day in enumerate(days)}
    number = F.create_map(*(F.lit(x).cast("long") for n, moment in moments.items() for x in (int(moment.timestamp()), n)))
    records = expand_urls(pending, transport, None, f"{work}/expand", max_hops)
    records.withColumn("batch", number[F.unix_seconds("created_at")].cast("int")).write.parquet(f"{work}/records")
    batches = spark.read.schema(T.StructType([*schemas.LOG.fields, T.StructField("batch", T.IntegerType())])).parquet(f"{work}/records")
    store.append_log_series(batches, list(moments))
    store.publish_lookup_series(batches, moments, lookup_after_each, refresh == "rebuild")
    return [RunSummary(d, n := counts.get(starts[d], 0), label_for(d, starts[d], n)) for d in days]


def summaries_frame(spark: SparkSession, rows: list[RunSummary]) -> DataFrame:
    return spark.createDataFrame([(r.creation_date, r.link_count, r.batch_label) for r in rows], schemas.RUN_SUMMARY)
