"""Earlier states of the stored tables: reading them again, and letting them go."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linktrail.operators import links as L
from linktrail.operators.lookup import build_lookup
from linktrail.plans.daily import day_range, run_days
from linktrail.plans.jobs import STREAM_FIRST_DAY, STREAM_LAST_DAY, Inputs, midnight_after
from linktrail.plans.reports import days_to_rerun, missed_late_links
from linktrail.sources.store import LinkStore

LONG_AGO = datetime(1970, 1, 1, tzinfo=timezone.utc)


def link_table_as_of_job(
    spark: SparkSession,
    folder: str,
    moment: datetime = datetime(2026, 4, 1, tzinfo=timezone.utc),
    late_run: datetime = datetime(2026, 4, 5, tzinfo=timezone.utc),
) -> DataFrame:
    """The link table as it stood at ``moment``, read after a month of daily runs and a rerun of late days.

    Each day's run stores what had arrived by the next midnight. ``late_run`` is when
    the days with late posts were stored again in full.
    """
    inp = Inputs(spark, folder)
    store, posts = inp.new_store("as-of"), inp.posts()
    store.seed(inp.link_history(), None, None, LONG_AGO)
    for day in day_range(STREAM_FIRST_DAY, STREAM_LAST_DAY):
        run_ts = midnight_after(day)
        store.write_day(L.extract_links(posts.where(F.col("received_at") < F.lit(run_ts)), day), day, moment=run_ts)
    late = sorted(r["creation_date"] for r in days_to_rerun(missed_late_links(posts)).collect())
    if late:
        store.write_days(L.extract_links(posts, first=late[0], last=late[-1]), late, moment=late_run)
    return store.links_as_of(moment)


def lookup_versions(store: LinkStore) -> DataFrame:
    """``published_at, urls, failed, is_current`` of every stored version of the lookup."""
    versions = [store.lookup_snapshots.load(n) for n in store.lookup_snapshots.numbers()]

    def summary(version) -> DataFrame:
        return store.lookup_snapshots.read(version).agg(
            F.lit(version.committed_at).cast("timestamp").alias("published_at"),
            F.count("*").alias("urls"),
            F.count_if(F.col("validated_url").isNull()).alias("failed"),
            F.lit(version == versions[-1]).alias("is_current"),
        )

    return reduce(DataFrame.unionByName, map(summary, versions))


def expire_lookup_versions_job(spark: SparkSession, folder: str, keep: int = 7) -> DataFrame:
    """The versions of the lookup left after a month of daily runs, when only the newest ``keep`` stay."""
    inp = Inputs(spark, folder)
    store = inp.new_store("expire")
    store.seed(inp.link_history(), inp.expansion_log(), build_lookup, LONG_AGO)
    run_days(store, inp.posts(), inp.transport(), day_range(STREAM_FIRST_DAY, STREAM_LAST_DAY), refresh="merge")
    store.expire_lookups(keep)
    return lookup_versions(store)


# The default moment lies after the last daily run and before the rerun of late days.
LINK_TABLE_AS_OF_SQL = """
SELECT tweet_id, user_id, url, creation_date FROM link_history
UNION ALL
SELECT p.id_str, p."user".id_str, e.expanded_url, p.creation_date
FROM posts p, unnest(p.entities.urls) AS t(e)
WHERE NOT starts_with(e.display_url, 'twitter.com/')
  AND p.received_at < CAST(CAST(p.creation_date AS DATE) + INTERVAL 1 DAY AS TIMESTAMP)
"""
