"""Expand each never-seen link of the post stream once; keep the lookup current.

The lookup is the only state. It starts as the lookup of an existing log.
Per micro-batch the batch's distinct usable URLs that the lookup does not
know are expanded (the same distributed redirect walk as the daily job,
stamped with the batch's processing time), appended to the log as the
batch's own log batch, and the lookup is rebuilt from the log (or, with
``refresh="merge"``, the batch is upserted into it, which gives the same rows
and reads only the batch) and published once committed.

Micro-batch ``n`` writes log batch ``n + 1`` (batch 0 is the starting log),
so a replay after a failure finds its log batch already written and does not
expand again; it only publishes the lookup if that step had not finished.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from linktrail.operators.expand import DEFAULT_MAX_HOPS, expand_urls
from linktrail.operators.links import extract_links
from linktrail.operators.lookup import pending_urls
from linktrail.plans.daily import REFRESH_MODES, publish_after_batch
from linktrail.session import work_dir
from linktrail.sources.store import LinkStore


class LookupStream:
    """Advance a store's log and lookup from micro-batches of posts."""

    def __init__(self, store: LinkStore, transport, max_hops: int = DEFAULT_MAX_HOPS, refresh: str = "rebuild"):
        if refresh not in REFRESH_MODES:
            raise ValueError(f"unknown lookup refresh {refresh!r}")
        self.store = store
        self.transport = transport
        self.max_hops = max_hops
        self.refresh = refresh

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        number = batch_id + 1
        if number not in store.log_batches():
            now = datetime.now(timezone.utc)
            work = work_dir(store.spark, f"stream-expand-{number:06d}")
            pending = pending_urls(extract_links(batch), store.lookup())
            staged = f"{work}/pending"
            pending.write.parquet(staged)
            urls = store.spark.read.schema("url string").parquet(staged)
            expanded = expand_urls(urls, self.transport, now, f"{work}/expand", self.max_hops)
            store.append_log(expanded, number)
        version = store.lookup_version()
        if version is None or version < number:
            publish_after_batch(store, number, self.refresh)


def start_lookup_stream(
    posts: DataFrame,
    store: LinkStore,
    transport,
    checkpoint: str,
    max_hops: int = DEFAULT_MAX_HOPS,
    refresh: str = "rebuild",
) -> StreamingQuery:
    """Start the expansion stream over ``store``; returns the query."""
    stream = LookupStream(store, transport, max_hops, refresh)
    return (
        posts.writeStream.foreachBatch(stream.handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
