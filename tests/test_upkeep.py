"""Killed writes, compaction, fixed names, late days, retries and link rot."""

from __future__ import annotations

from builders import log_frame, post, posts_frame, responses_frame, rows, ts
from linktrail.operators.expand import walk_urls
from linktrail.operators.lookup import build_lookup
from linktrail.operators.probe import HttpTransport, ResponseTable
from linktrail.plans.daily import daily_run
from linktrail.plans.reports import sample_links_for_audit
from linktrail.session import work_dir
from linktrail.sources import fs
from linktrail.sources.store import LinkStore

DAY = "2026-03-02"
LOG = [("http://a.example/", "http://a.example/", 200, "text/html", 1, ts("2026-02-01 00:00:00"))]
RESPONSES = [("http://b.example/", 301, "http://c.example/", None, None), ("http://c.example/", 200, None, "text/html", 2)]


def test_a_half_written_batch_and_lookup_do_not_block_the_next_run(spark):
    store = LinkStore(spark, work_dir(spark, "t-killed"))
    store.seed(None, log_frame(spark, LOG), build_lookup)
    # What killed writes leave: data without the commit marker.
    for path in (f"{store.log_path}/batch=000001", f"{store.lookup_path}/write=killed/bucket=0"):
        log_frame(spark, LOG * 3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    assert store.log().count() == 1 and store.lookup_version() == 0
    posts = posts_frame(spark, [post(1, DAY, "1", [("http://b.example/", "b.example")])])
    daily_run(store, posts, ResponseTable(responses_frame(spark, RESPONSES)), ts("2026-03-03 00:00:00"), DAY)
    assert store.log().count() == 3
    assert {r["url"] for r in store.lookup().collect()} == {"http://a.example/", "http://b.example/", "http://c.example/"}


def test_audit_sample_does_not_depend_on_partitions(spark):
    links = spark.range(4000).selectExpr("string(id % 1500) tweet_id", "'u' user_id", "nullif('x', 'x') url", "'2026-03-01' creation_date")
    one, many = sample_links_for_audit(links.repartition(1), 0.1), sample_links_for_audit(links.repartition(13), 0.1)
    assert rows(one) == rows(many)
    assert abs(one.count() - 400) <= 4 * (4000 * 0.1 * 0.9) ** 0.5


def test_a_live_walk_asks_each_address_once(spark):
    calls = spark.sparkContext.accumulator(0)

    def counted(url: str):
        # Made-up answers standing in for the web; no request leaves the process.
        calls.add(1)
        return None if "dead" in url else (301, "http://dead.example/", None, None) if url.endswith("/go") else (200, None, None, 1)

    urls = [(u,) for u in ("http://dead.example/", "http://x.example/go", "http://y.example/go", "http://z.example/")]
    pending = spark.createDataFrame(urls, "url string")
    got = walk_urls(pending, HttpTransport(fetch=counted, host_rate=1000.0), ts("2026-03-02 00:00:00"), work_dir(spark, "t-walk"))
    assert {r["url"]: r["validated_url"] for r in got.collect()} == {
        "http://dead.example/": None, "http://x.example/go": None, "http://y.example/go": None, "http://z.example/": "http://z.example/",
    }
    assert calls.value == 4
