"""Stream jobs over post files landing in a folder, stopped and restarted."""

from __future__ import annotations

import glob
import os
import shutil
from datetime import timedelta

import pytest
from builders import log_frame, post, posts_frame, responses_frame, rows, ts
from pyspark.sql import functions as F

from linktrail.operators.links import extract_links
from linktrail.operators.lookup import build_lookup
from linktrail.operators.probe import ResponseTable
from linktrail.sources.store import LinkStore
from linktrail.streaming.alerts import (
    SHARES,
    VIRAL_ALERTS,
    ViralLinks,
    read_alerts,
    read_viral_alerts,
    start_first_sharer_stream,
    start_viral_link_stream,
)
from linktrail.streaming.counts import start_daily_count_stream
from linktrail.streaming.expand import start_lookup_stream
from linktrail.streaming.links import read_link_table, start_link_stream
from linktrail.streaming.source import read_post_stream, run_until_caught_up

D1, D2 = "2026-03-02", "2026-03-03"
FILES = [
    [
        post(1, D1, "10", [("http://a.example/", "a.example"), ("http://a.example/", "a.example")], "2026-03-02 12:00:00"),
        post(2, D1, "11", [("http://b.example/", "b.example"), ("", "x")], "2026-03-02 13:00:00"),
        post(3, D1, "12", [("http://b.example/", "b.example")], "2026-03-02 13:00:00"),
    ],
    [
        post(4, D2, None, [("http://c.example/", "c.example"), ("http://twitter.com/z", "twitter.com/z")], "2026-03-03 12:00:00"),
        # Delivered a second time.
        post(1, D1, "10", [("http://a.example/", "a.example"), ("http://a.example/", "a.example")], "2026-03-03 12:30:00"),
    ],
    [
        # Two days late: still counted for its day.
        post(5, D1, "13", [("http://d.example/", "d.example")], "2026-03-04 23:59:59"),
        # Three days late: dropped by the daily counts.
        post(6, D1, "14", [("http://e.example/", "e.example")], "2026-03-05 00:00:00"),
        post(7, D2, "10", [("http://a.example/", "a.example")], "2026-03-05 01:00:00"),
    ],
]
ALL_POSTS = [p for f in FILES for p in f]


def land(spark, landing, n, scratch):
    """Drop file ``n`` of FILES into the landing folder, newer than the others."""
    out = os.path.join(scratch, f"file{n}")
    posts_frame(spark, FILES[n]).coalesce(1).write.parquet(out)
    target = os.path.join(landing, f"posts-{n:03d}.parquet")
    shutil.copy(glob.glob(os.path.join(out, "part-*.parquet"))[0], target)
    stamp = 1_700_000_000 + 60 * n
    os.utime(target, (stamp, stamp))


def run_stream(start, spark, landing):
    run_until_caught_up(start(read_post_stream(spark, landing)))


def test_link_stream_restart_loses_and_repeats_nothing(spark, tmp_path):
    landing, scratch = str(tmp_path / "landing"), str(tmp_path / "scratch")
    os.makedirs(landing)
    table, ckpt = str(tmp_path / "links"), str(tmp_path / "ckpt")
    land(spark, landing, 0, scratch)
    land(spark, landing, 1, scratch)
    run_stream(lambda s: start_link_stream(s, table, ckpt), spark, landing)
    # Restart over the same checkpoint: the two committed files are not read again.
    run_stream(lambda s: start_link_stream(s, table, ckpt), spark, landing)
    land(spark, landing, 2, scratch)
    run_stream(lambda s: start_link_stream(s, table, ckpt), spark, landing)
    want = rows(extract_links(posts_frame(spark, ALL_POSTS)))
    assert rows(read_link_table(spark, table)) == want


def test_first_sharer_alerts(spark, tmp_path):
    landing, scratch = str(tmp_path / "landing"), str(tmp_path / "scratch")
    os.makedirs(landing)
    alerts, ckpt = str(tmp_path / "alerts"), str(tmp_path / "ckpt")
    for n in range(2):
        land(spark, landing, n, scratch)
    run_stream(lambda s: start_first_sharer_stream(s, alerts, ckpt), spark, landing)
    land(spark, landing, 2, scratch)
    run_stream(lambda s: start_first_sharer_stream(s, alerts, ckpt), spark, landing)
    got = rows(read_alerts(spark, alerts), ["url", "tweet_id", "user_id", "creation_date"])
    assert got == [
        ("http://a.example/", "1", "10", D1),
        ("http://b.example/", "2", "11", D1),
        ("http://c.example/", "4", None, D2),
        ("http://d.example/", "5", "13", D1),
        ("http://e.example/", "6", "14", D1),
    ]


@pytest.mark.parametrize("restart_after", [1, 2, 3])
def test_viral_links_alert_once_wherever_the_stream_restarts(spark, tmp_path, restart_after):
    # Made up: (user, url, day and time of delivery); the window is a day, the minimum three accounts.
    shares = [
        ("1", "slow", "02 00:00:00"), ("2", "slow", "02 12:00:00"), ("1", "fast", "02 12:00:00"), ("1", "fast", "02 12:30:00"),
        ("3", "slow", "03 00:00:00"), ("2", "fast", "03 01:00:00"), ("3", "fast", "03 12:00:00"), ("4", "fast", "03 12:00:00"),
        ("4", "slow", "03 11:59:59"), ("5", "fast", "03 13:00:00"), ("5", "slow", "05 00:00:00"), (None, "slow", "03 00:00:01"),
    ]
    shares.sort(key=lambda s: s[2])
    landing, alerts, ckpt = (str(tmp_path / name) for name in ("landing", "alerts", "ckpt"))
    os.makedirs(landing)

    def land_rows(n, part):
        made = [post(100 + i, D1, u, [(url, "x")], f"2026-03-{at}") for i, (u, url, at) in enumerate(part)]
        posts_frame(spark, made).coalesce(1).write.parquet(str(tmp_path / f"scratch{n}"))
        source = next((tmp_path / f"scratch{n}").glob("part-*.parquet"))
        os.utime(source, (1_700_000_000 + n, 1_700_000_000 + n))
        os.rename(source, f"{landing}/{n}.parquet")

    days = [[s for s in shares if s[2].startswith(d)] for d in ("02", "03", "05")]
    for n, part in enumerate(days):
        land_rows(n, part)
        if n + 1 >= restart_after:
            run_stream(lambda s: start_viral_link_stream(s, alerts, ckpt, accounts=3), spark, landing)
    assert rows(read_viral_alerts(spark, alerts)) == [
        ("fast", ts("2026-03-03 12:00:00"), 4), ("slow", ts("2026-03-03 11:59:59"), 3)]


def test_viral_links_keep_only_shares_that_still_count(spark, tmp_path):
    # Made up: two accounts share "viral" at once; every day a new account shares "slow".
    alerts = ViralLinks(spark, str(tmp_path / "alerts"), accounts=2, window=timedelta(days=1))
    day = 86_400_000_000
    for n in range(4):
        made = [("slow", str(n), n * day), ("viral", "1", n * day), ("viral", "2", n * day)]
        alerts.handle(spark.createDataFrame(made, SHARES), n)
    assert rows(alerts.alerts.read(VIRAL_ALERTS)) == [("viral", ts("1970-01-01 00:00:00"), 2)]
    kept = spark.read.schema(SHARES).parquet(alerts.shares.committed()[3])
    assert rows(kept) == [("slow", "2", 2 * day), ("slow", "3", 3 * day)]


def test_daily_counts_with_two_days_of_lateness(spark, tmp_path):
    landing, scratch = str(tmp_path / "landing"), str(tmp_path / "scratch")
    os.makedirs(landing)
    for n in range(3):
        land(spark, landing, n, scratch)
    holder = {}

    def start(stream):
        query, holder["state"] = start_daily_count_stream(stream, str(tmp_path / "state"), str(tmp_path / "ckpt"))
        return query

    run_until_caught_up(start(read_post_stream(spark, landing)))
    got = rows(holder["state"].result())
    # D1: posts 1 (twice), 2, 3, 5 count; post 6 is late. D2: posts 4 and 7.
    assert got == [(D1, 8, 4, 3, 1), (D2, 2, 1, 2, 0)]
    # D1 is final once a delivery after its deadline was seen.
    final = holder["state"].result(include_open=False).collect()
    assert [r["creation_date"] for r in final] == [D1]


def test_lookup_stream_expands_each_new_link_once(spark, tmp_path):
    landing, scratch = str(tmp_path / "landing"), str(tmp_path / "scratch")
    os.makedirs(landing)
    responses = responses_frame(spark, [
        ("http://a.example/", 301, "http://z.example/", None, None),
        ("http://z.example/", 200, None, "text/html", 3),
        ("http://b.example/", 200, None, "text/html", 4),
        ("http://c.example/", 404, None, "text/html", 5),
        ("http://d.example/", 200, None, "text/html", 6),
    ])
    old = [("http://b.example/", "http://b.example/", 200, "text/html", 4, ts("2026-02-01 00:00:00"))]
    store = LinkStore(spark, str(tmp_path / "store"))
    store.seed(None, log_frame(spark, old), build_lookup)
    transport, ckpt = ResponseTable(responses), str(tmp_path / "ckpt")
    for n in range(2):
        land(spark, landing, n, scratch)
    run_stream(lambda s: start_lookup_stream(s, store, transport, ckpt), spark, landing)
    land(spark, landing, 2, scratch)
    run_stream(lambda s: start_lookup_stream(s, store, transport, ckpt), spark, landing)
    lookup = {r["url"]: (r["validated_url"], r["status_code"]) for r in store.lookup().collect()}
    assert lookup == {
        "http://a.example/": ("http://z.example/", 301),
        "http://z.example/": ("http://z.example/", 200),
        "http://b.example/": ("http://b.example/", 200),
        "http://c.example/": ("http://c.example/", 404),
        "http://d.example/": ("http://d.example/", 200),
        "http://e.example/": (None, None),
    }
    # Every link was expanded in exactly one batch.
    per_url = store.log().groupBy("url").agg(F.count(F.lit(1)).alias("n"))
    assert per_url.where("n > 1").count() == 0
