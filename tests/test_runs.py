"""The daily job over a store: link table, log batches, lookup, reruns, crashes."""

from __future__ import annotations

import pytest
from builders import log_frame, post, posts_frame, responses_frame, rows, ts
from pyspark.sql import functions as F

from linktrail import schemas
from linktrail.operators.lookup import build_lookup
from linktrail.operators.probe import ResponseTable
from linktrail.plans import daily as run
from linktrail.plans.jobs import run_scheduled_requests, validate_run_days
from linktrail.session import work_dir
from linktrail.sources import fs
from linktrail.sources.store import LinkStore

D1, D2 = "2026-03-02", "2026-03-03"
POSTS = [
    post(1, D1, "10", [("http://s.example/a", "s.example/a"), ("http://s.example/a", "s.example/a")]),
    post(2, D1, "11", [("http://known.example/", "known.example"), ("", "x"), (None, "y")]),
    post(3, D1, None, [("http://twitter.com/x", "twitter.com/x")]),
    post(4, D2, "10", [("http://s.example/a", "s.example/a"), ("http://s.example/b", "s.example/b")]),
]
RESPONSES = [
    ("http://s.example/a", 301, "http://d.example/", None, None),
    ("http://d.example/", 200, None, "text/html", 5),
    ("http://s.example/b", 404, None, "text/html", 1),
]
OLD_LOG = [("http://known.example/", "http://known.example/", 200, "text/html", 9, ts("2026-02-01 00:00:00"))]


def new_store(spark, label):
    store = LinkStore(spark, work_dir(spark, label))
    store.seed(None, log_frame(spark, OLD_LOG), build_lookup)
    return store


def midnight_after(day):
    return ts(f"{day} 00:00:00").replace(day=int(day[-2:]) + 1)


def test_daily_run_expands_only_new_links(spark):
    store = new_store(spark, "t-daily")
    posts, transport = posts_frame(spark, POSTS), ResponseTable(responses_frame(spark, RESPONSES))
    first = run.daily_run(store, posts, transport, midnight_after(D1), D1)
    assert first.link_count == 1
    assert first.batch_label == "2026-03-03-00-00-00-1"
    assert store.links().where(F.col("creation_date") == D1).count() == 5
    second = run.daily_run(store, posts, transport, ts("2026-03-10 08:00:00"), D2)
    assert second.link_count == 1
    assert second.batch_label == "2026-03-03-23-59-59-1"
    lookup = {r["url"]: (r["validated_url"], r["status_code"]) for r in store.lookup().collect()}
    assert lookup == {
        "http://known.example/": ("http://known.example/", 200),
        "http://s.example/a": ("http://d.example/", 301),
        "http://d.example/": ("http://d.example/", 200),
        "http://s.example/b": ("http://s.example/b", 404),
    }
    assert store.log().count() == 1 + 2 + 1


def test_rerun_replaces_and_append_duplicates(spark):
    store = new_store(spark, "t-rerun")
    posts, transport = posts_frame(spark, POSTS), ResponseTable(responses_frame(spark, RESPONSES))
    for _ in range(2):
        run.daily_run(store, posts, transport, midnight_after(D1), D1)
    assert store.links().where(F.col("creation_date") == D1).count() == 5
    summary = run.daily_run(store, posts, transport, midnight_after(D1), D1, write_mode="append")
    assert summary.link_count == 0
    assert store.links().where(F.col("creation_date") == D1).count() == 10


def test_restart_after_log_append_publishes_the_lookup_first(spark):
    store = new_store(spark, "t-crash")
    posts, transport = posts_frame(spark, POSTS), ResponseTable(responses_frame(spark, RESPONSES))
    run.write_day_links(store, posts, D1)
    run.expand_day(store, D1, transport, midnight_after(D1), work_dir(spark, "t-crash-run"), 10)
    assert store.log_ahead_of_lookup()
    assert run.recover(store)
    assert not store.log_ahead_of_lookup()
    summary = run.daily_run(store, posts, transport, midnight_after(D2), D2)
    # s.example/a was expanded by the stopped run and is not expanded again.
    assert summary.link_count == 1


def test_backfill_writes_every_day_of_the_range(spark):
    store = LinkStore(spark, work_dir(spark, "t-backfill"))
    days = run.backfill_links(store, posts_frame(spark, POSTS), D1, "2026-03-04")
    assert days == [D1, D2, "2026-03-04"]
    parts = {r[0] for r in spark.sql(f"SHOW PARTITIONS {store.links_table}").collect()}
    assert parts == {f"creation_date={d}" for d in days}
    assert store.links().count() == 7
    assert store.lookup() is None
    try:
        run.backfill_links(store, posts_frame(spark, POSTS), D2, D1)
    except ValueError:
        pass
    else:
        raise AssertionError("a reversed range must be refused")


def test_validate_run_days_rejects_malformed_days(spark):
    # Made-up run requests with the malformed days a scheduler may send.
    reqs = spark.createDataFrame(
        [
            (1, "daily", None, None, ts("2026-03-05 06:00:00"), None),
            (2, "daily", "2026-3-07", None, ts("2026-03-05 06:00:00"), None),
            (3, "daily", "2026-02-30", None, ts("2026-03-05 06:00:00"), None),
            (4, "daily", " 2026-03-01", None, ts("2026-03-05 06:00:00"), None),
            (5, "daily", "", None, ts("2026-03-05 06:00:00"), None),
            (6, "daily", "yesterday", None, ts("2026-03-05 06:00:00"), "append"),
            (7, "backfill", "2026-02-10", "2026-02-01", ts("2026-03-05 06:00:00"), None),
            (8, "backfill", "2026-02-01", "2026-02-10", ts("2026-03-05 06:00:00"), "replace"),
            (9, "backfill", "2026-02-01", None, ts("2026-03-05 06:00:00"), None),
        ],
        "run_id bigint, kind string, first_day string, last_day string, run_ts timestamp, write_mode string",
    )
    got = {r["run_id"]: (r["valid"], r["reason"]) for r in validate_run_days(reqs).collect()}
    assert got == {
        1: (True, None), 2: (False, "bad_first_day"), 3: (False, "bad_first_day"), 4: (False, "bad_first_day"),
        5: (False, "bad_first_day"), 6: (False, "bad_first_day"), 7: (False, "reversed_range"),
        8: (True, None), 9: (False, "bad_last_day"),
    }
    first = validate_run_days(reqs).where("run_id = 1").first()["first_date"]
    assert first.isoformat() == "2026-03-04"


@pytest.mark.parametrize("refresh", ["rebuild", "merge"])
def test_catching_up_leaves_every_state_that_single_runs_leave(spark, refresh):
    days = run.day_range(D1, "2026-03-05")
    posts = posts_frame(
        spark,
        [
            *POSTS,
            post(5, D1, "1", [("http://hop1.example/", "x"), ("http://loop.example/", "x"), ("http://late.example/", "x")]),
            # Nothing is posted on the third day. The fourth has hops of earlier chains, failed ones too.
            post(6, days[3], "1", [("http://hop2.example/", "x"), ("http://d.example/", "x"), ("http://loop2.example/", "x")]),
            post(7, days[3], "1", [("http://loop.example/", "x"), ("http://gone.example/", "x"), ("http://hop3.example/", "x")]),
        ],
    )
    answers = [
        *RESPONSES,
        *((f"http://hop{i}.example/", 302, f"http://hop{i + 1}.example/", None, None) for i in (1, 2)),
        ("http://hop3.example/", 200, None, None, 3),
        ("http://loop.example/", 302, "http://loop2.example/", None, None),
        ("http://loop2.example/", 302, "http://loop.example/", None, None),
        ("http://late.example/", 301, "http://future.example/", None, None),
        ("http://future.example/", 200, None, None, 1),
    ]
    transport = ResponseTable(responses_frame(spark, answers))
    # The log knows one address by a later observation than the runs', and has a row without an address.
    log = log_frame(spark, [*OLD_LOG, ("http://future.example/", None, 500, None, None, ts("2026-05-01 00:00:00")), (None,) * 6])
    single, together = (LinkStore(spark, work_dir(spark, f"t-{name}"), lookup_buckets=4) for name in ("single", "together"))
    for store in (single, together):
        store.seed(None, log, build_lookup, ts("2026-01-01 00:00:00"))
    expected = [run.daily_run(single, posts, transport, midnight_after(d), d, refresh=refresh) for d in days]
    assert run.run_days(together, posts, transport, days, refresh=refresh) == expected
    assert together.log_batches() == single.log_batches() == [0, 1, 2, 3, 4]
    assert not together.log_ahead_of_lookup()
    for number in single.log_batches():
        assert rows(together.batch(number)) == rows(single.batch(number))
        old, new = (s.lookup_snapshots.load(number) for s in (single, together))
        assert (new.committed_at, new.info, set(new.parts)) == (old.committed_at, old.info, set(old.parts))
        assert rows(together.lookup(new)) == rows(single.lookup(old))
    for day in days:
        assert rows(together.links_as_of(midnight_after(day))) == rows(single.links_as_of(midnight_after(day)))
    # However many days there are, their lookups are one write.
    assert len([d for d in fs.list_dirs(spark, together.lookup_path) if d.startswith("write=")]) == 2


def test_a_series_writes_links_ahead_and_a_lookup_for_each_run(spark):
    store = new_store(spark, "t-series")
    posts, raw = posts_frame(spark, POSTS), posts_frame(spark, [post(9, D1, "1", [("http://raw.example/", "x")])])
    with run.RunSeries(store, ResponseTable(responses_frame(spark, RESPONSES))) as series:
        links = [series.write_links(posts, d, midnight_after(d)) for d in (D1, D2)]
        series.backfill(raw, D1, D1).result()
        # The backfill replaced the first day, but its run expands what it had written itself.
        assert [series.expand(d, midnight_after(d), w).link_count for d, w in zip((D1, D2), links)] == [1, 1]
    versions = [store.lookup(store.lookup_snapshots.load(n)) for n in store.lookup_snapshots.numbers()]
    assert [v.count() for v in versions] == [1, 3, 4]
    assert rows(store.links(), ["tweet_id"]) == [("4",), ("4",), ("9",)]


def test_merged_lookup_equals_rebuilt_lookup(spark):
    posts, transport = posts_frame(spark, POSTS), ResponseTable(responses_frame(spark, RESPONSES))
    rebuilt, merged = new_store(spark, "t-rebuild"), new_store(spark, "t-merge")
    run.run_days(rebuilt, posts, transport, [D1, D2], refresh="rebuild")
    run.run_days(merged, posts, transport, [D1, D2], refresh="merge")
    assert rows(merged.lookup()) == rows(rebuilt.lookup())


def test_requests_run_in_start_order_and_bad_ones_change_nothing(spark):
    store = LinkStore(spark, work_dir(spark, "t-requests"))
    posts = posts_frame(spark, [post(i, d, "1", [(f"http://{i}.example/", "x")]) for i, d in ((1, "2026-03-02"), (2, "2026-03-03"))])
    raw = posts_frame(spark, [post(3, "2026-02-01", "1", [("http://3.example/", "x")])])
    requests = spark.createDataFrame(
        [
            (1, "daily", "2026-03-02", None, ts("2026-03-09 00:00:00"), None),  # asked again after run 2
            (2, "daily", "2026-03-02", None, ts("2026-03-08 00:00:00"), "replace"),
            (3, "daily", None, None, ts("2026-03-04 06:00:00"), None),
            (4, "daily", "2026-02-30", None, ts("2026-03-05 00:00:00"), None),
            (5, "backfill", "2026-02-01", "2026-02-02", ts("2026-03-06 00:00:00"), None),
            (6, "backfill", "2026-02-02", "2026-02-01", ts("2026-03-07 00:00:00"), None),
        ],
        schemas.RUN_REQUESTS,
    )
    got = run_scheduled_requests(store, requests, posts, raw, ResponseTable(responses_frame(spark, [])))
    assert got == [
        (3, True, "2026-03-03", 1, "2026-03-04-06-00-00-1"),
        (4, False, None, None, None),
        (5, True, "2026-02-01", None, None),
        (6, False, None, None, None),
        (2, True, "2026-03-02", 1, "2026-03-02-23-59-59-1"),
        (1, True, "2026-03-02", 0, "2026-03-02-23-59-59-0"),
    ]
    assert rows(store.links(), ["tweet_id"]) == [("1",), ("2",), ("3",)]
