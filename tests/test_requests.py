"""No address is asked twice, whatever fails. The fetch functions are fakes that never use a network."""

from __future__ import annotations

import os

import pytest
from builders import log_frame, post, posts_frame, responses_frame, rows, ts

from linktrail.operators.expand import DEFAULT_MAX_HOPS, request_record
from linktrail.operators.lookup import build_lookup
from linktrail.operators.probe import HttpTransport, RecordedWeb, is_refused, journal_of, probe_urls
from linktrail.plans.daily import daily_run
from linktrail.session import work_dir
from linktrail.sources.journal import RequestJournal, count_requests
from linktrail.sources.store import LinkStore

DAY = "2026-03-02"


def test_a_second_task_goes_on_where_the_first_failed(tmp_path):
    sent = []

    def fetch(url):
        sent.append(url)
        if url == "u3" and sent.count(url) == 1:
            raise OSError("the task dies while it waits for this answer")
        return 200, None, f"type of {url}", None

    first = RequestJournal(f"file:{tmp_path}", 0, "first")
    with pytest.raises(OSError):
        for i in range(5):
            first.ask(f"u{i}", lambda: fetch(f"u{i}"))
    with open(tmp_path / "partition=0" / "first.json", "ab") as notes:
        notes.write(b'{"url": "u9", "se')  # made up: a note cut off by a crash
    second = RequestJournal(f"file:{tmp_path}", 0, "second")
    got = [second.ask(f"u{i}", lambda: fetch(f"u{i}")) for i in range(5)]
    assert sent == [f"u{i}" for i in range(5)]
    assert [g and g[2] for g in got] == ["type of u0", "type of u1", "type of u2", None, "type of u4"]


def test_probing_again_after_a_failure_asks_only_the_rest(spark, tmp_path):
    urls = [f"http://{i % 3}.example/{i}" for i in range(30)]
    calls, fuse = str(tmp_path / "calls"), str(tmp_path / "fuse")

    def fetch(url):
        with open(calls, "a") as log:
            log.write(url + "\n")
        if not os.path.exists(fuse) and sum(1 for _ in open(calls)) > 12:
            open(fuse, "w").close()
            raise RuntimeError("made-up failure of a task")
        return 200, None, None, None

    transport = HttpTransport(fetch=fetch, host_rate=1e6, partitions=3)
    asked, store = spark.createDataFrame([(u,) for u in urls], "url string"), work_dir(spark, "t-retry")
    with pytest.raises(Exception, match="made-up failure"):
        probe_urls(asked, transport, store)
    answered = probe_urls(asked, transport, store).where("status_code = 200").count()
    sent = open(calls).read().split()
    assert len(sent) == len(set(sent)) == 30
    assert answered == 29  # the one whose task failed has no answer
    assert rows(count_requests(spark, journal_of(store))) == [(u, 1) for u in sorted(urls)]


def test_private_addresses_are_never_asked():
    refused = ["http://127.0.0.1/", "http://10.1.2.3:80/x", "http://[::1]/", "https://localhost/a", "http://169.254.169.254/"]
    assert all(map(is_refused, refused))
    assert not any(map(is_refused, ["http://a.example/", "http://8.8.8.8/", "http://10.example/", "not a url", "http://[x/"]))


@pytest.mark.parametrize("stops_after", [0, 1])
def test_a_resumed_run_leaves_what_an_undisturbed_one_leaves(spark, stops_after):
    chain = [(f"http://c{i}.example/", 301, f"/{i}" if i == 1 else f"http://c{i + 1}.example/", None, None) for i in range(3)]
    responses = responses_frame(spark, [*chain, ("http://c1.example/1", 302, "http://10.0.0.1/", "a, \"b\"", 3), ("http://ok.example/", 200, None, "text/html", None), ("http://10.0.0.1/", 200, None, None, None)])
    posts = posts_frame(spark, [post(i, DAY, "1", [(u, "x")]) for i, u in enumerate(
        ["http://c0.example/", "http://ok.example/", "http://silent.example/", "ftp://files.example/"])])
    old = log_frame(spark, [("http://k.example/", None, None, None, None, ts("2026-02-01 00:00:00"))])
    lookups, work = [], work_dir(spark, "t-resumed")
    for folder in (None, work):
        store = LinkStore(spark, work_dir(spark, "t-store"))
        store.seed(None, old, build_lookup)
        web = RecordedWeb(responses=responses)
        if folder:
            first = spark.createDataFrame([("http://c0.example/",), ("http://ok.example/",)][: 1 + stops_after], "url string")
            probe_urls(first, web, f"{work}/expand/responses")
        daily_run(store, posts, web, ts("2026-03-03 00:00:00"), DAY, DEFAULT_MAX_HOPS, work=folder)
        lookups.append(rows(store.log()))
    assert lookups[0] == lookups[1]
    assert rows(request_record(spark, f"{work}/expand")) == [
        ("ftp://files.example/", 0, None), ("http://10.0.0.1/", 0, None), ("http://c0.example/", 1, 301),
        ("http://c1.example/", 1, 301), ("http://c1.example/1", 1, 302), ("http://ok.example/", 1, 200), ("http://silent.example/", 1, None)]
