"""Redirect chains: expansion records, hop counts, clusters and URL resolution."""

from __future__ import annotations

from builders import responses_frame, rows, ts
from pyspark.sql import functions as F

from linktrail.functions import urls as U
from linktrail.operators.expand import chain_paths, expand_recorded, expand_urls, hops_to_destination, walk_urls
from linktrail.operators.graph import connected_components, redirect_components
from linktrail.operators.probe import (
    HttpTransport,
    ResponseTable,
    absolute_responses,
    http_fetch,
    probe_urls,
    request_target,
)
from linktrail.session import work_dir

RUN = ts("2026-03-03 00:00:00")
HTML = "text/html"


def chain(prefix: str, redirects: int):
    """``redirects`` 301 hops ending at a 200 page."""
    urls = [f"http://{prefix}.example/{i}" for i in range(redirects + 1)]
    out = [(u, 301, urls[i + 1], None, None) for i, u in enumerate(urls[:-1])]
    return out + [(urls[-1], 200, None, HTML, 10)]


RESPONSES = (
    [
        ("http://s.example/a", 301, "http://d.example/page", None, 0),
        ("http://d.example/page", 200, None, HTML, 100),
        ("http://s.example/r", 302, "/rel", "Text/Html", None),
        ("http://s.example/rel", 200, None, HTML, 7),
        ("http://loop.example/1", 301, "http://loop.example/2", None, None),
        ("http://loop.example/2", 301, "http://loop.example/1", None, None),
        ("http://s.example/n", 301, None, None, None),
        ("http://s.example/e", 302, "", None, None),
        ("http://s.example/g", 301, "http://gone.example/", None, None),
        ("http://s.example/404", 404, None, HTML, 3),
        ("http://s.example/big", 200, None, "video/mp4", 2**33),
    ]
    + chain("ten", 10)
    + chain("eleven", 11)
)

STARTS = [
    "http://s.example/a", "http://s.example/r", "http://loop.example/1", "http://s.example/n",
    "http://s.example/e", "http://s.example/g", "http://s.example/404", "http://s.example/big",
    "http://ten.example/0", "http://eleven.example/0", "http://nothing.example/",
]


def expected_records():
    answers = {u: (s, loc, ct, cl) for u, s, loc, ct, cl in RESPONSES}
    out = []
    for start in STARTS:
        path, cur, ok = [], start, None
        while True:
            if cur not in answers:
                ok = False
                break
            s, loc, ct, cl = answers[cur]
            path.append((cur, s, ct, cl))
            if loc == "/rel":
                loc = "http://s.example/rel"
            if s in (301, 302, 303, 307, 308) and loc:
                if loc in [p[0] for p in path] or len(path) > 10:
                    ok = False
                    break
                cur = loc
                continue
            ok = True
            break
        if ok:
            out += [(u, path[-1][0], s, ct, cl, RUN) for u, s, ct, cl in path]
        else:
            first = path[0] if path else (start, None, None, None)
            out.append((start, None, first[1], first[2], first[3], RUN))
    return sorted(out, key=lambda t: tuple((v is not None, v) for v in t))


def test_expand_urls_matches_a_plain_walk(spark):
    pending = spark.createDataFrame([(u,) for u in STARTS], "url string")
    transport = ResponseTable(responses_frame(spark, RESPONSES))
    got = rows(expand_urls(pending, transport, RUN, work_dir(spark, "t-expand")))
    assert got == expected_records()


def test_walk_matches_a_plain_walk(spark):
    pending = spark.createDataFrame([(u,) for u in STARTS], "url string")
    transport = ResponseTable(responses_frame(spark, RESPONSES))
    got = rows(walk_urls(pending, transport, RUN, work_dir(spark, "t-walk")))
    assert got == expected_records()


def test_doubling_and_walk_agree_on_own_stamps_and_null_starts(spark):
    pending = spark.createDataFrame(
        [(u, ts(f"2026-03-0{1 + i % 3} 08:00:00")) for i, u in enumerate(STARTS)] + [(None, ts("2026-03-01 00:00:00"))],
        "url string, created_at timestamp",
    )
    responses = responses_frame(spark, RESPONSES)
    doubled = rows(expand_recorded(pending, ResponseTable(responses), RUN, work_dir(spark, "t-doubled")))
    walked = rows(walk_urls(pending, ResponseTable(responses), RUN, work_dir(spark, "t-walked")))
    assert doubled == walked
    assert (None, None, None, None, None, ts("2026-03-01 00:00:00")) in doubled


def test_chain_of_ten_ends_and_eleven_fails(spark):
    pending = spark.createDataFrame([("http://ten.example/0",), ("http://eleven.example/0",)], "url string")
    log = expand_urls(pending, ResponseTable(responses_frame(spark, RESPONSES)), RUN, work_dir(spark, "t-ten"))
    ten = log.where(F.col("validated_url") == "http://ten.example/10").count()
    failed = log.where(F.col("validated_url").isNull()).collect()
    assert ten == 11
    assert [r["url"] for r in failed] == ["http://eleven.example/0"]


def test_hops_to_destination_agrees_with_expansion(spark):
    got = {r["url"]: (r["hops"], r["destination"]) for r in hops_to_destination(
        responses_frame(spark, RESPONSES), work_dir(spark, "t-hops")).collect()}
    assert got["http://s.example/a"] == (1, "http://d.example/page")
    assert got["http://s.example/r"] == (1, "http://s.example/rel")
    assert got["http://d.example/page"] == (0, "http://d.example/page")
    assert got["http://s.example/n"] == (0, "http://s.example/n")
    assert got["http://ten.example/0"] == (10, "http://ten.example/10")
    assert got["http://eleven.example/0"] == (None, None)
    assert got["http://loop.example/1"] == (None, None)
    assert got["http://s.example/g"] == (None, None)


def test_chain_paths_follow_each_answer(spark):
    responses = responses_frame(spark, RESPONSES)
    paths = {r["url"]: r["path"] for r in chain_paths(responses, work_dir(spark, "t-paths")).collect()}
    hops = {r["url"]: (r["hops"], r["destination"]) for r in hops_to_destination(
        responses, work_dir(spark, "t-paths-hops")).collect()}
    nxt = {r["url"]: r["location"] for r in absolute_responses(responses).collect()
           if r["status_code"] in U.REDIRECT_STATUSES and r["location"]}
    assert set(paths) == set(hops)
    for url, path in paths.items():
        n, dest = hops[url]
        if n is None:
            assert path is None
            continue
        assert path[0] == url and path[-1] == dest and len(path) == n + 1
        assert all(nxt[a] == b for a, b in zip(path, path[1:]))
    assert paths["http://s.example/r"] == ["http://s.example/r", "http://s.example/rel"]
    assert paths["http://ten.example/0"] == [f"http://ten.example/{i}" for i in range(11)]
    assert paths["http://loop.example/1"] is None
    assert paths["http://eleven.example/0"] is None


def test_redirect_components_named_by_smallest_address(spark):
    comps = {r["node"]: (r["component"], r["size"]) for r in redirect_components(
        responses_frame(spark, RESPONSES), work_dir(spark, "t-comp")).collect()}
    assert comps["http://d.example/page"] == ("http://d.example/page", 2)
    assert comps["http://s.example/a"] == ("http://d.example/page", 2)
    assert comps["http://loop.example/2"] == ("http://loop.example/1", 2)
    assert comps["http://gone.example/"] == ("http://gone.example/", 2)
    assert comps["http://eleven.example/11"][1] == 12


def test_resolve_location_forms(spark):
    cases = [
        ("http://h.example/a/b?q=1", "/x", "http://h.example/x"),
        ("http://h.example/a/b", "c", "http://h.example/a/c"),
        ("http://h.example/a/b", "../c", "http://h.example/c"),
        ("https://h.example/a", "//o.example/p", "https://o.example/p"),
        ("http://h.example/a", "https://Other.example/Z", "https://Other.example/Z"),
        ("http://h.example", "p", "http://h.example/p"),
        ("http://h.example/a", "?k=v", "http://h.example/a?k=v"),
        ("http://h.example/a", "", None),
        ("http://h.example/a", None, None),
    ]
    df = spark.createDataFrame(cases, "base string, loc string, want string")
    for r in df.select(U.resolve_location("base", "loc").alias("got"), "want").collect():
        assert r["got"] == r["want"]


def test_dot_segments_of_the_standard(spark):
    """The examples of RFC 3986 section 5.4 that name a path, and deep nesting."""
    base = "http://a/b/c/d;p?q"
    cases = {
        "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g", "//g": "http://g",
        ".": "http://a/b/c/", "./": "http://a/b/c/", "..": "http://a/b/", "../": "http://a/b/", "../g": "http://a/b/g",
        "../..": "http://a/", "../../": "http://a/", "../../g": "http://a/g", "../../../g": "http://a/g",
        "/./g": "http://a/g", "/../g": "http://a/g", "g.": "http://a/b/c/g.", ".g": "http://a/b/c/.g",
        "./../g": "http://a/b/g", "./g/.": "http://a/b/c/g/", "g/./h": "http://a/b/c/g/h", "g/../h": "http://a/b/c/h",
        "g?y/../x": "http://a/b/c/g?y/../x", "/" + "s/" * 20 + "../" * 20 + "g": "http://a/g",
    }
    df = spark.createDataFrame([(base, k, v) for k, v in cases.items()], "base string, loc string, want string")
    for r in df.select("loc", U.resolve_location("base", "loc").alias("got"), "want").collect():
        assert r["got"] == r["want"], r["loc"]


def test_request_targets_are_ascii_and_bad_urls_give_no_answer():
    assert request_target("http://h.example/é?k=ü%20") == "/%C3%A9?k=%C3%BC%20"
    assert http_fetch("http://[bad/") is None
    assert http_fetch("http://127.0.0.1/private") is None


def test_live_transport_asks_each_url_once(spark):
    # Defined inside the test so that it is shipped to the workers by value.
    def fake_fetch(url: str):
        # Made-up answers standing in for the web; no request leaves the process.
        if url.endswith("/moved"):
            return 301, "/final", "text/html", None
        if "nothing" in url:
            return None
        return 200, None, "text/html; charset=utf-8", 42

    urls = spark.createDataFrame(
        [("http://x.example/moved",), ("http://x.example/moved",), ("http://nothing.example/",), ("ftp://x.example/f",)],
        "url string",
    )
    transport = HttpTransport(fetch=fake_fetch, host_rate=1000.0)
    got = rows(probe_urls(urls, transport, work_dir(spark, "t-probe")))
    assert got == [
        ("ftp://x.example/f", None, None, None, None),
        ("http://nothing.example/", None, None, None, None),
        ("http://x.example/moved", 301, "http://x.example/final", "text/html", None),
    ]


def test_addresses_without_redirects_take_no_part_in_the_search(spark):
    nodes = spark.createDataFrame([(n,) for n in "abcdefgh"], "node string")
    work = work_dir(spark, "t-alone")
    found = rows(connected_components(nodes, spark.createDataFrame([("c", "b"), ("h", "h")], "src string, dst string"), work))
    assert found == [(n, "b" if n == "c" else n, 2 if n in "bc" else 1) for n in "abcdefgh"]
    assert spark.read.parquet(f"{work}/labels=0").count() == 2
