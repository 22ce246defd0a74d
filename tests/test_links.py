"""Flattening posts into link rows, checked against a plain-Python version."""

from __future__ import annotations

from builders import post, posts_frame, rows
from pyspark.sql import functions as F

from linktrail.operators import links as L

DAY = "2026-03-02"

POSTS = [
    post(1, DAY, "10", [("https://a.example/x", "a.example/x"), ("https://a.example/x", "a.example/x")]),
    post(2, DAY, "11", [("https://twitter.com/u/status/1", "twitter.com/u/status/1")]),
    post(3, DAY, None, [("https://b.example/", "b.example"), ("https://mobile.twitter.com/u", "mobile.twitter.com/u")]),
    post(4, DAY, "12", None),
    post(5, DAY, "13", []),
    post(6, DAY, "14", [(None, "c.example"), ("", "d.example"), ("https://e.example", None)]),
    post(7, DAY, "15", [("https://Twitter.com/x", "Twitter.com/x"), ("HTTPS://F.EXAMPLE/ ", "f.example")]),
    post(8, "2026-03-03", "10", [("https://a.example/x", "a.example/x")]),
]


def brute_links(raw, day=None):
    out = []
    for p in raw:
        pid, id_str, _, d, _, user, _, _, entities = p
        if day is not None and d != day:
            continue
        if entities is None:
            continue
        for e in entities[0]:
            disp = e["display_url"]
            if disp is None or disp.startswith("twitter.com/"):
                continue
            out.append((id_str, None if user is None else user[1], e["expanded_url"], d))
    return sorted(out, key=lambda t: tuple((v is not None, v) for v in t))


def test_extract_links_matches_brute_force(spark):
    df = posts_frame(spark, POSTS)
    assert rows(L.extract_links(df, DAY)) == brute_links(POSTS, DAY)
    assert rows(L.extract_links(df)) == brute_links(POSTS)


def test_extract_links_keeps_repeats_nulls_and_near_misses(spark):
    got = rows(L.extract_links(posts_frame(spark, POSTS), DAY))
    urls = [r[2] for r in got]
    assert urls.count("https://a.example/x") == 2
    assert None in urls and "" in urls
    assert "https://mobile.twitter.com/u" in urls and "https://Twitter.com/x" in urls
    assert "https://twitter.com/u/status/1" not in urls
    # A NULL display text is not a known outside link and is dropped.
    assert "https://e.example" not in urls
    assert ("3", None, "https://b.example/", DAY) in got


def test_unnest_links_positions(spark):
    got = rows(L.unnest_links(posts_frame(spark, POSTS)), ["tweet_id", "i", "expanded_url"])
    want = []
    for p in POSTS:
        if p[8] is None:
            continue
        for i, e in enumerate(p[8][0]):
            want.append((p[1], i, e["expanded_url"]))
    assert got == sorted(want, key=lambda t: tuple((v is not None, v) for v in t))


def test_kept_link_count_agrees_with_extract(spark):
    df = posts_frame(spark, POSTS)
    counts = dict(df.select("id_str", L.kept_link_count().alias("n")).collect())
    flat = L.extract_links(df).groupBy("tweet_id").count().collect()
    per_post = {r["tweet_id"]: r["count"] for r in flat}
    for pid, n in counts.items():
        assert per_post.get(pid, 0) == n


def test_number_rows_is_a_dense_total_order(spark):
    links = L.extract_links(posts_frame(spark, POSTS)).select("tweet_id", "user_id", "url")
    numbered = L.number_rows(links, L.link_order(), partitions=3).orderBy("n").collect()
    assert [r["n"] for r in numbered] == list(range(1, len(numbered) + 1))
    keys = [tuple(r[c] for c in ("tweet_id", "user_id", "url")) for r in numbered]
    nulls_last = [tuple((v is None, v or "") for v in k) for k in keys]
    assert nulls_last == sorted(nulls_last)


def test_day_filter_reaches_the_scan(spark, tmp_path):
    path = str(tmp_path / "posts")
    posts_frame(spark, POSTS).write.partitionBy("creation_date").parquet(path)
    df = spark.read.parquet(path)
    plan = L.extract_links(df, DAY)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and DAY in plan
    assert L.extract_links(df, DAY).where(F.col("creation_date") != DAY).count() == 0
