"""Reports over redirect chains and destination hosts, on built rows."""

from __future__ import annotations

from builders import post, posts_frame, rows

from linktrail.operators import links as L
from linktrail.plans import reports as R


def test_host_path_merges_repeated_hosts_in_a_row(spark):
    df = spark.createDataFrame(
        [
            (1, ["http://s.example/a", "https://s.example/b", "http://t.example/", "http://S.example:80/c"]),
            (2, ["http://d.example/"]),
            (3, ["not a url", "http://d.example/"]),
            (4, None),
        ],
        "id int, path array<string>",
    )
    got = dict(rows(df.select("id", R.host_path().alias("p"))))
    assert got == {1: "s.example > t.example > s.example", 2: "d.example", 3: " > d.example", 4: None}


def test_redirect_host_paths_counts_links_and_shares(spark):
    links = L.extract_links(posts_frame(spark, [
        post(1, "2026-03-01", "7", [("http://s.example/a", "s.example/a"), ("http://s.example/a", "s.example/a")]),
        post(2, "2026-03-02", "8", [("http://s.example/b", "s.example/b"), ("http://s.example/x", "s.example/x")]),
        post(3, "2026-03-02", "8", [("", ""), ("http://d.example/", "d.example")]),
    ]))
    paths = spark.createDataFrame(
        [
            ("http://s.example/a", ["http://s.example/a", "http://d.example/"]),
            ("http://s.example/b", ["http://s.example/b", "https://s.example/b", "http://d.example/"]),
            ("http://d.example/", ["http://d.example/"]),
            ("http://s.example/loop", None),
        ],
        "url string, path array<string>",
    )
    got = rows(R.redirect_host_paths(links, paths))
    assert got == [
        ("d.example", "d.example", 1, 1),
        ("s.example", None, 1, 1),
        ("s.example", "s.example > d.example", 2, 3),
    ]


def test_new_destination_hosts_count_first_days_only(spark):
    per_day = spark.createDataFrame(
        [
            ("2026-03-01", "a.example", 5, 1),
            ("2026-03-01", None, 2, 1),
            ("2026-03-02", "a.example", 3, 1),
            ("2026-03-02", "b.example", 4, 2),
            ("2026-03-03", "a.example", 1, 1),
            ("2026-03-03", "b.example", 1, 1),
        ],
        "creation_date string, host string, shares long, users long",
    )
    got = rows(R.new_destination_hosts_per_day(per_day))
    assert got == [("2026-03-01", 1, 1, 5), ("2026-03-02", 2, 1, 4), ("2026-03-03", 2, 0, 0)]
