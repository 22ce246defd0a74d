"""Round trips through the CSV text layouts of the link table and the log."""

from __future__ import annotations

from builders import log_frame, rows, ts

from linktrail import schemas
from linktrail.session import work_dir
from linktrail.sources import csv_layout

# Made-up link rows with text that CSV writers tend to mangle.
ODD_LINKS = [
    ("1", "10", 'http://a.example/?q="quoted",comma', "2026-01-01"),
    ("2", "11", "http://b.example/back\\slash", "2026-01-01"),
    ("3", None, "http://c.example/multi\nline", "2026-01-02"),
    ("4", "12", "  http://d.example/padded  ", "2026-01-02"),
    ("5", "13", "http://ü.example/päth/日本", "2026-01-02"),
    ("6", "14", None, "2026-01-03"),
]


def test_link_csv_round_trip_over_two_appends(spark):
    path = f"{work_dir(spark, 't-links-csv')}/links"
    first = spark.createDataFrame(ODD_LINKS[:3], schemas.LINKS)
    second = spark.createDataFrame(ODD_LINKS[3:] + ODD_LINKS[:1], schemas.LINKS)
    csv_layout.write_links_csv(first, path)
    csv_layout.write_links_csv(second, path)
    back = rows(csv_layout.read_links_csv(spark, path))
    assert back == rows(first.unionByName(second))


def test_log_csv_round_trip_keeps_types(spark):
    path = f"{work_dir(spark, 't-log-csv')}/log"
    batch = [
        ("http://a.example/", "http://z.example/", 301, "text/html; charset=utf-8", 2**33, ts("2026-01-02 03:04:05")),
        ('http://b.example/"x",y', None, None, None, None, None),
    ]
    csv_layout.append_log_csv(log_frame(spark, batch[:1]), path)
    csv_layout.append_log_csv(log_frame(spark, batch[1:]), path)
    assert rows(csv_layout.read_log_csv(spark, path)) == rows(log_frame(spark, batch))
