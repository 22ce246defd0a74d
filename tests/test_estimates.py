"""Reports without an exact answer: sketches, sampling and the dead-link model."""

from __future__ import annotations

import math
import os

from builders import log_frame, ts
from pyspark.sql import functions as F

from linktrail.functions import urls as U
from linktrail.operators import links as L
from linktrail.operators.lookup import build_lookup
from linktrail.operators.predict import dead_labels, dead_link_model, score_links
from linktrail.plans import reports
from linktrail.sources import tables as T


def sample_posts(spark, data_dir):
    return T.read_posts(spark, T.table_path(os.path.join(data_dir, "sf0.001"), "posts"))


def test_top_hosts_meet_their_bounds(spark, data_dir):
    links = L.extract_links(sample_posts(spark, data_dir)).where(F.col("url").isNotNull() & (F.col("url") != ""))
    n = links.count()
    exact = {r["host"]: r["count"] for r in links.groupBy(U.host("url").alias("host")).count().collect()}
    got = {r["host"]: r["approx_shares"] for r in reports.approx_top_hosts(links).collect()}
    for host, count in exact.items():
        if host is not None and count >= 0.01 * n:
            assert host in got
    for host, approx in got.items():
        assert exact[host] >= 0.005 * n
        assert abs(approx - exact[host]) <= 0.001 * n


def test_distinct_urls_per_day_are_close(spark, data_dir):
    links = L.extract_links(sample_posts(spark, data_dir))
    used = links.where(F.col("url").isNotNull() & (F.col("url") != ""))
    exact = dict(used.groupBy("creation_date").agg(F.count_distinct("url")).collect())
    got = dict(reports.approx_distinct_urls_per_day(links).collect())
    assert got.keys() == exact.keys()
    assert all(abs(got[day] - n) <= 0.08 * n for day, n in exact.items())


def test_users_per_destination_are_close(spark):
    sizes = {"http://a.example/": 3, "http://b.example/": 40, "http://c.example/": 5000}
    shares = [(dest, str(i)) for dest, n in sizes.items() for i in range(n)] * 2 + [("http://a.example/", None)]
    links = spark.createDataFrame(shares, "url string, user_id string")
    lookup = build_lookup(log_frame(spark, [(dest, dest, 200, None, None, ts("2026-02-01 00:00:00")) for dest in sizes]))
    got = dict(reports.approx_users_per_destination(links, lookup).collect())
    assert got.keys() == sizes.keys()
    assert all(abs(got[dest] - n) <= max(0.08 * n, 2 if n < 25 else 0) for dest, n in sizes.items())


def test_content_length_quantiles_are_elements_near_their_rank(spark, data_dir):
    responses = T.read_responses(spark, T.table_path(os.path.join(data_dir, "sf0.01"), "http_responses"))
    sized = responses.where(~F.col("status_code").isin(*U.REDIRECT_STATUSES) & F.col("content_length").isNotNull())
    groups: dict = {}
    for media, size in sized.select(U.media_type("content_type"), "content_length").collect():
        groups.setdefault(media, []).append(size)
    got = reports.approx_content_length_quantiles(responses).collect()
    assert {(r["media_type"], r["q"]) for r in got} == {(m, q) for m in groups for q in (0.5, 0.9, 0.99)}
    for r in got:
        sizes = groups[r["media_type"]]
        below, upto = sum(s < r["value"] for s in sizes), sum(s <= r["value"] for s in sizes)
        assert r["n"] == len(sizes) and r["value"] in sizes
        slack = 0.01 * len(sizes) + 1
        assert below - slack <= r["q"] * len(sizes) <= upto + slack


def test_audit_sample_is_a_reproducible_bernoulli_draw(spark, data_dir):
    links = L.extract_links(sample_posts(spark, data_dir))
    n = links.count()
    first = reports.sample_links_for_audit(links).collect()
    again = reports.sample_links_for_audit(links).collect()
    assert sorted(first, key=str) == sorted(again, key=str)
    assert abs(len(first) - 0.01 * n) <= 4 * math.sqrt(0.01 * n * 0.99)
    pool = {}
    for r in links.collect():
        pool[tuple(r)] = pool.get(tuple(r), 0) + 1
    for r in first:
        pool[tuple(r)] -= 1
        assert pool[tuple(r)] >= 0


def test_dead_link_model_learns_host_rates(spark):
    when = ts("2026-02-01 00:00:00")
    log = [(f"http://dead.example/{i}", None, 404, None, None, when) for i in range(20)]
    log += [(f"http://ok.example/{i}", f"http://ok.example/{i}", 200, "text/html", 1, when) for i in range(20)]
    model = dead_link_model(dead_labels(build_lookup(log_frame(spark, log))))
    new = spark.createDataFrame([("http://dead.example/new",), ("http://ok.example/new",), ("nohost",)], "url string")
    got = {r["url"]: r for r in score_links(new, model).collect()}
    assert got["http://dead.example/new"]["predicted_dead"]
    assert not got["http://ok.example/new"]["predicted_dead"]
    assert got["nohost"]["evidence"] == 0
    assert abs(got["nohost"]["p_dead"] - 0.5) < 0.01


def test_dead_link_model_beats_the_majority_on_held_out_links(spark, data_dir):
    log = T.read_log(spark, T.table_path(os.path.join(data_dir, "sf0.01"), "expansion_log"))
    lookup = build_lookup(log)
    held_out = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    # Labelled first: a training link may lead to a held-out address.
    labelled = dead_labels(lookup)
    test = labelled.where(held_out)
    scored = score_links(test.select("url"), dead_link_model(labelled.where(~held_out))).join(test, "url")
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("predicted_dead") == F.col("dead")).cast("long")).alias("right"),
        F.sum(F.col("dead").cast("long")).alias("dead"),
    ).first()
    majority = max(stats["dead"], stats["n"] - stats["dead"])
    assert stats["n"] > 0
    assert stats["right"] > majority
