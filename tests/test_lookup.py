"""Lookup of first observations, pending URLs and log checks."""

from __future__ import annotations

import random

from builders import log_frame, rows, ts

from linktrail.operators import lookup as K


def random_log(seed: int, n: int = 300):
    rnd = random.Random(seed)
    urls = [f"https://s.example/{i}" for i in range(25)]
    times = [ts(f"2026-01-{d:02d} 10:00:00") for d in range(2, 9)] + [None]
    out = []
    for _ in range(n):
        out.append(
            (
                rnd.choice(urls + [None]),
                rnd.choice(["https://d.example/a", "https://d.example/b", None]),
                rnd.choice([200, 301, 404, None]),
                rnd.choice(["text/html", "Text/HTML; charset=utf-8", None]),
                rnd.choice([10, 2**33, None]),
                rnd.choice(times),
            )
        )
    # Exact copies, as when a batch is stored twice.
    return out + out[:20]


def order_key(rec):
    # created_at, then the other fields; each ascending with NULLs last.
    fields = (rec[5], rec[1], rec[2], rec[3], rec[4])
    return tuple((v is None, v if v is not None else 0) for v in fields)


def brute_lookup(log):
    best = {}
    for rec in log:
        if rec[0] is None:
            continue
        if rec[0] not in best or order_key(rec) < order_key(best[rec[0]]):
            best[rec[0]] = rec
    return sorted(best.values(), key=lambda t: t[0])


def test_build_lookup_matches_brute_force(spark):
    for seed in (1, 2, 3):
        log = random_log(seed)
        got = rows(K.build_lookup(log_frame(spark, log)))
        assert got == brute_lookup(log)


def test_merge_equals_rebuild(spark):
    old, new = random_log(4), random_log(5, 80)
    merged = K.merge_into_lookup(K.build_lookup(log_frame(spark, old)), log_frame(spark, new))
    assert rows(merged) == brute_lookup(old + new)


def test_pending_urls_skip_known_null_and_empty(spark):
    links = spark.createDataFrame(
        [("1", "u", "https://a.example", "d"), ("2", "u", "https://a.example", "d"), ("3", "u", None, "d"),
         ("4", "u", "", "d"), ("5", None, "https://b.example", "d"), ("6", "u", "https://c.example", "d")],
        "tweet_id string, user_id string, url string, creation_date string",
    )
    lookup = log_frame(spark, [("https://c.example", None, None, None, None, None), (None, None, 200, None, None, None)])
    got = [r[0] for r in rows(K.pending_urls(links, K.build_lookup(lookup)))]
    assert got == ["https://a.example", "https://b.example"]
    assert K.count_pending(K.pending_urls(links, None)).first()[0] == 3
    nothing = K.pending_urls(links.where("url = 'https://c.example'"), K.build_lookup(lookup))
    assert K.count_pending(nothing).first()[0] == 0


def test_number_observations_counts_copies_consecutively(spark):
    log = random_log(6)
    got = K.number_observations(log_frame(spark, log)).collect()
    assert len(got) == len(log)
    by_url = {}
    for r in got:
        by_url.setdefault(r["url"], []).append(r)
    for url, recs in by_url.items():
        recs.sort(key=lambda r: r["seqnum"])
        assert [r["seqnum"] for r in recs] == list(range(1, len(recs) + 1))
        keys = [order_key(tuple(r)[:6]) for r in recs]
        assert keys == sorted(keys)


def test_log_duplicates_and_drift(spark):
    a = ("https://a.example", "https://a.example/end", 301, "text/html", 5, ts("2026-01-02 00:00:00"))
    later = ("https://a.example", None, 404, "text/html", 5, ts("2026-01-09 00:00:00"))
    b = ("https://b.example", "https://b.example", 200, "text/html", 5, ts("2026-01-02 00:00:00"))
    log = log_frame(spark, [a, a, later, b, b, (b[0], b[1], b[2], b[3], b[4], None)])
    dups = rows(K.log_duplicates(log))
    assert dups == [a + (2,), b + (2,)]
    drift = K.lookup_drift(log).collect()
    assert [(r["url"], r["first_status"], r["last_status"]) for r in drift] == [("https://a.example", 301, 404)]
