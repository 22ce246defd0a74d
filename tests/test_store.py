"""What readers of the store see while it is written, at past moments and by name."""

from __future__ import annotations

import threading

import pytest
from builders import log_frame, rows, ts
from pyspark.sql import functions as F

from linktrail import schemas
from linktrail.operators.lookup import build_lookup, merge_into_lookup
from linktrail.session import work_dir
from linktrail.sources import fs
from linktrail.sources.snapshots import bucket_of
from linktrail.sources.store import LinkStore

D1, D2 = "2026-03-02", "2026-03-03"


def links_frame(spark, n, days=(D1, D2), user="u"):
    return spark.createDataFrame([(str(i), user, f"http://x.example/{i % 7}", d) for i in range(n) for d in days], schemas.LINKS)


def seen_meanwhile(look, work):
    """What ``look`` returns again and again while ``work`` runs."""
    done, seen, errors = threading.Event(), [], []

    def poll():
        while not done.is_set():
            try:
                seen.append(look())
            except Exception as error:
                errors.append(error)
                return

    reader = threading.Thread(target=poll)
    reader.start()
    try:
        work()
    finally:
        done.set()
        reader.join()
    assert not errors, errors
    return seen


def test_readers_see_the_old_or_the_new_rows_of_a_day(spark):
    store = LinkStore(spark, work_dir(spark, "t-atomic"))
    store.seed(links_frame(spark, 40).repartition(4), None, None)
    other = LinkStore(spark.newSession(), store.root)

    def per_day():
        table = store.spark.table(store.links_table).groupBy("creation_date").count()
        return tuple(sorted(tuple(r) for r in table.collect())), other.links_as_of(ts("2100-01-01 00:00:00")).count()

    def rewrite():
        store.write_day(links_frame(spark, 30), D1)
        store.compact()
        store.write_days(links_frame(spark, 20), [D1, D2])

    seen = seen_meanwhile(per_day, rewrite)
    assert {table for table, _ in seen} <= {((D1, a), (D2, b)) for a in (40, 30, 20) for b in (40, 20)}
    # By snapshot, both days switch together.
    assert {count for _, count in seen} <= {80, 70, 40}


def test_only_days_of_many_files_are_compacted(spark):
    store = LinkStore(spark, work_dir(spark, "t-compact"))
    links = links_frame(spark, 40)
    store.seed(None, None, None)
    many = links.where(F.col("creation_date") == D1).repartition(4)
    store.link_snapshots.write(many, [D1])
    store.write_day(links, D2)
    before = store.link_snapshots.current().parts
    assert store.compact(max_files=2) == [D1]
    after = store.link_snapshots.current().parts
    assert after[D2] == before[D2] and len(fs.list_files(spark, f"{store.links_path}/{after[D1]}")) <= 2
    assert store.compact(max_files=2) == []
    # A session that knows only the place finds the same rows.
    spark.sql(f"DROP TABLE {store.links_table}")
    assert rows(LinkStore(spark, store.root).links()) == rows(links)


def test_past_states_stay_readable_until_they_expire(spark):
    store = LinkStore(spark, work_dir(spark, "t-past"))
    store.seed(links_frame(spark, 4), None, None, ts("2026-03-01 00:00:00"))
    store.write_day(links_frame(spark, 2), D1, moment=ts("2026-03-05 00:00:00"))
    store.write_day(links_frame(spark, 1), D1, "append", ts("2026-03-06 00:00:00"))
    store.write_day(links_frame(spark, 0, ("none",)).limit(0), D2, moment=ts("2026-03-07 00:00:00"))
    moments = ["2026-02-28 23:59:59", "2026-03-01 00:00:00", "2026-03-04 00:00:00", "2026-03-05 00:00:00", "2026-03-06 12:00:00"]
    assert [store.links_as_of(ts(m)).count() for m in moments] == [0, 8, 8, 6, 7]
    assert rows(store.links(), ["creation_date"]) == [(D1,)] * 3
    assert store.link_snapshots.expire(keep=1) == []
    assert store.links().count() == 3 and store.links_as_of(ts("2026-03-06 12:00:00")).count() == 0


def observed(urls, at="2026-02-01 00:00:00"):
    return [(u, u, 200, "text/html", 1, ts(at)) for u in urls]


def test_a_small_batch_rewrites_only_its_buckets(spark):
    store = LinkStore(spark, work_dir(spark, "t-buckets"), lookup_buckets=16)
    store.seed(None, log_frame(spark, observed(f"http://{i}.example/" for i in range(60))), build_lookup)
    before = store.lookup_snapshots.current().parts
    batch = log_frame(spark, observed(["http://1.example/", "http://new.example/"], "2026-01-01 00:00:00"))
    touched = {r[0] for r in batch.select(bucket_of("url", 16)).collect()}
    number = store.append_log(batch)
    assert set(store.merge_lookup(store.batch(number), merge_into_lookup, number)) == touched
    after = store.lookup_snapshots.current().parts
    assert {b for b in after if after[b] != before.get(b)} == touched
    assert rows(store.lookup()) == rows(build_lookup(store.log()))


def test_a_lookup_has_as_many_buckets_as_its_log_needs(spark, monkeypatch):
    store = LinkStore(spark, work_dir(spark, "t-fitting"))
    store.seed(None, log_frame(spark, observed(f"http://{i}.example/" for i in range(40))), build_lookup)
    assert len(store.lookup_snapshots.current().parts) == 1
    monkeypatch.setattr("linktrail.sources.store.BUCKET_BYTES", 500)
    number = store.append_log(log_frame(spark, observed(["http://new.example/"])))
    # The log has outgrown the one bucket, so all are written anew.
    assert len(store.merge_lookup(store.batch(number), merge_into_lookup, number)) > 2
    assert rows(store.lookup()) == rows(build_lookup(store.log()))


def test_the_lookup_is_joined_by_its_buckets(spark):
    store = LinkStore(spark, work_dir(spark, "t-bucketed"))
    store.seed(None, log_frame(spark, observed(["http://a.example/"])), build_lookup)
    urls = spark.createDataFrame([("http://b.example/",)], "url string")
    plan = urls.hint("merge").join(store.lookup().select("url"), "url", "left_anti")._jdf.queryExecution().toString()
    assert "Bucketed: true" in plan


def test_storage_stays_bounded_and_an_open_reader_finishes(spark):
    store = LinkStore(spark, work_dir(spark, "t-expire"), lookup_buckets=2)
    store.seed(None, log_frame(spark, observed(["http://0.example/"])), build_lookup)
    first = store.lookup_snapshots.current()
    with store.lookup_snapshots.hold(first):
        reading = store.lookup(first)
        for run in range(1, 12):
            number = store.append_log(log_frame(spark, observed([f"http://{run}.example/"])))
            store.merge_lookup(store.batch(number), merge_into_lookup, number)
            assert store.expire_lookups(keep=3) == []
            assert len(store.lookup_snapshots.numbers()) <= 4
            assert len([d for d in fs.list_dirs(spark, store.lookup_path) if d.startswith("write=")]) <= 12
        assert reading.count() == 1
    before = rows(store.lookup())
    assert store.expire_lookups(keep=1) == [] and store.expire_lookups(keep=1) == []
    assert store.lookup_snapshots.numbers() == [11] and rows(store.lookup()) == before and len(before) == 12
    needed = set(store.lookup_snapshots.current().parts.values())
    kept = {f"{w}/{p}" for w in fs.list_dirs(spark, store.lookup_path) if w.startswith("write=")
            for p in fs.list_dirs(spark, f"{store.lookup_path}/{w}")}
    assert kept == needed


def test_files_of_earlier_processes_are_listed_not_removed(spark, monkeypatch):
    store = LinkStore(spark, work_dir(spark, "t-foreign"), lookup_buckets=1)
    store.seed(None, log_frame(spark, observed(["http://0.example/"])), build_lookup)
    old = store.lookup_snapshots.current()
    monkeypatch.setattr(fs, "_own", set())
    store.publish_lookup(build_lookup(store.log()), 0)
    assert any(path.endswith(old.parts["0"]) for path in store.expire_lookups(keep=1))
    assert store.lookup(old).count() == 1
    with pytest.raises(ValueError):
        fs.delete_own(spark, f"{store.lookup_path}/{old.parts['0']}")


def test_fixed_names_follow_every_writer(spark):
    names = {"links": "t_links", "log": "t_log", "lookup": "t_lookup"}
    root = LinkStore(spark, work_dir(spark, "t-names"), names=names).root
    store = LinkStore(spark, root)  # knows nothing of the names
    store.seed(links_frame(spark, 2), log_frame(spark, observed(["http://a.example/"])), build_lookup)
    assert [spark.table(t).count() for t in names.values()] == [4, 1, 1]
    number = store.append_log(log_frame(spark, observed(["http://n.example/"])))
    assert [spark.table(t).count() for t in names.values()] == [4, 2, 1]
    store.publish_lookup(build_lookup(store.log()), number)
    store.write_day(links_frame(spark, 1), D1)
    assert [spark.newSession().table(t).count() for t in names.values()] == [3, 2, 2]
    assert spark.sql(f"SHOW PARTITIONS {store.register_log()}").count() == 2
    for name in names.values():
        spark.sql(f"DROP VIEW {name}")
    assert LinkStore(spark, root).publish_names() == names
    assert [spark.table(t).count() for t in names.values()] == [3, 2, 2]


def test_names_pass_from_one_store_to_the_next(spark):
    for size in (3, 2):
        store = LinkStore(spark, work_dir(spark, "t-takeover"), names={"log": "t_shared_log", "lookup": "t_shared_lookup"})
        store.seed(None, log_frame(spark, observed(f"http://{i}.example/" for i in range(size))), build_lookup)
        assert spark.table("t_shared_log").count() == spark.table("t_shared_lookup").count() == size
