"""The stored redirect index against chains resolved anew."""

from __future__ import annotations

import random

from builders import responses_frame, rows

from linktrail.operators.expand import hops_to_destination
from linktrail.operators.redirect_index import RedirectIndex, resolve
from linktrail.session import work_dir
from linktrail.sources import fs


def anew(spark, answers, max_hops=10):
    answering = [(u, *a) for u, a in answers.items() if a[0] is not None]
    found = {r["url"]: (r["destination"], r["hops"]) for r in hops_to_destination(
        responses_frame(spark, answering), work_dir(spark, "t-anew"), max_hops).collect()}
    return {u: found.get(u, (None, None)) for u in answers}


def kept(index):
    return {r["url"]: (r["destination"], r["hops"]) for r in index.changes().collect()}


def test_updates_equal_an_index_built_anew(spark):
    rng = random.Random(7)
    urls = [f"http://{i}.example/" for i in range(120)]

    def answer():
        if rng.random() < 0.7:
            return 301, rng.choice([*urls, "/here", "http://silent.example/"]), None, None
        return rng.choice([200, 404, None]), None, "text/html", rng.randrange(5)

    answers = {u: answer() for u in urls[:100]} | {f"http://c{i}.example/": (302, f"http://c{i + 1}.example/", None, None) for i in range(14)}
    root = work_dir(spark, "t-index")
    for _ in range(3):
        index = RedirectIndex(spark, root, max_hops=4)  # as a later session would open it
        index.update(responses_frame(spark, [(u, *a) for u, a in answers.items()]))
        assert kept(index) == anew(spark, answers, 4)
        answers |= {u: answer() for u in rng.sample(urls, 15)}


def test_only_what_depends_on_a_change_is_resolved(spark):
    chain = [("http://a.example/", 301, "http://b.example/", None, None), ("http://b.example/", 301, "http://c.example/", None, None)]
    rest = [(f"http://{i}.example/", 200, None, None, None) for i in range(50)]
    index = RedirectIndex(spark, work_dir(spark, "t-few"))
    answers = responses_frame(spark, chain + rest)
    assert index.update(answers) == 52 and index.update(answers) == 0
    # An address that never answered appears: the two before it now lead there.
    assert index.update(responses_frame(spark, [("http://c.example/", 200, None, None, None)])) == 3
    changed = index.changes().where("NOT (destination <=> old_destination)")
    assert rows(changed, ["url", "hops", "old_destination"]) == [
        ("http://a.example/", 2, None), ("http://b.example/", 1, None), ("http://c.example/", 0, None)]
    # Complete answers without it take it away again; a new length alone moves nobody.
    assert index.update(answers, complete=True) == 3
    assert index.changes().where("destination IS NOT NULL").count() == 50
    assert index.update(responses_frame(spark, [("http://1.example/", 200, None, None, 9)])) == 1


def test_rounds_leave_out_addresses_without_a_redirect(spark):
    chain = [(f"http://c{i}.example/", 301, f"http://c{i + 1}.example/", None, None) for i in range(5)]
    direct = [(f"http://{i}.example/", 200, None, None, None) for i in range(50)] + [("http://c5.example/", 200, None, None, None)]
    work = work_dir(spark, "t-rounds")
    index = RedirectIndex(spark, work_dir(spark, "t-none"))
    found = resolve(responses_frame(spark, chain + direct), index.entries(), 10, work)
    assert found.where("destination = 'http://c5.example/'").count() == 6 and found.count() == 56
    assert spark.read.parquet(f"{work}/round=1").count() == 5


def test_addresses_without_a_redirect_are_written_once(spark):
    chain = [(f"http://c{i}.example/", 301, f"http://c{i + 1}.example/", None, None) for i in range(5)]
    direct = [(f"http://{i}.example/", 200, None, None, None) for i in range(50)]
    work = work_dir(spark, "t-once")
    found = resolve(responses_frame(spark, chain + direct), RedirectIndex(spark, work_dir(spark, "t-none")).entries(), 10, work)
    # The chain ends at an address that nobody answered for.
    assert found.where("destination IS NULL").count() == 5 and found.where("destination = url AND path = array(url)").count() == 50
    assert {spark.read.parquet(f"{work}/{step}").count() for step in fs.list_dirs(spark, work)} == {5}
