"""Periodic runs against a plain scan of every lag. All texts are made up for the tests."""

from __future__ import annotations

import random
import time

import pytest

from linktrail.llm import periodic


def plain_runs(words, least):
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - lag + 1):
            if i == len(words) - lag or words[i] != words[i + lag]:
                if i + lag - start >= max(least, 2 * lag):
                    found.setdefault((start, i + lag), lag)
                start = i + 1
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", [12, 5, 2])
def test_runs_equal_a_plain_scan(least):
    rng = random.Random(least)
    for _ in range(1500):
        letters = "abcdefghijklmnop"[: rng.choice([1, 2, 3, 4, 16])]
        words = []
        while len(words) < rng.choice([5, 12, 30, 90]):
            part = rng.choices(letters, k=rng.randint(1, 9))
            words += part * rng.choice([1, 1, 2, 3, 7])
            if rng.random() < 0.3:
                words += words[-rng.randint(1, 30) :]
        assert periodic.find_runs(words, least) == plain_runs(words, least), words


def test_texts_full_of_runs_inside_runs():
    a, b = "a", "ab"
    while len(b) < 600:
        a, b = b, b + a
    turns = "".join("ab"[bin(i).count("1") % 2] for i in range(512))
    for text in (b, turns, "ab" * 200 + "c" + "ab" * 200 + "c", ("a" * 20 + "b") * 12):
        assert periodic.find_runs(list(text)) == plain_runs(list(text), 12)


def test_long_texts_take_little_more_than_linear_time():
    rng = random.Random(5)
    part = [str(rng.randrange(50)) for _ in range(100_000)]
    began = time.monotonic()
    assert periodic.find_runs(part * 3 + ["end"]) == [(0, 300_000, 100_000)]
    assert periodic.find_runs(["la"] * 300_000) == [(0, 300_000, 1)]
    assert time.monotonic() - began < 60


def test_documents_lose_repeats_and_keep_the_rest(spark):
    loop = "so it goes on "
    rows = [(1, f"Now  {loop * 4}and\tends"), (2, None), (2, " \n"), (None, "x " * 12), (3, "x " * 11), (4, "no end " * 40_000)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, runs int, start string")
    got = {(r["doc_id"], r["text"]): [tuple(x) for x in r["runs"]] for r in periodic.periodic_runs(docs).collect()}
    assert got == {
        (1, "Now so it goes on and ends"): [(1, 16, 4)],
        (2, ""): [],
        (None, "x"): [(0, 12, 1)],
        (3, " ".join("x" * 11)): [],
        (4, "no end"): [(0, 80_000, 2)],
    }
    assert periodic.periodic_runs(docs.limit(0)).count() == 0
