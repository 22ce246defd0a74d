"""Jaccard groups against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from linktrail.llm import jaccard


def edited(rng, words, share):
    return [rng.choice("uvwxyz") * 4 if rng.random() < share else w for w in words]


def made_up_texts(seed: int, families: int, copies: int) -> list[str]:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(300)]
    texts = []
    for _ in range(families):
        base = rng.choices(vocabulary, k=rng.choice([1, 3, 9, 12, 20, 60, 300]))
        texts += [" ".join(edited(rng, base, rng.choice([0, 0.005, 0.01, 0.02, 0.05]))) for _ in range(copies)]
        texts.append(" ".join(base[: len(base) * 95 // 100]))
    return texts


def plain_sets(texts):
    sets = []
    for text in texts:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        k = min(3, len(words))
        sets.append({tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if k else set())
    return sets


def plain_components(ids, texts, percent=90):
    sets, root = plain_sets(texts), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        a, b = sets[i], sets[j]
        if a and b and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
            root = [root[i] if r == root[j] else r for r in root]
    return {d: min(e for e, s in zip(ids, root) if s == r) for d, r in zip(ids, root)}


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_group(percent):
    sets = [s for s in map(jaccard.shingle_set, made_up_texts(1, 60, 4)) if len(s)]
    bands = jaccard.SizeBands(percent)
    keys = [set(jaccard.group_keys(s, bands).tolist()) for s in sets]
    pairs = [(i, j) for i, j in combinations(range(len(sets)), 2) if jaccard.similar(sets[i], sets[j], percent)]
    unequal = [(i, j) for i, j in pairs if not np.array_equal(sets[i], sets[j])]
    assert len(unequal) > 50
    assert all(keys[i] & keys[j] for i, j in unequal)


def test_tree_leaves_every_similar_set_and_few_others():
    sets = [s for s in map(jaccard.shingle_set, made_up_texts(2, 50, 5)) if len(s)]
    tree, all_sets, left = jaccard.CountTree(sets, 90), np.ones(len(sets), bool), 0
    for i, own in enumerate(sets):
        found = set(tree.candidates(tree.counts[i], len(own), all_sets).tolist())
        assert {j for j, s in enumerate(sets) if jaccard.similar(own, s, 90)} <= found
        left += len(found)
    assert left < len(sets) ** 2 / 10


@pytest.mark.parametrize("block", [jaccard.BLOCK_SHINGLES, 5_000])
def test_groups_equal_a_comparison_of_all_pairs(spark, block):
    texts = made_up_texts(3, 25, 7)
    texts += [None, "", " \t\n", "One two", "one TWO", "one", "É b c d", "é b c d", "long words " * 20_000]
    ids = random.Random(4).sample(range(10_000), len(texts))
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in zip(ids, texts)], "doc_id long, text string, n int, digest string")
    got = jaccard.jaccard_groups(docs, block_shingles=block).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == plain_components(ids, texts)
    assert {r["doc_id"]: r["n_shingles"] for r in got} == dict(zip(ids, map(len, plain_sets(texts))))


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    base = " ".join(f"w{i}" for i in range(100))
    # Id 5 comes with two texts, and each belongs to a group of its own.
    rows = [(5, base), (5, base), (5, "other words here"), (7, base + " more"), (None, base + " else"), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r) for r in jaccard.jaccard_groups(docs).collect()), key=str)
    assert got == sorted([(5, 98, 5), (5, 98, 5), (5, 1, 5), (7, 99, 5), (None, 99, 5), (None, 0, None)], key=str)
    assert jaccard.jaccard_groups(docs.limit(0)).count() == 0
