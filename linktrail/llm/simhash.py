"""Near-duplicate groups by SimHash fingerprints and multi-index hashing.

Two 64-bit fingerprints that differ in at most three bits differ in at most one
bit of their upper or lower half. So each fingerprint looks up its halves, and
the 32 neighbours of each half, in a table of all halves, and only the matches
are compared in full. Equal fingerprints are merged before, so copies cost one
row each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktrail.llm.arrow import map_rows
from linktrail.session import work_dir

UPPER = re.compile("[A-Z]+")
WORD = re.compile(r"[^ \t-\r]+")
HALF_BITS = 32
SEED = 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles; 0 without any word.

    A bit is 1 if it is set in over half of the shingles' XXH64 values.
    """
    text = text or ""
    text = text.lower() if text.isascii() else UPPER.sub(lambda m: m[0].lower(), text)
    words = WORD.findall(text)
    if not words:
        return 0
    k = min(shingle_words, len(words))
    counts, total = np.zeros(64, np.int64), len(words) - k + 1
    for at in range(0, total, 1 << 16):  # blocks, so that long texts need no long arrays
        part = words[at : at + (1 << 16) + k - 1]
        shingles = map(" ".join, zip(*(part[i:] for i in range(k))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked: ``doc_id, fingerprint, component_id``.

    Fingerprints link if at most ``max_bits`` (0 to 3) bits differ, and groups are
    connected components, named by their smallest doc_id. Texts that are null or
    have no word share the fingerprint zero. One row comes back for each row of
    ``docs``, repeated rows included; other columns are ignored. Null ids never
    name a group unless it holds nothing else.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3")
    spark = docs.sparkSession

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            value = fingerprint(text, shingle_words)
            yield doc_id, value - (1 << 64) if value >> 63 else value

    prints = work_dir(spark, "fingerprints")
    map_rows(docs.select("doc_id", "text"), run, "doc_id long, print long").write.parquet(prints)
    marked = spark.read.parquet(prints)
    classes = marked.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    labels = connected(classes, close_pairs(classes.select("print"), max_bits))
    return marked.join(labels, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints that differ in at most ``max_bits`` bits."""
    low = F.col("print").bitwiseAND(F.lit((1 << HALF_BITS) - 1))
    high = F.shiftrightunsigned("print", HALF_BITS)
    halves = F.array(*(F.struct(F.lit(i).alias("side"), h.alias("half")) for i, h in enumerate((low, high))))
    table = prints.select(F.col("print").alias("b"), F.inline(halves))
    # The half itself and, where more than one bit may differ, its neighbours.
    masks = [0, *(1 << i for i in range(HALF_BITS))] if max_bits > 1 else [0]
    probes = prints.select(F.col("print").alias("a"), F.inline(halves)).select(
        "a", "side", F.col("half"), F.explode(F.array(*(F.lit(m).cast("long") for m in masks))).alias("mask")
    )
    probes = probes.select("a", "side", F.col("half").bitwiseXOR(F.col("mask")).alias("half"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return probes.join(table.hint("shuffle_hash"), ["side", "half"]).where((F.col("a") < F.col("b")) & near).select("a", "b")


def connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Smallest ``first_id`` reachable from each node: ``print, component_id``.

    Each round links every node's larger neighbours to its smallest one, then its
    smaller neighbours likewise. Both steps keep components and shorten paths, so
    the number of rounds grows with the logarithm of their length. Every round is
    written to shared storage.
    """
    spark = nodes.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        path = work_dir(spark, "links")
        df.write.parquet(path)
        return spark.read.parquet(path)

    def star(pairs: DataFrame) -> DataFrame:
        """Link the neighbours ``v`` of each ``u`` to the smallest of them and ``u``."""
        least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        return pairs.join(least, "u")

    links = stored(links.distinct())
    before = None
    while True:
        both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
        large = star(both).where("v > u").select(F.col("m").alias("a"), F.col("v").alias("b")).where("a < b").distinct()
        down = large.select(F.col("b").alias("u"), F.col("a").alias("v"))
        small = star(down)
        links = stored(
            small.select(F.col("m").alias("a"), F.col("v").alias("b"))
            .union(small.select("m", "u"))
            .where("a < b")
            .distinct()
        )
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    # Every link now leads from a component's smallest fingerprint to another member.
    roots = nodes.join(links.select(F.col("b").alias("print"), "a"), "print", "left").select(
        "print", "first_id", F.coalesce("a", "print").alias("root")
    )
    named = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return roots.join(named, "root").select("print", "component_id")
