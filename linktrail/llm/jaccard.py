"""Near-duplicate groups by the Jaccard similarity of word shingles.

Each document is a set of hashed shingles, and a hash puts every shingle in one of
some groups. The groups are used twice:

* **To find who may be similar.** Two sets that differ in at most k shingles agree in
  at least one of k + 1 groups. So sets meet by the content of whole groups, and sets
  that meet, directly or through others, form a region. A line that many documents
  share is only a part of its group and brings nobody together.
* **As a point.** The sizes of a set's groups are its coordinates in an R-tree over
  its region. Two sets have no more in common than the sum of the smaller coordinates,
  and a set has no more in common with any set of a box than with the box's upper
  corner. What these bounds don't rule out is compared exactly, unless both sets are
  already known to belong together.

A region too big for one task is dealt over several. Only its sets that are still
apart from its largest group then go round all of them.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linktrail.llm.arrow import map_rows
from linktrail.llm.simhash import UPPER, WORD, connected
from linktrail.session import work_dir

DIMENSIONS = 256
LEAF = 16
# What one task holds at once of a region: shingles, and as many for each set's coordinates.
BLOCK_SHINGLES = 4_000_000
SET_COST = 1_000


def shingle_set(text: str | None, shingle_words: int = 3) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; all words at once if they are fewer."""
    text = text or ""
    words = WORD.findall(text.lower() if text.isascii() else UPPER.sub(lambda m: m[0].lower(), text))
    k = min(shingle_words, len(words))
    if not k:
        return np.zeros(0, np.uint64)
    shingles = set(map(" ".join, zip(*(words[i:] for i in range(k)))))
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(0)), np.uint64, len(shingles)))


def digest(shingles: np.ndarray) -> str:
    return xxhash.xxh3_128_hexdigest(shingles.tobytes())


class SizeBands:
    """Ranges of set sizes, such that similar sets lie in the same or in neighbouring ones."""

    def __init__(self, percent: int):
        self.percent, self.starts = percent, [1]

    def of(self, size: int) -> int:
        while self.starts[-1] <= size:
            last = self.starts[-1]
            self.starts.append(max(last + 1, (last - 1) * 100 // self.percent + 1))
        return bisect_right(self.starts, size) - 1

    def groups(self, band: int) -> int:
        """One more than the shingles in which a set of this band and a similar one no smaller can differ."""
        return (100 - self.percent) * (self.starts[band + 1] - 1) // self.percent + 1


def group_keys(shingles: np.ndarray, bands: SizeBands) -> np.ndarray:
    """Hashes of the groups' contents, for the set's own band and for the one below.

    An empty group says nothing. While there is one, the shingles are grouped once
    more in another way, so that similar sets always share a group with content.
    """
    own = bands.of(len(shingles))
    found = [np.zeros(0, np.uint64)]
    for band in range(max(own - 1, 0), own + 1):
        groups, way = bands.groups(band), 0
        full = groups == 1  # only equal sets are similar here
        while not full:
            way += 1
            mixed = (shingles ^ np.uint64(way)) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            group = mixed % np.uint64(groups)
            order = np.argsort(group, kind="stable")
            names, starts = np.unique(group[order], return_index=True)
            content = np.add.reduceat((mixed * np.uint64(0xBF58476D1CE4E5B9))[order], starts)
            salt = np.uint64(xxhash.xxh64_intdigest(f"{band} {way}"))
            found.append(content ^ (names + np.uint64(1)) * salt)
            full = len(names) == groups
    return np.concatenate(found).view(np.int64)


class CountTree:
    """An R-tree over the group sizes of some sets, to find sets that can be similar to a given one."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        self.counts = np.array([coordinates(s) for s in sets])
        self.order = np.concatenate(self._leaves(np.arange(len(sets))))
        # Upper corners and smallest sizes of the boxes, from leaves to the root.
        self.levels = []
        corner, least = self.counts[self.order], self.sizes[self.order]
        while len(corner) > LEAF:
            starts = np.arange(0, len(corner), LEAF)
            corner, least = np.maximum.reduceat(corner, starts), np.minimum.reduceat(least, starts)
            self.levels.append((corner, least))

    def _leaves(self, points: np.ndarray) -> list[np.ndarray]:
        """Points in the order of the leaves: split by the widest coordinate into full leaves."""
        if len(points) <= LEAF:
            return [points]
        part = self.counts[points]
        by = np.argsort(part[:, np.argmax(np.ptp(part, axis=0))], kind="stable")
        half = (len(points) // 2 + LEAF - 1) // LEAF * LEAF
        return self._leaves(points[by[:half]]) + self._leaves(points[by[half:]])

    def _possible(self, corner: np.ndarray, least: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
        most = np.minimum(corner, counts).sum(axis=1)
        return most * (100 + self.percent) >= self.percent * (least + size)

    def candidates(self, counts: np.ndarray, size: int, wanted: np.ndarray) -> np.ndarray:
        """Which of the ``wanted`` sets (a mask) the bounds leave, in no order."""
        boxes = np.arange(LEAF)
        for corner, least in reversed(self.levels):
            boxes = boxes[boxes < len(corner)]
            boxes = boxes[self._possible(corner[boxes], least[boxes], counts, size)]
            boxes = (boxes[:, None] * LEAF + np.arange(LEAF)).ravel()
        found = self.order[boxes[boxes < len(self.order)]]
        found = found[wanted[found]]
        return found[self._possible(self.counts[found], self.sizes[found], counts, size)]


def coordinates(shingles: np.ndarray) -> np.ndarray:
    return np.bincount((shingles % np.uint64(DIMENSIONS)).astype(np.int64), minlength=DIMENSIONS)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if len(a) > len(b):
        a, b = b, a
    common = int((b[np.minimum(b.searchsorted(a), len(b) - 1)] == a).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def links_within(ids: list[int], sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect exactly the sets that similar pairs connect, without listing all pairs."""
    tree, root, later = CountTree(sets, percent), np.arange(len(sets)), np.ones(len(sets), bool)
    for i, own in enumerate(sets):
        later[i] = False
        for j in tree.candidates(tree.counts[i], len(own), later & (root != root[i])):
            if root[i] != root[j] and similar(own, sets[j], percent):
                root[root == root[j]] = root[i]
                yield ids[i], ids[int(j)]


def links_to(
    tree: CountTree, ids: list[int], sets: list[np.ndarray], labels: np.ndarray, own: np.ndarray, label: int
) -> Iterator[int]:
    """One similar set of each other component that the set ``own`` of component ``label`` touches."""
    met = {label}
    for j in tree.candidates(coordinates(own), len(own), labels != label):
        if labels[j] not in met and similar(own, sets[j], tree.percent):
            met.add(labels[j])
            yield ids[int(j)]


def jaccard_groups(
    docs: DataFrame, shingle_words: int = 3, percent: int = 90, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Group documents linked by shingle sets of at least ``percent`` Jaccard similarity.

    Returns ``doc_id, n_shingles, component_id`` for each row of ``docs``, repeated rows
    included; groups are connected components, named by their smallest doc_id. Words
    are compared without regard to the case of A to Z. A text without words, or null,
    has no shingle and stands alone. Null ids never name a group unless it holds
    nothing else. Other columns are ignored.
    """
    if not 50 <= percent <= 99:
        raise ValueError("percent must be from 50 to 99")
    spark = docs.sparkSession

    def stored(df: DataFrame, label: str) -> DataFrame:
        path = work_dir(spark, label)
        df.write.parquet(path)
        return spark.read.parquet(path)

    def mark(rows: Iterator[tuple]) -> Iterator[tuple]:
        bands = SizeBands(percent)
        for doc_id, text in rows:
            found = shingle_set(text, shingle_words)
            yield doc_id, len(found), digest(found), group_keys(found, bands) if len(found) else []

    texts = docs.select("doc_id", "text")
    marked = stored(map_rows(texts, mark, "doc_id long, n_shingles long, digest string, keys array<long>"), "shingles")
    # Equal sets are one from here on.
    sets = marked.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("keys").alias("keys")
    )
    sets = stored(sets.withColumn("print", F.monotonically_increasing_id()), "sets")
    labels = sets.select("print", "first_id")
    links = similar_sets(texts, sets, stored, shingle_words, percent, block_shingles)
    named = connected(labels, links).join(sets.select("print", "digest"), "print").select("digest", "component_id")
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return marked.join(named, "digest", "left").select("doc_id", "n_shingles", alone.alias("component_id"))


def similar_sets(texts: DataFrame, sets: DataFrame, stored, shingle_words: int, percent: int, block_shingles: int) -> DataFrame:
    """Links ``a, b`` that connect the sets which similar pairs connect."""
    keyed = sets.select("print", F.explode("keys").alias("key"))
    before = F.lag("print").over(Window.partitionBy("key").orderBy("print"))
    meets = stored(keyed.select(before.alias("a"), F.col("print").alias("b")).where("a < b").distinct(), "meets")
    ends = meets.select(F.col("a").alias("print")).union(meets.select("b")).distinct()
    members = sets.join(ends, "print").select("print", "first_id", "n", "digest")
    regions = connected(ends.withColumn("first_id", F.col("print")), meets).withColumnRenamed("component_id", "region")
    members = stored(members.join(regions, "print"), "members")
    weights = members.groupBy("region").agg(
        F.ceil(F.sum(F.col("n") + SET_COST) / block_shingles).cast("long").alias("blocks")
    )
    blocks = members.join(weights, "region").withColumn("block", F.pmod(F.xxhash64("print"), F.col("blocks")))
    # A row's id may be repeated with another text: the digest tells which one is meant.
    wanted = texts.join(blocks, texts["doc_id"].eqNullSafe(blocks["first_id"])).drop("doc_id", "first_id", "n")
    wanted = stored(wanted, "regions")

    def sets_of(rows: Iterator[tuple]) -> Iterator[tuple]:
        seen = None
        for _, _, side, node, label, wanted_digest, text in rows:
            if (side, node) != seen:
                found = shingle_set(text, shingle_words)
                if digest(found) == wanted_digest:
                    seen = side, node
                    yield side, node, label, found

    def inside(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, block in groupby(rows, lambda row: row[:2]):
            held = list(sets_of(block))
            yield from links_within([h[1] for h in held], [h[3] for h in held], percent)

    def across(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, block in groupby(rows, lambda row: row[:2]):
            for side, held in groupby(sets_of(block), lambda row: row[0]):
                if side == 0:
                    held = list(held)
                    ids, found = [h[1] for h in held], [h[3] for h in held]
                    tree, marks = CountTree(found, percent), np.array([h[2] for h in held])
                else:
                    for _, node, label, own in held:
                        yield from zip(repeat(node), links_to(tree, ids, found, marks, own, label))

    def dealt(rows: DataFrame, find) -> DataFrame:
        columns = ["region", "block", "side", "print", "label", "digest", "text"]
        placed = rows.select(*columns).repartition("region", "block").sortWithinPartitions(*columns[:4])
        return map_rows(placed, find, "a long, b long")

    blocked = wanted.withColumns({"side": F.lit(0), "label": F.lit(0).cast("long")})
    links = stored(dealt(blocked, inside), "links")
    large = wanted.where("blocks > 1")
    if large.isEmpty():
        return links
    so_far = connected(members.select("print", F.col("print").alias("first_id")), links)
    large = large.join(so_far.withColumnRenamed("component_id", "label"), "print").withColumn("side", F.lit(0))
    large = stored(large, "large")
    home = large.groupBy("region", "label").count().groupBy("region").agg(F.max_by("label", "count").alias("home"))
    apart = large.join(home, "region").where("label != home").drop("home", "block")
    apart = apart.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("side", F.lit(1))
    return links.union(stored(dealt(large.unionByName(apart), across), "links"))
