"""Finding benchmark passages in training texts, edited and paraphrased copies included.

A document is aligned with an item by Smith-Waterman wherever both have enough
pairs of neighbouring words in common. How many are enough follows from the
threshold: a copy with fewer cannot reach it. So changed, missing and added
words lower the score but do not hide the copy.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktrail.llm.arrow import map_rows

# Scripts without spaces between words: Thai to Burmese, Khmer, kana, Han. Each character counts as a word.
UNSPACED = "\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U000323af"
WORD = re.compile(rf"[{UNSPACED}]|[^\W_{UNSPACED}]+")
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5

# Items of fewer words match only word for word: a part of them says nothing about a document.
MIN_WORDS = 5

# Characters of benchmark text held by each worker at once; more takes more passes.
BLOCK_CHARS = 20_000_000


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def align(item: np.ndarray, passage: np.ndarray) -> float:
    """Best local alignment of two sequences of word numbers, as a share of the item's length.

    Follows the item word by word. Gaps cost the same for each word, so the best
    gap that ends at each place is a running maximum.
    """
    slope = -GAP * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(new + slope) - slope
        best = max(best, float(row.max()))
    return best / (MATCH * max(1, len(item)))


class BenchmarkIndex:
    """Benchmark items by their pairs of neighbouring words, and short items by all their words."""

    def __init__(self, items: list[tuple[int, str]], threshold: float):
        self.threshold = threshold
        self.numbers: dict[str, int] = {}
        self.short: dict[int, dict[tuple, list[int]]] = defaultdict(lambda: defaultdict(list))
        self.items: list[tuple[int, np.ndarray, int]] = []  # id, words, least seeds of a copy
        for item_id, text in items:
            words = words_of(text)
            code = np.array([self.numbers.setdefault(w, len(self.numbers)) for w in words], np.int64)
            if len(words) < MIN_WORDS:
                if words:
                    self.short[len(words)][tuple(code.tolist())].append(item_id)
                continue
            self.items.append((item_id, code, self.least_pairs(len(code))))
        self.short = {n: dict(found) for n, found in self.short.items()}
        common = Counter(pair for _, code, _ in self.items for pair in self.pairs(code).tolist())
        self.seeds: dict[int, list[int]] = defaultdict(list)
        for k, (item_id, code, least) in enumerate(self.items):
            # The commonest pairs are no seeds, but only so many that every copy still has some.
            ranked = sorted(self.pairs(code).tolist(), key=lambda pair: (common[pair], pair))
            left_out = (least - 1) // 2
            for pair in set(ranked[: len(ranked) - left_out]):
                self.seeds[pair].append(k)
            self.items[k] = item_id, code, least - left_out

    @staticmethod
    def pairs(code: np.ndarray) -> np.ndarray:
        """A number for each two neighbouring words; negative if one of them is in no item."""
        first, second = code[:-1], code[1:]
        return np.where((first < 0) | (second < 0), -1, (first << 32) | second)

    def most_edits(self, length: int) -> int:
        """Changed, missing and added words with which a copy can still reach the threshold."""
        return math.floor((1 - self.threshold) * length * MATCH / -max(MISMATCH, GAP) + 1e-9)

    def least_pairs(self, length: int) -> int:
        """Pairs that such a copy keeps: each edit parts at most one more."""
        return max(1, length - 1 - self.most_edits(length))

    def passages(self, at: list[int], least: int, length: int) -> list[list[int]]:
        """First word and word after the last of all places that can hold a copy; they do not overlap.

        ``at`` has the places of the item's seeds in order.
        """
        reach = length + self.most_edits(length)
        out: list[list[int]] = []
        for first, last in zip(at, at[least - 1 :]):
            if last - first >= reach:
                continue
            start, end = max(0, last + 2 - reach), first + reach
            if out and start <= out[-1][1]:
                out[-1][1] = end
            else:
                out.append([start, end])
        return out

    def matches(self, text: str | None) -> list[tuple[int, float]]:
        """Items that the text contains, with their alignment scores."""
        words = words_of(text)
        code = np.fromiter((self.numbers.get(w, -1) for w in words), np.int64, len(words))
        out = []
        for n, items in self.short.items():
            for found in items.keys() & set(zip(*(code[i:].tolist() for i in range(n)))):
                out += [(item_id, 1.0) for item_id in items[found]]
        pairs = self.pairs(code)
        known = np.flatnonzero(pairs >= 0)
        places: dict[int, list[int]] = defaultdict(list)
        for at, pair in zip(known.tolist(), pairs[known].tolist()):
            for k in self.seeds.get(pair, ()):
                places[k].append(at)
        for k, at in places.items():
            item_id, item, least = self.items[k]
            if len(at) < least:
                continue
            best = max((align(item, code[a:b]) for a, b in self.passages(at, least, len(item))), default=0.0)
            if best >= self.threshold:
                out.append((item_id, best))
        return out


def benchmark_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of a bounded number of characters, by id."""
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    block, size = [], 0
    for row in items.orderBy("item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, item_id, score``, one row for each pair.

    ``score`` is the alignment score as a share of an exact copy's. Items of fewer
    than ``MIN_WORDS`` words match where all their words follow one another. Null
    texts and texts without words match nothing. A copy without two neighbouring
    words of the item is not found; from a threshold of 0.6 on, that takes an item
    of five words with another word put into each gap. The benchmark is shipped to
    the workers in blocks of about ``BLOCK_CHARS``. Repeated rows of ``docs`` give
    one result.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, score double"
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    found = spark.createDataFrame([], schema)
    for block in benchmark_blocks(benchmark):
        index = spark.sparkContext.broadcast(BenchmarkIndex(block, threshold))

        def seek(rows: Iterator[tuple], index=index) -> Iterator[tuple]:
            for doc_id, text in rows:
                yield from ((doc_id, item_id, score) for item_id, score in index.value.matches(text))

        found = found.union(map_rows(texts, seek, schema))
    return found.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))
