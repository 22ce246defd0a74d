"""Scoring texts for toxicity with a weighted lexicon.

The lexicon holds words and word stems, each with the log-odds of the toxic
label among the texts that contain it. Texts are folded first, so that accents,
wide letters, letters of other scripts that look Latin, digits used as letters,
invisible characters and letters spaced out do not hide a word. One Aho-Corasick pass finds every entry; entries inside an exception
phrase do not count. The sum of weights, divided by the text's length, goes
through a fitted logistic curve to a score from 0 to 1.
"""

from __future__ import annotations

import math
import re
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktrail.llm.arrow import map_rows

# Insults that count before any label speaks for or against them.
SEED_WORDS = "idiot moron stupid loser scum trash worthless pathetic disgusting clown imbecile dumbass jerk".split()
SEED_WEIGHT = 3.0

# Phrases in which an entry is harmless.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "clown fish", "circus clown", "jerk chicken", "knee jerk")

# Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = str.maketrans("аеорсухіјѕԁһкмтвнοαερτυικν", "aeopcyxijsdhkmtbhoaeptuikv")
# Latin letters with accents, without them.
PLAIN = {c: base for c in range(0xC0, 0x250) if (base := unicodedata.normalize("NFD", chr(c))[0]) != chr(c)}
# Characters that show nothing.
UNSEEN = re.compile("[\u00ad\u200b-\u200f\u2060-\u2064\ufe00-\ufe0f\ufeff]+")
# A word of at least four letters with one and the same sign between them.
SPACED_OUT = re.compile(r"(?<![\w@$])[a-z013457@$]([ .*_-])(?:[a-z013457@$]\1){2,}[a-z013457@$](?![\w@$])")
# Digits and signs read as letters between letters, or at the start of a word.
DIGITS = str.maketrans("013457@$", "oieastas")
DISGUISED = re.compile(r"(?<=[a-z])[013457@$]+(?=[a-z])|(?<![\w@$])[013457@$]+(?=[a-z])")
WORD = re.compile(r"[^\W\d_]+")

STEM_CHARS = range(4, 8)

# An entry must follow at least so many different words among the toxic texts, so
# that the words of one much-copied text do not enter the lexicon.
MIN_CONTEXTS = 6
CONTEXTS = 64
# Log-odds from which an entry counts as telling: about fifty times as frequent.
MIN_ODDS = 4.0


def fold(text: str) -> str:
    """Lower-case ``text`` with look-alike letters and digits turned into Latin letters.

    Accents stay, since they tell the words of other languages from entries.
    The digit 1 becomes an i; the lexicon allows for one that stands for an l.
    """
    text = text.lower()
    if not text.isascii():
        text = UNSEEN.sub("", unicodedata.normalize("NFKC", text).lower()).translate(HOMOGLYPHS)
    text = SPACED_OUT.sub(lambda m: m[0].replace(m[1], ""), text)
    return DISGUISED.sub(lambda m: m[0].translate(DIGITS), text)


def entries_of(text: str) -> dict[str, int]:
    """Possible lexicon entries of a text: whole words as ``word.`` and stems without the dot.

    Each comes with a number for a word that it follows.
    """
    words = WORD.findall(fold(text))
    after = dict(zip(words[1:], words))
    out = {}
    for word, before in after.items():
        context = zlib.crc32(before.encode()) % CONTEXTS
        out[word + "."] = context
        for n in STEM_CHARS:
            if len(word) > n:
                out[word[:n]] = context
    return out


@dataclass
class ToxicityModel:
    """Lexicon weights, exception phrases and the logistic curve over the length-normalised sum."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    offset: float = -2.0
    machine: ahocorasick.Automaton | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"machine": None}

    def matches(self, text: str) -> list[tuple[int, int, float]]:
        """Start, end and weight of each entry outside exception phrases; at a start the longest counts.

        Whole words are also found with accents added to their letters.
        """
        if self.machine is None:
            self.machine = ahocorasick.Automaton()
            whole: dict[str, list] = {}
            for entry, weight in self.weights.items():
                whole.setdefault(entry.rstrip("."), []).append((entry.endswith("."), weight))
            for phrase in self.exceptions:
                whole.setdefault(phrase, []).append((True, None))
            # The same entries with each l written as 1, which folding takes for an i.
            whole |= {k.replace("l", "i"): v for k, v in whole.items() if "l" in k and k.replace("l", "i") not in whole}
            for key, value in whole.items():
                self.machine.add_word(key, (len(key), value))
            self.machine.make_automaton()
        found: dict[int, tuple[int, float]] = {}
        harmless = []
        plain = text if text.isascii() else text.translate(PLAIN)
        hits = [(hit, False) for hit in self.machine.iter(text)] if len(self.machine) else []
        if plain != text and len(self.machine):
            hits += [(hit, True) for hit in self.machine.iter(plain)]
        for (last, (size, kinds)), accented in hits:
            start, end = last + 1 - size, last + 1
            if accented and text[start:end] == plain[start:end]:
                continue
            if start and text[start - 1].isalpha():
                continue
            ends_word = end == len(text) or not text[end].isalpha()
            for is_whole, weight in kinds:
                if (is_whole or accented) and not (is_whole and ends_word):
                    continue
                if weight is None:
                    harmless.append((start, end))
                elif start not in found or found[start][0] <= end:
                    found[start] = (end, weight)
        return [(s, e, w) for s, (e, w) in found.items() if not any(a <= s and e <= b for a, b in harmless)]

    def density(self, text: str) -> float:
        """Logarithm of the entries' weight per thousand words."""
        text = fold(text)
        total = sum(w for _, _, w in self.matches(text))
        return math.log1p(1000 * max(total, 0.0) / max(20, text.count(" ") + 1))

    def score(self, text: str) -> float:
        return 1 / (1 + math.exp(-(self.slope * self.density(text) + self.offset)))


def fit_toxicity(texts: DataFrame, labels: DataFrame, bound: int = 4_000, support: float = 0.005) -> ToxicityModel:
    """Learn the lexicon and the curve from ``texts`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Uses at most about ``bound`` rows of each label, chosen by a hash of their
    id. An entry must stand in at least the share ``support`` of the toxic texts,
    so the number of entries does not grow with the corpus. Rows with a null id,
    text or label are ignored; without any toxic row the seed words remain.
    """
    rows = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic").distinct()
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    share = F.lit(0.0)
    for toxic, n in sizes.items():
        share = F.when(F.col("toxic") == toxic, min(1.0, bound / n)).otherwise(share)
    # At most 2 * bound ids and labels, a few hundred kilobytes.
    chosen = F.broadcast(rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000))
    sample = texts.select("doc_id", "text").where("text IS NOT NULL").join(chosen, "doc_id").select("text", "toxic")

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        seen: Counter = Counter()
        for text, _ in rows:
            seen.update(entries_of(text).items())
            if len(seen) > 300_000:
                yield from ((entry, context, n) for (entry, context), n in seen.items())
                seen.clear()
        yield from ((entry, context, n) for (entry, context), n in seen.items())

    def count_known(rows: Iterator[tuple]) -> Iterator[tuple]:
        seen: Counter = Counter()
        for text, _ in rows:
            seen.update(known & entries_of(text).keys())
        yield from seen.items()

    toxic_n, clean_n = (min(sizes.get(k, 0), bound) for k in (1, 0))
    weights = dict.fromkeys((w + "." for w in SEED_WORDS), SEED_WEIGHT)
    if toxic_n and clean_n:
        found = map_rows(sample.where("toxic = 1"), count, "entry string, context int, n long")
        counted = found.groupBy("entry").agg(F.sum("n").alias("n"), F.count_distinct("context").alias("contexts"))
        # Unrelated uses of a word would spread over about so many contexts.
        expected = CONTEXTS * (1 - F.exp(-F.col("n") / CONTEXTS))
        varied = F.col("contexts") >= F.greatest(F.lit(MIN_CONTEXTS), 0.4 * expected)
        counted = counted.where((F.col("n") >= support * toxic_n) & varied)
        inside = {r["entry"]: r["n"] for r in counted.collect()}
        known = set(inside)
        clean = map_rows(sample.where("toxic = 0"), count_known, "entry string, n long").groupBy("entry")
        outside = {r["entry"]: r["n"] for r in clean.agg(F.sum("n").alias("n")).collect()}
        weights |= select_entries(inside, outside, toxic_n, clean_n)
    model = ToxicityModel(weights)

    def densities(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text, toxic in rows:
            yield model.density(text), toxic

    points = map_rows(sample, densities, "density double, toxic int").groupBy(F.round("density", 1), "toxic").count()
    model.slope, model.offset = fit_curve([tuple(r) for r in points.collect()])
    return model


def select_entries(inside: dict, outside: dict, toxic_n: int, clean_n: int) -> dict[str, float]:
    """Entries that clearly go with the toxic label, with their log-odds.

    A likelihood ratio beyond chance for the number of entries tried decides. A stem
    gives way to a longer entry that is as frequent; what remains longer than a
    telling stem adds nothing and is dropped.
    """
    odds: dict[str, float] = {}
    base = toxic_n / (toxic_n + clean_n)
    needed = 10 + 2 * math.log(max(1, len(inside)))
    for entry, a in inside.items():
        b = outside.get(entry, 0)
        rate = a / (a + b)
        gain = 2 * (a * math.log(rate / base) + (b * math.log((1 - rate) / (1 - base)) if b else 0))
        weight = math.log((a + 0.5) / (toxic_n + 1)) - math.log((b + 0.5) / (clean_n + 1))
        if gain >= needed and weight >= MIN_ODDS:
            odds[entry] = weight

    def stems(entry: str) -> list[str]:
        return [entry[:n] for n in STEM_CHARS if n < len(entry.rstrip(".")) or (n == len(entry) - 1 and entry[-1] == ".")]

    for entry in sorted(odds, key=len):
        for stem in stems(entry):
            if stem in odds and inside[entry] >= 0.9 * inside[stem]:
                del odds[stem]
    return {e: round(w, 4) for e, w in odds.items() if not any(odds.get(stem, -9) >= w - 1 for stem in stems(e))}


def fit_curve(points: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Slope and offset of a logistic curve through (density, label, count) by Newton's method."""
    if len({y for _, y, _ in points}) < 2:
        return 1.0, -2.0
    x, y, n = (np.array(v, float) for v in zip(*points))
    design, beta, prior = np.c_[x, np.ones_like(x)], np.zeros(2), np.diag([0.1, 0.01])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (n * (y - p)) - prior @ beta
        step = np.linalg.solve((design * (n * p * (1 - p))[:, None]).T @ design + prior, slope)
        beta += np.clip(step, -2, 2)
        if abs(step).max() < 1e-6:
            break
    return max(0.0, float(beta[0])), float(beta[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Score every text: ``doc_id, score, predicted, terms``.

    ``terms`` lists the distinct entries found. One row comes back for each row
    of ``docs``; null and empty texts get the lowest score. Other columns of
    ``docs`` are ignored.
    """

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            text = text or ""
            score = model.score(text)
            folded = fold(text)
            terms = sorted({folded[s:e] for s, e, _ in model.matches(folded)}) if score > empty else []
            yield doc_id, score, int(score >= threshold), terms

    empty = model.score("")
    return map_rows(
        docs.select("doc_id", "text"), run, "doc_id long, score double, predicted int, terms array<string>"
    )
