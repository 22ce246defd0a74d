"""Identifying the language of texts, and of spans inside mixed texts.

Each word is scored by character statistics of the languages that use its
script. Viterbi decoding with a penalty for switching then finds the best
sequence of languages, so a borrowed word does not break a span but a quoted
passage does. The text's language is the one that covers most of its words.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linktrail.llm.arrow import map_rows, prepare_workers

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"

# First and last code points of the scripts that tell languages apart.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "thai": [(0xE00, 0xE7F)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x323AF)],
}

# Words a worker remembers before it starts afresh.
MAX_WORDS = 300_000


def script_of(word: str) -> str:
    """The script of the word's first letter."""
    c = ord(word[0])
    return next((name for name, spans in SCRIPTS.items() if any(a <= c <= b for a, b in spans)), "other")


@dataclass
class LanguageModel:
    """Trigram statistics by language, the scripts of each language, and the switching penalty."""

    languages: list[str]
    scores: dict[str, list[float]]  # trigram -> log-probability of its last letter, by language
    unseen: list[float]
    scripts: dict[str, list[bool]]  # script -> which languages use it
    penalty: float = 8.0
    rows: dict[str, int] = field(default_factory=dict, repr=False)
    table: np.ndarray | None = field(default=None, repr=False)

    def word_scores(self, word: str) -> list[float]:
        """Log-likelihood of the word by language, relative to the best; others' scripts rule them out."""
        padded = f"^{word}$"
        grams = [self.scores.get(padded[i : i + 3], self.unseen) for i in range(len(padded) - 2)]
        total = [sum(column) for column in zip(*grams)]
        uses = self.scripts.get(script_of(word))
        if uses and any(uses):
            total = [t if ok else -math.inf for t, ok in zip(total, uses)]
        best = max(total)
        return [max(t - best, -30.0) for t in total]

    def matrix(self, words: list[str]) -> np.ndarray:
        """Scores of a text's words: one row for each word, one column for each language."""
        if self.table is None or len(self.rows) > MAX_WORDS:
            self.rows, self.table = {}, np.zeros((1024, len(self.languages)))
        rows = self.rows
        for w in [w for w in set(words) if w not in rows]:
            if len(rows) == len(self.table):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            self.table[len(rows)] = self.word_scores(w)
            rows[w] = len(rows)
        return self.table[np.fromiter(map(rows.__getitem__, words), np.int64, len(words))]

    def spans(self, words: list[str]) -> list[tuple[int, int, int]]:
        """Best spans of one language each: first word, one past the last, index of the language."""
        scores = self.matrix(words)
        best = int(np.argmax(scores.sum(axis=0)))
        # What the others together gain over the best one in any stretch of words, each
        # word in the language that suits it. If no stretch gains the price of one
        # switch, no switch can pay. No word scores below -30.
        others = np.delete(scores, best, axis=1).max(axis=1, initial=-30.0)
        gain = np.cumsum(others - scores[:, best])
        low = np.minimum(np.minimum.accumulate(gain), 0)
        low = np.concatenate([[0.0], low[:-1]])
        if float((gain - low).max()) <= self.penalty:
            return [(0, len(words), best)]
        return decode(scores, self.penalty)

    def label(self, text: str | None) -> tuple[str, float, list[tuple[str, int, int]]]:
        """Language of a text, the share of its words in that language, and its spans."""
        words = WORD.findall((text or "").lower())
        # Signs such as fractions count as words, but not as letters.
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0, []
        spans = self.spans(words)
        covered: Counter = Counter()
        for a, b, k in spans:
            covered[k] += b - a
        top = min(covered, key=lambda k: (-covered[k], k))
        return self.languages[top], covered[top] / len(words), [(self.languages[k], a, b) for a, b, k in spans]

    def __getstate__(self) -> dict:
        return self.__dict__ | {"rows": {}, "table": None}


def decode(scores: np.ndarray, penalty: float) -> list[tuple[int, int, int]]:
    """Viterbi decoding where each change of language costs ``penalty``; ties keep the language."""
    total = list(scores[0])
    back = []
    for row in scores[1:].tolist():
        top = max(range(len(total)), key=total.__getitem__)
        switched = total[top] - penalty
        back.append([top if switched > t else k for k, t in enumerate(total)])
        total = [max(t, switched) + s for t, s in zip(total, row)]
    state = max(range(len(total)), key=total.__getitem__)
    end, spans = len(scores), []
    for i in range(len(back) - 1, -1, -1):
        before = back[i][state]
        if before != state:
            spans.append((i + 1, end, state))
            end, state = i + 1, before
    return [(0, end, state), *reversed(spans)]


def fit_language(texts: DataFrame, bound: int = 4_000) -> LanguageModel:
    """Learn from ``texts`` (doc_id, text, lang): about ``bound`` whole texts of each language.

    A hash of the id chooses the texts. Rows with a null text, id or language are
    ignored. A language uses a script if a hundredth of its words are written in it.
    """
    known = texts.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL AND doc_id IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], {}, [], {})
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, bound / n))))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        words: dict[str, Counter] = defaultdict(Counter)
        for text, lang in rows:
            words[lang].update(WORD.findall(text.lower()))
            if sum(map(len, words.values())) > MAX_WORDS:
                yield from grams(words)
                words.clear()
        yield from grams(words)

    def grams(words: dict[str, Counter]) -> Iterator[tuple]:
        for lang, counts in words.items():
            found: Counter = Counter()
            for w, n in counts.items():
                found["script:" + script_of(w)] += n
                padded = f"^{w}$"
                for i in range(len(padded) - 2):
                    found[padded[i : i + 3]] += n
            yield from ((lang, g, n) for g, n in found.items())

    counted = map_rows(chosen.select("text", "lang"), count, "lang string, gram string, n long")
    rows = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).collect()
    languages = sorted(sizes)
    at = {lang: k for k, lang in enumerate(languages)}
    seen: dict[str, list[float]] = defaultdict(lambda: [0.0] * len(languages))
    scripts: dict[str, list[float]] = defaultdict(lambda: [0.0] * len(languages))
    for lang, gram, n in rows:
        if gram.startswith("script:"):
            scripts[gram[7:]][at[lang]] += n
        else:
            seen[gram][at[lang]] += n
    pairs: dict[str, list[float]] = defaultdict(lambda: [0.0] * len(languages))
    for gram, counts in seen.items():
        pairs[gram[:2]] = [a + b for a, b in zip(pairs[gram[:2]], counts)]
    letters = len({g[2] for g in seen}) + 1
    smooth = 0.5
    scores = {
        g: [math.log((c + smooth) / (t + smooth * letters)) for c, t in zip(counts, pairs[g[:2]])]
        for g, counts in seen.items()
    }
    words = [sum(column) or 1.0 for column in zip(*scripts.values())] or [1.0] * len(languages)
    uses = {s: [c >= 0.01 * w for c, w in zip(counts, words)] for s, counts in scripts.items()}
    return LanguageModel(languages, scores, [math.log(1 / letters)] * len(languages), uses)


def label_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Label every text: ``doc_id, lang_pred, score, spans``.

    ``score`` is the share of words in spans of the predicted language. ``spans``
    holds language, first word and the word after the last. Null texts and texts
    without a letter get ``und``, score 0 and no span. One row comes back for each
    row of ``docs``; its other columns are ignored.
    """

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            lang, score, spans = model.label(text)
            yield doc_id, lang, score, [{"lang": k, "first": a, "after": b} for k, a, b in spans]

    schema = "doc_id long, lang_pred string, score double, spans array<struct<lang string, first int, after int>>"
    return map_rows(docs.select("doc_id", "text"), run, schema)


def language_of(docs: DataFrame, model: LanguageModel) -> Column:
    """The language of each ``text`` as a column of ``docs``, for filters that keep whole rows."""
    prepare_workers(docs.sparkSession)

    @F.pandas_udf("string")
    def label(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: model.label(text)[0])

    return label(docs["text"])
