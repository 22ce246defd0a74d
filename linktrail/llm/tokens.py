"""Counting tokens with a finite-state machine compiled from a tokenizer file.

Byte-pair encoding splits a word into vocabulary tokens such that every pair of
neighbours would also come out when encoded alone. So the last token of each
prefix of a word follows from the prefixes before it, and only the starts from
which a vocabulary token can still reach the current symbol matter. These
starts are the states of a deterministic transducer; each transition carries
the change in the number of tokens. States are built when first reached.

White space always returns the machine to its start state. A chunk of a long
text is therefore summed up by the text before its first white space, the
tokens between, and the text after its last. Two such summaries compose to one
(``compose``), so chunks of one text are counted in different tasks.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktrail.llm.arrow import map_rows

# Code points in one chunk of a long text.
CHUNK_CHARS = 1 << 18
# Words and states a worker remembers before it starts afresh.
MAX_WORDS = 400_000
MAX_STATES = 200_000

FINAL = 256  # added to the last byte of a word, which has tokens of its own
SPACE = regex.compile(r"[ \t\r\n]")


class TokenCounter(dict):
    """Token counts of space-separated words, computed when first asked for.

    Reads files with byte-pair merges, an end-of-word suffix and a lower-casing
    normaliser. Special tokens written inside a text count as one token each.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        suffix = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not suffix:
            raise ValueError(f"{path}: only byte-pair files with an end-of-word suffix are supported")
        byte_of = printable_bytes()

        def symbols(token: str) -> tuple[int, ...]:
            last = token.endswith(suffix)
            out = [byte_of[c] for c in (token[: -len(suffix)] if last else token)]
            return (*out[:-1], out[-1] + FINAL) if last else tuple(out)

        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.rank = {(symbols(a), symbols(b)): i for i, (a, b) in enumerate(pairs)}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"]).findall
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        # Trie of the vocabulary: node -> {symbol: child}, and the token that ends at a node.
        self.trie: list[dict[int, int]] = [{}]
        self.token_at: list[tuple[int, ...] | None] = [None]
        for token in {symbols(t) for t in model["vocab"]}:
            node = 0
            for s in token:
                if s not in self.trie[node]:
                    self.trie[node][s] = len(self.trie)
                    self.trie.append({})
                    self.token_at.append(None)
                node = self.trie[node][s]
            self.token_at[node] = token
        self.allowed: dict[tuple, bool] = {}
        self.of_piece: dict[str, int] = {}
        self.reset()

    def reset(self) -> None:
        """Forget all states but the start."""
        self.states: dict[tuple, dict] = {}
        self.start = self.state(None, ())

    def state(self, last: tuple | None, open_starts: tuple) -> dict:
        key = (last, open_starts)
        if key not in self.states:
            self.states[key] = {"key": key}
        return self.states[key]

    def merge(self, symbols: tuple[int, ...]) -> list[tuple[int, ...]]:
        """Tokens of a short string by applying the merges in order of rank."""
        parts = [(s,) for s in symbols]
        while len(parts) > 1:
            best = min(range(len(parts) - 1), key=lambda i: self.rank.get((parts[i], parts[i + 1]), 1 << 60))
            if (parts[best], parts[best + 1]) not in self.rank:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def follows(self, last: tuple | None, token: tuple) -> bool:
        """Whether ``token`` can stand after ``last`` in an encoding."""
        key = (last, token)
        if key not in self.allowed:
            if len(self.allowed) > 4 * MAX_STATES:
                self.allowed.clear()
            self.allowed[key] = self.merge((last or ()) + token) == ([last, token] if last else [token])
        return self.allowed[key]

    def step(self, state: dict, symbol: int) -> tuple[dict, int]:
        """Build the transition from ``state`` on ``symbol``: next state, change in tokens."""
        last, open_starts = state["key"]
        token, change, reached = None, 0, []
        for node, before, behind in (*open_starts, (0, last, 0)):
            child = self.trie[node].get(symbol)
            if child is None:
                continue
            found = self.token_at[child]
            if token is None and found and self.follows(before, found):
                token, change = found, behind + 1
            if self.trie[child]:
                reached.append((child, before, behind))
        state[symbol] = self.state(token, tuple((n, b, d - change) for n, b, d in reached)), change
        return state[symbol]

    def __missing__(self, word: str) -> int:
        if len(self) > MAX_WORDS:
            self.clear()
            self.of_piece.clear()
        if len(self.states) > MAX_STATES:
            self.reset()
        total, known = 0, self.of_piece
        for piece in self.pieces(word):
            if piece not in known:
                n = self.run(piece)
                if len(piece) > 64:
                    total += n
                    continue
                known[piece] = n
            total += known[piece]
        if len(word) <= 64:
            self[word] = total
        return total

    def run(self, piece: str) -> int:
        """Run the transducer over one piece and add up what its transitions emit."""
        symbols = piece.encode("utf-8", "replace")
        state, total = self.start, 0
        for s in (*symbols[:-1], symbols[-1] + FINAL):
            state, change = state.get(s) or self.step(state, s)
            total += change
        return total

    def count(self, text: str) -> int:
        """Tokens of ``text``, without any added begin or end token."""
        parts = self.special.split(text) if self.special and "<" in text else [text]
        total = len(parts) - 1
        for part in parts:
            # Lower-casing goes by character: a final capital sigma has no form of its own.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            total += sum(map(self.__getitem__, plain.replace("\n", " ").split(" ")))
        return total

    def summary(self, chunk: str) -> tuple[str, int | None, str]:
        """The chunk as text before its first white space, tokens between, text after its last.

        A chunk without white space is all in the first part, with None between.
        """
        first = SPACE.search(chunk)
        if not first:
            return chunk, None, ""
        end = max(chunk.rfind(c) for c in " \t\r\n")
        return chunk[: first.start()], self.count(chunk[first.start() : end]), chunk[end + 1 :]

    def compose(self, a: tuple, b: tuple) -> tuple:
        """The summary of two neighbouring chunks; associative."""
        if a[1] is None:
            return a[0] + b[0], b[1], b[2]
        if b[1] is None:
            return a[0], a[1], a[2] + b[0]
        return a[0], a[1] + self.count(a[2] + b[0]) + b[1], b[2]

    def close(self, summary: tuple) -> int:
        """Tokens of a whole text from its summary."""
        return self.count(summary[0]) + (summary[1] or 0) + self.count(summary[2])


def printable_bytes() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes follow
    in order from code point 256.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=1)
def shipped_counter(name: str) -> TokenCounter:
    """The counter of a shipped file; a worker keeps it from task to task."""
    return TokenCounter(SparkFiles.get(name))


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """Count the tokens of every text: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``vocabulary`` is a tokenizer file on the machine that starts the job; Spark
    ships it to the workers. One row comes back for every row of ``docs``,
    repeated rows included; a null text counts as empty (0 tokens). Texts of
    more than ``CHUNK_CHARS`` code points are counted chunk by chunk over all
    tasks. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(vocabulary)
    name = vocabulary.rsplit("/", 1)[-1]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    is_long = F.length("text") > CHUNK_CHARS

    def whole(rows: Iterator[tuple]) -> Iterator[tuple]:
        counter = shipped_counter(name)
        for doc_id, size, text in rows:
            yield doc_id, size, counter.count(text)

    def chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        counter = shipped_counter(name)
        for row, doc_id, size, at, chunk in rows:
            yield row, doc_id, size, at, counter.summary(chunk)

    def joined(rows: Iterator[tuple]) -> Iterator[tuple]:
        counter = shipped_counter(name)
        for doc_id, size, parts in rows:
            scan = accumulate(((p["part"]["head"], p["part"]["n"], p["part"]["tail"]) for p in parts), counter.compose)
            for total in scan:
                pass
            yield doc_id, size, counter.close(total)

    short = map_rows(
        texts.where(~is_long).select("doc_id", n_bytes, "text"), whole, "doc_id long, n_bytes long, n_tokens long"
    )
    starts = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / CHUNK_CHARS).cast("int"))
    cut = (
        texts.where(is_long)
        .withColumn("row", F.monotonically_increasing_id())
        .select("row", "doc_id", n_bytes, "text", F.explode(starts).alias("at"))
        .select("row", "doc_id", "n_bytes", "at", F.expr(f"substring(text, at * {CHUNK_CHARS} + 1, {CHUNK_CHARS})"))
        .repartition("row", "at")
    )
    part = "struct<head string, n long, tail string>"
    summed = map_rows(cut, chunks, f"row long, doc_id long, n_bytes long, at int, part {part}")
    long = map_rows(
        summed.groupBy("row", "doc_id", "n_bytes")
        .agg(F.sort_array(F.collect_list(F.struct("at", "part"))).alias("parts"))
        .select("doc_id", "n_bytes", "parts"),
        joined,
        "doc_id long, n_bytes long, n_tokens long",
    )
    return short.unionByName(long).withColumn("over_limit", F.col("n_tokens") > limit)
