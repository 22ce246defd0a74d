"""The trie of shared beginnings among conversations that branch off each other.

A branched conversation is the head of another one and the rest of its own turns. It
is never written out: a prefix is known by its fingerprint, the exclusive or of the
hashes of its turns at their places. Fingerprints of a head and of a tail combine to
that of the whole, so each stored turn is hashed once for each place it has. Prefixes
with one fingerprint are one node of the trie. That their turns are equal is then
checked by the digests of the stored turns; should two differ, all is hashed anew.

Sums over a subtree need no walk through the trie. Each node is counted once, on the
path of its smallest conversation. A node's sum is what lies from its depth on along
the paths of all conversations through it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, count, groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linktrail.llm.arrow import map_rows
from linktrail.session import work_dir

NODE = ["depth", "high", "low"]
WORD = r"[^\x20\x09-\x0D]+"
# Conversation ids in one piece of a node's list.
PIECE = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes`` has a row for each node, ``ends`` the conversations that end there.

    Both have the columns ``depth, high, low``, which name a node. Nodes also have
    ``conv_id`` (their smallest member), ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` and ``saved_tokens``: words that a store of the subtree saves by keeping
    shared turns once.
    """

    nodes: DataFrame
    ends: DataFrame


def stored(df: DataFrame, label: str) -> DataFrame:
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, place, content, words``: turns from place 1, with a digest of role and text."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", role, text))
    return turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        place.cast("long").alias("place"),
        F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256).alias("content"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )


def plan_branches(numbered: DataFrame, branches: DataFrame) -> DataFrame:
    """``conv_id, base_id, head, taken, size``: turns cut off, turns taken from the base, and turns in all."""
    sizes = numbered.groupBy("conv_id").agg(F.count("*").alias("own"))
    bases = sizes.select(F.col("conv_id").alias("base_id"), F.col("own").alias("base_size"))
    head = F.greatest(F.coalesce("head", F.lit(0)), F.lit(0)).cast("long")
    known = sizes.join(branches.select("conv_id", "base_id", "head"), "conv_id", "left").withColumn("head", head)
    taken = F.least("head", F.coalesce("base_size", F.lit(0)))
    return known.join(bases, "base_id", "left").select(
        "conv_id", "base_id", "head", taken.alias("taken"), (taken + F.greatest(F.col("own") - F.col("head"), F.lit(0))).alias("size")
    )


def fingerprints(place: Column, seed: int, bits: int, order) -> list[Column]:
    """Two fingerprints of the turns so far, at their places."""
    terms = (F.shiftrightunsigned(F.xxhash64(F.lit(2 * seed + i), place, "content"), 64 - bits) for i in (0, 1))
    return [F.bit_xor(term).over(order).alias(name) for term, name in zip(terms, NODE[1:])]


def rebuilt_prefixes(numbered: DataFrame, plan: DataFrame, seed: int, bits: int) -> DataFrame:
    """``conv_id, depth, high, low, content, words``: each prefix of each rebuilt conversation."""
    order = Window.partitionBy("conv_id").orderBy("place")
    turn = ["content", "words"]
    bases = plan.where("taken > 0").groupBy("base_id").agg(F.max("taken").alias("most"))
    heads = numbered.join(bases, numbered["conv_id"] == bases["base_id"]).where("place <= most")
    heads = stored(heads.select("base_id", "place", *turn, *fingerprints(F.col("place"), seed, bits, order)), "heads")
    start = heads.select("base_id", F.col("place").alias("taken"), *(F.col(c).alias(f"head_{c}") for c in NODE[1:]))
    joined = plan.join(start, ["base_id", "taken"], "left")
    depth = F.col("place") - F.col("head") + F.col("taken")
    tails = numbered.join(joined, "conv_id").where("place > head")
    tails = tails.select("conv_id", depth.alias("depth"), *turn, "head_high", "head_low", *fingerprints(depth, seed, bits, order))
    whole = (F.col(c).bitwiseXOR(F.coalesce(f"head_{c}", F.lit(0))).alias(c) for c in NODE[1:])
    columns = ["conv_id", *NODE, *turn]
    zero = F.lit(0).cast("long")
    roots = plan.select("conv_id", *(zero.alias(c) for c in NODE), F.lit("").alias("content"), zero.alias("words"))
    return (
        roots.unionByName(plan.join(heads, "base_id").where("place <= taken").withColumnRenamed("place", "depth").select(columns))
        .unionByName(tails.select("conv_id", "depth", *whole, *turn))
    )


def prefix_trie(turns: DataFrame, branches: DataFrame, bits: int = 64) -> PrefixTrie:
    """Build the trie of conversations after branching.

    ``turns`` has ``conv_id, turn, role, text``. Turns come in order of ``turn`` (null
    first), equal ones by role and text; null roles and texts are empty. Rows without
    a ``conv_id`` belong to no conversation and are left out. ``branches`` has at most
    one row ``conv_id, base_id, head`` for a conversation: its first ``head`` turns are
    replaced by those of the base as stored, which may be fewer or none. Nodes lie
    ``depth`` turns below the root. Without any conversation there is no node.
    """
    numbered = stored(number_turns(turns), "turns")
    plan = stored(plan_branches(numbered, branches), "branches")
    for seed in count():
        prefixes = stored(rebuilt_prefixes(numbered, plan, seed, bits), "prefixes")
        nodes = prefixes.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.min("content").alias("content"),
            F.max("content").alias("other"),
            F.min("words").alias("words"),
        )
        nodes = stored(nodes, "nodes")
        if nodes.where("content != other").isEmpty():
            break
    ends = prefixes.join(plan.select("conv_id", F.col("size").alias("depth")), ["conv_id", "depth"]).select(*NODE, "conv_id")
    return PrefixTrie(summed_up(nodes, prefixes, parent_names(nodes, seed, bits)), ends)


def parent_names(nodes: DataFrame, seed: int, bits: int) -> DataFrame:
    """Each node but the root with its parent: taking the last turn's hash out of a fingerprint leaves the parent's."""
    hashes = (F.shiftrightunsigned(F.xxhash64(F.lit(2 * seed + i), "depth", "content"), 64 - bits) for i in (0, 1))
    above = [F.col(c).bitwiseXOR(h).alias(f"parent_{c}") for c, h in zip(NODE[1:], hashes)]
    return nodes.where("depth > 0").select(*NODE, (F.col("depth") - 1).alias("parent_depth"), *above)


def summed_up(nodes: DataFrame, prefixes: DataFrame, parents: DataFrame) -> DataFrame:
    above = [F.col(f"parent_{c}").alias(c) for c in NODE]
    children = parents.groupBy(*above).agg(F.count("*").alias("n_children"))
    families = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    families = stored(families.drop("content", "other"), "families")
    counted = families.select(
        "conv_id",
        "depth",
        (F.col("n_children") == 0).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    )
    from_here = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, 0)
    paths = prefixes.select("conv_id", *NODE).unionByName(counted, allowMissingColumns=True)
    sums = paths.select(*NODE, *(F.sum(c).over(from_here).alias(c) for c in ("leaf", "saved"))).where("high IS NOT NULL")
    sums = sums.groupBy(*NODE).agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    named = families.select(*(F.col(c).alias(f"parent_{c}") for c in NODE), F.col("conv_id").alias("parent_conv_id"))
    parents = parents.join(named, [f"parent_{c}" for c in NODE]).select(*NODE, "parent_conv_id")
    return families.join(sums, NODE).join(parents, NODE, "left").select(
        *NODE, "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens")
    )


def digest_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ending conversations, ``depth, high, low, sha256``: ids in order, joined by commas.

    Ids are joined to pieces where they lie after sorting, so that the task that
    digests a long list reads few rows.
    """

    def join(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node, group in groupby(rows, lambda row: row[:3]):
            for piece in batched(group, PIECE):
                yield *node, piece[0][3], ",".join(str(row[3]) for row in piece)

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node, pieces in groupby(rows, lambda row: row[:3]):
            held = hashlib.sha256(next(pieces)[4].encode())
            for piece in pieces:
                held.update(f",{piece[4]}".encode())
            yield *node, held.hexdigest()

    node = "depth long, high long, low long"
    placed = ends.select(*NODE, "conv_id").repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
    pieces = map_rows(placed, join, f"{node}, first long, ids string")
    return map_rows(pieces.repartition(*NODE).sortWithinPartitions(*NODE, "first"), digest, f"{node}, sha256 string")
