"""Connected components of the redirect graph.

Minimum-label propagation with a shortcut step: each round every node takes
the smallest label among itself and its neighbours, then the label of its
label. Each round is two Parquet writes; the loop ends when no label changed.
Nodes without an edge are components of their own and take no part in it.
Rows never gather per node beyond one grouped minimum, so a hot destination
with millions of incoming redirects costs one partial aggregate, not a list.
Most nodes of a giant cluster share one label. Joins on the label therefore read
both sides from storage, where adaptive execution can split a hot label's rows.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linktrail.functions import urls as U
from linktrail.operators.probe import absolute_responses


def redirect_edges(responses: DataFrame) -> DataFrame:
    """``(url, location)`` of every redirect status with an absolute target."""
    resolved = absolute_responses(responses)
    return resolved.where(F.col("status_code").isin(*U.REDIRECT_STATUSES) & F.col("location").isNotNull()).select(
        F.col("url").alias("src"), F.col("location").alias("dst")
    )


def connected_components(nodes: DataFrame, edges: DataFrame, work_path: str) -> DataFrame:
    """``node, component, size``: component is the smallest node, by code point."""
    spark = nodes.sparkSession
    und = (
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )
    und_path = f"{work_path}/edges"
    und.write.mode("overwrite").parquet(und_path)
    und = spark.read.parquet(und_path)
    path = f"{work_path}/labels=0"
    linked = und.select(F.col("src").alias("node")).distinct()
    linked.select("node", F.col("node").alias("label")).write.mode("overwrite").parquet(path)
    for r in count(1):
        labels = spark.read.parquet(path)
        offered = und.join(labels, und["src"] == labels["node"]).select(F.col("dst").alias("node"), "label")
        # Of equal labels a node's own comes first, so an offered one is smaller.
        best = (
            labels.withColumn("offered", F.lit(False))
            .unionByName(offered.withColumn("offered", F.lit(True)))
            .groupBy("node")
            .agg(F.min(F.struct("label", "offered")).alias("best"))
            .select("node", "best.label", F.col("best.offered").alias("changed"))
        )
        best.write.mode("overwrite").parquet(f"{work_path}/best={r}")
        best = spark.read.parquet(f"{work_path}/best={r}")
        hop = best.select(F.col("node").alias("_n"), F.col("label").alias("_l"))
        shortcut = best.join(hop, best["label"] == hop["_n"], "left").select(
            "node", F.least("label", "_l").alias("label"), (F.col("changed") | (F.col("_l") < F.col("label"))).alias("changed")
        )
        seen = Observation(f"components-{r}")
        shortcut = shortcut.observe(seen, F.count_if("changed").alias("changed"))
        path = f"{work_path}/labels={r}"
        shortcut.select("node", "label").write.mode("overwrite").parquet(path)
        if (seen.get.get("changed") or 0) == 0:
            break
    labels = spark.read.parquet(path)
    labels.groupBy("label").agg(F.count(F.lit(1)).alias("size")).write.mode("overwrite").parquet(f"{work_path}/sizes")
    sizes = spark.read.parquet(f"{work_path}/sizes")
    found = labels.join(sizes, "label").select("node", F.col("label").alias("component"), F.col("size").cast("long"))
    alone = nodes.select("node").where("node IS NOT NULL").distinct().join(labels.select("node"), "node", "left_anti")
    return found.unionByName(alone.select("node", F.col("node").alias("component"), F.lit(1).cast("long").alias("size")))


def redirect_components(responses: DataFrame, work_path: str) -> DataFrame:
    """Clusters of addresses linked by redirects, named by their smallest address."""
    edges = redirect_edges(responses)
    nodes = responses.select(F.col("url").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
    return connected_components(nodes, edges, work_path)
