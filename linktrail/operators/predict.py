"""Predicting which new links will fail to resolve.

The model is a table of smoothed failure rates learned from past expansions:
per posted host, per host and path depth, and overall. A link is dead when
its chain never ended or its destination answered with no status or a status
of at least 400. A new link is scored by the most specific rate that has
enough evidence, each rate shrunk towards the next coarser one by
``prior_weight`` pseudo-observations. Learning is two grouped aggregations;
scoring is two joins against tables with one row per host (or host and
depth), which Spark broadcasts only when their measured size allows. Both are
stored, so that otherwise adaptive execution can split the links of a hot host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linktrail.functions import urls as U
from linktrail.session import work_dir

PRIOR_WEIGHT = 5.0
DEAD_THRESHOLD = 0.5


def path_depth(url) -> Column:
    """Number of non-empty path segments of a URL."""
    u = F.col(url) if isinstance(url, str) else url
    path = F.regexp_extract(u, r"^[^:/?#]+://[^/?#]*([^?#]*)", 1)
    return F.size(F.filter(F.split(path, "/"), lambda s: s != ""))


def features(urls: DataFrame) -> DataFrame:
    return urls.withColumn("host", U.host("url")).withColumn("depth", path_depth("url"))


def dead_labels(lookup: DataFrame) -> DataFrame:
    """``url, dead`` for every expanded URL of a lookup."""
    final = lookup.select(F.col("url").alias("_dest"), F.col("status_code").alias("_final"))
    joined = lookup.select("url", "validated_url").join(
        final, F.col("validated_url") == F.col("_dest"), "left"
    )
    dead = F.col("validated_url").isNull() | F.col("_final").isNull() | (F.col("_final") >= 400)
    return joined.select("url", dead.alias("dead"))


def dead_link_model(labels: DataFrame, prior_weight: float = PRIOR_WEIGHT) -> dict[str, DataFrame]:
    """Failure counts per host and per host and depth, plus the overall rate, from ``url, dead``."""
    labelled = features(labels).withColumn("_d", F.col("dead").cast("long"))
    overall = labelled.agg(F.count(F.lit(1)).alias("n"), F.sum("_d").alias("dead")).select(
        F.lit(1).alias("_one"),
        F.coalesce(F.try_divide(F.col("dead") + F.lit(prior_weight * 0.5), F.col("n") + F.lit(prior_weight)), F.lit(0.5)).alias(
            "p_all"
        ),
    )
    per_host = labelled.groupBy("host").agg(F.count(F.lit(1)).alias("n_host"), F.sum("_d").alias("dead_host"))
    per_depth = labelled.groupBy("host", "depth").agg(F.count(F.lit(1)).alias("n_depth"), F.sum("_d").alias("dead_depth"))
    return {"overall": overall, "host": stored(per_host), "depth": stored(per_depth), "weight": prior_weight}


def stored(rates: DataFrame) -> DataFrame:
    path = work_dir(rates.sparkSession, "failure-rates")
    rates.write.parquet(path)
    return rates.sparkSession.read.parquet(path)


def score_links(urls: DataFrame, model: dict, threshold: float = DEAD_THRESHOLD) -> DataFrame:
    """``url, host, evidence, p_dead, predicted_dead`` for each URL."""
    w = F.lit(model["weight"])
    scored = (
        features(urls.select("url"))
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(model["overall"]), "_one")
        .join(model["host"], "host", "left")
        .join(model["depth"], ["host", "depth"], "left")
    )
    n_host, n_depth = F.coalesce("n_host", F.lit(0)), F.coalesce("n_depth", F.lit(0))
    p_host = (F.coalesce("dead_host", F.lit(0)) + w * F.col("p_all")) / (n_host + w)
    p_depth = (F.coalesce("dead_depth", F.lit(0)) + w * p_host) / (n_depth + w)
    return scored.select(
        "url",
        "host",
        n_host.cast("long").alias("evidence"),
        p_depth.alias("p_dead"),
        (p_depth >= threshold).alias("predicted_dead"),
    )
