"""Exact top-k per group without sorting a whole group in one task.

A window partitioned by the group alone puts every row of a group in one
task; a day with a hundred million authors would be sorted there. Here each
group is first split into ``parts`` by a hash of a spreading column, every
part keeps its own top ``k`` (a window over one part), and the final ranking
sorts at most ``k * parts`` candidates per group. With a total order (ties
broken by a unique column) the result equals ranking the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_PARTS = 64


def top_k(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    spread: str,
    parts: int = DEFAULT_PARTS,
    name: str = "rank",
) -> DataFrame:
    """Rows ranked 1..``k`` within each ``group`` under ``order``, in column ``name``."""
    part = F.pmod(F.xxhash64(F.col(spread)), F.lit(parts))
    local = Window.partitionBy(*group, "_part").orderBy(*order)
    candidates = (
        df.withColumn("_part", part)
        .withColumn("_local", F.row_number().over(local))
        .where(F.col("_local") <= k)
        .drop("_part", "_local")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn(name, F.row_number().over(final).cast("int")).where(F.col(name) <= k)
