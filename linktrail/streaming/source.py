"""The post stream: post files landing in a folder, read incrementally.

The collector drops post files into a landing folder. Spark's file source
picks up new files in the order they arrived, ``files_per_batch`` at a time,
and records in the query's checkpoint which files each micro-batch covered,
so a restarted query resumes exactly after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linktrail import schemas


def read_post_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """A streaming DataFrame of post deliveries with the posts schema."""
    return (
        spark.readStream.schema(schemas.POSTS)
        .option("maxFilesPerTrigger", str(files_per_batch))
        .parquet(landing)
    )


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process every landed file.

    A failed batch surfaces here as the query's exception.
    """
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name} failed: {error}")
