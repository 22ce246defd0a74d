"""Readers for the input tables, always with an explicit schema.

Each reader takes a path (a Parquet file or folder, day-partitioned or not).
Column pruning and filters are left to Catalyst: selecting four leaf fields of
``posts`` reads only those fields from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linktrail import schemas


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """Nested posts of the main stream."""
    return spark.read.schema(schemas.POSTS).parquet(path)


def read_posts_raw(spark: SparkSession, path: str) -> DataFrame:
    """Nested posts of the raw collection, with ``collected_at``."""
    return spark.read.schema(schemas.POSTS_RAW).parquet(path)


def read_links(spark: SparkSession, path: str) -> DataFrame:
    """A stored link table (``tweet_id, user_id, url, creation_date``)."""
    return spark.read.schema(schemas.LINKS).parquet(path)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """An expansion log with its six columns."""
    return spark.read.schema(schemas.LOG).parquet(path)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Recorded HTTP answers, one row per requested address."""
    return spark.read.schema(schemas.RESPONSES).parquet(path)


def read_run_requests(spark: SparkSession, path: str) -> DataFrame:
    """Requests for daily runs and backfills."""
    return spark.read.schema(schemas.RUN_REQUESTS).parquet(path)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"
