"""The text layouts of the link table and the expansion log.

Link table: ``tweet_user_url/creation_date=<day>/*.csv.bz2``, comma separated,
``"`` quotes with quotes inside a value doubled, one header line per file.
Log: ``validated_url_raw/*.csv.bz2``, no header, every field quoted, columns in
the fixed order of the six log columns, ``created_at`` with microseconds.

Values keep their spaces (no trimming on write), and multi-line values are
read back whole. Reading multi-line CSV does not split files, so a layout of
many moderate files (one or more per day and batch) is what parallelises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linktrail import schemas

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_TEXT = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_links_csv(links: DataFrame, path: str, mode: str = "append") -> None:
    """Write link rows under ``creation_date=<day>`` folders, one header per file.

    Rows are range-partitioned on day and post id, so a busy day is spread
    over several tasks and files instead of landing in one.
    """
    (
        links.select(*schemas.LINK_COLUMNS)
        .repartitionByRange("creation_date", "tweet_id")
        .sortWithinPartitions("creation_date", "tweet_id", "user_id", "url")
        .write.mode(mode)
        .options(**_TEXT)
        .option("header", "true")
        .option("compression", "bzip2")
        .partitionBy("creation_date")
        .csv(path)
    )


def read_links_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the day folders back; ``creation_date`` comes from the folder name."""
    return (
        spark.read.schema(schemas.LINKS)
        .options(**_TEXT)
        .option("header", "true")
        .option("multiLine", "true")
        .csv(path)
        .select(*schemas.LINK_COLUMNS)
    )


def append_log_csv(batch: DataFrame, path: str) -> None:
    """Append one batch: new files only, earlier batches never rewritten."""
    (
        batch.select(*schemas.LOG_COLUMNS)
        .write.mode("append")
        .options(**_TEXT)
        .option("quoteAll", "true")
        .option("header", "false")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("compression", "bzip2")
        .csv(path)
    )


def read_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read every batch with the six typed log columns."""
    return (
        spark.read.schema(schemas.LOG)
        .options(**_TEXT)
        .option("header", "false")
        .option("multiLine", "true")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )
