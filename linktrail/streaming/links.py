"""Keep the day-partitioned link table current from the post stream.

Each micro-batch flattens its deliveries with the same plan as the batch
job and appends them to the partition of each row's own ``creation_date``,
however late the post arrived. The Parquet file sink commits a batch by
writing its manifest entry, and the checkpoint records the batch's input
files first: a restart replays an uncommitted batch into the same manifest
slot, so no row is lost and none is added twice. Readers go through the
manifest and never see files of an uncommitted batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linktrail import schemas
from linktrail.operators.links import extract_links


def start_link_stream(posts: DataFrame, table_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append the stream's links to the table at ``table_path``.

    With ``once`` the query processes what has landed and stops
    (``availableNow``); otherwise it keeps polling every minute.
    """
    links = extract_links(posts).select(*schemas.LINK_COLUMNS)
    writer = (
        links.writeStream.format("parquet")
        .partitionBy("creation_date")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_link_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The committed rows of the streamed link table."""
    return spark.read.schema(schemas.LINKS).parquet(table_path).select(*schemas.LINK_COLUMNS)
