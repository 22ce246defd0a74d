"""Explicit schemas of every table the link pipeline reads or writes.

Schemas are always passed to the readers: inference would turn the
``creation_date`` day partition into a date and would make every read depend
on the files that happen to be present.
"""

from __future__ import annotations

from pyspark.sql import types as T

USER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("id_str", T.StringType()),
        T.StructField("screen_name", T.StringType()),
    ]
)

LINK_ELEMENT = T.StructType(
    [
        T.StructField("expanded_url", T.StringType()),
        T.StructField("display_url", T.StringType()),
    ]
)

ENTITIES = T.StructType(
    [
        T.StructField("urls", T.ArrayType(LINK_ELEMENT)),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
    ]
)

# Posts as delivered by the stream, one row per delivery.
POSTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("id_str", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("creation_date", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("user", USER),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("entities", ENTITIES),
    ]
)

# The raw collection adds the time the collector stored the row.
POSTS_RAW = T.StructType(POSTS.fields + [T.StructField("collected_at", T.TimestampType())])

# The link table: one row per outside link occurrence in a post.
LINK_COLUMNS = ["tweet_id", "user_id", "url", "creation_date"]
LINKS = T.StructType([T.StructField(c, T.StringType()) for c in LINK_COLUMNS])

# The expansion log and the lookup share these six columns.
LOG_COLUMNS = ["url", "validated_url", "status_code", "content_type", "content_length", "created_at"]
LOG = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("validated_url", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("content_length", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# What one address answered; unique on url.
RESPONSE_COLUMNS = ["url", "status_code", "location", "content_type", "content_length"]
RESPONSES = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("content_length", T.LongType()),
    ]
)

RUN_REQUESTS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("first_day", T.StringType()),
        T.StructField("last_day", T.StringType()),
        T.StructField("run_ts", T.TimestampType()),
        T.StructField("write_mode", T.StringType()),
    ]
)

RUN_SUMMARY = T.StructType(
    [
        T.StructField("creation_date", T.StringType()),
        T.StructField("link_count", T.LongType()),
        T.StructField("batch_label", T.StringType()),
    ]
)
