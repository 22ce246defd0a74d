"""Builders of small input tables for the tests."""

from __future__ import annotations

from datetime import datetime

from linktrail import schemas


def ts(text: str) -> datetime:
    """A naive UTC timestamp from ``YYYY-MM-DD HH:MM:SS`` (tests run with TZ=UTC)."""
    return datetime.fromisoformat(text)


def post(pid: int, day: str, user: str | None, links, received: str | None = None, lang: str | None = "en"):
    """One row of the posts schema.

    ``links`` is a list of ``(expanded_url, display_url)`` pairs, or None for
    a post whose ``entities`` is NULL.
    """
    created = ts(f"{day} 12:00:00")
    entities = None if links is None else ([{"expanded_url": e, "display_url": d} for e, d in links], [])
    author = None if user is None else (int(user), user, f"user{user}")
    return (
        pid,
        str(pid),
        created,
        day,
        ts(received) if received else created,
        author,
        "made-up post text for a test",
        lang,
        entities,
    )


def posts_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.POSTS)


def log_frame(spark, rows):
    """Rows of ``(url, validated_url, status_code, content_type, content_length, created_at)``."""
    return spark.createDataFrame(rows, schemas.LOG)


def responses_frame(spark, rows):
    """Rows of ``(url, status_code, location, content_type, content_length)``."""
    return spark.createDataFrame(rows, schemas.RESPONSES)


def rows(df, cols=None):
    """The rows of ``df`` as a sorted list of tuples (NULLs first)."""
    picked = df.select(*(cols or df.columns)).collect()
    return sorted((tuple(r) for r in picked), key=lambda t: tuple((v is not None, v) for v in t))
