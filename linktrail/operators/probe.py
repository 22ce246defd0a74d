"""Probing URLs: what each address answers.

Two transports share one interface, ``answers(urls) -> responses``:

* ``ResponseTable`` answers from recorded responses (a crawl snapshot or the
  responses stored by earlier probes). It is a join, planned by Catalyst.
* ``HttpTransport`` requests each URL over the network inside
  ``mapInPandas``. URLs are spread over tasks by host and a salt, so a hot
  host is split over a bounded number of tasks that share its rate limit.
  Only http and https are requested and private addresses are refused.

``probe_urls`` asks each distinct URL once, makes ``location`` absolute and,
for a live transport, writes the answers to storage before anything uses
them. Tasks keep a journal of their requests (see ``linktrail.sources.journal``),
so that neither a retried task nor a later attempt of the run repeats one.
"""

from __future__ import annotations

import http.client
import ipaddress
import json
import math
import socket
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote, urlsplit

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktrail import schemas
from linktrail.functions import urls as U
from linktrail.sources.journal import Answer, RequestJournal

# A fetch function maps one URL to its answer, or None when nothing answered.
Fetch = Callable[[str], "Answer | None"]


class ResponseTable:
    """Answers from a table of recorded responses, unique on ``url``."""

    live = False

    def __init__(self, responses: DataFrame, index_root: str | None = None):
        """``index_root`` is where an index of all chains is kept between runs."""
        self.responses = responses.select(*schemas.RESPONSE_COLUMNS)
        self.index_root = index_root
        # The chains of all answers, by the most redirects followed.
        self.chains: dict[int, DataFrame] = {}

    def answers(self, urls: DataFrame, journal: str | None = None) -> DataFrame:
        asked = urls.select("url").where(U.is_probed_scheme("url"))
        return asked.join(self.responses, "url", "inner")


def public_address(host: str, port: int) -> str | None:
    """An address to connect to, or None unless all of the host's addresses are public."""
    found = [info[4][0] for info in socket.getaddrinfo(host, port, type=socket.SOCK_STREAM)]
    public = found and all(ipaddress.ip_address(a).is_global for a in found)
    return found[0] if public else None


def is_refused(url: str) -> bool:
    """Whether the address names this machine or a private network by number, so that nobody asks it."""
    try:
        host = urlsplit(url).hostname or ""
        return host == "localhost" or host.endswith(".localhost") or not ipaddress.ip_address(host).is_global
    except ValueError:
        return False


def request_target(url: str) -> str:
    """Path and query of a request line, with characters outside ASCII percent-encoded."""
    parts = urlsplit(url)
    target = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return quote(target, safe="%/:?#[]@!$&'()*+,;=~")


def http_fetch(url: str, timeout: float = 10.0):
    """One HEAD request without following redirects; None for any URL that gives no answer."""
    conn = None
    try:
        parts = urlsplit(url)
        if parts.scheme.lower() not in U.PROBED_SCHEMES or not parts.hostname:
            return None
        secure = parts.scheme.lower() == "https"
        name = parts.hostname.encode("idna").decode("ascii")
        port = parts.port or (443 if secure else 80)
        address = public_address(name, port)
        if address is None:
            return None
        conn = (http.client.HTTPSConnection if secure else http.client.HTTPConnection)(name, port, timeout=timeout)
        # Connect to the address that was checked, not to a second lookup's.
        conn._create_connection = lambda _, *args, **kw: socket.create_connection((address, port), *args, **kw)
        conn.request("HEAD", request_target(url))
        resp = conn.getresponse()
        length = resp.getheader("Content-Length")
        return (
            int(resp.status),
            resp.getheader("Location"),
            resp.getheader("Content-Type"),
            int(length) if length and length.isdigit() else None,
        )
    except (OSError, ValueError, http.client.HTTPException):
        return None
    finally:
        if conn:
            conn.close()


@dataclass
class HttpTransport:
    """Live requests, rate-limited per host and spread over salted tasks.

    ``fetch`` must be picklable; it runs on the executors. ``host_rate`` is
    the allowed requests per second for one host across the whole cluster;
    each of the ``salts`` tasks of a host gets an equal share.
    """

    fetch: Fetch = http_fetch
    host_rate: float = 5.0
    salts: int = 4
    partitions: int = 64
    live = True

    def answers(self, urls: DataFrame, journal: str) -> DataFrame:
        """One row for each http or https URL; ``journal`` is the folder of the run's requests."""
        return self._ask(urls.select("url"), journal, self.fetch)

    def _ask(self, urls: DataFrame, journal: str, fetch: Callable) -> DataFrame:
        """Ask each URL by ``fetch``, which gets the values of its row."""
        columns = urls.columns
        asked = urls.where(U.is_probed_scheme("url"))
        spread = asked.withColumn("_host", U.host("url")).withColumn(
            "_salt", F.pmod(F.xxhash64("url"), F.lit(self.salts))
        )
        per_task_rate = self.host_rate / self.salts

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            task = TaskContext.get()
            notes = RequestJournal(journal, task.partitionId(), f"{task.taskAttemptId()}-{uuid.uuid4().hex}")
            last_call: dict[str, float] = {}

            def send(host: str, values: tuple) -> Answer | None:
                wait = last_call.get(host, 0.0) + 1.0 / per_task_rate - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                last_call[host] = time.monotonic()
                return fetch(*values)

            try:
                for pdf in batches:
                    rows = []
                    for host, *values in pdf[["_host", *columns]].itertuples(index=False):
                        url = values[0]
                        answer = None if is_refused(url) else notes.ask(url, partial(send, host, values))
                        # No answer is stored too, so that nobody asks again.
                        rows.append((url, *(answer or (None, None, None, None))))
                    yield pd.DataFrame(rows, columns=schemas.RESPONSE_COLUMNS).astype(
                        {"status_code": "Int32", "content_length": "Int64"}
                    )
            finally:
                notes.close()

        return spread.repartition(self.partitions, "_host", "_salt").mapInPandas(run, schemas.RESPONSES)


def recorded_answer(url: str, answer: str | None) -> Answer | None:
    return tuple(json.loads(answer).values()) if answer else None


@dataclass
class RecordedWeb(HttpTransport):
    """Recorded answers given out as if they came from the web, request by request, to rehearse live runs."""

    responses: DataFrame | None = None
    host_rate: float = math.inf

    def answers(self, urls: DataFrame, journal: str) -> DataFrame:
        answer = F.to_json(F.struct(*schemas.RESPONSE_COLUMNS[1:]), {"ignoreNullFields": "false"})
        recorded = self.responses.select("url", answer.alias("answer"))
        return self._ask(urls.select("url").join(recorded, "url", "left"), journal, recorded_answer)


def absolute_responses(answered: DataFrame) -> DataFrame:
    """Responses with ``location`` resolved against the requested URL."""
    return answered.select(
        "url",
        "status_code",
        U.resolve_location("url", "location").alias("location"),
        "content_type",
        "content_length",
    )


def journal_of(store_path: str) -> str:
    """Where the requests are noted whose answers go to ``store_path``."""
    return f"{store_path}-requests"


def probe_urls(urls: DataFrame, transport, store_path: str | None = None) -> DataFrame:
    """One row per distinct usable URL: its answer, NULLs when none came.

    With a live transport the answers are first written to ``store_path``
    and read back, so later steps and retries never request them again.
    """
    asked = urls.select("url").where(F.col("url").isNotNull() & (F.col("url") != "")).distinct()
    if transport.live and store_path is None:
        raise ValueError("a live transport needs a store_path for its answers")
    answered = absolute_responses(transport.answers(asked, journal_of(store_path) if store_path else None))
    if transport.live:
        answered.write.mode("append").parquet(store_path)
        answered = answered.sparkSession.read.schema(schemas.RESPONSES).parquet(store_path)
    return asked.join(answered, "url", "left")
