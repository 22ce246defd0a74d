"""A record of web requests, written by the tasks that send them.

A task notes each request in shared storage before it is sent, and the answer before
it is used. A task that takes over from a failed one, or a later attempt of the whole
run, reads these notes and sends nothing twice. A request whose task died before the
answer came counts as unanswered.

Notes are flushed one by one. Local, network and HDFS paths support that; an object
store keeps a file only once it is closed, so the journal needs another place there.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# One answer: status, location, content type and length.
Answer = tuple[int, str | None, str | None, int | None]
NOTES = "url string, answer string, sent boolean"


class RequestJournal:
    """The notes of one partition of a run's addresses; an address is always in the same one."""

    def __init__(self, folder: str, partition: int, attempt: str):
        # Hadoop writes local paths with one slash.
        uri = folder if "://" in folder else folder.replace("file:", "file://", 1)
        self.files, base = fs.FileSystem.from_uri(uri)
        self.folder = f"{base}/partition={partition}"
        self.path, self.out = f"{self.folder}/{attempt}.json", None
        self.answers: dict[str, Answer | None] = {}
        for info in self.files.get_file_info(fs.FileSelector(self.folder, allow_not_found=True)):
            self._read(info.path)

    def _read(self, path: str) -> None:
        with self.files.open_input_stream(path) as held:
            for line in held.read().split(b"\n"):
                if not line.endswith(b"}"):  # cut off when its task died
                    continue
                note = json.loads(line)
                answer = json.loads(note["answer"]) if note.get("answer") else None
                self.answers[note["url"]] = tuple(answer) if answer else self.answers.get(note["url"])

    def _note(self, **note) -> None:
        if self.out is None:
            self.files.create_dir(self.folder)
            self.out = self.files.open_output_stream(self.path)
        self.out.write(json.dumps(note).encode() + b"\n")
        self.out.flush()

    def ask(self, url: str, send: Callable[[], Answer | None]) -> Answer | None:
        """The answer of ``url``, by ``send`` unless it was ever asked."""
        if url not in self.answers:
            self._note(url=url, sent=True)
            self.answers[url] = None
            self.answers[url] = send()
            self._note(url=url, answer=json.dumps(self.answers[url]))
        return self.answers[url]

    def close(self) -> None:
        if self.out is not None:
            self.out.close()


def count_requests(spark: SparkSession, folder: str) -> DataFrame:
    """``url, requests``: how often each address was asked according to all notes."""
    notes = spark.read.schema(NOTES).option("recursiveFileLookup", True).json(folder)
    return notes.where("sent").groupBy("url").agg(F.count("*").alias("requests"))
