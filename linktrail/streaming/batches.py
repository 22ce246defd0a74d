"""Per-micro-batch output folders that make ``foreachBatch`` writes exactly-once.

A micro-batch that fails after writing part of its output is replayed by
Spark with the same batch id and the same input. Each attempt writes to a
fresh folder ``batch=<n>-<attempt>``; the attempt counts once Spark's commit
has left its ``_SUCCESS`` marker. Readers take one committed attempt per
batch number and ignore the rest, so nothing is ever deleted and a replay
never doubles a batch. A replay of an already committed batch writes
nothing and reuses the committed folder.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from linktrail.sources import fs

_ATTEMPT = re.compile(r"^batch=(\d+)-([0-9a-f]+)$")


class BatchFolders:
    """Committed per-batch outputs under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = fs.qualify(spark, root).rstrip("/")

    def committed(self) -> dict[int, str]:
        """Batch number -> the folder of its first committed attempt."""
        found: dict[int, str] = {}
        for name in fs.list_dirs(self.spark, self.root):
            m = _ATTEMPT.match(name)
            if not m:
                continue
            path = f"{self.root}/{name}"
            n = int(m.group(1))
            if n not in found and fs.exists(self.spark, f"{path}/_SUCCESS"):
                found[n] = path
        return found

    def is_committed(self, number: int) -> bool:
        return number in self.committed()

    def write(self, df: DataFrame, number: int) -> str:
        """Write ``df`` as batch ``number`` unless that batch is committed."""
        for name in fs.list_dirs(self.spark, self.root):
            m = _ATTEMPT.match(name)
            if m and int(m.group(1)) == number and fs.exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                return f"{self.root}/{name}"
        path = f"{self.root}/batch={number:09d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def read(self, schema: T.StructType, below: int | None = None) -> DataFrame:
        """Union of the committed batches (those numbered below ``below``)."""
        paths = [p for n, p in sorted(self.committed().items()) if below is None or n < below]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
