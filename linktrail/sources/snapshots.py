"""Tables kept as snapshots: each write leaves the earlier state readable and switches at once.

A table is divided into parts: days, or buckets of a key. Layout under its folder::

    write=<id>/<part>=<value>/part-*.parquet   what one write brought
    _snapshots/<nnnnnnnn>.json                 the current folder of every part

A write puts its parts in a folder of their own and then publishes a new list of all
parts, in which only its own have changed. Until then readers see the old list, and
after it the new one. Writers that finish at the same time both count: the later one
applies its change to the other's list.

Any session can read a snapshot by its files, or through a catalog table whose
partitions point to them. Old snapshots stay until they expire.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linktrail.sources import fs

# The table property that says which snapshot a catalog table shows.
SHOWN = "linktrail.snapshot"


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def as_utc(moment: datetime) -> datetime:
    """A naive moment is taken as UTC."""
    return moment.replace(tzinfo=timezone.utc) if moment.tzinfo is None else moment.astimezone(timezone.utc)


@dataclass(frozen=True)
class Snapshot:
    """``parts`` maps each part's value to its folder below the table's."""

    number: int
    committed_at: datetime
    parts: dict[str, str] = field(default_factory=dict)
    info: dict = field(default_factory=dict)


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, part: str):
        """``part`` is a column of ``schema`` or, for buckets, one more column."""
        self.spark, self.part = spark, part
        self.root = fs.qualify(spark, root).rstrip("/")
        self.columns = schema.fieldNames()
        self.stored = T.StructType([f for f in schema.fields if f.name != part])

    # ---------------------------------------------------------------- snapshots
    def numbers(self) -> list[int]:
        names = fs.list_files(self.spark, f"{self.root}/_snapshots")
        return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json"))

    def load(self, number: int) -> Snapshot:
        held = json.loads(fs.read_text(self.spark, f"{self.root}/_snapshots/{number:08d}.json"))
        return Snapshot(number, datetime.fromisoformat(held["committed_at"]), held["parts"], held["info"])

    def current(self) -> Snapshot | None:
        numbers = self.numbers()
        return self.load(numbers[-1]) if numbers else None

    def as_of(self, moment: datetime) -> Snapshot | None:
        """The last snapshot committed at ``moment`` or before."""
        for number in reversed(self.numbers()):
            found = self.load(number)
            if found.committed_at <= as_utc(moment):
                return found
        return None

    def _commit(self, parts: dict[str, str], moment: datetime | None, info: dict, whole: bool) -> Snapshot:
        while True:
            last = self.current()
            kept = {} if whole or last is None else last.parts
            new = Snapshot(last.number + 1 if last else 0, as_utc(moment or utc_now()), kept | parts, info)
            held = {"committed_at": new.committed_at.isoformat(), "parts": new.parts, "info": info}
            path = f"{self.root}/_snapshots/{new.number:08d}.json"
            if fs.publish_text(self.spark, path, json.dumps(held, indent=0, sort_keys=True)):
                return new

    # ------------------------------------------------------------------- writes
    def write(
        self,
        rows: DataFrame,
        replaced: Iterable[str] = (),
        moment: datetime | None = None,
        info: dict | None = None,
        whole: bool = False,
        buckets: tuple[int, str] | None = None,
    ) -> Snapshot:
        """Replace the parts that ``rows`` has, and those named in ``replaced``, by ``rows``.

        A part named there without rows becomes empty. With ``whole`` all other parts
        go too. ``buckets`` is the number of buckets and their column, if files are to
        be readable as buckets.
        """
        return self._commit(self.stage(rows, replaced, buckets), moment, info or {}, whole)

    def stage(
        self, rows: DataFrame, replaced: Iterable[str] = (), buckets: tuple[int, str] | None = None
    ) -> dict[str, str]:
        """Write ``rows`` without showing them to readers; returns the folder of each part, for ``publish``."""
        path = f"{self.root}/write={uuid.uuid4().hex[:12]}"
        fs.claim(self.spark, path)
        writer = rows.select(*self.stored.fieldNames(), self.part).write.partitionBy(self.part)
        if buckets:
            number, column = buckets
            # Only a table can be bucketed. Its catalog entry goes again, its files stay.
            made = f"linktrail_write_{uuid.uuid4().hex}"
            writer.bucketBy(number, column).sortBy(column).option("path", path).saveAsTable(made)
            self.spark.sql(f"DROP TABLE {made}")
        else:
            writer.parquet(path)
        prefix = f"{self.part}="
        found = {unquote(d.removeprefix(prefix)): d for d in fs.list_dirs(self.spark, path) if d.startswith(prefix)}
        for value in set(replaced) - set(found):
            found[value] = f"{prefix}{value}"
            fs.mkdirs(self.spark, f"{path}/{prefix}{value}")
        folder = path.rsplit("/", 1)[1]
        return {v: f"{folder}/{d}" for v, d in found.items()}

    def publish(self, parts: dict[str, str], moment: datetime | None, info: dict | None = None, whole: bool = False) -> Snapshot:
        """Let staged folders be the current ones of their parts. One staged write can serve several snapshots."""
        return self._commit(parts, moment, info or {}, whole)

    # -------------------------------------------------------------------- reads
    def read(self, snapshot: Snapshot | None, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of a snapshot, or of some of its parts; no other folder is listed."""
        wanted = [] if snapshot is None else [p for v, p in snapshot.parts.items() if parts is None or v in set(parts)]
        whole = T.StructType([*self.stored.fields, T.StructField(self.part, T.StringType())])
        if not wanted:
            return self.spark.createDataFrame([], whole).select(*self.columns)
        reader = self.spark.read.schema(whole.add("write", T.StringType())).option("basePath", self.root)
        return reader.parquet(*(f"{self.root}/{p}" for p in wanted)).select(*self.columns)

    def show_as(self, name: str, snapshot: Snapshot | None, clustered: str = "") -> str:
        """Let the catalog table ``name`` show a snapshot; only parts that changed are touched.

        Each part switches at once, so a query sees its old or its new rows.
        """
        if not self.spark.catalog.tableExists(name):
            fs.mkdirs(self.spark, self.root)
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.stored.fields)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({columns}, {self.part} STRING) USING parquet "
                f"PARTITIONED BY ({self.part}) {clustered} LOCATION '{self.root}'"
            )
        shown = self._shown(name)
        if snapshot is None or snapshot.number == shown.number:
            return name

        def partition(value: str) -> str:
            return f"PARTITION ({self.part} = '{value}')"

        new = [v for v in snapshot.parts if v not in shown.parts]
        if new:
            added = " ".join(f"{partition(v)} LOCATION '{self.root}/{snapshot.parts[v]}'" for v in new)
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {added}")
        for value, path in snapshot.parts.items():
            if shown.parts.get(value, path) != path:
                self.spark.sql(f"ALTER TABLE {name} {partition(value)} SET LOCATION '{self.root}/{path}'")
        for value in set(shown.parts) - set(snapshot.parts):
            self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {partition(value)}")
        self.spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{SHOWN}' = '{snapshot.number}')")
        return name

    def _shown(self, name: str) -> Snapshot:
        held = {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
        if int(held.get(SHOWN, -1)) in self.numbers():
            return self.load(int(held[SHOWN]))
        # Nothing shown yet, or a snapshot that has expired: only the partitions' names are known.
        listed = self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        return Snapshot(-1, utc_now(), {unquote(r[0].removeprefix(f"{self.part}=")): "" for r in listed})

    # ------------------------------------------------------------------- expiry
    @contextmanager
    def hold(self, snapshot: Snapshot) -> Iterator[Snapshot]:
        """Keep a snapshot from expiring while it is being read."""
        path = f"{self.root}/_readers/{snapshot.number:08d}-{uuid.uuid4().hex}"
        fs.publish_text(self.spark, path, utc_now().isoformat())
        try:
            yield snapshot
        finally:
            fs.delete_own(self.spark, path)

    def _held(self, longest_read: timedelta) -> set[int]:
        """Snapshots with a reader. One that began too long ago has died."""
        folder, found = f"{self.root}/_readers", set()
        for name in fs.list_files(self.spark, folder):
            began = datetime.fromisoformat(fs.read_text(self.spark, f"{folder}/{name}"))
            if utc_now() - began <= longest_read:
                found.add(int(name.split("-")[0]))
        return found

    def expire(self, keep: int, longest_read: timedelta = timedelta(days=1)) -> list[str]:
        """Remove all but the newest ``keep`` snapshots and those being read.

        Removes only what this process wrote. Returns the folders of earlier processes
        that no snapshot needs any more, for the storage's own clean-up rules.
        """
        if keep < 1:
            raise ValueError("at least one snapshot must stay")
        numbers = self.numbers()
        staying = set(numbers[-keep:]) | self._held(longest_read)
        old = [self.load(n) for n in numbers if n not in staying]
        needed = {p for n in numbers if n in staying for p in self.load(n).parts.values()}
        left = []
        for snapshot in old:
            path = f"{self.root}/_snapshots/{snapshot.number:08d}.json"
            if fs.is_own(self.spark, path):
                fs.delete_own(self.spark, path)
            else:
                left.append(path)
        for part in sorted({p for s in old for p in s.parts.values()} - needed):
            path = f"{self.root}/{part}"
            if fs.is_own(self.spark, path):
                fs.delete_own(self.spark, path)
            else:
                left.append(path)
        return left


def bucket_of(column: str, buckets: int):
    """The bucket that Spark gives a key, as text."""
    return F.pmod(F.hash(column), F.lit(buckets)).cast("string")
