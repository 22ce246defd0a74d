"""Where the daily job keeps its three tables.

Layout under one root folder::

    links/    link table, a snapshot table with one part for each day
    log/      expansion log, one folder ``batch=<nnnnnn>`` for each batch; batches written
              together share a folder ``series=<id>``
    lookup/   lookup, a snapshot table with one part for each bucket of ``url``
    names.json  fixed table names that show the store in the catalog

A write of the link table or the lookup switches to its new rows at once, and earlier
states stay readable until they expire (see ``snapshots``). The log is append-only:
each batch lands in a new folder and earlier batches are never rewritten. A batch
counts once Spark's commit has written its ``_SUCCESS`` marker.

The lookup's buckets are those of Spark's own bucketing, so the anti join against a
day's URLs shuffles only the day's side, and a small batch rewrites only the buckets
it touches. Each version notes the last log batch it covers: a batch above that number
means a run stopped before publishing, and the next run rebuilds the lookup first.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterable
from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linktrail import schemas
from linktrail.sources import fs
from linktrail.sources.snapshots import Snapshot, SnapshotTable, bucket_of

# Bytes of the stored log behind one bucket of the lookup.
BUCKET_BYTES = 8 << 20
_BATCH = re.compile(r"^batch=(\d+)(?:-retry\d+)?$")


class LinkStore:
    """The link table, expansion log and lookup of one deployment."""

    def __init__(
        self, spark: SparkSession, root: str, lookup_buckets: int | None = None, names: dict[str, str] | None = None
    ):
        """``names`` gives fixed table names for ``links``, ``log``, ``lookup`` or a result published beside them.

        They are kept in the store, so every later writer keeps them current, whether
        it knows them or not.
        """
        self.spark = spark
        self.root = fs.qualify(spark, root).rstrip("/")
        self.links_path = f"{self.root}/links"
        self.log_path = f"{self.root}/log"
        self.lookup_path = f"{self.root}/lookup"
        self.buckets = lookup_buckets
        self._naming = Lock()
        self.name = "lt_" + hashlib.sha1(self.root.encode()).hexdigest()[:10]
        self.links_table = f"{self.name}_links"
        self.link_snapshots = SnapshotTable(spark, self.links_path, schemas.LINKS, "creation_date")
        self.lookup_snapshots = SnapshotTable(spark, self.lookup_path, schemas.LOG, "bucket")
        if names and not fs.publish_text(spark, f"{self.root}/names.json", json.dumps(names)) and names != self.names():
            raise ValueError(f"the store already has other names: {self.names()}")

    # ------------------------------------------------------------------ names
    def names(self) -> dict[str, str]:
        path = f"{self.root}/names.json"
        return json.loads(fs.read_text(self.spark, path)) if fs.exists(self.spark, path) else {}

    def publish_names(self) -> dict[str, str]:
        """Let the fixed names show the store as it is now; every write does so.

        A session whose catalog is its own calls this once to see them.
        """
        names = self.names()
        with self._naming:  # or a writer that looked earlier could show an older state last
            if "links" in names:
                self._name(names["links"], self.register_links(), schemas.LINK_COLUMNS)
            if "log" in names:
                self._name(names["log"], self.register_log(), schemas.LOG_COLUMNS)
            if "lookup" in names and (version := self.lookup_snapshots.current()):
                self._name(names["lookup"], self._lookup_table(version), schemas.LOG_COLUMNS)
        return names

    def _name(self, name: str, table: str, columns: list[str]) -> None:
        """A view switches in one step, also from one store to another."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(columns)} FROM {table}")

    def register_log(self) -> str:
        """Let the catalog show the whole log as one table; a batch adds a partition to it."""
        table = f"{self.name}_log"
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.LOG.fields)
        fs.mkdirs(self.spark, self.log_path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({columns}, batch STRING) USING parquet "
            f"PARTITIONED BY (batch) LOCATION '{self.log_path}'"
        )
        shown = {r[0].removeprefix("batch=") for r in self.spark.sql(f"SHOW PARTITIONS {table}").collect()}
        new = {f"{n:06d}": path for n, path in self._log_folders().items() if f"{n:06d}" not in shown}
        if new:
            added = " ".join(f"PARTITION (batch = '{n}') LOCATION '{path}'" for n, path in new.items())
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {added}")
        return table

    def publish_result(self, kind: str, path: str) -> None:
        """Let the fixed name for ``kind``, if the store has one, show the files at ``path``."""
        if name := self.names().get(kind):
            self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")

    # ------------------------------------------------------------------ links
    def register_links(self) -> str:
        """Let the session's catalog show every stored day of the link table."""
        return self.link_snapshots.show_as(self.links_table, self.link_snapshots.current())

    def links(self) -> DataFrame:
        return self.spark.table(self.register_links()).select(*schemas.LINK_COLUMNS)

    def day_links(self, day: str, written: Snapshot | None = None) -> DataFrame:
        """One day of the link table, now or as one write left it, read from its own folder."""
        return self.link_snapshots.read(written or self.link_snapshots.current(), [day])

    def links_as_of(self, moment: datetime) -> DataFrame:
        """The link table as it stood at ``moment``; empty before its first write."""
        return self.link_snapshots.read(self.link_snapshots.as_of(moment))

    def has_links(self) -> bool:
        return fs.exists(self.spark, self.links_path)

    def _in_order(self, links: DataFrame) -> DataFrame:
        ordered = links.select(*schemas.LINK_COLUMNS).repartitionByRange("creation_date", "tweet_id")
        return ordered.sortWithinPartitions("creation_date", "tweet_id", "user_id", "url")

    def _replace_days(self, links: DataFrame, days: Iterable[str], moment: datetime | None, whole: bool = False) -> Snapshot:
        snapshot = self.link_snapshots.write(self._in_order(links), days, moment, whole=whole)
        self.register_links()
        self.publish_names()
        return snapshot

    def write_day(self, links: DataFrame, day: str, mode: str = "replace", moment: datetime | None = None) -> Snapshot:
        """Replace (or append to) one day's partition with ``links``."""
        return self.write_days(links, [day], mode, moment)

    def write_days(
        self, links: DataFrame, days: list[str], mode: str = "replace", moment: datetime | None = None
    ) -> Snapshot:
        """Replace (or append to) the partitions of ``days``, all in one step.

        A replaced day without rows leaves an empty partition. Appending writes a day
        anew with its old rows, so that a day is always one folder. ``moment`` is when
        the write counts as made, for reading earlier states; now by default.
        """
        wanted = links.select(*schemas.LINK_COLUMNS).where(F.col("creation_date").isin(*days))
        if mode == "append":
            wanted = wanted.unionByName(self.link_snapshots.read(self.link_snapshots.current(), days))
        return self._replace_days(wanted, days, moment)

    def write_each_day(self, links: DataFrame, moments: dict[str, datetime]) -> None:
        """Replace each day of ``moments`` at its own moment, with one write for all of them."""
        wanted = links.where(F.col("creation_date").isin(*moments))
        parts = self.link_snapshots.stage(self._in_order(wanted), moments)
        for day, moment in moments.items():
            self.link_snapshots.publish({day: parts[day]}, moment)
        self.register_links()
        self.publish_names()

    def compact(self, max_files: int = 1) -> list[str]:
        """Rewrite the days of more than ``max_files`` files into at most so many.

        All of them switch in one step; other days are left alone. Returns the
        compacted days. Their old files go when earlier states expire.
        """
        snapshot = self.link_snapshots.current()
        parts = snapshot.parts if snapshot else {}
        days = [d for d, path in parts.items() if len(fs.list_files(self.spark, f"{self.links_path}/{path}")) > max_files]
        if not days:
            return []
        file = F.pmod(F.xxhash64("tweet_id"), F.lit(max_files))
        rows = self.link_snapshots.read(snapshot, days).repartition("creation_date", file)
        self.link_snapshots.write(rows.sortWithinPartitions("creation_date", "tweet_id", "user_id", "url"), days)
        self.register_links()
        self.publish_names()
        return sorted(days)

    # -------------------------------------------------------------------- log
    def _log_folders(self) -> dict[int, str]:
        """Folder of each committed batch. A killed write leaves no marker and does not count."""
        folders = [path.rsplit("/", 1)[0] for path in fs.find(self.spark, f"{self.log_path}/batch=*/_SUCCESS")]
        for path in fs.find(self.spark, f"{self.log_path}/series=*/_SUCCESS"):
            folders += fs.find(self.spark, f"{path.rsplit('/', 1)[0]}/batch=*")
        return {int(m.group(1)): path for path in folders if (m := _BATCH.match(path.rsplit("/", 1)[1]))}

    def log_batches(self) -> list[int]:
        return sorted(self._log_folders())

    def log(self, after: int = -1, upto: int | None = None) -> DataFrame:
        """Every committed batch of the log with its six columns, or those ``after`` one and ``upto`` another."""
        folders = [path for n, path in self._log_folders().items() if n > after and (upto is None or n <= upto)]
        if not folders:
            return self.spark.createDataFrame([], schemas.LOG)
        return self.spark.read.schema(schemas.LOG).parquet(*folders)

    def batch(self, number: int) -> DataFrame:
        """One batch of the log."""
        return self.spark.read.schema(schemas.LOG).parquet(self._log_folders()[number])

    def next_batch(self) -> int:
        covered = self.lookup_version()
        used = self.log_batches() + ([] if covered is None else [covered])
        return max(used) + 1 if used else 0

    def append_log(self, batch: DataFrame, number: int | None = None) -> int:
        """Append one batch in a folder of its own; returns the batch number.

        What a killed write of the same batch left behind stays where it is, and
        the retry goes to a new folder.
        """
        n = self.next_batch() if number is None else number
        fs.mkdirs(self.spark, self.log_path)
        taken = [d for d in fs.list_dirs(self.spark, self.log_path) if (m := _BATCH.match(d)) and int(m.group(1)) == n]
        if n in self._log_folders():
            raise ValueError(f"log batch {n} is already written")
        folder = f"batch={n:06d}" + (f"-retry{len(taken)}" if taken else "")
        batch.select(*schemas.LOG_COLUMNS).write.mode("errorifexists").parquet(f"{self.log_path}/{folder}")
        self.publish_names()
        return n

    def append_log_series(self, records: DataFrame, numbers: list[int]) -> None:
        """Append several batches with one write; ``records`` has the number of its batch as ``batch``.

        They count together, once all of them are written.
        """
        path = f"{self.log_path}/series={uuid.uuid4().hex[:12]}"
        named = records.select(*schemas.LOG_COLUMNS, F.format_string("%06d", "batch").alias("batch"))
        named.repartition("batch").write.partitionBy("batch").parquet(path)
        for number in numbers:  # also those without a record
            fs.mkdirs(self.spark, f"{path}/batch={number:06d}")
        self.publish_names()

    # ----------------------------------------------------------------- lookup
    def lookup_version(self) -> int | None:
        """The last log batch that the newest lookup covers."""
        version = self.lookup_snapshots.current()
        return version.info["batch"] if version else None

    def _lookup_table(self, version: Snapshot) -> str:
        """A catalog table of one version, which Spark reads as buckets of ``url``."""
        clustered = f"CLUSTERED BY (url) SORTED BY (url) INTO {version.info['buckets']} BUCKETS"
        return self.lookup_snapshots.show_as(f"{self.name}_lookup_{version.number}", version, clustered)

    def lookup(self, version: Snapshot | None = None) -> DataFrame | None:
        """The newest published lookup, or the given version; None before the first run."""
        version = version or self.lookup_snapshots.current()
        if version is None:
            return None
        return self.spark.table(self._lookup_table(version)).select(*schemas.LOG_COLUMNS)

    def fitting_buckets(self) -> int:
        """As many buckets as the log's size calls for, unless the store was given a number.

        Every bucket costs each run a task, files and a catalog entry, however few rows it has.
        """
        return self.buckets or 1 + fs.size(self.spark, self.log_path) // BUCKET_BYTES

    def publish_lookup(self, lookup: DataFrame, batch: int, moment: datetime | None = None) -> None:
        """Publish a complete new lookup that covers the log up to ``batch``."""
        self._write_buckets(lookup, self.fitting_buckets(), [], batch, moment, whole=True)

    def merge_lookup(self, rows: DataFrame, merge, batch: int, moment: datetime | None = None) -> list[str]:
        """Publish ``merge(lookup, rows)``, rewriting only the buckets that hold a URL of ``rows``.

        ``merge`` may change rows of these URLs alone. Returns the rewritten buckets: all of
        them once the log has outgrown their number.
        """
        version = self.lookup_snapshots.current()
        buckets = version.info["buckets"]
        if self.fitting_buckets() > 2 * buckets:
            self.publish_lookup(merge(self.lookup(version), rows), batch, moment)
            return sorted(self.lookup_snapshots.current().parts)
        touched = [r[0] for r in rows.where("url IS NOT NULL").select(bucket_of("url", buckets)).distinct().collect()]
        table = self.spark.table(self._lookup_table(version)).where(F.col("bucket").isin(*touched))
        self._write_buckets(merge(table.select(*schemas.LOG_COLUMNS), rows), buckets, touched, batch, moment, whole=False)
        return sorted(touched)

    def _write_buckets(self, rows: DataFrame, buckets: int, replaced: list[str], batch: int, moment, whole: bool) -> None:
        placed = rows.select(*schemas.LOG_COLUMNS).repartition(buckets, "url").withColumn("bucket", bucket_of("url", buckets))
        info = {"batch": batch, "buckets": buckets}
        self.lookup_snapshots.write(placed, replaced, moment, info, whole, (buckets, "url"))
        self.publish_names()

    def publish_lookup_series(self, records: DataFrame, moments: dict[int, datetime], versions, rebuild: bool) -> None:
        """Publish the lookup after each log batch of ``moments``, with one write for all of them.

        ``records`` are those of the batches, with ``batch``. ``versions(lookup, records,
        first, last)`` gives the rows of each version, with the ``batch`` it covers. Only the
        buckets that a batch touches are written for it, unless ``rebuild`` asks for all
        or the log has outgrown their number.
        """
        newest, last = self.lookup_snapshots.current(), max(moments)
        buckets = newest.info["buckets"]
        whole = rebuild or self.fitting_buckets() > 2 * buckets
        buckets = self.fitting_buckets() if whole else buckets
        rows = versions(self.lookup(newest), records, min(moments), last).withColumn("bucket", bucket_of("url", buckets))
        if not whole:
            held = records.where("url IS NOT NULL").select("batch", bucket_of("url", buckets).alias("bucket")).distinct()
            rows = rows.join(held, ["batch", "bucket"], "left_semi")
        placed = rows.withColumn("bucket", F.concat_ws("-", "batch", "bucket")).repartition("bucket")
        staged = self.lookup_snapshots.stage(placed, buckets=(buckets, "url"))
        parts = {number: {} for number in moments}
        for value, folder in staged.items():
            number, bucket = value.split("-")
            parts[int(number)][bucket] = folder
        for number, moment in moments.items():
            info = {"batch": number, "buckets": buckets}
            self.lookup_snapshots.publish(parts[number], moment, info, whole)
        self.publish_names()

    def expire_lookups(self, keep: int = 7) -> list[str]:
        """Remove all but the newest ``keep`` versions and those being read; see ``SnapshotTable.expire``."""
        before = self.lookup_snapshots.numbers()
        left = self.lookup_snapshots.expire(keep)
        for number in set(before) - set(self.lookup_snapshots.numbers()):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}_lookup_{number}")
        return left

    def log_ahead_of_lookup(self) -> bool:
        batches = self.log_batches()
        version = self.lookup_version()
        return bool(batches) and (version is None or max(batches) > version)

    # ------------------------------------------------------------------ setup
    def seed(self, links: DataFrame | None, log: DataFrame | None, build, moment: datetime | None = None) -> None:
        """Start a store from an existing link table and log."""
        if links is not None:
            self._replace_days(links, [], moment, whole=True)
        if log is not None:
            n = self.append_log(log, 0)
            self.publish_lookup(build(self.log()), n, moment)

    def ensure_tables(self) -> None:
        """Make sure the link table and log folder exist, even when empty."""
        self.register_links()
        fs.mkdirs(self.spark, self.log_path)
