"""Where every recorded address leads, kept in storage and updated where answers change.

An entry holds an address's own answer and the addresses its chain visits, up to the
destination or to where the chain fails. So it also says on whose answers it depends:
when some answers change, the entries whose path visits one of them are resolved
again, and the others stay. New chains end as soon as they meet an entry that stayed.
"""

from __future__ import annotations

from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linktrail import schemas
from linktrail.functions import urls as U
from linktrail.operators.probe import absolute_responses
from linktrail.session import work_dir
from linktrail.sources.snapshots import Snapshot, SnapshotTable, bucket_of

CHAIN = T.StructType([T.StructField("path", T.ArrayType(T.StringType())), T.StructField("destination", T.StringType())])
ENTRIES = T.StructType([*schemas.RESPONSES.fields, *CHAIN.fields])
BUCKETS = 16


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def resolve(answers: DataFrame, known: DataFrame, max_hops: int, work: str) -> DataFrame:
    """Entries for ``answers``, whose chains may go on in the entries ``known``.

    An address without a status gives no answer. A chain fails if it meets one, loops or
    needs more than ``max_hops`` redirects; its ``destination`` is then NULL.
    """

    def follow(rows: DataFrame) -> DataFrame:
        """Append the target's path ``more``, which leads to ``end`` or on to ``after``."""
        path = F.concat("path", "more")
        # A path that stops short of its next address has a redirect for each address.
        redirects = F.when(F.col("after").isNotNull(), F.size(path)).otherwise(F.size(path) - 1)
        fits = redirects <= max_hops
        return rows.select(
            "url",
            F.slice(path, 1, max_hops + 1).alias("path"),
            F.when(fits, F.col("end")).alias("destination"),
            F.when(fits, F.col("after")).alias("next"),
        )

    leads_on = U.is_redirect("status_code", "location")
    answered = F.col("status_code").isNotNull()
    # Row by row, so an address that leads no further needs no join.
    begun = answers.withColumns(
        {
            "path": F.array("url"),
            "destination": F.when(answered & ~leads_on, F.col("url")),
            "next": F.when(leads_on & (max_hops > 0), F.col("location")),
        }
    )
    redirecting = begun.where("next IS NOT NULL")
    # A chain ends here unless its next address is a redirect among the answers too, so the
    # rounds move among redirects alone. An address that nobody answered for ends it without more.
    inside = begun.select(
        F.col("url").alias("next"), F.col("path").alias("more"), F.col("destination").alias("end"), F.col("next").isNotNull().alias("goes_on")
    )
    outside = known.select(
        F.col("url").alias("next"), F.col("path").alias("more"), F.col("destination").alias("end"), F.lit(False).alias("goes_on")
    )
    nothing = F.array().cast("array<string>")
    met = redirecting.select("url", "path", "next").join(inside.unionByName(outside), "next", "left").withColumns(
        {
            "more": F.when(F.col("goes_on"), nothing).otherwise(F.coalesce("more", F.array("next"))),
            "after": F.when(F.col("goes_on"), F.col("next")),
        }
    )
    states = _stored(follow(met), f"{work}/redirects")
    for r in count(1):
        target = states.select(
            F.col("url").alias("next"), F.col("path").alias("more"), F.col("destination").alias("end"), F.col("next").alias("after")
        )
        moved = follow(states.where("next IS NOT NULL").join(target, "next"))
        seen = Observation(f"redirects-{r}")
        after = states.where("next IS NULL").unionByName(moved).observe(seen, F.count("next").alias("open"))
        states = _stored(after, f"{work}/round={r}")
        if not seen.get.get("open"):
            break
    resolved = redirecting.select(*schemas.RESPONSE_COLUMNS).join(states.drop("next"), "url")
    columns = ENTRIES.fieldNames()
    return begun.where("next IS NULL").select(*columns).unionByName(resolved.select(*columns))


class RedirectIndex:
    """The stored index at ``root``; any later session finds and updates it."""

    def __init__(self, spark: SparkSession, root: str, max_hops: int = 10):
        self.spark, self.max_hops = spark, max_hops
        self.table = SnapshotTable(spark, f"{root}/hops={max_hops}", ENTRIES, "bucket")

    def entries(self, snapshot: Snapshot | None = None) -> DataFrame:
        """``url``, its answer, ``path`` and ``destination``, now or in an earlier snapshot."""
        return self.table.read(snapshot or self.table.current())

    def update(self, answers: DataFrame, complete: bool = False, moment: datetime | None = None) -> int:
        """Take in new answers, one row for each address; returns the number of entries resolved.

        A row replaces the answer of its address; without a status, the address no longer
        answers. Other addresses keep theirs, unless ``complete`` says that ``answers``
        is all there is: they then no longer answer.
        """
        last, work = self.table.current(), work_dir(self.spark, "redirect-index")
        new = absolute_responses(answers)
        if last is None:
            entries = resolve(_stored(new, f"{work}/answers"), self.table.read(None), self.max_hops, work)
            return self.entries(self._write(entries, [], moment)).count()
        old = self.entries(last)
        changed = _stored(self._changed(new, old, complete), f"{work}/changed")
        if changed.isEmpty():
            return 0
        hit = changed.where("leads_elsewhere").select(F.col("url").alias("visited"))
        depending = old.select("url", F.explode("path").alias("visited")).join(hit, "visited", "left_semi").select("url")
        urls = _stored(depending.union(changed.select("url")).distinct(), f"{work}/affected")
        kept = old.select(*schemas.RESPONSE_COLUMNS).join(urls, "url", "left_semi").join(changed.select("url"), "url", "left_anti")
        affected = _stored(kept.unionByName(changed.drop("leads_elsewhere")), f"{work}/answers")
        others = old.join(urls, "url", "left_anti")
        resolved = _stored(resolve(affected, others, self.max_hops, work), f"{work}/new")
        # At most one row for each bucket.
        buckets = [r[0] for r in resolved.select(bucket_of("url", BUCKETS)).distinct().collect()]
        same = self.table.read(last, buckets).join(urls, "url", "left_anti")
        self._write(same.unionByName(resolved), buckets, moment)
        return resolved.count()

    def _changed(self, new: DataFrame, old: DataFrame, complete: bool) -> DataFrame:
        """New answers that differ from the stored ones, and whether they can lead elsewhere."""
        fields = schemas.RESPONSE_COLUMNS[1:]
        before = old.select("url", F.struct(*fields).alias("before"))
        both = new.select("url", F.struct(*fields).alias("now")).join(before, "url", "full" if complete else "left")
        now, was = F.col("now"), F.col("before")
        nothing = F.lit(None).cast(T.StructType(schemas.RESPONSES.fields[1:]))
        differs = {f: ~now[f].eqNullSafe(was[f]) for f in fields}
        elsewhere = was.isNull() | differs["status_code"] | differs["location"]
        other = elsewhere | differs["content_type"] | differs["content_length"]
        return both.withColumn("now", F.coalesce(now, nothing)).where(other).select(
            "url", *(F.col(f"now.{f}").alias(f) for f in fields), elsewhere.alias("leads_elsewhere")
        )

    def _write(self, entries: DataFrame, buckets: list[str], moment: datetime | None) -> Snapshot:
        # Spark deals rows over so many tasks as it deals them over buckets: each task writes one.
        placed = entries.repartition(BUCKETS, "url").withColumn("bucket", bucket_of("url", BUCKETS))
        return self.table.write(placed, buckets, moment)

    def changes(self) -> DataFrame:
        """``url, destination, hops, old_destination``: every entry now and before the last update."""
        numbers = self.table.numbers()
        before = self.table.load(numbers[-2]) if len(numbers) > 1 else None
        old = self.table.read(before).select("url", F.col("destination").alias("old_destination"))
        hops = F.when(F.col("destination").isNotNull(), F.size("path") - 1)
        return self.entries().join(old, "url", "left").select("url", "destination", hops.alias("hops"), "old_destination")
