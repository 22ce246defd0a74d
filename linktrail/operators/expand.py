"""Following redirect chains.

``walk_urls`` walks every pending URL's chain one hop per round. A round is
one join of the open chains with the answers and one Parquet write under the
run's work folder, which cuts the lineage; the loop ends when no chain is
open, after at most ``max_hops + 1`` rounds. Each open chain carries the hops
it visited (at most ``max_hops + 1`` of them) to detect loops and to emit one
log record per hop when the chain ends.

``hops_to_destination`` and ``chain_paths`` resolve every recorded address at
once by pointer doubling: each round joins the table with itself and doubles
the distance a pointer covers, so ten hops need four rounds. ``expand_urls``
uses the doubled chains when the answers are a recorded table, and the walk
when a live transport has to be asked hop by hop.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linktrail import schemas
from linktrail.functions import urls as U
from linktrail.operators.probe import ResponseTable, absolute_responses, journal_of, probe_urls
from linktrail.operators.redirect_index import RedirectIndex
from linktrail.sources import fs
from linktrail.sources.journal import count_requests

DEFAULT_MAX_HOPS = 10

HOP = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("content_length", T.LongType()),
    ]
)

ROUND = T.StructType(
    [
        T.StructField("start", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("hops", T.ArrayType(HOP)),
        T.StructField("next", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("stamp", T.TimestampType()),
    ]
)

OPEN, DONE, FAILED = "open", "done", "failed"


def answers_for(frontier: DataFrame, transport, work_path: str) -> DataFrame:
    """Answers for the frontier's current URLs, each URL asked once per run."""
    if not transport.live:
        return transport.responses
    spark = frontier.sparkSession
    store = f"{work_path}/responses"
    wanted = frontier.select(F.col("cur").alias("url")).distinct()
    if fs.exists(spark, store):  # by an earlier round, or by an attempt that stopped
        known = spark.read.schema(schemas.RESPONSES).parquet(store).select("url")
        wanted = wanted.join(known, "url", "left_anti")
    probe_urls(wanted, transport, store)
    # Rows without a status say that the address was asked and gave no answer.
    return spark.read.schema(schemas.RESPONSES).parquet(store).where(F.col("status_code").isNotNull())


def request_record(spark: SparkSession, work_path: str) -> DataFrame:
    """``url, requests, status_code`` of every address that a live expansion under ``work_path`` needed."""
    store = f"{work_path}/responses"
    needed = spark.read.schema(ROUND).parquet(f"{work_path}/rounds").select(F.col("dest").alias("url")).distinct()
    answers = spark.read.schema(schemas.RESPONSES).parquet(store).select("url", "status_code")
    counts = count_requests(spark, journal_of(store))
    return needed.join(counts, "url", "left").join(answers, "url", "left").select(
        "url", F.coalesce("requests", F.lit(0)).alias("requests"), "status_code"
    )


def _stamp(pending: DataFrame, run_ts: datetime):
    return F.col("created_at") if "created_at" in pending.columns else F.lit(run_ts).cast("timestamp")


def expand_urls(
    pending: DataFrame,
    transport,
    run_ts: datetime,
    work_path: str,
    max_hops: int = DEFAULT_MAX_HOPS,
) -> DataFrame:
    """Log records for every pending URL's redirect chain.

    A chain that ends gives one row per visited URL (``validated_url`` is the
    last one, the other fields are that hop's own). A chain that revisits a
    URL, needs more than ``max_hops`` redirects or reaches an address with no
    answer gives one row for its start with ``validated_url`` NULL and the
    start's own answer. Every row carries ``created_at = run_ts``, or the
    start's own ``created_at`` when ``pending`` has that column.

    Recorded answers form a fixed graph, so their chains are resolved by
    pointer doubling in about ``log2(max_hops)`` rounds; a live transport
    only learns the next hop by asking, so it walks one hop per round.
    """
    if not transport.live:
        return expand_recorded(pending, transport, run_ts, work_path, max_hops)
    return walk_urls(pending, transport, run_ts, work_path, max_hops)


def resolved_chains(transport: ResponseTable, work_path: str, max_hops: int) -> DataFrame:
    """``url, path, destination`` of every recorded chain that ends.

    They come from the transport's index, which is first brought up to date: only
    chains that meet a new or changed answer are resolved.
    """
    if max_hops not in transport.chains:
        responses = transport.responses.where(U.is_probed_scheme("url"))
        index = RedirectIndex(responses.sparkSession, transport.index_root or f"{work_path}-index", max_hops)
        index.update(responses, complete=True)
        transport.chains[max_hops] = index.entries().where("destination IS NOT NULL").select("url", "path", "destination")
    return transport.chains[max_hops]


def not_met_before(starts: DataFrame, transport: ResponseTable, work_path: str, max_hops: int = DEFAULT_MAX_HOPS) -> DataFrame:
    """``url, created_at`` of those ``starts`` that no chain of an earlier start visits.

    When starts are expanded in the order of ``created_at``, the log knows the others by
    then: a chain that ends records every address it visits.
    """
    chains = resolved_chains(transport, f"{work_path}/pointers", max_hops).join(starts, "url")
    visits = chains.select(F.explode("path").alias("url"), "created_at")
    met = visits.groupBy("url").agg(F.min("created_at").alias("met_at"))
    return starts.join(met, "url", "left").where("met_at IS NULL OR met_at >= created_at").select("url", "created_at")


def expand_recorded(
    pending: DataFrame,
    transport: ResponseTable,
    run_ts: datetime,
    work_path: str,
    max_hops: int = DEFAULT_MAX_HOPS,
) -> DataFrame:
    """``expand_urls`` over a table of recorded answers, unique on ``url``.

    The chains of all answers come from an index that later runs use again, so that
    they only join their pending links.

    Only answers and chains that the pending links meet are joined: few links filter
    the tables as they are read, and no table is shuffled for them. The addresses of
    the chains are written under ``work_path``, so a caller that appends the records to
    the log and reads them again sees the same batch, not one recomputed from the grown log.
    """
    answers = transport.responses.where(U.is_probed_scheme("url")).drop("location")
    starts = pending.select("url", _stamp(pending, run_ts).alias("created_at"))
    ends = resolved_chains(transport, f"{work_path}/pointers", max_hops)
    met = ends.join(pending.select("url"), "url", "left_semi")
    # A chain that fails has one record, that of its start.
    visited = F.explode(F.coalesce("path", F.array("url"))).alias("url")
    steps = starts.join(met, "url", "left").select(visited, F.col("destination").alias("validated_url"), "created_at")
    steps.write.mode("overwrite").parquet(f"{work_path}/steps")
    steps = pending.sparkSession.read.schema(steps.schema).parquet(f"{work_path}/steps")
    own = answers.join(steps.select("url"), "url", "left_semi")
    return steps.join(own, "url", "left").select(*schemas.LOG_COLUMNS)


def walk_urls(
    pending: DataFrame,
    transport,
    run_ts: datetime,
    work_path: str,
    max_hops: int = DEFAULT_MAX_HOPS,
) -> DataFrame:
    """``expand_urls`` one hop per round, asking ``transport`` for each hop."""
    spark = pending.sparkSession
    rounds_path = f"{work_path}/rounds"
    stamp = _stamp(pending, run_ts)
    frontier = pending.select(
        F.col("url").alias("start"),
        F.col("url").alias("cur"),
        F.array().cast(T.ArrayType(HOP)).alias("path"),
        stamp.alias("stamp"),
    )
    for r in range(max_hops + 1):
        answers = answers_for(frontier, transport, work_path).select(
            F.col("url").alias("_url"),
            F.col("status_code").alias("_status"),
            F.col("location").alias("_location"),
            F.col("content_type").alias("_ctype"),
            F.col("content_length").alias("_clen"),
        )
        joined = frontier.join(answers, frontier["cur"] == answers["_url"], "left")
        answered = F.col("_url").isNotNull()
        location = (
            U.resolve_location("cur", "_location") if not transport.live else F.col("_location")
        )
        hop = F.struct(
            F.col("cur").alias("url"),
            F.col("_status").alias("status_code"),
            F.col("_ctype").alias("content_type"),
            F.col("_clen").alias("content_length"),
        )
        hops = F.when(answered, F.concat("path", F.array(hop))).otherwise(F.col("path"))
        redirects = answered & U.is_redirect(F.col("_status"), location)
        revisits = F.array_contains(F.transform(hops, lambda h: h["url"]), location)
        too_long = F.size("path") + 1 > max_hops
        state = (
            F.when(~answered, F.lit(FAILED))
            .when(~redirects, F.lit(DONE))
            .when(revisits | too_long, F.lit(FAILED))
            .otherwise(F.lit(OPEN))
        )
        step = joined.select(
            "start",
            state.alias("state"),
            hops.alias("hops"),
            F.when(redirects, location).alias("next"),
            F.col("cur").alias("dest"),
            "stamp",
        )
        seen = Observation(f"expand-round-{r}")
        step = step.observe(seen, F.sum(F.when(F.col("state") == OPEN, 1).otherwise(0)).alias("open"))
        step.write.mode("overwrite").parquet(f"{rounds_path}/round={r}")
        still_open = seen.get.get("open") or 0
        if still_open == 0:
            break
        frontier = (
            spark.read.schema(ROUND)
            .parquet(f"{rounds_path}/round={r}")
            .where(F.col("state") == OPEN)
            .select("start", F.col("next").alias("cur"), F.col("hops").alias("path"), "stamp")
        )
    return chain_records(spark.read.schema(ROUND).parquet(rounds_path))


def chain_records(rounds: DataFrame) -> DataFrame:
    """Log rows of ended chains: one per hop, or one failure row per start."""
    ended = rounds.where(F.col("state") == DONE)
    per_hop = ended.select("dest", "stamp", F.explode("hops").alias("h")).select(
        F.col("h.url").alias("url"),
        F.col("dest").alias("validated_url"),
        F.col("h.status_code").alias("status_code"),
        F.col("h.content_type").alias("content_type"),
        F.col("h.content_length").alias("content_length"),
        F.col("stamp").alias("created_at"),
    )
    failed = rounds.where(F.col("state") == FAILED).select(
        F.col("start").alias("url"),
        F.lit(None).cast("string").alias("validated_url"),
        F.get("hops", 0)["status_code"].alias("status_code"),
        F.get("hops", 0)["content_type"].alias("content_type"),
        F.get("hops", 0)["content_length"].alias("content_length"),
        F.col("stamp").alias("created_at"),
    )
    return per_hop.unionByName(failed).select(*schemas.LOG_COLUMNS)


def _double_pointers(responses: DataFrame, work_path: str, max_hops: int, carry_path: bool) -> DataFrame:
    """``url, state, ptr, steps`` (and ``seg``) once no pointer is still open.

    ``seg`` lists the addresses from ``url`` up to ``ptr``, excluded; it is
    kept only while the chain can still end, so it never holds more than
    ``max_hops`` entries.
    """
    spark = responses.sparkSession
    resolved = absolute_responses(responses)
    redirects = U.is_redirect("status_code", "location")
    cols = [
        "url",
        F.when(redirects, F.lit(OPEN)).otherwise(F.lit(DONE)).alias("state"),
        F.when(redirects, F.col("location")).otherwise(F.col("url")).alias("ptr"),
        F.when(redirects, F.lit(1)).otherwise(F.lit(0)).alias("steps"),
    ]
    schema = "url string, state string, ptr string, steps int"
    if carry_path:
        cols.append(F.when(redirects, F.array("url")).otherwise(F.array().cast("array<string>")).alias("seg"))
        schema += ", seg array<string>"
    path = f"{work_path}/state=0"
    resolved.select(*cols).write.mode("overwrite").parquet(path)
    r = 0
    while True:
        cur = spark.read.schema(schema).parquet(path)
        walking = cur.where(F.col("state") == OPEN)
        target = cur.select(
            F.col("url").alias("_t"), F.col("state").alias("_ts"), F.col("ptr").alias("_tp"), F.col("steps").alias("_tn"),
            *([F.col("seg").alias("_tseg")] if carry_path else []),
        )
        jumped = walking.join(target, walking["ptr"] == target["_t"], "left")
        steps = F.col("steps") + F.col("_tn")
        nstate = (
            F.when(F.col("_t").isNull() | (F.col("_ts") == FAILED), F.lit(FAILED))
            .when(steps > max_hops, F.lit(FAILED))
            .otherwise(F.col("_ts"))
        )
        moved_cols = ["url", nstate.alias("state"), F.col("_tp").alias("ptr"), steps.alias("steps")]
        if carry_path:
            moved_cols.append(F.when(nstate != FAILED, F.concat("seg", "_tseg")).alias("seg"))
        moved = jumped.select(*moved_cols)
        nxt = cur.where(F.col("state") != OPEN).unionByName(moved)
        seen = Observation(f"pointers-round-{r}")
        nxt = nxt.observe(seen, F.sum(F.when(F.col("state") == OPEN, 1).otherwise(0)).alias("open"))
        r += 1
        path = f"{work_path}/state={r}"
        nxt.write.mode("overwrite").parquet(path)
        if (seen.get.get("open") or 0) == 0:
            break
    return spark.read.schema(schema).parquet(path)


def hops_to_destination(responses: DataFrame, work_path: str, max_hops: int = DEFAULT_MAX_HOPS) -> DataFrame:
    """Redirects from every recorded address to its chain's end.

    ``hops`` and ``destination`` are NULL when the chain loops, needs more
    than ``max_hops`` redirects or reaches an address with no answer.
    """
    final = _double_pointers(responses, work_path, max_hops, carry_path=False)
    ok = F.col("state") == DONE
    return final.select(
        "url",
        F.when(ok, F.col("steps")).cast("int").alias("hops"),
        F.when(ok, F.col("ptr")).alias("destination"),
    )


def chain_paths(responses: DataFrame, work_path: str, max_hops: int = DEFAULT_MAX_HOPS) -> DataFrame:
    """``url, path``: every recorded address and the addresses its chain visits.

    ``path`` starts with ``url`` and ends with the destination; it is NULL
    when the chain loops, needs more than ``max_hops`` redirects or reaches
    an address with no answer. Found by the same pointer doubling as
    ``hops_to_destination``, with each pointer carrying the stretch it skips.
    """
    final = _double_pointers(responses, work_path, max_hops, carry_path=True)
    return final.select(
        "url", F.when(F.col("state") == DONE, F.concat("seg", F.array("ptr"))).alias("path")
    )
