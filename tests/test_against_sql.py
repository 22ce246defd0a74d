"""Each job with reference SQL returns exactly what DuckDB returns for it."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb
import pytest

from linktrail.plans import jobs, reports, versions

TABLES = ["posts", "posts_raw", "link_history", "http_responses", "expansion_log", "run_requests", "http_responses_later"]

# Jobs whose result the statement ``<NAME>_SQL`` of the jobs module states.
WITH_SQL = [
    "extract_links", "unnest_links", "sort_links", "pending_urls", "count_pending_urls",
    "pending_from_stored_links", "number_observations", "build_lookup", "log_duplicate_rows",
    "lookup_drift", "probe_urls", "expand_urls", "hops_to_destination", "redirect_chain_lengths",
    "redirect_components", "validate_run_days",
    "default_day", "label_batch", "backfill_links", "register_link_partitions",
    "export_link_table_csv", "export_log_csv", "compact_link_table", "rerun_duplicate_days",
    "daily_run", "first_run", "merge_batch_into_lookup", "resume_after_crash", "rerun_day",
    "resume_interrupted_expansion",
]

# Reports whose result the statement ``<NAME>_SQL`` of the reports module states.
REPORTS_WITH_SQL = [
    "user_link_counts", "bot_share_per_day", "top_posters_per_day", "shares_by_language",
    "daily_link_counts", "dedupe_posts_raw", "dedupe_posts", "late_posts_per_day", "missed_late_links",
    "self_link_share_per_day", "first_posted_urls_per_day", "url_first_seen", "pending_per_host",
    "url_variant_groups", "shares_per_destination", "destination_hosts_per_day", "new_destination_hosts_per_day",
    "redirect_host_paths", "top_destinations_per_day",
    "dead_link_report", "status_code_mix", "content_type_mix", "shortener_host_stats",
]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime):
        return (v.astimezone(timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
    if v is not None and hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def sorted_rows(rs):
    out = [tuple(norm(v) for v in r) for r in rs]
    return sorted(out, key=lambda t: tuple((v is None, str(type(v)), v if v is not None else 0) for v in t))


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


CASES = [(jobs, n) for n in WITH_SQL] + [(reports, n) for n in REPORTS_WITH_SQL]
CASES += [ (versions, "link_table_as_of")]


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_equals_sql(spark, data_dir, sample, module, name):
    folder = os.path.join(data_dir, sample)
    df = getattr(module, f"{name}_job")(spark, folder)
    res = duck(folder).execute(getattr(module, f"{name.upper()}_SQL"))
    assert df.columns == [d[0] for d in res.description]
    assert sorted_rows(df.collect()) == sorted_rows(res.fetchall())
