"""The incremental jobs: commit enrichment and advisory ingest.

Both follow the same shape: parse the inputs, anti-join against what the
store already holds, do the expensive work only for the new keys, append one
batch, then commit it.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.exprs import version_key
from ..functions.messages import SECURITY_LIST, STABLE_LIST
from ..operators.buildopts import build_file_config
from ..operators.enrich import COMMIT_COLUMNS, commit_facts, enrich_entries
from ..operators.lineage import reference_edges
from ..operators.stats import batch_summary
from ..sources.advisories import extract_cve_fixes, parse_advisories, scan_advisories, warn_unparsed
from ..sources.build_config import latest_config, parse_build_config
from ..sources.commits import typed_commits
from ..sources.release_log import parse_release_log, report_malformed
from .checkpoints import cut_lineage, path_exists
from .derived import derived
from .store import BatchTable, table_lock

log = logging.getLogger(__name__)

COMMIT_SCHEMA_DDL = (
    "branch string, seq bigint, hash string, link string, version string, author_ts timestamp_ntz, "
    "commit_ts timestamp_ntz, description string, subsystem string, files array<string>, "
    "configs array<string>, config_note string, applicability string, severity string, "
    "severity_reason string, backport_status string, cc_stable boolean, cc_security boolean, "
    "fixes array<struct<depth:int,hash:string,resolved:boolean,link:string,author_ts:timestamp_ntz,"
    "commit_ts:timestamp_ntz,description:string,subsystem:string,files:string,configs:string>>"
)
ADVISORY_SCHEMA_DDL = (
    "source_url string, day date, msg_no bigint, fetched_at timestamp_ntz, cve_id string, description string"
)
FIX_SCHEMA_DDL = (
    "source_url string, cve_id string, branch string, fixed_version string, fix_hash string, link string"
)


def commit_store(spark: SparkSession, root: str) -> BatchTable:
    """The enriched commit table, partitioned by branch."""
    return BatchTable(spark, f"{root}/commits", StructType.fromDDL(COMMIT_SCHEMA_DDL), ["branch"])


def advisory_stores(spark: SparkSession, root: str) -> tuple[BatchTable, BatchTable]:
    """The advisory table and the long per-branch fix table, whose batches are committed together."""
    advisories = BatchTable(spark, f"{root}/advisories", StructType.fromDDL(ADVISORY_SCHEMA_DDL), [])
    return advisories, BatchTable(spark, f"{root}/cve_fixes", StructType.fromDDL(FIX_SCHEMA_DDL), ["branch"], advisories)


def revision_store(spark: SparkSession, root: str) -> BatchTable:
    """Newer log positions and versions of stored commits, committed together with the commit table's batches."""
    schema = StructType.fromDDL("branch string, hash string, seq bigint, version string")
    return BatchTable(spark, f"{root}/commit_revisions", schema, [], commit_store(spark, root))


def stored_commits(spark: SparkSession, root: str) -> DataFrame:
    """The stored commit rows, each with its last revision.

    Positions only fall and versions only move on while a log comes in, but a
    revision holds both as of its batch, so the last batch is right.
    """
    rows, revisions = commit_store(spark, root).read(), revision_store(spark, root)
    if not path_exists(spark, f"{revisions.root}/data"):
        return rows
    last = revisions.read(with_batch=True).groupBy("branch", "hash").agg(F.max_by(F.struct("seq", "version"), "batch").alias("_new"))
    found = F.col("version").isNotNull()  # only commits of the export have a version
    return rows.join(last, ["branch", "hash"], "left").withColumns({
        "seq": F.coalesce("_new.seq", "seq"), "version": F.when(found, F.coalesce("_new.version", "version"))}).select(rows.columns)


@dataclass
class Sources:
    """What enrichment looks commits up in, prepared once for any number of batches."""

    facts: DataFrame
    edges: DataFrame
    file_config: DataFrame
    settings: DataFrame


def prepare_sources(spark: SparkSession, root: str, commit_objects: DataFrame, source_tree: DataFrame, config_lines: DataFrame,
                    stable_addr: str = STABLE_LIST, security_addr: str = SECURITY_LIST) -> Sources:
    """Read the facts of all exported commits, their Fixes references, the source tree's build options and the latest configurations.

    All but the configurations are costly. They are kept under `root`, so runs
    on the same export or tree don't work them out again.
    """
    facts = exported_facts(root, commit_objects, stable_addr, security_addr)
    edges = exported_edges(root, facts)
    file_config = derived(root, "file_config", source_tree, build_file_config)
    settings = cut_lineage(latest_config(parse_build_config(config_lines)))
    return Sources(facts, edges, file_config, settings)


def exported_facts(root: str, commit_objects: DataFrame, stable_addr: str, security_addr: str) -> DataFrame:
    """The commit_facts of an export, kept under `root`, one row for each hash."""
    lists = hashlib.sha1(f"{stable_addr} {security_addr}".encode()).hexdigest()[:12]
    # Copies are dropped on reading: who looks commits up moves them by hash anyway.
    return derived(root, f"commit_facts-{lists}", commit_objects,
                   lambda export: commit_facts(typed_commits(export), stable_addr, security_addr)).dropDuplicates(["hash"])


def exported_edges(root: str, facts: DataFrame) -> DataFrame:
    """The Fixes references between the commits of an export, kept under `root`."""
    return derived(root, "fix_edges", cut_lineage(facts.select("hash", "fixes_ref")), reference_edges)


def enriched_rows(entries: DataFrame, sources: Sources) -> DataFrame:
    """The enriched rows of some log entries."""
    return enrich_entries(entries, sources.facts, sources.file_config, sources.settings, sources.edges).select(*COMMIT_COLUMNS)


@dataclass
class RunResult:
    batch: int | None
    added: int


def enrich_release_commits(
    spark: SparkSession,
    root: str,
    release_lines: DataFrame,
    commit_objects: DataFrame,
    source_tree: DataFrame,
    config_lines: DataFrame,
    stable_addr: str = STABLE_LIST,
    security_addr: str = SECURITY_LIST,
    kept: str | None = None,
) -> RunResult:
    """Add the logged commits the store does not hold yet, as one batch.

    Reports malformed log lines per branch, skips stored (branch, hash) keys,
    enriches only the new entries (their Fixes ancestors are still looked up
    in the whole export), appends them partitioned by branch and logs a
    summary of the new rows. What is derived from the export and the tree is
    kept under `kept`, which several stores can share, else under `root`. A stop mid-run followed by a rerun gives the
    same table as one uninterrupted run.
    """
    store = commit_store(spark, root)
    with table_lock(store.root):
        report_malformed(release_lines)
        entries = parse_release_log(release_lines)
        stored = store.read().select("branch", "hash")
        new_entries = cut_lineage(entries.join(stored, ["branch", "hash"], "left_anti"))
        if new_entries.isEmpty():
            log.info("commit table up to date: no new log entries")
            return RunResult(None, 0)
        sources = prepare_sources(spark, kept or root, commit_objects, source_tree, config_lines, stable_addr, security_addr)
        batch = store.next_batch()
        store.write_batch(enriched_rows(new_entries, sources), batch)
        added = store.read([batch])
        n = added.count()
        for r in batch_summary(added).collect():
            log.info("new commits by %s: %s = %d", r["dimension"], r["label"], r["count"])
        store.commit(batch, n)
        return RunResult(batch, n)


def stored_advisories(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored announcement with its fixes ordered by branch number."""
    adv, fixes = advisory_stores(spark, root)
    f = fixes.read()
    per = f.groupBy("source_url").agg(
        F.sort_array(F.collect_list(F.struct(
            version_key(F.regexp_replace("branch", r"\.y$", "")).alias("_k"),
            "branch", "fixed_version", "fix_hash", "link",
        ))).alias("_f")
    ).select("source_url", F.transform("_f", lambda s: s.dropFields("_k")).alias("fixes"))
    empty = F.array().cast("array<struct<branch:string,fixed_version:string,fix_hash:string,link:string>>")
    return adv.read().join(per, "source_url", "left").select(
        "source_url", "day", "cve_id", "description", F.coalesce("fixes", empty).alias("fixes"),
        "msg_no", "fetched_at",
    )


def ingest_advisories(
    spark: SparkSession,
    root: str,
    advisory_pages: DataFrame,
    start: str | None = None,
    end: str | None = None,
) -> RunResult:
    """Store the advisories of landed pages in a day range, each URL once.

    Failed fetches and error pages are dropped, pages without an advisory are
    reported, and the advisory and fix tables get one batch each, committed
    together by one record. Branches first seen in the pages are simply new values of the
    long fix table.
    """
    adv, fixes = advisory_stores(spark, root)
    with table_lock(adv.root):
        pages = cut_lineage(scan_advisories(advisory_pages, start, end))
        warn_unparsed(pages)
        stored = adv.read().select(F.col("source_url").alias("url"))
        new_pages = pages.join(stored, "url", "left_anti")
        parsed = cut_lineage(parse_advisories(new_pages).join(
            new_pages.select(F.col("url").alias("source_url"), "msg_no"), "source_url"))
        if parsed.isEmpty():
            log.info("advisory tables up to date: no new pages")
            return RunResult(None, 0)
        batch = adv.next_batch()
        adv.write_batch(parsed, batch)
        fixes.write_batch(extract_cve_fixes(parsed), batch)
        n = adv.read([batch]).count()
        adv.commit(batch, n)
        return RunResult(batch, n)
