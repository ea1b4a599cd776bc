"""Ready-made queries over a folder of raw input tables.

Every function here takes (spark, folder) and returns a DataFrame. They read
the raw tables of the folder and build everything else from them with Spark:
the enriched commit table is produced by the incremental enrichment job into
a store kept under the session's shared working folder (one store per input
folder), so the first query pays for enrichment and later ones read the
stored, branch-partitioned table.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audits, buildopts, cve, exposure, faults, filters, history, lineage, reshape, sinks, stats
from ..operators import enrich as enr
from ..sources import advisories as adv_src
from ..sources import build_config, exclusions, release_log, run_history, tags
from ..sources.commits import parse_commit_export, typed_commits
from ..sources.tables import read_table
from ..streaming import refresh as stream
from . import jobs, refresh
from .checkpoints import cut_lineage, fresh_dir, work_dir
from .lines import stored_history
from .query import Criteria, query_commits as run_query

# Mailing-list addresses of the commit exports these queries read (the
# upstream lists are stable@vger.kernel.org and security@kernel.org).
STABLE_ADDR = "stable@vger.kernel.example"
SECURITY_ADDR = "security@kernel.example"

# Example parameters of the parameterised queries.
EXAMPLE_IDS = ["CVE-2024-20012", "cve-2025-20013", "CVE-2024-20003", "CVE-2024-20010"]
EXAMPLE_VERSION = ("6.1.y", "6.1.76")

_memo: dict[tuple, object] = {}


def _key(spark: SparkSession, folder: str, what: str) -> tuple:
    return (id(spark), os.path.abspath(folder), what)


def _remember(spark: SparkSession, folder: str, what: str, build) -> DataFrame:
    k = _key(spark, folder, what)
    if k not in _memo:
        _memo[k] = build()
    return _memo[k]


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def store_root(spark: SparkSession, folder: str) -> str:
    """The store kept for one input folder under the shared working folder."""
    tag = hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/stores/{tag}"


# ---------------------------------------------------------------- sources

def parse_commit_export_query(spark, folder):
    return parse_commit_export(_t(spark, folder, "commit_objects"))


def parse_release_log_query(spark, folder):
    lines = _t(spark, folder, "release_lines")
    release_log.report_malformed(lines)
    return release_log.parse_release_log(lines)


def malformed_log_lines(spark, folder):
    lines = _t(spark, folder, "release_lines")
    release_log.report_malformed(lines)
    return release_log.malformed_log_lines(lines)


def parse_build_config_query(spark, folder):
    return build_config.parse_build_config(_t(spark, folder, "config_lines"))


def latest_config(spark, folder):
    return build_config.latest_config(build_config.parse_build_config(_t(spark, folder, "config_lines")))


def parse_exclusions_query(spark, folder):
    return exclusions.parse_exclusions(_t(spark, folder, "exclusion_lines"))


def parse_build_rules_query(spark, folder):
    return buildopts.parse_build_rules(_t(spark, folder, "source_tree")).select(
        "dir", "line_no", "kind", "target", "result")


def resolve_objects(spark, folder):
    rules = cut_lineage(buildopts.parse_build_rules(_t(spark, folder, "source_tree")))
    return buildopts.resolve_objects(rules)


def resolve_directories(spark, folder):
    tree = _t(spark, folder, "source_tree")
    return buildopts.resolve_directories(buildopts.parse_build_rules(tree), tree)


def resolve_sources(spark, folder):
    tree = _t(spark, folder, "source_tree")
    rules = cut_lineage(buildopts.parse_build_rules(tree))
    return buildopts.resolve_sources(rules, tree, buildopts.resolve_objects(rules),
                                     buildopts.resolve_directories(rules, tree))


def _file_config(spark, folder):
    return _remember(spark, folder, "file_config",
                     lambda: cut_lineage(buildopts.build_file_config(_t(spark, folder, "source_tree"))))


def build_file_config(spark, folder):
    fc = _file_config(spark, folder)
    out = fresh_dir(spark, "file_config")
    fc.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _commits(spark, folder):
    return _remember(spark, folder, "commits",
                     lambda: cut_lineage(parse_commit_export(_t(spark, folder, "commit_objects"))))


def _linked_commits(spark, folder):
    """Commits with the hashes that their messages name in place of the messages."""
    return _remember(spark, folder, "linked_commits", lambda: cut_lineage(lineage.linked_commits(
        typed_commits(_t(spark, folder, "commit_objects"))).select("hash", "description", "fixes_ref", "upstream_id").dropDuplicates(["hash"])))


def _entries(spark, folder):
    return release_log.parse_release_log(_t(spark, folder, "release_lines"))


def _settings(spark, folder):
    return build_config.latest_config(build_config.parse_build_config(_t(spark, folder, "config_lines")))


def classify_severity(spark, folder):
    return enr.classify_severity(_commits(spark, folder))


def extract_subsystem(spark, folder):
    return enr.extract_subsystem(_commits(spark, folder))


def detect_cc_tags(spark, folder):
    return enr.detect_cc_tags(_commits(spark, folder), STABLE_ADDR, SECURITY_ADDR)


def extract_fixes_ref(spark, folder):
    return lineage.extract_fixes_ref(_commits(spark, folder))


def extract_upstream_id(spark, folder):
    from ..functions.messages import upstream_id
    return _commits(spark, folder).select("hash", upstream_id("message", "hash").alias("upstream_id"))


def resolve_short_hashes(spark, folder):
    c = _commits(spark, folder)
    return lineage.resolve_short_hashes(lineage.extract_fixes_ref(c), c)


def commit_configs(spark, folder):
    return buildopts.commit_configs(_commits(spark, folder), _file_config(spark, folder))


def config_applicability(spark, folder):
    c = _commits(spark, folder)
    cfg = buildopts.commit_configs(c.join(_entries(spark, folder).select("hash"), "hash", "left_semi"),
                                   _file_config(spark, folder))
    return buildopts.config_applicability(_entries(spark, folder), cfg, _settings(spark, folder))


def fix_chains(spark, folder):
    return enr.fix_chains(_entries(spark, folder), _commits(spark, folder), _file_config(spark, folder))


def enrich_commits(spark, folder):
    return enr.enrich_commits(_entries(spark, folder), _commits(spark, folder), _file_config(spark, folder),
                              _settings(spark, folder), STABLE_ADDR, SECURITY_ADDR)


# ---------------------------------------------------------------- stored commit table

def enriched(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched commit table of a folder, brought up to date by the job."""
    def build():
        root = store_root(spark, folder)
        jobs.enrich_release_commits(
            spark, root, _t(spark, folder, "release_lines"), _t(spark, folder, "commit_objects"),
            _t(spark, folder, "source_tree"), _t(spark, folder, "config_lines"), STABLE_ADDR, SECURITY_ADDR)
        return jobs.commit_store(spark, root).read()
    return _remember(spark, folder, "enriched", build)


def enrich_release_commits(spark, folder):
    return enriched(spark, folder)


def _brief(df: DataFrame) -> DataFrame:
    return df.select("branch", "hash", "version", "description")


# ---------------------------------------------------------------- advisories

def _scanned(spark, folder):
    return _remember(spark, folder, "scanned",
                     lambda: cut_lineage(adv_src.scan_advisories(_t(spark, folder, "advisory_pages"))))


def _parsed(spark, folder):
    return _remember(spark, folder, "parsed", lambda: cut_lineage(adv_src.parse_advisories(_scanned(spark, folder))))


def _fixes(spark, folder):
    def build():
        p = _parsed(spark, folder)
        return cut_lineage(cve.advisory_fixes(p, adv_src.extract_cve_fixes(p)))
    return _remember(spark, folder, "fixes", build)


def scan_advisories(spark, folder):
    return _scanned(spark, folder)


def parse_advisories(spark, folder):
    return _parsed(spark, folder).select("source_url", "day", "cve_id", "description")


def extract_cve_fixes(spark, folder):
    return _fixes(spark, folder).select("source_url", "cve_id", "branch", "fixed_version", "fix_hash", "link")


def unparsed_advisory_pages(spark, folder):
    pages = _scanned(spark, folder)
    adv_src.warn_unparsed(pages)
    return adv_src.unparsed_advisory_pages(pages)


def ingest_advisories(spark, folder):
    root = fresh_dir(spark, "advisories")
    jobs.ingest_advisories(spark, root, _t(spark, folder, "advisory_pages"))
    return jobs.stored_advisories(spark, root).select("source_url", "day", "cve_id", "description", "fixes")


def cves_per_fix(spark, folder):
    return cve.cves_per_fix(_fixes(spark, folder))


def cves_to_wide(spark, folder):
    return cve.cves_to_wide(_parsed(spark, folder), _fixes(spark, folder))


def lookup_cves(spark, folder):
    return cve.lookup_cves(_parsed(spark, folder), _fixes(spark, folder), EXAMPLE_IDS)


def read_cve_csv(spark, folder):
    out = fresh_dir(spark, "cve_csv")
    wide = cve.cves_to_wide(_parsed(spark, folder), _fixes(spark, folder))
    sinks.write_delimited(wide, out)
    return sinks.read_cve_csv(spark, out)


# ---------------------------------------------------------------- advisory joins

def cve_annotate(spark, folder):
    return cve.cve_annotate(enriched(spark, folder), _fixes(spark, folder)).select("branch", "hash", "cves")


def cve_xref(spark, folder):
    return cve.cve_xref(enriched(spark, folder), _fixes(spark, folder)).select(
        "branch", "hash", "version", "description", "severity")


def cve_join_exact(spark, folder):
    return cve.cve_join_exact(enriched(spark, folder), _fixes(spark, folder), "6.1.y").select("branch", "hash", "cves")


def commits_for_cves(spark, folder):
    return _brief(cve.commits_for_cves(enriched(spark, folder), _fixes(spark, folder), EXAMPLE_IDS))


def release_range_cves(spark, folder):
    c = filters.filter_version_range(filters.filter_branch(enriched(spark, folder), ["6.1.y"]), "6.1.100", "6.1.154")
    return reshape.select_fields(cve.cve_annotate(c, _fixes(spark, folder)))


def select_fields(spark, folder):
    return reshape.select_fields(cve.cve_annotate(enriched(spark, folder), _fixes(spark, folder)))


def query_commits(spark, folder):
    crit = Criteria(branches=["5.10.y", "6.1.y"], levels=["Critical", "High", "Medium"], low="5.10.215",
                    high="6.1.130", annotate=True)
    return run_query(enriched(spark, folder), _fixes(spark, folder), crit)


# ---------------------------------------------------------------- filters

def filter_branch(spark, folder):
    return _brief(filters.filter_branch(enriched(spark, folder), ["6.1.y", "6.12.y"]))


def filter_hash(spark, folder):
    return _brief(filters.filter_hash(enriched(spark, folder), ["0a", "B7", "3c1"]))


def filter_severity(spark, folder):
    return _brief(filters.filter_severity(enriched(spark, folder), ["Critical", "High"]))


def filter_path(spark, folder):
    return _brief(filters.filter_path(enriched(spark, folder), ["rust/", "Kconfig"]))


def filter_subsystem(spark, folder):
    return _brief(filters.filter_subsystem(enriched(spark, folder), ["^drm/", "esk"]))


def filter_applicability(spark, folder):
    return _brief(filters.filter_applicability(enriched(spark, folder), ["y-applicable", "m-applicable"]))


def filter_cc(spark, folder):
    return _brief(filters.filter_cc(enriched(spark, folder), stable=True))


def filter_has_fixes(spark, folder):
    return _brief(filters.filter_has_fixes(enriched(spark, folder)))


def filter_date_range(spark, folder):
    return filters.filter_date_range(enriched(spark, folder), "2024-06-01", "31/12/2024").select(
        "branch", "hash", "version", "description", "commit_ts")


def filter_version_range(spark, folder):
    return _brief(filters.filter_version_range(enriched(spark, folder), "5.10.220", "6.1.120"))


def filter_version_prefix(spark, folder):
    return _brief(filters.filter_version_prefix(enriched(spark, folder), "6.1.1"))


def search_description(spark, folder):
    return _brief(filters.search_description(enriched(spark, folder), "leak"))


def search_config(spark, folder):
    return _brief(filters.search_config(enriched(spark, folder), "config_kernel"))


def search_any_column(spark, folder):
    return _brief(reshape.search_any_column(enriched(spark, folder), "nova"))


def severe_text_search(spark, folder):
    c = filters.filter_severity(filters.search_description(enriched(spark, folder), "use-after-free"),
                                ["Critical", "High"])
    return c.select("branch", "hash", "version", "description", "severity")


def stable_cc_path_search(spark, folder):
    return _brief(filters.filter_path(filters.filter_cc(enriched(spark, folder), stable=True), ["wifi", "Bluetooth"]))


def limit_per_branch(spark, folder):
    return reshape.limit_per_branch(enriched(spark, folder), 25).select("branch", "hash", "version", "description", "seq")


def sort_rows(spark, folder):
    return reshape.sort_rows(enriched(spark, folder), "description").select(
        "branch", "hash", "version", "description", "pos")


# ---------------------------------------------------------------- lineage

def release_dates(spark, folder):
    return lineage.release_dates(enriched(spark, folder))


def version_applicability(spark, folder):
    b, v = EXAMPLE_VERSION
    return lineage.version_applicability(enriched(spark, folder), b, v).select("branch", "hash", "version_applicability")


def filter_version_applicability(spark, folder):
    b, v = EXAMPLE_VERSION
    lab = lineage.version_applicability(enriched(spark, folder), b, v)
    return filters.filter_version_applicability(lab, ["Applicable", "Unknown"]).select(
        "branch", "hash", "version", "description", "severity", "version_applicability")


def version_applicable_report(spark, folder):
    b, v = EXAMPLE_VERSION
    all_rows = enriched(spark, folder)
    sev = filters.filter_severity(filters.filter_branch(all_rows, [b]), ["High", "Critical"])
    return lineage.version_applicability(sev, b, v, lineage.release_dates(all_rows)).select(
        "branch", "hash", "version", "description", "severity", "subsystem", "version_applicability")


def _history_index(spark, folder):
    return _remember(spark, folder, "history_index",
                     lambda: stored_history(spark, store_root(spark, folder), _commits(spark, folder)))


def assign_releases(spark, folder):
    return history.assign_releases(_commits(spark, folder), _t(spark, folder, "release_tags"), index=_history_index(spark, folder))


def first_containing_tag(spark, folder):
    return history.first_containing_tag(_commits(spark, folder), _t(spark, folder, "release_tags"), _entries(spark, folder),
                                        _history_index(spark, folder))


def find_backports(spark, folder):
    return lineage.find_backports(_entries(spark, folder), _commits(spark, folder))


def backport_status(spark, folder):
    return lineage.backport_status(_entries(spark, folder), _commits(spark, folder))


def latest_release(spark, folder):
    return tags.latest_release(_t(spark, folder, "release_tags"))


def pending_releases(spark, folder):
    lines = _t(spark, folder, "release_lines")
    last = release_log.last_logged_version(lines)
    latest = tags.latest_release(_t(spark, folder, "release_tags")).select("branch", F.col("tag").alias("latest_tag"))
    nt = tags.numeric_tags(_t(spark, folder, "release_tags"), with_series_tag=True)
    base = last.join(latest, "branch", "left").withColumn(
        "in_sync", F.coalesce(F.col("last_version") == F.regexp_replace("latest_tag", "^v", ""), F.lit(False)))
    from ..functions.exprs import version_key
    cand = base.join(nt.select("branch", "version", "vkey"), "branch", "left").where(
        F.col("vkey") > version_key("last_version"))
    pend = cand.groupBy("branch").agg(F.sort_array(F.collect_list(F.struct("vkey", "version"))).alias("_p"))
    return base.join(pend, "branch", "left").select(
        "branch", "last_version", "latest_tag", "in_sync",
        F.when(F.col("in_sync") | F.col("_p").isNull(), F.array().cast("array<string>"))
        .otherwise(F.transform("_p", lambda s: s["version"])).alias("pending"))


# ---------------------------------------------------------------- build options on commits

def apply_exclusions(spark, folder):
    ex = exclusions.parse_exclusions(_t(spark, folder, "exclusion_lines"))
    return buildopts.apply_exclusions(enriched(spark, folder), ex).select("branch", "hash", "applicability")


def exclusions_report(spark, folder):
    return exposure.exclusions_report(enriched(spark, folder), exclusions.exclusion_entries(_t(spark, folder, "exclusion_lines")))


# ---------------------------------------------------------------- exposure of installed releases

def advisory_audit(spark, folder):
    return exposure.advisory_audit(_fixes(spark, folder), _entries(spark, folder))


def missing_fixes(spark, folder):
    return exposure.missing_fixes(_entries(spark, folder), _commits(spark, folder))


def backport_lag(spark, folder):
    return exposure.backport_lag(enriched(spark, folder), _entries(spark, folder), _commits(spark, folder))


def release_exposure(spark, folder):
    return _remember(spark, folder, "exposure", lambda: cut_lineage(exposure.release_exposure(
        build_config.parse_build_config(_t(spark, folder, "config_lines")), _fixes(spark, folder), _entries(spark, folder),
        enriched(spark, folder), exclusions.parse_exclusions(_t(spark, folder, "exclusion_lines")))))


def security_patch_set(spark, folder):
    return exposure.security_patch_set(release_exposure(spark, folder), _entries(spark, folder), enriched(spark, folder),
                                       _linked_commits(spark, folder))


def shipped_regressions(spark, folder):
    return faults.shipped_regressions(_entries(spark, folder), _linked_commits(spark, folder), lineage.release_dates(enriched(spark, folder)))


def upgrade_options(spark, folder):
    return faults.upgrade_options(build_config.parse_build_config(_t(spark, folder, "config_lines")), _entries(spark, folder),
                                  release_exposure(spark, folder), shipped_regressions(spark, folder))


def backport_conflicts(spark, folder):
    return faults.backport_conflicts(missing_fixes(spark, folder), _entries(spark, folder), _commits(spark, folder))


# ---------------------------------------------------------------- checks of the records

def release_log_audit(spark, folder):
    return audits.release_log_audit(_entries(spark, folder), assign_releases(spark, folder), _t(spark, folder, "release_tags"))


def config_change_impact(spark, folder):
    return audits.config_change_impact(build_config.parse_build_config(_t(spark, folder, "config_lines")), enriched(spark, folder))


def recover_origins(spark, folder):
    return audits.recover_origins(_entries(spark, folder), _commits(spark, folder))


# ---------------------------------------------------------------- summaries

def count_matches(spark, folder):
    return stats.count_matches(enriched(spark, folder))


def severity_breakdown(spark, folder):
    return stats.severity_breakdown(enriched(spark, folder))


def applicability_breakdown(spark, folder):
    return stats.applicability_breakdown(enriched(spark, folder))


def coverage_stats(spark, folder):
    return stats.coverage_stats(cve.cve_annotate(enriched(spark, folder), _fixes(spark, folder)))


def version_span(spark, folder):
    return stats.version_span(enriched(spark, folder))


def branch_report(spark, folder):
    return stats.branch_report(cve.cve_annotate(enriched(spark, folder), _fixes(spark, folder)))


def batch_summary(spark, folder):
    root = fresh_dir(spark, "batch")
    r = jobs.enrich_release_commits(
        spark, root, _t(spark, folder, "release_lines"), _t(spark, folder, "commit_objects"),
        _t(spark, folder, "source_tree"), _t(spark, folder, "config_lines"), STABLE_ADDR, SECURITY_ADDR)
    store = jobs.commit_store(spark, root)
    return stats.batch_summary(store.read([r.batch] if r.batch else []))


def top_subsystems(spark, folder):
    return stats.top_subsystems(enriched(spark, folder), 10)


# ---------------------------------------------------------------- history and refresh

def _history(spark, folder):
    return run_history.parse_run_history(_t(spark, folder, "run_history_lines"))


def parse_run_history(spark, folder):
    return _history(spark, folder).select(*refresh.STATUS_COLUMNS, "raw_block")


def latest_run(spark, folder):
    return run_history.latest_run(_history(spark, folder)).select(*refresh.STATUS_COLUMNS)


def runs_on_date(spark, folder):
    return run_history.runs_on_date(_history(spark, folder), "2024-04-22").select("run_ts", "kernel_status", "cve_status")


def _state(spark, folder):
    cutoffs, cutoff_ts = refresh.history_cutoffs(_t(spark, folder, "run_history_lines"))
    return cutoffs, cutoff_ts


def _stored_advisory_state(spark, folder, cutoff_ts):
    p = _parsed(spark, folder)
    rows = refresh.stored_advisory_rows(p, cutoff_ts)
    fixes = adv_src.extract_cve_fixes(rows).join(rows.select("source_url"), "source_url", "left_semi")
    return rows.join(_scanned(spark, folder).select(F.col("url").alias("source_url"), "msg_no"), "source_url"), fixes


def new_commits(spark, folder):
    cutoffs, _ = _state(spark, folder)
    stored = refresh.stored_commit_rows(enriched(spark, folder), cutoffs).select("branch", "hash")
    return refresh.new_commits(_t(spark, folder, "release_lines"), stored)


def _seeded(spark, folder, label):
    cutoffs, cutoff_ts = _state(spark, folder)
    root = fresh_dir(spark, label)
    stored = refresh.stored_commit_rows(enriched(spark, folder), cutoffs)
    adv_rows, fix_rows = _stored_advisory_state(spark, folder, cutoff_ts)
    refresh.seed_stores(spark, root, stored, adv_rows, fix_rows)
    return root, cutoffs, cutoff_ts


def append_commits(spark, folder):
    root, _, _ = _seeded(spark, folder, "append-commits")
    jobs.enrich_release_commits(
        spark, root, _t(spark, folder, "release_lines"), _t(spark, folder, "commit_objects"),
        _t(spark, folder, "source_tree"), _t(spark, folder, "config_lines"), STABLE_ADDR, SECURITY_ADDR, store_root(spark, folder))
    return jobs.commit_store(spark, root).read().select("branch", "hash", "version", "severity")


def append_cves(spark, folder):
    root, _, _ = _seeded(spark, folder, "append-cves")
    jobs.ingest_advisories(spark, root, _t(spark, folder, "advisory_pages"))
    s = jobs.stored_advisories(spark, root)
    return s.select("source_url", "cve_id", F.size("fixes").cast("bigint").alias("fix_count"))


def advisory_resume_dates(spark, folder):
    _, cutoff_ts = _state(spark, folder)
    adv_rows, _ = _stored_advisory_state(spark, folder, cutoff_ts)
    as_of = _as_of(spark, folder).date()
    return refresh.advisory_resume_dates(spark, adv_rows.select("day"), as_of)


def _as_of(spark, folder) -> dt.datetime:
    """The run time used by the refresh queries: the latest landing time."""
    v = _t(spark, folder, "advisory_pages").agg(F.max(F.col("fetched_at").cast("timestamp_ntz"))).first()[0]
    return v or dt.datetime(2026, 1, 1)


def branch_drift(spark, folder):
    latest = run_history.latest_run(_history(spark, folder))
    stored = latest.select(F.explode("branches").alias("b")).select(F.col("b.branch").alias("branch")).distinct()
    incoming = _t(spark, folder, "release_lines").select("branch").distinct()
    added = incoming.subtract(stored).select("branch", F.lit("added").alias("change"))
    removed = stored.subtract(incoming).select("branch", F.lit("removed").alias("change"))
    # Nothing stored: nothing to compare against. The stored set is the
    # branch list of one history record, so counting it is trivial.
    if stored.limit(1).count() == 0:
        return added.where(F.lit(False))
    return added.unionByName(removed)


def refresh_daily(spark, folder):
    root, cutoffs, _ = _seeded(spark, folder, "refresh")
    return refresh.refresh_daily(
        spark, root, _as_of(spark, folder), _t(spark, folder, "release_lines"), _t(spark, folder, "commit_objects"),
        _t(spark, folder, "source_tree"), _t(spark, folder, "config_lines"), _t(spark, folder, "advisory_pages"),
        _t(spark, folder, "release_tags"), STABLE_ADDR, SECURITY_ADDR, cutoffs, store_root(spark, folder)).select(*refresh.STATUS_COLUMNS)


def refresh_status(spark, folder):
    rec = refresh_daily(spark, folder)
    old = _history(spark, folder).select(*refresh.STATUS_COLUMNS)
    return old.unionByName(rec).select("run_ts", "kernel_status", "cve_status", "cve_start", "new_cves")


# ---------------------------------------------------------------- exports

def write_delimited(spark, folder):
    out = fresh_dir(spark, "delimited")
    rendered = sinks.rendered_commits(enriched(spark, folder))
    sinks.write_delimited(rendered, out, ",", True)
    back = sinks.read_delimited(spark, out, ",", True, schema=", ".join(f"`{c}` string" for c in rendered.columns))
    return back


def write_json(spark, folder):
    out = fresh_dir(spark, "json")
    rows = query_commits(spark, folder)
    sinks.write_json(rows, out)
    return spark.read.schema(rows.schema).json(out)


def write_by_branch(spark, folder):
    out = fresh_dir(spark, "by-branch")
    rows = enriched(spark, folder).select("branch", "hash", "version", "description")
    sinks.write_by_branch(rows, out)
    return sinks.written_counts(spark, out, rows.schema)


def _wide(spark, folder) -> dict[str, DataFrame]:
    e = enriched(spark, folder)
    branches = sorted(r["branch"] for r in e.select("branch").distinct().collect())
    return {b: reshape.commits_to_wide(e, b) for b in branches}


def commits_to_wide(spark, folder):
    return reshape.union_branches(_wide(spark, folder))


def union_branches(spark, folder):
    u = reshape.union_branches(_wide(spark, folder))
    fix1 = F.col("`Fix-1 Commit Hash`") if "Fix-1 Commit Hash" in u.columns else F.lit(None).cast("string")
    return u.select(F.col("Branch").alias("branch"), F.col("`Commit Hash`").alias("hash"),
                    F.col("`First Version`").alias("version"), fix1.alias("fix_1_hash"))


def read_commit_csv(spark, folder):
    out = fresh_dir(spark, "commit-csv")
    paths = sinks.write_commit_csvs(enriched(spark, folder), out, _wide(spark, folder))
    return sinks.read_commit_csv(spark, paths)


# ---------------------------------------------------------------- streaming

def _streamed(spark, folder) -> str:
    """The root of the stores into which all lines and pages of the folder were streamed."""
    root = fresh_dir(spark, "stream")
    stream.run_refresh_stream(spark, folder, root, STABLE_ADDR, SECURITY_ADDR)
    return root


def refresh_stream(spark, folder):
    return stream.stream_result(spark, _streamed(spark, folder))


def refresh_run_log(spark, folder):
    return stream.run_totals(stream.run_log(spark, _streamed(spark, folder)))
