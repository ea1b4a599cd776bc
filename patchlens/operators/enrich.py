"""Building the enriched commit row for every logged commit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import commit_link, render_list
from ..functions.messages import STABLE_LIST, SECURITY_LIST, cc_line_mentions, fixes_ref, severity, subsystem
from ..plans.checkpoints import cut_lineage
from .buildopts import config_applicability, with_configs
from .lineage import fix_chain_keys, fix_edges

NOT_FOUND = "commit not found locally"

FIX_STRUCT = (
    "struct<depth:int,hash:string,resolved:boolean,link:string,author_ts:timestamp_ntz,"
    "commit_ts:timestamp_ntz,description:string,subsystem:string,files:string,configs:string>"
)

COMMIT_COLUMNS = [
    "branch", "seq", "hash", "link", "version", "author_ts", "commit_ts", "description", "subsystem",
    "files", "configs", "config_note", "applicability", "severity", "severity_reason", "backport_status",
    "cc_stable", "cc_security", "fixes",
]


def classify_severity(commits: DataFrame) -> DataFrame:
    """(hash, severity, severity_reason) from each commit's full message."""
    return commits.select("hash", F.inline(F.array(severity("message"))))


def detect_cc_tags(commits: DataFrame, stable_addr: str = STABLE_LIST,
                   security_addr: str = SECURITY_LIST) -> DataFrame:
    """(hash, cc_stable, cc_security): a Cc line names the stable or security list."""
    return commits.select(
        "hash",
        cc_line_mentions("message", stable_addr).alias("cc_stable"),
        cc_line_mentions("message", security_addr).alias("cc_security"),
    )


def extract_subsystem(commits: DataFrame) -> DataFrame:
    return commits.select("hash", subsystem("description").alias("subsystem"))


def commit_facts(commits: DataFrame, stable_addr: str = STABLE_LIST, security_addr: str = SECURITY_LIST) -> DataFrame:
    """What enrichment needs of each commit: what its message says, but not the message itself.

    Messages are most of an export, so this belongs before anything that moves or sorts commits.
    """
    refs = commits.withColumn("fixes_ref", fixes_ref("message"))
    # `inline` gives both fields from one run of the rules.
    return refs.select("*", F.inline(F.array(severity("message", "fixes_ref")))).select(
        "hash", "author_ts", "commit_ts", "description", "files", "fixes_ref",
        subsystem("description").alias("subsystem"),
        "severity", "severity_reason",
        cc_line_mentions("message", stable_addr).alias("cc_stable"),
        cc_line_mentions("message", security_addr).alias("cc_security"),
    )


def commit_details(facts: DataFrame, file_config: DataFrame) -> DataFrame:
    """Commit facts with each commit's configs and note."""
    return with_configs(facts.drop("fixes_ref"), facts, file_config)


def chain_rows(keys: DataFrame, details: DataFrame) -> DataFrame:
    """Ancestor rows (root, depth, fix_hash, resolved, fix_* details) of chain keys."""
    d = details.select(
        F.col("hash").alias("fix_hash"),
        F.col("author_ts").alias("fix_author_ts"), F.col("commit_ts").alias("fix_commit_ts"),
        F.col("description").alias("fix_description"), F.col("subsystem").alias("fix_subsystem"),
        F.col("files").alias("fix_files"), F.col("configs").alias("fix_configs"),
        F.col("config_note").alias("fix_config_note"),
    )
    resolved = keys.where("resolved").join(d, "fix_hash", "left")
    unresolved = keys.where(~F.col("resolved")).select(
        "root", "depth", "fix_hash", "resolved",
        F.lit(None).cast("timestamp_ntz").alias("fix_author_ts"),
        F.lit(None).cast("timestamp_ntz").alias("fix_commit_ts"),
        F.lit(NOT_FOUND).alias("fix_description"), F.lit(None).cast("string").alias("fix_subsystem"),
        F.lit(None).cast("array<string>").alias("fix_files"), F.lit(None).cast("array<string>").alias("fix_configs"),
        F.lit(None).cast("string").alias("fix_config_note"),
    )
    return resolved.unionByName(unresolved).withColumn("fix_link", commit_link("fix_hash"))


def fix_chains(entries: DataFrame, commits: DataFrame, file_config: DataFrame) -> DataFrame:
    """One row per ancestor in each logged commit's Fixes chain (see lineage)."""
    edges = cut_lineage(fix_edges(commits))
    roots = entries.select("hash").distinct().join(edges.select("hash"), "hash", "left_semi")
    keys = fix_chain_keys(roots, edges)
    targets = keys.where("resolved").select(F.col("fix_hash").alias("hash")).distinct()
    details = commit_details(commit_facts(commits.join(targets, "hash", "left_semi")), file_config)
    rows = chain_rows(keys, details)
    return entries.select("branch", F.col("hash").alias("root")).join(rows, "root").select(
        "branch", F.col("root").alias("hash"), F.col("depth").cast("int").alias("depth"), "fix_hash", "resolved",
        "fix_link", "fix_author_ts", "fix_commit_ts", "fix_description", "fix_subsystem",
        "fix_files", "fix_configs", "fix_config_note",
    )


def enrich_commits(entries: DataFrame, commits: DataFrame, file_config: DataFrame,
                   branch_settings: DataFrame, stable_addr: str = STABLE_LIST,
                   security_addr: str = SECURITY_LIST) -> DataFrame:
    """The enriched commit table for the given log entries.

    entries: parse_release_log rows (branch, seq, hash, version, description).
    commits: parse_commit_export rows of the whole store (ancestors are looked
    up there).
    """
    return enrich_entries(entries, commit_facts(commits, stable_addr, security_addr), file_config, branch_settings,
                          cut_lineage(fix_edges(commits)))


def enrich_entries(entries: DataFrame, facts: DataFrame, file_config: DataFrame, branch_settings: DataFrame,
                   edges: DataFrame) -> DataFrame:
    """The enriched commit table for the given log entries, from the commit_facts and fix_edges of the whole store.

    Build options are looked up once per distinct commit needed (the logged
    ones and their chain ancestors), then joined to the entries.
    """
    logged = entries.select("hash").distinct()
    roots = logged.join(edges.select("hash"), "hash", "left_semi")
    keys = fix_chain_keys(roots, edges)
    targets = keys.where("resolved").select(F.col("fix_hash").alias("hash"))
    needed = logged.withColumn("_ancestor", F.lit(False)).unionByName(targets.withColumn("_ancestor", F.lit(True)))
    needed = needed.groupBy("hash").agg(F.max("_ancestor").alias("_ancestor"))
    details = cut_lineage(commit_details(facts.join(needed, "hash"), file_config))
    chains = chain_rows(keys, details.where("_ancestor"))
    fix = F.struct(
        F.col("depth").cast("int").alias("depth"), F.col("fix_hash").alias("hash"), "resolved",
        F.col("fix_link").alias("link"), F.col("fix_author_ts").alias("author_ts"),
        F.col("fix_commit_ts").alias("commit_ts"), F.col("fix_description").alias("description"),
        F.col("fix_subsystem").alias("subsystem"), render_list("fix_files").alias("files"),
        F.coalesce(render_list("fix_configs"), F.col("fix_config_note")).alias("configs"),
    )
    fixes = chains.groupBy(F.col("root").alias("hash")).agg(F.sort_array(F.collect_list(fix)).alias("fixes"))

    applic = config_applicability(entries, details.select("hash", "configs"), branch_settings)
    found = details.drop("_ancestor").withColumn("_found", F.lit(True))
    # What is known per branch is joined first: once the details are there, every row is wide and costly to move.
    rows = (
        entries.select("branch", "seq", "hash", "version")
        .join(applic, ["branch", "hash"], "left")
        .join(found, "hash", "left")
        .join(fixes, "hash", "left")
    )
    f = F.coalesce(F.col("_found"), F.lit(False))

    def when_found(c, default=None):
        return F.when(f, c).otherwise(F.lit(default))

    return rows.select(
        "branch",
        F.col("seq").cast("bigint").alias("seq"),
        "hash",
        commit_link("hash").alias("link"),
        when_found(F.col("version")).cast("string").alias("version"),
        "author_ts",
        "commit_ts",
        when_found(F.col("description"), NOT_FOUND).alias("description"),
        "subsystem",
        "files",
        "configs",
        "config_note",
        "applicability",
        when_found(F.col("severity"), "Unknown").alias("severity"),
        when_found(F.col("severity_reason")).cast("string").alias("severity_reason"),
        F.lit("All branches").alias("backport_status"),
        when_found(F.col("cc_stable"), False).alias("cc_stable"),
        when_found(F.col("cc_security"), False).alias("cc_security"),
        F.coalesce("fixes", F.array().cast(f"array<{FIX_STRUCT}>")).cast(f"array<{FIX_STRUCT}>").alias("fixes"),
    )
