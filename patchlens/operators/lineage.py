"""Links between commits: Fixes chains, backports and version applicability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.messages import fixes_ref, upstream_id
from ..plans.checkpoints import cut_lineage

# Abbreviated hashes have at least 7 digits, so a 7-character prefix is a
# safe equi-join key; the full prefix test stays as a residual condition.
_PREFIX_KEY = 7

# Open chains are sent to the edges, not both to each other, once they hold at most this many hashes (about 20 MB).
_FEW_HASHES = 400_000


def linked_commits(commits: DataFrame) -> DataFrame:
    """Commits with `fixes_ref` and `upstream_id`, the hashes that a message names, in place of the message.

    Messages are most of an export, so this belongs before anything that moves
    commits. Commits that have no message any more are left as they are.
    """
    if "message" not in commits.columns:
        return commits
    return commits.withColumns({"fixes_ref": fixes_ref("message"), "upstream_id": upstream_id("message", "hash")}).drop("message")


def extract_fixes_ref(commits: DataFrame) -> DataFrame:
    """(hash, fixes_ref) for every commit; null without a line-leading Fixes tag."""
    return linked_commits(commits).select("hash", "fixes_ref")


def resolve_short_hashes(refs: DataFrame, commits: DataFrame) -> DataFrame:
    """(hash, fixes_ref, target, resolved) for every non-null reference.

    The target is the one commit whose hash starts with the reference
    (case-blind); none or several leave the reference as written, unresolved.
    """
    r = refs.where(F.col("fixes_ref").isNotNull()).select(
        "hash", "fixes_ref", F.lower("fixes_ref").alias("_ref"),
        F.lower(F.substring("fixes_ref", 1, _PREFIX_KEY)).alias("_k"),
    )
    c = commits.select(F.col("hash").alias("_cand"), F.lower(F.substring("hash", 1, _PREFIX_KEY)).alias("_k"))
    # The full test belongs to the join: as a filter behind it, a reference that only shares its first digits would vanish.
    m = r.join(c, (r["_k"] == c["_k"]) & F.lower("_cand").startswith(F.col("_ref")), "left")
    agg = m.groupBy("hash", "fixes_ref").agg(
        F.count("_cand").alias("_n"), F.first("_cand", ignorenulls=True).alias("_t")
    )
    ok = F.col("_n") == 1
    return agg.select(
        "hash", "fixes_ref",
        F.when(ok, F.col("_t")).otherwise(F.col("fixes_ref")).alias("target"),
        ok.alias("resolved"),
    )


def fix_edges(commits: DataFrame) -> DataFrame:
    """(hash, target, resolved): the one outgoing Fixes edge of each commit that has one."""
    return reference_edges(extract_fixes_ref(commits))


def reference_edges(refs: DataFrame) -> DataFrame:
    """The Fixes edges of all commits, from their (hash, fixes_ref)."""
    return resolve_short_hashes(refs, refs).select("hash", "target", "resolved")


def fix_chain_keys(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """(root, depth, fix_hash, resolved) for the chain of each distinct root hash.

    A frontier loop: each step joins the still-open chains (keys only) to the
    edge table. Soon few are left, and those go to all tasks, so that the whole
    table isn't moved again for every step of the longest chain. A chain stops at a commit without a reference, at a target
    equal to the root or already in the chain, or after an unresolved target,
    which is kept as its last element.
    """
    frontier = roots.select(F.col("hash").alias("root")).distinct().select(
        "root", F.col("root").alias("cur"), F.lit(0).alias("depth"), F.array("root").alias("seen")
    )
    found, few = [], False
    while True:
        step = (F.broadcast(frontier) if few else frontier).join(edges.withColumnRenamed("hash", "cur"), "cur").where(
            ~F.array_contains("seen", F.col("target"))
        ).select(
            "root", (F.col("depth") + 1).alias("depth"), F.col("target").alias("fix_hash"), "resolved", "seen"
        )
        step = cut_lineage(step)
        found.append(step.select("root", "depth", "fix_hash", "resolved"))
        frontier = step.where("resolved").select(
            "root", F.col("fix_hash").alias("cur"), "depth", F.array_append("seen", F.col("fix_hash")).alias("seen")
        )
        # Each open chain carries itself, its last commit and all it has seen.
        hashes = frontier.count() * (len(found) + 3)
        if not hashes:
            break
        few = hashes <= _FEW_HASHES
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def find_backports(entries: DataFrame, commits: DataFrame) -> DataFrame:
    """(branch, upstream_id, hash): the branch commit carrying each mainline commit.

    Mainline ids are exported commits logged in no branch. Each logged
    commit's message is scanned once for 40-digit hex ids; a join on the id
    replaces a search per pair, and the newest carrier (greatest seq) wins.
    """
    mainline = commits.select(F.col("hash").alias("upstream_id")).join(
        entries.select(F.col("hash").alias("upstream_id")), "upstream_id", "left_anti"
    )
    logged = entries.select("branch", "hash", "seq").join(commits.select("hash", "message"), "hash")
    runs = F.regexp_extract_all(F.lower("message"), F.lit("[0-9a-f]{40,}"), 0)
    windows = F.flatten(F.transform(runs, lambda r: F.transform(
        F.sequence(F.lit(1), F.length(r) - 39), lambda i: F.substring(r, i, 40))))
    mentions = logged.select("branch", "hash", "seq", F.explode(F.array_distinct(windows)).alias("upstream_id"))
    by_message = mentions.join(mainline, "upstream_id").groupBy("branch", "upstream_id").agg(
        F.max_by("hash", "seq").alias("hash")
    )
    direct = entries.select("branch", F.col("hash").alias("upstream_id"), "hash").join(mainline, "upstream_id")
    return by_message.join(direct.select("branch", "upstream_id"), ["branch", "upstream_id"], "left_anti").unionByName(direct)


def backport_status(entries: DataFrame, commits: DataFrame,
                    branches: list[str] = ("5.10.y", "6.1.y", "6.12.y")) -> DataFrame:
    """(upstream_id, status, found_count) over the tracked branches in order."""
    branches = list(branches)
    ids = entries.select("branch", "hash").join(commits.select("hash", "message"), "hash").select(
        "branch", "hash", upstream_id("message", "hash").alias("upstream_id")
    ).where(F.col("upstream_id") != F.col("hash"))
    found = ids.groupBy("upstream_id").agg(F.collect_set("branch").alias("_b"))
    tracked = F.array(*[F.lit(b) for b in branches])
    f = F.filter(tracked, lambda b: F.array_contains("_b", b))
    miss = F.filter(tracked, lambda b: ~F.array_contains("_b", b))
    status = (
        F.when(F.size(miss) == 0, F.lit("All branches"))
        .when(F.size(f) == 0, F.lit("No branches"))
        .otherwise(F.concat(F.lit("Found: "), F.array_join(f, ", "), F.lit(" | Missing: "), F.array_join(miss, ", ")))
    )
    return found.select("upstream_id", status.alias("status"), F.size(f).cast("bigint").alias("found_count"))


def release_dates(commits: DataFrame) -> DataFrame:
    """(branch, version, release_ts): commit time of each release's first logged row."""
    return commits.where(F.col("version").isNotNull()).groupBy("branch", "version").agg(
        F.min_by("commit_ts", "seq").alias("release_ts")
    )


def applicability_label(released: str) -> Column:
    """Whether the commit that a row's `fixes` end at is older than the release date in column `released`."""
    deepest = F.try_element_at("fixes", F.lit(-1))
    return (
        F.when(F.col(released).isNull(), F.lit("Unknown (version not found)"))
        .when(F.coalesce(F.size("fixes"), F.lit(0)) <= 0, F.lit("No Fixes"))
        .when(deepest["commit_ts"].isNull(), F.lit("Unknown"))
        .when(deepest["commit_ts"] < F.col(released), F.lit("Applicable"))
        .otherwise(F.lit("Not Applicable"))
    )


def version_applicability(commits: DataFrame, branch: str, version: str,
                          dates: DataFrame | None = None) -> DataFrame:
    """(branch, hash, version_applicability) for one branch against release V.

    The release date comes from the unfiltered table (pass `dates` when the
    input is filtered).
    """
    return versions_applicability(commits.where(F.col("branch") == branch), {branch: version},
                                  dates if dates is not None else release_dates(commits))


def versions_applicability(commits: DataFrame, versions: dict[str, str], dates: DataFrame) -> DataFrame:
    """Add `version_applicability` against one release for each branch named; it is null on other branches."""
    # (branch, version) is the key of release_dates: at most one row for each branch named.
    named = F.create_map(*[F.lit(x) for pair in versions.items() for x in pair])
    d = dates.where(F.col("version") == named[F.col("branch")]).select("branch", F.col("release_ts").alias("_d"))
    label = F.when(F.col("branch").isin(list(versions)), applicability_label("_d"))
    return commits.join(F.broadcast(d), "branch", "left").withColumn("version_applicability", label).drop("_d")
