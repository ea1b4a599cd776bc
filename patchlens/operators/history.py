"""Reachability in the commit graph: which releases and tags contain a commit.

The history is cut into lines: chains of commits in which each is the first
parent of the next. A walk that enters a line somewhere reaches everything below
on it, so what a tag reaches is one depth for each line, not a set of commits.
Only the places where a commit has a parent on another line (forks and merges)
are walked one by one.
"""

from __future__ import annotations

import logging
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import version_key
from ..plans.checkpoints import cut_lineage
from ..sources.tags import numeric_tags

log = logging.getLogger(__name__)

# This many doublings rank a line of 2^64 commits; only a commit that is its own ancestor needs more.
_MAX_DOUBLING = 64
# Depths are joined to ranges of depths by blocks of this many commits.
_BLOCK = 4096
# Results of this many rounds are kept apart before they are written as one.
_MOST_PARTS = 8


class History(NamedTuple):
    """`lines` (hash, line, depth) places each commit; `crossings` (line, depth, to_line, to_depth) are the steps to a parent on another line."""

    lines: DataFrame
    crossings: DataFrame


def parent_links(commits: DataFrame) -> DataFrame:
    """(hash, parent, nth, parents): one row for each parent of a commit, exported or not, nth from 0."""
    return commits.select("hash", F.size("parents").alias("parents"), F.posexplode("parents").alias("nth", "parent"))


def place_commits(new: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """(hash, line, depth): each new commit's line, named by its oldest commit, and its place there from 0.

    A commit's line is continued by one of the children that have it as first
    parent; a merge goes before others, as it usually belongs to the trunk. New
    commits also continue the lines of `known` (same columns), whose places stay.
    The places come from pointer doubling: each round doubles the distance of every
    pointer, and commits whose pointer has come to a known place leave the loop.
    """
    heirs = parent_links(new).where("nth = 0").groupBy("parent").agg(F.max_by("hash", F.struct("parents", "hash")).alias("hash"))
    ahead = new.select(F.col("hash").alias("parent"), F.col("hash").alias("at"), F.lit(1).cast("bigint").alias("depth"), F.lit(False).alias("done"))
    if known is not None:
        followed = known.select("line", (F.col("depth") - 1).alias("depth"))
        ends = (known.join(heirs.select(F.col("parent").alias("hash")), "hash", "left_semi")
                .join(followed, ["line", "depth"], "left_anti"))
        ahead = ahead.union(ends.select("hash", "line", F.col("depth") + 1, F.lit(True)))
    state = cut_lineage(new.select("hash").join(heirs.join(ahead, "parent"), "hash", "left").select(
        "hash", F.coalesce("at", "hash").alias("at"), F.coalesce("depth", F.lit(0)).alias("depth"),
        F.coalesce("done", F.lit(True)).alias("done")))
    done, open_ = [state.where("done")], state.where("not done")
    for _ in range(_MAX_DOUBLING):
        if open_.isEmpty():
            return reduce(DataFrame.union, done).select("hash", F.col("at").alias("line"), "depth")
        ahead = reduce(DataFrame.union, [*done, open_]).select(
            F.col("hash").alias("at"), F.col("at").alias("next"), F.col("depth").alias("more"), F.col("done").alias("ends"))
        state = cut_lineage(open_.join(ahead, "at").select(
            "hash", F.col("next").alias("at"), (F.col("depth") + F.col("more")).alias("depth"), F.col("ends").alias("done")))
        done, open_ = [*done, state.where("done")], state.where("not done")
    raise ValueError("a commit is its own ancestor")


def line_crossings(links: DataFrame, lines: DataFrame) -> DataFrame:
    """(line, depth, to_line, to_depth): every link to an exported parent on another line, as places."""
    to = lines.select(F.col("hash").alias("parent"), F.col("line").alias("to_line"), F.col("depth").alias("to_depth"))
    return (links.select("hash", "parent").join(lines, "hash").join(to, "parent").where("line <> to_line")
            .select("line", "depth", "to_line", "to_depth"))


def added_crossings(commits: DataFrame, placed: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The crossings that newly placed commits add: their own, and those of known commits whose parent was missing until now."""
    links = parent_links(commits.join(placed, "hash", "left_semi"))
    if known is None:
        return line_crossings(links, placed)
    awaited = parent_links(commits.join(known, "hash", "left_semi")).join(
        placed.select(F.col("hash").alias("parent")), "parent", "left_semi").select(*links.columns)
    return line_crossings(links.union(awaited), known.union(placed))


def index_history(commits: DataFrame) -> History:
    """Place all commits anew. `plans.lines` keeps the places and adds only new commits."""
    lines = cut_lineage(place_commits(commits))
    return History(lines, cut_lineage(added_crossings(commits, lines)))


def reached_lines(starts: DataFrame, crossings: DataFrame) -> DataFrame:
    """(tag, line, depth): for each start (same columns), every line it reaches and the greatest depth there.

    Each round follows the crossings in the stretches that the last one added, so
    none is followed twice for a tag. The rounds are the line changes that a walk
    needs, not the merges that it passes.
    """
    new = starts.groupBy("tag", "line").agg(F.max("depth").alias("depth")).withColumn("above", F.lit(-1).cast("bigint"))
    new = cut_lineage(new)
    reached = new.drop("above")
    while not new.isEmpty():
        c = crossings.withColumnRenamed("depth", "from_depth")
        step = (new.join(c, "line").where("from_depth > above and from_depth <= depth")
                .groupBy("tag", F.col("to_line").alias("line")).agg(F.max("to_depth").alias("depth")))
        before = reached.withColumnRenamed("depth", "above")
        new = cut_lineage(step.join(before, ["tag", "line"], "left").where("above is null or depth > above").select(
            "tag", "line", "depth", F.coalesce("above", F.lit(-1)).alias("above")))
        reached = cut_lineage(reached.union(new.drop("above")).groupBy("tag", "line").agg(F.max("depth").alias("depth")))
    return reached


def _in_stretches(lines: DataFrame, stretches: DataFrame) -> DataFrame:
    """Join commits to the stretches (line, above, upto) that hold them: above < depth <= upto.

    Both sides meet by line and block of depths, so a long line isn't one join key.
    """
    blocks = stretches.withColumn("_block", F.explode(F.sequence(
        F.floor((F.col("above") + 1) / _BLOCK), F.floor(F.col("upto") / _BLOCK))))
    return (lines.withColumn("_block", F.floor(F.col("depth") / _BLOCK)).join(blocks, ["line", "_block"])
            .where("depth > above and depth <= upto").drop("_block", "above", "upto"))


def assign_releases(commits: DataFrame, release_tags: DataFrame, start: dict[str, str] | None = None,
                    index: History | None = None) -> DataFrame:
    """Rebuild each branch's release log from the history: (branch, version, hash, description, seq).

    A release holds the commits that its tag reaches through any parents and the
    next lower numeric tag of the series doesn't. `start` names for each branch
    the version to start after, by default the series' lowest tag. `seq` orders
    commits by release, then parents before children; unrelated commits of a
    release can be equal in it. A commit that two releases could claim goes to the
    lower one. `index` is the history of these commits, if it is at hand.
    """
    lines, crossings = index or index_history(commits)

    by_version = Window.partitionBy("branch").orderBy("vkey")
    tags = numeric_tags(release_tags, with_series_tag=False).select(
        "tag", "hash", "branch", "version", "vkey", F.lag("tag").over(by_version).alias("before"),
        F.row_number().over(by_version).cast("bigint").alias("release"), F.min("vkey").over(Window.partitionBy("branch")).alias("first"))
    given = F.create_map(*[F.lit(x) for k, v in (start or {}).items() for x in (k, v.lstrip("v"))]) if start else None
    after = F.coalesce(version_key(given[F.col("branch")]), F.col("first")) if start else F.col("first")

    reached = reached_lines(tags.join(lines, "hash").select("tag", "line", "depth"), crossings)
    known = reached.select(F.col("tag").alias("before"), "line", F.col("depth").alias("above"))
    stretches = (tags.where(F.col("vkey") > after).select("tag", "branch", "version", "release", "before")
                 .join(reached.withColumnRenamed("depth", "upto"), "tag").join(known, ["before", "line"], "left")
                 .select("branch", "version", "release", "line", F.coalesce("above", F.lit(-1)).alias("above"), "upto")
                 .where("upto > above"))
    rows = _in_stretches(lines, stretches).groupBy("branch", "hash", "line", "depth").agg(
        F.min(F.struct("release", "version")).alias("r")).select("branch", "hash", "line", "depth", "r.*")
    rows = _levels(cut_lineage(rows), crossings)
    return rows.join(commits.select("hash", "description"), "hash").select(
        "branch", "version", "hash", "description", (F.col("release") * 1_000_000_000_000 + F.col("level")).alias("seq"))


def _levels(rows: DataFrame, crossings: DataFrame) -> DataFrame:
    """Add `level`, which is greater for a commit than for its parents in the same release.

    On one line the depth will do. A crossing lifts its commit and all above it
    over the parent's level; lifts are passed on until none grows.
    """
    place = ["branch", "release", "line"]
    inner = (rows.select(*place, "depth").join(crossings, ["line", "depth"])
             .join(rows.select("branch", "release", F.col("line").alias("to_line"), F.col("depth").alias("to_depth")),
                   ["branch", "release", "to_line", "to_depth"]))
    lifts = cut_lineage(inner.withColumn("lift", F.greatest(F.lit(0), F.col("to_depth") + 1 - F.col("depth"))))
    grown = not lifts.isEmpty()
    while grown:
        below = lifts.select("branch", "release", F.col("line").alias("to_line"), F.col("depth").alias("_at"), F.col("lift").alias("_lift"))
        higher = (lifts.join(below, ["branch", "release", "to_line"], "left")
                  .groupBy(*place, "depth", "to_line", "to_depth", F.col("lift").alias("old"))
                  .agg(F.max(F.when(F.col("_at") <= F.col("to_depth"), F.col("_lift"))).alias("_lift")))
        higher = cut_lineage(higher.withColumn("lift", F.greatest(
            "old", F.col("to_depth") + F.coalesce("_lift", F.lit(0)) + 1 - F.col("depth"))))
        grown = not higher.where("lift > old").isEmpty()
        lifts = higher.drop("old", "_lift")
    at = lifts.select(*place, F.col("depth").alias("_at"), "lift")
    lifted = (rows.join(at, place).where("_at <= depth").groupBy("branch", "hash").agg(F.max("lift").alias("lift")))
    return rows.join(lifted, ["branch", "hash"], "left").withColumn("level", F.col("depth") + F.coalesce("lift", F.lit(0)))


def tag_order_key(tag_col) -> F.Column:
    """Tag order: digit runs as integers; an -rcN tag sorts before its release."""
    def numbers(c):
        return F.transform(F.regexp_extract_all(c, F.lit(r"(\d+)"), 1), lambda d: d.cast("bigint"))

    rc = F.regexp_extract(tag_col, r"-rc(\d+)", 1)
    return F.struct(numbers(F.regexp_replace(tag_col, r"-rc\d+.*$", "")).alias("k"), (rc == "").alias("final"),
                    rc.try_cast("bigint").alias("rc"))


def _lowest_above(places: DataFrame, marks: DataFrame) -> DataFrame:
    """Add to places (line, depth, ...) `found`, the lowest rank of the marks (line, depth, rank) at or above them on their line.

    Null without such a mark. A long line is split into blocks of depths: the
    search runs within each, and only one lowest rank of each block is compared
    along the whole line.
    """
    block = F.floor(F.col("depth") / _BLOCK).alias("_block")
    rows = places.select("*", block, F.lit(True).alias("_place")).unionByName(
        marks.select("line", "depth", F.col("rank").alias("_rank"), block), allowMissingColumns=True)
    blocks = rows.groupBy("line", "_block").agg(F.min("_rank").alias("_least")).select(
        "line", "_block", F.min("_least").over(
            Window.partitionBy("line").orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)).alias("_higher"))
    within = F.min("_rank").over(Window.partitionBy("line", "_block").orderBy(F.desc("depth")))
    return (rows.withColumn("_within", within).where("_place").join(blocks, ["line", "_block"])
            .select(*places.columns, F.least("_within", "_higher").alias("found")))


def lowest_marks(starts: DataFrame, crossings: DataFrame) -> DataFrame:
    """(line, depth, rank): where ranks enter lines, so that a commit's lowest one is the lowest at or above it.

    Each round passes on, at every crossing, only the lowest rank that has come
    there, and drops it where the other line already has one as low. What is kept
    grows with the crossings, not with tags times lines.
    """
    new = cut_lineage(starts.select("line", "depth", "rank"))
    marks, rounds = [new], 0
    while not new.isEmpty():
        rounds += 1
        passed = (_lowest_above(crossings.join(new.select("line").distinct(), "line", "left_semi"), new).where("found is not null")
                  .groupBy(F.col("to_line").alias("line"), F.col("to_depth").alias("depth")).agg(F.min("found").alias("rank")))
        passed = cut_lineage(passed)
        there = reduce(DataFrame.union, marks).join(passed.select("line").distinct(), "line", "left_semi")
        new = cut_lineage(_lowest_above(passed, there).where("found is null or rank < found").drop("found"))
        marks.append(new)
        if len(marks) > _MOST_PARTS:
            marks = [cut_lineage(reduce(DataFrame.union, marks))]
    log.info("lowest tags settled after %d rounds", rounds)
    return reduce(DataFrame.union, marks)


def first_containing_tag(commits: DataFrame, release_tags: DataFrame, entries: DataFrame,
                         index: History | None = None) -> DataFrame:
    """(hash, version): the logged version if any, else the lowest tag that reaches the commit through any parents, else null.

    `index` is the history of these commits, if it is at hand.
    """
    lines, crossings = index or index_history(commits)
    starts = release_tags.join(lines, "hash").select(
        "line", "depth", F.struct(tag_order_key(F.col("tag")).alias("k"), "tag").alias("rank"))
    tagged = _lowest_above(lines, lowest_marks(starts, crossings)).select(
        "hash", F.regexp_replace("found.tag", "^v", "").alias("_tagged"))
    logged = entries.groupBy("hash").agg(F.min_by("version", "seq").alias("_logged"))
    return commits.select("hash").join(logged, "hash", "left").join(tagged, "hash", "left").select(
        "hash", F.coalesce("_logged", "_tagged").alias("version"))
