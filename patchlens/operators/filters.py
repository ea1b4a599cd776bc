"""Row filters over the enriched commit table. Each is a `where` that Catalyst
can push into the Parquet scan when it touches a plain column (branch is the
partition column, so branch filters prune whole folders)."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import parse_day, render_config, version_key
from .cve import matching_hashes

_VERSION = re.compile(r"^\d+(\.\d+)*$")


def filter_branch(commits: DataFrame, branches: list[str] | None = None) -> DataFrame:
    return commits if not branches else commits.where(F.col("branch").isin(list(branches)))


def filter_hash(commits: DataFrame, hashes: list[str]) -> DataFrame:
    """Full or abbreviated hashes, prefix in either direction, case-blind."""
    return matching_hashes(commits, list(hashes))


def filter_severity(commits: DataFrame, levels: list[str]) -> DataFrame:
    return commits.where(F.col("severity").isin(list(levels)))


def path_condition(keywords: list[str]) -> Column:
    joined = F.lower(F.array_join("files", " "))
    cond = F.lit(False)
    for k in keywords:
        cond = cond | joined.contains(F.lit(k.lower()))
    return F.coalesce(cond & (F.size("files") > 0), F.lit(False))


def filter_path(commits: DataFrame, keywords: list[str]) -> DataFrame:
    """Any keyword is a literal, case-blind substring of the space-joined paths."""
    return commits.where(path_condition(keywords))


def filter_subsystem(commits: DataFrame, patterns: list[str]) -> DataFrame:
    """Any lower-cased regular expression is found in the lower-cased subsystem."""
    s = F.lower(F.coalesce("subsystem", F.lit("")))
    cond = F.lit(False)
    for p in patterns:
        cond = cond | s.rlike(p.lower())
    return commits.where(cond)


def filter_applicability(commits: DataFrame, labels: list[str]) -> DataFrame:
    return commits.where(F.col("applicability").isin(list(labels)))


def filter_cc(commits: DataFrame, stable: bool = False, security: bool = False) -> DataFrame:
    out = commits
    if stable:
        out = out.where(F.col("cc_stable"))
    if security:
        out = out.where(F.col("cc_security"))
    return out


def filter_has_fixes(commits: DataFrame) -> DataFrame:
    return commits.where(F.coalesce(F.size("fixes"), F.lit(0)) > 0)


def filter_date_range(commits: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Commit time within inclusive bounds, each bound at midnight of its day."""
    out = commits
    if start:
        out = out.where(F.col("commit_ts") >= parse_day(F.lit(start)).cast("timestamp_ntz"))
    if end:
        out = out.where(F.col("commit_ts") <= parse_day(F.lit(end)).cast("timestamp_ntz"))
    return out


def check_version_bounds(low: str | None, high: str | None) -> None:
    """Reject bad bounds before any job runs."""
    for b in (low, high):
        if b is not None and not _VERSION.match(b):
            raise ValueError(f"version bound {b!r} is not dotted digits")
    if low is not None and high is not None:
        if tuple(int(p) for p in low.split(".")) > tuple(int(p) for p in high.split(".")):
            raise ValueError(f"low version {low} is above high version {high}")


def filter_version_range(commits: DataFrame, low: str | None = None, high: str | None = None) -> DataFrame:
    """Numeric tuple comparison with optional inclusive bounds; null versions drop out."""
    check_version_bounds(low, high)
    k = version_key("version")
    out = commits
    if low is not None:
        out = out.where(k >= version_key(F.lit(low)))
    if high is not None:
        out = out.where(k <= version_key(F.lit(high)))
    return out


def filter_version_prefix(commits: DataFrame, prefix: str) -> DataFrame:
    return commits.where(F.col("version").startswith(prefix))


def search_description(commits: DataFrame, text: str) -> DataFrame:
    return commits.where(F.lower("description").contains(text.lower()))


def search_config(commits: DataFrame, text: str) -> DataFrame:
    """Case-blind substring of config_note, else the space-joined configs."""
    v = F.coalesce(render_config("configs", "config_note"), F.lit(""))
    return commits.where(F.lower(v).contains(text.lower()))


def filter_version_applicability(labelled: DataFrame, labels: list[str]) -> DataFrame:
    return labelled.where(F.col("version_applicability").isin(list(labels)))
