"""The flagship query: any combination of commit criteria in one lazy plan."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import filters as flt
from ..operators.cve import commits_for_cves, cve_annotate, cve_xref, matching_hashes
from ..operators.lineage import release_dates, versions_applicability


@dataclass
class Criteria:
    branches: list[str] | None = None
    hashes: list[str] | None = None
    cve_ids: list[str] | None = None
    levels: list[str] | None = None
    paths: list[str] | None = None
    subsystems: list[str] | None = None
    applicability: list[str] | None = None
    cc_stable: bool = False
    cc_security: bool = False
    has_fixes: bool = False
    has_advisory: bool = False
    start: str | None = None
    end: str | None = None
    low: str | None = None
    high: str | None = None
    version_prefix: str | None = None
    description: str | None = None
    config: str | None = None
    applicable_for: dict[str, str] | None = None  # release to compare with, by branch
    applicable_labels: list[str] | None = None
    annotate: bool = False
    fields: list[str] = field(default_factory=list)
