"""Release tags of the stable repository."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import branch_of_series, numeric_tag_version, series_of_version, version_key


def numeric_tags(release_tags: DataFrame, with_series_tag: bool = True) -> DataFrame:
    """Numeric release tags with branch, version (no `v`) and version key."""
    v = numeric_tag_version("tag", with_series_tag)
    return (
        release_tags.select("tag", "hash", "created_at", v.alias("version"))
        .where(F.col("version").isNotNull())
        .select("tag", "hash", "created_at", "version",
                branch_of_series(series_of_version("version")).alias("branch"),
                version_key("version").alias("vkey"))
    )


def latest_release(release_tags: DataFrame) -> DataFrame:
    """Per series, the numeric tag with the highest version."""
    t = numeric_tags(release_tags, with_series_tag=True)
    best = F.max_by(F.struct("tag", "hash"), F.struct("vkey", "tag"))
    return t.groupBy("branch").agg(best.alias("_b")).select("branch", "_b.tag", "_b.hash")
