"""Build configuration files (`config-<version>`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import branch_of_series, strip_ws, version_key

_SET = r"^(CONFIG_[A-Za-z0-9_]+)=(.*)$"
_UNSET = r"^# (CONFIG_[A-Za-z0-9_]+) is not set$"


def parse_build_config(config_lines: DataFrame) -> DataFrame:
    """One setting per (config_name, symbol); the last assignment in a file wins.

    `CONFIG_X=v` gives v without one pair of surrounding quotes, and
    `# CONFIG_X is not set` gives `n`. Other lines are ignored.
    """
    t = strip_ws("line")
    v = F.col("_v")
    unquoted = F.when(
        (F.length(v) >= 2) & v.startswith('"') & v.endswith('"'),
        F.expr("substring(_v, 2, length(_v) - 2)"),
    ).otherwise(F.col("_v"))
    rows = (
        config_lines.select("config_name", "line_no", t.alias("_t"))
        .select(
            "config_name", "line_no",
            F.when(F.col("_t").rlike(_SET), F.regexp_extract("_t", _SET, 1))
            .when(F.col("_t").rlike(_UNSET), F.regexp_extract("_t", _UNSET, 1)).alias("symbol"),
            F.when(F.col("_t").rlike(_SET), F.regexp_extract("_t", _SET, 2))
            .when(F.col("_t").rlike(_UNSET), F.lit("n")).alias("_v"),
            F.col("_t").rlike(_SET).alias("_is_set"),
        )
        .where(F.col("symbol").isNotNull())
        .withColumn("value", F.when(F.col("_is_set"), unquoted).otherwise(F.col("_v")))
    )
    version = F.regexp_replace("config_name", r"^config-", "")
    return (
        rows.groupBy("config_name", "symbol")
        .agg(F.max_by("value", "line_no").alias("value"))
        .select(
            "config_name",
            version.alias("config_version"),
            F.regexp_extract(version, r"^([^.]*\.[^.]*)", 1).alias("series"),
            "symbol",
            "value",
        )
    )


def latest_config(settings: DataFrame) -> DataFrame:
    """Settings of the highest-versioned configuration file of each series.

    Configuration files are few (two per series), so ranking them is a tiny
    aggregate that is joined back to the settings.
    """
    files = settings.select("series", "config_name", "config_version").distinct()
    w = Window.partitionBy("series").orderBy(F.desc(version_key("config_version")), F.desc("config_name"))
    newest = files.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("config_name")
    return settings.join(newest, "config_name", "left_semi").select(
        branch_of_series("series").alias("branch"), "config_name", "symbol", "value"
    )
