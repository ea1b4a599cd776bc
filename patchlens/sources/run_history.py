"""The refresh history: text blocks between rulers of `=`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import parse_wallclock, strip_ws
from ..plans.checkpoints import cut_lineage

BRANCH_STATUS_TYPE = "array<struct<branch:string,last_version:string,latest_tag:string,new_commits:bigint>>"

_BRANCH_LINE = r"^\s*(\S+)\s*:\s*last=(\S*)\s+latest=(\S*)\s+new_commits=(\d+)"


def _field(lines: str, name: str) -> str:
    return f"filter(transform({lines}, l -> regexp_extract(l, '^\\\\s*{name}\\\\s*:\\\\s*(.*?)\\\\s*$', 1)), v -> v != '')"


def number_blocks(run_history_lines: DataFrame) -> DataFrame:
    """`line_no`, `line` and `block`, the number of closing rulers before the line.

    Lines are range-partitioned by line_no; rulers are counted inside each
    partition, and the totals of earlier partitions (one small row each) added.
    """
    t = strip_ws("line")
    closer = (t.startswith("=") & (F.length(t) > 10)).cast("int")
    lines = cut_lineage(run_history_lines.select("line_no", "line", closer.alias("_c")).repartitionByRange("line_no")
                        .withColumn("_pid", F.spark_partition_id()))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offs = lines.groupBy("_pid").agg(F.sum("_c").alias("_n")).select(
        "_pid", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_pid").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    return lines.withColumn("_in", F.coalesce(F.sum("_c").over(within), F.lit(0))).join(F.broadcast(offs), "_pid").select(
        "line_no", "line", (F.col("_off") + F.col("_in")).alias("block"))


def parse_run_history(run_history_lines: DataFrame) -> DataFrame:
    """Typed status records, one per block that holds `Last Run Time`.

    A trimmed line starting with `=` and longer than 10 characters closes a
    block and belongs to it; the last block may be unclosed.
    """
    blocks = number_blocks(run_history_lines).groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_ls"),
        F.max("line_no").alias("last_line_no"),
    ).withColumn("_l", F.transform("_ls", lambda s: s["line"]))
    blocks = blocks.where(F.exists("_l", lambda l: l.contains("Last Run Time")))

    def first_value(name: str):
        return F.get(F.expr(_field("_l", name)), 0)

    branches = F.transform(
        F.filter("_l", lambda l: l.rlike(_BRANCH_LINE)),
        lambda l: F.struct(
            F.regexp_extract(l, _BRANCH_LINE, 1).alias("branch"),
            F.regexp_extract(l, _BRANCH_LINE, 2).alias("last_version"),
            F.regexp_extract(l, _BRANCH_LINE, 3).alias("latest_tag"),
            F.regexp_extract(l, _BRANCH_LINE, 4).cast("bigint").alias("new_commits"),
        ),
    )
    return blocks.select(
        parse_wallclock(first_value("Last Run Time")).alias("run_ts"),
        first_value("Kernel Status").alias("kernel_status"),
        first_value("CVE Status").alias("cve_status"),
        branches.cast(BRANCH_STATUS_TYPE).alias("branches"),
        F.try_to_date(first_value("CVE Start Date"), "yyyy-MM-dd").alias("cve_start"),
        first_value("New CVEs Added").try_cast("bigint").alias("new_cves"),
        F.array_join("_l", "\n").alias("raw_block"),
        "last_line_no",
    )


def latest_run(records: DataFrame) -> DataFrame:
    """The record with the greatest run_ts; ties go to the one latest in the text."""
    return records.orderBy(F.desc_nulls_last("run_ts"), F.desc("last_line_no")).limit(1)


def runs_on_date(records: DataFrame, day: str) -> DataFrame:
    """Records whose block text mentions the day anywhere."""
    return records.where(F.col("raw_block").contains(day))
