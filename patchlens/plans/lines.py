"""The stored history index: each commit is placed once, and later exports add only their new commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..operators.history import History, added_crossings, place_commits
from .checkpoints import cut_lineage
from .store import BatchTable, table_lock

_LINES = StructType().add("hash", "string").add("line", "string").add("depth", "long")
_CROSSINGS = StructType().add("line", "string").add("depth", "long").add("to_line", "string").add("to_depth", "long")


def stored_history(spark: SparkSession, root: str, commits: DataFrame) -> History:
    """Bring the index under `root` up to date with an export that only ever gains commits, and return it.

    Commits may arrive in any order, parents after their children too. The places
    and crossings of a batch become visible together; a stopped run can be rerun.
    """
    lines = BatchTable(spark, f"{root}/history_lines", _LINES, [])
    crossings = BatchTable(spark, f"{root}/history_crossings", _CROSSINGS, [], log_of=lines)
    with table_lock(lines.root):
        known = lines.read() if lines.committed() else None
        new = commits.select("hash", "parents")
        new = cut_lineage(new if known is None else new.join(known, "hash", "left_anti"))
        rows = new.count()
        if rows:
            batch = lines.next_batch()
            lines.write_batch(place_commits(new, known), batch)
            crossings.write_batch(added_crossings(commits, lines.read([batch]), known), batch)
            lines.commit(batch, rows)
        return History(lines.read(), crossings.read())
