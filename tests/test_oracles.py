"""Spark queries against their reference SQL in DuckDB, over the raw tables."""

import duckdb
import pytest

from patchlens.plans import catalog
from patchlens.plans.oracles import ORACLE_SQL
from patchlens.sources.tables import RAW_TABLES

QUERIES = {
    "parse_release_log": catalog.parse_release_log_query,
    "parse_exclusions": catalog.parse_exclusions_query,
    "latest_release": catalog.latest_release,
    "parse_commit_export": catalog.parse_commit_export_query,
    "malformed_log_lines": catalog.malformed_log_lines,
}


def _norm(v):
    if isinstance(v, list):
        return tuple(v)
    return v


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, sf, name):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    want_rel = con.sql(ORACLE_SQL[name])
    cols = want_rel.columns
    want = sorted((tuple(_norm(x) for x in r) for r in want_rel.fetchall()), key=repr)
    got_df = QUERIES[name](spark, sf).select(*cols)
    got = sorted((tuple(_norm(x) for x in r) for r in got_df.collect()), key=repr)
    assert got == want
