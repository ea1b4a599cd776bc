"""Reference SQL (DuckDB dialect, raw tables registered as views under their
names) for queries whose result plain SQL can state. Tests compare the Spark
queries with these."""

from __future__ import annotations

# Release-log entries: trimmed lines split on white space, one per (branch, hash).
PARSE_RELEASE_LOG_SQL = """
WITH l AS (
  SELECT branch, line_no, regexp_split_to_array(trim(line, E' \\t\\r\\n'), '\\s+') AS f,
         trim(line, E' \\t\\r\\n') AS t
  FROM release_lines
), e AS (
  SELECT branch, line_no, f[1] AS version, f[2] AS hash,
         CASE WHEN len(f) >= 3 THEN regexp_replace(t, '^\\S+\\s+\\S+\\s+', '') END AS description
  FROM l WHERE t <> '' AND NOT starts_with(t, '#') AND len(f) >= 2
)
SELECT branch, CAST(min(line_no) AS BIGINT) AS seq, hash,
       arg_max(version, line_no) AS version, arg_max(description, line_no) AS description
FROM e GROUP BY branch, hash
"""

# Exclusion entries: trimmed, comments dropped, directories with one slash.
PARSE_EXCLUSIONS_SQL = """
SELECT DISTINCT kind,
       CASE WHEN kind = 'dir' THEN rtrim(trim(line, E' \\t'), '/') || '/' ELSE trim(line, E' \\t') END AS path
FROM exclusion_lines
WHERE trim(line, E' \\t') <> '' AND NOT starts_with(trim(line, E' \\t'), '#')
"""

# Newest numeric tag per series.
LATEST_RELEASE_SQL = """
WITH t AS (
  SELECT tag, hash, regexp_extract(tag, '^v(\\d+\\.\\d+)', 1) || '.y' AS branch,
         list_transform(string_split(substr(tag, 2), '.'), lambda p: CAST(p AS BIGINT)) AS k
  FROM release_tags WHERE regexp_full_match(tag, 'v\\d+\\.\\d+(\\.\\d+)?')
)
SELECT branch, arg_max(tag, k) AS tag, arg_max(hash, k) AS hash FROM t GROUP BY branch
"""

# Distinct commits with wall-clock times.
PARSE_COMMIT_EXPORT_SQL = """
SELECT DISTINCT ON (hash) hash, parents,
  CASE WHEN regexp_full_match(substr(author_date, 1, 19), '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
       THEN try_strptime(substr(author_date, 1, 19), '%Y-%m-%d %H:%M:%S') END AS author_ts,
  CASE WHEN regexp_full_match(substr(commit_date, 1, 19), '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
       THEN try_strptime(substr(commit_date, 1, 19), '%Y-%m-%d %H:%M:%S') END AS commit_ts,
  subject AS description, message, files
FROM commit_objects
"""

# Malformed log lines: one field after trimming.
MALFORMED_LOG_LINES_SQL = """
SELECT branch, line_no, line FROM release_lines
WHERE trim(line, E' \\t\\r\\n') <> '' AND NOT starts_with(trim(line, E' \\t\\r\\n'), '#')
  AND len(regexp_split_to_array(trim(line, E' \\t\\r\\n'), '\\s+')) = 1
"""

ORACLE_SQL = {
    "parse_release_log": PARSE_RELEASE_LOG_SQL,
    "parse_exclusions": PARSE_EXCLUSIONS_SQL,
    "latest_release": LATEST_RELEASE_SQL,
    "parse_commit_export": PARSE_COMMIT_EXPORT_SQL,
    "malformed_log_lines": MALFORMED_LOG_LINES_SQL,
}
