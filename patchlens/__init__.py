"""patchlens: triage of stable-branch commits and security advisories on Spark.

The library turns commit exports, release logs, build files, build
configurations and landed advisory pages into typed tables, enriches commits
with release, subsystem, severity, build options, applicability and Fixes
ancestry, links them to advisories, and offers filters, summaries, exports and
incremental refresh as DataFrame and Structured Streaming jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
