"""Scalar column expressions: versions, text, dates, links and rendering.

Everything here is a plain Spark column expression, so it stays inside
whole-stage code generation and needs no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base of every commit link in the stored tables and exports.
COMMIT_LINK_BASE = "https://git.kernel.org/pub/scm/linux/kernel/git/stable/linux.git/commit/?id="

# Java regex flags that make \s, \b and case folding Unicode-aware and let
# '.' stop only at '\n', which is how Python's re module treats text.
UNICODE_LINES = "(?Ud)"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def version_key(v: Column | str) -> Column:
    """Dotted version as an array<bigint> that sorts numerically.

    Each part is an integer, a non-integer part counts 0, and a shorter prefix
    sorts first (Spark compares arrays element by element).
    """
    v = col_of(v)
    return F.when(v.isNull(), F.lit(None)).otherwise(
        F.transform(F.split(v, r"\."), lambda p: F.coalesce(p.try_cast("bigint"), F.lit(0)))
    )


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs included)."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def ws_tokens(c: Column | str) -> Column:
    """Split on runs of white space, dropping empty tokens (like str.split())."""
    return F.filter(F.split(strip_ws(c), r"(?U)\s+"), lambda t: t != "")


def nullif_empty(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(c == "", F.lit(None)).otherwise(c)


def parse_wallclock(c: Column | str) -> Column:
    """`yyyy-MM-dd HH:mm:ss[ offset]` text to timestamp_ntz, offset ignored.

    The first 19 characters must form a real date-time; anything else
    (null, empty, short, month 00, 30 February, hour 25) gives null.
    """
    s = F.substring(col_of(c), 1, 19)
    ok = s.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    sec = F.substring(s, 18, 2).cast("int")
    ts = F.try_make_timestamp_ntz(
        F.substring(s, 1, 4).cast("int"),
        F.substring(s, 6, 2).cast("int"),
        F.substring(s, 9, 2).cast("int"),
        F.substring(s, 12, 2).cast("int"),
        F.substring(s, 15, 2).cast("int"),
        sec.cast("decimal(8,6)"),
    )
    return F.when(ok & (sec < 60), ts)


def parse_day(c: Column | str) -> Column:
    """A date given as yyyy-MM-dd or dd/MM/yyyy (unpadded day and month allowed)."""
    c = col_of(c)
    return F.coalesce(F.try_to_date(c, "yyyy-MM-dd"), F.try_to_date(c, "d/M/yyyy"))


def days_between(start: str, end: str) -> Column:
    """Days with fractions from one wall-clock time to another, whatever the session's time zone."""
    def second(c: str) -> Column:
        return F.datediff(c, F.lit("1970-01-01")) * F.lit(86_400).cast("long") + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)

    return (second(end) - second(start)) / 86_400


def commit_link(h: Column | str) -> Column:
    return F.concat(F.lit(COMMIT_LINK_BASE), col_of(h))


def render_ts(c: Column | str) -> Column:
    """Timestamps as the exports show them: dd/MM/yyyy HH:mm:ss."""
    return F.date_format(col_of(c), "dd/MM/yyyy HH:mm:ss")


def render_flag(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(c, F.lit("Yes")).when(~c, F.lit("No"))


def render_list(c: Column | str) -> Column:
    """Space-joined list, null when the list is null or empty."""
    c = col_of(c)
    return F.when(F.size(c) > 0, F.array_join(c, " "))


def render_config(configs: Column | str, note: Column | str) -> Column:
    """The CONFIG_ column: symbols space-joined, or the fallback note."""
    return F.coalesce(render_list(configs), col_of(note))


def branch_of_series(series: Column | str) -> Column:
    return F.concat(col_of(series), F.lit(".y"))


def series_of_version(v: Column | str) -> Column:
    """`6.1.80` -> `6.1`; null unless the text starts with two numbers."""
    return nullif_empty(F.regexp_extract(col_of(v), r"^(\d+\.\d+)", 1))


def numeric_tag_version(tag: Column | str, with_series_tag: bool) -> Column:
    """Version of a numeric release tag without its `v`, else null.

    `v6.1.80` always counts; `v6.12` (first release of a series) only when
    ``with_series_tag`` is set. Rc and suffixed tags never count.
    """
    pat = r"^v(\d+\.\d+(\.\d+)?)$" if with_series_tag else r"^v(\d+\.\d+\.\d+)$"
    return nullif_empty(F.regexp_extract(col_of(tag), pat, 1))
