"""Landed advisory announcement pages: selection, text, IDs and fix lines."""

from __future__ import annotations

import logging
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.exprs import commit_link, nullif_empty, strip_ws

log = logging.getLogger(__name__)

# Texts of the archive's error pages.
ERROR_MARKERS = ["No such message", "The request has failed"]

_URL_PARTS = r"/(\d{4})/(\d{2})/(\d{2})/(\d+)/?$"

# `Subject: CVE-yyyy-n: description` (one line); `Subject: Re: ...` does not count.
SUBJECT_PATTERN = r"(?Ud)Subject:\s*(CVE-[\d-]+):\s*(.+)"

# Fix lines. Inline: `Issue introduced in A with commit H and fixed in V with
# commit H2`; bare: `(and) fixed in V with commit H2`. V has two or three
# numeric parts followed by white space, so -rc versions never match.
INLINE_FIX_PATTERN = (
    r"(?iU)Issue\s+introduced\s+in\s+[\d.]+\s+with\s+commit\s+[0-9a-f]{12,40}\s+"
    r"and\s+fixed\s+in\s+(\d+\.\d+(?:\.\d+)?)\s+with\s+commit\s+([0-9a-f]{12,40})"
)
BARE_FIX_PATTERN = r"(?iU)(?:and\s+)?fixed\s+in\s+(\d+\.\d+(?:\.\d+)?)\s+with\s+commit\s+([0-9a-f]{12,40})"

# Entities decoded natively; a page with any other goes through the HTML parser.
_NATIVE_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
                    ("&#x27;", "'"), ("&apos;", "'"), ("&nbsp;", "\u00a0"), ("&amp;", "&")]
_ANY_ENTITY = r"&(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);"

# Markup that patterns can't strip: comments, scripts and styles, a bare `<` in the text, and `>` inside an attribute.
_ODD_MARKUP = r"""(?i)<!--|<(?:script|style)\b|<(?![a-z/!?])|<[a-z][^>]*=\s*(?:"[^"]*>|'[^']*>)"""


def _strip_tags(c: Column) -> Column:
    return F.regexp_replace(c, r"<[^>]*>", "")


def _decode_native(c: Column) -> Column:
    for ent, ch in _NATIVE_ENTITIES:
        c = F.replace(c, F.lit(ent), F.lit(ch))
    return c


class _PageText(HTMLParser):
    """Collects a page's text and that of each <pre> element, without comments, scripts and styles."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self._page, self._blocks, self._depth = [], [], {"pre": 0, "script": 0, "style": 0}
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in self._depth:
            self._depth[tag] += 1
            if tag == "pre" and self._depth[tag] == 1:
                self._blocks.append("")

    def handle_endtag(self, tag):
        if self._depth.get(tag):
            self._depth[tag] -= 1

    def handle_data(self, data):
        if self._depth["script"] or self._depth["style"]:
            return
        self._page.append(data)
        if self._depth["pre"]:
            self._blocks[-1] += data

    def text(self) -> str:
        blocks = "\n".join(self._blocks)
        return blocks if blocks.strip() else "".join(self._page)


@F.pandas_udf(StringType())
def _parsed_text(html: pd.Series) -> pd.Series:
    return html.map(lambda page: _PageText(page).text())


def scan_advisories(advisory_pages: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Usable pages in an inclusive day range, one per URL, numbered by (day, msg_no).

    A fetch is usable when it has html and no error marker. A URL fetched
    usefully more than once keeps its latest fetch. seq numbers the pages from
    1 by day, then message number: each day is numbered on its own and offset
    by the page count of the earlier days, so no single task sees all pages.
    """
    usable = F.col("html").isNotNull()
    for m in ERROR_MARKERS:
        usable = usable & ~F.col("html").contains(m)
    pages = advisory_pages.where(usable & F.col("url").rlike(_URL_PARTS)).select(
        "url",
        F.try_to_date(F.regexp_replace(F.regexp_extract("url", _URL_PARTS, 0), r"^/(\d{4})/(\d{2})/(\d{2})/.*$", "$1-$2-$3"),
                      "yyyy-MM-dd").alias("day"),
        F.regexp_extract("url", _URL_PARTS, 4).cast("bigint").alias("msg_no"),
        F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
        "html",
    ).where(F.col("day").isNotNull())
    if start is not None:
        pages = pages.where(F.col("day") >= F.to_date(F.lit(start)))
    if end is not None:
        pages = pages.where(F.col("day") <= F.to_date(F.lit(end)))
    latest = pages.groupBy("url").agg(
        F.max_by(F.struct("day", "msg_no", "fetched_at", "html"), F.struct("fetched_at", "html")).alias("p")
    ).select("url", "p.*")
    per_day = latest.groupBy("day").agg(F.count("*").alias("_n"))
    offsets = per_day.select(
        "day",
        F.coalesce(F.sum("_n").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    within = Window.partitionBy("day").orderBy("msg_no", "url")
    return (
        latest.join(offsets, "day")
        .withColumn("seq", (F.col("_off") + F.row_number().over(within)).cast("bigint"))
        .select("seq", "url", "day", "msg_no", "fetched_at", "html")
    )


def page_text(pages: DataFrame) -> DataFrame:
    """Adds `text`: all <pre> blocks joined by newlines, tags removed and entities
    decoded; the whole page's text when that is blank.

    Ordinary pages are read with built-in functions. Those with unusual markup or
    entities go through an HTML parser, in Arrow batches.
    """
    pre = F.array_join(F.regexp_extract_all("html", F.lit(r"(?is)<pre\b[^>]*>(.*?)</pre\s*>"), 1), "\n")
    raw = F.when(strip_ws(_decode_native(_strip_tags(pre))) != "", _strip_tags(pre)).otherwise(_strip_tags(F.col("html")))
    residue = F.col("_raw")
    for ent, _ in _NATIVE_ENTITIES:
        residue = F.replace(residue, F.lit(ent), F.lit(""))
    with_raw = pages.withColumn("_raw", raw).withColumn("_odd", F.col("html").rlike(_ODD_MARKUP) | residue.rlike(_ANY_ENTITY))
    plain = with_raw.where(~F.col("_odd")).withColumn("text", _decode_native(F.col("_raw")))
    odd = with_raw.where(F.col("_odd")).withColumn("text", _parsed_text("html"))
    return plain.unionByName(odd).drop("_raw", "_odd")


def parse_advisories(pages: DataFrame) -> DataFrame:
    """Advisory ID and one-line description of each page that announces one.

    Expects scanned pages; keeps seq, url, day and the page text.
    """
    t = page_text(pages)
    return t.where(F.col("text").rlike(SUBJECT_PATTERN)).select(
        "seq",
        F.col("url").alias("source_url"),
        "day",
        strip_ws(F.regexp_extract("text", SUBJECT_PATTERN, 1)).alias("cve_id"),
        strip_ws(F.regexp_extract("text", SUBJECT_PATTERN, 2)).alias("description"),
        "fetched_at",
        "text",
    )


def extract_cve_fixes(advisories: DataFrame) -> DataFrame:
    """Per (source_url, branch): fixed version and fix commit of the page.

    Inline matches are used when the page has any, otherwise bare ones; the
    last match per branch in text order wins.
    """
    def pairs(pattern: str) -> Column:
        return F.arrays_zip(
            F.regexp_extract_all("text", F.lit(pattern), 1).alias("v"),
            F.regexp_extract_all("text", F.lit(pattern), 2).alias("h"),
        )

    inline = pairs(INLINE_FIX_PATTERN)
    chosen = F.when(F.size(inline) > 0, inline).otherwise(pairs(BARE_FIX_PATTERN))
    m = advisories.select("seq", "source_url", "cve_id", F.posexplode(chosen).alias("pos", "m"))
    parts = F.split(F.col("m.v"), r"\.")
    branch = F.concat_ws(".", parts[0].cast("int").cast("string"), parts[1].cast("int").cast("string"), F.lit("y"))
    last = F.max_by(F.struct(F.col("m.v").alias("fixed_version"), F.col("m.h").alias("fix_hash")), "pos")
    return (
        m.withColumn("branch", branch)
        .groupBy("source_url", "branch")
        .agg(F.first("cve_id").alias("cve_id"), F.first("seq").alias("seq"), last.alias("f"))
        .select("seq", "source_url", "cve_id", "branch", "f.fixed_version", "f.fix_hash",
                commit_link("f.fix_hash").alias("link"))
    )


def unparsed_advisory_pages(pages: DataFrame) -> DataFrame:
    """Usable pages that announce no advisory (no `Subject: CVE-...` line)."""
    parsed = parse_advisories(pages).select(F.col("source_url").alias("url"))
    return pages.join(parsed, "url", "left_anti").select("url", "day", "fetched_at")


def warn_unparsed(pages: DataFrame) -> int:
    """Log one warning per page without an advisory, from the executors."""
    bad = unparsed_advisory_pages(pages)

    def warn(rows):
        lg = logging.getLogger(__name__)
        for r in rows:
            lg.warning("no advisory found on %s (day %s), page skipped", r["url"], r["day"])

    bad.foreachPartition(warn)
    return bad.count()


__all__ = [
    "scan_advisories", "page_text", "parse_advisories", "extract_cve_fixes",
    "unparsed_advisory_pages", "warn_unparsed", "nullif_empty",
]
