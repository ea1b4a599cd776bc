"""Announcement pages with unusual markup, made up for the test."""

import pytest

from patchlens.sources.advisories import page_text, parse_advisories

SUBJECT = "Subject: CVE-2024-1: fs: fix a leak"
FOUND = ("CVE-2024-1", "fs: fix a leak")
PAGES = {
    "plain": (f"<html><pre>From: x\n<b>{SUBJECT}</b>\n</pre></html>", FOUND),
    "comment": (f"<!-- <pre>Subject: CVE-2000-9: old</pre> --><pre>{SUBJECT}\n</pre>", FOUND),
    "comment inside": ("<pre>Subject: <!-- a > b -->CVE-2024-1: fs: fix a leak\n</pre>", FOUND),
    "script": (f"<script>var s = '<pre>Subject: CVE-2000-9: old</pre>';</script><pre>{SUBJECT}\n</pre>", FOUND),
    "style": (f"<style>pre > b {{ x: y }}</style><p>{SUBJECT}</p>", FOUND),
    "attribute": (f"<pre><a title=\"Subject: CVE-2000-9: a > Subject: CVE-2000-8: b\">{SUBJECT}</a>\n</pre>", FOUND),
    "single quotes": (f"<pre class='a>b'>{SUBJECT}\n</pre>", FOUND),
    "bare sign": ("<pre>Subject: CVE-2024-1: check a < b and c > d\n</pre>", ("CVE-2024-1", "check a < b and c > d")),
    "entity": ("<pre>Subject: CVE-2024-1: caf&eacute; &lt;b&gt; &#8364;\n</pre>", ("CVE-2024-1", "café <b> €")),
    "blank pre": (f"<!-- x --><pre> \n</pre><p>{SUBJECT}</p>", FOUND),
    "two blocks": (f"<!-- x --><pre>one</pre><pre>{SUBJECT}</pre>", FOUND),
    "reply": ("<!-- x --><pre>Subject: Re: CVE-2024-1: fs</pre>", None),
    "unclosed": (f"<!-- x --><pre>{SUBJECT}", FOUND),
    "empty": ("", None),
}


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(i, name, html) for i, (name, (html, _)) in enumerate(PAGES.items())], "seq long, url string, html string")


def test_every_kind_of_page_gives_its_announcement(pages):
    rows = parse_advisories(pages.selectExpr("*", "date'2024-01-01' day", "timestamp_ntz'2024-01-02 00:00:00' fetched_at")).collect()
    got = {r["source_url"]: (r["cve_id"], r["description"]) for r in rows}
    assert got == {name: found for name, (_, found) in PAGES.items() if found}


def test_ordinary_pages_read_the_same_with_and_without_the_parser(spark, sf):
    html = spark.read.parquet(f"{sf}/advisory_pages.parquet").where("html is not null").selectExpr("md5(html) url", "html").distinct()
    parsed = page_text(html.selectExpr("url", "concat(html, '<!-- -->') html")).withColumnRenamed("text", "parsed").drop("html")
    both = page_text(html).join(parsed, "url")
    assert both.count() > 0
    assert both.where("trim(text) <> trim(parsed)").count() == 0
