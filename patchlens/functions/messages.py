"""Expressions that read commit subjects and messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .exprs import UNICODE_LINES, col_of, nullif_empty, strip_ws
from .severity import FIXES_TAG_REASON, SEVERITY_RULES

# Subject prefixes that name a tree area rather than a subsystem; the token
# after them (or after their '/') is used instead.
GENERIC_PREFIXES = [
    "selftests", "selftest", "documentation", "doc", "tools", "samples",
    "scripts", "maintainers", "licenses", "headers", "uapi",
]

# A line-leading Fixes tag with 7 to 40 hex digits; indent allowed, any case.
FIXES_TAG_PATTERN = r"(?i)" + UNICODE_LINES + r"(?:^|\r?\n)\s*Fixes:\s+([0-9a-f]{7,40})"

# Runs of 12 to 40 lower-case hex digits: candidate upstream commit ids.
HEX_RUN_PATTERN = r"[0-9a-f]{12,40}"

# Severity rules that one search covers before they are tried one by one.
RULES_AT_ONCE = 12

# Default mailing-list addresses looked for on Cc lines.
STABLE_LIST = "stable@vger.kernel.org"
SECURITY_LIST = "security@kernel.org"


def fixes_ref(message: Column | str) -> Column:
    """The hex digits of the first line-leading `Fixes:` tag, or null."""
    return nullif_empty(F.regexp_extract(col_of(message), FIXES_TAG_PATTERN, 1))


def cc_line_mentions(message: Column | str, address: str) -> Column:
    """True when a line starting with `Cc:` (any case, spacing allowed) names the address."""
    pat = r"(?im)" + UNICODE_LINES + r"^\s*Cc\s*:.*\Q" + address + r"\E"
    m = col_of(message)
    return F.coalesce(m.rlike(pat), F.lit(False))


def upstream_id(message: Column | str, own_hash: Column | str) -> Column:
    """First 12-40 digit lower-case hex run in the message other than the commit's own hash."""
    own = col_of(own_hash)
    runs = F.regexp_extract_all(F.coalesce(col_of(message), F.lit("")), F.lit(HEX_RUN_PATTERN), 0)
    return F.coalesce(F.get(F.filter(runs, lambda r: r != own), 0), own)


def subsystem(subject: Column | str) -> Column:
    """Subsystem from the colon-separated prefix tokens of a subject line.

    Tokens are read in order: an empty token or one holding a space ends the
    search with nothing; a generic prefix gives the part after its '/' when
    that part has 1 to 40 characters, otherwise the search moves on; a token
    over 40 characters ends it; any other token is the answer.
    """
    tokens = F.transform(F.split(F.coalesce(col_of(subject), F.lit("")), ":"), strip_ws)
    generic = F.array(*[F.lit(g) for g in GENERIC_PREFIXES])
    init = F.struct(F.lit(False).alias("done"), F.lit(None).cast("string").alias("res"))

    def step(acc, t):
        first = F.lower(strip_ws(F.split(t, "/").getItem(0)))
        has_slash = F.instr(t, "/") > 0
        rest = strip_ws(F.regexp_extract(t, r"(?s)^[^/]*/(.*)$", 1))
        rest_ok = has_slash & (F.length(rest) >= 1) & (F.length(rest) <= 40) & ~rest.contains(" ")
        stop_null = F.struct(F.lit(True).alias("done"), F.lit(None).cast("string").alias("res"))
        cont = F.struct(F.lit(False).alias("done"), F.lit(None).cast("string").alias("res"))
        decided = (
            F.when((t == "") | t.contains(" "), stop_null)
            .when(F.array_contains(generic, first),
                  F.when(rest_ok, F.struct(F.lit(True).alias("done"), rest.alias("res"))).otherwise(cont))
            .when(F.length(t) > 40, stop_null)
            .otherwise(F.struct(F.lit(True).alias("done"), t.alias("res")))
        )
        return F.when(acc["done"], acc).otherwise(decided)

    res = F.aggregate(tokens, init, step)["res"]
    return F.when(F.length(strip_ws(F.coalesce(col_of(subject), F.lit("")))) == 0, F.lit(None)).otherwise(res)


def severity(message: Column | str, fixes: Column | str | None = None,
             rules: list[tuple[str, str, str, bool]] | None = None) -> Column:
    """struct<severity, severity_reason> for a message.

    A null or empty message is Unknown; a Fixes tag gives High; otherwise the
    first matching rule in order; no match is Unknown with a null reason.
    """
    rules = list(SEVERITY_RULES if rules is None else rules)
    m = col_of(message)
    fx = fixes_ref(m) if fixes is None else col_of(fixes)

    def out(level: str, reason: str | None) -> Column:
        return F.struct(F.lit(level).alias("severity"), F.lit(reason).cast("string").alias("severity_reason"))

    expr = F.when(m.isNull() | (m == ""), out("Unknown", None)).when(fx.isNotNull(), out("High", FIXES_TAG_REASON))
    for i in range(0, len(rules), RULES_AT_ONCE):
        some = rules[i:i + RULES_AT_ONCE]
        first = None
        for level, reason, pattern, case_sensitive in some:
            found = m.rlike(("" if case_sensitive else "(?i)") + UNICODE_LINES + pattern)
            first = F.when(found, out(level, reason)) if first is None else first.when(found, out(level, reason))
        expr = expr.when(m.rlike(_any_of([(p, exact) for _, _, p, exact in some])), first)
    return expr.otherwise(out("Unknown", None))


def _any_of(patterns: list[tuple[str, bool]]) -> str:
    """One pattern that occurs where any of some (pattern, case_sensitive) does; a word edge that all begin with is looked for once."""
    edge = r"\b" if all(p.startswith(r"\b") for p, _ in patterns) else ""
    return UNICODE_LINES + edge + "(?:" + "|".join(
        f"(?{'' if exact else 'i'}:{p.removeprefix(edge)})" for p, exact in patterns) + ")"
