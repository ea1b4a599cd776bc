"""Severity vocabulary: ordered keyword rules tried against a whole commit message.

The first rule whose pattern occurs anywhere in the message decides the
level; a Fixes tag outranks all of them. The list is data, so callers may pass
their own rules to ``classify_severity``.
"""

from __future__ import annotations

# Each entry: (level, reason, pattern, case_sensitive). Patterns are Java
# regular expressions with Python-compatible meaning (see UNICODE_LINES);
# they are the triage vocabulary of the stable review workflow, in priority
# order: Critical, then High, Medium and Low.
SEVERITY_RULES: list[tuple[str, str, str, bool]] = [
    # Critical
    ("Critical", "CVE reference", r"\bCVE-\d{4}-\d+\b", False),
    ("Critical", "Remote code execution", r"\b(remote\s+code\s+execution|RCE)\b", False),
    ("Critical", "Privilege escalation", r"\b(privilege\s+escal|privesc)\b", False),
    ("Critical", "Kernel panic", r"\bkernel\s+panic\b", False),
    ("Critical", "System crash", r"\bsystem\s+crash\b", False),
    ("Critical", "Use-after-free", r"\buse.after.free\b", False),
    ("Critical", "Double-free", r"\bdouble.free\b", False),
    ("Critical", "Buffer overflow", r"\bbuffer\s+overflow\b", False),
    ("Critical", "Heap overflow", r"\bheap\s+overflow\b", False),
    ("Critical", "Stack overflow", r"\bstack\s+overflow\b", False),
    ("Critical", "NULL pointer dereference", r"\b(null[_\s\-]?pointer\s*deref|NULL\s+ptr\s+deref)\b", False),
    ("Critical", "Out-of-bounds write", r"\bout.of.bounds\s+write\b", False),
    ("Critical", "Memory corruption", r"\bmemory\s+corruption\b", False),
    ("Critical", "Arbitrary code execution", r"\barbitrary\s+(code|command)\s+execution\b", False),
    ("Critical", "Security bypass", r"\bsecurity\s+bypass\b", False),
    ("Critical", "Crash (BUG/crash keyword)", r"\bcrash\b", False),
    # High
    ("High", "Information/data leak", r"\b(information\s+leak|info\s+leak|data\s+leak|infoleak)\b", False),
    ("High", "Memory leak", r"\bmemory\s+leak\b", False),
    ("High", "Deadlock", r"\bdeadlock\b", False),
    ("High", "Race condition", r"\brace\s+condition\b", False),
    ("High", "Livelock", r"\blivelock\b", False),
    ("High", "Out-of-bounds read", r"\bout.of.bounds\s+read\b", False),
    ("High", "Out-of-bounds access", r"\bout.of.bounds\b", False),
    ("High", "Uninitialized memory/value", r"\buninitialized\s+(memory|value|variable|data)\b", False),
    ("High", "Integer overflow", r"\binteger\s+overflow\b", False),
    ("High", "Integer underflow", r"\binteger\s+underflow\b", False),
    ("High", "Type confusion", r"\btype\s+confusion\b", False),
    ("High", "Kernel Oops", r"\bOops\b", True),
    ("High", "BUG_ON triggered", r"\bBUG_ON\b", True),
    ("High", "WARN_ON triggered", r"\bWARN_ON\b", True),
    ("High", "Data corruption", r"\bcorrupt(ion|ed|ing)?\b", False),
    ("High", "Data loss", r"\bdata\s+loss\b", False),
    ("High", "Heap corruption", r"\bheap\s+corrupt", False),
    ("High", "Slab-out-of-bounds", r"\bslab.out.of.bounds\b", False),
    ("High", "Stack smashing", r"\bstack\s+smash", False),
    ("High", "UAF (abbreviation)", r"\bUAF\b", True),
    ("High", "OOB access", r"\bOOB\b", True),
    ("High", "Potential security issue", r"\bsecurity\s+(issue|fix|flaw|vuln)", False),
    ("High", "Vulnerability", r"\bvulnerabilit", False),
    # Medium
    ("Medium", "Incorrect behavior/result",
     r"\b(incorrect|wrong)\s+(behav|result|return|value|output|calculation|pte|mapping|address|order)\b", False),
    ("Medium", "Regression", r"\bregression\b", False),
    ("Medium", "Performance regression/degradation", r"\bperformance\s+(regression|degradation|issue|drop)\b", False),
    ("Medium", "Suspend/resume issue", r"\b(suspend|resume)\b", False),
    ("Medium", "Boot failure/hang", r"\bboot\s+(fail|loop|hang|crash|problem)\b", False),
    ("Medium", "System hang", r"\bhang\b", False),
    ("Medium", "System freeze", r"\bfreez(e|ing|es)\b", False),
    ("Medium", "Timeout", r"\btimeout\b", False),
    ("Medium", "Spurious behavior", r"\bspurious\b", False),
    ("Medium", "Missing lock/unlock/check/barrier", r"\bmissing\s+(lock|unlock|check|barrier|ref|put|get)\b", False),
    ("Medium", "Divide-by-zero", r"\bdivide.by.zero\b", False),
    ("Medium", "kmalloc failure", r"\bkmalloc\s+fail", False),
    ("Medium", "NULL dereference (fix)", r"\bnull\s+deref", False),
    ("Medium", "Fix incorrect restore/pte/mapping", r"\bfix\s+(incorrect|wrong|bad|broken)\b", False),
    ("Medium", "Panic (non-critical path)", r"\bpanic\b", False),
    ("Medium", "Lost/missing wakeup", r"\b(lost|missing)\s+wakeup\b", False),
    ("Medium", "Soft lockup", r"\bsoft\s+lockup\b", False),
    ("Medium", "Hard lockup", r"\bhard\s+lockup\b", False),
    ("Medium", "RCU stall", r"\bRCU\s+stall\b", False),
    ("Medium", "NULL check missing", r"\bmissing\s+null\s+check\b", False),
    ("Medium", "Error path fix", r"\berror\s+(path|handling|return|check)\b", False),
    ("Medium", "Resource leak", r"\bresource\s+leak\b", False),
    ("Medium", "Fix (general bug fix)", r"\bfix\b", False),
    # Low
    ("Low", "Typo/spelling/grammar", r"\b(typo|spelling|grammar)\b", False),
    ("Low", "Whitespace fix", r"\bwhitespace\b", False),
    ("Low", "Indentation fix", r"\bindent(ation)?\b", False),
    ("Low", "Comment fix", r"\bcomment\s+(fix|update|correct)\b", False),
    ("Low", "Code cleanup", r"\bcleanup\b", False),
    ("Low", "Refactor", r"\brefactor\b", False),
    ("Low", "Code style", r"\bcode\s+style\b", False),
    ("Low", "Kconfig fix/cleanup", r"\bkconfig\s+(fix|cleanup|update)\b", False),
    ("Low", "Documentation fix/update", r"\bdocument(ation)?\s+(fix|update|add|correct)\b", False),
    ("Low", "printk/printf format fix", r"\bprint[kf]?\s+(fix|format|correct)\b", False),
    ("Low", "Compiler warning fix", r"\bwarning\s+(fix|suppress|remov)\b", False),
    ("Low", "Unused variable/function", r"\bunused\s+(variable|import|function|header|parameter)\b", False),
    ("Low", "Dead code removal", r"\bdead\s+code\b", False),
    ("Low", "Add missing header/include", r"\b(add|missing)\s+(header|include)\b", False),
    ("Low", "Endian fix", r"\bendian\b", False),
    ("Low", "Sparse warning fix", r"\bsparse\b", False),
    ("Low", "Checkpatch fix", r"\bcheckpatch\b", False),
    ("Low", "Rename/move", r"\b(rename|move)\s+(file|symbol|function|variable|struct)\b", False),
]

# Severity levels from most to least severe; the breakdowns list them in this order.
SEVERITY_LEVELS = ["Critical", "High", "Medium", "Low", "Unknown"]

FIXES_TAG_REASON = "Fixes tag present"
