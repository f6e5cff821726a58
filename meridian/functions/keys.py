"""Payment reference keys: trace parsing and the variants matchers compare.

Bank memos carry the payer's trace number behind one of a few markers;
remittances carry it in payer-specific shapes (leading zeros, inner spaces,
prefixes, truncation).  Matching compares normalized variants of both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Memo rules in priority order: (rule number, marker, regex capturing the trace after it).
# The first rule whose marker occurs wins, even when the captured text is empty.
MEMO_RULES = (
    (1, "contains", "TRN*1*", r"TRN\*1\*([^*]*)"),
    (2, "contains", "ET TRN:", r"ET TRN:([^ ]*)"),
    (3, "contains", "RMR*IV*", r"RMR\*IV\*([^*]*)"),
    (4, "startswith", "*", r"^\*([^*]*)"),
)
REFERENCE_RULE = 5


def strip_zeros(c: Column) -> Column:
    """Leading '0' characters removed (may leave an empty string)."""
    return F.regexp_replace(c, r"^0+", "")


def strip_zeros_keep(c: Column) -> Column:
    """Leading zeros removed; an all-zero value is kept as it is."""
    s = strip_zeros(c)
    return F.when(s == "", c).otherwise(s)


def memo_trace(memo: Column, reference: Column) -> tuple[Column, Column]:
    """(trace, rule) parsed from a bank memo, falling back to the reference column.

    The trace is the raw text with '*' and spaces removed and leading zeros
    stripped; an all-zero raw value is kept unchanged; empty gives null.
    """
    raw = reference
    rule = F.lit(REFERENCE_RULE)
    for num, kind, marker, pattern in reversed(MEMO_RULES):
        hit = memo.contains(marker) if kind == "contains" else memo.startswith(marker)
        hit = F.coalesce(hit, F.lit(False))
        raw = F.when(hit, F.regexp_extract(memo, pattern, 1)).otherwise(raw)
        rule = F.when(hit, F.lit(num)).otherwise(rule)
    cleaned = strip_zeros(F.regexp_replace(raw, r"[* ]", ""))
    trace = (F.when(raw.isNull() | (raw == ""), F.lit(None).cast("string"))
             .when(cleaned != "", cleaned)
             .when(raw.rlike("[0-9]"), raw))
    return trace, F.when(trace.isNotNull(), rule)


def last8_stripped(c: Column) -> Column:
    return strip_zeros(F.substring(c, -8, 8))


def variants(t: Column) -> dict[str, Column]:
    """The remittance trace-number variants compared by the matching tiers."""
    return {
        "stripped": strip_zeros_keep(t),
        "last8": last8_stripped(t),
        "first16": F.substring(t, 1, 16),
        "first8": F.substring(t, 1, 8),
        "nospace": strip_zeros(F.regexp_replace(t, " ", "")),
        "after_dash": after_dash(t),
    }


def after_dash(t: Column) -> Column:
    """Text after the first '-', or the whole value when it has none."""
    return F.when(F.instr(t, "-") > 0, F.regexp_extract(t, r"^[^-]*-(.*)$", 1)).otherwise(t)
