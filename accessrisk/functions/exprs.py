"""Built-in Spark expressions with the exact numeric and text semantics the audit needs.

Spark's obvious functions differ from the required behaviour in a few places:
``round`` rounds half up (we need half to even on the scaled value), ``trim``
leaves tabs, newlines and no-break spaces, and ``concat`` turns the whole text
NULL when one part is NULL. These helpers fix that while staying inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points treated as white space when stripping category text: the set
# that Python's str.isspace accepts (ASCII controls 9-13 and 28-32, NEL,
# no-break space, the Unicode space separators, line/paragraph separators).
WHITESPACE_CODEPOINTS = (
    (0x09, 0x0D), (0x1C, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680),
    (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F),
    (0x3000, 0x3000),
)


def _char_class() -> str:
    parts = []
    for lo, hi in WHITESPACE_CODEPOINTS:
        parts.append(f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}")
    return "[" + "".join(parts) + "]"


# A regex character class valid in both Java and RE2 syntax.
WHITESPACE_CLASS = _char_class()
STRIP_PATTERN = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
# The same set as a plain string of characters, for trim functions.
WHITESPACE_CHARS = "".join(chr(c) for lo, hi in WHITESPACE_CODEPOINTS for c in range(lo, hi + 1))


def clean_category(col: Column | str) -> Column:
    """Lower-case and strip leading/trailing Unicode white space (a trim, not a regex)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.btrim(c, F.lit(WHITESPACE_CHARS)))


def rnd(col: Column | str, digits: int) -> Column:
    """Round half to even at ``digits`` decimals: scale, rint, unscale."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def fmt(col: Column | str, digits: int) -> Column:
    """Format a number with ``digits`` decimals, half to even on the stored value.

    ``format_number`` rounds the exact binary value half to even, like
    Python's ``format(x, '.Nf')``; values here stay below 1,000 so no
    grouping separator appears.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.format_number(c.cast("double"), digits)


def flag(cond: Column) -> Column:
    """0/1 integer flag; a NULL condition counts as false."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def lookup(col: Column | str, mapping: Mapping[str, int], default: int) -> Column:
    """Map a label through a literal table, falling back to ``default``."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for label, value in mapping.items():
        cond = c == F.lit(label)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default))


def text_or_unknown(col: Column | str) -> Column:
    """Text of a value for prose, with NULL printed as ``unknown``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit("unknown"))


def timestamp_text(col: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss', plus '.ffffff' only when microseconds are not zero."""
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    # the cast drops trailing zeros of the fraction, and does not use the session time zone
    return F.when(F.length(text) > 19, F.rpad(text, 26, "0")).otherwise(text)
