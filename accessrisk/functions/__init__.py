"""Column-expression helpers shared by every operator (JVM-side, codegen-friendly)."""

from accessrisk.functions.exprs import (
    WHITESPACE_CLASS,
    clean_category,
    flag,
    fmt,
    lookup,
    rnd,
    text_or_unknown,
    timestamp_text,
)

__all__ = [
    "WHITESPACE_CLASS", "clean_category", "flag", "fmt", "lookup", "rnd",
    "text_or_unknown", "timestamp_text",
]
