"""Small helpers shared by the corpus operations."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What separates words: a space, or one of the control characters tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]+"

#: For every byte of UTF-8: digits, letters in lower case and all parts of other characters; else a space.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isdigit() else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))


def byte_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, A-Z in lower case: runs of letters, digits and non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


def words_of(text: Column) -> Column:
    """The words of a text in order; an empty array for null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression used inside a lambda would otherwise be computed again for every element.
    """
    return F.transform(F.array(value), body)[0]


def small_table(spark: SparkSession, rows: list[dict], fields: str) -> DataFrame:
    """A table of a few settings, such as cutoffs or quotas, held in the plan itself."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{fields}>>")))


def fresh_name(taken: list[str], name: str) -> str:
    """``name``, with underscores added until no column in ``taken`` has it."""
    used = {c.lower() for c in taken}
    while name.lower() in used:
        name = f"_{name}"
    return name
