"""Text handling shared by every cleaning job: missing-value tokens and stripping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that depots use for "no value"; a field equal to one of these
# (exactly, without padding) is read as null. These are the tokens pandas'
# CSV reader treats as missing, plus the empty field.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Unicode white space as Python's str.strip() removes it: tab, line feed,
# vertical tab, form feed, carriage return, the four ASCII separators
# 0x1c-0x1f, space, next line, no-break space, ogham space mark, the
# en quad .. hair space block, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WHITESPACE_CODEPOINTS = (
    [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)


def _java_class() -> str:
    return "[" + "".join(f"\\x{{{cp:x}}}" for cp in WHITESPACE_CODEPOINTS) + "]"


WHITESPACE_CLASS = _java_class()
STRIP_PATTERN = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def null_tokens(col: str | Column) -> Column:
    """The value, or null when it is one of NULL_TOKENS."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip(col: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, STRIP_PATTERN, "")
