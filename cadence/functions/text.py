"""Tokenisation of text lines as column expressions.

Words are the pieces of a lower-cased line between single spaces (U+0020).
Tabs, no-break spaces and carriage returns stay inside tokens; punctuation stays
attached. A piece made only of characters up to U+0020 (or empty) is blank and
is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is kept when it holds a character above U+0020.
NON_BLANK = r"[^\x00-\x20]"
# Leading or trailing runs of characters up to U+0020.
EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def lower_case(text: Column) -> Column:
    """The text in lower case by the full Unicode mapping, whatever the machine's locale.

    Only under a Unicode collation does ``lower`` leave the locale aside; the result has the
    usual collation again, so words are grouped and ordered by code point.
    """
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def word_tokens(text: Column) -> Column:
    """The kept tokens of a line, in order, as an array of strings."""
    pieces = F.split(lower_case(text), " ", -1)
    return F.filter(pieces, lambda t: t.rlike(NON_BLANK))


def plain_words(text: Column) -> Column:
    """The runs of letters, marks and numbers of a line in lower case: words without punctuation."""
    return F.regexp_extract_all(lower_case(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def trim_controls(token: Column) -> Column:
    """Strip characters up to U+0020 from both ends (a no-break space stays)."""
    return F.regexp_replace(token, EDGE_CONTROLS, "")
