"""Column expressions for the text rules shared by the number feed and the post jobs.

Everything here is a built-in Spark expression, so it runs inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators between tokens and words: runs of U+0020 SPACE and U+000A LINE FEED only.
TOKEN_SEPARATOR = "[\n ]+"

# A character that is not blank. Blank characters follow Java's whitespace definition:
# U+0009..U+000D, U+001C..U+0020, U+1680, U+2000..U+2006, U+2008..U+200A, U+2028, U+2029,
# U+205F and U+3000.
NON_BLANK_CHAR = (
    "[^\\t-\\r\\x{1C}-\\x{20}\\x{1680}\\x{2000}-\\x{2006}\\x{2008}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{205F}\\x{3000}]"
)

# A plain base-10 literal: an optional sign, then ASCII digits, and nothing after them.
LONG_LITERAL = "^[+-]?[0-9]+\\z"

# Line terminators of the number feed: CR LF, CR or LF.
LINE_BREAK = "\r\n|\r|\n"

# Characters that make up a word for keyword matching: letters, digits and underscore.
WORD_CHARS = "[\\p{L}\\p{N}_]+"


def tokens(text: Column) -> Column:
    """Array of the non-empty pieces of `text` cut at runs of spaces and line feeds.

    A null text gives a null array, which `explode` turns into no rows.
    """
    return F.filter(F.split(text, TOKEN_SEPARATOR), lambda t: t != "")


def words(text: Column) -> Column:
    """Array of the tokens of `text` that hold at least one non-blank character."""
    return F.filter(F.split(text, TOKEN_SEPARATOR), lambda t: t.rlike(NON_BLANK_CHAR))


def has_word(text: Column) -> Column:
    """True when the text holds at least one word: any character that is neither blank nor a
    separator (separators are blank themselves), found by one regex search."""
    return F.coalesce(text.rlike(NON_BLANK_CHAR), F.lit(False))


def is_word(token: Column) -> Column:
    """True when the token holds a non-blank character."""
    return token.rlike(NON_BLANK_CHAR)


def parse_long(token: Column) -> Column:
    """The signed 64-bit value of a plain base-10 literal, else null.

    The regex guard rejects what a bare cast would accept (surrounding white space,
    decimals) and `try_cast` turns overflow into null.
    """
    return F.when(token.rlike(LONG_LITERAL), token.try_cast("long"))


def parse_int(token: Column) -> Column:
    """The signed 32-bit value of a plain base-10 literal, else null."""
    return F.when(token.rlike(LONG_LITERAL), token.try_cast("int"))


def lines(value: Column) -> Column:
    """Array of the lines of `value`, cut at CR LF, CR or LF.

    A terminator at the very end adds no extra line and an empty value is one empty line.
    """
    parts = F.split(value, LINE_BREAK, -1)
    return F.when(value.rlike("[\r\n]\\z"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def word_runs_lower(text: Column) -> Column:
    """Lower-cased maximal runs of letters, digits and underscores in `text`."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD_CHARS), 0), lambda w: F.lower(w))
