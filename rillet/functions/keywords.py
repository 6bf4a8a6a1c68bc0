"""Keyword lists of the top-words job and the whole-word, case-blind match against post text.

A run's keyword argument is cut at commas; items are stripped of surrounding white space and
empty items are dropped. A keyword occurs in a text when its characters appear literally,
ignoring case, with no letter, digit or underscore right before or after them.

Matching is done without compiling a regex per row: keywords made only of letters, digits and
underscores (nearly all of them) are compared with the text's lower-cased word runs through
`arrays_overlap`. Only keywords holding other characters (a dot, a space) fall back to a
per-run regex with look-around boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions.text import word_runs_lower

# White space removed from both ends of a keyword item (Unicode white space and U+001C..U+001F).
EDGE_SPACE = "(?U)^[\\s\\x{1C}-\\x{1F}]+|[\\s\\x{1C}-\\x{1F}]+$"

# A keyword that is a single word run and can be matched by comparing word runs.
SIMPLE_KEYWORD = "^[\\p{L}\\p{N}_]+\\z"

# Any character outside a word run; escaped with a backslash to be literal in a Java regex.
NON_WORD_CHAR = "([^\\p{L}\\p{N}_])"

# Boundaries of a whole-word occurrence.
BOUNDARY_BEFORE = "(?iu)(?<![\\p{L}\\p{N}_])(?:"
BOUNDARY_AFTER = ")(?![\\p{L}\\p{N}_])"


def keyword_items(arg: Column) -> Column:
    """Usable keyword items of a raw comma-separated argument, in their original case."""
    stripped = F.transform(F.split(arg, ",", -1), lambda k: F.regexp_replace(k, EDGE_SPACE, ""))
    return F.filter(stripped, lambda k: k != "")


def effective_keywords(arg: Column) -> Column:
    """Distinct lower-case keywords of a raw argument; empty when none is usable or arg is null."""
    return F.coalesce(F.array_distinct(F.transform(keyword_items(arg), F.lower)), F.array())


def simple_keywords(keywords: Column) -> Column:
    """The keywords that consist of one word run."""
    return F.filter(keywords, lambda k: k.rlike(SIMPLE_KEYWORD))


def keyword_regex(keywords: Column) -> Column:
    """Whole-word regex for keywords holding other characters, or null when there are none."""
    other = F.filter(keywords, lambda k: ~k.rlike(SIMPLE_KEYWORD))
    quoted = F.transform(other, lambda k: F.regexp_replace(k, NON_WORD_CHAR, "\\\\$1"))
    return F.when(
        F.size(other) > 0,
        F.concat(F.lit(BOUNDARY_BEFORE), F.array_join(quoted, "|"), F.lit(BOUNDARY_AFTER)),
    )


def keyword_match(text: Column, n_keywords: Column, simple: Column, regex: Column) -> Column:
    """True when a post passes its run's keyword filter.

    With no usable keyword every post passes, null text included; otherwise null or empty
    text never matches.
    """
    by_runs = F.coalesce(F.arrays_overlap(word_runs_lower(text), simple), F.lit(False))
    by_regex = F.coalesce(regex.isNotNull() & F.regexp_like(F.lower(text), regex), F.lit(False))
    return F.when(n_keywords == 0, F.lit(True)).otherwise(by_runs | by_regex)


def occurs(text: Column, keyword: Column) -> Column:
    """True when one lower-case keyword occurs in the text as a whole word."""
    simple = keyword.rlike(SIMPLE_KEYWORD)
    by_runs = F.array_contains(word_runs_lower(text), keyword)
    regex = F.concat(
        F.lit(BOUNDARY_BEFORE), F.regexp_replace(keyword, NON_WORD_CHAR, "\\\\$1"), F.lit(BOUNDARY_AFTER)
    )
    return F.coalesce(F.when(simple, by_runs).otherwise(F.regexp_like(F.lower(text), regex)), F.lit(False))
