"""Edge cases of the text rules: tokens, blank words, number literals, lines and keywords."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rillet.functions.keywords import effective_keywords, keyword_match, keyword_regex, simple_keywords
from rillet.functions.text import lines, parse_long, tokens, words


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "value,expected",
    [
        (" 1 2", ["1", "2"]),
        ("1 2 ", ["1", "2"]),
        ("", []),
        ("  ", []),
        ("\n\n", []),
        ("a\tb c", ["a\tb", "c"]),
        ("a\r\nb", ["a\r", "b"]),
        ("1\u3000 2\u00a0", ["1\u3000", "2\u00a0"]),
        (None, None),
    ],
)
def test_tokens_cut_only_at_spaces_and_line_feeds(spark, value, expected):
    assert one(spark, tokens, value) == expected


@pytest.mark.parametrize(
    "token,blank",
    [
        ("\t", True), ("\r", True), ("\u000b", True), ("\u001c", True), ("\u3000", True), ("\u2003", True),
        ("\u1680", True), ("\u2028", True), ("\u205f", True), ("\t\r", True),
        ("a", False), ("\u0085", False), ("\u00a0", False), ("\u2007", False), ("\u202f", False),
        ("\u200b", False), ("\t,", False),
    ],
)
def test_blank_words_follow_java_whitespace(spark, token, blank):
    assert one(spark, words, f"x {token} y") == (["x", "y"] if blank else ["x", token, "y"])


@pytest.mark.parametrize(
    "token,value",
    [
        ("7", 7), ("+7", 7), ("007", 7), ("-0", 0), ("-4", -4),
        ("9223372036854775807", 9223372036854775807), ("-9223372036854775808", -9223372036854775808),
        ("9223372036854775808", None), ("-", None), ("+", None), ("1.5", None), ("12.", None), ("1e3", None),
        ("0x10", None), ("1_000", None), ("7L", None), ("7\t", None), ("\t7", None), ("7\r", None),
        ("٣", None), ("１２", None), ("", None),
    ],
)
def test_parse_long_accepts_plain_base10_literals_only(spark, token, value):
    assert one(spark, parse_long, token) == value


@pytest.mark.parametrize(
    "value,expected",
    [
        ("1\r\n2\r3\n\n4", ["1", "2", "3", "", "4"]),
        ("", [""]),
        ("\n", [""]),
        ("a\r\n", ["a"]),
        ("a\n\n", ["a", ""]),
        (None, None),
    ],
)
def test_lines_cut_at_any_terminator(spark, value, expected):
    assert one(spark, lines, value) == expected


@pytest.mark.parametrize(
    "arg,expected",
    [
        ("polska,poland", ["polska", "poland"]),
        ("Pentorka,nuzurisdor ,kapenun", ["pentorka", "nuzurisdor", "kapenun"]),
        (" Velmo , ,VELMO,", ["velmo"]),
        ("", []),
        (",,", []),
        (None, []),
    ],
)
def test_keyword_lists_are_trimmed_lowered_and_deduplicated(spark, arg, expected):
    assert one(spark, effective_keywords, arg) == expected


# Posts made up for the test.
POSTS = [
    (1, "Poland poland Poland", True),
    (2, "I like #Poland, a lot", True),
    (3, "POLSKA\ngola  a", True),
    (4, "Polandball is a meme", False),
    (5, "a\tb \t a", False),
    (6, "", False),
    (7, None, False),
    (8, "prepoland", False),
    (9, "x_poland", False),
    (10, "poland_", False),
    (11, "(poland)", True),
]


def _match(spark, keywords_arg, rows):
    df = spark.createDataFrame([(i, t) for i, t, _ in rows], "id long, text string")
    kws = effective_keywords(F.lit(keywords_arg).cast("string"))
    out = df.select(
        "id",
        keyword_match(F.col("text"), F.size(kws), simple_keywords(kws), keyword_regex(kws)).alias("m"),
    )
    return {r["id"]: r["m"] for r in out.collect()}


def test_keyword_filter_matches_whole_words_ignoring_case(spark):
    got = _match(spark, "polska,poland", POSTS)
    assert got == {i: expected for i, _, expected in POSTS}


def test_no_usable_keyword_keeps_every_post_even_null_text(spark):
    got = _match(spark, " , ", POSTS)
    assert all(got.values())


def test_keywords_with_other_characters_are_literal(spark):
    rows = [(1, "see v1.2 now", True), (2, "see v1x2 now", False), (3, "av1.2", False), (4, "C++ rocks", True),
            (5, "c++x", False), (6, "c+", False)]
    got = _match(spark, "v1.2,c++", rows)
    assert got == {i: expected for i, _, expected in rows}

