"""Licences named or quoted in texts, found by ordered signature rules in DataFrame functions only.

A rule's regular expression runs only over stretches of text that hold its keyword. Where matches
lie inside each other, the rule that comes first in the table decides.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .license_rules import BASE, LONGEST_MATCH, SIGNATURES, rules

SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK_WORDS = 2048
# Characters that no word holds; they mark where a match begins and ends.
BEGIN, END = "\x01", "\x02"


def text_words(text: Column) -> Column:
    """The words of a text, lower-cased in A-Z only: runs of letters, digits and characters beyond ASCII."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER)
    return F.filter(F.split(lowered, SEPARATORS), lambda w: w != "")


def _marks(marked: Column, test) -> Column:
    """Numbers of the words that carry a mark; the text begins with a space, so its first word is number 1."""
    places = F.transform(F.split(marked, " "), lambda w, i: F.when(test(w), i))
    return F.filter(places, lambda i: i.isNotNull())


def license_matches(words: Column) -> Column:
    """array<struct<label, base, first_word, end_word>>: matches that stand, of an array of words.

    The words are searched in blocks that overlap by more than a match's length, so the work
    grows with the text alone. A match inside one of an earlier rule is dropped; base phrases stay.
    """
    table = [*((r, False) for r in rules(SIGNATURES)), *((r, True) for r in rules(BASE))]
    rows = [{"rank": i, "base": base, "label": r.label, "keyword": r.keyword, "pattern": f"(?<= )(?:{r.pattern})(?= )"} for i, (r, base) in enumerate(table)]
    known = F.from_json(F.lit(json.dumps(rows)), "array<struct<rank int, base boolean, label string, keyword string, pattern string>>")
    keywords = F.split(F.lit(" ".join(sorted({r.keyword for r, _ in table}))), " ")

    def block(start: Column) -> Column:
        low = F.greatest(start - LONGEST_MATCH, F.lit(0))
        return F.struct(start.alias("start"), low.alias("low"), F.slice(words, low + 1, BLOCK_WORDS + 2 * LONGEST_MATCH).alias("words"))

    def gated(b: Column) -> Column:
        return F.struct(b["start"].alias("start"), b["low"].alias("low"), F.concat(F.lit(" "), F.array_join(b["words"], " "), F.lit(" ")).alias("text"),
                        F.array_intersect(b["words"], keywords).alias("present"))

    def marked(b: Column) -> Column:
        tried = F.filter(known, lambda r: F.array_contains(b["present"], r["keyword"]))
        texts = F.transform(tried, lambda r: F.struct(r.alias("rule"), F.regexp_replace(b["text"], r["pattern"], F.lit(f"{BEGIN}$0{END}")).alias("text")))
        return F.struct(b["start"].alias("start"), b["low"].alias("low"), F.filter(texts, lambda t: F.contains(t["text"], F.lit(BEGIN))).alias("texts"))

    def placed(b: Column) -> Column:
        def of(t: Column) -> Column:
            begins, ends = _marks(t["text"], lambda w: F.startswith(w, F.lit(BEGIN))), _marks(t["text"], lambda w: F.endswith(w, F.lit(END)))
            return F.zip_with(begins, ends, lambda i, j: F.struct(
                t["rule"]["rank"].alias("rank"), t["rule"]["label"].alias("label"), t["rule"]["base"].alias("base"),
                (b["low"] + i - 1).alias("first_word"), (b["low"] + j).alias("end_word"),
            ))

        return F.struct(b["start"].alias("start"), F.flatten(F.transform(b["texts"], of)).alias("matches"))

    def standing(b: Column) -> Column:
        def covered(m: Column) -> Column:
            return F.exists(b["matches"], lambda o: (o["rank"] < m["rank"]) & (o["first_word"] <= m["first_word"]) & (o["end_word"] >= m["end_word"]))

        own = F.filter(b["matches"], lambda m: (m["first_word"] >= b["start"]) & (m["first_word"] < b["start"] + BLOCK_WORDS) & (m["base"] | ~covered(m)))
        return F.transform(own, lambda m: F.struct(m["label"].alias("label"), m["base"].alias("base"), m["first_word"].alias("first_word"), m["end_word"].alias("end_word")))

    blocks = F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(BLOCK_WORDS)), block)
    searched = F.filter(F.transform(blocks, gated), lambda b: F.size(b["present"]) > 0)
    return F.flatten(F.transform(F.transform(F.transform(searched, marked), placed), standing))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, matches, share): the licence matches of each whole text.

    `matches` has label, base, first_word and end_word, counted from 0, the end exclusive. `share` is
    the part of the words that lie in matches. Null and empty texts have no words, no matches and
    a share of 0. Each row counts for itself, also where ids or texts repeat; an empty table gives
    an empty result.
    """
    words = docs.select("doc_id", text_words(F.col("text")).alias("words"))
    found = words.select("doc_id", F.size("words").cast("long").alias("n_words"), license_matches(F.col("words")).alias("matches"))
    inside = F.array_distinct(F.flatten(F.transform("matches", lambda m: F.sequence(m["first_word"], m["end_word"] - 1))))
    return found.withColumn("share", F.when(F.size("matches") > 0, F.size(inside) / F.col("n_words")).otherwise(0.0))
