"""Words close to a run's keywords in posts that its keyword filter passed over.

Comparing every word with every keyword is avoided by an index of shared pieces: two strings one
edit apart become equal when each loses at most one character, and a word that holds a keyword
holds the keyword's first characters. Words and keywords meet on such pieces in one equality
join, and the pairs that meet are then compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.text import words
from rillet.operators.words import keyword_list

# From the first to the last letter, digit or underscore of a word.
TERM = "(?s)[\\p{L}\\p{N}_](?:.*[\\p{L}\\p{N}_])?"


def terms(text: Column) -> Column:
    """The distinct words of a text in lower case, without punctuation at either end."""
    stripped = F.transform(words(text), lambda w: F.regexp_extract(F.lower(w), TERM, 0))
    return F.filter(F.array_distinct(stripped), lambda t: t != "")


def without_one(text: Column) -> Column:
    """The text itself and every text made by leaving out one of its characters."""
    size = F.char_length(text)
    return F.array_append(
        F.transform(
            F.sequence(F.lit(1), size),
            lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, size)),
        ),
        text,
    )


def swapped(text: Column) -> Column:
    """Every text made by swapping two neighbouring characters."""
    size = F.char_length(text)
    swaps = F.transform(
        F.sequence(F.lit(1), F.greatest(size - 1, F.lit(1))),
        lambda i: F.concat(
            F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.lit(1)),
            F.substring(text, i, F.lit(1)), F.substring(text, i + 2, size),
        ),
    )
    return F.when(size > 1, swaps).otherwise(F.array().cast("array<string>"))


def pieces(text: Column, length: Column) -> Column:
    """Every piece of `length` characters of a text that is longer than that."""
    characters = F.regexp_extract_all(text, F.lit("(?s)."), 0)
    cut = F.transform(
        F.sequence(F.lit(1), F.greatest(F.char_length(text) - length + 1, F.lit(1))),
        lambda i: F.array_join(F.slice(characters, i, length), ""),
    )
    return F.when(F.char_length(text) > length, cut).otherwise(F.array().cast("array<string>"))


def keyword_near_misses(posts: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Words that hold one of the run's keywords or are one edit away from it.

    `posts` has run_id, text and matches (`words.chain_posts`); only posts that do not match are
    searched. An edit inserts, deletes or replaces one character or swaps two neighbouring ones.
    Columns: run_id, keyword, term, n_posts (deliveries whose text holds the term). Posts are
    counted per term before any comparison, so frequent words are compared once.
    """
    passed_over = posts.where(~F.col("matches"))
    vocabulary = passed_over.select("run_id", F.explode(terms(F.col("text"))).alias("term")).groupBy("run_id", "term").agg(
        F.count("*").alias("n_posts")
    )
    size = F.char_length("keyword")
    keywords = keyword_list(job_runs)
    lengths = keywords.groupBy("run_id").agg(F.min(size).alias("shortest"), F.max(size).alias("longest"))

    keyword, term = F.col("keyword"), F.col("term")
    start = F.substring(keyword, F.lit(1), F.col("shortest"))
    by_keyword = keywords.join(lengths, "run_id").select(
        "run_id", "keyword",
        F.explode(F.array_distinct(F.concat(without_one(keyword), swapped(keyword), F.array(start)))).alias("piece"),
    )
    # Only words at most one character longer than a keyword can be one edit away.
    edits = F.when(F.char_length(term) <= F.col("longest") + 1, without_one(term)).otherwise(F.array().cast("array<string>"))
    by_term = vocabulary.join(lengths, "run_id").select(
        "run_id", "term", "n_posts",
        F.explode(F.array_distinct(F.concat(edits, pieces(term, F.col("shortest"))))).alias("piece"),
    )
    near = (
        F.contains(term, keyword)
        | (F.levenshtein(term, keyword, 1) >= 0)
        | F.array_contains(swapped(keyword), term)
    )
    return (
        by_term.join(by_keyword, ["run_id", "piece"])
        .where((term != keyword) & near)
        .select("run_id", "keyword", "term", F.col("n_posts").cast("long").alias("n_posts"))
        .distinct()
    )
