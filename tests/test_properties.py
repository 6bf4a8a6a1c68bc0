"""Properties of the jobs on generated feeds, checked against plain-Python brute force.

- however lines are cut into batches, the final distinct count and word totals are the same;
- every token is either a valid number or a reject;
- replaying lines never raises the distinct count;
- the top-k list after every batch equals a brute-force ranking of the totals so far.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillet.operators import numbers as num
from rillet.operators import words as wd
from rillet.plans.chains import block_of

TOKENS = ["0", "1", "+1", "007", "-0", "12", "x", "1.5", "9223372036854775808", "-3", "7\t", "a\r", ""]
WORDS = ["the", "The", "a", "a,", "\t", "\u3000", "\u00a0", "b", "#b", "c", ""]
SEPS = [" ", "  ", "\n", " \n "]

feeds = st.lists(
    st.tuples(st.integers(0, 4), st.lists(st.tuples(st.sampled_from(TOKENS), st.sampled_from(SEPS)), max_size=6)),
    min_size=1, max_size=12,
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _value(parts):
    return "".join(t + s for t, s in parts)


def _py_numbers(value: str) -> list[int]:
    out = []
    for t in re.split("[\n ]+", value):
        if re.fullmatch(r"[+-]?[0-9]+", t) and -(2**63) <= int(t) < 2**63:
            out.append(int(t))
    return out


def _chain_lines(spark, rows):
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    data = [("cp", b, base + dt.timedelta(seconds=b), _value(parts)) for b, parts in rows]
    df = spark.createDataFrame(data, "checkpoint_dir string, batch_id long, batch_time timestamp, value string")
    return df.withColumn("block", block_of(F.col("batch_time")))


@SETTINGS
@given(feeds, st.integers(1, 5))
def test_distinct_count_does_not_depend_on_batching(spark, rows, n_batches):
    lines = _chain_lines(spark, rows)
    rebatched = lines.withColumn("batch_id", F.col("batch_id") % n_batches)
    a = num.first_sightings(num.line_numbers(lines)).count()
    b = num.first_sightings(num.line_numbers(rebatched)).count()
    expected = len({n for _, parts in rows for n in _py_numbers(_value(parts))})
    assert a == b == expected


@SETTINGS
@given(feeds)
def test_tokens_split_into_valid_and_rejected(spark, rows):
    df = spark.createDataFrame([(i, b, _value(p)) for i, (b, p) in enumerate(rows)], "line_id long, batch_id long, value string")
    parsed = num.parse_tokens(num.tokenize(df))
    n_all, n_valid, n_rej = parsed.count(), num.valid_numbers(parsed).count(), num.rejected_tokens(parsed).count()
    assert n_all == n_valid + n_rej
    assert n_valid == sum(len(_py_numbers(_value(p))) for _, p in rows)


@SETTINGS
@given(feeds)
def test_replaying_lines_keeps_the_distinct_count(spark, rows):
    lines = _chain_lines(spark, rows)
    once = num.first_sightings(num.line_numbers(lines)).count()
    twice = num.first_sightings(num.line_numbers(lines.unionByName(lines))).count()
    assert once == twice


posts = st.lists(
    st.tuples(st.integers(0, 5), st.lists(st.tuples(st.sampled_from(WORDS), st.sampled_from(SEPS)), max_size=8)),
    min_size=1, max_size=10,
)


def _py_words(text: str) -> list[str]:
    blank = {chr(c) for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x1680, *range(0x2000, 0x2007),
                               *range(0x2008, 0x200B), 0x2028, 0x2029, 0x205F, 0x3000]}
    return [w for w in re.split("[\n ]+", text) if w and any(ch not in blank for ch in w)]


@SETTINGS
@given(posts, st.integers(1, 4))
def test_top_k_after_every_batch_matches_brute_force(spark, rows, k):
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    data = [("cp", b, base + dt.timedelta(minutes=25 * b), _value(p)) for b, p in rows]
    df = spark.createDataFrame(data, "checkpoint_dir string, batch_id long, batch_time timestamp, text string")
    batches = spark.createDataFrame(
        [("cp", b, base + dt.timedelta(minutes=25 * b)) for b in range(6)],
        "checkpoint_dir string, batch_id long, batch_time timestamp",
    ).withColumn("block", block_of(F.col("batch_time")))
    counts = wd.batch_counts(wd.post_words(df))
    got = {}
    for r in wd.top_k_history(counts, batches, ["checkpoint_dir"], k).collect():
        got.setdefault(r.batch_id, [])
        if not r.is_empty:
            got[r.batch_id].append((r.rank, r.word, r.n))
    totals: Counter = Counter()
    for b in range(6):
        for bb, p in rows:
            if bb == b:
                totals.update(_py_words(_value(p)))
        ranked = sorted(totals.items(), key=lambda wn: (-wn[1], wn[0]))[:k]
        assert sorted(got[b]) == [(i + 1, w, n) for i, (w, n) in enumerate(ranked)]


PIECES = ["velmo", "VELMO", "Velmo", "a", "é", "1", "_", "#", ".", ",", "-", "b.c", "B.C", " ", "  ", "\n", "\t"]
KEYWORDS = ["velmo", "b.c", "é", "a_1", "Velmo,VELMO", " velmo ,", ""]


def _py_match(text: str | None, arg: str) -> bool:
    kws = {k.strip().lower() for k in arg.split(",") if k.strip()}
    if not kws:
        return True
    if not text:
        return False
    return any(re.search(r"(?<![^\W])" + re.escape(k) + r"(?![^\W])", text, re.IGNORECASE) for k in kws)


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=8).map("".join), min_size=1, max_size=30),
       st.sampled_from(KEYWORDS))
def test_keyword_match_agrees_with_a_plain_regex(spark, texts, arg):
    from rillet.functions.keywords import effective_keywords, keyword_match, keyword_regex, simple_keywords

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    kws = effective_keywords(F.lit(arg))
    got = {r.id: r.m for r in df.select(
        "id", keyword_match(F.col("text"), F.size(kws), simple_keywords(kws), keyword_regex(kws)).alias("m")
    ).collect()}
    assert got == {i: _py_match(t, arg) for i, t in enumerate(texts)}


TOKEN_PIECES = ["", "+", "-", "0", "7", "9", "922337203685477580", "8", "6", "٣", "１", ".", "e", "x", "_", "\t", "\r"]


def _py_long(token: str) -> int | None:
    if not re.fullmatch(r"[+-]?[0-9]+", token, re.ASCII):
        return None
    value = int(token)
    return value if -(2**63) <= value < 2**63 else None


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(TOKEN_PIECES), min_size=1, max_size=4).map("".join), min_size=1, max_size=40))
def test_parse_long_agrees_with_python_integers(spark, tokens_):
    from rillet.functions.text import parse_long

    df = spark.createDataFrame([(i, t) for i, t in enumerate(tokens_)], "id long, token string")
    got = {r.id: r.n for r in df.select("id", parse_long(F.col("token")).alias("n")).collect()}
    assert got == {i: _py_long(t) for i, t in enumerate(tokens_)}


def _py_lines(value: str) -> list[str]:
    parts = re.split(r"\r\n|\r|\n", value)
    return parts[:-1] if value and value[-1] in "\r\n" else parts


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(["a", "1", " ", "\r", "\n", "\r\n", "\t"]), max_size=8).map("".join),
                min_size=1, max_size=40))
def test_lines_agree_with_a_plain_split(spark, values):
    from rillet.functions.text import lines

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v string")
    got = {r.id: r.l for r in df.select("id", lines(F.col("v")).alias("l")).collect()}
    assert got == {i: _py_lines(v) for i, v in enumerate(values)}


@SETTINGS
@given(st.lists(st.lists(st.sampled_from([*WORDS, *SEPS, "\r", "\u00a0", "\u200b", "\u2003"]), max_size=10).map("".join),
                min_size=1, max_size=40))
def test_tokens_and_words_agree_with_a_plain_split(spark, texts):
    from rillet.functions.text import tokens, words

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, t string")
    got = {r.id: (r.tk, r.wd) for r in df.select("id", tokens(F.col("t")).alias("tk"), words(F.col("t")).alias("wd")).collect()}
    want = {i: ([x for x in re.split("[\n ]+", t) if x], _py_words(t)) for i, t in enumerate(texts)}
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["c1", "c2", "c3"]), st.integers(0, 5000), st.integers(0, 9)),
                min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1])))
def test_running_sum_over_blocks_equals_a_plain_cumulative_sum(spark, rows):
    from rillet.plans.scan import running_sum

    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    data = [(c, m, base + dt.timedelta(minutes=m), v) for c, m, v in rows]
    df = spark.createDataFrame(data, "chain string, batch_id long, batch_time timestamp, v long").withColumn(
        "block", block_of(F.col("batch_time"))
    )
    got = {(r.chain, r.batch_id): r.running_v for r in running_sum(df, ["chain"], ["v"]).collect()}
    want, totals = {}, {}
    for c, m, v in sorted(rows, key=lambda r: (r[0], r[1])):
        totals[c] = totals.get(c, 0) + v
        want[(c, m)] = totals[c]
    assert got == want
