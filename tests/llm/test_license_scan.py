"""Licence matches against a plain search of whole texts, on small rows that the test builds."""

import random
import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rillet.llm import queries
from rillet.llm.license_rules import BASE, LONGEST_MATCH, SIGNATURES, rules
from rillet.llm.license_scan import BLOCK_WORDS, scan_licenses

TABLE = rules(SIGNATURES)
PHRASES = [
    "Released under the MIT License.", "GNU Lesser General Public License, version 2.1 or later", "mit license mit license", "Apache-2.0", "the apache  LICENSE",
    "SPDX-License-Identifier: BSD-3-Clause", "All rights reserved", "general\npublic/license v3", "Licensed under CC BY-NC 4.0.", "GPLv2+", "generally public license",
]


def find(text):
    """(words, matches) by searching the whole text for every rule, with or without its keyword."""
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    joined, found = f" {' '.join(words)} ", []
    for rank, (rule, base) in enumerate([*((r, False) for r in TABLE), *((r, True) for r in rules(BASE))]):
        for m in re.finditer(f"(?<= )(?:{rule.pattern})(?= )", joined):
            first = joined.count(" ", 0, m.start()) - 1
            found.append((rank, rule.label, base, first, first + m[0].count(" ") + 1))
    kept = [m for m in found if m[2] or not any(o[0] < m[0] and o[3] <= m[3] and o[4] >= m[4] for o in found)]
    return words, kept


@pytest.fixture(scope="module")
def docs(spark):
    rng, texts = random.Random(1), [None, "", " \n", "MIT", "mit license", *PHRASES]
    filler = ["general", "public", "License", "word", "é", "12", "mit", "source", "-"]
    for size in [*([30] * 60), 3 * BLOCK_WORDS]:
        texts.append(" ".join(rng.choice(PHRASES) if rng.random() < 0.2 else rng.choice(filler) for _ in range(size)))
    # A phrase that lies across the edge of two blocks, and one in the margin before it.
    texts += ["w " * (BLOCK_WORDS - n) + "gnu general public license version 3 or later" for n in range(9)]
    rows = [*enumerate(texts), (4, "mit license"), (None, "apache license")]
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, words string, matches int")


def test_matches_equal_a_plain_search(docs):
    got = Counter((r.doc_id, r.n_words, tuple(sorted((m.label, m.base, m.first_word, m.end_word) for m in r.matches)), round(r.share, 9)) for r in scan_licenses(docs).collect())
    want = Counter()
    for r in docs.collect():
        words, found = find(r.text)
        inside = {i for m in found for i in range(m[3], m[4])}
        want[r.doc_id, len(words), tuple(sorted(m[1:] for m in found)), round(len(inside) / len(words) if words else 0, 9)] += 1
    assert got == want
    assert scan_licenses(docs.limit(0)).count() == 0


def test_columns_of_the_report(spark, docs, tmp_path):
    docs.where("doc_id <> 4").write.parquet(str(tmp_path / "documents.parquet"))
    phrases = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
    for r in queries.license_scan(spark, str(tmp_path)).collect():
        words, found = find(docs.where(docs.doc_id == r.doc_id).first().text)
        places = [(i, label) for label, p in phrases.items() for i in range(len(words)) if words[i : i + len(p)] == p]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert r.labels == ",".join(sorted({m[1] for m in found})) and 0 <= r.score <= 1


@given(st.data())
@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@pytest.mark.parametrize("rule", TABLE, ids=lambda r: f"{r.label}-{r.keyword}")
def test_every_match_holds_its_keyword_and_is_short(rule, data):
    pattern = re.compile(rule.pattern.replace("[^ ]", "[a-z]").replace("[a-z]+", "[a-z]{1,5}"))
    words = data.draw(st.from_regex(pattern, fullmatch=True)).split(" ")
    assert rule.keyword in words and len(words) <= LONGEST_MATCH


def test_more_specific_rules_come_first():
    examples = {
        "licensed under the apache license version 2 0": {"apache-2.0"}, "gnu lesser general public license version 2 1": {"lgpl-2.1"},
        "gplv3": {"gpl-3.0"}, "creative commons by nc sa 4 0": {"cc-by-nc-sa-4.0"}, "distributed under the boost software license version 1 0": {"bsl-1.0"},
    }
    for text, labels in examples.items():
        assert {m[1] for m in find(text)[1] if not m[2]} == labels
