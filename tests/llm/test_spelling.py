"""Spelling variants against brute force, on small texts that the test builds."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from rillet.llm import spelling
from rillet.llm.spelling import last_forms, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(texts):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: b if b and words[b] >= 2 * words[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.fixture(scope="module")
def texts():
    rng, out = random.Random(1), [None, "", "12 -", "x" * 4000 + " " + "é" * 300, "x" * 3999 + " É×÷ÿ" * 3]
    stems = ["aabbcc", "letter", "Étage", "ÀÿxyzÖ", "common", "naïve"]
    for _ in range(400):
        word = list(rng.choice(stems))
        for _ in range(rng.choice((0, 0, 1, 1, 2))):
            at = rng.randrange(len(word))
            word[at : at + rng.randint(0, 1)] = rng.choice(("", "a", "t", "é", "ÿ"))
        out.append(" ".join(["".join(word)] * rng.randint(1, 4)) + rng.choice((".", " x2word", "日本")))
    return out + out[:5] * 2


@pytest.mark.parametrize("filter_bytes", [32 << 20, 64])
def test_variants_equal_brute_force(spark, texts, monkeypatch, filter_bytes):
    # Small filters let nearly every edit through and need a round for each length; the results stay the same.
    monkeypatch.setattr(spelling, "FILTER_BYTES", filter_bytes)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    got = spelling_variants(docs).collect()
    assert set(map(tuple, got)) == variants(texts) and len(got) == len(variants(texts))
    assert any(r.root != (r.form or r.word) for r in got)


def test_texts_without_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "12"), (3, "once")], "doc_id long, text string")
    assert spelling_variants(docs).count() == 0 and spelling_variants(docs.limit(0)).count() == 0


def test_long_paths_lead_to_their_end(spark):
    forms = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(40)] + [("v", "w39")], "word string, form string")
    assert dict(map(tuple, last_forms(forms).collect())) == {f"w{i}": "w40" for i in range(40)} | {"v": "w40"}


def test_filters_hold_what_was_put_in():
    hashes = np.random.default_rng(0).integers(0, 1 << 63, 4000).astype(np.uint64)
    held, blocks = hashes[:2000], 2000 * spelling.BITS_PER_WORD // 64
    bloom = np.zeros(blocks, np.uint64)
    np.bitwise_or.at(bloom, *spelling.filter_places(held, blocks))
    at, bits = spelling.filter_places(hashes, blocks)
    known = bloom[at] & bits == bits
    assert known[:2000].all() and known[2000:].mean() < 0.02
