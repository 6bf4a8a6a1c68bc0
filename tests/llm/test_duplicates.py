"""Duplicate and nearest-neighbour operators against brute force, on small rows that each test builds."""

import hashlib
import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from rillet.plans.components import connected_components
from rillet.llm import exact_dedup
from rillet.llm.exact_dedup import exact_duplicates, hash_slots, perfect_hash
from rillet.llm.nearest import Lists, fit_lists, nearest_lists, nearest_vectors
from rillet.llm.repeats import packed_seeds, remove_passages, repeated_passages, similar_spans
from rillet.llm.simhash import allot_thresholds, simhash_duplicates
from rillet.plans.stored import stored


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def make_texts(seed, count):
    """Random texts, some of them copies or near copies of earlier ones."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        words = [rng.choice(("alpha", "Beta", "gamma", "Été", "x1", "omega")) + str(rng.randint(0, 40)) for _ in range(rng.randint(0, 120))]
        if texts and rng.random() < 0.4:
            words = (rng.choice(texts) or "").split(" ")
            if rng.random() < 0.5 and words:
                words[rng.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
    return [*texts, None, "", " \t\n", "one", "ONE", "two words"]


def test_exact_duplicates(spark):
    texts = make_texts(1, 300)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, digest int")
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(lower(t), []).append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert set(map(tuple, exact_duplicates(docs).collect())) == want
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_the_index_decides_on_copies(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"text {i % 40}") for i in range(100)], "doc_id long, text string")
    assert exact_duplicates(docs).count() == 100
    # Without the lookup, copies of texts on record would be taken for groups of their own.
    monkeypatch.setattr(exact_dedup, "look_up", lambda groups, index, buckets: groups.withColumn("known", F.lit(False)))
    assert exact_duplicates(docs).count() > 100


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(0).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    assert sorted(hash_slots(keys, *perfect_hash(keys))) == list(range(5000))


def simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark):
    texts = make_texts(2, 300)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = [simhash(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = sorted((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in simhash_duplicates(docs).collect())
    assert got == [(i, prints[i], group[i]) for i in range(len(texts))]
    assert simhash_duplicates(docs.limit(0)).count() == 0


def test_thresholds_add_up():
    _, thresholds = allot_thresholds(np.array([[0, 1, 2, 90], [0, 50, 90, 99], [0, 3, 90, 99.0]]), 3)
    assert thresholds == [1, -1, 0]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    random.Random(0).shuffle(links)
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 140)}


def test_repeated_passages(spark):
    rng = random.Random(4)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]
    passage, other = words(60), words(51)
    near = [*passage[:20], "edited", *passage[21:33], *passage[34:], "more"]
    texts = {
        1: [*words(100), *passage, *words(30)], 2: [*words(10), *passage, *words(300)], 3: [*words(70), *near, *words(5)], 4: words(200),
        5: [*other, *words(40)], 6: [*words(33), *other], 7: passage, 8: [*words(20), *passage[:40], *words(20)],
    }
    rows = [(i, " ".join(t), "x") for i, t in texts.items()] + [(20, None, "x"), (21, "", "x"), (None, " ".join(passage), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = stored(repeated_passages(docs), "found")
    spans = {r.doc_id: (r.first_word, r.end_word, r.source_id) for r in found.collect()}
    assert spans.keys() == {2, 3, 6, 7}
    assert spans[2] == (10, 70, 1) and spans[6] == (33, 84, 5) and spans[7] == (0, 60, 1)
    assert spans[3][0] == 70 and abs(spans[3][1] - 130) <= 1
    cleaned = remove_passages(docs, found)
    kept = {r.doc_id: r.text for r in cleaned.collect()}
    assert cleaned.columns == docs.columns and kept.keys() == {1, 2, 3, 4, 5, 6, 8, 20, 21, None}
    assert kept[2].split() == texts[2][:10] + texts[2][70:] and kept[4] == " ".join(texts[4])
    assert repeated_passages(docs.limit(0)).count() == 0


def test_seeds_are_found_in_a_few_mb_of_text_at_a_time(spark):
    docs = spark.range(8).coalesce(1).selectExpr("id as doc_id", "repeat(concat('velmo tari ', id, ' kesu '), 50000) as text")
    assert docs.selectExpr("sum(length(text)) >> 20").first()[0] >= 6
    assert packed_seeds(docs, least_words=50, buckets=1).count() >= 3


def test_edits_near_the_ends_of_a_passage():
    rng = random.Random(8)
    for length, edits in ((50, 2), (50, 5), (60, 6), (60, 12)):
        for _ in range(100):
            equal = np.zeros(length + 80, np.int64)
            equal[40 : 40 + length] = 1
            equal[[40 + i for i in rng.sample(range(length), edits)]] = 0
            [(first, end)] = similar_spans(equal, 50, 0.8)
            assert end - first >= 50 and equal[first:end].mean() >= 0.8 and first >= 36 and end <= length + 44
    # Unlike text around a passage is no part of it, however long the passage is.
    assert similar_spans(np.repeat([0, 1, 0], [300, 900, 300]), 50, 0.8) == [(300, 1200)]
    assert similar_spans(np.repeat([0, 1, 0], [30, 40, 30]), 50, 0.8) == []


def test_passages_with_many_edits(spark):
    rng = random.Random(9)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(n)]
    texts = {}
    for i in range(150):
        passage = words(50)
        edited = [*passage]
        for at in rng.sample(range(50), 7):
            edited[at] = "edited"
        texts |= {i: [*words(60), *passage, *words(60)], 1000 + i: [*words(30), *edited, *words(90)]}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    found = {(r.doc_id, r.source_id) for r in repeated_passages(docs).collect()}
    assert found == {(1000 + i, i) for i in range(150)}


def test_every_copy_and_runs_of_one_word(spark):
    rng = random.Random(10)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(n)]
    passage = words(60)
    texts = [[*words(20), *passage, *words(20)], [*words(10), *passage, *words(70), *passage, *words(9)], [*words(30), *["same"] * 55, *words(30)], [*words(80), *["same"] * 55, *words(7)]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.first_word, r.end_word, r.source_id) for r in repeated_passages(docs).collect()}
    assert found == {(1, 10, 70, 0), (1, 140, 200, 0), (3, 80, 135, 2)}


def test_passages_whose_parts_have_earlier_holders(spark):
    rng = random.Random(11)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(n)]
    texts = {}
    for i in range(0, 160, 4):
        passage = words(78)
        texts |= {i: [*words(30), *passage[:41], *words(30)], i + 1: [*words(50), *passage[-41:], *words(9)]}
        texts |= {i + 2: [*words(20), *passage, *words(20)], i + 3: [*words(40), *passage, *words(5)]}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    found = {(r.doc_id, r.first_word, r.end_word, r.source_id) for r in repeated_passages(docs).collect()}
    assert found == {(i + 3, 40, 118, i + 2) for i in range(0, 160, 4)}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 8)).astype(np.float32) * rng.uniform(0.5, 2, (1500, 1)).astype(np.float32)
    vectors[700:900] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2020, [0.0] * 8), (2040, [None] * 8), (2060, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_vectors(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    exact, hits = vectors.astype(np.float64), 0
    assert got.keys() == set(range(0, 1500, 20))
    for query, found in got.items():
        scores = (exact * exact[query]).sum(axis=1)
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(1500), -scores))[:20].tolist()) & set(found))
        assert len(found) == 20
    assert hits >= 0.9 * 20 * len(got)
    few = table.where("vec_id < 5")
    assert nearest_vectors(few, few).count() == 20 and nearest_vectors(few.limit(0), few).count() == 0


def test_enough_neighbours_beside_a_very_common_vector(spark):
    rng = np.random.default_rng(7)
    own = rng.normal(size=(41, 8))
    own = (own / np.sqrt((own**2).sum(axis=1, keepdims=True))).astype(np.float32)
    vectors = np.concatenate([own[:40], np.repeat(own[40:], 5000, axis=0)])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    exact, got, hits = vectors.astype(np.float64), {}, 0
    for r in nearest_vectors(table, table.where("vec_id < 40")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r)
    for query in range(40):
        scores = (exact * exact[query]).sum(axis=1)
        scores[query] = -np.inf
        found = got[query]
        assert [r["rank"] for r in found] == list(range(1, 21)) and np.allclose([r.score for r in found], scores[[r.vec_id for r in found]])
        assert [(-r.score, r.vec_id) for r in found] == sorted((-r.score, r.vec_id) for r in found)
        hits += len({r.vec_id for r in found} & set(np.lexsort((np.arange(len(scores)), -scores))[:20].tolist()))
    assert hits >= 0.9 * 20 * 40


def test_lists_of_a_very_common_vector():
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(40, 8)).astype(np.float32)
    points = np.column_stack([vectors, np.zeros(40, np.float32)])
    sample = np.concatenate([vectors, np.repeat(vectors[:2], 3000, axis=0)])
    lists = fit_lists(sample, 300, float(np.sqrt((sample**2).sum(axis=1).max())))
    _, away = nearest_lists(points, lists)
    assert np.allclose(away[:, 0], np.sqrt(((points[:, None] - lists.centroids[None]) ** 2).sum(axis=2)).min(axis=1))
    # The walk ends even where most centroids are equal.
    equal = Lists(np.repeat(points[:3], 100, axis=0), rng.integers(0, 300, (300, 16)), 1.0)
    assert np.allclose(nearest_lists(points[:3], equal)[1][:, 0], 0)


def test_pipeline_keeps_one_of_each(spark, tmp_path):
    rng = random.Random(6)
    words = lambda n: ["".join(rng.choices(("ta", "ko", "mi", "ru", "se"), k=rng.randint(1, 4))) for _ in range(n)]
    texts = [" ".join(words(150)) for _ in range(40)]
    texts += [texts[3], texts[5].upper(), None, "", " ".join(texts[7].split()[:80]) + " " + " ".join(words(60))]
    rows = [(i, t, "aa", "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(range(45)) - {3, 5, 42, 43}
    # The last document loses the 80 words it shares with an earlier one.
    assert packed.where("doc_id = 44").agg(F.sum("length")).first()[0] < 0.6 * packed.where("doc_id = 7").agg(F.sum("length")).first()[0]
