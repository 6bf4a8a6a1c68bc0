"""Rollups, percentiles, bursts, phrases and near misses against direct calculations on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

from rillet.operators import bursts, near_misses, number_summaries, phrases
from tests.recorded import at, run

LONG = (-(2**63), 2**63 - 1)
RUNS = "run_id long, job string, argv array<string>, checkpoint_dir string, started_at timestamp, stopped_at timestamp"


def test_distinct_rollup_counts_each_number_once_per_level(spark):
    rng = random.Random(3)
    hosts = {1: "a", 2: "a", 3: None, 4: "b"}
    runs = [run(i, "distinct_numbers", [h, "1", "1000", "0"], f"cp/{i}", 0) for i, h in hosts.items()]
    runs.append(run(5, "distinct_numbers", ["c", "x"], "cp/5", 0))
    values = [*LONG, LONG[0] + 1, -65, -64, -1, 0, 1, 63, 64, 32768]
    rows = [(rng.choice([*hosts, 5]), at(86400 * rng.randrange(3)), rng.choice(values)) for _ in range(300)]
    got = number_summaries.distinct_rollup(
        spark.createDataFrame(rows, "run_id long, batch_time timestamp, number long"), spark.createDataFrame(runs, RUNS)
    )
    want = defaultdict(set)
    for run_id, time, number in rows:
        if run_id in hosts:
            host, day = hosts[run_id], time.date()
            for key in (("host_day", host, day), ("host", host, None), ("day", None, day), ("all", None, None)):
                want[key].add(number)
    assert Counter(tuple(r) for r in got.collect()) == Counter((*k, len(v)) for k, v in want.items())
    assert number_summaries.distinct_rollup(got.sparkSession.createDataFrame([], "run_id long, batch_time timestamp, number long"), spark.createDataFrame(runs, RUNS)).collect() == []


def test_percentiles_stay_within_their_error_after_every_batch(spark):
    rng = random.Random(5)
    batches, numbers = [], []
    for b in range(60):
        batches.append(("cp" if b % 3 else "other", b // 10, at(b), b))
        size = 0 if b < 3 or b % 7 == 0 else rng.choice([1, 40, 2000])
        numbers += [(b, rng.choice([rng.randrange(b * 100 + 1), rng.randint(*LONG), LONG[0], LONG[1]])) for _ in range(size)]
    got = number_summaries.number_quantiles_history(
        spark.createDataFrame(numbers, "batch_id long, number long"),
        spark.createDataFrame(batches, "checkpoint_dir string, block long, batch_time timestamp, batch_id long"),
    ).collect()
    assert sorted(r.batch_id for r in got) == list(range(60))
    chain = {b: c for c, _, _, b in batches}
    for r in got:
        so_far = [n for b, n in numbers if b <= r.batch_id and chain[b] == chain[r.batch_id]]
        assert r.n_numbers == len(so_far)
        for q, value in ((0.05, r.p5), (0.5, r.p50), (0.95, r.p95)):
            if not so_far:
                assert value is None
                continue
            assert value in so_far
            assert sum(n < value for n in so_far) <= (q + 0.01) * len(so_far)
            assert sum(n <= value for n in so_far) >= (q - 0.01) * len(so_far)


def _bursts_by_trying_all(posts):
    """Every choice of minutes is tried; neighbouring chosen minutes form one run."""
    minutes = sorted({t for t, _ in posts})
    total, out = len(posts), set()
    for word in {w for _, text in posts for w in (text or "").split()}:
        held = [sum(t == m and word in (text or "").split() for t, text in posts) for m in minutes]
        size, share = [sum(t == m for t, _ in posts) for m in minutes], sum(held) / total
        if share >= 0.5:
            continue
        gains = [r * math.log(2) + (d - r) * math.log((1 - 2 * share) / (1 - share)) for r, d in zip(held, size)]
        best = (0.0, 0, [])
        for chosen in itertools.product([0, 1], repeat=len(minutes)):
            runs, start = [], None
            for i, c in enumerate([*chosen, 0]):
                if c and start is None:
                    start = i
                elif not c and start is not None:
                    runs.append((start, i))
                    start = None
            value = sum(g for g, c in zip(gains, chosen) if c) - 3 * len(runs)
            if (round(value, 9), -sum(chosen)) > (round(best[0], 9), -best[1]):
                best = (value, sum(chosen), runs)
        out |= {(word, minutes[a], minutes[b - 1], sum(held[a:b]), round(sum(gains[a:b]) - 3, 6)) for a, b in best[2]}
    return out


def test_bursts_equal_the_best_of_all_choices(spark):
    for seed in range(3):
        rng = random.Random(seed)
        minutes, posts = sorted(rng.sample(range(1430, 1460), 10)), []
        for i, m in enumerate(minutes):
            loud = {"x": 0.8 if i in (1, 2, 7, 8) else 0.05, "y": 0.7 if i in (3, 5) else 0.1, "all": 0.9}
            posts += [(m, " ".join(w for w, p in loud.items() if rng.random() < p) or rng.choice([None, " "])) for _ in range(rng.randint(8, 25))]
        rows = [(c, at(60 * m + rng.randrange(60)), text) for m, text in posts for c in ("a", "b")]
        found = bursts.word_bursts(spark.createDataFrame(rows, "checkpoint_dir string, received_at timestamp, text string")).collect()

        def minute(time):
            return int((time.replace(tzinfo=dt.timezone.utc) - at(0)).total_seconds()) // 60

        got = Counter((r.checkpoint_dir, r.word, minute(r.first_minute), minute(r.last_minute), r.n_posts, round(r.score, 6)) for r in found)
        assert got == Counter((c, *b) for b in _bursts_by_trying_all(posts) for c in ("a", "b")) and got


def test_phrases_equal_a_count_of_every_phrase(spark):
    rng = random.Random(8)
    passage = [f"w{i}" for i in range(23)]
    rows = [("a", 1, None), ("a", 2, ""), ("a", 3, "\t x")]
    for status in range(10, 90):
        words = [rng.choice("xyz") for _ in range(rng.randrange(9))]
        if status % 4 == 0:
            words += passage[rng.randrange(3) :] + ["x"]
        text = "".join(w + rng.choice([" ", "\n", " \t "]) for w in words)
        # Some posts are delivered again, also with another text.
        rows += [(rng.choice("ab"), status, text)] * rng.choice([1, 1, 2]) + [("a", status, "x y")] * (status % 9 == 0)
    held, everyone = defaultdict(set), defaultdict(set)
    for chain, status, text in rows:
        words = (text or "").split()
        everyone[chain].add(status)
        for i, j in itertools.combinations(range(len(words) + 1), 2):
            if j - i > 1:
                held[chain, tuple(words[i:j])].add(status)
    for least, share in ((5, 1000), (2, 8)):
        often = {k: len(s) for k, s in held.items() if len(s) >= least and len(s) * share >= len(everyone[k[0]])}
        inner = {(c, part, n) for (c, p), n in often.items() for part in (p[1:], p[:-1])}
        want = Counter((c, " ".join(p), len(p), n) for (c, p), n in often.items() if (c, p, n) not in inner)
        posts = spark.createDataFrame(rows, "checkpoint_dir string, status_id long, text string")
        assert Counter(tuple(r) for r in phrases.common_phrases(posts, least, share).collect()) == want
        assert max(n for _, _, n, _ in want) > 16
    assert phrases.common_phrases(posts.where("false")).collect() == []


def _one_edit(keyword, term):
    made = {keyword[:i] + keyword[i + 1 :] for i in range(len(keyword))}
    made |= {keyword[:i] + keyword[i + 1] + keyword[i] + keyword[i + 2 :] for i in range(len(keyword) - 1)}
    for c in set(term):
        made |= {keyword[:i] + c + keyword[i:] for i in range(len(keyword) + 1)}
        made |= {keyword[:i] + c + keyword[i + 1 :] for i in range(len(keyword))}
    return term in made


def test_near_misses_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    keywords = {1: ["velmo", "é", "ab.c", "new york"], 2: ["aba", "ab"], 3: []}
    runs = [run(i, "top_words", ["1000", "0", ",".join(k).upper()], "cp", 0) for i, k in keywords.items()]
    texts = ["Velmoball, prevelmo velmos (vlmo) vemlo vemo_l", "\"VELMOS!\" velmos", "ab.cd xab.c ab-c abc É. éa", "newyork xnew york", "", None, "... !", "velm" * 300 + "velmo"]
    texts += [" ".join("".join(rng.choice("abé.") for _ in range(rng.randint(1, 5))) for _ in range(6)) for _ in range(40)]
    rows = [(i, text, rng.random() < 0.2) for text in texts for i in keywords]
    want = Counter()
    for run_id, text, matches in rows:
        words = {w.lower().strip(".,!?\"()-") for w in (text or "").split()} - {""}
        if not matches:
            want.update((run_id, k, t) for k in keywords[run_id] for t in words if t != k and (k in t or _one_edit(k, t)))
    got = near_misses.keyword_near_misses(spark.createDataFrame(rows, "run_id long, text string, matches boolean"), spark.createDataFrame(runs, RUNS))
    assert {(r.run_id, r.keyword, r.term): r.n_posts for r in got.collect()} == want
    assert got.count() == len(want) > 50
