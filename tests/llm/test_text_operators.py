"""Tokenizing, packing, language and archive operators on small rows that each test builds."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rillet.llm.byte_bpe import byte_bpe, decode_bytes_bpe, encode_bytes_bpe
from rillet.llm.language_id import fit_centroids, language_of
from rillet.llm.packing import pack_documents, plan_sequences
from rillet.llm.sharding import shard_by_bytes
from rillet.plans.stored import stored
from rillet.llm.warc import read_archives, write_archives
from rillet.llm.word_bpe import WordBpe, count_tokens

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
# Texts made up to be awkward: special strings, odd spaces, other scripts, runs and long words.
ODD = [
    None, "", "   ", "a", " a  b ", "x \n y\n\n  z\t", "<|endoftext|>x<|startoftext|> <|ENDOFTEXT|>", "aaaaaaa aaaa aa", "don't WE'LL 'Tis ''s",
    "123 4a5 ½²", "Σίσυφος ΟΔΟΣ İstanbul", "é café a b\x1cc\x85d", "日本語 テスト 😀👍🏽", "x" * 3000, "\x00 \x01a", "word " * 9000,
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "kept", 1) for i, t in enumerate(ODD)] + [(None, "no id", "kept", 1), (1, "", "kept", 1)]
    return stored(spark.createDataFrame(rows, "doc_id long, text string, size string, shard int"), "odd")


def test_token_counts_equal_the_library(odd):
    library = Tokenizer.from_file(WORDS)
    want = Counter((r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in odd.collect())
    assert Counter(map(tuple, count_tokens(odd, WORDS).collect())) == want


def test_word_ids_equal_the_library():
    texts = [t or "" for t in ODD]
    (ids, ends), = WordBpe(WORDS).encode(pa.array(texts))
    library = Tokenizer.from_file(WORDS)
    for text, own in zip(texts, np.split(ids, ends[:-1])):
        assert own.tolist() == library.encode(text, add_special_tokens=False).ids


def test_byte_bpe_equals_the_library_and_decodes(odd):
    got = decode_bytes_bpe(encode_bytes_bpe(odd, RANKS), RANKS).collect()
    want = Counter((r.doc_id, tuple(byte_bpe(RANKS).encode_ordinary(r.text or "")), (r.text or "").encode()) for r in odd.collect())
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in got) == want


def test_packing_holds_every_token_once(odd):
    library = Tokenizer.from_file(WORDS)
    rows = pack_documents(odd.where("doc_id <> 1"), WORDS, capacity=4096).collect()
    texts = {r.doc_id: r.text or "" for r in odd.where("doc_id <> 1").collect()}
    for doc_id, text in texts.items():
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == doc_id)
        assert own == [(i, s, len(ids[s : s + 4096]), zlib.crc32(ids[s : s + 4096].tobytes())) for i, s in enumerate(range(0, len(ids), 4096))]
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 4096


@pytest.mark.parametrize("seed", range(4))
def test_plans_are_whole_and_near_the_bound(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(1024, np.exp(rng.normal(5, 1, 4000)).astype(int) + 1)
    plan = plan_sequences(dict(Counter(lengths.tolist())), 1024)
    held = Counter()
    for times, group in plan:
        assert times > 0 and sum(n * k for n, k in group.items()) <= 1024
        held.update({n: k * times for n, k in group.items()})
    assert held == Counter(lengths.tolist())
    assert sum(times for times, _ in plan) <= 1.01 * lengths.sum() / 1024 + 1


def test_shards_are_even_and_slots_gapless(spark, odd):
    rng = random.Random(1)
    docs = spark.createDataFrame([(i, "same text" if i % 3 else "y" * rng.randint(0, 60)) for i in range(3000)], "doc_id long, text string")
    rows = shard_by_bytes(docs, shards=16).collect()
    sizes = Counter()
    for r in rows:
        assert r["size"] == len(r["row"]["text"]) + 1
        sizes[r.shard] += r["size"]
    assert len(rows) == 3000 and max(sizes.values()) - min(sizes.values()) <= 130
    for shard in range(16):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    kept = shard_by_bytes(odd, shards=4).select("row.*")
    assert kept.columns == odd.columns and kept.count() == odd.count()


def test_archives_round_trip_in_any_ranges(spark, tmp_path):
    noise = random.Random(2).randbytes(30_000).hex()
    html = {1: "<p>" + "é" * 600, 2: None, 3: "<p>" + "é" * 600, 4: "", 5: noise, 6: "<p>" + "é" * 600, 7: "short", 8: "short"}
    pages = spark.createDataFrame([(i, f"http://h/{i}\r\nx", h) for i, h in html.items()], "page_id long, url string, html string")
    archives = write_archives(pages, str(tmp_path / "warc"))
    for range_bytes in (64, 1000, 1 << 30):
        rows = {int(r.record_id.removeprefix("urn:page:")): r for r in read_archives(archives, range_bytes).collect()}
        assert rows.keys() == html.keys()
        for i, h in html.items():
            payload = (h or "").encode()
            assert rows[i].payload_digest == hashlib.sha1(payload).hexdigest() and rows[i].payload_bytes == len(payload)
            assert (rows[i].record_type, rows[i].refers_to) == (("revisit", "urn:page:6") if i in (1, 3) else ("response", None))
            assert i in (1, 3) or rows[i].payload == payload


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    kinds = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["schr", "ung", "eit", "och"]}
    rows = [(i, " ".join("".join(rng.choices(kinds[k], k=3)) for _ in range(20)), k) for i in range(200) for k in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 34", "bb"), (902, "日本語のテキスト", None)], "doc_id long, text string, lang string")
    found = language_of(F.col("text"), fit_centroids(docs.where("doc_id < 100"))).alias("found")
    got = {r.doc_id: r for r in docs.select("doc_id", "lang", found).collect()}
    assert all(r.found.lang_pred == r.lang and r.found.accepted for i, r in got.items() if 100 <= i < 900)
    assert [tuple(got[i].found) for i in (900, 901)] == [("und", 0.0, False)] * 2
    assert not got[902].found.accepted
    nothing = language_of(F.col("text"), fit_centroids(docs.where("lang = 'none'")))
    assert docs.select(nothing["lang_pred"]).distinct().collect() == [("und",)]


def test_unlearned_languages_in_latin_script_are_rejected(spark):
    rng = random.Random(4)
    # Made-up texts of common English and German words.
    common = {
        "en": "the of and to in is that it was for on are with as his they be at one have this from or had by hot word but what some we can out other were all there when up use your how said an each she".split(),
        "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei einer um am sind noch wie einem über einen so zum war haben".split(),
    }
    rows = [(i, " ".join(rng.choices(common[k], k=rng.randint(3, 80))), k) for i in range(400) for k in [("en", "de")[i % 2]]]
    other = [
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem.",
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto.",
        " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(60)),
    ]
    docs = spark.createDataFrame([*rows, *((1000 + i, t, None) for i, t in enumerate(other))], "doc_id long, text string, lang string")
    found = language_of(F.col("text"), fit_centroids(docs.where("doc_id < 200")))
    got = {r.doc_id: r.accepted for r in docs.select("doc_id", found["accepted"].alias("accepted")).collect()}
    assert all(got[i] for i in range(400)) and not any(got[1000 + i] for i in range(len(other)))


def test_groups_of_equal_texts_stay_in_one_shard(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choices("abc", k=40)) for _ in range(2500)]
    docs = spark.createDataFrame([(i, texts[i // 3]) for i in range(7500)], "doc_id long, text string")
    placed = shard_by_bytes(docs, shards=4)
    assert placed.groupBy("row.text").agg(F.countDistinct("shard").alias("shards")).where("shards > 1").count() == 0
    sizes = [r[0] for r in placed.groupBy("shard").agg(F.sum("size")).select("sum(size)").collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 0.01 * max(sizes)


def test_archive_ranges_are_read_by_several_tasks(spark, tmp_path):
    rows = [(i, "http://h", random.Random(i).randbytes(3000).hex()) for i in range(60)]
    archives = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "warc"))
    records = read_archives(archives, 5000)
    tasks = records.select("record_id", F.spark_partition_id().alias("task")).collect()
    assert len(tasks) == 60 and len({r.task for r in tasks}) > 5


def test_empty_tables(spark, tmp_path):
    docs = stored(spark.createDataFrame([], "doc_id long, text string, url string"), "empty")
    pages = docs.select(F.col("doc_id").alias("page_id"), "url", F.col("text").alias("html"))
    for result in (
        count_tokens(docs, WORDS), encode_bytes_bpe(docs, RANKS), pack_documents(docs, WORDS), shard_by_bytes(docs), read_archives(write_archives(pages, str(tmp_path / "none"))),
    ):
        assert result.count() == 0
    assert not (tmp_path / "none").exists()
