"""Language identification by nearest centroid over character n-grams.

A text is the TF-IDF vector of its letter pairs and triples, word edges included, hashed into
FEATURES places and scaled to length 1. Each language has several centroids, found by clustering a
bounded sample of its labelled texts, so that one language may hold several kinds of text. A text
gets the language of the centroid nearest by cosine, and is rejected if even that one is far away,
measured by how near the language's own labelled texts are.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .words import whole_texts

FEATURES = 8192
CENTROIDS = 4
FIT_DOCS = 400
BATCH_DOCS = 200
CHUNK = 500_000
FULL_LETTERS = 100
MOST_COSINE = 0.2


class Centroids(NamedTuple):
    """Unit vectors with their languages and least cosines, and the weight of each feature."""

    weights: np.ndarray
    vectors: np.ndarray
    languages: list[str]
    least: np.ndarray


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of hashed letter pairs and triples per text, and the number of letters of each."""
    joined = np.frombuffer("\n".join(["", *texts, "\n"]).encode("utf-32-le"), np.uint32)
    text = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    counts, own = np.zeros(len(texts) * FEATURES), np.zeros(len(texts), np.int64)
    for start in range(0, len(text), CHUNK):
        part = text[start : start + CHUNK]
        around = joined[start : start + len(part) + 2]
        code = np.where(letters()[around], around, 0).astype(np.uint64)
        first, second, third = (code[i : len(part) + i] for i in range(3))
        pair = (first * np.uint64(0x9E3779B97F4A7C15) + second * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (second << np.uint64(17))
        triple = (pair + (third + np.uint64(1)) * np.uint64(0x165667B19E3779F9)) * np.uint64(0x9FB21C651E98DF25)
        for grams, there in ((pair, (first > 0) | (second > 0)), (triple, second > 0)):
            place = part[there] * FEATURES + ((grams[there] * np.uint64(0x2545F4914F6CDD1D)) >> np.uint64(51)).astype(np.int64)
            base = part[0] * FEATURES
            found = np.bincount(place - base)
            counts[base : base + len(found)] += found
        own += np.bincount(part, second > 0, len(texts)).astype(np.int64)
    return counts.reshape(-1, FEATURES).astype(np.float32), own


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, count: int) -> np.ndarray:
    """Centroids of unit vectors by cosine, started from vectors far from each other."""
    chosen = [unit(vectors.mean(axis=0, keepdims=True))[0]]
    while len(chosen) < min(count, len(vectors)):
        chosen.append(vectors[(vectors @ np.array(chosen).T).max(axis=1).argmin()])
    centroids = np.array(chosen)
    for _ in range(10):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = unit(np.array([vectors[nearest == i].mean(axis=0) for i in np.unique(nearest)]))
    return centroids


def expected_share(letters_found: np.ndarray) -> np.ndarray:
    """What part of a longer text's cosine a text of so few letters can reach: it grows with their square root."""
    return np.sqrt(np.clip(letters_found / FULL_LETTERS, 1 / FULL_LETTERS, 1))


def least_cosine(vectors: np.ndarray, letters_found: np.ndarray, centroids: np.ndarray) -> float:
    """Half of what all but one in a hundred of a language's texts reach, so that unusual ones stay.

    A small sample is nearer to its own centroids than other texts are, hence the upper bound.
    """
    own = (vectors @ centroids.T).max(axis=1) / expected_share(letters_found)
    return min(float(np.quantile(own, 0.01)) / 2, MOST_COSINE)


def fit_centroids(labelled: DataFrame, fit_docs: int = FIT_DOCS) -> Centroids | None:
    """Learn from doc_id, text and lang of at most `fit_docs` texts per language; None without any.

    The sample takes the smallest hashes of doc_id, so it is the same on every run.
    """

    def vectors(batches):
        for batch in batches:
            for first in range(0, len(batch), BATCH_DOCS):
                part = batch.slice(first, BATCH_DOCS)
                counts, own = ngram_counts(pc.utf8_lower(whole_texts(part.column(0))).to_pylist())
                counts = unit(counts).astype(np.float16)
                yield pa.RecordBatch.from_arrays([part.column(1), pa.array([c.tobytes() for c in counts], pa.binary()), pa.array(own)], ["lang", "vector", "letters"])

    ids = labelled.where("lang is not null and doc_id is not null").select("doc_id", "lang")
    chance = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = ids.withColumn("place", F.row_number().over(chance)).where(F.col("place") <= fit_docs).select("doc_id")
    # At most fit_docs ids for each language.
    sample = labelled.join(F.broadcast(chosen.distinct()), "doc_id").select(F.col("text").cast("string"), "lang")
    rows = sample.mapInArrow(vectors, "lang string, vector binary, letters long").collect()
    counts = np.array([np.frombuffer(r["vector"], np.float16) for r in rows], np.float32).reshape(-1, FEATURES)
    languages, own = np.array([r["lang"] for r in rows], object), np.array([r["letters"] for r in rows])
    filled = counts.any(axis=1)
    counts, languages, own = counts[filled], languages[filled], own[filled]
    if not len(counts):
        return None
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    vectors = unit(counts * weights)
    found = {lang: cluster(vectors[languages == lang], CENTROIDS) for lang in sorted(set(languages))}
    least = [least_cosine(vectors[languages == lang], own[languages == lang], c) for lang, c in found.items() for _ in c]
    return Centroids(weights, np.concatenate([*found.values()]).astype(np.float32), [lang for lang, c in found.items() for _ in c], np.array(least))


def language_of(text: Column, centroids: Centroids | None) -> Column:
    """A struct of lang_pred, score and accepted for a whole text.

    score is the cosine with the nearest centroid, from 0 to 1; a text below the least cosine of
    that centroid's language, which is lower for a few words, is not accepted. Null texts, texts without a letter, and all texts where nothing could be learned are
    `und` with score 0, and not accepted.
    """

    @F.arrow_udf("lang_pred string, score double, accepted boolean")
    def predict(column: pa.Array) -> pa.Array:
        texts, languages, scores, least = whole_texts(column), [], [np.zeros(0)], [np.zeros(0)]
        for first in range(0, len(texts), BATCH_DOCS):
            counts, own = ngram_counts(pc.utf8_lower(texts.slice(first, BATCH_DOCS)).to_pylist())
            if centroids is None:
                cosines, own = np.zeros((len(own), 1)), np.zeros_like(own)
            else:
                cosines = unit(counts * centroids.weights) @ centroids.vectors.T
            best = cosines.argmax(axis=1)
            languages += [centroids.languages[b] if n else "und" for b, n in zip(best, own)]
            least.append(centroids.least[best] * expected_share(own) if centroids else np.zeros(len(own)))
            scores.append(np.where(own > 0, np.clip(cosines.max(axis=1), 0, 1), 0))
        score = np.concatenate(scores).astype(np.float64)
        fields = [pa.array(languages, pa.string()), pa.array(score), pa.array((score >= np.concatenate(least)) & (score > 0))]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "accepted"])

    return predict(text.cast("string"))
