"""Text quality by learned subword embeddings.

A word stands for itself and for the runs of three to five characters in it, so
that unseen words are judged by their parts; a pair of neighbouring words stands
for how they differ, so that any word said twice counts as the same sign. Each of
these features is hashed to a bucket with a learned vector. A text is the average
of the vectors of all its features, and a softmax over two classes scores it.

Vectors and classes are learned together by stochastic gradient descent on a
bounded sample of labelled texts. As an average is linear, the trained model needs
only one number per bucket: what its vector adds to the balance of the classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.llm.words import WHITE_SPACE, Chunk, Words, mix, split_words, text_chunks

#: Bound on the labelled texts that the model is fitted to.
SAMPLE_TEXTS = 4_000
BUCKETS = 1 << 17
DIMENSIONS = 8
CHARACTERS = (3, 4, 5)
EPOCHS = 6
BATCH_TEXTS = 64
RATE = 40.0
THRESHOLD = 0.3


class Model(NamedTuple):
    """What each bucket adds to the log-odds of label 1, and the log-odds of a text without features."""

    buckets: np.ndarray
    start: float


def held_out() -> Column:
    """True for documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def learn(documents: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> Model:
    """Fit the model to documents with a row in ``labels`` (doc_id, quality), at most about ``sample_texts`` by a hash of doc_id.

    Of several labels of a document the highest counts; NULL ones don't. Without
    texts of both labels every text gets the share of label 1, or 0.5 if there are none.
    """
    labels = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
    share = min(1.0, sample_texts / max(1, labels.count()))
    # The sample's bound makes it small enough to go to the documents, whose texts then stay where they are.
    sample = F.broadcast(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)))
    rows = documents.select("doc_id", "text").join(sample, "doc_id").mapInArrow(_text_features, "doc_id long, label int, buckets binary, counts binary").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("label", "ascending")]).to_pylist()
    return _descend([(np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["counts"], np.float32)) for r in rows], np.array([r["label"] for r in rows], int))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Per document: doc_id and score, the chance of label 1. NULL counts as an empty text; repeated rows each get a score."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return documents.select("doc_id", "text").mapInArrow(partial(_scores, shared), "doc_id long, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, with a verdict at the production threshold."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    scores = score(documents, learn(documents, labels.where(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) % np.uint64(BUCKETS)).astype(np.int32)


class _Features(NamedTuple):
    """Buckets of the distinct words' features, their word, the place of each word's entry among them, and of each pair."""

    buckets: np.ndarray
    owner: np.ndarray
    word: np.ndarray
    pairs: np.ndarray


def _features(chunk: Chunk, words: Words) -> _Features:
    _, first, word = np.unique(words.hashes, return_index=True, return_inverse=True)
    starts, sizes = words.starts[first], words.ends[first] - words.starts[first]
    # The distinct words in a row, each between two marks that no text has.
    begins = np.concatenate([[0], np.cumsum(sizes + 2)])
    owner = np.repeat(np.arange(len(first)), sizes + 2)
    place = np.arange(begins[-1]) - begins[owner]
    inner = (place > 0) & (place <= sizes[owner])
    letters = np.where(place == 0, 254, 255).astype(np.uint64)
    letters[inner] = chunk.data[(starts[owner] + place - 1)[inner]]
    buckets, owners = [_bucket(words.hashes[first])], [np.arange(len(first))]
    for n in CHARACTERS:
        whole = np.flatnonzero(place + n <= sizes[owner] + 2)
        run = np.full(len(whole), n, np.uint64)
        for k in range(n):
            run = (run << np.uint64(8)) + letters[whole + k]
        buckets.append(_bucket(run))
        owners.append(owner[whole])
    return _Features(np.concatenate(buckets), np.concatenate(owners), word, _bucket(words.hashes[1:] - words.hashes[:-1]))


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Words, _Features]]:
    for chunk in text_chunks(batch.column("text")):
        words = split_words(chunk, WHITE_SPACE, lower=False)
        yield batch.slice(chunk.first, chunk.stop - chunk.first), words, _features(chunk, words)


def _text_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buckets of each text, and how often it uses them."""
    for batch in batches:
        for part, words, features in _chunks(batch):
            by_word = features.buckets[np.argsort(features.owner, kind="stable")]
            sizes = np.bincount(features.owner, minlength=1)
            begins = np.cumsum(sizes) - sizes
            out = []
            for a, b in zip(words.first[:-1], words.first[1:], strict=True):
                own, times = np.unique(features.word[a:b], return_counts=True)
                n, before = sizes[own], np.cumsum(sizes[own]) - sizes[own]
                at = np.arange(n.sum()) + np.repeat(begins[own] - before, n)
                pairs = features.pairs[a : max(a, b - 1)]
                used = np.bincount(np.concatenate([by_word[at], pairs]), np.concatenate([np.repeat(times, n), np.ones(len(pairs))])).astype(np.float32)
                buckets = np.flatnonzero(used)
                out.append((buckets.astype(np.int32).tobytes(), used[buckets].tobytes()))
            columns = [part.column("doc_id"), part.column("label"), *(pa.array(c, pa.binary()) for c in zip(*out, strict=True))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "label", "buckets", "counts"])


def _descend(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> Model:
    """Learn bucket vectors and the two classes' weights; the steps get shorter towards the end."""
    share = float(np.clip(labels.mean(), 1e-3, 1 - 1e-3)) if len(labels) else 0.5
    start = np.log([1 - share, share])
    rng = np.random.default_rng(0)
    vectors, classes = rng.uniform(-0.5, 0.5, (DIMENSIONS, BUCKETS)) / DIMENSIONS, np.zeros((2, DIMENSIONS))
    steps = -(-EPOCHS * len(texts) // BATCH_TEXTS) if len(np.unique(labels)) == 2 else 0
    order = np.concatenate([rng.permutation(len(texts)) for _ in range(EPOCHS)]) if steps else []
    for step in range(steps):
        own = order[step * BATCH_TEXTS : (step + 1) * BATCH_TEXTS]
        buckets = np.concatenate([texts[k][0] for k in own])
        text = np.repeat(np.arange(len(own)), [len(texts[k][0]) for k in own])
        parts = np.concatenate([texts[k][1] / max(1.0, texts[k][1].sum()) for k in own])
        means = np.stack([np.bincount(text, parts * own_vectors[buckets], len(own)) for own_vectors in vectors], 1)
        odds = means @ classes.T + start
        chance = np.exp(odds - odds.max(1, keepdims=True))
        error = chance / chance.sum(1, keepdims=True) - np.eye(2)[labels[own]]
        rate = RATE * (1 - step / steps) / len(own)
        back = error @ classes
        classes -= rate * error.T @ means
        start = start - rate * error.sum(0) / RATE
        for own_vectors, own_back in zip(vectors, back.T, strict=True):
            own_vectors -= rate * np.bincount(buckets, parts * own_back[text], BUCKETS)
    return Model(((classes[1] - classes[0]) @ vectors).astype(np.float32), float(start[1] - start[0]))


def _scores(shared: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    model = shared.value
    for batch in batches:
        for part, words, features in _chunks(batch):
            n_words = int(features.owner.max(initial=-1)) + 1
            sums = np.bincount(features.owner, model.buckets[features.buckets], n_words).astype(float)[features.word]
            sizes = np.bincount(features.owner, minlength=n_words)[features.word]
            # The pair that starts with a text's last word belongs to no text.
            inside = np.ones(len(features.word), bool)
            inside[words.first[1:][words.first[1:] > 0] - 1] = False
            sums[:-1] += np.where(inside[:-1], model.buckets[features.pairs], 0)
            per_text = lambda x: np.diff(np.concatenate([[0.0], np.cumsum(x)])[words.first])
            odds = model.start + per_text(sums) / np.maximum(per_text(sizes + inside), 1)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(1 / (1 + np.exp(-odds)))], ["doc_id", "score"])
