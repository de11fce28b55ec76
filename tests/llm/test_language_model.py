"""Language model: exact unigram scores, counts read back from the filter, and held-out gain."""

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetline.llm import language_model as lm

SCHEMA = "doc_id long, text string, score string"
WEIGHTS = np.array([[0.1, 0.3, 0.6], [0.8, 0.1, 0.1]])


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "</s>"]


@pytest.fixture
def rows():
    # Made-up sentences, each used by many texts.
    random.seed(5)
    sentences = [" ".join(f"w{random.randrange(300)}" for _ in range(12)) for _ in range(40)]
    rows = [(k, "\n".join(random.choices(sentences, k=5)) + f" only{k} É") for k in range(300)]
    return [*rows, (301, None), (302, ""), (7, "Again W1"), (None, "w1 w2"), (303, "w1 " * 30_000)]


def test_base_score_is_exact(spark, rows, monkeypatch):
    # A small table of frequent words, so that others are joined.
    monkeypatch.setattr(lm, "MAX_FREQUENT_WORDS", 50)
    documents = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    out = lambda k: k is not None and zlib.crc32(str(k).encode()) % 10 == 0
    corpus = Counter(t for k, text in rows if not out(k) for t in tokens(text))
    total, kinds = sum(corpus.values()), len(corpus)
    learned = documents.where(~lm.held_out())
    bits = lm.build_filter(learned, total)
    got = lm.score_texts(documents, lm.count_words(learned), bits, lm.fit_weights(learned, total, bits)).collect()
    base = lambda own: sum(math.log10((corpus[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in own)
    want = Counter((k, out(k), len(own := tokens(t)), sum(corpus[x] > 0 for x in own), total, round(base(own), 4)) for k, t in rows)
    assert Counter((*r[:5], round(r.base_score, 4)) for r in got) == want
    held = [r for r in got if r.held_out and 20 < r.n_tokens < 1000]
    assert len(held) > 10 and sum(r.score for r in held) > 0.6 * sum(r.base_score for r in held)
    assert all(r.score <= 0 for r in got)


def test_counts_are_read_back(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    bits = lm.build_filter(documents, 100_000)
    pairs = Counter(p for _, t in rows for p in zip(tokens(t), tokens(t)[1:]))
    text = " ".join(f"{a} {b}" for a, b in list(pairs)[:2000] if "</s>" not in (a, b))
    _, _, own, first = next(lm._tokens(pa.array([text])))
    read = lm._counts(bits, lm._ngrams(own, first)[1])[1::2]
    real = np.array([pairs[p] for p in list(pairs)[:2000] if "</s>" not in p])
    near = (read == 0) & (real == 1) | (read > real / 2) & (read <= 1.5 * real)
    assert near[: len(real)].mean() > 0.97


def test_every_ngram_is_kept_in_parts_of_bounded_size(spark, monkeypatch):
    # Made-up words, each used once.
    monkeypatch.setattr(lm, "TOKENS_PER_RANGE", 3000)
    documents = spark.createDataFrame([(k, " ".join(f"w{k}x{i}" for i in range(100))) for k in range(100)], "doc_id long, text string")
    bits = lm.build_filter(documents, 10_100, max_bytes=10_000)
    assert len(bits.parts) > 2 and all(p.value.nbytes <= 10_000 for p in bits.parts)
    _, _, own, first = next(lm._tokens(pa.array([r.text for r in documents.collect()])))
    for grams in lm._ngrams(own, first):
        assert (lm._counts(bits, grams[grams != 0]) >= 1).all()
    monkeypatch.setattr(lm, "TOKENS_LOOKED_UP_AT_ONCE", 500)
    scores = [[r.score for r in lm.score_texts(documents, lm.count_words(documents), b, WEIGHTS).orderBy("doc_id").collect()] for b in (bits, lm.build_filter(documents, 10_100))]
    assert scores[0] == pytest.approx(scores[1])


def test_score_is_the_mixture_over_rounded_exact_counts(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    runs = [Counter(tuple(own[i : i + n]) for _, t in rows for own in [tokens(t)] for i in range(len(own) - n + 1)) for n in (1, 2, 3)]
    total = sum(runs[0].values())

    def count(own, end, n):
        c = runs[n - 1][tuple(own[end - n + 1 : end + 1])] if end >= n - 1 else 0
        return c if c < 2 else 1.5 * 2 ** int(math.log2(c))

    def plain(own):
        score = 0
        for i in range(len(own)):
            two, three = count(own, i, 2), count(own, i, 3)
            a = three / max(count(own, i - 1, 2), three, 1)
            b = two / max(count(own, i - 1, 1), two, 1)
            w = WEIGHTS[int(count(own, i - 1, 3) > 0)]
            score += math.log10(w[0] * a + w[1] * b + w[2] * min(1, (count(own, i, 1) + 0.1) / (total + 0.1)))
        return score

    scored = lm.score_texts(documents, lm.count_words(documents), lm.build_filter(documents, total), WEIGHTS)
    got = sorted((r.n_tokens, r.score) for r in scored.collect() if r.n_tokens < 1000)
    want = sorted((len(own), plain(own)) for _, t in rows if len(own := tokens(t)) < 1000)
    assert [n for n, _ in got] == [n for n, _ in want]
    # The filter takes some n-grams for more frequent than they are.
    assert sum(s for _, s in got) == pytest.approx(sum(s for _, s in want), rel=0.02)


def test_fitted_weights_trust_long_runs_where_texts_repeat(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    bits = lm.build_filter(documents, 50_000)
    weights = lm.fit_weights(documents, 50_000, bits)
    assert weights.sum(axis=1) == pytest.approx([1, 1])
    assert weights[1, 0] > weights[0, 0] and (weights > 0).all()


def test_weights_are_fitted_on_every_word(spark, monkeypatch):
    # Made-up words: more of them than a small part of the texts could hold.
    documents = spark.createDataFrame([(k, " ".join(f"w{k * i % 97}" for i in range(200))) for k in range(1500)], "doc_id long, text string")
    bits, seen, average = lm.build_filter(documents, 301_500), set(), np.average
    monkeypatch.setattr(lm.np, "average", lambda x, axis, weights: seen.add(weights.sum()) or average(x, axis=axis, weights=weights))
    weights = lm.fit_weights(documents, 301_500, bits)
    assert sum(seen) == 301_500
    scores = [[r.score for r in lm.score_texts(documents.withColumn("doc_id", F.lit(1).cast("long")), lm.count_words(documents), bits, w).orderBy("score").collect()] for w in (weights, None)]
    assert scores[0] == pytest.approx(scores[1])


def test_empty_table(spark):
    documents = spark.createDataFrame([], SCHEMA)
    bits = lm.build_filter(documents, 0)
    assert lm.score_texts(documents, lm.count_words(documents), bits, lm.fit_weights(documents, 0, bits)).count() == 0


def test_ngrams_are_looked_up_in_little_memory():
    class Part:
        value = np.full((4, 64), 0b10110111, np.uint8)

    bits = lm.Filter(10, 4, [Part(), Part(), Part()])
    grams = np.random.default_rng(1).integers(0, 1 << 64, 300_000, np.uint64)
    grams = np.concatenate([grams, grams, np.array([0, (1 << 64) - 1], np.uint64)])
    assert (np.diff(lm._range_bounds(np.sort(grams), 10)) == np.bincount(lm._range_of(grams, 10))).all()
    tracemalloc.start()
    level = lm._found_levels(bits, grams)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (level == lm._levels(Part.value, lm._range_of(grams, 10) % 4, grams.astype(np.uint32))).all()
    assert peak < 3.5 * grams.nbytes


def test_ngrams_are_packed_in_few_bytes():
    # Made-up n-grams: 20 ranges with some 10,000 each, whose steps have three bytes at most and mostly a count of 1.
    grams = np.random.default_rng(2).integers(0, 1 << 64, 200_000, np.uint64)
    packed = lm._packed(20, [grams, grams[:1000]])
    keys = [lm._keys(k) for k in packed.column("keys").to_pylist()]
    assert all((np.diff(k.astype(np.int64)) > 0).all() for k in keys)
    assert {(r, k) for r, own in zip(packed.column("range").to_pylist(), keys, strict=True) for k in own} == {*zip(lm._range_of(grams, 20), grams.astype(np.uint32), strict=True)}
    size = sum(pa.compress(x, codec="lz4_raw", asbytes=False).size for c in ("keys", "counts") for x in packed.column(c).to_pylist())
    assert size < 3.4 * len(grams)
