"""The quality classifier on made-up texts: accuracy on held-out ones, and scores against plain averages."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetline.llm.quality_classifier import Model, _text_features, held_out, learn, score

SCHEMA = "doc_id long, text string, label int, score string"


def sentence(rng, n):
    return " ".join("".join(rng.choice("aeiou" if k % 2 else "bdklmnrst") for k in range(rng.randint(2, 9))) for _ in range(n))


def sample(n=600):
    """Texts and labels: prose is good; shouting, words with signs and one word said again and again are not."""
    rng = random.Random(5)
    rows = []
    for k in range(n):
        text = sentence(rng, rng.randint(5, 80))
        bad = (None, None, text.upper(), text.replace(" ", "$$ "), (text.split()[0] + " ") * 40)[k % 5]
        rows.append((k, bad or text, int(bad is None), "clash"))
    return rows


def test_accuracy_on_held_out_texts(spark):
    docs = spark.createDataFrame(sample(), SCHEMA)
    labels = docs.select("doc_id", F.col("label").alias("quality"), F.lit("clash").alias("text"))
    model = learn(docs, labels.where(~held_out()))
    rows = score(docs.where(held_out()), model).join(docs.select("doc_id", "label"), "doc_id").collect()
    assert len(rows) > 80 and sum((r.score > 0.5) == r.label for r in rows) >= 0.97 * len(rows)
    again = learn(docs.repartition(5), labels.where(~held_out()))
    assert np.array_equal(again.buckets, model.buckets)


def test_score_is_the_average_of_all_features(spark):
    texts = [None, "", " \n", "a", "one two two", "Ünï ünï #x", "word " * 30_000 + "end", "x" * 100_000, "one two two"]
    model = Model(np.random.default_rng(1).normal(size=1 << 17).astype(np.float32) * 9, 0.25)
    docs = spark.createDataFrame([(k, t, 1, None) for k, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.score for r in score(docs, model).collect()}
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array([1] * len(texts), pa.int32()), pa.array(texts)], ["doc_id", "label", "text"])
    for part in _text_features([batch]):
        for r in part.to_pylist():
            buckets, counts = np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["counts"], np.float32).astype(float)
            mean = (model.buckets[buckets] * counts).sum() / max(1, counts.sum())
            assert got[r["doc_id"]] == pytest.approx(1 / (1 + math.exp(-0.25 - mean)), abs=1e-6)
            # A word of n bytes has one feature for itself and n, n - 1 and n - 2 runs of characters with its marks.
            words = (texts[r["doc_id"]] or "").encode().split()
            assert counts.sum() == sum(1 + sum(max(0, len(w) + 3 - n) for n in (3, 4, 5)) for w in words) + max(0, len(words) - 1)
    assert len(got) == len(texts) and got[0] == got[1] == got[2]


def test_tables_without_both_labels(spark):
    docs = spark.createDataFrame(sample(20) + [(3, "again", 1, None), (None, "nameless", 1, None)], SCHEMA)
    none = docs.select("doc_id", F.col("label").alias("quality")).where("false")
    assert {r.score for r in score(docs, learn(docs, none)).collect()} == {0.5}
    good = docs.select("doc_id", F.lit(1).alias("quality"))
    assert min(r.score for r in score(docs, learn(docs, good)).collect()) > 0.9
    assert score(docs.where("false"), learn(docs.where("false"), good)).count() == 0
