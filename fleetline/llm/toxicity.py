"""Toxicity of texts by a weighted lexicon.

Texts are folded first: letters of other scripts that look like Latin ones, and
digits or signs written for letters, become those letters. Lexicon entries are
words and word beginnings, each with a weight; an Aho-Corasick automaton finds
all of them in one pass over a text. Entries inside an exception phrase don't
count. The score is a logistic function of the summed weight and of the weight
per hundred words.

Entries, weights and the logistic function are learned from labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.llm.words import WHITE_SPACE, split_words, text_chunks, windows

#: Bounds on the labelled texts that are learned from, and on the lexicon.
SAMPLE_TEXTS = 20_000
LEXICON_ENTRIES = 2_000
#: Entries need this log-likelihood ratio between toxic and other texts, and this share of toxic ones.
MIN_EVIDENCE = 22.0
MIN_TOXIC_SHARE = 0.8
THRESHOLD = 0.7
STEMS = range(4, 11)

#: Cyrillic and Greek letters, digits and signs, and the Latin letters they stand for.
LOOKALIKES = str.maketrans("авекмнорстухіјѕԁ" "αεικνορτυχ" "013457@$", "abekmhopctyxijsd" "aeikvoptux" "oieastas")

#: Phrases in which a lexicon word insults nobody.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "sore loser")

_NOT_WORD = re.compile(r"[\W_]+")


class Lexicon(NamedTuple):
    """Weighted entries (a closing space marks whole words), exception phrases, and the logistic coefficients."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    coefficients: tuple[float, float, float]


def folded(text: str | None) -> str:
    """Folded words of a text with one space before, between and after them."""
    return f" {_NOT_WORD.sub(' ', (text or '').lower().translate(LOOKALIKES)).strip()} "


def learn(labelled: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS, sample_texts: int = SAMPLE_TEXTS) -> Lexicon:
    """Learn a lexicon from rows of (doc_id, text, toxic), at most about ``sample_texts`` of them, taken by a hash of doc_id.

    Texts that share the smallest of their five-word runs count once, so that a
    group of copies doesn't pass for evidence. Rows without a label are left out.
    """
    labelled = labelled.where("toxic is not null")
    share = min(1.0, sample_texts / max(1, labelled.count()))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = sample.select("text", "toxic").mapInArrow(_with_run, "text string, toxic int, run long").dropDuplicates(["toxic", "run"])
    sample = sample.select("text", "toxic").persist()
    try:
        n_toxic, n_all = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
        uses = sample.mapInArrow(_term_uses, "term string, toxic long, other long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        weights = _choose(uses, n_toxic, n_all - n_toxic)
        lexicon = Lexicon(weights, exceptions, (0.0, 0.0, 0.0))
        marks = sample.select(F.lit(None).cast("long").alias("doc_id"), "text", "toxic").mapInArrow(partial(_marks, lexicon), "toxic int, weight double, density double")
        return lexicon._replace(coefficients=_logistic(marks.toPandas().to_numpy(float)))
    finally:
        sample.unpersist()


def score(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Per document: doc_id and score from 0 to 1, higher where a text is likelier toxic. NULL counts as an empty text."""
    return documents.select("doc_id", "text").mapInArrow(partial(_scores, lexicon), "doc_id long, score double")


def held_out():
    """True for documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def learned_lexicon(documents: DataFrame, labels: DataFrame) -> Lexicon:
    """Lexicon from the labelled documents that aren't held out."""
    labels = labels.where(~held_out()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    return learn(documents.select("doc_id", "text").join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document, with a verdict at the production threshold."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    scores = score(documents, learned_lexicon(documents, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def remove_toxic(documents: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD) -> DataFrame:
    """Documents that score under the threshold, with their columns."""
    return documents.mapInArrow(partial(_under, lexicon, threshold), documents.schema)


def _with_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch.column("text")):
            words = split_words(chunk, WHITE_SPACE, lower=True)
            spans = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
            runs = [int(windows(s, min(5, len(s))).min().view(np.int64)) if len(s) else 0 for s in spans]
            part = batch.slice(chunk.first, chunk.stop - chunk.first)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(runs, pa.int64())], ["text", "toxic", "run"])


def _term_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and other texts of a batch with each word and word beginning."""
    for batch in batches:
        uses = Counter(), Counter()
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
            words = set(folded(text.as_py()).split())
            uses[not toxic].update({f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEMS if len(w) >= n})
        terms = list(uses[0] | uses[1])
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array([u[t] for t in terms], pa.int64()) for u in uses)], ["term", "toxic", "other"])


def _choose(uses: DataFrame, n_toxic: int, n_other: int) -> dict[str, float]:
    """Entries by evidence; of entries where one begins the other, only the first."""
    if not n_toxic or not n_other:
        return {}
    n = F.col("toxic") + F.col("other")
    bits = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    share = n_toxic / (n_toxic + n_other)
    evidence = 2 * (bits(F.col("toxic"), n * share) + bits(F.col("other"), n * (1 - share)))
    found = uses.withColumn("evidence", evidence).where((F.col("evidence") >= MIN_EVIDENCE) & (F.col("toxic") / n >= MIN_TOXIC_SHARE))
    weights: dict[str, float] = {}
    for term, toxic, other, _ in found.orderBy(F.desc("evidence"), F.length("term"), "term").limit(LEXICON_ENTRIES).collect():
        if not any(term.startswith(x.rstrip()) or x.startswith(term) for x in weights):
            weights[term] = float(np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((other + 0.5) / (n_other + 1)))
    return weights


def _logistic(marks: np.ndarray) -> tuple[float, float, float]:
    """Coefficients of 1, weight and density for label 1, by Newton steps with a small penalty."""
    x, labels = np.column_stack([np.ones(len(marks)), marks[:, 1:]]), marks[:, 0]
    at = np.zeros(3)
    for _ in range(30 if len(marks) else 0):
        chance = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + np.diag([1e-3, 1e-1, 1e-1])
        at = at + np.linalg.solve(bend, x.T @ (labels - chance) - np.array([1e-3, 1e-1, 1e-1]) * at)
    return tuple(at.tolist())


def _automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in lexicon.weights.items():
        found.add_word(term, (len(term), weight))
    for phrase in lexicon.exceptions:
        found.add_word(folded(phrase), (len(folded(phrase)), None))
    found.make_automaton()
    return found


def _features(automaton: ahocorasick.Automaton, text: str | None) -> tuple[float, float]:
    """Log of a text's summed weight, and of its weight per hundred words."""
    text = folded(text)
    hits, free = [], []
    for end, (length, weight) in automaton.iter(text) if len(automaton) else ():
        (free if weight is None else hits).append((end - length + 1, end, weight))
    # An exception phrase frees the entries that start in it.
    total = sum(w for start, _, w in hits if not any(a <= start < b for a, b, _ in free))
    return float(np.log1p(total)), float(np.log1p(100 * total / max(1, text.count(" ") - 1)))


def _chances(lexicon: Lexicon, automaton: ahocorasick.Automaton, texts: pa.Array) -> np.ndarray:
    base, weight, density = lexicon.coefficients
    total = np.array([base + weight * a + density * b for a, b in (_features(automaton, t.as_py()) for t in texts)], float)
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _marks(lexicon: Lexicon, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = _automaton(lexicon)
    for batch in batches:
        rows = np.array([_features(automaton, t.as_py()) for t in batch.column("text")], float).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(rows[:, 0]), pa.array(rows[:, 1])], ["toxic", "weight", "density"])


def _scores(lexicon: Lexicon, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = _automaton(lexicon)
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_chances(lexicon, automaton, batch.column("text")))], ["doc_id", "score"])


def _under(lexicon: Lexicon, threshold: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = _automaton(lexicon)
    for batch in batches:
        yield batch.filter(pa.array(_chances(lexicon, automaton, batch.column("text")) < threshold))
