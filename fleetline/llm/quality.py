"""Quality rules for documents, tightened for hosts whose documents often fail.

Each document gets counts that rules are set on. A host's failure rate is the
share of its documents that fail any style rule, shrunk towards the rate usual
among hosts by a beta prior fitted to all hosts, so that a host with few
documents is not judged by chance. In hosts with a high rate, documents that
fail a style rule go; elsewhere only those that fail a base rule do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.llm.tables import saved
from fleetline.llm.words import WHITE_SPACE, covered, split_words, text_chunks, windows

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
MAX_HOST_RATE = 0.5

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_SPACES = " \t\x0b\x0c\r"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, source and the counts that rules use.

    n_words: words between white space; word_chars: their code points;
    n_symbols: characters of ``#*$%&|<>``; n_dup_lines: lines with a word that
    equal an earlier line; n_repeat_words: words in runs of eight that occur
    more than once, the first one included. A NULL or empty text has 0 in all.
    """
    schema = "doc_id long, source string, " + ", ".join(f"{c} long" for c in _COUNTS)
    return documents.select("doc_id", "source", "text").mapInArrow(_count_batches, schema)


def style_failure() -> Column:
    """True for a document whose symbols, line repeats or word lengths are unusual for prose."""
    mean = F.try_divide("word_chars", "n_words")
    return F.coalesce((F.col("n_symbols") > 0.1 * F.col("n_words")) | (F.col("n_dup_lines") > 0) | ~mean.between(3, 12), F.lit(False))


def host_rates(counts: DataFrame) -> DataFrame:
    """Per source: documents, style failures and the failure rate shrunk by the prior of all sources.

    The prior's mean and strength come from the mean and the spread of the
    sources' own rates (method of moments). Documents without a source count
    as one source, named by the empty string.
    """
    hosts = counts.groupBy(F.coalesce("source", F.lit("")).alias("host")).agg(
        F.count("*").alias("n_docs"), F.count_if(style_failure()).alias("n_failed")
    )
    rate = F.col("n_failed") / F.col("n_docs")
    mean, variance = hosts.agg(F.coalesce(F.avg(rate), F.lit(0.0)), F.coalesce(F.var_pop(rate), F.lit(0.0))).first()
    strength = max(1.0, mean * (1 - mean) / max(variance, 1e-6) - 1)
    return hosts.withColumn("failure_rate", (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength))


def judge(counts: DataFrame, max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Add base_failed, host_rate and kept to the rows of ``text_counts``."""
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rates = host_rates(counts).select("host", F.col("failure_rate").alias("host_rate"))
    return (
        counts.withColumn("base_failed", base_failed)
        .join(rates, F.coalesce("source", F.lit("")) == F.col("host"), "left")
        .withColumn("kept", ~F.col("base_failed") & ~((F.col("host_rate") > max_host_rate) & style_failure()))
        .drop("host")
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every document of the documents table."""
    counts = saved(text_counts(spark.read.parquet(f"{data_dir}/documents.parquet")), "text-counts")
    return judge(counts).select("doc_id", *_COUNTS, "base_failed", "kept", "source", "host_rate")


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        for chunk in text_chunks(texts):
            words = split_words(chunk, WHITE_SPACE, lower=False)
            in_words = ~WHITE_SPACE[chunk.data] & ((chunk.data & 0xC0) != 0x80)
            rows = [np.diff(words.first), _per_text(in_words, chunk.offsets), _per_text(_SYMBOLS[chunk.data], chunk.offsets)]
            rows.append([_repeated_lines(t.as_py()) for t in texts[chunk.first : chunk.stop]])
            rows.append([_repeated_words(words.hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:], strict=True)])
            part = batch.slice(chunk.first, chunk.stop - chunk.first)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("source"), *(pa.array(x, pa.int64()) for x in rows)], ["doc_id", "source", *_COUNTS]
            )


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def _repeated_lines(text: str | None) -> int:
    lines = [x for x in (text or "").split("\n") if x.strip(_SPACES)]
    return len(lines) - len(set(lines))


def _repeated_words(hashes: np.ndarray) -> int:
    runs = windows(hashes, WINDOW_WORDS)
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(runs, twice))
    return covered(starts, starts + WINDOW_WORDS, len(hashes))
