"""Scores of texts under an n-gram language model kept in a Bloom filter.

Counts of one to three words are quantised to powers of two, and the filter
holds each n-gram once per level up to its own. A count is read back by probing
level after level until one is missing. The filter grows with the corpus and
goes to every worker in parts of bounded size, each for a range of n-gram hashes.
A worker gathers the n-grams of many texts, then looks them up in one part after
the other, and holds one part at a time.

A word's probability mixes its shares after the last two words, after the last
one, and overall. There are two sets of weights, for places where the text has just
followed a known run of three words and for others. Both are fitted on all words
of the texts learned from, with each word's own occurrence taken out of the counts.
What the filter says of a place in a text is kept as one number, its code; few are
different, so the fit needs only how often each occurs.

A plain unigram score with exact counts is given beside it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.llm.tables import saved
from fleetline.llm.words import WHITE_SPACE, mix, split_words, text_chunks

ORDERS = (1, 2, 3)
#: Bounds on a part of the filter and on the table of frequent words, both sent to the workers.
MAX_FILTER_BYTES = 4 << 20
MAX_FREQUENT_WORDS = 1 << 18
BITS_PER_ENTRY = 10
PROBES = 4
MAX_LEVELS = 40
#: Text that is split into words at once; splitting takes some fifty times as much memory.
BYTES_AT_ONCE = 1 << 19
TOKENS_PER_RANGE = 1_000_000
TOKENS_AT_ONCE = 500_000
TOKENS_LOOKED_UP_AT_ONCE = 1_000_000

FIT_STEPS = 40
SMOOTHING = 0.1

_END = np.uint64(0x1B873593CC9E2D51)


class Filter(NamedTuple):
    """Bits in one row for each range of n-gram hashes; a part holds the rows of ``per_part`` ranges."""

    ranges: int
    per_part: int
    parts: list[Broadcast]


def held_out() -> Column:
    """True for documents that are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))


def count_words(texts: DataFrame) -> DataFrame:
    """Exact count of every token: word (its hash) and n. Each text ends with one end token."""
    return texts.select("text").mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_filter(texts: DataFrame, n_tokens: int, max_bytes: int = MAX_FILTER_BYTES) -> Filter:
    """The filter of all n-grams, in parts of at most ``max_bytes`` or one range.

    Workers send their n-grams by range in packed form; each range is counted
    and turned into bits where it is gathered.
    """
    ranges = -(-max(1, len(ORDERS) * n_tokens) // TOKENS_PER_RANGE)
    packed = texts.select("text").mapInArrow(partial(_packed_ngrams, ranges), "range int, keys binary, counts binary")
    levels = saved(packed.groupBy("range").applyInPandas(_range_levels, "range int, entries long, keys array<binary>"), "ngram-levels")
    entries = levels.agg(F.coalesce(F.sum("entries"), F.lit(0))).first()[0]
    row_bytes = max(64, BITS_PER_ENTRY * entries // 8 // ranges + 1)
    per_part = max(1, max_bytes // row_bytes)
    rows = levels.mapInArrow(partial(_range_bits, row_bytes), "range int, bits binary")
    rows = saved(rows.withColumn("part", F.floor(F.col("range") / per_part).cast("int")), "ngram-bits", "part")
    parts = []
    for start in range(0, ranges, per_part):
        part = np.zeros((min(per_part, ranges - start), row_bytes), np.uint8)
        for row in rows.where(F.col("part") == start // per_part).collect():
            part[row["range"] - start] = np.frombuffer(row["bits"], np.uint8)
        parts.append(texts.sparkSession.sparkContext.broadcast(part))
    return Filter(ranges, per_part, parts)


def fit_weights(texts: DataFrame, n_tokens: int, bits: Filter) -> np.ndarray:
    """The mixture's weights that make the texts learned from likeliest; all their words count.

    Rows of the result are for places that follow no known run of three words,
    and for those that do. Each word's own occurrence is first taken out of the
    counts, so that the words look new to the model.
    """
    return _fitted(texts.select("text").mapInArrow(partial(_codes_of_texts, bits), "codes array<int>"), n_tokens)


def _fitted(places: DataFrame, n_tokens: int) -> np.ndarray:
    """The weights for the places of all given texts."""
    seen = places.select("codes").mapInArrow(_code_counts, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow().sort_by("code")
    times = seen.column("n").to_numpy().astype(float)
    shares, follows = _shares(seen.column("code").to_numpy(), n_tokens, own=1)
    weights = np.full((2, len(ORDERS)), 1 / len(ORDERS))
    for own in (0, 1):
        some = follows == own
        for _ in range(FIT_STEPS if some.any() else 0):
            part = shares[some] * weights[own]
            weights[own] = np.average(part / part.sum(axis=1, keepdims=True), axis=0, weights=times[some])
    # No word may become impossible, whatever the texts hold.
    return 0.999 * weights + 0.001 / len(ORDERS)


def score_texts(documents: DataFrame, words: DataFrame, bits: Filter, weights: np.ndarray | None = None) -> DataFrame:
    """Scores of documents from the token counts, the filter and the mixture's weights.

    Without ``weights`` they are fitted on those of the documents that aren't held out.

    doc_id, n_tokens, n_known (tokens with a count), train_tokens, base_score
    and score, both log10 probabilities. The base score takes exact counts: those of
    frequent words are looked up in the workers, those of others by a join; the score
    takes all counts from the filter. NULL counts as an empty
    text, which has its end token only. Repeated documents each get a row.
    """
    by_count = words.groupBy("n").agg(F.count("*").alias("kinds")).toArrow().sort_by([("n", "descending")])
    n, of_n = by_count.column("n").to_numpy(), by_count.column("kinds").to_numpy()
    total, kinds = int((n * of_n).sum()), int(of_n.sum())
    frequent = int(n[np.cumsum(of_n) <= MAX_FREQUENT_WORDS].min(initial=1 << 62))
    table = words.where(F.col("n") >= frequent).toArrow().sort_by("word")
    known = {"words": table.column("word").to_numpy(), "counts": table.column("n").to_numpy(), "total": total, "kinds": kinds}
    known = documents.sparkSession.sparkContext.broadcast(known)
    scored = documents.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(
        partial(_places, known, bits), "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, others array<long>, codes array<int>"
    )
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    if weights is None:
        weights = _fitted(scored.where("not held_out"), total)
    share = F.log10((F.coalesce("n", F.lit(0)) + SMOOTHING) / (total + SMOOTHING * (kinds + 1)))
    others = scored.select("row", F.explode("others").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    others = others.join(words.where(F.col("n") < frequent), "word", "left").groupBy("row")
    others = others.agg(F.sum(F.col("times") * share).alias("more_score"), F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"))
    kept = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, row long"
    scored = scored.drop("others").mapInArrow(partial(_scores, total, weights), f"{kept}, score double")
    return scored.join(others, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_score", F.lit(0.0))).alias("base_score"),
        "score",
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the documents table by a model of the documents that aren't held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    corpus = documents.where(~held_out())
    words = saved(count_words(corpus), "word-counts")
    n_tokens = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    bits = build_filter(corpus, n_tokens)
    return score_texts(documents, words, bits)


def _tokens(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First and last row, tokens of all texts with their ends, and each text's first token."""
    for chunk in text_chunks(texts, BYTES_AT_ONCE):
        words = split_words(chunk, WHITE_SPACE, lower=True)
        yield chunk.first, chunk.stop, np.insert(words.hashes, words.first[1:], _END), words.first + np.arange(len(words.first))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = [t for _, _, t, _ in _tokens(batch.column("text"))]
        words, counts = np.unique(np.concatenate(tokens), return_counts=True) if tokens else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts, pa.int64())], ["word", "n"])


def _ngrams(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row for each order: the hash of the tokens that end at each token, 0 where the text has fewer.

    The lowest bit marks single tokens.
    """
    place = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
    grams = np.zeros((len(ORDERS), len(tokens)), np.uint64)
    grams[0] = mix(tokens + np.uint64(1)) | np.uint64(1)
    for k, order in enumerate(ORDERS[1:], 1):
        grams[k, 1:] = mix(grams[k - 1, :-1] * np.uint64(0x9FB21C651E98DF25) + tokens[1:]) & ~np.uint64(1)
        grams[k, place < order - 1] = 0
    return grams


def _packed_ngrams(ranges: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams and their counts by range: the low 32 bits of each, sorted; single words are marked by the lowest bit."""
    waiting, size = [], 0
    for batch in batches:
        for _, _, tokens, first in _tokens(batch.column("text")):
            grams = _ngrams(tokens, first)
            waiting.append(grams[grams != 0])
            size += len(tokens)
            if size >= TOKENS_AT_ONCE:
                yield _packed(ranges, waiting)
                waiting, size = [], 0
    if waiting:
        yield _packed(ranges, waiting)


def _different(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values and the place of each value among them.

    Places take the lowest bits while sorting, which is faster and smaller than to sort
    places by value. Values of 64 bits that differ only there come in any order, and maybe more than once.
    """
    lowest = np.uint64((1 << len(values).bit_length()) - 1)
    order = values.astype(np.uint64) << np.uint64(64 - 8 * values.itemsize)
    order &= ~lowest
    order |= np.arange(len(values), dtype=np.uint32)
    order.sort()
    order &= lowest
    order = order.astype(np.uint32)
    ordered = values.take(order)
    first = np.ones(len(values), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=first[1:])
    different = ordered[first]
    del ordered
    place = np.empty(len(values), np.uint32)
    place[order] = np.cumsum(first, dtype=np.uint32) - np.uint32(1)
    return different, place


def _range_bounds(grams: np.ndarray, ranges: int) -> np.ndarray:
    """Where each range begins in sorted n-grams, and the end of the last."""
    least = [-(-(k << 32) // ranges) << 32 for k in range(ranges)]
    return np.append(np.searchsorted(grams, np.array(least, np.uint64)), len(grams))


def _range_of(grams: np.ndarray, ranges: int) -> np.ndarray:
    return ((grams >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _packed(ranges: int, waiting: list[np.ndarray]) -> pa.RecordBatch:
    grams = np.concatenate(waiting)
    grams, counts = np.unique(_range_of(grams, ranges).view(np.uint64) << np.uint64(32) | grams & np.uint64(0xFFFFFFFF), return_counts=True)
    bounds = np.searchsorted(grams, np.arange(ranges + 1, dtype=np.uint64) << np.uint64(32))
    keys, counts = grams.astype(np.uint32), counts.astype(np.uint32)
    parts = [(k, _steps(keys[a:b]), _by_byte(counts[a:b])) for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if b > a]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*parts, strict=True), (pa.int32(), pa.binary(), pa.binary()), strict=True)], ["range", "keys", "counts"])


def _by_byte(numbers: np.ndarray) -> bytes:
    """All lowest bytes first, so that the many zeros of small numbers lie together."""
    return numbers.view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_bytes(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()


def _steps(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps between them."""
    return _by_byte(np.diff(keys, prepend=np.uint32(0)))


def _keys(steps: bytes) -> np.ndarray:
    return np.cumsum(_from_bytes(steps), dtype=np.uint32)


def _range_levels(rows: pd.DataFrame) -> pd.DataFrame:
    """One row with the n-grams of a range by level, the power of two in their count, and the entries that they need in the filter."""
    both = np.concatenate([_keys(k).astype(np.uint64) << np.uint64(32) | _from_bytes(n) for k, n in zip(rows["keys"], rows["counts"], strict=True)])
    both.sort()
    keys = (both >> np.uint64(32)).astype(np.uint32)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    keys = keys[first]
    levels = np.floor(np.log2(np.add.reduceat((both & np.uint64(0xFFFFFFFF)).view(np.int64), first))).astype(np.int64)
    by_level = [_steps(keys[levels == level]) for level in range(int(levels.max()) + 1)]
    return pd.DataFrame({"range": rows["range"].iloc[:1], "entries": [int(levels.sum()) + len(levels)], "keys": [by_level]})


def _bit_places(keys: np.ndarray, level: int | np.ndarray, probe: int, row_bits: int) -> np.ndarray:
    """Place of a probe in the range's bits for an n-gram at a level."""
    x = mix((keys.astype(np.uint64) << np.uint64(16)) + np.uint64(level * 8 + probe))
    return ((x >> np.uint64(32)) * np.uint64(row_bits) >> np.uint64(32)).astype(np.int64)


def _range_bits(row_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for own, by_level in zip(batch.column("range"), batch.column("keys"), strict=True):
            bits = np.zeros(row_bytes * 8, bool)
            for top, keys in enumerate(by_level.as_py()):
                keys = _keys(keys)
                for level in range(top + 1):
                    for probe in range(PROBES):
                        bits[_bit_places(keys, level, probe, len(bits))] = True
            yield pa.RecordBatch.from_arrays([pa.array([own.as_py()], pa.int32()), pa.array([np.packbits(bits, bitorder="little").tobytes()])], ["range", "bits"])


def _counts(bits: Filter, grams: np.ndarray) -> np.ndarray:
    """Approximate count of each n-gram."""
    return _middles(_found_levels(bits, grams))


def _middles(level: np.ndarray) -> np.ndarray:
    """The middle of each level, but 1 for level 0, and 0 for none, which is -1."""
    middles = np.append(1.5 * 2.0 ** np.arange(MAX_LEVELS), 0.0)
    middles[0] = 1.0
    return middles[level]


def _found_levels(bits: Filter, grams: np.ndarray) -> np.ndarray:
    """Level of each n-gram in the filter, -1 if it isn't there."""
    # Texts repeat their n-grams, and different ones are in the order of the parts.
    different, place = _different(grams)
    level = np.full(len(different), -1, np.int8)
    bounds = _range_bounds(different, bits.ranges)
    bounds = bounds[np.minimum(np.arange(len(bits.parts) + 1) * bits.per_part, bits.ranges)]
    for k, part in enumerate(bits.parts):
        own = slice(bounds[k], bounds[k + 1])
        if bounds[k] < bounds[k + 1]:
            level[own] = _levels(part.value, _range_of(different[own], bits.ranges) - k * bits.per_part, different[own].astype(np.uint32))
        if len(bits.parts) > 1 and "_path" in vars(part):
            # Only one part is held in memory at a time; it is read again from the worker's disk.
            vars(part).pop("_value", None)
    return level.take(place)


def _levels(bits: np.ndarray, rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Level of each n-gram, by probing level after level until a bit is missing; -1 if it has none."""
    level, left = np.full(len(keys), -1, np.int8), np.arange(len(keys))
    row_bits, bits = bits.shape[1] * 8, bits.ravel()
    start = rows * row_bits
    for step in range(MAX_LEVELS):
        for probe in range(PROBES):
            place = _bit_places(keys, step, probe, row_bits) + start
            found = np.flatnonzero(bits.take(place >> 3) >> (place & 7).astype(np.uint8) & 1)
            left, keys, start = left.take(found), keys.take(found), start.take(found)
        if not len(left):
            break
        level[left] = step
    return level


def _codes(bits: Filter, tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What the filter says of each token's place, in one number.

    From the lowest bits on, six for each: the levels, plus 1, of the token, of the last two
    and three tokens, of the token before and of the two before. Then how often
    the three tokens before were seen: 0, 1, or 2 for more.
    """
    grams = _ngrams(tokens, first)
    levels = _found_levels(bits, grams.ravel()).reshape(grams.shape) + np.int8(1)
    levels[grams == 0] = 0
    del grams
    one, two, three = levels
    before = lambda x: np.concatenate([np.zeros(1, x.dtype), x[:-1]])
    runs = np.minimum(before(three), 2)
    runs[first[:-1]] = 0
    codes = np.zeros(len(tokens), np.int64)
    # Counts before the token matter only where it was seen after them.
    for part in (runs, before(two) * (three > 0), before(one) * (two > 0), three, two, one):
        codes = codes << 6 | part
    return codes


def _shares(codes: np.ndarray, total: int, own: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Shares at each place after two tokens, after one and overall, and whether it follows a known run of three.

    ``own`` occurrences of every n-gram are taken out of the counts first.
    """
    one, two, three, before_one, before_two = (np.maximum(_middles((codes >> 6 * k & 63) - 1) - own, 0) for k in range(5))
    after_one = two / np.maximum(np.maximum(before_one, two), 1)
    after_two = three / np.maximum(np.maximum(before_two, three), 1)
    return np.stack([after_two, after_one, np.minimum((one + SMOOTHING) / (total + SMOOTHING), 1.0)], axis=1), codes >> 30 > own


def _code_lists(codes: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """The codes of each text, which have 32 bits, as integers of that size."""
    return _lists(codes.astype(np.uint32).view(np.int32), first)


def _lists(values: np.ndarray, first: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values))


def _codes_of_texts(bits: Filter, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, tokens, first in _many_texts(batch.append_column("row", pa.nulls(batch.num_rows)) for batch in batches):
        yield pa.RecordBatch.from_arrays([_code_lists(_codes(bits, tokens, first), first)], ["codes"])


def _code_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each code occurs in a batch."""
    for batch in batches:
        codes, n = np.unique(batch.column("codes").flatten().to_numpy().view(np.uint32), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(codes, pa.int64()), pa.array(n, pa.int64())], ["code", "n"])


def _many_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Rows without their text, with the tokens of all their texts and each text's first token; many texts at a time."""
    rows, tokens, first, size = [], [], [np.zeros(1, np.int64)], 0
    for batch in batches:
        others = batch.drop_columns(["text"])
        for start, stop, own, own_first in _tokens(batch.column("text")):
            rows.append(others.slice(start, stop - start))
            tokens.append(own)
            first.append(own_first[1:] + size)
            size += len(own)
            if size >= TOKENS_LOOKED_UP_AT_ONCE:
                many = pa.Table.from_batches(rows), np.concatenate(tokens), np.concatenate(first)
                rows, tokens, first, size = [], [], [np.zeros(1, np.int64)], 0
                yield many
    if rows:
        yield pa.Table.from_batches(rows), np.concatenate(tokens), np.concatenate(first)


def _places(shared: Broadcast, bits: Filter, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The base score over frequent words, the other words, and the codes of each text."""
    known = shared.value
    scale = known["total"] + SMOOTHING * (known["kinds"] + 1)
    for rows, tokens, first in _many_texts(batches):
        words, place = _different(tokens)
        words = words.view(np.int64)
        at = np.minimum(np.searchsorted(known["words"], words), max(0, len(known["words"]) - 1))
        found = known["words"][at] == words if len(known["words"]) else np.zeros(len(words), bool)
        exact = known["counts"][at] if len(known["words"]) else np.zeros(len(words))
        base, found = np.where(found, np.log10((exact + SMOOTHING) / scale), 0.0)[place], found[place]
        sums = lambda x: np.add.reduceat(x, first[:-1])
        columns = {"n_tokens": np.diff(first), "n_known": sums(found.astype(np.int64)), "base_score": sums(base)}
        columns["others"] = _lists(tokens.view(np.int64)[~found], np.concatenate([[0], np.cumsum(~found)])[first])
        del words, place, at, exact, base, found
        columns["codes"] = _code_lists(_codes(bits, tokens, first), first)
        for name, values in columns.items():
            rows = rows.append_column(name, pa.array(values) if isinstance(values, np.ndarray) else values)
        yield from rows.combine_chunks().to_batches()


def _scores(total: int, weights: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's log10 probability in place of its codes, of which every text has some."""
    for batch in batches:
        if batch.num_rows:
            codes = batch.column("codes")
            different, place = _different(codes.flatten().to_numpy().view(np.uint32))
            shares, follows = _shares(different.astype(np.int64), total)
            chance = np.log10((shares * weights[follows.astype(int)]).sum(axis=1))[place]
            first = np.concatenate([[0], np.cumsum(codes.value_lengths().to_numpy())[:-1]])
            yield batch.drop_columns(["codes"]).append_column("score", pa.array(np.minimum(np.add.reduceat(chance, first), 0.0)))
