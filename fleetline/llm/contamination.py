"""Documents that hold passages of a benchmark.

A benchmark item is cut into windows of ten consecutive words; a shorter item
is one window. A document is contaminated where a window stands in it whole.

The search is a prefix-filtered join. Words are ordered by how often the
documents use them, and a window that must be contained whole needs only its
rarest word as prefix. Where a document has that word, the word's place in the
window fixes where the window would start; starts that leave the document are
dropped, and the rest are compared word by word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.llm.words import NOT_ALPHANUMERIC, covered, split_words, text_chunks

WINDOW_WORDS = 10
#: Items indexed and sent to the workers at a time; more are searched in further passes.
ITEMS_PER_PASS = 50_000

_FOUND = np.dtype([("start", "<i8"), ("stop", "<i8"), ("item", "<i8")])


def find_items(documents: DataFrame, benchmark: DataFrame, items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside any found window), n_items, items_sha256, contaminated.

    Words are runs of letters and digits, A-Z taken as a-z. items_sha256 is the
    digest of the found item ids, sorted as text and joined by commas. NULL or
    empty texts have no words and no hits; items without an id or words are
    left out. Repeated documents each get a row.
    """
    rows = documents.select("doc_id", "text", F.lit(None).cast("long").alias("n_words"), F.lit(b"").alias("found"))
    search = partial(_find, list(_indexes(documents, benchmark, items_per_pass)))
    return rows.mapInArrow(search, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search every document for every item of the benchmark table."""
    return find_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without any benchmark window, with their columns; a doc_id goes if any row under it is contaminated."""
    hits = find_items(documents, benchmark).where("contaminated").select(F.col("doc_id").alias("_hit")).distinct()
    return documents.join(hits, documents.doc_id.eqNullSafe(hits._hit), "left_anti")


def _indexes(documents: DataFrame, benchmark: DataFrame, items_per_pass: int) -> Iterator[Broadcast]:
    """Windows of the items in passes of bounded size, each keyed by its rarest word."""
    context = documents.sparkSession.sparkContext
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    passes = max(1, -(-items.count() // items_per_pass))
    for k in range(passes):
        table = items.where(F.pmod(F.hash("item_id"), F.lit(passes)) == k).toArrow().combine_chunks()
        spans = [(a, b) for a, b in _item_words(table)]
        known = context.broadcast(np.unique(np.concatenate([np.zeros(0, np.uint64), *(w for _, w in spans)])))
        use = documents.select("text").mapInArrow(partial(_count_known, known), "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
        counts = np.zeros(len(known.value), np.int64)
        for word, n in use.toPandas().itertuples(index=False):
            counts[word] = n
        yield context.broadcast(_window_index(spans, known.value, counts))


def _item_words(table: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    for batch in table.to_batches():
        for chunk in text_chunks(batch.column("text")):
            words = split_words(chunk, NOT_ALPHANUMERIC, lower=True)
            for k in range(chunk.stop - chunk.first):
                yield batch.column("item_id")[chunk.first + k].as_py(), words.hashes[words.first[k] : words.first[k + 1]]


def _window_index(spans: list[tuple[int, np.ndarray]], known: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Windows sorted by their rarest word: the word, its place in the window, item, length and all words."""
    keys, places, items, lengths, words = [], [], [], [], []
    for item, hashes in spans:
        size = min(WINDOW_WORDS, len(hashes))
        rarity = counts[np.searchsorted(known, hashes)]
        for start in range(len(hashes) - size + 1 if size else 0):
            place = int(np.argmin(rarity[start : start + size]))
            keys.append(hashes[start + place])
            places.append(place)
            items.append(item)
            lengths.append(size)
            words.append(np.pad(hashes[start : start + size], (0, WINDOW_WORDS - size)))
    order = np.argsort(np.array(keys, np.uint64), kind="stable")
    columns = {"key": (keys, np.uint64), "place": (places, np.int64), "item": (items, np.int64), "length": (lengths, np.int64)}
    index = {k: np.array(v, kind)[order] for k, (v, kind) in columns.items()}
    return index | {"words": np.array(words, np.uint64).reshape(-1, WINDOW_WORDS)[order]}


def _count_known(known: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each known word in a task's documents."""
    counts = np.zeros(len(known.value) + 1, np.int64)
    for batch in batches:
        for chunk in text_chunks(batch.column("text")):
            counts += np.bincount(_position(known.value, split_words(chunk, NOT_ALPHANUMERIC, lower=True).hashes), minlength=len(counts))
    used = np.flatnonzero(counts[:-1])
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used], pa.int64())], ["word", "n"])


def _position(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Place of each hash among the sorted known ones; their number for others."""
    if not len(known):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, len(known))


def _find(indexes: list[Broadcast], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All passes over a task's documents and their summary, in one Python process instead of one for each."""
    for index in indexes:
        batches = _search(index, batches)
    return _summary(batches)


def _search(shared: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index = shared.value
    keys, first = np.unique(index["key"], return_index=True)
    entries = np.diff(np.append(first, len(index["key"])))
    for batch in batches:
        for chunk in text_chunks(batch.column("text")):
            words = split_words(chunk, NOT_ALPHANUMERIC, lower=True)
            key = _position(keys, words.hashes)
            at = np.flatnonzero(key < len(keys))
            key = key[at]
            repeat = entries[key] if len(at) else at
            # One row for each place of a rarest word and each window it stands for.
            entry = np.repeat(first[key] if len(at) else at, repeat) + _count_up(repeat)
            start = np.repeat(at, repeat) - index["place"][entry]
            text = np.searchsorted(words.first, np.repeat(at, repeat), "right") - 1
            stop = start + index["length"][entry]
            fits = (start >= words.first[text]) & (stop <= words.first[text + 1])
            entry, start, stop, text = entry[fits], start[fits], stop[fits], text[fits]
            same = np.ones(len(entry), bool)
            for k in range(WINDOW_WORDS):
                at = np.minimum(start + k, len(words.hashes) - 1)
                same &= (index["length"][entry] <= k) | (words.hashes[at] == index["words"][entry, k])
            hits = np.zeros(int(same.sum()), _FOUND)
            text = text[same]
            hits["start"], hits["stop"], hits["item"] = start[same] - words.first[text], stop[same] - words.first[text], index["item"][entry[same]]
            part = batch.slice(chunk.first, chunk.stop - chunk.first)
            bounds = np.searchsorted(text, np.arange(chunk.stop - chunk.first + 1))
            found = [old.as_py() + hits[a:b].tobytes() for old, a, b in zip(part.column("found"), bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text"), pa.array(np.diff(words.first), pa.int64()), pa.array(found, pa.binary())],
                ["doc_id", "text", "n_words", "found"],
            )


def _count_up(repeats: np.ndarray) -> np.ndarray:
    """0 to n - 1 for each n."""
    return np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)


def _summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hit, items, digests = [], [], []
        for n_words, found in zip(batch.column("n_words").to_pylist(), batch.column("found").to_pylist(), strict=True):
            spans = np.frombuffer(found, _FOUND)
            ids = sorted({str(x) for x in spans["item"].tolist()})
            hit.append(covered(spans["start"], spans["stop"], n_words) if ids else 0)
            items.append(len(ids))
            digests.append(hashlib.sha256(",".join(ids).encode()).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_words"), pa.array(hit, pa.int64()), pa.array(items, pa.int64()), pa.array(digests), pa.array([n > 0 for n in hit])],
            ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"],
        )
