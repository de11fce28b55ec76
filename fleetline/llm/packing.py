"""Documents packed into training sequences of several permitted lengths.

Pieces go, longest first, to the open sequence that they fill best. If none has
room, a new one is opened. Which length to open pays depends on what follows,
so each permitted length is tried as the least one to open; at the end every
sequence shrinks to the shortest permitted length that holds its contents, and
the trial of least total cost is kept.

Pieces are dealt at random to groups of bounded size that are packed on their
own; with thousands of sequences a group, the loss at its end is small.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CAPACITIES = (512, 1024, 2048, 4096)
#: Cost of a sequence besides its length, in tokens.
SEQUENCE_COST = 8
TOKENS_PER_GROUP = 8_000_000


def best_fit(lengths: list[int], capacities: tuple[int, ...], sequence_cost: float = SEQUENCE_COST) -> tuple[list[int], list[int], list[int]]:
    """Sequence and position of each piece, and the length of each sequence. No piece may be longer than the largest capacity."""
    capacities = sorted(capacities)
    order = sorted(range(len(lengths)), key=lambda k: -lengths[k])
    best, least = ([], [], []), float("inf")
    for opened in capacities:
        sequence, position, sizes, used = [0] * len(lengths), [0] * len(lengths), [], []
        rooms: dict[int, list[int]] = {}
        spaces: list[int] = []
        for k in order:
            at = bisect_left(spaces, lengths[k])
            if at < len(spaces):
                space = spaces[at]
                chosen = rooms[space].pop()
                if not rooms[space]:
                    del rooms[space], spaces[at]
            else:
                space = max(opened, capacities[bisect_left(capacities, lengths[k])])
                chosen = len(used)
                used.append(0)
                sizes.append(space)
            sequence[k], position[k] = chosen, used[chosen]
            used[chosen] += lengths[k]
            if space := space - lengths[k]:
                if space not in rooms:
                    rooms[space] = []
                    insort(spaces, space)
                rooms[space].append(chosen)
        sizes = [capacities[bisect_left(capacities, u)] for u in used]
        cost = sum(sizes) + sequence_cost * len(sizes)
        if cost < least:
            best, least = (sequence, position, sizes), cost
    return best


def pack(lengths: DataFrame, capacities: tuple[int, ...] = CAPACITIES, tokens_per_group: int = TOKENS_PER_GROUP) -> DataFrame:
    """Pack rows of (doc_id, n_tokens) into sequences.

    Documents longer than the largest capacity are cut into pieces of that
    length and a rest. Returns one row per piece: doc_id, piece, first_token and
    n_tokens (its stretch of the document), sequence_id, capacity and position
    (of its first token in the sequence). Rows without tokens get no piece.
    """
    most = max(capacities)
    total = lengths.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    groups = -(-max(1, total) // tokens_per_group)
    pieces = lengths.where("n_tokens > 0").select("doc_id", "n_tokens", F.explode(F.sequence(F.lit(0), F.ceil(F.col("n_tokens") / most) - 1)).alias("piece"))
    first = F.col("piece") * most
    pieces = pieces.select("doc_id", "piece", first.alias("first_token"), F.least(F.lit(most), F.col("n_tokens") - first).alias("n_tokens"))
    dealt = pieces.withColumn("pack", F.pmod(F.xxhash64("doc_id", "piece", "n_tokens"), F.lit(groups)))
    schema = "doc_id long, piece long, first_token long, n_tokens long, sequence_id long, capacity int, position int"
    return dealt.groupBy("pack").applyInPandas(lambda rows: _pack_group(capacities, rows), schema)


def token_count() -> Column:
    """Tokens of a text: words between white space, and one that ends the text."""
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long") + 1


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents table."""
    return pack_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))


def pack_texts(documents: DataFrame) -> DataFrame:
    """Pack documents by their token counts."""
    return pack(documents.select("doc_id", token_count().alias("n_tokens")))


def _pack_group(capacities: tuple[int, ...], rows: pd.DataFrame) -> pd.DataFrame:
    sequence, position, sizes = best_fit(rows["n_tokens"].tolist(), capacities)
    first = int(rows["pack"].iloc[0]) << 32
    return rows.drop(columns="pack").assign(sequence_id=[first + s for s in sequence], capacity=[sizes[s] for s in sequence], position=position)
