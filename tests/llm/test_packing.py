"""Packing: whole documents in order, no overlap, no sequence over its length."""

import random
from collections import defaultdict

from fleetline.llm import packing


def test_every_token_is_packed_once(spark):
    random.seed(3)
    lengths = [(k, random.choice([1, 7, 40, 100, 250, 1000])) for k in range(400)]
    lengths += [(1000, 0), (1001, None), (5, 40), (5, 40), (None, 9)]
    table = spark.createDataFrame([(*r, "clash") for r in lengths], "doc_id long, n_tokens long, pack string")
    rows = packing.pack(table, (64, 128, 256), tokens_per_group=20_000).collect()
    stretches, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        stretches[r.doc_id].append((r.first_token, r.n_tokens))
        sequences[r.sequence_id].append((r.position, r.n_tokens, r.capacity))
    wanted = defaultdict(list)
    for doc, n in lengths:
        wanted[doc] += [(a, min(256, n - a)) for a in range(0, n or 0, 256)]
    assert {d: sorted(s) for d, s in stretches.items()} == {d: sorted(s) for d, s in wanted.items() if s}
    for pieces in sequences.values():
        end = 0
        for position, n, _ in sorted(pieces):
            assert position == end
            end += n
        # The shortest length that holds the contents.
        assert {c for *_, c in pieces} == {min(c for c in (64, 128, 256) if c >= end)}


def test_texts_of_all_kinds(spark):
    rows = [(1, None), (2, ""), (3, "one two"), (4, "w " * 10_000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    tokens = defaultdict(int)
    for r in packing.pack_texts(documents).collect():
        tokens[r.doc_id] += r.n_tokens
    assert tokens == {1: 1, 2: 1, 3: 3, 4: 10_001}
    assert packing.pack_texts(documents.limit(0)).count() == 0
