"""Benchmark search against a plain comparison of every window with every position."""

import hashlib
import random
import re

from fleetline.llm.contamination import find_items, remove_contaminated


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_search(text, items):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        theirs = words(passage)
        size = min(10, len(theirs))
        for k in range(len(theirs) - size + 1 if size and item is not None else 0):
            for at in range(len(own) - size + 1):
                if own[at : at + size] == theirs[k : k + size]:
                    hit |= set(range(at, at + size))
                    found.add(str(item))
    return len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_hits_match_a_plain_search(spark):
    # Made-up texts over few words, so that windows repeat and overlap.
    random.seed(3)
    text = lambda n, of="ab": " ".join(random.choice(of) for _ in range(n))
    items = [(k, text(random.randint(1, 24), "abcdefgh")) for k in range(30)] + [(40, text(15)), (41, None), (42, " .. "), (None, "a b"), (43, "É x-Y"), (9, "a b c d e f g h a b c")]
    docs = [(k, text(80, "abcdefgh")) for k in range(40)] + [(50, text(300)), (51, None), (52, ""), (53, "é X,y É x;Y"), (54, items[3][1].upper()), (54, "again")]
    docs += [(60 + k, f"zz {p}! zz") for k, (_, p) in enumerate(items) if p]
    docs_df = spark.createDataFrame([(*d, "c") for d in docs], "doc_id long, text string, item_id string")
    items_df = spark.createDataFrame(items, "item_id long, text string")
    want = sorted((d, *plain_search(t, items)) for d, t in docs)
    assert sorted(map(tuple, find_items(docs_df, items_df).collect())) == want
    assert sorted(map(tuple, find_items(docs_df, items_df, items_per_pass=10).collect())) == want
    clean = {d for d, *_ in want} - {w[0] for w in want if w[-1]}
    kept = remove_contaminated(docs_df, items_df)
    assert kept.columns == docs_df.columns and {r.doc_id for r in kept.collect()} == clean


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in find_items(docs, items).collect()] == [0]
    assert find_items(docs.limit(0), items).count() == 0
