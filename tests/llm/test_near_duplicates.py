"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from fleetline.llm import near_duplicates as nd

SCHEMA = "doc_id long, text string, point string"


def plain_groups(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = [b if g == a else g for g in group]
    least = {g: min(rows[k][0] for k in range(len(rows)) if group[k] == g) for g in group}
    return sorted((rows[k][0], len(sets[k]), least[group[k]]) for k in range(len(rows)))


def made_up_rows(seed):
    """Families of edited texts, chains of small edits, a passage that all share, and copies."""
    random.seed(seed)
    word = lambda: f"w{random.randrange(4000)}"
    passage = [word() for _ in range(12)]
    texts = [None, "", " \n", "one", "ONE", "one two three four", "One two\tthree  four", "one two three five"]
    for _ in range(10):
        base = [word() for _ in range(random.choice([6, 20, 60]))] + passage
        for _ in range(6):
            texts.append(" ".join(base))
            for _ in range(random.randrange(4)):
                base = [*base]
                base[random.randrange(len(base))] = word()
    texts += [" ".join(passage + [word() for _ in range(4)]) for _ in range(30)] + [texts[12]] * 20
    rows = [(k, t) for k, t in enumerate(texts)]
    random.shuffle(rows)
    return [*rows, (5, texts[20])]


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_all_pairs(spark, monkeypatch, seed):
    # Small bounds, so that hot regions are parted and open ones take several rounds.
    monkeypatch.setattr(nd, "PART_TEXTS", 5)
    monkeypatch.setattr(nd, "PIVOTS", 2)
    monkeypatch.setattr(nd, "PROBES", 1)
    monkeypatch.setattr(nd, "PAIRS_PER_POINT", 0)
    rows = made_up_rows(seed)
    documents = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    assert sorted(map(tuple, nd.near_duplicate_groups(documents).collect())) == plain_groups(rows)


def test_texts_that_share_a_passage_take_one_round(spark, monkeypatch):
    # Made-up texts: all share a passage, some are edited copies, and no region hangs together after its first pivot.
    random.seed(3)
    passage, word = [f"p{k}" for k in range(9)], lambda: f"w{random.randrange(9000)}"
    texts = [" ".join([*(word() for _ in range(20)), *passage]) for _ in range(150)]
    rows = list(enumerate([*texts, *(f"{t} {word()}" for t in texts[::10])]))
    rounds, save = [], nd.saved
    monkeypatch.setattr(nd, "saved", lambda df, name, *parted_by: rounds.append(name) or save(df, name, *parted_by))
    documents = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    assert sorted(map(tuple, nd.near_duplicate_groups(documents).collect())) == plain_groups(rows)
    assert rounds.count("open-regions") == 1


def test_many_edited_copies_need_few_pairs(spark, monkeypatch):
    # Made-up texts: copies of one text with one to five words changed, many of them too far from all others.
    random.seed(4)
    base, rows = [f"b{k}" for k in range(150)], []
    for k in range(400):
        edited = [*base]
        for at in random.sample(range(150), random.randrange(1, 6)):
            edited[at] = f"w{random.randrange(10**6)}"
        rows.append((k, " ".join(edited)))
    looked_at, filtered = [], nd.not_far_apart
    monkeypatch.setattr(nd, "not_far_apart", lambda pairs, sets: looked_at.append(pairs.count()) or filtered(pairs, sets))
    documents = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    assert sorted(map(tuple, nd.near_duplicate_groups(documents).collect())) == plain_groups(rows)
    assert sum(looked_at) < 10 * len(rows)


def test_very_long_texts_link(spark):
    long = " ".join(f"w{k}" for k in range(200_000))
    rows = [(1, long), (2, long + " and more"), (3, long[: len(long) // 2]), (4, "w1 w2 w3 w4 w5"), (5, long)]
    documents = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    assert sorted((r.doc_id, r.component_id) for r in nd.near_duplicate_groups(documents).collect()) == [(1, 1), (2, 1), (3, 3), (4, 4), (5, 1)]


def test_chain_of_links_is_one_component(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 103), (103, 101)], "point long, pivot long")
    assert {r.point: r.root for r in nd.components(links).collect()} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100, 103: 100}


def test_one_of_each_group_stays(spark):
    # Made-up texts.
    documents = spark.createDataFrame([(3, "a b c d e f", "x"), (1, "A b c d e f", None), (2, None, ""), (4, "", ""), (None, "g h", "")], SCHEMA).withColumn("file", F.lit("clash"))
    kept = nd.keep_one_of_each(documents)
    assert kept.columns == documents.columns and sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "4", "None"]
    assert nd.near_duplicate_groups(documents.limit(0)).count() == 0


def test_one_row_stays_whatever_the_ids(spark, tmp_path):
    # Made-up texts: a row landed twice, copies without an id, and one id on two texts of which one is a copy.
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "g h"), (None, "g h"), (5, "i j k"), (3, "i j k"), (5, "l m n"), (None, "l m n"), (6, None), (6, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents")
    kept = nd.keep_one_of_each(spark.read.parquet(f"{tmp_path}/documents")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, "a b c d e f"), (None, "g h"), (3, "i j k"), (5, "l m n"), (6, None), (6, None)]))
