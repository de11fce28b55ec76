"""Counts and verdicts of the quality rules against a plain count word by word."""

import re

from fleetline.llm.quality import host_rates, judge, text_counts

SCHEMA = "doc_id long, text string, source string, n_words string"


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    hit = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)}
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(hit)


def test_counts_match_a_plain_count(spark):
    # Made-up texts.
    run = "one two three four five six seven eight nine"
    texts = [None, "", "  \n\t", "a", f"{run}\n{run}\n x \n x \n", "é ü\x0bñ #1 a|b", f"{run} {run} {run}", "same same " * 30, "long " * 60_000 + "end", "\n\n", "Ä b c"]
    rows = [(k, t, "s", "clash") for k, t in enumerate(texts)] + [(4, texts[4], "s", None)]
    got = text_counts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for row in got:
        if row.doc_id == 8:
            assert tuple(row[2:]) == (60_001, 240_003, 0, 0, 60_000)
        else:
            assert tuple(row[2:]) == plain_counts(texts[row.doc_id])


def test_only_failing_documents_of_bad_hosts_go(spark):
    good = " ".join(f"word{k}" for k in range(30))
    bad = good + " ###### $$$$$$"
    rows = [(k, bad if k % 10 else good, "spam", "") for k in range(200)]
    rows += [(1000 + 200 * h + k, bad if k == 0 else good, f"host{h}", "") for h in range(5) for k in range(100)]
    rows += [(9000, bad, "tiny", ""), (9001, good, None, ""), (9002, "few words", "host1", "")]
    counts = text_counts(spark.createDataFrame(rows, SCHEMA))
    rates = {r.host: r.failure_rate for r in host_rates(counts).collect()}
    assert rates["spam"] > 0.5 > rates["host1"]
    assert rates["host1"] < rates["tiny"] < 1
    kept = {r.doc_id: r.kept for r in judge(counts, max_host_rate=0.8).collect()}
    assert all(kept[r[0]] == (r[0] % 10 == 0) for r in rows[:200])
    assert all(kept[r[0]] for r in rows[200:700]) and kept[9000] and kept[9001] and not kept[9002]


def test_documents_without_words_are_judged(spark):
    good = " ".join(f"word{k}" for k in range(30))
    texts = [None, "", " \n", good]
    kept = {r.doc_id: r.kept for r in judge(text_counts(spark.createDataFrame([(k, t, None, "") for k, t in enumerate(texts)], SCHEMA))).collect()}
    assert kept == {0: False, 1: False, 2: False, 3: True}


def test_empty_table(spark):
    assert judge(text_counts(spark.createDataFrame([], SCHEMA))).count() == 0
