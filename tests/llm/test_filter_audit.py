"""The filter audit against a plain run of all 120 orders over every document."""

import re
from collections import Counter
from itertools import permutations

from fleetline.llm.filter_audit import audit, masks, packed_outcomes, text_failures

DOCS = "doc_id long, text string, source string, part string, failed string"
LABELS = "doc_id long, quality int, toxic int, good string"


def plain_audit(docs, labels):
    first = {}
    for doc_id, text, *_ in docs:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)

    def failing(doc_id, text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and doc_id > first[text],
        }
        return {f for f, fails in tests.items() if fails}

    out = Counter()
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    for doc_id, text, source, *_ in docs:
        part, fails = source or "", failing(doc_id, text)
        good, toxic = (any(x[0] == doc_id and doc_id is not None and x[k] == 1 for x in labels) for k in (1, 2))
        for order in map("".join, permutations("ABCDE")):
            gone = next((k for k, f in enumerate(order) if f in fails), 5)
            for k, f in enumerate(order):
                values = (gone > k, gone == k, f in fails and gone < k, fails == {f}, good and gone == k, toxic and gone == k, 0)
                out.update({(part, order, k + 1, n): int(v) for n, v in zip(names, values, strict=True)})
            if gone < 5:
                out.update({(part, o, o.index(order[gone]) + 1, "shapley"): 1 for o in map("".join, permutations("ABCDE"))})
    return out


def test_audit_equals_a_plain_run_of_every_order(spark):
    # Made-up texts.
    long, dull = " ".join(f"w{k}" for k in range(220)), "same word " * 120
    texts = [long, long, long + " #", dull, dull + "&", "SHOUT " * 30, "short", None, "", " \n", "Ü é ñ", long.upper(), long + " x" * 20_000, long + "A" * 18]
    rows = [(k, t, ("a", "b", None, "")[k % 4], "clash", "clash") for k, t in enumerate(texts)]
    rows += [(50 + k, long, "a", None, None) for k in range(9)] + [(50, long, "a", None, None), (None, long, "b", None, None), (None, "short", "b", None, None)]
    labels = [(k, k % 2, int(k % 3 == 0), "") for k in range(0, 60, 2)] + [(3, 1, None, ""), (3, 0, 1, ""), (None, 1, 1, ""), (999, 1, 1, "")]
    got = audit(masks(text_failures(spark.createDataFrame(rows, DOCS)), spark.createDataFrame(labels, LABELS))).collect()
    want = plain_audit(rows, labels)
    assert len(got) == 600 * 3
    for row in got:
        for name in row.__fields__[3:]:
            assert row[name] == want[row.part, row.filter_order, row.step, name], (row, name)


def test_fields_hold_many_rows(spark):
    n = 1 << 50
    row = {r.filter_order + str(r.step): r for r in audit(spark.createDataFrame([("p", 31, True, False, n), ("p", 0, False, False, 5)], "part string, failed int, good boolean, toxic boolean, n long")).collect()}
    assert (row["ABCDE1"].removed, row["ABCDE1"].good_lost, row["ABCDE1"].toxic_lost, row["ABCDE5"].redundant, row["ABCDE5"].kept) == (n, n, 0, n, 5)
    assert row["EDCBA3"].shapley == 24 * n and len(packed_outcomes()) == 32


def test_empty_tables(spark):
    empty = audit(masks(text_failures(spark.createDataFrame([], DOCS)), spark.createDataFrame([], LABELS)))
    assert empty.count() == 0 and empty.columns[:3] == ["part", "filter_order", "step"]
