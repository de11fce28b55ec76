"""Personal data search against a plain search with the forms as defined."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from fleetline.llm.personal_data import candidates, find_personal_data, fit_judge, labelled_proposals, redact

SCHEMA = "doc_id long, text string, full string"
FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain_search(text):
    spans = []
    for order, (kind, form) in enumerate(FORMS.items()):
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            fine = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if fine:
                spans.append((m.start(), order, m.end(), kind))
    spans.sort()
    listed = ",".join(f"{k}:{a}:{b}" for a, _, b, k in spans)
    return [sum(s[3] == k for s in spans) for k in FORMS], listed


@pytest.fixture
def rows():
    # Made-up addresses and numbers; none belongs to anyone.
    texts = [None, "", "no data here", "é ü a.b@c.de_x@y.org, a@b @c.d x@y..z", "1.2.3.4.5.6.7.8 999.1.1.1 0001.002.3.4 1.2.3", "ñ 4111 1111 1111 1111 4111-1111-1111-1112 411111111111111 5 6"]
    texts += ["+1 (279) 555-0024 +12 +1 2 3 4 5 6 7 8 9)) +1..5", "+1 555 0100 200 4111111111111111@x.com 10.0.0.1", "9" * 30_000 + " a@b.co", "a" * 50_000 + "@", "+" * 500 + "1" * 500, "1 " * 20_000]
    texts += [f"call phone 279 555 {k:04d} or token = \"{hashlib.sha1(str(k).encode()).hexdigest()}\" now" for k in range(60)]
    texts += [f"we sold {k}27 555 {k:04d} pieces of 12-30-{k:04d} and paid a@b{k}.com" for k in range(60)]
    return [(k, t, "clash") for k, t in enumerate(texts)] + [(3, texts[3], None)]


def test_full_forms_match_a_plain_search(spark, rows):
    got = find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for row in got:
        counts, listed = plain_search(rows[row.doc_id][1])
        assert (row.doc_id, list(row[1:5])) == (row.doc_id, counts)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(listed.split(",")) - {""} <= set(row.spans.split(","))
    added = {r.doc_id: "secret" in r.spans for r in got}
    assert all(added[k] for k in range(12, 72)) and not any(added[k] for k in range(12))


def test_the_trees_learn_from_every_proposal(spark):
    # Made-up numbers, more than 20,000.
    text = " or ".join(f"call 279 555 {k:04d}, {k:04d} 279 555" for k in range(1000))
    found = candidates(spark.createDataFrame([(k, text, None) for k in range(15)], SCHEMA))
    rows = labelled_proposals(found).collect()
    assert sum(r.n for r in rows) == 30_000 and len(rows) < 100


def test_every_part_of_the_proposals_counts(spark):
    # Made-up numbers. All that are named as phone numbers are in the first part.
    numbers = spark.range(300).selectExpr("format_string('279 555 %04d', id) as value").selectExpr("value", "pmod(xxhash64(value), 3) as part").collect()
    texts = [f"{'phone' if part == 0 else 'we sold'} {value} today" for value, part in numbers]
    found = candidates(spark.createDataFrame([(k, text, None) for k, text in enumerate(texts)], SCHEMA))
    judge = fit_judge(found)
    scores = found.selectExpr("doc_id", "loose[0] as span").select("doc_id", judge.score(F.col("span")).alias("score")).collect()
    assert {r.doc_id for r in scores if r.score >= judge.threshold} == {k for k, text in enumerate(texts) if text.startswith("phone")}


def test_redaction_replaces_every_span(spark, rows):
    documents = spark.createDataFrame([(*r, -1) for r in rows], SCHEMA + ", n_chars int")
    got = {r.doc_id: r for r in redact(documents).collect()}
    assert redact(documents).columns == documents.columns
    assert got[0].text is None and got[2].text == "no data here" and got[2].n_chars == 12
    assert got[3].text == "é ü [EMAIL][EMAIL], a@b @c.d x@y..z"
    # In text 7 a number that was part of too long a one stands free afterwards.
    assert {k for k, r in got.items() if sum(plain_search(r.text)[0])} <= {7}


def test_long_secrets_are_proposed_whole(spark):
    # Made-up keys; the last two have their first digit late.
    keys = [("k3Y_" * 500)[:n] for n in (24, 128, 129, 2000)] + ["a" * 70 + "1", "Ab/+" * 5000 + "7"]
    documents = spark.createDataFrame([(k, f'we set token = "{key}" today', None) for k, key in enumerate(keys)], SCHEMA)
    found = {r.doc_id: [(s.kind, s.value) for s in r.loose] for r in candidates(documents).collect()}
    assert found == {k: [("secret", key)] for k, key in enumerate(keys)}


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0
