"""License search against a plain search word by word."""

import re
import textwrap

from fleetline.llm.licenses import CONTAINMENT, NOTICES, PHRASES, SPARE_WORDS, find_licenses, find_notices

SCHEMA = "doc_id long, text string, labels string"


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_search(text):
    own = words(text)
    places = [(k, label) for p, label in PHRASES.items() for k in range(len(own)) if own[k : k + len(p.split())] == p.split()]
    shares = {}
    for label, notice in NOTICES.items():
        for k in range(len(own)):
            share = len(set(own[k : k + len(words(notice)) + SPARE_WORDS]) & set(words(notice))) / len(set(words(notice)))
            if share >= CONTAINMENT - 1e-9:
                shares[label] = max(share, shares.get(label, 0))
    starts, base = [k for k, _ in places], {label for _, label in places}
    score = 1.0 if places else max(shares.values(), default=0.0)
    return len(own), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(base | set(shares))), round(score, 6)


def test_matches_a_plain_search(spark):
    # Made-up texts around the notices.
    texts = [None, "", " .\n", "Released under the MIT  License. MIT license", "Über MİT License K cc-by CC BY 4.0", "the mit\nlicense cc", "cc by cc by"]
    texts += list(NOTICES.values()) + [n.upper() + "!" for n in NOTICES.values()] + [f"x. {n.rsplit(' ', 1)[0]} more words. end" for n in NOTICES.values()]
    texts += [" ".join(n.split()[::2]) for n in NOTICES.values()] + ["word " * 30_000 + "Apache License"]
    rows = [(k, t, "clash") for k, t in enumerate(texts)] + [(9, texts[9], None), (None, texts[8], None)]
    got = find_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    order = lambda r: (r[0] is None, r[0] or 0)
    assert sorted([(r[0], *r[1:-1], round(r[-1], 6)) for r in got], key=order) == sorted([(k, *plain_search(t)) for k, t, _ in rows], key=order)


def test_every_notice_is_found_in_its_own_wording(spark):
    # Made-up files: each notice on one line, and wrapped as a comment after other text.
    texts = [(label, f(n)) for label, n in NOTICES.items() for f in (str, lambda n: "code " * 70 + "\n" + textwrap.fill(n, 40, initial_indent=" * ", subsequent_indent=" * "))]
    found = find_notices(spark.createDataFrame([(k, t) for k, (_, t) in enumerate(texts)], "doc_id long, text string")).collect()
    assert {(k, label, 1.0) for k, (label, _) in enumerate(texts)} <= {(r.doc_id, r.label, r.share) for r in found}


def test_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
