"""Personal data in texts.

Spans that have the full form of an e-mail address, an IPv4 address, a payment
card number or an international phone number are always reported. Looser
patterns propose further spans: bare phone numbers, card numbers with a wrong
digit, written-out addresses and secrets. Boosted trees judge each proposal by
its form and by the words before it, and those above a calibrated threshold
that overlap no reported span are added.

The trees and the threshold are fitted to all proposals; those that look the same to
the trees are counted and stand in one row. A proposal counts as
personal if it lies on a span of full form, or if a word just before it or in it
says what it is ("phone", "card", "token" ...).
"""

from __future__ import annotations

import math
import re

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.llm.tables import let, saved

#: Full forms, each written so that a search passes over a text once: a match begins only where a run of its characters does.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Loose forms that propose further spans, by the kind they would be.
PROPOSALS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{2,64}+\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]{1,64}+(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]{1,64}+){1,8}+",
    "number": r"(?<![A-Za-z0-9.+-])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,18}(?![A-Za-z0-9-])",
    "secret": r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{24,}+",
}
NAMING_WORDS = r"(?i)(phone|tel|call|mobile|fax|card|account|iban|ssn|passport|e-?mail|contact|token|secret|password|api[ _-]?key|key)\W{1,5}\w{0,8}\W{0,4}$"

#: The share of right ones asked for at the threshold.
PRECISION = 0.95
KINDS = ("email", "ip", "card", "phone", "secret")

#: What the trees see of a proposal, in the order of ``features``.
FEATURES = ("length", "digits", "letters", "separators", "groups", "at_signs", "changes", "named", "assigned", "after_letter", "bracket")

_SPAN = "array<struct<kind:string,start:bigint,stop:bigint,value:string,before:string,after:string>>"


def located(text: Column, kind: str, pattern: str) -> Column:
    """Matches of a pattern: kind, start and stop in code points, the matched text, and the text around it."""

    def spans(between: Column, values: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPAN).alias("spans"))
        steps = F.arrays_zip(between.alias("before"), values.alias("value"), F.slice(between, 2, F.size(between)).alias("after"))

        def add(done: Column, step: Column) -> Column:
            begin = done["at"] + F.char_length(step["before"])
            stop = begin + F.char_length(step["value"])
            span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), stop.alias("stop"), step["value"].alias("value"), F.right(step["before"], F.lit(32)).alias("before"), F.left(step["after"], F.lit(1)).alias("after"))
            return F.struct(stop.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

        return F.aggregate(F.slice(steps, 1, F.size(values)), start, add, lambda done: done["spans"])

    none = F.array().cast(_SPAN)
    parted = lambda values: F.when(F.size(values) > 0, let(F.split(text, pattern, -1), lambda between: spans(between, values))).otherwise(none)
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), parted)


def has_full_form(kind: str, value: Column) -> Column:
    """The checks that a match of ``FORMS[kind]`` must also pass."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    count = F.length(digits)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return count.between(12, 19) & F.when(count.between(12, 19), F.call_function("luhn_check", digits)).otherwise(False)
    return count.between(9, 15) if kind == "phone" else F.lit(True)


def spans_of_text(text: Column) -> tuple[Column, Column]:
    """Spans of full form, and the proposals."""
    text = F.coalesce(text, F.lit(""))
    none = F.array().cast(_SPAN)
    digits = text.rlike("[0-9]")
    needs = {"email": F.contains(text, F.lit("@")), "ip": digits, "card": digits, "phone": F.contains(text, F.lit("+"))}
    matches = lambda need, kind, pattern: F.when(need, located(text, kind, pattern)).otherwise(none)
    full = [F.filter(matches(needs[kind], kind, p), _passes(kind)) for kind, p in FORMS.items()]
    written_out = text.rlike(r"(?i)[\[(]at[\])]")
    return F.concat(*full), F.concat(*(matches(written_out if kind == "email" else digits, kind, p) for kind, p in PROPOSALS.items()))


def candidates(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, full (spans of full form) and loose (proposals)."""
    full, loose = spans_of_text(F.col("text"))
    return documents.select("doc_id", full.alias("full"), loose.alias("loose"))


def _passes(kind: str):
    return lambda span: has_full_form(kind, span["value"])


def features(span: Column) -> dict[str, Column]:
    """What the trees see of a proposal."""
    value, before = span["value"], span["before"]
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)).cast("double")
    flag = lambda test: test.cast("double")
    return {
        "length": F.char_length(value).cast("double"),
        "digits": count("[0-9]"),
        "letters": count("[A-Za-z]"),
        "separators": count(r"[\x20().-]"),
        "groups": count("[0-9]+"),
        "at_signs": count(r"[\[(]at[\])]"),
        "changes": count("[0-9][A-Za-z]|[A-Za-z][0-9]"),
        "named": flag(before.rlike(NAMING_WORDS)),
        "assigned": flag(before.rlike("[=:][\\x20\"']*$")),
        "after_letter": flag(before.rlike(r"\p{L}$")),
        "bracket": flag(value.startswith("(")),
    }


def overlaps(span: Column, others: Column) -> Column:
    """True if a span shares a character with any of the others."""
    return F.exists(others, lambda o: (o["start"] < span["stop"]) & (span["start"] < o["stop"]))


class Judge:
    """Boosted trees over ``features`` and the least score at which a proposal is taken."""

    def __init__(self, trees: list[tuple[float, tuple]], threshold: float):
        self.trees, self.threshold = trees, threshold

    def score(self, span: Column) -> Column:
        """Chance that a proposal is personal data."""
        return let(F.struct(*(c.alias(n) for n, c in features(span).items())), self.score_of)

    def score_of(self, seen: Column) -> Column:
        """The same from a struct of the proposal's features."""

        def value(node: tuple, row: Column) -> Column:
            if len(node) == 1:
                return F.lit(node[0])
            feature, limit, low, high = node
            return F.when(row[FEATURES[feature]] <= limit, value(low, row)).otherwise(value(high, row))

        return 1 / (1 + F.exp(-2 * sum((weight * value(tree, seen) for weight, tree in self.trees), F.lit(0.0))))


def labelled_proposals(found: DataFrame) -> DataFrame:
    """All proposals of ``candidates`` rows by what the trees see of them: seen (their features), label, part (0 to 2, by their text) and n."""
    span = F.col("span")
    personal = overlaps(span, F.col("full")) | span["before"].rlike(NAMING_WORDS)
    seen = F.struct(*(c.alias(n) for n, c in features(span).items())).alias("seen")
    rows = found.select("full", F.explode("loose").alias("span")).select(seen, personal.cast("double").alias("label"), F.pmod(F.xxhash64("span.value"), F.lit(3)).alias("part"))
    return rows.groupBy("seen", "label", "part").agg(F.count("*").alias("n"))


def fit_judge(found: DataFrame) -> Judge | None:
    """Fit the trees to all proposals of ``candidates`` rows, and the threshold to all of them too.

    For the threshold, each part of the proposals is scored by trees fitted to the
    other parts. It is the lowest at which the accepted ones are right often
    enough. Returns None, so that nothing is added, if there is no such
    threshold or only one label.
    """
    rows = saved(labelled_proposals(found), "personal-data-proposals")
    cells = rows.groupBy("part", "label").agg(F.count("*").alias("rows")).collect()
    if len({c["label"] for c in cells}) < 2:
        return None
    steps = [k / 20 for k in range(10, 20)]
    taken = None
    for part in sorted({c["part"] for c in cells}):
        others = _fit_trees(rows.where(F.col("part") != part), [c for c in cells if c["part"] != part])
        scored = rows.where(F.col("part") == part).select("label", "n", Judge(others, 1.0).score_of(F.col("seen")).alias("score"))
        taken = scored if taken is None else taken.unionByName(scored)
    share = lambda t: F.try_divide(F.sum(F.when(F.col("score") >= t, F.col("label") * F.col("n"))), F.sum(F.when(F.col("score") >= t, F.col("n"))))
    right = taken.agg(*(share(t).alias(f"at_{k}") for k, t in enumerate(steps))).first()
    threshold = next((t for t, p in zip(steps, right, strict=True) if p is not None and p >= PRECISION), None)
    return Judge(_fit_trees(rows, cells), threshold) if threshold else None


def _fit_trees(rows: DataFrame, cells: list) -> list[tuple[float, tuple]]:
    """Trees fitted to all given rows of ``labelled_proposals``, ``cells`` being their numbers by label; none if they have one label."""
    if len({c["label"] for c in cells}) < 2:
        return []
    seen = array_to_vector(F.array(*(F.col("seen")[n] for n in FEATURES))).alias("features")
    # Spark looks for splits in about maxBins squared rows, so this many bins make it all of them.
    bins = max(32, math.isqrt(sum(c["rows"] for c in cells)) + 1)
    trees = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.4, maxBins=bins, seed=1, weightCol="n")
    model = trees.fit(rows.select("label", F.col("n").cast("double").alias("n"), seen))
    return _read_trees(model.toDebugString, list(model.treeWeights))


def all_spans(full: Column, loose: Column, judge: Judge | None) -> Column:
    """Spans of full form and accepted proposals that overlap none, in page order."""
    order = F.create_map(*(x for k, kind in enumerate(KINDS) for x in (F.lit(kind), F.lit(k))))
    span = lambda s, kind: F.struct(s["start"].alias("start"), order[kind].alias("order"), s["stop"].alias("stop"), kind.alias("kind"))
    spans = F.transform(full, lambda s: span(s, s["kind"]))
    if judge:
        digits = lambda s: F.length(F.regexp_replace(s["value"], "[^0-9]", ""))
        kind = lambda s: F.when(s["kind"] != "number", s["kind"]).when(digits(s) >= 12, "card").otherwise("phone")
        taken = F.filter(loose, lambda s: ~overlaps(s, full) & (judge.score(s) >= judge.threshold))
        first = lambda found: F.filter(found, lambda s, k: ~overlaps(s, F.slice(found, 1, k)))
        spans = F.concat(spans, F.transform(let(taken, first), lambda s: span(s, kind(s))))
    return F.array_sort(spans)


def listed(spans: Column) -> Column:
    """kind:start:stop of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, counts of spans of full form by kind, base_sha256 (digest of their list) and spans (the list of all).

    NULL and empty texts have none. Repeated documents each get a row.
    """
    found = saved(candidates(documents), "personal-data")
    judge = fit_judge(found)
    count = lambda kind: F.size(F.filter("full", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, FORMS),
        F.sha2(listed(all_spans(F.col("full"), F.col("loose"), None)), 256).alias("base_sha256"),
        listed(all_spans(F.col("full"), F.col("loose"), judge)).alias("spans"),
    )


def redact(documents: DataFrame) -> DataFrame:
    """Documents with each span of personal data replaced by its kind in brackets; n_chars, if there, follows the text."""
    judge = fit_judge(saved(candidates(documents), "personal-data"))

    def replaced(spans: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))

        def add(done: Column, span: Column) -> Column:
            between = F.substring(F.col("text"), (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
            mark = F.concat(between, F.lit("["), F.upper(span["kind"]), F.lit("]"))
            # A span that begins inside the one before it only makes that one longer.
            return F.struct(F.greatest(done["at"], span["stop"]).alias("at"), F.concat(done["text"], F.when(span["start"] >= done["at"], mark).otherwise("")).alias("text"))

        end = lambda done: F.concat(done["text"], F.substring(F.col("text"), (done["at"] + 1).cast("int"), F.char_length("text")))
        return F.when(F.size(spans) > 0, F.aggregate(spans, start, add, end)).otherwise(F.col("text"))

    full, loose = spans_of_text(F.col("text"))
    found = let(F.struct(full.alias("full"), loose.alias("loose")), lambda f: all_spans(f["full"], f["loose"], judge))
    redacted = documents.withColumn("text", let(found, replaced))
    if "n_chars" in documents.columns:
        redacted = redacted.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))
    return redacted


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search every document of the documents table."""
    return find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))


def _read_trees(text: str, weights: list[float]) -> list[tuple[float, tuple]]:
    """Trees as (feature, limit, low side, high side) or (value,), from the model's own listing."""
    lines = iter(re.findall(r"If \(feature (\d+) <= (\S+)\)|(Else)|Predict: (\S+)", text))

    def node() -> tuple:
        feature, limit, _, value = next(lines)
        if value:
            return (float(value),)
        low = node()
        next(lines)
        return int(feature), float(limit), low, node()

    return [(w, node()) for w in weights]
