"""License notices in texts.

Two searches share one reading of the words. Fixed phrases that name a license
are located by word. And the text is compared with the notices that licenses ask
to be kept, as sets of words: a notice is found where a window, a run of words
little longer than the notice, holds at least nine tenths of its words. Line
ends and punctuation don't matter.

The comparison is an exact set-similarity join. Words of the notices are ordered
by how often the documents use them, rarest first. Texts are cut into blocks that
overlap by the longest window, so each window lies whole in one. A block can only
hold enough of a notice if it has one of the notice's first few words in that
order, enough words in all, and enough words after the first shared one on both
sides. Only in pairs that pass is every window compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.llm.tables import let, saved

CONTAINMENT = 0.9
#: Words that a window has beyond the notice's own number, for others that stand between them.
SPARE_WORDS = 20

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Notices as licenses word them, by label.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "cc0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    "gpl-3.0": "Licensed under the GNU General Public License, version 3",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "mit-notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
}

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text in order: runs of letters and digits, A-Z taken as a-z."""
    return F.filter(F.split(F.translate(text, _UPPER, _LOWER), _BETWEEN), lambda w: w != "")


def phrase_places(text: Column, phrases: dict[str, str] = PHRASES) -> Column:
    """Places where a phrase's words stand one after the other: an array of (start word, label)."""

    def places(words: Column) -> Column:
        # Only words that begin a phrase are looked at further.
        begins = F.transform(words, lambda w, k: F.when(w.isin(*{p.split()[0] for p in phrases}), k))
        return let(F.filter(begins, lambda k: k.isNotNull()), lambda at: F.concat(*(stands(words, at, *x) for x in phrases.items())))

    def stands(words: Column, at: Column, phrase: str, label: str) -> Column:
        found = F.filter(at, lambda k: F.array_join(F.slice(words, k + 1, len(phrase.split())), " ") == phrase)
        return F.transform(found, lambda k: F.struct(k.cast("long").alias("start"), F.lit(label).alias("label")))

    return let(words_of(text), places)


def find_notices(documents: DataFrame, notices: dict[str, str] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """Notices held by a window: doc_id, text_key (hash of the text), label and the share of the notice's words."""
    spark = documents.sparkSession
    sets = {label: sorted(set(_plain_words(text))) for label, text in notices.items()}
    windows = {label: len(_plain_words(text)) + SPARE_WORDS for label, text in notices.items()}
    longest = max(windows.values())
    known = sorted({w for s in sets.values() for w in s})
    uses = documents.select(F.explode(words_of(F.col("text"))).alias("word")).where(F.col("word").isin(*known)).groupBy("word").count()
    counts = dict(uses.collect())
    order = sorted(known, key=lambda w: (counts.get(w, 0), w))
    index = []
    for label, own in sets.items():
        ranked, needed = sorted(own, key=order.index), math.ceil(containment * len(own) - 1e-9)
        index += [(w, label, k, len(own), needed, own, windows[label]) for k, w in enumerate(ranked[: len(own) - needed + 1])]
    table = spark.createDataFrame(index, "word string, label string, rank int, n_notice int, needed int, notice array<string>, window int")
    first_words = F.array(*map(F.lit, sorted({w for w, *_ in index})))

    starts = lambda words: F.sequence(F.lit(0), F.floor(F.size(words) / longest).cast("int"))
    cut = lambda words: F.transform(starts(words), lambda k: F.slice(words, k * longest + 1, 2 * longest))
    blocks = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.explode(let(words_of(F.col("text")), cut)).alias("words"))
    blocks = blocks.where(F.arrays_overlap("words", first_words))
    # The intersection keeps the order of its first side: rarest first.
    ranked = blocks.select("doc_id", "text_key", "words", F.array_intersect(F.array(*map(F.lit, order)), "words").alias("ranked"))
    pairs = (
        ranked.select("*", F.posexplode("ranked").alias("place", "word"))
        .join(F.broadcast(table), "word")
        .where((F.size("ranked") >= F.col("needed")) & (F.least(F.size("ranked") - F.col("place"), F.col("n_notice") - F.col("rank")) >= F.col("needed")))
    )
    held = lambda start: F.size(F.array_intersect("notice", F.slice("words", start, F.col("window"))))
    return (
        pairs.where(F.size(F.array_intersect("ranked", "notice")) >= F.col("needed"))
        .withColumn("shared", F.array_max(F.transform(F.sequence(F.lit(1), F.size("words")), held)))
        .where("shared >= needed")
        .groupBy("doc_id", "text_key", "label")
        .agg(F.max(F.col("shared") / F.col("n_notice")).alias("share"))
    )


def find_licenses(documents: DataFrame) -> DataFrame:
    """Per document: its words, the places of phrases and the labels of phrases and notices.

    doc_id, n_words, n_base (places), first_word and last_word (smallest and
    largest start of a place, words from 0), base_labels, labels (both sorted and
    joined by commas) and score: 1 with a phrase, else the largest share found of
    a notice's words, else 0. NULL and empty texts have no words and no labels.
    """
    text = F.coalesce("text", F.lit(""))
    places = F.when(text.rlike("(?i)license|cc"), phrase_places(text)).otherwise(F.array().cast("array<struct<start:bigint,label:string>>"))
    rows = saved(
        documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.regexp_count(text, F.lit(_WORD)).cast("long").alias("n_words"), places.alias("places")),
        "license-phrases",
    )
    notices = find_notices(documents).groupBy("doc_id", "text_key").agg(F.collect_set("label").alias("notices"), F.max("share").alias("share"))
    notices = notices.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    starts, own = F.col("places.start"), F.array_distinct(F.col("places.label"))
    return rows.join(notices, rows.doc_id.eqNullSafe(notices._id) & (rows.text_key == notices._key), "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(own), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(own, F.coalesce("notices", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search every document for license phrases and notices."""
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))


def _plain_words(text: str) -> list[str]:
    return "".join(c.lower() if c.isalnum() else " " for c in text).split()
