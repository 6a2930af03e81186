"""Licence notices in texts, found through a positional index of rare words.

The index lists, for every word of the known notices, where it stands in
them. A text is looked up by its rarest notice words only (by inverse document
frequency over the table). Each of their places, less the word's place in a
notice, says where that notice would begin; places that agree count
together. A notice is found where enough of its rare words agree and all
words of one of its key phrases stand in their places.

All steps are array functions over one row, so a text with many hits stays a
row of its own and nothing is shuffled but word counts.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RARE_WORDS = 4
AGREEMENT = 0.5

# Runs of ASCII letters and digits and of all characters beyond ASCII, in lower case.
WORD = r"[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases that name a licence wherever they stand, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


class Notice(NamedTuple):
    """A licence notice: its label, its words, and the phrase in it that must be there."""

    label: str
    text: str
    phrase: str


NOTICES = [
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    Notice("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    Notice("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    Notice("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    Notice("all-rights-reserved", "copyright all rights reserved", "all rights reserved"),
]


def _texts(values: list[str]) -> str:
    return "array(" + ", ".join(f"'{v}'" for v in values) + ")"


def notice_weights(words: DataFrame, notices: list[Notice]) -> dict[str, float]:
    """Inverse document frequency of each word of the notices, over all rows of ``words`` (column w); one number a word."""
    listed = sorted({w for n in notices for w in n.text.split()})
    counts = words.select(F.explode(F.expr(f"array_intersect(w, {_texts(listed)})")).alias("word")).groupBy("word").count()
    found = {r["word"]: r["count"] for r in counts.collect()}
    total = max(found.values(), default=0) + 1
    return {w: math.log(1 + total / (found.get(w, 0) + 1)) for w in listed}


def _stands_at(phrase: str, at: str) -> str:
    """SQL: the phrase's words stand in array ``w`` from place ``at`` on."""
    return " and ".join(f"get(w, {at} + {i}) <=> '{x}'" for i, x in enumerate(phrase.split()))


def _phrase_place(notice: Notice) -> int:
    """The number of words before the key phrase in its notice."""
    return len(notice.text[: notice.text.index(notice.phrase)].split())


def scan_licenses(docs: DataFrame, notices: list[Notice] = NOTICES) -> DataFrame:
    """Licences of every text (columns doc_id, text).

    Columns: doc_id, n_words, n_base (places of the naming phrases), first_word
    and last_word (the first and last such place, else null), base_labels,
    labels (with those of the notices found; both sorted and joined by
    commas), score (the best notice's share of agreeing rare words, by
    weight, or 1 for a naming phrase) and notices (label and first word of each notice found).
    Null and empty texts have no words and no licences.
    """
    found = F.expr(f"regexp_extract_all(translate(coalesce(text, ''), '{UPPER}', '{LOWER}'), '({WORD})')")
    rows = docs.select("doc_id", found.alias("w"))
    weight = notice_weights(rows, notices)
    rare = [sorted(set(n.text.split()), key=lambda w: (-weight[w], w))[:RARE_WORDS] for n in notices]
    full = [sum(weight[w] for w in x) for x in rare]

    # Places of words that a phrase begins with or that are rare in a notice; few texts have any.
    begin = {p.split()[0] for p in PHRASES}
    wanted = sorted(begin | {w for x in rare for w in x})
    rows = rows.withColumn("hits", F.expr(f"filter(transform(w, (x, i) -> if(x in ({', '.join(map(repr, wanted))}), i, -1)), i -> i >= 0)"))
    named = " ".join(f"when {_stands_at(p, 'i')} then '{label}'" for p, label in PHRASES.items())
    rows = rows.withColumn("base", F.expr(f"filter(transform(hits, i -> struct(i as at, case {named} end as label)), x -> x.label is not null)"))

    postings: dict[str, list[str]] = {}
    for n, (notice, words) in enumerate(zip(notices, rare)):
        for place, w in enumerate(notice.text.split()):
            if w in words:
                postings.setdefault(w, []).append(f"struct({n} as n, i - {place} as at, {weight[w] / full[n]}D as share)")
    index = " ".join(f"when '{w}' then array({', '.join(p)})" for w, p in sorted(postings.items()))
    votes = f"array_sort(flatten(transform(hits, i -> coalesce(case w[i] {index} end, array()))))"
    # Votes for one notice and one beginning lie together; there are at most as many as the notice has rare words.
    longest = max(sum(w in x for w in n.text.split()) for n, x in zip(notices, rare))
    same = f"filter(slice(v, i + 1, {longest}), y -> y.n = x.n and y.at = x.at)"
    summed = f"transform(v, (x, i) -> struct(x.n as n, x.at as at, aggregate({same}, 0D, (a, y) -> a + y.share) as score))"
    keys = " ".join(f"when {i} then {_stands_at(n.phrase, f'x.at + {_phrase_place(n)}')}" for i, n in enumerate(notices))
    rows = rows.withColumn("matches", F.expr(f"filter(transform(array({votes}), v -> {summed})[0], x -> x.score >= {AGREEMENT} and case x.n {keys} end)"))
    labels = _texts([n.label for n in notices])
    return rows.select(
        "doc_id",
        F.size("w").cast("long").alias("n_words"),
        F.size("base").cast("long").alias("n_base"),
        F.expr("cast(array_min(base.at) as long)").alias("first_word"),
        F.expr("cast(array_max(base.at) as long)").alias("last_word"),
        F.expr("array_join(array_sort(array_distinct(base.label)), ',')").alias("base_labels"),
        F.expr(f"array_join(array_sort(array_distinct(concat(base.label, transform(matches, x -> {labels}[x.n])))), ',')").alias("labels"),
        F.expr("if(size(base) > 0, 1D, least(1D, coalesce(array_max(matches.score), 0D)))").alias("score"),
        F.expr(f"array_distinct(transform(matches, x -> struct({labels}[x.n] as label, x.at as first_word)))").alias("notices"),
    )
