"""Find licence notices by comparing runs of words with known templates.

Both sides are normalised to lower-case words, and similarity is the Dice
coefficient of their sets of word pairs.  A run may start and end anywhere in a
text, so line breaks, comment marks and surrounding sentences do not matter.

A set that differs too much in size cannot reach the limit, so runs are at most
as long as a template's largest set allows; repeated pairs count in that length.
Each run that reaches the limit holds one of the template's telling words, so
only stretches near those are compared.  Everything is a DataFrame expression
over one row; documents are read once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import takewhile
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GNU_LICENCES = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
GNU_VERSIONS = ["GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"]
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
BSD_OPENING = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
               "that the following conditions are met:")
BSD_TWO_CLAUSES = (BSD_OPENING + " Redistributions of source code must retain the above copyright notice, this list of "
                   "conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
                   "copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
                   "other materials provided with the distribution.")
BSD_THIRD_CLAUSE = (" Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                    "promote products derived from this software without specific prior written permission.")


def _gnu_notices(licence: str) -> list[str]:
    family, version = licence.split("-")
    name, version = f"GNU {GNU_LICENCES[family]} Public License", version.removesuffix(".0")
    return [f"This work is licensed under the {name}, version {version}.",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
            f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
            "later version."]


def _creative_commons_notices(terms: str, version: str, scope: str) -> list[str]:
    return [f"Licensed under CC {terms} {version}.",
            f"This work is licensed under a Creative Commons {CREATIVE_COMMONS[terms]} {version} {scope} License."]


# Notices by which texts commonly name their licence.  BSD's opening alone fits each of its variants.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
            "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"],
    "BSD": [BSD_OPENING],
    "BSD-2-Clause": [BSD_TWO_CLAUSES],
    "BSD-3-Clause": [BSD_TWO_CLAUSES + BSD_THIRD_CLAUSE],
    **{licence: _gnu_notices(licence) for licence in GNU_VERSIONS},
    **{f"CC-{terms}-{version}": _creative_commons_notices(terms, version, scope)
       for terms in CREATIVE_COMMONS for version, scope in (("3.0", "Unported"), ("4.0", "International"))},
}


# Words that most English texts hold.
FREQUENT_WORDS = {"a", "and", "any", "are", "by", "for", "in", "is", "it", "of", "or", "that", "the", "this", "to", "with", "you"}


def split_words(text: Column) -> Column:
    """The lower-case words of a text, in order."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def word_pairs(words: list[str]) -> list[str]:
    """The distinct pairs of neighbouring words; a single word stands for itself."""
    return list(dict.fromkeys(map(" ".join, zip(words, words[1:])))) or words


def version_pairs(words: list[str]) -> list[str]:
    """The pairs that state a notice's version: its first number, with the word before and the numbers after it."""
    first = next((i for i, w in enumerate(words) if i and w.isdigit()), len(words))
    return list(dict.fromkeys(map(" ".join, takewhile(lambda p: p[1].isdigit(), zip(words[first - 1:], words[first:])))))


def telling_words(templates: list[list[str]], limit: float) -> list[str]:
    """Words of which every text within the limit of a template holds one or more.

    A match lacks few of a template's pairs; the chosen words are in more.  Long
    words come first and very frequent ones last, as rare words keep fewer texts.
    """
    chosen: set[str] = set()
    for pairs in templates:
        spare, touched = len(pairs) - len(pairs) * limit / (2 - limit), set()
        for word in sorted({w for p in pairs for w in p.split(" ")}, key=lambda w: (w in FREQUENT_WORDS, -len(w), w)):
            if len(touched) > spare:
                break
            chosen.add(word)
            touched |= {p for p in pairs if word in p.split(" ")}
    return sorted(chosen)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _template(licence: str, words: list[str], limit: float) -> Column:
    """What the comparison needs of a template; ``reach`` is the length in words of its longest runs."""
    pairs = word_pairs(words)
    values = {"licence": F.lit(licence), "pairs": F.array(*map(F.lit, pairs)), "single": F.lit(len(words) == 1),
              "version": F.array(*map(F.lit, version_pairs(words))).cast("array<string>"),
              "telling": F.array(*map(F.lit, telling_words([pairs], limit))),
              "reach": F.lit(int(len(words) * (2 - limit) / limit + 1e-9) + 1)}
    return F.struct(*[v.alias(k) for k, v in values.items()])


def _stretches(words: Column, told: Column, template: Column) -> Column:
    """Stretches of two reaches near the template's telling words; a run belongs to the one in whose first half it starts."""
    reach = template["reach"]
    near = F.filter(told, lambda p: F.array_contains(template["telling"], p["word"]))
    blocks = F.flatten(F.transform(near, lambda p: F.array(F.floor(p["at"] / reach) - 1, F.floor(p["at"] / reach))))
    return F.transform(F.filter(F.array_distinct(blocks), lambda b: b >= 0), lambda b: F.struct(
        (b * reach).cast("int").alias("start"), F.slice(words, (b * reach + 1).cast("int"), 2 * reach).alias("words")))


def _runs(stretch: Column, template: Column, limit: float) -> Column:
    """The best run from each start in a stretch, if it reaches the limit.

    With s shared pairs among d, a run reaches it if 2s - limit * d is at least
    limit times the template's size.  The run with the highest such gain is best.
    Only runs that state the template's version count.
    """
    expected, reach = template["pairs"], template["reach"]
    size = F.size(expected)

    def versioned(distinct: Column) -> Column:
        """How many of the pairs it takes to state the version; more than there are if they don't."""
        places = F.transform(template["version"], lambda v: F.array_position(distinct, v))
        return F.coalesce(F.array_max(F.transform(places, lambda p: F.when(p > 0, p).otherwise(F.size(distinct) + 1))), F.lit(0))

    def from_start(pairs: Column, at: Column) -> Column:
        def best(run: Column) -> Column:
            return _let(F.array_distinct(run), lambda distinct: _let(
                _let(versioned(distinct), lambda least: F.array_max(F.transform(
                    F.array_compact(F.transform(distinct, lambda p, k: F.when(~p.startswith(" "), k + 1))),
                    lambda d, s: F.when(d >= least, F.struct((2 * (s + 1) - limit * d).alias("gain"),
                                                             (2 * (s + 1) / (d + size)).alias("dice"), d.alias("d")))))),
                lambda top: F.struct((-top["gain"]).alias("order"), (-top["dice"]).alias("less"), template["licence"].alias("licence"),
                                     (stretch["start"] + at).alias("start"),
                                     (stretch["start"] + at + F.array_position(run, F.get(distinct, top["d"] - 1)).cast("int")
                                      - template["single"].cast("int")).alias("end"))))
        return _let(F.slice(pairs, at + 1, reach), best)

    def compare(pairs: Column) -> Column:
        # Pairs that the template lacks are marked by a leading blank.
        marked = F.transform(pairs, lambda p: F.when(F.array_contains(expected, p), p).otherwise(F.concat(F.lit(" "), p)))
        return _let(marked, lambda m: F.filter(F.transform(
            F.array_compact(F.transform(F.slice(m, 1, reach), lambda p, k: F.when(~p.startswith(" "), k))),
            lambda at: from_start(m, at)), lambda run: -run["less"] >= limit))

    pairs = F.transform(stretch["words"], lambda w, k: F.when(template["single"], w).otherwise(F.concat_ws(" ", w, F.get(stretch["words"], k + 1))))
    return _let(pairs, lambda p: F.when((F.size(F.array_except(template["version"], p)) == 0)
                                        & (F.size(F.array_intersect(p, expected)) >= size * limit / (2 - limit) - 1e-9), compare(p)))


def _apart(runs: Column) -> Column:
    """The best runs of which no two share a word."""
    return F.aggregate(F.array_sort(runs), F.slice(runs, 1, 0), lambda kept, run: F.when(
        F.exists(kept, lambda k: (k["start"] <= run["end"]) & (run["start"] <= k["end"])), kept).otherwise(F.concat(kept, F.array(run))))


def licence_matches(docs: DataFrame, key: str = "doc_id", text: str = "text", limit: float = 0.8,
                    templates: dict[str, list[str]] = TEMPLATES, separator: str = "\n") -> DataFrame:
    """``key, line, licence, dice``: every notice that reaches ``limit``, with the line it starts on.

    Lines count from 0.  Notices do not overlap: the one that shares most with
    its template is given, of equally good licences the first by name.  A notice
    counts only with its template's version number, so unknown versions get no name.
    NULL, empty and wordless texts match nothing; repeated rows report a notice
    once.  Another ``separator`` (a pattern) counts lines by other breaks.
    """
    known = docs.sparkSession.createDataFrame([(n, t) for n, texts in templates.items() for t in texts], "licence string, template string")
    known = [(n, w) for n, w in known.select("licence", split_words(F.col("template"))).collect() if w]
    telling = telling_words([word_pairs(w) for _, w in known], limit)
    lines = F.transform(F.split(F.col(text), separator, -1), split_words)
    found = (docs.where(reduce(or_, [F.lower(text).contains(w) for w in telling]))
             .select(F.col(key).alias("key"), lines.alias("lines"))
             .select("key", F.flatten("lines").alias("words"),
                     F.flatten(F.transform("lines", lambda w, k: F.array_repeat(k, F.size(w)))).alias("line_of")))
    told = F.array_compact(F.transform("words", lambda w, k: F.when(F.array_contains(F.array(*map(F.lit, telling)), w),
                                                                    F.struct(w.alias("word"), k.alias("at")))))
    runs = _let(told, lambda places: F.flatten(F.transform(F.array(*[_template(n, w, limit) for n, w in known]), lambda t: F.flatten(
        F.array_compact(F.transform(_stretches(F.col("words"), places, t), lambda s: _runs(s, t, limit)))))))
    found = found.select("key", "line_of", runs.alias("runs")).where(F.size("runs") > 0)
    return (found.select("key", "line_of", F.explode(_apart(F.col("runs"))).alias("run"))
            .select(F.col("key").alias(key), F.get("line_of", F.col("run.start")).alias("line"), "run.licence", (-F.col("run.less")).alias("dice"))
            .distinct())
