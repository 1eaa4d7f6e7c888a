"""Corpus operators against plain Python versions, on small made-up texts."""

import collections
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import (decontamination, licences, line_dedup, mixing, passages, quality, sharding, similarity,
                            token_counts, vector_groups)

SCHEMA = "doc_id long, text string, source string, n_hit string, lines int"
WORDS = "alpha Beta gamma delta été straße kappa lambda omega sigma".split()


def _text(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n)) if n else ""


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, repeated rows, NULLs, empty and long texts."""
    base = _text(1, 300)
    texts = [base, base, base.replace("alpha", "changed", 3), None, "", " \n\t", "one", "one", _text(2, 5000), "ab" * 400,
             _text(3, 40) + "\nshared line\n" + _text(4, 30), " SHARED line \nother", "shared line", _text(5, 90) + base[100:700]]
    made = [(k, t, "big" if k % 3 else None, "x", 1) for k, t in enumerate(texts)]
    return [*made, made[0], (None, "no id", "s", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_match_brute_force(docs, rows, empty):
    raw = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = collections.Counter(t[k:k + 200] for _, t in raw for k in range(len(t) - 199))
    expected = []
    for key, text in raw:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 199):
            if seen[text[k:k + 200]] > 1:
                gone[k:k + 200] = True
        expected.append((key, len(text), int(gone.sum()), bytes(np.frombuffer(text, np.uint8)[~gone])))
    found = passages.remove_repeated_passages(docs, ["doc_id"]).select("document.doc_id", "n_bytes", "n_removed", "kept")
    assert sorted(map(repr, expected)) == sorted(repr((r[0], r[1], r[2], bytes(r[3]))) for r in found.collect())
    assert passages.remove_repeated_passages(empty, ["doc_id"]).count() == 0


def _similar_sets(rows):
    """Each key with its set of shingles, and the least key that its links reach."""
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({k: k + 32 for k in range(65, 91)}))
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = [(r[0], shingles(r[1])) for r in rows if r[0] is not None]
    links = [(a, b) for a, x in sets for b, y in sets if x and y and 100 * len(x & y) >= 80 * len(x | y)]
    least = {k: k for k, _ in sets}
    for _ in sets:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return sets, least


def test_similar_documents_match_brute_force(docs, rows, empty):
    sets, least = _similar_sets(rows)
    found = similarity.similar_groups(docs).where("doc_id is not null").collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == sorted((k, len(x), least[k]) for k, x in sets)
    kept = similarity.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(
        {k for k, x in sets if not x or least[k] == k})
    assert similarity.similar_groups(empty).count() == 0


def test_family_with_links_just_above_and_below_the_limit(spark):
    """Made-up copies of one text, each with its own changed words: few are linked with any one of them."""
    random, base = np.random.default_rng(9), [f"w{k}" for k in range(150)]
    rows = []
    for key in range(80):
        words = list(base)
        for place in random.integers(0, 150, random.integers(1, 5)):
            words[place] = f"x{random.integers(0, 3)}"
        rows.append((key, " ".join(words)))
    sets, least = _similar_sets(rows)
    assert 1 < len(set(least.values())) < 80
    found = similarity.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == least


def test_histograms_never_overstate_a_difference():
    random = np.random.default_rng(5)
    pool = random.integers(0, 2**52, 3000, dtype=np.uint64)
    sets = [np.unique(random.choice(pool, n)) for n in (1, 2, 7, 100, 900, 1100, 5000)] + [np.zeros(0, np.uint64)]
    n = np.array([len(x) for x in sets])
    bins = similarity._histograms(np.repeat(np.arange(len(sets)), n), np.concatenate(sets), similarity._size_buckets(n))
    bins = [np.frombuffer(b, np.uint8) for b in bins.to_pylist()]
    for a, x in zip(bins, sets):
        for b, y in zip(bins, sets):
            assert similarity.least_difference(a, b) <= len(np.setxor1d(x, y))
    assert similarity.least_difference(bins[4], bins[4]) == 0


def test_benchmark_passages_are_cut(spark, docs, empty):
    items = spark.createDataFrame([(1, _text(2, 5000)[:400]), (2, "One"), (3, None), (2, "one")], "item_id long, text string")
    hits = {r[0]: r for r in decontamination.benchmark_hits(docs, items, ["doc_id"]).select("document.doc_id", "n_words", "n_hit", "items").collect()}
    assert hits[3][1:] == (0, 0, []) and hits[6][1:] == (1, 1, ["2"]) and hits[8].n_hit >= 50 and "1" in hits[8][3]
    left = {r.doc_id: r.text for r in decontamination.remove_hits(docs, items).collect()}
    assert 6 not in left and left[3] is None and _text(2, 5000)[:380] not in left[8] and left[9] == "ab" * 400
    assert decontamination.benchmark_hits(docs, items.limit(0), ["doc_id"]).agg(F.sum("n_hit")).first()[0] == 0
    assert decontamination.remove_hits(empty, items).count() == 0


def test_shared_lines(docs, empty):
    found = {r.doc_id: r.lines for r in line_dedup.drop_shared_lines(docs, min_documents=3, keep_first=False, filter_bits=1 << 16).collect()}
    assert found[11].kept_text == "other" and found[12].kept_text == "" and found[3].n_lines == 1 and found[5].n_dropped == 0
    first = {r.doc_id: r.lines for r in line_dedup.drop_shared_lines(docs, min_documents=3, filter_bits=1 << 16).collect()}
    assert first[10].n_dropped == 0 and first[11].n_dropped == 1 and first[12].n_dropped == 1
    assert line_dedup.drop_shared_lines(empty, filter_bits=1 << 16).count() == 0


def test_mix_reads_every_document_and_meets_the_limit(docs, empty):
    mix = mixing.mix_sources(docs, mixing.word_count("text"), max_repeats=2.0).select("document.*", "pass", "schedule").collect()
    assert {r.doc_id for r in mix} == {*range(14), None} and max(r["pass"] for r in mix) <= 1
    assert all(0 <= r.schedule <= 1 for r in mix)
    assert mixing.mix_sources(empty, mixing.word_count("text"), max_repeats=2.0).count() == 0


def test_exponent_meets_the_entropy(spark):
    totals = spark.createDataFrame([(1000,), (100,), (10,)], "tokens long")
    exponent = mixing.fit_exponent(totals, min_entropy=0.9)
    weights = np.array([1000, 100, 10]) ** exponent
    weights /= weights.sum()
    assert abs(-(weights * np.log(weights)).sum() - 0.9) < 1e-4


def test_shards_are_even_and_gapless(spark, empty):
    made = spark.range(2000).select(F.col("id").alias("doc_id"), F.expr("repeat('x', cast(id % 97 as int))").alias("text"))
    dimensions = [sharding.size_dimension(F.octet_length("text"))]
    placed = sharding.shard_documents(made, dimensions, shards=5).select("document.doc_id", "size", "shard")
    found = sharding.number_rows(placed, "shard", "doc_id").toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 5 and sizes.max() < 1.05 * sizes.min()
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard").slot)
    assert sharding.shard_documents(empty, dimensions, shards=4).count() == 0


def test_licences(spark, empty):
    texts = [(1, "text\nReleased under the MIT  License\nmore"), (2, "licensed to nobody"), (3, None), (4, "")]
    found = licences.licence_matches(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert [tuple(r) for r in found] == [(1, 1, "MIT", 1.0)]
    assert licences.licence_matches(empty).count() == 0


def test_licences_across_lines_and_within_paragraphs(spark):
    # Made-up texts around the notices; growing lead-ins put their starts everywhere.
    long = [(name, texts[-1]) for name, texts in licences.TEMPLATES.items() if name in ("MIT", "GPL-3.0", "BSD-3-Clause")]
    rows, expected = [], []
    for name, notice in long:
        for width in (72, 80):
            for lead in range(0, 200, 13):
                expected.append((len(rows), 1, name, 1.0))
                rows.append((len(rows), "word " * lead + "\n * " + "\n * ".join(textwrap.wrap(notice, width)) + "\nafter it"))
    expected.append((len(rows), 0, "MIT", 1.0))
    rows.append((len(rows), "Copyright 2020 Example Ltd. Released under the MIT License. All rights reserved by their owners."))
    expected += [(len(rows), 0, "MIT", 1.0), (len(rows), 0, "CC-BY-4.0", 1.0), (len(rows), 1, "MIT", 1.0)]
    rows.append((len(rows), "Released under the MIT License. Licensed under CC BY 4.0.\nLicensed under the MIT License."))
    found = licences.licence_matches(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_licences_of_near_relatives(spark):
    # Made-up notices; the last four name versions or licences without a template.
    program = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public "
               "License as published by the Free Software Foundation; either version {} of the License, or (at your option) "
               "any later version.")
    notices = {program.format("General", 2): "GPL-2.0", program.format("General", 3): "GPL-3.0",
               program.format("Lesser General", 3): "LGPL-3.0", program.format("Lesser General", "2.1"): "LGPL-2.1",
               program.format("Affero General", 3): "AGPL-3.0",
               licences.BSD_OPENING: "BSD", licences.BSD_TWO_CLAUSES: "BSD-2-Clause",
               licences.BSD_TWO_CLAUSES + licences.BSD_THIRD_CLAUSE: "BSD-3-Clause",
               "Licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0", "Licensed under CC BY 3.0.": "CC-BY-3.0",
               "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International "
               "License.": "CC-BY-NC-ND-4.0",
               program.format("General", 7): None, "Licensed under the Apache License, Version 1.1.": None,
               "Licensed under CC BY 2.5.": None, "Licensed under CC BY-XY 4.0.": None}
    rows = [(i, f"Before it.\n{notice}\nAfter it.") for i, notice in enumerate(notices)]
    found = licences.licence_matches(spark.createDataFrame(rows * 2, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence) for r in found} == {(i, name) for i, name in enumerate(notices.values()) if name}
    assert len(found) == 11 and all(r.line == 1 for r in found)


def test_boundary_tokens_follow_the_rule():
    tokens, sections = np.array([4, 9, 10]), np.array([5, 10])  # the second token has 1 byte in the first section
    assert token_counts.attribute(tokens, sections, "first").tolist() == [2, 1]
    assert token_counts.attribute(tokens, sections, "last").tolist() == [1, 2]
    assert token_counts.attribute(tokens, sections, "most").tolist() == [1, 2]
    assert token_counts.attribute(tokens[:0], np.array([0]), "first").tolist() == [0]


def test_quality_learns_and_scores_odd_texts(spark, docs):
    made = [(k, _text(k, 60) if k % 2 else " ".join(w + "!!" for w in _text(k, 60).upper().split())) for k in range(200)]
    table = spark.createDataFrame(made, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(160)] + [(1, None), (None, 1)], "doc_id long, quality int")
    model = quality.train(table, labels)
    found = quality.score(table, model, ["doc_id"]).select("document.doc_id", "score").where("doc_id >= 160").collect()
    assert all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in found)
    assert quality.score(docs, model, ["doc_id"]).where("score between 0 and 1").count() == docs.count()
    assert quality.train(table, labels.limit(0)).bias == 0


def test_sum_of_squares_equals_all_pairs():
    random = np.random.default_rng(1)
    size = quality.WORD_BUCKETS + 2
    model = quality.FactorisationMachine(0.1, random.normal(size=size), random.normal(size=(size, 3)), np.zeros(2), np.ones(2))
    buckets, values, dense = np.array([3, 9, 70]), np.array([0.5, 0.2, 0.1]), np.array([[0.4, 0.8]])
    at, x = np.append(buckets, [size - 2, size - 1]), np.append(values, dense[0] / 4)
    pairs = sum(model.factors[at[i]] @ model.factors[at[j]] * x[i] * x[j] for i in range(5) for j in range(i))
    expected = 1 / (1 + np.exp(-(0.1 + model.weights[at] @ x + pairs)))
    assert np.allclose(model.scores(np.zeros(3, int), buckets, values, dense), expected)


def test_vector_groups_match_brute_force(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(30, 16))
    made = [(k, (centres[k % 30] + random.normal(0, 0.08, 16)).tolist(), k % 2) for k in range(900)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, made[0][1], None), (904, made[0][1], 0), (905, [None] * 16, 1)]
    rows = spark.createDataFrame(made + odd, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in vector_groups.group_vectors(rows).collect()}
    sound = [*made, odd[4]]
    x = np.array([v for _, v, _ in sound])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([r[2] for r in sound])
    close = (x @ x.T >= 0.93) & (labels[:, None] == labels)
    expected = close.sum() - len(sound)
    assert 0.9 * expected <= sum(r.n_links for r in found.values()) <= expected
    assert all(found[k].n_links == 0 and found[k].kept for k in (900, 901, 902, 903, 905)) and found[904].component_id == 0


def test_ranks_tell_equal_strings():
    data = np.frombuffer(b"abcabcabcx" * 30, np.uint8)
    ranks = passages.ranks(data, 50)
    strings = [data[k:k + 50].tobytes() for k in range(len(data) - 49)]
    assert len(ranks) == len(strings) and len(set(ranks.tolist())) == len(set(strings))
