"""Corpus operators against plain Python versions, on small invented texts with odd rows."""

from __future__ import annotations

import itertools
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kessan.llm import fingerprints as fp
from kessan.llm import licenses
from kessan.llm import toxicity as tx
from kessan.llm import vector_graph
from kessan.llm.licenses import license_matches
from kessan.llm.mixing import mix_copies, mix_documents, source_targets
from kessan.llm.ngram_join import part_keys, signature_tree, similar_candidates, similar_documents, size_bounds
from kessan.llm.quality import fit_ranking, learn_quality, quality, text_statistics
from kessan.llm.repeated_lines import without_repeated_runs
from kessan.llm.sentencepieces import encode_documents, read_model
from kessan.llm.shingles import shingle_sets
from kessan.llm.tables import tokenizer_file
from kessan.llm.vector_graph import near_vectors
from kessan.llm.wordpieces import WORD, WORD_END, PieceCounter, byte_letters, token_count

ODD_TEXTS = [None, "", " ", "\n\n", "one", "two words", "é☃ 😀\x00\ttab  twice ", "long " * 5000, "x" * 30000]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, component string, size int"


def words(draw: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return [f"w{draw.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Invented texts, near copies of some, odd ones, a repeated row and columns with clashing names."""
    draw = random.Random(1)
    texts = [" ".join(words(draw, draw.choice([3, 12, 60, 300]))) for _ in range(60)]
    for text in texts[:25]:
        copy = text.split(" ")
        for _ in range(draw.randrange(4)):
            copy[draw.randrange(len(copy))] = "changed"
        texts += [" ".join(copy), text.upper()]
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", 0, "n", "c", 1) for i, t in enumerate(texts + ODD_TEXTS)]
    return spark.createDataFrame(rows + [rows[5]], SCHEMA)


def test_similar_documents_match_brute_force(corpus):
    def shingles(text: str | None) -> frozenset:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return frozenset(zip(*(found[i:] for i in range(3)))) if len(found) > 2 else frozenset([tuple(found)] if found else [])

    sets = {r.doc_id: shingles(r.text) for r in corpus.collect()}
    for percent in (80, 90):
        low = {i: i for i in sets}
        linked = [(a, b) for a, b in itertools.combinations(sets, 2)
                  if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0]
        for _ in sets:
            for a, b in linked:
                low[a] = low[b] = min(low[a], low[b])
        found = similar_documents(corpus, words=3, percent=percent).collect()
        assert len(found) == corpus.count()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), low[i]) for i, s in sets.items()}


def test_later_copies_of_line_runs_go(spark):
    draw = random.Random(2)
    passage = [" ".join(words(draw, 20)) for _ in range(4)]
    own = lambda k: " ".join(f"own{k}x{j}" for j in range(60))
    rows = [(1, "\n".join([own(1), *passage, own(2)])), (2, "\n".join(["title", *passage])), (3, "\n".join([own(3), *passage[:2]])),
            (4, "\n".join([" " + passage[1], passage[2] + " ", passage[3], own(4)])), (5, None), (6, ""), (7, own(1))]
    found = dict(without_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == {1: rows[0][1], 2: "title", 3: rows[2][1], 4: own(4), 5: None, 6: "", 7: ""}


def test_toxic_passages():
    lexicon = tx.ToxicLexicon({"bad": 5.0, "worse": 6.0}, 0.3, 2.0)
    score, passages = tx.toxic_passages("fine " * 50 + "bad worse " + "fine " * 80 + "bad", lexicon)
    assert score > 0.9 and passages == [(50, 51), (132, 132)]
    assert tx.toxic_passages("", lexicon)[0] < 0.7 and tx.toxic_passages("all is fine", lexicon)[1] == []


def test_maximal_segments_match_their_definition():
    """The best segment comes first; what lies left and right of it is cut the same way."""
    def split(scores, start):
        best = max(((sum(scores[i:j]), i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)),
                   key=lambda x: (x[0], x[1] - x[2]), default=(0, 0, 0))
        if best[0] <= 0:
            return []
        return split(scores[:best[1]], start) + [(start + best[1], start + best[2] - 1)] + split(scores[best[2]:], start + best[2])

    draw = random.Random(5)
    for _ in range(200):
        hits = [(i, draw.uniform(0.1, 4)) for i in range(25) if draw.random() < 0.4]
        scores = [dict(hits).get(i, -1.03) for i in range(25)]
        assert [(a, b) for a, b, _ in tx.maximal_segments(hits, 1.03)] == split(scores, 0)


def test_learned_toxicity_and_quality(spark):
    """Invented labels: toxic texts hold a made-up slur, poor ones are symbols."""
    draw = random.Random(3)
    rows = []
    for i in range(400):
        text = words(draw, 80)
        if i % 4 == 0:
            text[10:12] = ["blorp", "grunk"]
        rows.append((" ".join(text), int(i % 4 == 0)))
    lexicon = tx.fit_lexicon(spark.createDataFrame(rows, "text string, label int"))
    assert set(lexicon.log_odds) >= {"blorp", "grunk"}
    scored = spark.createDataFrame([("w1 w2 blorp w3",), ("w1 w2 w3",), (None,)], "text string").select(tx.toxicity("text", lexicon).score)
    assert [r[0] >= 0.7 for r in scored.collect()] == [True, False, False]
    assert tx.fit_lexicon(spark.createDataFrame([], "text string, label int")).log_odds == {}

    good = [" ".join(words(draw, 50)).capitalize() + "." for _ in range(100)]
    poor = ["### | $$$ ! " * draw.randrange(5, 20) for _ in range(20)]
    model = fit_ranking(np.array([text_statistics(t) for t in good + poor]), np.array([True] * 100 + [False] * 20))
    scores = [r[0] for r in spark.createDataFrame([(good[0],), (poor[0],), (None,)], "text string").select(quality("text", model)).collect()]
    assert scores[0] > 0.3 > scores[1] and all(0 <= s <= 1 for s in scores)


def test_mix_meets_targets(spark, corpus):
    draw = random.Random(6)
    rows = [(i, draw.choice(["a", "b", "c", None]) if i % 3 else "hot", draw.choice([0, 5, 50, 400])) for i in range(9000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    targets = {r.source: r for r in source_targets(sized).collect()}
    assert sum(t.target for t in targets.values()) == pytest.approx(sum(r[2] for r in rows))
    assert all(t.target <= 3 * t.source_size + 1e-6 for t in targets.values())
    first, again = (sorted(map(tuple, mix_copies(x).collect()), key=str) for x in (sized, sized.repartition(7)))
    assert first == again and {r[5] for r in first} <= {0, 1, 2, 3}
    for source, target in targets.items():
        assert abs(sum(r[5] * r[2] for r in first if r[1] == source) - target.target) <= 400
    capped = source_targets(spark.createDataFrame([(0, "a", 10), (1, "b", 90)], sized.schema)).collect()
    assert {r.source: r.target for r in capped} == {"a": 30.0, "b": 70.0}
    assert mix_documents(corpus).columns == corpus.columns


def test_fingerprints_are_homomorphic(spark):
    first, second = "One line here.\nAnother line, it is.", "A third one.\nAnd more lines."
    rows = [(0, first), (1, "\n".join(reversed(first.split("\n")))), (2, second), (3, f"{second}\n{first}"), (4, ""), (5, None)]
    prints = fp.with_fingerprints(spark.createDataFrame(rows, "doc_id long, text string"), {"text": "lanes"})
    lanes = {r.doc_id: r.lanes for r in prints.collect()}
    assert lanes[0] == lanes[1] != lanes[2] and lanes[4] == lanes[5]
    both = spark.createDataFrame([(lanes[0], lanes[2], lanes[3])], "a array<long>, b array<long>, both array<long>")
    a, b, union = both["a"], both["b"], both["both"]
    row = both.select(fp.combine_lanes(a, b), fp.combine_lanes(union, b, -1), fp.likeness(a, a), fp.likeness(a, union)).first()
    assert row[0] == lanes[3] and row[1] == lanes[0] and row[2] == 1.0 and 0 <= row[3] <= 1


def test_fingerprints_compare_versions(spark):
    text = " ".join(f"word{i}a" for i in range(300))
    rows = [(1, text, text, 2), (2, None, "new", 3), (3, "", None, 9), (3, "", None, 9)]
    found = [r.asDict() for r in fp.compared_fingerprints(
        spark.createDataFrame(rows, "doc_id long, text string, edited string, next_id long")).orderBy("doc_id").collect()]
    assert [(r["doc_id"], r["near_edited"], r["near_next"]) for r in found] == [(1, 1, 0), (2, 0, 1), (3, 1, 0), (3, 1, 0)]
    assert found[1]["fingerprint"] == found[2]["fingerprint"] == found[2]["edited_fingerprint"]


def test_likeness_in_all_scripts(spark):
    """Three quarters of a made-up text stay the same, whatever its script and case."""
    draw = random.Random(8)
    scripts = {"latin": ("abcdefghijklmnop", " "), "capitals": ("ABCDEFGHIJKLMNOP", " "), "cyrillic": ("бвгдежзиклмнопрст", " "),
               "chinese": ([chr(0x4E00 + 37 * i) for i in range(400)], ""), "thai": ("กขคงจฉชซญฎฏฐฑฒณดตถทธนบปผฝพฟ", "")}
    rows = []
    for name, (letters, space) in scripts.items():
        text, other = ([("".join(draw.choices(letters, k=5))) for _ in range(400)] for _ in range(2))
        rows.append((name, space.join(text), space.join(text[:300] + other[:100]), space.join(other)))
    prints = fp.with_fingerprints(spark.createDataFrame(rows, "name string, a string, b string, c string"), {x: f"{x}_lanes" for x in "abc"})
    found = prints.select("name", fp.likeness(F.col("a_lanes"), F.col("b_lanes")), fp.likeness(F.col("a_lanes"), F.col("c_lanes"))).collect()
    assert len(found) == 5 and all(near > 0.5 and near > far + 0.15 for _, near, far in found), found


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = learn_quality(docs, labels)
    assert len({r[0] for r in docs.select(quality("text", model)).collect()}) == 1


def test_stages_keep_columns_of_any_name(spark):
    """Extra columns named like those that the operators use themselves."""
    names = ["was_empty", "kept_id", "copies", "taken_id", "row", "runs", "key", "size", "text_hash"]
    docs = spark.createDataFrame([(1, "one text", "a", *names), (2, "another text", None, *names)],
                                 ", ".join(["doc_id long", "text string", "source string", *(f"{n} string" for n in names)]))
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix_sources):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns and {tuple(r)[3:] for r in found.collect()} == {tuple(names)}


def test_license_rules(spark):
    texts = ["Some text\nReleased under the MIT License.", "Redistribution and use in source and binary forms, with or without\n"
             "modification, are permitted provided that the following conditions are met: nothing.",
             "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except\n in compliance with the License.",
             None, "the mit license"]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(license_matches("text")).collect()
    assert [[tuple(m) for m in r[0]] for r in found] == [[("MIT", "notice")], [], [("Apache-2.0", "header")], [], []]


def test_fingerprints_tell_reordered_phrases_apart(spark):
    texts = ["yes Anna saw Maria too\nend", "yes Maria saw Anna too\nend", "end\n\nyes Anna saw Maria too"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    one, other, moved = (r.lanes for r in fp.with_fingerprints(rows, {"text": "lanes"}).orderBy("i").collect())
    assert one != other and one == moved


BSD_TEXT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
3. Neither the name of the University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.
"""
GPL_HEADER = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.

    You should have received a copy of the GNU General Public License
    along with this program.  If not, see <https://www.gnu.org/licenses/>.
"""


def test_official_license_wordings(spark):
    texts = [GPL_HEADER, BSD_TEXT, BSD_TEXT[:BSD_TEXT.index("3. Neither")]]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(license_matches("text")).collect()
    assert [[tuple(m) for m in r[0]] for r in found] == [
        [("GPL-3.0-or-later", "header")], [("BSD-3-Clause", "text")], [("BSD-2-Clause", "text")]]


def test_every_license_rule_and_notice(spark):
    notices = {
        "This project is released under the MIT License.": ("MIT", "notice"),
        "Licensed under the GNU General Public License, version 3.": ("GPL-3.0", "notice"),
        "This work is licensed under the GNU General Public License, version 3.": ("GPL-3.0", "notice"),
        "The code is distributed under the terms of the GPLv2+, see COPYING.": ("GPL-2.0-or-later", "notice"),
        "Licensed under the Apache License, Version 2.0.": ("Apache-2.0", "notice"),
        "Licensed under CC BY-NC 4.0.": ("CC-BY-NC-4.0", "notice"),
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ("CC-BY-SA-4.0", "notice"),
        "// SPDX-License-Identifier: ISC": ("ISC", "spdx"),
        "name: some-package\nLicense: MIT\nversion: 3": ("MIT", "notice"),
        "The documentation and all of the files that can be found in this folder are licensed under the MIT license.": ("MIT", "notice"),
        "Licensed to the Apache Software Foundation (ASF) under one or more\ncontributor license agreements.  See the NOTICE file.\n"
        "The ASF licenses this file to You under the Apache License, Version 2.0\n(the \"License\"); you may not use this file except "
        "in compliance with\nthe License.  You may obtain a copy": ("Apache-2.0", "header"),
        "Distributed under the Boost Software License, Version 1.0.": ("BSL-1.0", "notice"),
        "This program and the accompanying materials are made available under the\nterms of the Eclipse Public License 2.0 which is "
        "available at https://www.eclipse.org/legal/epl-2.0/": ("EPL-2.0", "notice"),
        "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\n"
        "License as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.":
            ("LGPL-2.1-or-later", "header"),
        "  This Source Code Form is subject to the terms of the Mozilla Public\n  License, v. 2.0. If a copy": ("MPL-2.0", "header"),
        "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n    CREATIVE COMMONS": ("CC0-1.0", "text"),
        "                    GNU AFFERO GENERAL PUBLIC LICENSE\n                       Version 3, 19 November 2007\n": ("AGPL-3.0", "text"),
    } | {wording: (name, kind) for name, kind, wording in licenses.RULES}
    several = "/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT */"
    either = "Licensed under either of Apache License, Version 2.0 or MIT license at your option."
    nothing = ["This is not licensed under the MIT License.", "License: see the office on the MIT campus", "They met under the MIT dome.",
               "Eclipse and Boost are licensed under a public name."]
    texts = [*notices, several, either, *nothing]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", license_matches("text")).collect()
    found = {texts[i]: [tuple(m) for m in matches] for i, matches in rows}
    assert found == {text: [proof] for text, proof in notices.items()} | {
        several: [("GPL-2.0-only", "spdx"), ("MIT", "spdx")],
        either: [("Apache-2.0", "notice"), ("MIT", "notice")]} | {text: [] for text in nothing}


def test_piece_counts_match_greedy_search(spark):
    letters, draw = byte_letters(), random.Random(8)
    pieces = {c for c in letters[97:101]} | {"".join(draw.choices("abcd", k=draw.randrange(2, 6))) + draw.choice(["", WORD_END]) for _ in range(60)}

    def greedy(word: str) -> int:
        spelled, count = "".join(letters[b] for b in word.encode()), 0
        while spelled:
            size = next((n for n in range(len(spelled), 0, -1)
                         if spelled[:n] in pieces or n == len(spelled) and spelled + WORD_END in pieces), None)
            if size is None:
                return 1
            spelled, count = spelled[size:], count + 1
        return count

    counter = PieceCounter(pieces)
    for word in ["".join(draw.choices("abcde", [9, 9, 9, 9, 1], k=draw.randrange(1, 15))) for _ in range(500)]:
        assert counter[word] == greedy(word)
    counts = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string").select(token_count("text", list(pieces))).collect()
    assert [r[0] for r in counts][:2] == [0, 0] and len(WORD.findall("it's 10")) == 4


def test_encoding_restores_every_text(corpus):
    model = read_model(tokenizer_file("piece_bpe_32k.model"))
    rows = encode_documents(corpus, model).collect()
    assert len(rows) == corpus.count() and all(r.restored for r in rows)


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_similar_small_sets_always_share_a_key(percent):
    draw = np.random.default_rng(4)
    bounds = size_bounds(percent, 1000)
    for _ in range(20_000):
        common = int(draw.integers(1, 64))
        differ = common * (100 - percent) // percent
        own = int(draw.integers(0, differ + 1))
        values = draw.integers(0, 2**64, common + differ, dtype=np.uint64)
        one, other = np.sort(values[:common + own]), np.sort(np.concatenate([values[:common], values[common + own:]]))
        if differ and min(len(one), len(other)) < 64:
            assert len(np.intersect1d(part_keys(one, percent, bounds), part_keys(other, percent, bounds)))


def test_comparing_texts_needs_little_memory():
    draw = np.random.default_rng(5)
    texts = pa.array([" ".join(f"w{k}" for k in draw.integers(0, 400, 500)) for _ in range(1000)])
    common = draw.integers(0, 2**64, 1000, dtype=np.uint64)
    tree = signature_tree([np.sort(np.append(common, np.uint64(k))) for k in range(600)])
    tracemalloc.start()
    try:
        assert sum(1 for _ in shingle_sets(texts, 5)) == 1000
        hashing = tracemalloc.get_traced_memory()[1]
        tracemalloc.reset_peak()
        assert len(similar_candidates(tree, 80)[0]) == 600 * 599 // 2
        comparing = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert hashing < 25e6 and comparing < 50e6, (hashing, comparing)


def test_near_vectors_match_brute_force(spark):
    draw = np.random.default_rng(9)
    centres = draw.normal(size=(150, 16))
    vectors = np.concatenate([centres, centres[:40] + draw.normal(size=(40, 16)) * 0.1, centres[:1] + draw.normal(size=(60, 16)) * 0.05])
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(vectors)] + [(900, vectors[0].tolist(), 0)]
    odd = [(901, None, 0), (902, [0.0] * 16, 0), (903, [float("nan")] * 16, 0), (904, [None] * 16, 0), (905, vectors[0].tolist(), None)]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    links = {i: [j for j, _, m in rows if j != i and m == label and unit[i] @ unit[j] >= 0.93] for i, _, label in rows}
    assert len(found) == len(rows + odd)
    assert sum(found[i].n_links for i in links) >= 0.98 * sum(map(len, links.values()))
    assert all(found[i].n_links <= len(v) for i, v in links.items()) and all(found[i].kept and not found[i].n_links for i, *_ in odd)
    assert found[900].component_id == found[0].component_id == 0


def test_near_vectors_are_found_across_many_shards(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD_ROWS", 64)
    draw = np.random.default_rng(10)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    first, aside = unit(draw.normal(size=(4000, 64))), draw.normal(size=(4000, 64))
    aside = unit(aside - (aside * first).sum(axis=1, keepdims=True) * first)
    rows = np.concatenate([first, 0.935 * first + np.sqrt(1 - 0.935 ** 2) * aside])
    expected = (rows @ rows.T >= 0.93).sum(axis=1) - 1
    vectors = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in near_vectors(vectors).collect()}
    assert all(found[i] <= n for i, n in enumerate(expected))
    assert sum(found.values()) >= 0.97 * expected.sum()


def test_documents_of_white_space_stay(spark, corpus):
    texts = [" ", "\n\n", "\t", "", None]
    docs = corpus.limit(1).drop("doc_id", "text").crossJoin(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    kept = corpus_pipeline.drop_repeated_lines(spark, docs.select(corpus.columns), "").collect()
    assert sorted(r.doc_id for r in kept) == [0, 1, 2, 3, 4]


def test_pipeline_handles_odd_and_empty_tables(spark, corpus, scratch):
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(60)], "doc_id long, quality int, toxic int")
    for name, docs in (("some", corpus), ("none", corpus.limit(0))):
        docs.write.parquet(f"{scratch}/{name}/documents.parquet")
        labels.write.parquet(f"{scratch}/{name}/labels.parquet")
        result = corpus_pipeline.run(spark, f"{scratch}/{name}")
        assert result.columns == ["doc_id", "piece_ids", "n_pieces", "restored"]
        assert (result.count() > 0) == (name == "some") and result.where("not restored").count() == 0
