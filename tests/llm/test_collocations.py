"""Collocations against plain counting, on small invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from kessan.llm import collocations as co

SCHEMA = "text string, lang string, phrase string, n long, code long"


def plain_collocations(docs: list[tuple], max_words: int, min_count: int, top: int) -> list[tuple]:
    counts, totals = {}, Counter()
    for text, lang in docs:
        seen = counts.setdefault(lang or "und", Counter())
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            seen.update(tuple(words[i:i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    result = []
    for lang, seen in counts.items():
        candidates = {p: a for p, a in seen.items() if len(p) > 1 and a >= min_count}
        inside = lambda p, q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
        rows = []
        for p, a in candidates.items():
            if not any(len(q) > len(p) and 100 * b >= 50 * a and inside(p, q) for q, b in candidates.items()):
                score, _, k = min((1000000 * a * a // (seen[p[:k]] * seen[p[k:]]), k, k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        result += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(result)


def test_collocations_match_plain_counting(spark):
    draw = random.Random(6)
    vocabulary = ["the", "The", "of", "New", "york", "city", "été", "ÉTÉ", "日本", "x", "a b", "w1", "w2", "w3", "w4"]
    say = lambda: "".join(draw.choice(vocabulary) + draw.choice([" ", " ", " ", "\t", "  ", ". ", "\n", "", ","]) for _ in range(60))
    docs = [(say() + draw.choice(["new york city", "new york ", ""]), draw.choice(["en", "en", "fr", None, "und"])) for _ in range(200)]
    docs += [(None, "en"), ("", "de"), ("...", "en"), ("alone", "xx"), ("long " * 20000, "en"), docs[0], docs[0]]
    rows = spark.createDataFrame([(*d, "p", 1, 2) for d in docs], SCHEMA)
    for max_words, top in ((3, 2000), (4, 7)):
        found = sorted(map(tuple, co.collocations(rows, max_words, 10, 50, top).collect()))
        assert found == plain_collocations(docs, max_words, 10, top)


def test_dense_and_sparse_tiles_count_alike(spark, monkeypatch):
    for name, value in {"TILE": 2, "RANKED": 8, "FILTER_BITS": 7}.items():
        monkeypatch.setattr(co, name, value)
    draw = np.random.default_rng(1)
    codes = draw.integers(0, 2**64, 20, np.uint64)
    table = spark.createDataFrame([(int(c), 100 - i) for i, c in enumerate(codes.view(np.int64))], "code long, n long")
    frequent = co.Frequent(table)
    assert frequent.holds(codes).all() and frequent.rank(codes).tolist() == [*range(8)] + [8] * 12
    left, right = codes[draw.geometric(0.2, 999) % 20], codes[draw.geometric(0.2, 999) % 20]
    found = Counter()
    for one, other, n in co.count_in_tiles(left, right, frequent, frequent):
        found.update(dict(zip(zip(one.tolist(), other.tolist()), n.tolist())))
    assert found == Counter(zip(left.tolist(), right.tolist()))


def test_chunks_end_with_pieces(monkeypatch):
    texts = ["one two. three", "four", "", "five six, seven eight", " nine"]
    batch = pa.RecordBatch.from_pydict({"text": texts, "language": [0] * 5})
    monkeypatch.setattr(co, "CHUNK_BYTES", 7)
    parts = list(co.text_words(batch))
    found = [(int(t), bytes(p.data[a:b]).decode()) for p in parts for t, a, b in zip(p.text, p.begins, p.ends)]
    assert len(parts) > 3 and found == [(i, w.strip(".,")) for i, t in enumerate(texts) for w in t.split()]


def test_scores_are_exact_beyond_64_bits(spark):
    big = 999_999_999_999
    counts = spark.createDataFrame([("en", "a", big), ("en", "b", big - 2), ("en", "a b", big - 5)], "lang string, phrase string, n long")
    found = co.scored(counts.where("phrase = 'a b'"), counts).first()
    assert found.score == 1000000 * (big - 5) ** 2 // (big * (big - 2))


def test_no_documents(spark):
    assert co.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
