"""Passages found through the index against a plain search, on small invented texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from kessan.llm import phrase_index as px

DOCS = "doc_id long, text string, item_id long, pos int, term string"


def plain_words(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_result(text: str | None, items: list[tuple], window: int) -> tuple:
    words, hit, ids = plain_words(text), set(), set()
    for item_id, item in items:
        item = plain_words(item)
        size = min(window, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                ids.add(str(item_id))
    return len(words), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit)


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(5)
    say = lambda n, size=12: [f"w{draw.randrange(size)}" for _ in range(n)]
    items = [(i, " ".join(say(n))) for i, n in enumerate([1, 2, 4, 5, 9, 30, 30])]
    items += [(9, None), (10, "..."), (11, "same same same same same same"), (3, "Été ÉTÉ"), (12, items[5][1])]
    texts = [" ".join(say(draw.choice([3, 40]))) for _ in range(40)]
    texts += [f"Start, {items[5][1][:40].upper()}; {items[6][1]}!", None, "", "...", "same " * 40, "été éTÉ", "Été, ÉTÉ", "x" * 20000]
    docs = [(i, t, 1, 1, "t") for i, t in enumerate(texts)]
    return docs + [docs[40], (40, "another text with the same id w1", 1, 1, "t"), (None, texts[40], 1, 1, "t")], items


@pytest.mark.parametrize("window", [3, 10])
def test_passages_match_plain_search(spark, corpus, window):
    docs, items = corpus
    found = px.contaminated_documents(spark.createDataFrame(docs, DOCS),
                                      spark.createDataFrame(items, "item_id long, text string"), window)
    expected = [(d[0], *plain_result(d[1], items, window)) for d in docs]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_empty_tables(spark, corpus):
    docs, items = (spark.createDataFrame(corpus[0], DOCS), spark.createDataFrame(corpus[1], "item_id long, text string"))
    assert px.contaminated_documents(docs.limit(0), items).count() == 0
    assert {r.n_hit for r in px.contaminated_documents(docs, items.limit(0)).collect()} == {0}


def test_rare_words_close_together(spark):
    docs = spark.createDataFrame([(1, "b x a y c"), (2, "a " + "x " * 30 + "b c"), (3, "a b"), (4, None)], "doc_id long, text string")
    words = px.item_words(spark.createDataFrame([(1, "a b c")], "item_id long, text string"))
    found = px.proximity_matches(px.postings(docs, words), words, terms=3, reach=5).collect()
    assert [(r.doc.id, r.pos) for r in found] == [(1, 0)]
