"""Runs of lines that repeat, against a brute-force search.  All texts are made up for the tests."""

from __future__ import annotations

import random

from kessan.llm.repeated_lines import without_repeated_runs

SCHEMA = "doc_id long, text string, runs string, row string, text_id long"


def brute_force(texts: list[str], least: int) -> list[str]:
    """Delete every run of ``least`` words or more that occurs earlier, but for the first copy's own lines."""
    split = [[line for line in text.split("\n")] for text in texts]
    gone, seen = set(), {}
    for t, lines in enumerate(split):
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                if sum(len(line.split()) for line in lines[i:j]) >= least:
                    run = tuple(line.strip() for line in lines[i:j])
                    first, at = seen.setdefault(run, (t, i))
                    if (first, at) != (t, i):
                        gone |= {(t, k) for k in range(i, j) if first != t or k >= at + j - i}
    return ["\n".join(line for i, line in enumerate(lines) if (t, i) not in gone) for t, lines in enumerate(split)]


def test_runs_match_brute_force(spark):
    draw = random.Random(4)
    texts = []
    for _ in range(60):
        lines = [" ".join(f"v{k}" for _ in range(1 + k % 4)) for k in (draw.randrange(12) for _ in range(draw.randrange(1, 14)))]
        if texts and draw.random() < 0.5:
            other = draw.choice(texts).split("\n")
            lines += other[draw.randrange(len(other)):]
        texts.append("\n".join(lines))
    rows = [(i, text, "a", "b", 1) for i, text in enumerate(texts)]
    found = without_repeated_runs(spark.createDataFrame(rows, SCHEMA), least_words=9).orderBy("doc_id").collect()
    assert [r.text for r in found] == brute_force(texts, 9)
    assert {(r.runs, r.row, r.text_id) for r in found} == {("a", "b", 1)}


def test_first_copy_stays_where_repeats_overlap_it(spark):
    line = " ".join(["ten"] * 10)
    rows = [(1, "\n".join([line] * 12), None, None, None)]
    assert without_repeated_runs(spark.createDataFrame(rows, SCHEMA)).first().text == "\n".join([line] * 5)


def test_odd_rows(spark):
    """Null ids and texts, repeated rows, blank lines and an empty table."""
    passage = [" ".join(f"p{k}x{j}" for j in range(30)) for k in range(3)]
    text = "\n".join(passage)
    rows = [(1, text), (1, text), (2, "\n\n" + "\n \n".join(passage) + "\n"), (3, None), (4, ""), (5, "\n \n"), (None, "own\n" + text)]
    docs = spark.createDataFrame([(*r, "a", "b", 1) for r in rows], SCHEMA)
    found = [(r.doc_id, r.text) for r in without_repeated_runs(docs).collect()]
    key = lambda row: (row[0] or 0, row[1] or "")
    assert sorted(found, key=key) == sorted(
        [(1, ""), (1, ""), (2, ""), (3, None), (4, ""), (5, "\n \n"), (None, "own\n" + text)], key=key)
    assert without_repeated_runs(docs.limit(0)).columns == docs.columns
    assert without_repeated_runs(docs.limit(0)).count() == 0


def test_filter_on_the_text_does_not_cut_it_again(spark, capsys):
    rows = [(i, " ".join(["ten"] * 60), None, None, None) for i in range(3)]
    cut = without_repeated_runs(spark.createDataFrame(rows, SCHEMA)).where("text <> ''")
    cut.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert [r.doc_id for r in cut.collect()] == [0]
