"""Lines that stay and go.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from tillroll.llm import line_dedup


def edits(a: list, b: list) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def kept(spark, lines: list[str]) -> set[int]:
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").repartition(3)
    return {r["doc_id"] for r in line_dedup.remove_repeated_lines(table).where("lines_removed = 0").collect()}


def test_lines_that_differ_in_numbers_stay(spark):
    rows = [f"{year} {year % 7} {year * 3 % 101} {year * 7 % 97} {year * 5 % 89}" for year in range(1990, 2030)]
    rows += ["Paid 985 euros to account 6632 today", "Paid 12 euros to account 7781 today"]
    assert kept(spark, rows) == set(range(len(rows)))


def test_similar_lines_are_found_as_by_comparing_all(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(3000)]
    lines: list[list[str]] = []
    for _ in range(250):
        words = rng.choices(vocabulary, k=rng.choice([5, 6, 9, 10, 14, 15, 20, 50]))
        lines.append(words)
        for _ in range(rng.randint(0, 2)):
            changed = list(words)
            for _ in range(rng.randint(1, max(1, len(words) // 4))):
                at = rng.randrange(len(changed))
                changed[at : at + rng.randint(0, 1)] = rng.choices(vocabulary, k=rng.randint(0, 1))
            lines.append(changed)
    allowed = lambda a, b: line_dedup.most_edits(np.array([max(len(a), len(b))]), 0.8)[0]
    root = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j in range(max(0, i - 3), i):
            if min(len(a), len(lines[j])) >= 5 and edits(a, lines[j]) <= allowed(a, lines[j]):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    want = {i for i, r in enumerate(root) if r == i}
    found = kept(spark, [" ".join(words) for words in lines])
    assert want <= found and len(found - want) <= 0.05 * (len(lines) - len(want))


def test_a_frequent_sequence_is_cut_into_parts(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "PART", 10)
    lines = [f"the same three words before number {i % 60} and {i % 60 + 7} then word{i % 60} word{i % 60}b" for i in range(120)]
    lines = [line + (" more" if i >= 60 else "") for i, line in enumerate(lines)]
    assert kept(spark, lines) == set(range(60))
