"""Periodic runs against a plain search.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from tillroll.llm import periodic_runs


def plain_runs(words: list, shortest: int = 12) -> list[tuple]:
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        at = 0
        while at < n - period:
            end = at
            while end < n - period and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if length >= max(shortest, 2 * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted(((*run, period) for run, period in found.items()), key=lambda r: (r[0], r[2]))


def made_up_texts() -> list[list[bytes]]:
    rng = random.Random(5)
    texts = [[b"a"] * n for n in (0, 1, 11, 12, 13, 60)]
    for _ in range(400):
        words = rng.choices([b"a", b"b", b"c", b"d"][: rng.randint(1, 4)], k=rng.randint(0, 50))
        for _ in range(rng.randint(0, 4)):
            at, period = rng.randint(0, len(words)), rng.randint(1, 9)
            words[at:at] = (words[at : at + period] or [b"x"]) * rng.randint(1, 9)
        texts.append(words)
    phrase = [b"w%d" % i for i in range(12)]
    texts.append([w for i in range(200) for w in [*phrase, b"n%d" % i]])
    return texts


def test_runs_match_a_plain_search():
    for words in made_up_texts():
        assert periodic_runs.periodic_runs(words) == plain_runs(words)
        assert periodic_runs.periodic_runs(words, 7) == plain_runs(words, 7)


def test_long_loops_take_no_more_than_seconds():
    loop = [b"one"] * 200_000
    assert periodic_runs.periodic_runs(loop) == [(0, 200_000, 1)]
    assert periodic_runs.periodic_runs([b"x", *loop, b"a"]) == [(1, 200_000, 1)]


def test_summary_of_documents(spark):
    texts = [b" \n".join(words).decode() for words in made_up_texts()] + [None, "", " \t", "é  " * 30]
    documents = spark.createDataFrame([(i, t, "clash", 7) for i, t in enumerate(texts)], "doc_id long, text string, runs string, collapsed int")
    rows = periodic_runs.summarize_runs(documents.unionAll(documents.limit(3))).collect()
    assert len(rows) == len(texts) + 3
    for row in rows:
        words = (texts[row["doc_id"]] or "").encode().split()
        runs = plain_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None, None, None)
        assert row[1:5] == (len(runs), *longest)
        assert row["exponent_milli"] == (1000 * longest[1] // longest[2] if runs else None)
        assert row["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(b" ".join(w for i, w in enumerate(words) if i not in dropped)).hexdigest()
    assert periodic_runs.summarize_runs(documents.limit(0)).count() == 0
