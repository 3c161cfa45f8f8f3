"""Divergence of sources against a plain version.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tillroll.llm import divergence

COLUMNS = "doc_id long, text string, lang string, source string, term string, uses int"


def plain(rows: list[tuple], limit: int) -> set[tuple]:
    uses, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        groups[lang].add(source)
        uses[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]
        whole = sum((uses[lang, s] for s in sources), Counter())

        def share(counts: Counter) -> dict[str, int]:
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        by_source, q = {s: share(uses[lang, s]) for s in sources}, share(whole)
        for s, p in by_source.items():
            pairs = [(-sum((p[t] - r[t]) ** 2 // r[t] for t in kept), o.encode(), o) for o, r in by_source.items() if o != s]
            terms = [(-((p[t] - q[t]) ** 2 // q[t]), t.encode(), t) for t in kept if uses[lang, s][t] and p[t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:limit])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return out


def made_up_rows() -> list[tuple]:
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcDEéß中", k=rng.randint(1, 3))) for _ in range(400)]
    rows = []
    for i in range(300):
        source = None if i % 17 == 0 else f"s{min(i % 9, 5)}"
        own = vocabulary[40 * (i % 9) :][:80] + vocabulary[:30]
        text = rng.choice([" ", "-", "\n", "7"]).join(rng.choices(own, k=rng.randint(0, 60)))
        rows.append((i, text, rng.choice(["xx", "yy", None]), source, "clash", 1))
    rows += [(400, None, "xx", "silent", "", 1), (401, "12 34", "zz", "a", "", 1), (402, "one", "zz", "b", "", 1), rows[5]]
    return rows + [(403, "word " * 300_000 + "last", "xx", "s1", "", 1)]


def test_divergence_matches_a_plain_version(spark):
    rows = made_up_rows()
    documents = spark.createDataFrame(rows, COLUMNS).repartition(5)
    for limit in (7, 200):
        found = [tuple(r) for r in divergence.source_divergence(documents, limit).collect()]
        assert len(found) == len(set(found)) and set(found) == plain(rows, limit)
    assert divergence.source_divergence(documents.limit(0)).count() == 0


def test_a_skyband_keeps_what_few_others_surpass():
    rng = np.random.default_rng(1)
    rows = pd.DataFrame({"term": [f"t{i:04}" for i in rng.permutation(1500)], "uses": rng.integers(1, 9, 1500), "lang_uses": rng.integers(9, 40, 1500)})
    values = list(zip(rows["term"], rows["uses"].tolist(), rows["lang_uses"].tolist()))
    surpassed = [sum(u >= uses and n <= lang_uses and t < term for t, u, n in values) for term, uses, lang_uses in values]
    assert set(divergence.skyband(rows, 5)["term"]) == set(rows["term"][np.array(surpassed) < 5])


def test_shares_are_exact_for_large_counts(spark):
    counts, total = [0, 7, 10**12, 3 * 10**14], 10**15 + 7
    want = [1 + 10**9 * (c + 1) // total for c in counts]
    assert divergence.shares(np.array(counts), np.array([total])).tolist() == want
    rows = spark.createDataFrame([(c,) for c in counts], "c long").select(divergence.share(F.col("c"), F.lit(total)))
    assert [r[0] for r in rows.collect()] == want
