"""Corpus operators against brute force, exact round trips and known answers.

All texts, urls and vectors here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from tillroll.llm import (
    bpe, components, language_id, line_dedup, mixing, passage_dedup, quality, simhash, text_search, url_filter, vector_dedup,
)

DOCUMENTS = "doc_id long, text string, lang string, source string, component_id string, mix int"
#: Syllables of two invented languages.
SYLLABLES = {"aa": ["ka", "to", "mi", "ren", "su", "lo"], "bb": ["écht", "vor", "ü", "gen", "schw", "er"]}


def prose(seed: int, words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    made = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)]
    lines = [" ".join(made[i : i + 12]).capitalize() + "." for i in range(0, words, 12)]
    return "\n".join(lines)


def odd_documents() -> list[tuple]:
    """Prose with copies, near copies, null, empty and blank texts, and one long text."""
    rows = [(i, prose(i, 60 + i), "aa", f"s{i % 3}") for i in range(30)]
    rows += [(100 + i, prose(i, 60 + i), None, None) for i in range(5)]
    rows += [(200 + i, prose(i, 60 + i).replace("ka", "kaka", 1), "aa", "s1") for i in range(10, 15)]
    rows += [(300, None, None, None), (301, "", "aa", "s0"), (302, " \t\n", None, "s0"), (303, "One", "aa", "s2")]
    rows += [(304, prose(9, 20_000), "aa", "s1"), rows[3]]
    return [(*row, "clash", 1) for row in rows]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(odd_documents(), DOCUMENTS).repartition(3).persist()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def groups_of(size: int, linked) -> list[int]:
    root = list(range(size))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i in range(size):
        for j in range(i):
            if linked(i, j):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(size)]


def test_components_follow_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (5, 4)]
    found = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_url_rules_and_learnt_verdicts(spark):
    hosts = ["www.katomi.example.com", "lo-ren.example.net", "casino-win.example.com", "m.free-bets.example.net"]
    urls = [f"https://{hosts[i % 4]}/en/{i}?a=1" for i in range(80)]
    urls += ["HTTP://A.Example.ORG/es/1#x", "http://notorg/en/", "https://b.org", None, "no scheme", "", "x://CASINO.com/fr/"]
    page = "<p>katomi loren sumi win free katomi to mi ka lo ren</p>"
    pages = spark.createDataFrame([(i, u, page if i % 7 else None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    rules = [url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "example.org", "/es/"), url_filter.Rule("allow", "com", "/fr/")]
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert [found[i]["verdict"] for i in range(4)] == ["allow", "allow", "block", "block"]
    assert found[80][1:5] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert found[81]["rule"] is None and found[82][1:4] == ("b.org", "", None)
    assert all(found[i][1:4] == ("", "", None) for i in (83, 84, 85))
    assert found[86][1:5] == ("casino.com", "/fr/", "com/fr/", "allow")
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_unlisted_words_are_learnt_from_what_pages_say(spark):
    shop, prose = "<p>buy viagra here, katomi loren</p>", "<p>katomi loren sumi pharma to mi ka lo ren</p>"
    urls = [(i, f"https://{'pharmadeal' if i % 3 == 0 else 'katomiloren'}.example.com/{i}", shop if i % 3 == 0 else prose) for i in range(60)]
    # no text of its own, a repeated row, a very long url, and words that no page holds
    urls += [(60, "https://my-pharmadeal.example.net/", None), (60, "https://my-pharmadeal.example.net/", None)]
    urls += [(61, "https://sumi.example.com/" + "katomi" * 5000, ""), (62, "https://zzqqy.example.com/", prose)]
    found = url_filter.judge_urls(spark.createDataFrame(urls, "page_id long, url string, html string"), []).collect()
    assert len(found) == len(urls)
    assert {r["page_id"] for r in found if r["verdict"] == "block"} == {*range(0, 60, 3), 60}


def test_segmentation_takes_the_likeliest_words(spark):
    counts = {"free": 50, "bets": 40, "freeb": 1, "ets": 1}
    assert url_filter.split_run("freebets", counts, 92) == ["free", "bets"]
    assert url_filter.split_run("xyfreezz", counts, 92) == ["xy", "free", "zz"]
    runs = spark.createDataFrame([("freebets",), ("77",), ("q",)], "run string")
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert dict(url_filter.split_runs(runs, table, 92).collect()) == {"freebets": ["free", "bets"], "77": [url_filter.NUMBER], "q": ["q"]}


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(documents, nothing):
    rows = sorted({(r["doc_id"], r["text"]) for r in documents.collect()}, key=lambda r: r[0])
    prints = [plain_fingerprint(text) for _, text in rows]
    roots = groups_of(len(rows), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    want = {rows[i][0]: (prints[i], rows[roots[i]][0]) for i in range(len(rows))}
    got = simhash.near_duplicate_groups(documents, 3, 3).collect()
    assert len(got) == documents.count()
    assert {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in got} == want
    kept = simhash.keep_first_of_groups(documents, 3, 3)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for _, c in want.values()})
    assert simhash.near_duplicate_groups(nothing, 3, 3).count() == 0


def test_near_tiles_lose_no_group():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 1 << 64, 40, np.uint64)
    values = np.unique(np.concatenate([base, base ^ np.uint64(5), base ^ np.uint64(1 << 40), rng.integers(0, 1 << 64, 300, np.uint64)]))
    links = simhash.compare_tiles(values, values, 3).to_numpy().view(np.uint64)
    place = {int(v): i for i, v in enumerate(values)}
    pairs = {(place[int(max(a, b))], place[int(min(a, b))]) for a, b in links}
    near = lambda i, j: (int(values[i]) ^ int(values[j])).bit_count() <= 3
    assert groups_of(len(values), lambda i, j: (i, j) in pairs) == groups_of(len(values), near)


VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_encoding_equals_the_tokenizers_library(spark, documents):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(VOCABULARY)
    rng = random.Random(4)
    signs = [*map(chr, range(1, 256)), "  ", "\n\n", "\u3000", "\u2028", "中", "😀", "<|endoftext|>", "'ll", "the", " of"]
    texts = ["".join(rng.choices(rng.sample(signs, 6), k=rng.randint(0, 40))) for _ in range(3000)]
    texts += [r["text"] for r in documents.collect()]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in bpe.encode_documents(rows, VOCABULARY).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids and row["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(rows.limit(0), VOCABULARY).count() == 0


def test_repeated_and_similar_lines_stay_once(spark, nothing):
    long = prose(1, 60).replace("\n", " ")
    rows = [
        (1, f"{long}\nShort line.\n{prose(2, 12)}", "s", 9),
        (2, f"Short line.\n{long.upper()}!\n{prose(3, 12)}", "s", 9),  # the same words
        (3, long.replace(" ", " kato ", 1), "s", 9),  # one more word
        (4, None, "s", 9), (5, "", None, 9), (6, prose(4, 12), "s", 9), (6, prose(4, 12), "s", 9),
        (None, prose(2, 12), None, 9),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lines_removed int")
    got = sorted(((r["doc_id"] or 0, r["text"], r["lines_removed"]) for r in line_dedup.remove_repeated_lines(table).collect()), key=str)
    by_id = {i: (text, n) for i, text, n in got}
    assert len(got) == len(rows) and by_id[2] == (prose(3, 12), 2)
    assert by_id[4] == (None, 0) and by_id[5] == ("", 0) and by_id[6] == (prose(4, 12), 0)
    assert (by_id[0][1], by_id[1][1]) == (0, 1)  # a row without a doc_id comes first
    assert line_dedup.remove_repeated_lines(nothing).count() == 0


def kept_lines(spark, lines: list[str]) -> list[int]:
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    return sorted(r["doc_id"] for r in line_dedup.remove_repeated_lines(table).where("lines_removed = 0").collect())


def test_lines_with_changed_words_go(spark):
    rng, lines = random.Random(5), []
    for i in range(150):
        words = [f"{prose(1000 * i + j, 1)[:-1]}x{'abcdefghij'[j % 10]}" for j in range(10 + i % 20)]
        changed = list(words)
        for at in rng.sample(range(len(words)), len(words) // 5):
            changed[at] = prose(rng.randrange(10**6), 1)[:-1] + "q"
        lines += [" ".join(words), " ".join(changed)]
    assert kept_lines(spark, lines) == list(range(0, 300, 2))


def test_reordered_line_hides_no_similar_one():
    words = np.arange(10, dtype=np.uint16)
    changed = np.append(words[:9], np.uint16(300))
    rows = pd.DataFrame({"key": [1, 2, 3], "words": [w.tobytes() for w in (words, words[::-1], changed)], "sequence": [7, 7, 7]})
    assert line_dedup.link_similar(rows, 0.8).to_numpy().tolist() == [[3, 1]]


def test_short_and_unspaced_lines_go(spark):
    lines = ["To be kept.", "To be kept.", "Page 1", "Page 2", "今天的天气很好我们去公园", "今天的天气很好我们去花园", " ", " "]
    assert kept_lines(spark, lines) == [0, 2, 3, 4, 6, 7]


def test_search_equals_exhaustive_scoring(spark, documents):
    bags = {r["doc_id"]: text_search.bag((r["text"] or "").encode()) for r in documents.distinct().collect()}
    unique = documents.dropDuplicates(["doc_id"])
    average = sum(size for _, _, size in bags.values()) / len(bags)
    held = {}
    for words, _, _ in bags.values():
        for word in words:
            held[word] = held.get(word, 0) + 1
    found = {}
    queries = unique.where("doc_id % 10 = 0")
    for r in text_search.search(unique, queries.union(queries.limit(3)), k=5).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = r["score"]
    for query in [q for q in bags if q % 10 == 0]:
        scores = []
        for words, counts, size in bags.values():
            tf = dict(zip(words, counts))
            weight = lambda w: tf[w] * 2.2 / (tf[w] + 1.2 * (0.25 + 0.75 * size / average))
            rare = lambda w: math.log1p((len(bags) - held[w] + 0.5) / (held[w] + 0.5))
            scores.append(sum(rare(w) * weight(w) for w in bags[query][0] if w in tf))
        want = [s for s in sorted(scores, reverse=True)[:5] if s > 0]
        assert [v for _, v in sorted(found.get(query, {}).items())] == pytest.approx(want)
    assert text_search.search(unique.limit(0), unique.limit(0)).count() == 0


def test_a_slice_read_in_pieces_returns_only_the_best_of_all():
    rng = np.random.default_rng(5)
    texts = [b" ".join(b"w%d" % w for w in rng.zipf(1.3, size) % 500) for size in rng.integers(0, 60, 900)]
    texts[700:720] = [texts[0]] * 20
    bags = [text_search.bag(text) for text in texts]
    held = Counter(word for words, _, _ in bags for word in words.tolist())
    queries = pd.DataFrame({"asks": True, "id": range(30), "words": [b[0] for b in bags[:30]]})
    queries["held"] = queries["words"].map(lambda words: np.array([held[w] for w in words.tolist()], np.int32))
    documents = pd.DataFrame({"asks": False, "id": range(900), "text": texts})
    search = lambda *pieces: text_search.search_slice(iter(pieces), 900, 30.0, 10).reset_index(drop=True)
    rows = pd.concat([queries, documents], ignore_index=True)
    whole, pieces = search(rows), search(rows[:20], rows[20:35], rows[35:400], rows[400:])
    pd.testing.assert_frame_equal(whole, pieces)
    assert pieces.groupby("query_id").size().max() == 10
    assert pieces[pieces["query_id"] == 0]["doc_id"].tolist() == [0, *range(700, 709)]
    for query in range(30):
        scores = np.zeros(900)
        for doc, (words, counts, size) in enumerate(bags):
            for word, count in zip(words.tolist(), counts.tolist()):
                if word in bags[query][0]:
                    scores[doc] += math.log1p((900 - held[word] + 0.5) / (held[word] + 0.5)) * count * 2.2 / (count + 1.2 * (0.25 + 0.75 * size / 30))
        want = [s for s in sorted(scores, reverse=True)[:10] if s > 0]
        assert pieces[pieces["query_id"] == query]["score"].tolist() == pytest.approx(want)


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 16))
    near = base[:60].repeat(5, axis=0) + rng.normal(scale=0.08, size=(300, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, near]))]
    rows += [(900 + i, rows[0][1]) for i in range(4)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in vector_dedup.near_duplicate_vectors(table).collect()}
    units = np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    found = sum(got[i]["n_links"] for i, _ in rows)
    assert all(got[i]["n_links"] <= n for (i, _), n in zip(rows, linked.sum(axis=1) - 1))
    assert found >= 0.97 * (linked.sum() - len(rows))
    assert all(tuple(got[i])[1:] == (0, i, True) for i, _ in odd)
    assert got[902]["component_id"] == 0 and not got[902]["kept"]
    assert vector_dedup.near_duplicate_vectors(table.limit(0)).count() == 0


def test_vectors_of_several_lengths_link_within_their_length(spark):
    rng = np.random.default_rng(6)
    vectors = [rng.normal(size=8 if i % 3 else 5).tolist() for i in range(60)]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(100 + i, [2 * x for x in v]) for i, v in enumerate(vectors)]
    rows.append((200, vectors[0] + [0.0]))  # equal but for a further component
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in vector_dedup.near_duplicate_vectors(table).collect()}
    cosine = lambda a, b: len(a) == len(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95
    for i, v in rows:
        linked = [j for j, w in rows if cosine(v, w)]
        assert got[i]["n_links"] == len(linked) - 1 and got[i]["component_id"] == min(linked)


def check_links(spark, vectors: np.ndarray) -> None:
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(units)], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r["n_links"] for r in vector_dedup.near_duplicate_vectors(table).collect()}
    assert [got[i] for i in range(len(units))] == ((units @ units.T >= 0.95).sum(axis=1) - 1).tolist()


def test_every_link_of_a_dense_group_counts(spark):
    rng = np.random.default_rng(3)
    dense = rng.normal(size=32) + rng.normal(scale=0.2, size=(6000, 32))
    check_links(spark, np.concatenate([dense, rng.normal(size=(6000, 32))]))


def test_pairs_beside_a_dense_group_are_found(spark, monkeypatch):
    rng = np.random.default_rng(4)
    dense = rng.normal(size=32) + rng.normal(scale=0.1, size=(700, 32))
    pairs = rng.normal(size=(200, 32)).repeat(2, axis=0) + rng.normal(scale=0.05, size=(400, 32))
    monkeypatch.setattr(vector_dedup, "PART", 300)
    check_links(spark, np.concatenate([dense, pairs]))


def test_repeated_passages_match_brute_force(documents, nothing):
    seen, want = set(), {}
    for doc_id, text in sorted({(r["doc_id"], r["text"] or "") for r in documents.collect()}):
        raw = text.encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            passage = raw[at : at + 100]
            if passage in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(passage)
        want[doc_id] = bytes(b for b, g in zip(raw, gone) if not g), len(re.findall(b"\1+", gone))
    for together in (10_000, 1):
        got = passage_dedup.remove_repeated_passages(documents, together=together).collect()
        assert {r["doc_id"]: (bytes(r["kept"]), len(r["spans"])) for r in got} == want
    assert passage_dedup.remove_repeated_passages(nothing).count() == 0


def test_classifier_keeps_prose_and_drops_junk(spark, nothing):
    junk = [lambda t: t.upper(), lambda t: t.replace(" ", "%%% ### "), lambda t: t.replace(" ", " | "), lambda t: " ".join(w + " " + w + " " + w for w in t.split())]
    rows = [(i, prose(i, 100), 1) for i in range(300)] + [(1000 + i, junk[i % 4](prose(500 + i, 100)), 0) for i in range(60)]
    table = spark.createDataFrame(rows + [(2000, None, 0), (2001, "", 0)], "doc_id long, text string, accepted int")
    got = {r["doc_id"]: r["accepted"] for r in quality.judged(table).collect()}
    assert all(got[i] for i, _, good in rows if good)
    assert sum(got[i] for i, _, good in rows if not good) <= 6
    assert not got[2000] and not got[2001]
    assert quality.judged(nothing).count() == 0


def test_languages_of_held_out_texts(spark, nothing):
    rows = [(i, prose(i, 40, lang), lang) for i in range(200) for lang in SYLLABLES]
    rows += [(900, None, "aa"), (901, "12 + 3", "bb"), (902, "", None), (903, "½ + ²", "aa")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.language(table.where("doc_id < 120"), F.col("text"), texts_per_language=100)
    got = table.where("doc_id >= 120").select("doc_id", "lang", found.alias("found")).collect()
    right = [r["lang"] == r["found"]["lang"] for r in got if r["doc_id"] < 900]
    assert sum(right) >= 0.97 * len(right)
    assert all(tuple(r["found"]) == ("und", 0.0) for r in got if r["doc_id"] >= 900)
    untaught = table.select(language_id.language(nothing, F.col("text")).lang.alias("lang")).distinct().collect()
    assert [r["lang"] for r in untaught] == ["und"]


def test_shares_stop_at_three_times_a_source():
    assert mixing.share_out([10, 1, 100], [5, 2, 1], 3) == [30, 3, 78]
    assert mixing.share_out([0, 10], [5, 2], 3) == [0, 10]


def test_mix_comes_near_its_targets(spark, nothing):
    rows = [(i, prose(i, 5 + i % 40), "b" if i % 3 else "a" if i % 2 else None, 5) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, mix int")
    mixed = mixing.mix(table, lambda sources: [5, 2, 1][: len(sources)], block_words=500, shard_words=2_000)
    assert mixed.columns == table.columns
    taken = mixing.word_count(F.col("text")) * F.size("mix.shards")
    for row in mixed.groupBy("source", "mix.target").agg(F.sum(taken).alias("taken"), F.max(F.size("mix.shards")).alias("most")).collect():
        # the last document picked brings a source at least within half a document of its target
        assert abs(row["taken"] - row["target"]) <= 44 / 2 and row["most"] <= 3
    shards = mixed.select(F.explode("mix.shards").alias("s")).groupBy("s").count().collect()
    assert len(shards) == round(sum(len(r[1].split()) for r in rows) / 2_000)
    again = mixing.mix(table, lambda sources: [5, 2, 1][: len(sources)], block_words=500, shard_words=2_000)
    assert sorted(map(str, mixed.collect())) == sorted(map(str, again.collect()))
    assert mixing.write_order(mixed).count() == sum(r["count"] for r in shards)
    assert mixing.mix(nothing, lambda sources: [1] * len(sources)).count() == 0


def test_pipeline_stages_keep_the_columns(spark, documents):
    import corpus_pipeline

    columns = ["doc_id", "text", "lang", "source"]
    docs = documents.select(columns)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == columns
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert encoded.where("size(ids) > 0 and decoded <> ''").count() > 20
