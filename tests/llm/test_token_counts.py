"""Token counts against the library's own ids.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

from tillroll.llm import token_counts

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model() -> bytes:
    pytest.importorskip("sentencepiece")
    with open(MODEL, "rb") as file:
        return file.read()


def made_up_texts() -> list[str | None]:
    rng = random.Random(6)
    signs = [*"abc  \n\t▁中文字日本語éüß.,-😀　\0", "the", " of", "<s>", "</s>", "ing"]
    texts = ["".join(rng.choices(rng.sample(signs, 7), k=rng.randint(0, 300))) for _ in range(2000)]
    return [*texts, None, "", " ", "x" * 3000, " " * 3000, "a b " * 50_000, "中文" * 2000]


@pytest.mark.parametrize("part_chars, batch_chars", [(1, 10), (50, 1000), (1 << 16, 1 << 20)])
def test_counts_of_parts_add_up(model, part_chars, batch_chars):
    counter = token_counts.TokenCounter(model, part_chars, batch_chars)
    texts = made_up_texts()
    assert counter.counts(texts).tolist() == [len(counter.processor.encode(t or "")) for t in texts]


def test_counts_of_documents(spark, model):
    texts = made_up_texts()
    library = token_counts.TokenCounter(model).processor
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    counted = token_counts.count_tokens(rows.unionAll(rows.limit(2)).repartition(4), MODEL).collect()
    assert len(counted) == len(texts) + 2
    for row in counted:
        text = texts[row["doc_id"]] or ""
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), len(library.encode(text)))
    assert token_counts.count_tokens(rows.limit(0), MODEL).count() == 0
