"""Corpus jobs: functions of a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    bpe, divergence, language_id, line_dedup, mixing, passage_dedup, quality, simhash, text_search, token_counts, url_filter,
    vector_dedup,
)
from tillroll.sources.tables import read_table


def vocabulary() -> str:
    """The byte-level vocabulary of 50,257 ids in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    encoded = bpe.encode_documents(read_table(spark, folder, "documents"), vocabulary())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document's three-word shingles and the group within three bits."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"), length=3, distance=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_weights(sources: list[str | None]) -> list[int]:
    """Weights 5, 2 and 1 by turns over the sources in order."""
    return [(5, 2, 1)[i % 3] for i in range(len(sources))]


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, its source's size and target, and the words that the mix takes."""
    documents = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    size = mixing.word_count(F.col("text"))
    return mixing.mix(documents, source_weights).select(
        "doc_id",
        size.alias("size"),
        "mix.source_size",
        "mix.target",
        (size * F.size("mix.shards")).alias("taken"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document and whether the classifier accepts it."""
    return quality.judged(read_table(spark, folder, "documents")).select("doc_id", "quality_score", "accepted")


#: Stated verdicts for hosts and paths.
URL_RULES = (
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learnt from two thirds of the labelled ones."""
    documents = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = language_id.language(documents.where(~held_out), F.col("text"))
    predicted = documents.select("doc_id", held_out.alias("held_out"), found.alias("found"))
    return predicted.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without lines that repeat elsewhere, and how many went."""
    cleaned = line_dedup.remove_repeated_lines(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", "lines_removed")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings at a cosine of 0.95 or more."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document that repeat an earlier passage of 100 bytes, and a digest of the rest."""
    cleaned = passage_dedup.remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches, among all documents, of every document whose id is divisible by 50."""
    documents = read_table(spark, folder, "documents")
    return text_search.search(documents, documents.where("doc_id % 50 = 0"))


#: Tokens that a model reads at once.
CONTEXT_TOKENS = 4096


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than the context of a model."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = token_counts.count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), pieces)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ from each other, and by which 200 terms from the language."""
    return divergence.source_divergence(read_table(spark, folder, "documents"), limit=200)
