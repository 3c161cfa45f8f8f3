"""Token counts of whole texts under a sentencepiece model, without keeping the tokens.

Texts are encoded in batches of about equal bytes, and only the lengths leave the
function.  A long text is split where no piece of the vocabulary holds the two
neighbouring characters side by side.  Pieces grow by merging neighbours into
other pieces, so none can span such a place and the counts of the parts add up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longest part of a text that is encoded at once, and characters per batch.
PART_CHARS = 1 << 16
BATCH_CHARS = 1 << 20
#: The sign that stands for a space within pieces.
SPACE_SIGN = "▁"
#: A sign that no piece holds; it keeps a part from being taken for the start of a text.
GUARD = "\n"


class TokenCounter:
    """Counts tokens with a sentencepiece model given as bytes."""

    def __init__(self, model: bytes, part_chars: int = PART_CHARS, batch_chars: int = BATCH_CHARS):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        self.part_chars, self.batch_chars = part_chars, batch_chars
        ids = range(self.processor.vocab_size())
        pieces = [self.processor.id_to_piece(i) for i in ids if not (self.processor.is_byte(i) or self.processor.is_control(i))]
        self.joined = {piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)}
        if any(GUARD in pair for pair in self.joined):
            raise ValueError("the vocabulary joins line breaks with other signs")
        self.guard_tokens = len(self.processor.encode(GUARD))

    def parts(self, text: str) -> Iterator[str]:
        """``text`` in order, split at safe places only; later parts begin with the guard."""
        start, guard = 0, ""
        while len(text) - start > self.part_chars:
            end = start + self.part_chars
            while end < len(text) and text[end - 1 : end + 1].replace(" ", SPACE_SIGN) in self.joined:
                end += 1
            yield guard + text[start:end]
            start, guard = end, GUARD
        if start < len(text):
            yield guard + text[start:]

    def batches(self, texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
        """Parts of all texts in batches of about equal size, with the place of each part's text."""
        owners, parts, size = [], [], 0
        for owner, text in enumerate(texts):
            for part in self.parts(text or ""):
                owners.append(owner)
                parts.append(part)
                size += len(part)
                if size >= self.batch_chars:
                    yield owners, parts
                    owners, parts, size = [], [], 0
        if parts:
            yield owners, parts

    def counts(self, texts: list[str | None]) -> np.ndarray:
        total = np.zeros(len(texts), np.int64)
        last = -1
        for owners, parts in self.batches(texts):
            for owner, ids in zip(owners, self.processor.encode(parts, num_threads=1)):
                total[owner] += len(ids) - (self.guard_tokens if owner == last else 0)
                last = owner
        return total


@lru_cache(maxsize=2)
def token_counter(model: bytes) -> TokenCounter:
    """One counter for all batches of a Python worker."""
    return TokenCounter(model)


def token_count(text: Column, model_path: str) -> Column:
    """Tokens of ``text`` without begin, end or other added tokens; null and empty texts have none.

    The model file is read once, where the job is planned, and sent along with the function.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = token_counter(model)
        for batch in batches:
            yield pa.array(counter.counts(batch.to_pylist()))

    return count(text)


def count_tokens(documents: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` to every row of ``documents``.

    Rows are judged one by one, so repeated rows get the same counts.  Columns of
    these names in the input are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.withColumns({"n_bytes": F.octet_length(text).cast("long"), "n_tokens": token_count(text, model_path)})
