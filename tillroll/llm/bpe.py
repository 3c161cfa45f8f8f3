"""Byte-pair encoding and decoding of whole texts.

Encoding splits a text at special tokens and then into words, and encodes each
word by backtracking: an Aho-Corasick automaton gives the longest vocabulary
token at every position, a token is taken only if a pair-compatibility table
says that merging would leave it and the one before it as they are, and a dead
end steps back to a shorter token.  The result equals applying the merges in
order, in time linear in the text.  Decoding copies byte ranges out of one
buffer that an offset table indexes.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The word split of byte-level BPE vocabularies.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A space between other white space, where a text can't be cut into words.
SPACE = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
INNER_SPACE = f"{SPACE} ({SPACE}|$)"
#: Marks that are words of their own after letters.
SENTENCE_MARKS = (".", ",", ";", ":", "!", "?")
#: Bytes of text encoded together, which bounds what a task holds beside its input.
ENCODE_STEP = 1 << 20
#: Tokens decoded at once, which bounds the index arrays of a very long text.
DECODE_STEP = 65_536


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Remembered(dict):
    """Answers of a function by argument; emptied when it holds `most`, to bound memory."""

    def __init__(self, answer: Callable, most: int) -> None:
        self.answer, self.most = answer, most

    def __missing__(self, key):
        value = self.answer(key)
        if len(self) >= self.most:
            self.clear()
        self[key] = value
        return value


class Codec:
    """Encoder and decoder of one byte-level BPE vocabulary file (JSON)."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        as_byte = byte_characters()
        vocab = spec["model"]["vocab"]
        # Tokens are numbered by the time they form: single bytes, then merges in order.
        single = [token for token in vocab if len(token) == 1]
        number = {token: i for i, token in enumerate(single)}
        self.halves: list[tuple[int, int] | None] = [None] * len(single)
        self.merged: dict[tuple[int, int], int] = {}
        for merge in spec["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = number[left], number[right]
            number[left + right] = self.merged[pair] = len(self.halves)
            self.halves.append(pair)
        self.ids = [0] * len(self.halves)
        self.lengths = [0] * len(self.halves)
        self.longest = ahocorasick.Automaton()
        texts = {i: token.encode() for token, i in self._special(spec)}
        for token, i in number.items():
            raw = bytes(as_byte[c] for c in token)
            self.ids[i], self.lengths[i] = vocab[token], len(raw)
            self.longest.add_word(raw.decode("latin-1"), i)
            texts[vocab[token]] = raw
        self.longest.make_automaton()
        self.packed = [array("i", [i]).tobytes() for i in self.ids]
        self.shorter = [self._next_prefix(token, number) for token in number]
        self.special = dict(self._special(spec))
        names = sorted(self.special, key=len, reverse=True)
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.offsets = np.zeros(max(texts) + 2, np.int64)
        self.offsets[[i + 1 for i in texts]] = [len(raw) for raw in texts.values()]
        np.cumsum(self.offsets, out=self.offsets)
        self.sizes = np.diff(self.offsets)
        self.buffer = np.frombuffer(b"".join(texts[i] for i in sorted(texts)), np.uint8)
        self.pairs = Remembered(self._compatible, 100_000)
        self.words = Remembered(self._encode_word, 20_000)
        self.after_space = Remembered(self._encode_after_space, 100_000)

    @staticmethod
    def _special(spec: dict) -> list[tuple[str, int]]:
        return [(token["content"], token["id"]) for token in spec.get("added_tokens", [])]

    @staticmethod
    def _next_prefix(token: str, number: dict[str, int]) -> int:
        """The longest vocabulary token that begins this one; -1 for a single byte."""
        return next((number[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in number), -1)

    def _compatible(self, pair: int) -> bool:
        """Whether merging the joined text of two tokens gives just these two.

        Undoes their merges from the latest back.  At each moment the pieces on
        both sides of the seam must not merge earlier than the piece that took
        one of them away; of equal merges the one further left comes first.
        """
        a, b = divmod(pair, len(self.halves))
        before = len(self.halves)
        while self.merged.get((a, b), before) >= before:
            if self.halves[a] and (a > b or not self.halves[b]):
                before, a = a, self.halves[a][1]
            elif self.halves[b]:
                before, b = b + 1, self.halves[b][0]
            else:
                return True
        return False

    def _encode_word(self, word: str) -> bytes:
        """Ids of one word as packed 32-bit integers."""
        raw = word if word.isascii() else word.encode().decode("latin-1")
        size, lengths, shorter, pairs, base = len(raw), self.lengths, self.shorter, self.pairs, len(self.halves)
        taken: list[int] = []
        dead = set()
        at, before, longest = 0, -1, self.longest.iter_long(raw)
        while at < size:
            _, token = next(longest)
            end, shortened = at + lengths[token], False
            while end in dead or before >= 0 and not pairs[before * base + token]:
                token, shortened = shorter[token], True
                while token < 0:  # nothing fits here: step back and shorten the token before
                    dead.add(at)
                    token = taken.pop()
                    at -= lengths[token]
                    before, token = taken[-1] if taken else -1, shorter[token]
                end = at + lengths[token]
            taken.append(token)
            at, before = end, token
            if shortened:
                longest = self.longest.iter_long(raw, at)
        return b"".join([self.packed[i] for i in taken])

    def _encode_words(self, text: str) -> bytes:
        return b"".join([self.words[w] for w in WORDS.findall(text)])

    def _encode_after_space(self, piece: str) -> bytes:
        if piece.isalpha():
            return self._encode_word(" " + piece)
        if piece[-1:] in SENTENCE_MARKS and piece[:-1].isalpha():
            return self.after_space[piece[:-1]] + self.words[piece[-1]]
        return self._encode_words(" " + piece)

    def _encode_text(self, text: str) -> bytes:
        parts = self.at_special.split(text) if self.at_special else [text]
        ids = self.special
        return b"".join(array("i", [ids[p]]).tobytes() if p in ids else self._encode_words(p) for p in parts)

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; special tokens in it count as themselves."""
        return np.frombuffer(self._encode_text(text or ""), np.int32)

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Ids of many texts; a null text has none.

        A space always begins a word unless it stands between white space.  Other
        texts are cut at their spaces, and every distinct piece is encoded once.
        """
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, INNER_SPACE)
        for name in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, name))
        pieces = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        starts = pieces.offsets.to_numpy()[:-1]
        coded = pieces.flatten().dictionary_encode()
        places = coded.indices.to_numpy().copy()
        known = [self.after_space[piece] for piece in coded.dictionary.to_pylist()]
        # what precedes the first space, or all of a text that wasn't cut, stands for itself
        places[starts] = len(known) + np.arange(len(starts))
        first = pc.list_element(pieces, 0)
        known += [self._encode_text(t) for t in pc.if_else(whole, texts, first).to_pylist()]
        sizes = np.array([len(ids) // 4 for ids in known])
        begins = np.cumsum(sizes) - sizes
        taken = sizes[places]
        shift = begins[places] - (np.cumsum(taken) - taken)
        ids = np.frombuffer(b"".join(known), np.int32)[np.repeat(shift, taken) + np.arange(taken.sum())]
        ends = np.concatenate([[0], np.cumsum(np.add.reduceat(taken, starts))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids; broken UTF-8 becomes replacement characters."""
        out = []
        for at in range(0, len(ids), DECODE_STEP):
            step = ids[at : at + DECODE_STEP]
            start, length = self.offsets[step], self.sizes[step]
            shift = start - (np.cumsum(length) - length)
            out.append(self.buffer[np.repeat(shift, length) + np.arange(length.sum())].tobytes())
        return b"".join(out).decode("utf-8", errors="replace")

    def decode_all(self, rows: pa.Array) -> pa.Array:
        """The texts of many sequences of ids; null gives the empty text."""
        ids, ends = rows.values.to_numpy(), rows.offsets.to_numpy()
        empty = rows.is_null().to_pylist()
        return pa.array(["" if e else self.decode(ids[a:b]) for e, a, b in zip(empty, ends, ends[1:])], pa.string())


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> Codec:
    """One codec for each vocabulary and Python process."""
    return Codec(vocabulary)


def slices(texts: pa.Array) -> Iterator[slice]:
    """Runs of texts of about ENCODE_STEP bytes; a longer text has one of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + ENCODE_STEP, side="right")))
        yield slice(at, to)
        at = to


def encode_documents(documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """`doc_id`, `ids` and `decoded`, the text of those ids, for every document.

    A null or empty text has no ids and decodes to the empty text; repeated rows
    stay repeated, and columns other than `doc_id` and `text` are ignored.  The
    vocabulary (a few MB) is read where the job is planned, and broadcast.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for batch in batches:
            doc_ids, texts = batch.columns
            for part in slices(texts):
                ids = own.encode_all(texts[part])
                yield pa.RecordBatch.from_arrays([doc_ids[part], ids, own.decode_all(ids)], ["doc_id", "ids", "decoded"])

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(convert, "doc_id long, ids array<int>, decoded string")
