"""Training sequences by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are the binary digits of n (whole
sequences of the greatest length first). Each piece is a sequence of its own, so no sequence
crosses documents and none needs padding; sequences of one length form a bucket, from which
batches are drawn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkelt.llm.common import unused
from sparkelt.llm.words import slices

_PIECES = "array<struct<start: bigint, length: bigint, ids: binary, doc_tokens: bigint>>"
_CACHED_WORDS = 300_000
#: Not after a dotted capital I: its dot becomes a character of its own, which the tokenizer joins to the stop.
_STOP = re.compile("([.,])(?<=[^\\W_\u0130][.,])(?=[ \\n])")
#: How byte-level vocabularies write the bytes that are not printable Latin-1 characters.
_BYTE_LETTERS = {byte: 256 + at for at, byte in enumerate([*range(33), *range(127, 161), 173])}
_LATIN = {letter: "".join(chr(_BYTE_LETTERS.get(byte, byte)) for byte in chr(letter).encode()) for letter in range(0x250)}


def _parts(text: str) -> list[str]:
    """A text cut at white space and before a single stop after a word. Case does not matter to the
    tokenizer; the two letters that Python lower-cases by their context keep theirs."""
    if "\u03a3" not in text and "\u0130" not in text and "<|" not in text:
        text = text.lower()
    return _STOP.sub(r" \1", text).replace("\n", " ").split(" ")


class _Encoder(dict):
    """Token ids, as little-endian unsigned 32-bit bytes, of white-space separated parts of texts.

    The tokenizer never joins characters across white space, so a text's ids are those of its
    parts, and each distinct part is encoded once while it is remembered. When the memory is full it
    becomes ``older``, from which parts still in use are taken back. Lower-case Latin words go
    straight to the tokenizer's model, all other parts through the whole tokenizer."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.older: dict[str, bytes] = {}
        self.ids = [at.to_bytes(4, "little") for at in range(self.tokenizer.get_vocab_size())]

    def __missing__(self, part: str) -> bytes:
        ids = self.older.get(part)
        if ids is None:
            if part.isalpha() and part.islower() and max(part) < "\u0250":
                found = [token.id for token in self.model.tokenize(part if part.isascii() else part.translate(_LATIN))]
            else:
                found = self.tokenizer.encode(part, add_special_tokens=False).ids
            ids = b"".join([self.ids[at] for at in found])
        if len(self) >= _CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        if len(part) <= 64:
            self[part] = ids
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        return [b"".join(map(self.__getitem__, _parts(text or ""))) for text in texts]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> _Encoder:
    """One encoder for each Python worker, kept from task to task."""
    return _Encoder(definition)


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """Piece lengths of a document, longest first: all powers of two."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << bit for bit in range(longest.bit_length(), -1, -1) if rest >> bit & 1]


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, longest: int = 4096, text: str = "text") -> DataFrame:
    """One row for each sequence: the columns of ``docs`` without the text, ``start`` and
    ``length`` of the piece within its document's ids, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` (unique) and ``offset`` (always 0: one piece fills a sequence).

    Every document ends with ``end_id``, so null and empty texts give one sequence of one token.
    ``longest`` must be a power of two. ``length`` is the bucket to batch or partition by. Columns
    of ``docs`` with the name of a result column are replaced.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the greatest length must be a power of two")
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(definition)
        for texts in batches:
            values = texts.tolist()
            for first, last in slices(values, 1 << 20):
                found = []
                for ids in encoder.encode(values[first:last]):
                    ids, start, parts = ids + end, 0, []
                    tokens = len(ids) // 4
                    for length in binary_lengths(tokens, longest):
                        parts.append({"start": start, "length": length, "ids": ids[4 * start:4 * (start + length)], "doc_tokens": tokens})
                        start += length
                    found.append(parts)
                yield pd.Series(found)

    made = ("start", "length", "ids", "doc_tokens", "sequence_id", "offset")
    kept = [F.col(f"`{name}`") for name in docs.columns if name != text and name.lower() not in made]
    cut = docs.select(*kept, F.explode(F.pandas_udf(pieces, _PIECES)(F.col(text))).alias(unused(docs, "_piece")))
    return cut.select(*cut.columns[:-1], f"{cut.columns[-1]}.*", F.monotonically_increasing_id().alias("sequence_id"),
                      F.lit(0).cast("long").alias("offset"))
