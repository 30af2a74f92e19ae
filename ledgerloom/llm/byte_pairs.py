"""Encode documents as byte-pair tokens, and decode them again.

The last token of an encoded text determines all others: what precedes it is encoded
as if it stood alone.  So one number for every prefix, its last token, holds
the encoding of all of them.  The table grows byte by byte, which makes appending
exact, and after an edit only the entries around it change.  A token
can end a prefix if it stays apart from the last token of what comes before, which
follows from the merges on both sides of their seam; only one token can.

Texts are split into words, numbers and the like first, and each piece is encoded on its own.
Pieces repeat a lot, so every worker remembers those it met.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.tables import documents, row_groups, slices, texts_of

#: Where texts are split before they are encoded: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters split at once; longer pieces are still found whole.
WINDOW = 1 << 20
#: Pieces and pairs of tokens that a worker remembers, and the longest such piece.
REMEMBERED, REMEMBERED_LENGTH = 200_000, 64
#: The end of a piece can depend on this many characters from its start on, and on one after it.
_LOOKAHEAD = 3


class Remembered(dict):
    """Results of ``function`` by argument, computed when first asked for.

    Long arguments are not kept, and a full memory starts afresh.
    """

    def __init__(self, function: Callable):
        self.function = function

    def __missing__(self, key):
        value = self.function(key)
        if len(key) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


class Vocabulary:
    """Tokens by rank, and the two shorter tokens that each was merged from.

    Ranks count from 0 without gaps and start with the 256 single bytes.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = sorted(ranks, key=ranks.__getitem__)
        if [len(t) for t in self.tokens[:257]] != [1] * 256 + [2] or ranks[self.tokens[-1]] != len(ranks) - 1:
            raise ValueError("ranks must be 0, 1, 2 and so on, single bytes first")
        self.sizes = [len(t) for t in self.tokens]
        self.longest = max(self.sizes)
        self.head, self.tail = list(range(256)), list(range(256))
        self.merges: dict[tuple[int, int], int] = {}
        for rank, token in enumerate(self.tokens[256:], 256):
            halves = ((ranks.get(token[:i], rank), ranks.get(token[i:], rank)) for i in range(1, len(token)))
            head, tail = next((h, t) for h, t in halves if h < rank and t < rank and self._stay_apart((h, t)))
            self.head.append(head)
            self.tail.append(tail)
            self.merges[head, tail] = rank

    @cached_property
    def stay_apart(self) -> Remembered:
        """Whether two tokens, next to each other, are the encoding of their joined bytes."""
        return Remembered(self._stay_apart)

    @cached_property
    def packed_ids(self) -> Remembered:
        """Token ids of a piece of text as little-endian unsigned 32-bit numbers."""
        return Remembered(lambda piece: np.array(self.encode(piece.encode()), "<u4").tobytes())

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds all tokens in a text."""
        automaton = ahocorasick.Automaton()
        for rank, token in enumerate(self.tokens):
            automaton.add_word(token.decode("latin-1"), rank)
        automaton.make_automaton()
        return automaton

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a file of lines with a token in base64 and its rank."""
        with open(path, "rb") as file:
            pairs = (line.split() for line in file if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("stay_apart", "packed_ids", "automaton")}

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Merges happen by rank, then from left to right.

        Undone from the last to the first, they show every pair of tokens that met at the seam, and until when.
        """
        left, right = pair
        until = len(self.tokens)
        while self.merges.get((left, right), until) >= until:
            if left < 256 and right < 256:
                return True
            if left > right:
                until, left = left, self.tail[left]
            else:
                until, right = right + 1, self.head[right]
        return False

    def encode(self, piece: bytes) -> list[int]:
        rank = self.ranks.get(piece)
        return PrefixTokens(self, piece).ids() if rank is None else [rank]


class PrefixTokens:
    """The encoding of ``data`` and all its prefixes: ``last[i]`` is the last token of the first i + 1 bytes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int] = []
        self.append(data)

    def append(self, data: bytes) -> None:
        """Add bytes at the end.  What is there stays as it is."""
        self.data += data
        self._extend(len(self.data))

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Put ``data`` in place of the bytes from ``start`` to ``end``; returns how many prefixes were encoded again.

        Once as many entries in a row as the longest token has bytes are what they were, so are all that follow.
        """
        old, self.last = self.last[end:], self.last[:start]
        self.data = self.data[:start] + data + self.data[end:]
        edited = start + len(data)
        self._extend(edited)
        done = same = 0
        step = self.vocabulary.longest
        while done < len(old) and same < step:
            self._extend(min(edited + done + step, len(self.data)))
            for token in self.last[edited + done :]:
                same = same + 1 if token == old[done] else 0
                done += 1
        self.last += old[done:]
        return edited + done - start

    def _extend(self, size: int) -> None:
        vocabulary, last = self.vocabulary, self.last
        known = len(last)
        first = max(known - vocabulary.longest + 1, 0)
        sizes, stay_apart = vocabulary.sizes, vocabulary.stay_apart
        for end, token in vocabulary.automaton.iter(self.data[first:size].decode("latin-1")):
            if first + end == known:
                before = known - sizes[token]
                if before < 0 or stay_apart[last[before], token]:
                    last.append(token)
                    known += 1

    def ids(self) -> list[int]:
        ids, at, sizes = [], len(self.last) - 1, self.vocabulary.sizes
        while at >= 0:
            ids.append(self.last[at])
            at -= sizes[ids[-1]]
        return ids[::-1]


def split_pieces(text: str, pattern: regex.Pattern, window: int = WINDOW) -> Iterator[list[str]]:
    """The pieces of ``text``, some at a time.

    A window's last pieces may go on behind it, so they are left to the next one.
    """
    start, size = 0, window
    while start < len(text):
        end = start + size
        pieces = pattern.findall(text, start, end)
        if end < len(text):
            at = end
            while pieces and (at >= end or at - len(pieces[-1]) > end - _LOOKAHEAD):
                at -= len(pieces.pop())
            end = at
        if pieces:
            yield pieces
            start, size = end, window
        else:
            size *= 2


def _encoder(vocabulary: Broadcast, id_col: str, text_col: str, split_pattern: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed_ids = vocabulary.value.packed_ids.__getitem__
        pattern = regex.compile(split_pattern)
        for batch in row_groups(batches):
            texts = texts_of(batch, text_col)
            for start, end in slices(texts):
                ids = [b"".join(b"".join(map(packed_ids, some)) for some in split_pieces(text, pattern)) for text in texts[start:end]]
                keys = batch.column(id_col).slice(start, end - start)
                yield pa.RecordBatch.from_arrays([keys, pa.array(ids, pa.binary())], names=[id_col, "ids"])

    return run


def _decoder(vocabulary: Broadcast, id_col: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = vocabulary.value.tokens.__getitem__
        for batch in row_groups(batches):
            rows = batch.column("ids").to_pylist()
            data = [None if ids is None else b"".join(map(token_bytes, np.frombuffer(ids, "<u4").tolist())) for ids in rows]
            yield pa.RecordBatch.from_arrays([batch.column(id_col), batch.column("ids"), pa.array(data, pa.binary())], names=[id_col, "ids", "data"])

    return run


def encode_documents(
    docs: DataFrame,
    vocabulary: Broadcast,
    split_pattern: str = SPLIT_PATTERN,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id_col, ids`` for every row of ``docs``: its token ids as little-endian unsigned 32-bit numbers in a row.

    ``vocabulary`` is a broadcast :class:`Vocabulary`.  No special tokens are added, and
    strings that look like one are ordinary text.  Null and empty texts have no
    ids (zero bytes).  Repeated rows, null ids and equal ids each keep their row; an
    empty table gives no rows.  Other columns of ``docs`` are not read.
    """
    rows = docs.select(id_col, text_col)
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(_encoder(vocabulary, id_col, text_col, split_pattern), f"`{id_col}` {kind}, ids binary")


def decode_documents(encoded: DataFrame, vocabulary: Broadcast, id_col: str = "doc_id") -> DataFrame:
    """``id_col, ids, data`` for every row of ``encoded``: the UTF-8 bytes that its ids stand for.

    Null ids give null; an id outside the vocabulary fails the job.
    """
    rows = encoded.select(id_col, "ids")
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(_decoder(vocabulary, id_col), f"`{id_col}` {kind}, ids binary, data binary")


def document_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to.

    The ranks are those of ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    vocabulary = spark.sparkContext.broadcast(Vocabulary.load(path))
    decoded = decode_documents(encode_documents(documents(spark, tables), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )
