"""Byte-level BPE by merge ranks, with a queue that suits pre-tokens of any length, and its inverse."""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import WordMemory

# The split pattern of the public rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Ranks in one word of the queue's bitmap.
_WORD_BITS = 8


class RankQueue:
    """Positions to merge, lowest rank first and leftmost first within a rank.

    Every rank has a bucket of positions.  A two-level bitmap marks the ranks
    whose buckets hold any: a bit of ``top`` for each word of ``words``, and a
    bit of the word for each rank.  The next rank is the lowest set bit of the
    lowest marked word, so its cost does not depend on how many wait.
    """

    def __init__(self, ranks: int):
        self.top = 0
        self.words = [0] * ((ranks >> _WORD_BITS) + 1)
        self.buckets: list[list[int] | None] = [None] * (ranks + 1)

    def fill(self, ranks: list[int | None]) -> None:
        """Push the positions of all ranks into the empty queue; None has no rank."""
        buckets, words, top = self.buckets, self.words, self.top
        for position, rank in enumerate(ranks):
            if rank is not None:
                if buckets[rank]:
                    buckets[rank].append(position)
                else:
                    buckets[rank] = [position]
                    word = rank >> _WORD_BITS
                    words[word] |= 1 << (rank & ((1 << _WORD_BITS) - 1))
                    top |= 1 << word
        self.top = top

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets[rank]
        if bucket:
            heappush(bucket, position)
            return
        self.buckets[rank] = [position]
        word = rank >> _WORD_BITS
        self.words[word] |= 1 << (rank & ((1 << _WORD_BITS) - 1))
        self.top |= 1 << word

    def __iter__(self) -> Iterator[tuple[int, int]]:
        """Take entries out until none is left, also those pushed meanwhile."""
        buckets, words = self.buckets, self.words
        while top := self.top:
            word = (top & -top).bit_length() - 1
            bits = words[word]
            low = bits & -bits
            rank = (word << _WORD_BITS) + low.bit_length() - 1
            bucket = buckets[rank]
            if len(bucket) > 1:
                yield rank, heappop(bucket)
                continue
            buckets[rank] = None
            words[word] = bits = bits ^ low
            if not bits:
                self.top = top & (top - 1)
            yield rank, bucket[0]


class BytePairEncoder:
    """Encodes and decodes by a table of byte strings and their ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.queue = RankQueue(max(ranks.values()))
        self.strings: list[bytes] = [b""] * (max(ranks.values()) + 1)
        for string, rank in ranks.items():
            self.strings[rank] = string
        self.byte_ids = [ranks[bytes([b])] for b in range(256)]
        # Ranks of all pairs of bytes, by 256 times the first plus the second.
        self.byte_pairs = [ranks.get(bytes([a, b])) for a in range(256) for b in range(256)]
        self.memory = WordMemory(self._encode_pieces)

    @classmethod
    def from_file(cls, path: str, pattern: str = PATTERN) -> "BytePairEncoder":
        with open(path, "rb") as f:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}, pattern)

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one pre-token: merge the neighbours of lowest rank until no pair is in the table.

        Parts form a linked list.  An entry of the queue is stale, and
        skipped, when the pair at its position has changed since.
        """
        rank_of, queue = self.ranks.get, self.queue
        whole = rank_of(piece)
        if whole is not None:
            return [whole]
        end, push = len(piece), queue.push
        ids = [self.byte_ids[b] for b in piece]
        after = list(range(1, end + 2))
        before = list(range(-1, end))
        pair = [self.byte_pairs[a << 8 | b] for a, b in zip(piece, piece[1:])]
        pair.append(None)
        queue.fill(pair)
        for rank, at in queue:
            if pair[at] != rank:
                continue
            ids[at] = rank
            gone = after[at]
            ids[gone] = pair[gone] = None
            right = after[at] = after[gone]
            before[right] = at
            pair[at] = new = rank_of(piece[at:after[right]]) if right < end else None
            if new is not None:
                push(new, at)
            if at:
                left = before[at]
                pair[left] = new = rank_of(piece[left:right])
                if new is not None:
                    push(new, left)
        return [i for i in ids if i is not None]

    def _encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        for piece in pieces:
            ids = []
            for token in self.split(piece):
                ids += self.merge(token.encode())
            yield np.array(ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        return self.memory(texts)

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.strings.__getitem__, ids))


@functools.cache
def encoder(rank_file: str, pattern: str = PATTERN) -> BytePairEncoder:
    """One encoder for all tasks of a worker process."""
    return BytePairEncoder.from_file(rank_file, pattern)


def encode_documents(docs: DataFrame, rank_file: str, pattern: str = PATTERN, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Per row ``doc_id`` and ``ids``, the text's token ids packed as little-endian unsigned 32-bit integers.

    NULL text counts as empty and has no ids.  Rows are independent: repeated
    rows repeat in the result, and an empty table gives none.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(rank_file, pattern)
        for batch in batches:
            for part in (batch.slice(at, 256) for at in range(0, batch.num_rows, 256)):
                yield pa.record_batch([part[0], pa.array(own.encode(part[1].to_pylist()), pa.binary())], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_documents(encoded: DataFrame, rank_file: str, pattern: str = PATTERN) -> DataFrame:
    """The result of ``encode_documents`` with ``decoded``, the bytes that the ids stand for.

    NULL ids decode to no bytes; an id outside the table is an error.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(rank_file, pattern)
        for batch in batches:
            for part in (batch.slice(at, 256) for at in range(0, batch.num_rows, 256)):
                texts = [own.decode(np.frombuffer(x or b"", "<u4").tolist()) for x in part[1].to_pylist()]
                yield pa.record_batch([part[0], part[1], pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(
        decode, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids binary, decoded binary")
