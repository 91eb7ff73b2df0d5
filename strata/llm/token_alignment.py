"""Which tokens of two tokenizers cover the same text, and how often they do so in a corpus."""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of text that a task aligns at a time, unless one text is longer.
CHUNK_BYTES = 1 << 20

ID = "<u2"

# A text with a space before it, cut where a space follows a character that is not white space.  No token of
# either side crosses such a place.
_split = re.compile(r" \s*\S*(?:[^\S ]\s*\S*)*").findall


def byte_level_strings(tokenizer_file: str) -> list[bytes]:
    """The bytes that each id of a byte-level tokenizer stands for."""
    # Printable characters of Latin-1 stand for their own byte, the characters from 256 on for the other bytes in order.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    byte_of = {chr(b): b for b in shown}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if chr(b) not in byte_of)}
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    strings = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        strings[i] = bytes(map(byte_of.__getitem__, token))
    return strings


def piece_strings(model) -> list[bytes]:
    """The bytes that each id of a sentence piece model stands for."""
    return [bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]


def shared_ends(a: list[int], b: list[int]) -> list[tuple[int, int, int]]:
    """Where two ascending lists hold the same numbers: rows of first place in ``a``, in ``b``, and how many in a row.

    Both lists end with the same number.  While tokens match one to one,
    places differ by a constant shift, so longer and longer slices are
    compared at that shift.  Where they stop matching, the side that is
    behind goes on alone to the next shared number, which gives the new shift.
    """
    i, j, found = 0, 0, []
    while i < len(a):
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        count, step = 1, 1
        while (part := a[i + count:i + count + step]) and part == b[j + count:j + count + step]:
            count += len(part)
            step *= 2
        while step > 1:
            step //= 2
            part = a[i + count:i + count + step]
            if part and part == b[j + count:j + count + step]:
                count += len(part)
        found.append((i, j, count))
        i, j = i + count, j + count
    return found


class WordAligner:
    """Aligns the tokens of a byte-level tokenizer and of a sentence piece model word by word.

    Each word is encoded and aligned once as long as it is remembered, which
    is until the words and their tokens pass ``limit`` characters and bytes.
    """

    def __init__(self, byte_level_file: str, piece_file: str, limit: int = 40_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.byte_level, self.pieces = Tokenizer.from_file(byte_level_file), SentencePieceProcessor(model_file=piece_file)
        self.byte_level.encode_special_tokens = True
        self.strings = byte_level_strings(byte_level_file), piece_strings(self.pieces)
        self.lengths = [np.array([*map(len, s)], np.int64) for s in self.strings]
        self.limit = limit
        self._forget()

    def _forget(self) -> None:
        # The tokens of each word on both sides: four times the id, plus two on the second side, plus one where it ends a group.
        self.known: dict[str, bytes] = {}
        # Words that either side cannot give back byte by byte.
        self.lossy: set[str] = set()
        self.used = 0

    def _encode(self, text: str) -> list[np.ndarray]:
        """The ids of both sides for a text that starts with a space, which the model puts there itself."""
        pieces = self.pieces.encode(text[1:]) if len(text) > 1 else [self.pieces.piece_to_id("▁")]
        return [np.array(ids, np.int64) for ids in (self.byte_level.encode_batch_fast([text], add_special_tokens=False)[0].ids, pieces)]

    def _learn(self, words: list[str]) -> None:
        """Remember the tokens of ``words``, encoded as one text."""
        text = "".join(words)
        data, ids = text.encode(), self._encode(text)
        if any(b"".join(map(s.__getitem__, i.tolist())) != data for s, i in zip(self.strings, ids)):
            if len(words) == 1:
                self.lossy.add(text)
            else:
                self._learn(words[:len(words) // 2])
                self._learn(words[len(words) // 2:])
            return
        ends = [np.cumsum(n[i]) for n, i in zip(self.lengths, ids)]
        runs = np.array(shared_ends(*(e.tolist() for e in ends)), np.int64)
        step = np.arange(runs[:, 2].sum()) - np.repeat(np.cumsum(runs[:, 2]) - runs[:, 2], runs[:, 2])
        bounds, packed = np.cumsum([len(w.encode()) for w in words]), []
        for side in (0, 1):
            tokens = ids[side] * 4 + side * 2
            tokens[np.repeat(runs[:, side], runs[:, 2]) + step] += 1
            data = tokens.astype("<u4").tobytes()
            places = [0, *(4 * (np.searchsorted(ends[side], bounds) + 1)).tolist()]
            packed.append([data[start:end] for start, end in pairwise(places)])
            self.used += len(data)
        self.known.update(zip(words, map(add, *packed)))
        self.used += len(text)

    def __call__(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per text the tokens of both sides, as twice the id, plus one where a token ends a group.

        There are none for a text that is empty or has a lossy word.
        """
        words = [_split(" " + text) if text else [] for text in texts]
        if self.used > self.limit:
            self._forget()
        new = set().union(*words).difference(self.known, self.lossy)
        # White space at the end of a text would run into the next word.
        open_ended = {w for w in new if w[-1].isspace()}
        closed = [*new - open_ended]
        for some in chain((closed[i:i + 2048] for i in range(0, len(closed), 2048)), ([w] for w in open_ended)):
            self._learn(some)
        out = []
        for own in words:
            if not self.lossy.isdisjoint(own):
                own = []
            tokens = np.frombuffer(b"".join(map(self.known.__getitem__, own)), "<u4")
            second = tokens & 2 > 0
            tokens = tokens >> 2 << 1 | tokens & 1
            out.append((tokens[~second], tokens[second]))
        return out


@functools.cache
def aligner(byte_level_file: str, piece_file: str) -> WordAligner:
    """One aligner for all tasks of a worker process."""
    return WordAligner(byte_level_file, piece_file)


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Parts of a batch with about ``CHUNK_BYTES`` of text, or one longer text."""
    texts, first, size = [t or "" for t in batch[1].to_pylist()], 0, 0
    for row, text in enumerate(texts):
        if row > first and size + len(text) > CHUNK_BYTES:
            yield batch.slice(first, row - first), texts[first:row]
            first, size = row, 0
        size += len(text)
    if first < len(texts):
        yield batch.slice(first), texts[first:]


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``doc_id``, the ids of both tokenizers and where groups of them end.

    Both sides encode the text after one space.  Byte offsets where a token of
    either side ends cut them into groups, the smallest parts that cover the
    same bytes.  ``a_ids`` and ``b_ids`` are packed as little-endian unsigned
    16-bit integers; ``a_last`` and ``b_last`` have one bit per id, the
    highest of a byte first, set where the id ends its group.

    NULL and empty texts have no tokens, nor have texts that either side
    cannot give back byte by byte.  Rows are independent: repeated rows and
    ids repeat in the result, and an empty table gives none.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(byte_level_file, piece_file)
        for part, texts in (p for batch in batches for p in _parts(batch)):
            tokens = [*zip(*own(texts))]
            yield pa.record_batch([part[0], *(pa.array([(t >> 1).astype(ID).tobytes() for t in side], pa.binary()) for side in tokens),
                                   *(pa.array([np.packbits(t & 1).tobytes() for t in side], pa.binary()) for side in tokens)],
                                  ["doc_id", "a_ids", "b_ids", "a_last", "b_last"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(align, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, a_ids binary, b_ids binary, a_last binary, b_last binary")


@dataclass
class Alignments:
    """Aligned texts, one after the other: ids and group ends of both sides, and where each text starts."""

    ids: list[np.ndarray]
    last: list[np.ndarray]
    bounds: list[np.ndarray]

    @classmethod
    def read(cls, batch: pa.RecordBatch) -> "Alignments":
        """The rows of columns ``a_ids``, ``b_ids``, ``a_last`` and ``b_last``."""
        columns = {name: batch.column(name).to_pylist() for name in ("a_ids", "b_ids", "a_last", "b_last")}
        ids = [np.frombuffer(b"".join(columns[name]), ID) for name in ("a_ids", "b_ids")]
        last = [np.concatenate([np.empty(0, bool), *(np.unpackbits(np.frombuffer(marks, np.uint8), count=len(i) // 2).view(bool)
                                                     for i, marks in zip(columns[f"{side}_ids"], columns[f"{side}_last"]))]) for side in "ab"]
        return cls(ids, last, [np.cumsum([0, *(len(i) // 2 for i in columns[name])]) for name in ("a_ids", "b_ids")])

    def links(self) -> np.ndarray:
        """The ids that end together, as one number: the first side's times 2**16 plus the second's."""
        return self.ids[0][self.last[0]].astype(np.int64) << 16 | self.ids[1][self.last[1]]

    def link_bounds(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.last[0])])[self.bounds[0]]

    def groups(self) -> list[str]:
        """Per text its groups as ``a1,a2|b1;a3|b2,b3``."""
        # Each token goes behind all tokens of earlier groups, and those of the second side behind their group's first side.
        ended = [np.concatenate([[0], np.cumsum(last)]) for last in self.last]
        ends = [np.concatenate([[0], np.flatnonzero(last) + 1]) for last in self.last]
        place = [np.arange(len(self.ids[0])) + ends[1][ended[0][:-1]], np.arange(len(self.ids[1])) + ends[0][ended[1][:-1] + 1]]
        order = np.empty(len(place[0]) + len(place[1]), np.int64)
        for side in (0, 1):
            order[place[side]] = self.ids[side].astype(np.int64) << 2 | side << 1 | self.last[side]
        names, bounds = _names(), self.bounds[0] + self.bounds[1]
        written = [*map(names.__getitem__, order.tolist())]
        return ["".join(written[start:end])[:-1] for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


@functools.cache
def _names() -> list[str]:
    """Every id with the sign behind it, by side and whether it ends its group."""
    return [f"{i}{sign}" for i in range(1 << 16) for sign in (",", "|", ",", ";")]


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often the last tokens of a group were ``a_id`` and ``b_id``, over all rows: ``links``.

    One token's bytes end with the other's, so there are at most as many
    pairs as both vocabularies have bytes, however large the corpus is.
    Tasks add up their pairs before they are shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, sums = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            new, n = np.unique(Alignments.read(batch).links(), return_counts=True)
            pairs, at = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            sums = np.bincount(at, np.concatenate([sums, n]), len(pairs)).astype(np.int64)
        yield pa.record_batch([pa.array(pairs >> 16), pa.array(pairs & 0xFFFF), pa.array(sums)], ["a_id", "b_id", "links"])

    counted = aligned.select("a_ids", "b_ids", "a_last", "b_last").mapInArrow(count, "a_id long, b_id long, links long")
    return counted.groupBy("a_id", "b_id").agg(F.sum("links").alias("links"))


def describe_alignments(aligned: DataFrame, counts: pd.DataFrame) -> DataFrame:
    """Per row of ``align_tokens`` what was linked, measured by the corpus-wide ``link_counts``.

    Columns: ``doc_id``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``;
    ``n_best``, the links that are the most frequent of their ``b_id``, ties
    included; ``count_sum``, the sum of the links' counts; and
    ``groups_sha256``, the digest of the groups as text, empty without tokens.

    ``counts`` are on the driver: the vocabularies bound their number (see ``link_counts``).
    """
    counts = counts.sort_values(["a_id", "b_id"])
    keys, sums = (counts["a_id"].to_numpy(np.int64) << 16) | counts["b_id"].to_numpy(np.int64), counts["links"].to_numpy(np.int64)
    best = sums == counts.groupby("b_id")["links"].transform("max").to_numpy()
    table = aligned.sparkSession.sparkContext.broadcast((keys, sums, best))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sums, best = table.value
        for part in (batch.slice(at, 256) for batch in batches for at in range(0, batch.num_rows, 256)):
            own = Alignments.read(part)
            at, bounds = np.searchsorted(keys, own.links()), own.link_bounds()
            total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x, dtype=np.int64)])[bounds])
            digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in own.groups()]
            n = np.diff(bounds)
            yield pa.record_batch([part[0], *map(pa.array, (np.diff(own.bounds[0]), np.diff(own.bounds[1]), n, n, total(best[at]), total(sums[at]))),
                                   pa.array(digests, pa.string())],
                                  ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    kind = aligned.schema["doc_id"].dataType.simpleString()
    return aligned.mapInArrow(describe, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
