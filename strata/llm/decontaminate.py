"""Benchmark passages in documents: q-gram counts in diagonal bands, verified by banded alignment."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters in any case are alike, and so are all ASCII signs and white space; zero separates documents.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[c for c in range(1, 128) if not chr(c).isalnum()]] = 32

Q = 8                          # bytes of a q-gram, so that one fits a 64-bit number
EDITS_PERCENT = 10             # edits that a passage may have, in hundredths of its length
PART, STEP = 96, 32            # bytes of the windows of longer items, and from one window to the next
HEAD = 64                      # bytes of an item that are aligned first
BENCHMARK_BYTES = 4_000_000    # benchmark text that tasks index at a time
LEAST_BYTES = 8                # bytes of the shortest items; shorter ones are words that any text may hold
CHUNK_BYTES = 1 << 20          # document text that a task searches at a time
_GAP = 1 << 10                 # zero bytes between documents at least, more than any band is wide

LEAK_SCHEMA = "item_id long, start long, end long, edits int, whole boolean"


def encoded(text: str) -> bytes:
    return text.encode().replace(b"\0", b" ")


def plain(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bytes to compare, each run of signs and white space as one space, and which bytes of ``data`` these are."""
    codes = _PLAIN[np.frombuffer(data, np.uint8)]
    kept = np.ones(len(codes), bool)
    kept[1:] = (codes[1:] != 32) | (codes[:-1] != 32)
    return codes[kept], kept


def grams(data: np.ndarray) -> np.ndarray:
    """The q-gram at each position as a number."""
    return np.lib.stride_tricks.sliding_window_view(data, Q).copy().view("<u8").ravel() if len(data) >= Q else np.empty(0, "<u8")


class PassageIndex:
    """Where each q-gram of the benchmark occurs.

    A passage of m bytes with k edits still shares m - Q + 1 - k * Q q-grams
    with the original, all on diagonals at most k apart.  For items so short
    that this leaves no q-gram, one of k + 1 pieces must occur unedited; they
    are found by these pieces.

    Items longer than ``PART`` also count by windows with the same share of
    edits, so that any ``PART + STEP`` bytes of them are found on their own.
    """

    def __init__(self, items: Iterable[tuple[int, str]], edits_percent: int, least_bytes: int = LEAST_BYTES):
        kept, short = [], []
        for i, t in items:
            text = plain(encoded(t))[0]
            # Long gaps count towards the edits as far as the q-grams allow.
            edits = next((k for n in (len(t.encode()), len(text)) if (k := n * edits_percent // 100) <= (len(text) - Q) // Q), None)
            if edits is not None:
                kept.append((i, text, edits))
            elif len(text) >= max(least_bytes, 1):
                short.append((i, text, len(text) * edits_percent // 100))
        self.ids = [i for i, _, _ in kept + short]
        self.texts = [t for _, t, _ in kept + short]
        self.lengths = np.array([len(t) for _, t, _ in kept], np.int64)
        self.short = range(len(kept), len(kept) + len(short))
        self.edits = np.array([k for _, _, k in kept + short], np.int64)
        self._index([t for _, t, _ in kept], edits_percent)

    def _index(self, texts: list[np.ndarray], edits_percent: int) -> None:
        self.least = self.lengths - Q + 1 - self.edits[:len(texts)] * Q
        self.windows = np.where(self.lengths > PART, (self.lengths - PART) // STEP + 1, 0)
        self.first_window = np.cumsum(self.windows) - self.windows
        self.part_edits = min(PART * edits_percent // 100, (PART - Q) // Q)
        self.part_least = PART - Q + 1 - self.part_edits * Q
        codes = np.concatenate([np.empty(0, "<u8"), *map(grams, texts)])
        owner = np.repeat(np.arange(len(texts)), self.lengths - Q + 1)
        place = np.arange(len(codes)) - np.repeat(np.cumsum(self.lengths - Q + 1) - (self.lengths - Q + 1), self.lengths - Q + 1)
        order = np.argsort(codes, kind="stable")
        self.codes, first, self.counts = np.unique(codes[order], return_index=True, return_counts=True)
        self.first, self.owner, self.place = first, owner[order], place[order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self._slot(self.codes)] = True

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)

    @staticmethod
    def _bands(owner: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs of owner and band as numbers, and the q-grams in each band and the next."""
        keys, hits = np.unique(owner << 40 | band, return_counts=True)
        after = np.minimum(np.searchsorted(keys, keys + 1), len(keys) - 1)
        return keys, hits + np.where(keys[after] == keys + 1, hits[after], 0) if len(keys) else hits

    def regions(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First diagonals of the bands that share enough q-grams: rows of (item, diagonal) and of (window, diagonal)."""
        if not len(self.lengths):
            return np.empty((0, 2), np.int64), np.empty((0, 2), np.int64)
        codes = grams(data)
        at = np.flatnonzero(self.seen[self._slot(codes)])
        found = np.minimum(np.searchsorted(self.codes, codes[at]), len(self.codes) - 1)
        real = self.codes[found] == codes[at]
        at, found = at[real], found[real]
        n = self.counts[found]
        entry = np.repeat(self.first[found] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        item = self.owner[entry]
        diagonal = np.repeat(at, n) - self.place[entry] + self.lengths.max()
        # Bands are two steps wide and overlap by one, so k drifting diagonals lie within one band.
        step = self.edits[item] + 1
        band = diagonal // step
        keys, hits = self._bands(item, band)
        # A window's q-grams also lie within two bands of its item.
        near = keys[(hits >= self.part_least) & (self.windows[keys >> 40] > 0)]
        parts = self._windows(np.union1d(near, near + 1), item, band, diagonal, self.place[entry])
        item, band = keys >> 40, keys & ((1 << 40) - 1)
        enough = hits >= self.least[item]
        item, band = item[enough], band[enough]
        return np.column_stack([item, band * (self.edits[item] + 1) - self.lengths.max()]), parts

    def _windows(self, near: np.ndarray, item: np.ndarray, band: np.ndarray, diagonal: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Windows and first diagonals of their bands that share enough q-grams, among those in the bands ``near``."""
        if not len(near):
            return np.empty((0, 2), np.int64)
        keys = item << 40 | band
        chosen = near[np.minimum(np.searchsorted(near, keys), len(near) - 1)] == keys
        item, diagonal, place = item[chosen], diagonal[chosen], place[chosen]
        owners, bands = [], []
        for back in range(-(-PART // STEP)):
            window = place // STEP - back
            inside = (window >= 0) & (window < self.windows[item]) & (place - window * STEP <= PART - Q)
            owners.append((self.first_window[item] + window)[inside])
            bands.append(diagonal[inside] // (self.part_edits + 1))
        keys, hits = self._bands(np.concatenate(owners), np.concatenate(bands))
        keys = keys[hits >= self.part_least]
        return np.column_stack([keys >> 40, (keys & ((1 << 40) - 1)) * (self.part_edits + 1) - self.lengths.max()])

    def short_places(self, data: np.ndarray) -> list[tuple[int, int]]:
        """Items too short for q-grams, and the first diagonals of the bands around each unedited piece of them."""
        packed, found = data.tobytes(), set()
        for item in self.short:
            text, k = self.texts[item].tobytes(), int(self.edits[item])
            for a, b in itertools.pairwise(len(text) * i // (k + 1) for i in range(k + 2)):
                at = packed.find(text[a:b])
                while at >= 0:
                    found.add((item, at - a - k))
                    at = packed.find(text[a:b], at + 1)
        return sorted(found)

    @staticmethod
    def align(data: np.ndarray, text: np.ndarray, k: int, diagonal: int) -> tuple[int, int, int] | None:
        """Start, end and edits of the best match in the band, or None beyond ``k`` edits.

        Row by row over the bytes of ``text``; a cell holds the fewest edits and
        the start of that match.  Both are packed into one number, so that the
        least is the best.
        """
        # Edits can lead up to k diagonals away from those of the shared q-grams.
        diagonal, width = diagonal - k, 4 * k + 2
        lead = max(0, -diagonal)
        window = np.concatenate([np.zeros(lead, np.uint8), data[max(0, diagonal):max(0, diagonal + len(text) + width)]])
        window = np.pad(window, (0, max(0, len(text) + width - len(window))))
        same = window.tobytes().find(text.tobytes())
        if same >= 0:
            return diagonal + same, diagonal + same + len(text), 0
        one, steps = 1 << 32, np.arange(width, dtype=np.int64) << 32
        row = np.arange(width, dtype=np.int64)
        for i, c in enumerate(text):
            best = row + one * (window[i:i + width] != c)
            np.minimum(best[:-1], row[1:] + one, out=best[:-1])
            row = np.minimum.accumulate(best - steps) + steps
            # Edits never become fewer from row to row.
            if i % 8 == 7 and row.min() >= (k + 1) * one:
                return None
        end = int(row.argmin())
        edits, start = int(row[end]) >> 32, int(row[end]) & (one - 1)
        return (diagonal + start, diagonal + end + len(text), edits) if edits <= k else None

    @staticmethod
    def _edit_rows(data: np.ndarray, texts: np.ndarray, diagonals: np.ndarray, edits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``align`` for many texts of one length at once, without those that need more than their ``edits``.

        Returns the numbers of the texts left and the last row of each, in a
        band as wide as the most edits need.
        """
        width, one = 4 * int(edits.max()) + 2, 1 << 32
        at = diagonals[:, None] + np.arange(texts.shape[1] + width)
        near = np.where((at >= 0) & (at < len(data)), data[np.clip(at, 0, len(data) - 1)], 0)
        steps = np.arange(width, dtype=np.int64) << 32
        row, left, most = np.tile(np.arange(width, dtype=np.int64), (len(texts), 1)), np.arange(len(texts)), (edits + 1) * one
        for i in range(texts.shape[1]):
            best = row + one * (near[:, i:i + width] != texts[:, i:i + 1])
            np.minimum(best[:, :-1], row[:, 1:] + one, out=best[:, :-1])
            row = np.minimum.accumulate(best - steps, axis=1) + steps
            if i % 8 == 7:
                # Edits never become fewer from row to row.
                good = row.min(1) < most
                row, near, texts, left, most = row[good], near[good], texts[good], left[good], most[good]
        return left, row

    def align_windows(self, data: np.ndarray, texts: np.ndarray, diagonals: np.ndarray) -> list[tuple[int, int, int, int]]:
        """``align`` for many windows: number, start, end and edits of those that match in their band."""
        diagonals = diagonals - self.part_edits
        left, row = self._edit_rows(data, texts, diagonals, np.full(len(texts), self.part_edits))
        least = row.min(1)
        return list(zip(*(x.tolist() for x in (left, diagonals[left] + (least & ((1 << 32) - 1)), diagonals[left] + row.argmin(1) + PART, least >> 32))))

    def _promising(self, data: np.ndarray, items: np.ndarray) -> np.ndarray:
        """The rows of (item, diagonal) without those whose first ``HEAD`` bytes alone need more edits than allowed."""
        long = self.lengths[items[:, 0]] >= HEAD
        kept = [items[~long]]
        at_once = max(1, (1 << 20) // (4 * int(self.edits.max()) + 2))
        for some in (items[long][i:i + at_once] for i in range(0, int(long.sum()), at_once)):
            edits = self.edits[some[:, 0]]
            left, _ = self._edit_rows(data, np.stack([self.texts[i][:HEAD] for i in some[:, 0].tolist()]), some[:, 1] - edits, edits)
            kept.append(some[left])
        return np.concatenate(kept)

    def partial(self, data: np.ndarray, windows: np.ndarray, whole: list[tuple]) -> Iterator[tuple[int, int, int, int]]:
        """Item, start, end and edits of passages that hold a part of an item, outside its ``whole`` matches."""
        found: dict[int, set[tuple[int, int, int, int]]] = {}
        owner = np.searchsorted(np.cumsum(self.windows), windows[:, 0], "right")
        first = (windows[:, 0] - self.first_window[owner]) * STEP
        places = [(item, at, diagonal + at) for item, at, diagonal in zip(owner.tolist(), first.tolist(), windows[:, 1].tolist())
                  if not any(i == item and start <= diagonal + at + PART // 2 < end for i, start, end, _ in whole)]
        for i in range(0, len(places), 4096):
            some = places[i:i + 4096]
            texts = np.stack([self.texts[item][at:at + PART] for item, at, _ in some])
            for number, start, end, edits in self.align_windows(data, texts, np.array([x for _, _, x in some])):
                item, at, _ = some[number]
                found.setdefault(item, set()).add((start, end, at, edits))
        for item, matches in found.items():
            # Windows that follow each other in the item and in the text make one passage.
            runs: list[list[int]] = []
            for start, end, first, edits in sorted(matches):
                run = runs[-1] if runs else None
                if run and start <= run[1] and abs(start - first - run[4]) <= 2 * self.part_edits:
                    run[1], run[3], run[4], run[5] = max(end, run[1]), max(first + PART, run[3]), start - first, run[5] + edits
                else:
                    runs.append([start, end, first, first + PART, start - first, edits])
            for start, end, first, last, _, edits in runs:
                yield item, *(self.align(data, self.texts[item][first:last], edits, start - edits) or (start, end, edits))

    def search(self, texts: list[str]) -> list[list[dict]]:
        """Per text its benchmark passages, without those that overlap a better one.

        Each has the item, first and last byte, edits, and whether it is the whole item.
        """
        out: list[list[dict]] = [[] for _ in texts]
        if not self.ids or not texts:
            return out
        gap = bytes(max(_GAP, 4 * int(self.edits.max()) + 8))
        packed = [encoded(t) for t in texts]
        data, kept = plain(gap.join([*packed, b""]))
        starts = np.cumsum([0, *(len(p) + len(gap) for p in packed)])
        items, windows = self.regions(data)
        whole = [(item, *match) for item, diagonal in [*self._promising(data, items).tolist(), *self.short_places(data)]
                 if (match := self.align(data, self.texts[item], int(self.edits[item]), diagonal))]
        found = [(*x, True) for x in whole] + [(*x, False) for x in self.partial(data, windows, whole)]
        at = np.flatnonzero(kept) if found else kept
        for item, start, end, edits, complete in found:
            start, end = int(at[max(0, start)]), int(at[min(end, len(at)) - 1]) + 1
            doc = int(np.searchsorted(starts, end - 1, "right")) - 1
            out[doc].append({"item_id": self.ids[item], "start": max(0, start - int(starts[doc])), "end": end - int(starts[doc]),
                             "edits": edits, "whole": complete})
        return [self._best(found) for found in out]

    @staticmethod
    def _best(found: list[dict]) -> list[dict]:
        kept: list[dict] = []
        for x in sorted(found, key=lambda x: (not x["whole"], x["edits"], x["start"], str(x["item_id"]))):
            if not any(x["item_id"] == y["item_id"] and x["start"] < y["end"] and y["start"] < x["end"] for y in kept):
                kept.append(x)
        return kept


@functools.lru_cache(1)
def passage_index(items: tuple[tuple[int, str], ...], edits_percent: int, least_bytes: int) -> PassageIndex:
    """One index for all tasks of a worker process."""
    return PassageIndex(items, edits_percent, least_bytes)


def slices(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[tuple[int, str], ...]]:
    """The distinct items of the benchmark in slices of about ``BENCHMARK_BYTES`` of text.

    Tasks get the texts and index them, since an index is many times larger.
    """
    items = benchmark.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // BENCHMARK_BYTES)
    for i in range(count):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == i).collect()
        yield tuple(sorted(((r.id, r.text) for r in part), key=str))


def chunks(batch: pa.RecordBatch, column: int) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Parts of a batch with about ``CHUNK_BYTES`` of text, or one longer text."""
    texts = [t or "" for t in batch[column].to_pylist()]
    first = size = 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > CHUNK_BYTES:
            yield batch.slice(first, i - first), texts[first:i]
            first, size = i, 0
        size += len(text) + _GAP
    if first < len(texts):
        yield batch.slice(first), texts[first:]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, edits_percent: int = EDITS_PERCENT, id_col: str = "doc_id",
                    text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Benchmark items that occur in documents, whole or in long parts, also with up to ``edits_percent`` hundredths of their bytes edited.

    Returns one row per occurrence: ``doc_id``, ``item_id``, ``start`` and
    ``end`` (UTF-8 bytes of the text), ``edits`` and ``whole``, which is false
    for parts; any ``PART + STEP`` bytes of an item are found.  Case, and which
    and how many ASCII signs or white space stand between words, make no difference.

    NULL and empty texts hold nothing.  Items under ``least_bytes`` bytes are
    not looked for.  Repeated documents repeat their rows.  Without documents or items
    the result is empty.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def find(items: tuple[tuple[int, str], ...]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = passage_index(items, edits_percent, least_bytes)
            for part, texts in (c for batch in batches for c in chunks(batch, 1)):
                found = [(i, leak) for i, leaks in enumerate(index.search(texts)) for leak in leaks]
                yield pa.record_batch([part[0].take(pa.array([i for i, _ in found], pa.int64())),
                                       *(pa.array([leak[k] for _, leak in found], t) for k, t in
                                         (("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32()), ("whole", pa.bool_())))],
                                      ["doc_id", "item_id", "start", "end", "edits", "whole"])
        return run

    out = docs.sparkSession.createDataFrame([], f"doc_id {kind}, {LEAK_SCHEMA}")
    for items in slices(benchmark, item_id_col, item_text_col):
        out = out.unionByName(rows.mapInArrow(find(items), f"doc_id {kind}, {LEAK_SCHEMA}"))
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, edits_percent: int = EDITS_PERCENT, text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", least_bytes: int = LEAST_BYTES) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, whole or in part, in the same columns.

    Passages are those of ``benchmark_leaks``.  Rows with NULL or empty text
    stay, repeated rows stay or go together, and without items all rows stay.
    """
    at = docs.columns.index(text_col)

    def keep(items: tuple[tuple[int, str], ...]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = passage_index(items, edits_percent, least_bytes)
            for part, texts in (c for batch in batches for c in chunks(batch, at)):
                yield part.filter(pa.array([not leaks for leaks in index.search(texts)]))
        return run

    for items in slices(benchmark, item_id_col, item_text_col):
        docs = docs.mapInArrow(keep(items), docs.schema)
    return docs
