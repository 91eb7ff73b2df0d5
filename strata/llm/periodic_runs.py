"""Stretches of a text whose words repeat with a period, found once per symbol of a grammar of the text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A run's start, end and period, counted in words.
Run = tuple[int, int, int]

# Bytes of text that a task searches at a time, unless one text is longer.
CHUNK_BYTES = 1 << 20

RUN_SCHEMA = "array<struct<start:bigint,length:bigint,period:bigint>>"


def pair_grammar(words: list[int]) -> tuple[list[int], list[tuple[int, int]]]:
    """Re-Pair: replace the most frequent pair of neighbours by a new symbol until no pair occurs twice.

    ``words`` are numbers from 0 without gaps.  Returns the symbols left and,
    for each new symbol in the order of their numbers, the pair it stands for.
    """
    symbols, end = list(words), len(words)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    places: dict[tuple[int, int], set[int]] = {}
    for at, pair in enumerate(pairwise(words)):
        places.setdefault(pair, set()).add(at)
    queue = [(-len(spots), pair) for pair, spots in places.items() if len(spots) > 1]
    heapify(queue)
    first = new = max(words, default=-1) + 1
    pairs: list[tuple[int, int]] = []
    while queue:
        count, pair = heappop(queue)
        spots = places.get(pair, ())
        if len(spots) < 2:
            continue
        if len(spots) != -count:
            heappush(queue, (-len(spots), pair))
            continue
        left, right = pair
        changed = set()
        for at in sorted(spots):
            gone = after[at]
            if symbols[at] != left or gone >= end or symbols[gone] != right:
                continue  # it overlapped the pair before it
            prior, following = before[at], after[gone]
            if prior >= 0:
                places[symbols[prior], left].discard(prior)
                places.setdefault((symbols[prior], new), set()).add(prior)
                changed.add((symbols[prior], new))
            if following < end:
                places[right, symbols[following]].discard(gone)
                places.setdefault((new, symbols[following]), set()).add(at)
                changed.add((new, symbols[following]))
                before[following] = at
            symbols[at], symbols[gone], after[at] = new, -1, following
        places.pop(pair, None)
        changed.discard(pair)
        for other in changed:
            if len(places.get(other, ())) > 1:
                heappush(queue, (-len(places[other]), other))
        pairs.append(pair)
        new += 1
    return [s for s in symbols if s >= 0], pairs


def shared_length(text: str, i: int, j: int, most: int) -> int:
    """How many characters from ``i`` and from ``j`` on are the same, up to ``most``."""
    known, step = 0, 1
    while known < most:
        step = min(step, most - known)
        if text[i + known:i + known + step] == text[j + known:j + known + step]:
            known += step
            step *= 2
        elif step == 1:
            break
        else:
            step = max(step // 4, 1)
    return known


class RunFinder:
    """Finds all runs of at least ``least_length`` words and ``least_repeats`` (three or more) periods."""

    def __init__(self, least_length: int = 24, least_repeats: int = 3):
        if least_repeats < 3:
            raise ValueError("a run must hold its period three times at least")
        self.least_length, self.least_repeats = least_length, least_repeats
        periods = range(1, least_length + 1)
        # So many words in a row, at least, come again one period later.
        self.window = min(self.least(p) - p for p in periods)
        # The larger half of a run also holds so many words that came one period before.
        self.seed = max(1, min(-(-self.least(p) // 2) - p for p in periods))

    def least(self, period: int) -> int:
        return max(self.least_length, self.least_repeats * period)

    def stretches(self, codes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
        """Where runs can lie: the words of all windows that occur twice in one text.

        ``codes`` are hashes of the words of many texts, each from one of
        ``bounds`` to the next.
        """
        count = len(codes) - self.window + 1
        if count < 2:
            return
        text = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
        keys = text[:count].copy()
        for k in range(self.window):
            keys = keys * np.uint64(0x9E3779B97F4A7C15) + codes[k:count + k]
            keys ^= keys >> np.uint64(29)
        places = np.flatnonzero(text[:count] == text[self.window - 1:])
        order = places[np.argsort(keys[places], kind="stable")]
        same = keys[order[1:]] == keys[order[:-1]]
        twice = np.zeros(len(order), bool)
        twice[1:] |= same
        twice[:-1] |= same
        found = np.sort(order[twice])
        if not len(found):
            return
        breaks = np.flatnonzero((np.diff(found) > self.window) | (text[found[1:]] != text[found[:-1]]))
        starts, ends = found[np.r_[0, breaks + 1]], found[np.r_[breaks, len(found) - 1]] + self.window
        yield from zip(starts.tolist(), ends.tolist())

    def _left_heavy(self, text: str, mirrored: str, low: int, middle: int, high: int) -> Iterator[Run]:
        """Runs across ``middle`` within ``low`` and ``high`` that have at least half of their words before it."""
        size, seed = len(text), text[middle - self.seed:middle]
        at, solid = middle - self.seed, (0, 0)
        while middle - self.seed >= low:
            at = text.rfind(seed, low, at + self.seed - 1)
            if at < 0:
                return
            period = middle - self.seed - at
            if 2 * solid[0] <= period <= solid[1] - solid[0]:
                # Here only multiples of a period found before repeat; go where they end.
                at = middle - self.seed - (solid[1] - solid[0])
                continue
            back = shared_length(mirrored, size - middle, size - middle + period, middle - low - period)
            ahead = shared_length(text, middle, middle - period, high - middle)
            if back + period > solid[1]:
                solid = (period, back + period)
            if ahead and back + period + ahead >= self.least(period):
                yield middle - period - back, middle + ahead, period

    def crossing(self, text: str, mirrored: str, low: int, middle: int, high: int) -> list[Run]:
        """Runs across ``middle``, as long as they get between ``low`` and ``high``."""
        size, best = len(text), {}
        found = [*self._left_heavy(text, mirrored, low, middle, high),
                 *((size - end, size - start, period) for start, end, period
                   in self._left_heavy(mirrored, text, size - high, size - middle, size - low))]
        for start, end, period in found:
            best[start, end] = min(period, best.get((start, end), period))
        return [(*place, period) for place, period in best.items()]

    def runs(self, words: list[int]) -> list[Run]:
        """All runs of one sequence of numbers (from 0 without gaps), by start and period."""
        if len(words) < self.least_length:
            return []
        text = "".join(map(chr, words))
        mirrored = text[::-1]
        top, pairs = pair_grammar(words)
        first = max(words) + 1
        pairs = list(pairs)
        while len(top) > 1:
            # What is left has no pair twice; join neighbours, so that every border between them is some symbol's middle.
            joined = [first + len(pairs) + i for i in range(len(top) // 2)]
            pairs += zip(top[::2], top[1::2])
            top = joined + top[len(top) // 2 * 2:]
        length = [1] * first
        for left, right in pairs:
            length.append(length[left] + length[right])
        place = [0] * len(length)
        for symbol in range(len(length) - 1, first - 1, -1):
            left, right = pairs[symbol - first]
            place[left], place[right] = place[symbol], place[symbol] + length[left]
        # The runs of each symbol's words, counted from its start.
        known: dict[int, list[Run]] = {}
        for symbol, (left, right) in enumerate(pairs, first):
            if length[symbol] < self.least_length:
                continue
            low, middle = place[symbol], place[symbol] + length[left]
            across = self.crossing(text, mirrored, low, middle, low + length[symbol])
            inner = [*known.get(left, ()), *((s + length[left], e + length[left], p) for s, e, p in known.get(right, ()))]
            if across:
                across = [(s - low, e - low, p) for s, e, p in across]
                inner = [r for r in inner if not any(r[2] == p and s <= r[0] and r[1] <= e for s, e, p in across)]
            if across or inner:
                known[symbol] = inner + across
        return sorted(known.get(top[0], ()), key=lambda r: (r[0], r[2]))

    def search(self, texts: list[list[bytes]]) -> list[list[Run]]:
        """The runs of each text, given as its words."""
        bounds = np.cumsum([0, *map(len, texts)])
        codes = np.fromiter(map(hash, chain.from_iterable(texts)), np.int64, int(bounds[-1])).view(np.uint64)
        found: list[list[Run]] = [[] for _ in texts]
        for start, end in self.stretches(codes, bounds):
            at = int(np.searchsorted(bounds, start, "right")) - 1
            base = start - int(bounds[at])
            words = texts[at][base:end - int(bounds[at])]
            counts = Counter(words)
            # A run repeats each of its words, so rarer words lie between runs.
            for frequent, part in groupby(enumerate(words), key=lambda x: counts[x[1]] >= self.least_repeats):
                part = list(part) if frequent else []
                if len(part) >= self.least_length:
                    numbers: dict[bytes, int] = {}
                    sequence = [numbers.setdefault(w, len(numbers)) for _, w in part]
                    shift = base + part[0][0]
                    found[at] += [(s + shift, e + shift, p) for s, e, p in self.runs(sequence)]
        return found


def without_repeats(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by single spaces, with only the first period of each run."""
    if not runs:
        return b" ".join(words)
    kept = np.ones(len(words), bool)
    for start, end, period in runs:
        kept[start + period:end] = False
    return b" ".join(words[i] for i in np.flatnonzero(kept).tolist())


def _parts(column: pa.Array) -> Iterator[tuple[int, list[list[bytes]]]]:
    """First row and words of parts of a text column with about ``CHUNK_BYTES`` each."""
    first, size, words = 0, 0, []
    for row, text in enumerate(column.to_pylist()):
        data = (text or "").encode()
        if words and size + len(data) > CHUNK_BYTES:
            yield first, words
            first, size, words = row, 0, []
        words.append(data.split())
        size += len(data)
    if words:
        yield first, words


def periodic_runs(docs: DataFrame, least_length: int = 24, least_repeats: int = 3, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per row ``doc_id``, the ``runs`` of its text and the text ``collapsed`` to one period of each.

    Words are what space and the characters from tab to carriage return
    separate, compared byte by byte.  A run is a stretch of words with
    smallest period p (words p apart are the same) that cannot grow on either
    side, at least ``least_length`` words and ``least_repeats`` periods long.
    ``runs`` lists start (a word's number from 0), length and period, by start
    and then period.  ``collapsed`` joins the words that are left by single
    spaces; a word goes if any run holds it after that run's first period.

    NULL and empty texts have no words, no runs and collapse to an empty
    text.  Rows are independent: repeated rows and ids repeat in the result,
    and an empty table gives none.  A text is held whole by one task.
    """
    finder = RunFinder(least_length, least_repeats)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _parts(batch[1]):
                runs = finder.search(texts)
                flat = np.array([r for found in runs for r in found], np.int64).reshape(-1, 3)
                fields = pa.StructArray.from_arrays([flat[:, 0], flat[:, 1] - flat[:, 0], flat[:, 2]], ["start", "length", "period"])
                offsets = np.cumsum([0, *map(len, runs)]).astype(np.int32)
                collapsed = [without_repeats(*x).decode() for x in zip(texts, runs)]
                yield pa.record_batch([batch[0].slice(first, len(texts)), pa.ListArray.from_arrays(offsets, fields), pa.array(collapsed, pa.string())],
                                      ["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(find, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, runs {RUN_SCHEMA}, collapsed string")


def repetition_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row how repetitive its text is, and digests of its runs and of the collapsed text.

    ``n_runs``, then ``start``, ``length``, ``period`` and
    ``exponent_milli`` (a thousand times length by period, cut off) of the run
    with the most periods, of equal ones the first; NULL without runs.
    ``runs_sha256`` covers a line ``start,length,period`` per run.
    """
    found = periodic_runs(docs, id_col=id_col, text_col=text_col)
    others = F.slice("runs", 2, F.greatest(F.size("runs") - 1, F.lit(0)))
    found = found.withColumn("best", F.reduce(others, F.get("runs", F.lit(0)), lambda best, run: F.when(
        run.length * best.period > best.length * run.period, run).otherwise(best)))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.call_function("div", F.col("best.length") * 1000, F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
