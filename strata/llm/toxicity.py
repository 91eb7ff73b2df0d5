"""Toxicity of texts after undoing disguises: leetspeak, letters spaced apart, letters repeated.

A disguised word is a noisy copy of a plain one.  Each of its characters may
stand for several letters, for none or for a word break; the lattice of these
choices is decoded with the Viterbi algorithm under a character language model
of the corpus, and the restored words are scored.
"""

from __future__ import annotations

import array
import collections
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.labelled import Logistic, SameScore, labelled_sample, score_texts, split_sample

# Letters that digits and symbols are used for.
LEET = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a",
        "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
# Letters that any other ASCII sign may hide.
HIDDEN = "aeiou"
# Costs, in negative log probability, of reading a sign as a letter, of
# dropping a sign, and of dropping a repeated letter.
AS_LETTER, DROPPED, REPEATED = 1.0, 6.0, 0.5

# The language model's symbols: 0 for anything between words, a to z, 27 for other letters.
SYMBOLS = 28
ORDER = 4
_CODES = np.zeros(256, np.int64)
_CODES[ord("a"):ord("z") + 1] = _CODES[ord("A"):ord("Z") + 1] = range(1, 27)
_CODES[128:] = 27

# Single characters spaced apart, which may be several words.
SPACED = re.compile(r"(?<!\S)\S(?:(?:[ ._-]\S){2,}|(\s{2,}|[\t\n])\S(?:\1\S)+)(?!\S)")
_DECORATION = re.compile(r"^[^\w\s@$]+|([^\w\s])\1\1+$|[^\w\s@$]+$")
# Letters next to anything else, or doubled, or signs that stand for letters.  A number stays a number.
_DISGUISED = re.compile(r"[^\W\d_].*[\W\d_]|[\W\d_].*[^\W\d_]|([^\W\d_])\1|[@$!|+(€£]")
# What is left of that for words of letters alone.
_DOUBLED = re.compile(r"(.)\1")
# Where a word may have several readings.
_CHOICES = re.compile(r"([a-z])\1+|[^a-z]+")

# Labelled documents of each class that the model learns from.
SAMPLE_PER_CLASS = 6000
# Bytes of text whose runs are counted at a time.
COUNTED_BYTES = 1 << 20


def character_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each run of four symbols occurs in all texts.

    Every task counts its own texts and the counts are summed by run, so what
    reaches the driver is one number for each run of symbols that occurs.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS ** ORDER, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                text = np.frombuffer(("   " + "   ".join(batch[0].slice(start, 256).to_pylist())).encode(), np.uint8)
                for at in range(0, len(text) - 3, COUNTED_BYTES):
                    codes = _CODES[text[at:at + COUNTED_BYTES + 3]]
                    runs = codes[:-3]
                    for i in range(1, ORDER):
                        runs = runs * SYMBOLS + codes[i:len(codes) - 3 + i]
                    total += np.bincount(runs, minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["run", "n"])

    rows = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col))
    sums = rows.mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(SYMBOLS ** ORDER, np.int64)
    counts[sums.run] = sums.n
    return counts.reshape((SYMBOLS,) * ORDER)


def language_model(counts: np.ndarray) -> np.ndarray:
    """Negative log probability of a symbol after the three before it, mixed with shorter histories."""
    p = np.full(SYMBOLS, 1 / SYMBOLS)
    for axes in ((0, 1, 2), (0, 1), (0,), ()):
        n = counts.sum(axis=axes) if axes else counts
        p = (n + 5 * p) / (n.sum(-1, keepdims=True) + 5)
    return -np.log(p).astype(np.float32)


class Restorer:
    """Decodes disguised words."""

    def __init__(self, costs: np.ndarray):
        # By the number that a run of four symbols makes, which an array looks up faster than numpy does.
        self.costs = array.array("f", costs.astype(np.float32).tobytes())
        self.decoded: dict[tuple[str, str], str] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"decoded": {}}

    def __call__(self, word: str) -> str:
        return " ".join(self.readings(word)[1])

    def readings(self, word: str) -> tuple[str, list[str]]:
        """The word as it stands, and the words restored from it."""
        if word.isalpha():
            disguised = _DOUBLED.search(word)
        else:
            word = _DECORATION.sub("", word)
            disguised = _DISGUISED.search(word)
        plain = word.lower()
        return plain, (self.decode(word) if disguised else plain).split()

    def lattice(self, word: str) -> Iterator[list[tuple[str, float]]]:
        """Choices for each character: what it may stand for, and at what cost."""
        last, run = "", 0
        for c in word.lower():
            if c == " ":
                yield [("", 0.0), (" ", 0.0)]
                continue
            run = run + 1 if c == last else 1
            last = c
            if c.isalpha():
                yield [(c, 0.0)] if run == 1 else [(c, 1.0 if run == 2 else 4.0), ("", REPEATED)]
            else:
                yield ([(x, AS_LETTER) for x in LEET.get(c, HIDDEN if c.isascii() else "")]
                       + ([("", DROPPED)] if c in LEET else [("", 0.0), (" ", 0.0)]))

    def decode(self, word: str) -> str:
        """The letters and word breaks with the lowest cost of choices and language model together.

        The model looks three symbols back, so letters before the first choice
        matter only as its history, and those from the fourth after the last
        choice not at all.  What lies between recurs in many words and is remembered.
        """
        word = word.lower()
        choices = [found.span() for found in _CHOICES.finditer(word)]
        if not choices:
            return word
        first, last = choices[0][0], choices[-1][1] + ORDER - 1
        part = word[max(first - ORDER + 1, 0):first], word[first:last]
        if part not in self.decoded:
            if len(self.decoded) > 500_000:
                self.decoded.clear()
            self.decoded[part] = self.cheapest(*part)
        return " ".join((word[:first] + self.decoded[part] + word[last:]).split())

    def cheapest(self, history: str, word: str) -> str:
        """The reading of ``word`` with the lowest cost after up to three plain letters."""
        costs, start = self.costs, 0
        for letter in history:
            start = start * SYMBOLS + ord(letter) - 96
        # The last three symbols, as one number, and the cheapest text that ends with them.
        best: dict[int, tuple[float, tuple | None]] = {start: (0.0, None)}
        for choices in self.lattice(word):
            step: dict[int, tuple[float, tuple | None]] = {}
            for state, (cost, text) in best.items():
                for letter, extra in choices:
                    if letter:
                        run = state * SYMBOLS + (ord(letter) - 96 if "a" <= letter <= "z" else 0 if letter == " " else 27)
                        new, total = run % SYMBOLS ** (ORDER - 1), cost + extra + costs[run]
                    else:
                        new, total = state, cost + extra
                    if new not in step or total < step[new][0]:
                        step[new] = (total, (letter, text) if letter else text)
            best = step
        text = min(((cost + costs[state * SYMBOLS], text) for state, (cost, text) in best.items()), key=lambda x: x[0])[1]
        letters = []
        while text:
            letter, text = text
            letters.append(letter)
        return "".join(reversed(letters))


def features(word: str) -> list[str]:
    """The word, and its beginnings, which inflected forms share."""
    return ["=" + word, *(word[:n] for n in range(4, min(len(word), 9) + 1))]


class ToxicityModel:
    """Evidence of restored words, learnt from labelled texts, summed up to one calibrated score."""

    def __init__(self, restore: Restorer):
        self.restore = restore
        self.evidence: dict[str, float] = {}
        self.roots: set[str] = set()
        self.calibration: Logistic | None = None
        self.known: dict[str, tuple[float, ...]] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    @staticmethod
    def words(text: str) -> list[str]:
        """The words of a text; a run of single characters is left whole, with one space between them."""
        out, at = [], 0
        for run in SPACED.finditer(text):
            out += text[at:run.start()].split()
            out.append(" ".join(run[0].split() if run[1] else run[0][::2]))
            at = run.end()
        return out + text[at:].split()

    def fit(self, sample: pd.DataFrame) -> "ToxicityModel":
        """Two thirds of the labelled texts weigh the words, the rest calibrates the score.

        A feature's evidence is the log ratio of its frequencies in toxic and in other texts.
        Both labels must occur in the sample.
        """
        learn, rest = split_sample(sample, 3)
        counts = {0: collections.Counter(), 1: collections.Counter()}
        memory: dict[str, list[str]] = {}
        for text, label in zip(learn.text, learn.label):
            seen = set()
            for word in set(self.words(text)):
                if word not in memory:
                    plain, restored = self.restore.readings(word)
                    memory[word] = [name for w in {plain, *restored} for name in features(w)]
                seen.update(memory[word])
            counts[label].update(seen)
        toxic, other = (learn.label == 1).sum(), (learn.label == 0).sum()
        weights = {}
        for name, n in counts[1].items():
            m = counts[0][name]
            ratio = math.log((n + 0.5) / (toxic + 1)) - math.log((m + 0.5) / (other + 1))
            # At least three documents, and more than chance would bring.
            if n >= 3 and ratio > 1 and (n / toxic - m / other) ** 2 > 9 * (n + m) / (toxic + other) * (1 / toxic + 1 / other):
                weights[name] = ratio
        self.evidence = weights
        self.roots = {name[:4] for name in weights if name[0] != "="}
        self.calibration = Logistic.fit(self.measure(rest.text.tolist()), rest.label.to_numpy())
        return self

    def strongest(self, word: str) -> float:
        """The strongest evidence among the features of a word."""
        if word[:4] in self.roots:
            return max(self.evidence.get(name, 0.0) for name in features(word))
        return self.evidence.get("=" + word, 0.0)

    def weigh(self, word: str) -> tuple[float, ...]:
        """The evidence of the word as it stands or of each word restored from it, whichever is stronger."""
        plain, restored = self.restore.readings(word)
        whole = self.strongest(plain)
        found = [whole] if restored == [plain] else [self.strongest(w) for w in restored]
        return tuple(x for x in (found if sum(found) >= whole else [whole]) if x)

    def measure(self, texts: list[str]) -> np.ndarray:
        """Per text the strongest evidence, the sum of all, and the sum per root of the word count."""
        if len(self.known) > 1_000_000:
            self.known = {}
        known, rows = self.known, []
        for text in texts:
            words = self.words(text)
            for word in set(words).difference(known):
                known[word] = self.weigh(word)
            found = [x for w in words for x in known[w]]
            total = sum(found)
            rows.append((max(found, default=0.0), math.log1p(total), total / math.sqrt(len(words) + 10)))
        return np.array(rows).reshape(-1, 3)

    def __call__(self, texts: list[str]) -> np.ndarray:
        return self.calibration(self.measure(texts))


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel | SameScore:
    """A language model of all documents, and word evidence from up to ``per_class`` documents of each ``toxic`` label.

    Where only one of the labels is known, or none, all texts get the same score.
    """
    sample = labelled_sample(docs, labels, "toxic", per_class, learn_from)
    if sample.label.nunique() < 2:
        return SameScore.fit(sample.label)
    return ToxicityModel(Restorer(language_model(character_counts(docs)))).fit(sample)


def toxicity_scores(docs: DataFrame, model: ToxicityModel | SameScore) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every row, from its whole text.

    NULL and empty texts get the score of a text without evidence.  Repeated
    rows repeat in the result, and an empty table gives none.
    """
    return score_texts(docs, model)
