"""Text quality by compression: good text packs better with a dictionary of good text."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame

from strata.llm.labelled import Logistic, SameScore, labelled_sample, score_texts, split_sample

# Bytes that are packed at a time.  Short blocks keep the dictionary's weight
# in long texts, whose own words would soon serve as a dictionary too.
BLOCK_BYTES = 512
DICTIONARY_BYTES = 1 << 16
# Text that a dictionary is trained on; the trainer wants a hundred times the dictionary's size at most.
TRAINING_BYTES = 100 * DICTIONARY_BYTES
LEVEL = 3
# Labelled documents of each class that the model learns from.
SAMPLE_PER_CLASS = 6000


def blocks(text: str) -> list[bytes]:
    data = text.encode()
    return [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]


def train_dictionary(parts: list[bytes]) -> bytes:
    """A dictionary of the strings that many parts share; too few parts serve as one themselves."""
    size = min(DICTIONARY_BYTES, max(1024, sum(map(len, parts)) // 4))
    try:
        return zstandard.train_dictionary(size, parts, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(parts)[-size:]


class CompressionClassifier:
    """Two trained Zstandard dictionaries, and a calibration of the sizes that they give."""

    def __init__(self, good: bytes, bad: bytes, calibration: Logistic | None = None):
        self.dictionaries, self.calibration, self.packers = (good, bad), calibration, None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"packers": None}

    @classmethod
    def fit(cls, sample: pd.DataFrame) -> "CompressionClassifier":
        """Half of the labelled texts build the dictionaries, the other half calibrates the score.

        Both labels must occur in the sample.
        """
        build, rest = split_sample(sample, 2)
        dictionaries = []
        for label in (1, 0):
            parts = [b for text in build.text[build.label == label] for b in blocks(text)]
            random.Random(7).shuffle(parts)
            dictionaries.append(train_dictionary(parts[:TRAINING_BYTES // BLOCK_BYTES]))
        model = cls(*dictionaries)
        model.calibration = Logistic.fit(model.measure(rest.text.tolist()), rest.label.to_numpy())
        return model

    def measure(self, texts: list[str]) -> np.ndarray:
        """Per text the normalised difference of its two packed sizes, and the packed size per byte."""
        if self.packers is None:
            self.packers = []
            for data in self.dictionaries:
                dictionary = zstandard.ZstdCompressionDict(data)
                dictionary.precompute_compress(level=LEVEL)
                self.packers.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False).compress)
        rows = []
        for text in texts:
            parts = blocks(text)
            good, bad = (sum(len(pack(b)) for b in parts) for pack in self.packers)
            rows.append(((good - bad) / max(good + bad, 1), good / max(sum(map(len, parts)), 1)))
        return np.array(rows).reshape(-1, 2)

    def __call__(self, texts: list[str]) -> np.ndarray:
        return self.calibration(self.measure(texts))


def fit_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, per_class: int = SAMPLE_PER_CLASS) -> CompressionClassifier | SameScore:
    """Learn from up to ``per_class`` documents with ``quality`` 1 and as many with 0, where ``learn_from`` holds.

    Where only one of the labels is known, or none, all texts get the same score.
    """
    sample = labelled_sample(docs, labels, "quality", per_class, learn_from)
    return CompressionClassifier.fit(sample) if sample.label.nunique() == 2 else SameScore.fit(sample.label)


def quality_scores(docs: DataFrame, model: CompressionClassifier | SameScore) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row, from its whole text.

    NULL and empty texts get the score of a text without bytes.  Repeated rows
    repeat in the result, and an empty table gives none.
    """
    return score_texts(docs, model)
