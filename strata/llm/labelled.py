"""Bounded samples of labelled documents, and a small logistic model to turn measures into probabilities."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import materialize


def remainder(id_col: str, parts: int) -> Column:
    """CRC-32 of the id as text, modulo ``parts``: a stable split into folds."""
    return F.crc32(F.col(id_col).cast("string")) % parts


# Bytes of text of each label that the driver takes.
SAMPLE_BYTES = 32_000_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_class: int, learn_from: Column,
                    id_col: str = "doc_id", text_col: str = "text", most_bytes: int = SAMPLE_BYTES) -> pd.DataFrame:
    """Up to ``per_class`` documents and ``most_bytes`` bytes of each label (0 and 1) on the driver, as ``text`` and ``label``.

    Rows are drawn by a hash of their id among those where ``learn_from``
    holds, so the same tables give the same sample.  Labels other than 0 and 1
    and documents with NULL text are left out, and so are ids whose texts
    alone take more than a hundredth of the bytes.
    """
    known = labels.where(learn_from).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    drawn = [known.where(f"label = {y}").distinct().orderBy(F.xxhash64("id"), "id").limit(per_class) for y in (0, 1)]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    drawn = materialize(drawn[0].unionByName(drawn[1]), "labelled-ids")
    sizes = (rows.join(F.broadcast(drawn), "id").groupBy("id", "label").agg(F.sum(F.octet_length("text")).alias("bytes"))
             .where(F.col("bytes") <= most_bytes // 100))
    taken = F.sum("bytes").over(Window.partitionBy("label").orderBy(F.xxhash64("id"), "id"))
    kept = sizes.withColumn("taken", taken).where(F.col("taken") <= most_bytes).select("id", "label")
    sample = rows.join(F.broadcast(kept), "id").toPandas()
    return sample.sort_values(["id", "text"], ignore_index=True)[["text", "label"]]


def split_sample(sample: pd.DataFrame, parts: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The sample in random order without every ``parts``-th row of each label, and these rows.

    With a single row of a label there is nothing to divide, and both are the whole sample.
    """
    shuffled = sample.sample(frac=1, random_state=7)
    turn = shuffled.groupby("label").cumcount() % parts
    if shuffled.label[turn > 0].nunique() < 2:
        return shuffled, shuffled
    return shuffled[turn > 0], shuffled[turn == 0]


@dataclass
class SameScore:
    """The score of every text when only one label, or none, is known: how common label 1 is, counting one more text of each label."""

    score: float

    @classmethod
    def fit(cls, labels: pd.Series) -> "SameScore":
        return cls((int(labels.sum()) + 1) / (len(labels) + 2))

    def __call__(self, texts: list[str]) -> np.ndarray:
        return np.full(len(texts), self.score)


@dataclass
class Logistic:
    """Logistic regression on a few measures, their squares included."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @staticmethod
    def _expand(z: np.ndarray) -> np.ndarray:
        z = np.clip(z, -6, 6)
        return np.column_stack([z, z ** 2, np.ones(len(z))])

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> "Logistic":
        """Newton steps on the penalised likelihood, halved while they would make it worse."""
        mean, scale = x.mean(0), x.std(0) + 1e-9
        a = cls._expand((x - mean) / scale)
        loss = lambda w: np.logaddexp(0, a @ w).sum() - y @ (a @ w) + penalty / 2 * w @ w
        w = np.zeros(a.shape[1])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
            step = np.linalg.solve((a.T * (p * (1 - p))) @ a + penalty * np.eye(len(w)), a.T @ (y - p) - penalty * w)
            while np.abs(step).max() > 1e-9 and loss(w + step) > loss(w):
                step /= 2
            w = w + step
        return cls(mean, scale, w)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._expand((x - self.mean) / self.scale) @ self.weights, -30, 30)))


def score_texts(docs: DataFrame, score, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` of every row; ``score`` maps a list of texts to numbers.  NULL text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 256) for at in range(0, batch.num_rows, 256)):
                yield pa.record_batch([part[0], pa.array(score(part[1].to_pylist()), pa.float64())], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def keep_scored(docs: DataFrame, score, least: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, in the same columns.  NULL text counts as empty."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                yield part.filter(pa.array(score([t or "" for t in part[at].to_pylist()]) >= least))

    return docs.mapInArrow(run, docs.schema)
