import itertools
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.llm.labelled import Logistic, labelled_sample, remainder
from strata.llm.quality import fit_quality, quality_scores
from strata.llm.toxicity import Restorer, ToxicityModel, character_counts, fit_toxicity, language_model, toxicity_scores


@pytest.fixture(scope="module")
def corpus(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


# Made-up odd rows; two columns have names that the operators use themselves.
ODD = [(1, None, "x", 1), (2, "", "x", 1), (2, "", "x", 1), (None, "word " * 30_000, None, None), (3, " \n", "x", 1)]
ODD_SCHEMA = "doc_id long, text string, label string, score int"


def held_out(scores, labels, column, part):
    rows = scores.join(labels, "doc_id").where(part).select("score", F.col(column).alias("y")).toPandas()
    positive = rows[rows.y == 1].score
    ranks = rows.score.rank()
    area = (ranks[rows.y == 1].sum() - len(positive) * (len(positive) + 1) / 2) / len(positive) / (len(rows) - len(positive))
    return ((rows.score >= 0.7) == (rows.y == 1)).mean(), area


def test_quality_on_held_out_labels(spark, corpus):
    docs, labels = corpus
    part = remainder("doc_id", 4) == 2
    model = fit_quality(docs, labels, ~part)
    accuracy, area = held_out(quality_scores(docs, model), labels, "quality", part)
    assert accuracy > 0.97 and area > 0.97
    check_odd_rows(spark, lambda rows: quality_scores(rows, model))


def test_toxicity_on_held_out_labels(spark, corpus):
    docs, labels = corpus
    part = remainder("doc_id", 3) == 1
    model = fit_toxicity(docs, labels, ~part)
    accuracy, area = held_out(toxicity_scores(docs, model), labels, "toxic", part)
    assert accuracy > 0.96 and area > 0.95
    check_odd_rows(spark, lambda rows: toxicity_scores(rows, model))
    # The same made-up insult, plain and disguised.
    sentence = "The reathe stion of the {0} in onther and the " * 2
    plain, *disguised = model([sentence.format(w) for w in ("idiot", "1d10t", "i d i o t", "iiidiooot", "i.d.i.o.t", "IDIOT!!")])
    assert plain > 0.5 and min(disguised) > 0.5
    assert min(model([sentence.format(w) for w in ("t h e i d i o t", "t h e 1 d i o t", "iddiot", "id.iot", "id-iot", "id#ot")])) > 0.5
    assert model([sentence.format("tion")])[0] < 0.3


def check_odd_rows(spark, score):
    got = score(spark.createDataFrame(ODD, ODD_SCHEMA)).collect()
    assert sorted(str(r.doc_id) for r in got) == ["1", "2", "2", "3", "None"]
    assert all(0 <= r.score <= 1 for r in got) and len({r.score for r in got if r.doc_id in (1, 2)}) == 1
    assert score(spark.createDataFrame([], ODD_SCHEMA)).count() == 0


def test_restores_disguised_words(spark):
    texts = ["the stupid moron said hello to all people", "good letters and plain words", None, ""] * 50
    restore = Restorer(language_model(character_counts(spark.createDataFrame([(t,) for t in texts], "text string"))))
    assert [restore(w) for w in ("5tup1d", "m0r0n", "he11o", "hellllo", "p.e.o.p.l.e", "Plain,", "w0rd$")] == [
        "stupid", "moron", "hello", "hello", "people", "plain", "words"]
    assert [restore(w) for w in ("stuupid", "stu.pid", "stu-pid", "st#pid", "stupid,moron", "hello")] == [
        "stupid", "stupid", "stupid", "stupid", "stupid moron", "hello"]
    read = lambda text: [restore(w) for w in ToxicityModel.words(text)]
    assert read("so m o r o n it") == ["so", "moron", "it"] and read("so a-l-l it") == ["so", "all", "it"]
    assert read("t h e m o r o n s a i d") == ["the moron said"] and read("t h e  a l l") == ["the", "all"]
    assert read("a m o r o n b x") == ["a moronbx"]


def test_calibration_settles_on_nearly_separable_data():
    rng = np.random.default_rng(1)
    y = (np.arange(4000) % 4 > 0).astype(int)
    for spread in (0.0, 0.02, 0.3):
        x = np.column_stack([rng.normal(0, spread, 4000) - y, rng.standard_t(2, 4000)])
        assert ((Logistic.fit(x, y)(x) >= 0.5) == y).mean() > 0.9


@pytest.mark.parametrize("labels,expected", [([], 0.5), ([(1, 1, 1), (2, 1, 1)], 0.75), ([(1, 0, 0)], 1 / 3), ([(1, 1, 1), (3, 0, 0)], None)])
def test_few_or_no_labels(spark, labels, expected):
    docs = spark.createDataFrame([(1, "good words"), (2, "more good words"), (3, "bad"), (4, None), (5, "")], "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for fit, score in ((fit_quality, quality_scores), (fit_toxicity, toxicity_scores)):
        scores = [r.score for r in score(docs, fit(docs, known, F.lit(True))).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
        assert expected is None or scores == pytest.approx([expected] * 5)
        none = docs.limit(0)
        assert score(none, fit(none, known, F.lit(True))).count() == 0


def test_sample_is_bounded_in_bytes(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), F.when(F.col("id") == 7, 5000).otherwise(10).cast("int")).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    sample = labelled_sample(docs, labels, "toxic", 1000, F.lit(True), most_bytes=1500)
    assert sample.groupby("label").text.agg(lambda t: t.str.len().sum()).to_dict() == {0: 1500, 1: 1500}


def every_reading(restore, costs, word):
    """The lowest-cost reading, found by pricing each combination of choices."""
    best = {}
    for path in itertools.product(*restore.lattice(word)):
        text, cost, state = "".join(letter for letter, _ in path), 0.0, (0, 0, 0)
        for c in text + " ":
            code = 0 if c == " " else ord(c) - 96 if "a" <= c <= "z" else 27
            cost += costs.item(*state, code)
            state = (*state[1:], code)
        best[text] = min(best.get(text, 1e9), cost + sum(extra for _, extra in path))
    return min(best.values()), best


def test_decoder_equals_trying_every_reading(spark):
    texts = ["the stupid moron said hello to all people", "good letters and plain words"] * 50
    costs = language_model(character_counts(spark.createDataFrame([(t,) for t in texts], "text string")))
    restore = Restorer(costs)
    for word in ("5tup1d", "m0r.0n", "l0o$e|", "a l l", "4$$", "p.l-4y", "he11oo", "é1#t", "people", "stuupid", "stuupidpeople", "plaiinwoords", "goood", "llama"):
        least, readings = every_reading(restore, costs, word)
        found = restore.decode(word)
        assert min(cost for text, cost in readings.items() if " ".join(text.split()) == found) == pytest.approx(least, abs=1e-3), word


def test_signs_alone_and_wide_gaps_are_decoded(spark):
    texts = ["the ass said so", "an idiot and an ass"] * 50
    restore = Restorer(language_model(character_counts(spark.createDataFrame([(t,) for t in texts], "text string"))))
    assert restore("4$$") == "ass" and restore("455") == "455"
    assert [restore(w) for w in ToxicityModel.words("an i  d  i  o  t so")] == ["an", "idiot", "so"]
