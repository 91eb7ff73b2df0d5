import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm.periodic_runs import RunFinder, pair_grammar, periodic_runs, repetition_report


def brute_force(words, least_length, least_repeats):
    found = {}
    for p in range(1, len(words) // least_repeats + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(least_length, least_repeats * p):
                found.setdefault((i, j + p), p)
            i = j + 1
    return sorted(((s, e, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(seed):
    """Random words in which stretches repeat, break off and repeat again."""
    rnd, words = random.Random(seed), []
    letters = rnd.choice([1, 2, 3, 40])
    while len(words) < rnd.choice([30, 100, 300]):
        part = [rnd.randrange(letters) for _ in range(rnd.choice([1, 2, 3, 5, 8, 20]))]
        words += part * rnd.choice([1, 2, 3, 7]) + part[:rnd.randrange(len(part) + 1)]
        if rnd.random() < .3:
            words = (words * 3)[:500]
    return [b"%d" % w for w in words]


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 1 << 30), st.sampled_from([(24, 3), (3, 3), (9, 3), (12, 4)]))
def test_same_runs_as_brute_force(seed, least):
    texts = [repetitive(seed), [], repetitive(seed + 1)[:20], repetitive(seed + 2)]
    assert RunFinder(*least).search(texts) == [brute_force(words, *least) for words in texts]


@given(st.lists(st.integers(0, 3), max_size=80))
def test_grammar_gives_the_words_back_and_leaves_no_pair_twice(words):
    numbers = {}
    words = [numbers.setdefault(w, len(numbers)) for w in words]
    left, pairs = pair_grammar(words)
    first = max(words, default=-1) + 1

    def expand(symbol):
        return [symbol] if symbol < first else expand(pairs[symbol - first][0]) + expand(pairs[symbol - first][1])

    assert [w for symbol in left for w in expand(symbol)] == words
    neighbours = list(zip(left, left[1:]))
    assert all(neighbours.count(p) == 1 or p[0] == p[1] and neighbours.count(p) == 2 for p in neighbours)


def test_two_periods_are_not_enough_to_ask_for():
    with pytest.raises(ValueError):
        RunFinder(10, 2)


def test_documents(spark):
    long = " ".join(["one two  three\tfour"] * 30_000)
    texts = [None, "", " \n ", "word", "a " * 24, "a " * 23, "Éa b\n" * 12 + "end", "Éa b\n" * 12 + "end", long]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "x " * 30, None)], "doc_id long, text string, runs int")
    rows = {r.doc_id: r for r in periodic_runs(docs).collect()}
    got = {i: [tuple(x) for x in r.runs] for i, r in rows.items()}
    assert got == {0: [], 1: [], 2: [], 3: [], 4: [(0, 24, 1)], 5: [], 6: [(0, 24, 2)], 7: [(0, 24, 2)], 8: [(0, 120_000, 4)], None: [(0, 30, 1)]}
    assert [rows[i].collapsed for i in (0, 2, 3, 6, 8)] == ["", "", "word", "Éa b end", "one two three four"]
    assert periodic_runs(docs.limit(0)).count() == 0


def test_report_names_the_run_with_the_most_periods(spark):
    text = "a b c d e f g h " * 3 + "x y " * 13 + "end " + "p q " * 13
    row = repetition_report(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert row[0][1:6] == (3, 24, 26, 2, 13_000)
    assert row[1][1:6] == (0, None, None, None, None)
