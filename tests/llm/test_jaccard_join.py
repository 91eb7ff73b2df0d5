import random
import re

import numpy as np
import pytest

from strata.llm.jaccard_join import part_keys, similar_documents, tree_join
from strata.llm.shingles import shingle_sets


def brute_sets(texts, n):
    out = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        out.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    return out


def brute_components(ids, sets, percent):
    parent = list(range(len(ids)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                parent[y] = x
    return [min(ids[j] for j in range(len(ids)) if find(j) == find(i)) for i in range(len(ids))]


def made_up_texts(seed, groups=25):
    """Random words; each base text has copies with a few words changed, and many share one passage."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 4)))
    passage, texts = [word() for _ in range(30)], ["", None, " \t\n", "one", "ONE", "one two", "a b c", "A  b\tc"]
    for _ in range(groups):
        base = [word() for _ in range(rng.choice([5, 12, 40, 150, 400]))] + passage * rng.randint(0, 1)
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(copy) // 40)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return texts


def test_shingle_sets_match_plain_sets():
    texts = [t or "" for t in made_up_texts(1)] + ["x" * 9000 + " y", "a\x1cb c\x0bd"]
    for n in (1, 3, 5):
        hashed, plain = shingle_sets(texts, n), brute_sets(texts, n)
        assert [len(h) for h in hashed] == [len(p) for p in plain]
        for i in range(0, len(texts), 3):
            for j in range(len(texts)):
                assert len(np.intersect1d(hashed[i], hashed[j])) == len(plain[i] & plain[j])


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_part(percent):
    rng = np.random.default_rng(3)
    for size in [*range(4, 60), 200, 777, 3000]:
        tokens = np.unique(rng.integers(0, 1 << 63, size, np.uint64) * np.uint64(2))
        changes = len(tokens) * (100 - percent) // percent
        for added in {0, changes // 2, changes}:
            other = np.unique(np.concatenate([rng.permutation(tokens)[changes - added:], rng.integers(0, 1 << 63, added, np.uint64)]))
            common = len(np.intersect1d(tokens, other))
            if 100 * common >= percent * (len(tokens) + len(other) - common) and len(np.setxor1d(tokens, other)):
                for common in (tokens[:0], tokens, tokens[::2], tokens[:len(tokens) // 2]):
                    assert np.isin(part_keys(tokens, percent, common), part_keys(other, percent, common)).any(), (size, added)


def test_tree_join_finds_every_component():
    texts = [t for t in made_up_texts(5, 60) if t and t.strip()]
    sets = shingle_sets(texts, 3)
    order = sorted({s.tobytes(): i for i, s in enumerate(sets)}.values(), key=lambda i: int(sets[i][0]))
    sets = [sets[i] for i in order]
    links = tree_join(sets, np.zeros(len(sets), int), 80)
    got = list(range(len(sets)))
    for _ in got:
        for a, b in links:
            got[a] = got[b] = min(got[a], got[b])
    assert got == brute_components(range(len(sets)), [set(s.tolist()) for s in sets], 80)


@pytest.mark.parametrize("words,percent,task", [(3, 90, 4_000_000), (5, 80, 300)])
def test_components_match_brute_force(spark, words, percent, task):
    texts = made_up_texts(words)
    docs = spark.createDataFrame([(i * 7, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, words, percent, task_shingles=task).collect()}
    sets = brute_sets(texts, words)
    ids = [i * 7 for i in range(len(texts))]
    assert got == dict(zip(ids, zip(map(len, sets), brute_components(ids, sets, percent))))


def test_odd_tables(spark):
    rows = [(1, "same words here"), (1, "same words here"), (None, "same words here"), (None, None)]
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, ((r.doc_id, r.component_id) for r in got))) == ["(1, 1)", "(1, 1)", "(None, 1)", "(None, None)"]
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_different_texts_may_share_an_id_or_have_none(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 9) for _ in range(80)) for _ in range(12)]
    # Each text once under a shared id or none, and once with a word more under its own id.
    rows = [(None if i % 2 else 100, t) for i, t in enumerate(texts)] + [(200 + i, t + " end") for i, t in enumerate(texts)]
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = {r.doc_id: r.component_id for r in got if r.doc_id and r.doc_id >= 200}
    assert found == {200 + i: 200 + i if i % 2 else 100 for i in range(12)}
    assert sorted(r.component_id for r in got if r.doc_id is None) == [201 + i for i in range(0, 12, 2)]
