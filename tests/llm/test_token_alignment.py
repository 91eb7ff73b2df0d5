import hashlib
import os
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm.token_alignment import align_tokens, aligner, describe_alignments, link_counts, shared_ends

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
OWN = aligner(*FILES)


def whole(text):
    """Ids of both sides for the text in one piece, and its groups; nothing if a side changes the text."""
    if not text:
        return [], [], []
    ids = [OWN.byte_level.encode(" " + text, add_special_tokens=False).ids, OWN.pieces.encode(text)]
    parts = [[strings[i] for i in side] for strings, side in zip(OWN.strings, ids)]
    if any(b"".join(p) != (" " + text).encode() for p in parts):
        return [], [], []
    ends = [np.cumsum([*map(len, p)]).tolist() for p in parts]
    groups, i, j = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        a, b = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append((ids[0][i:a], ids[1][j:b]))
        i, j = a, b
    return *ids, groups


@given(st.lists(st.integers(1, 4), min_size=1, max_size=60), st.lists(st.integers(1, 4), min_size=1, max_size=60))
def test_shared_ends(a, b):
    a, b = np.cumsum(a).tolist(), np.cumsum(b).tolist()
    top = max(a[-1], b[-1]) + 1
    a, b = [*a, top], [*b, top]
    got = [(i + k, j + k) for i, j, n in shared_ends(a, b) for k in range(n)]
    assert got == [(a.index(x), b.index(x)) for x in sorted(set(a) & set(b))]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("ab é;{1.'\r\n\t\xa0\x1c\x85　 ▁漢<>"), max_size=30), max_size=4))
def test_word_by_word_equals_whole_text(texts):
    for text, (a, b) in zip(texts, OWN(texts)):
        ids = whole(text)
        assert ((a >> 1).tolist(), (b >> 1).tolist()) == ids[:2]
        assert (a & 1).sum() == (b & 1).sum() == len(ids[2])


def test_documents(spark):
    texts = [None, "", " ", "plain words, and more words", "plain words, and more words", "a▁b", "<|endoftext|> <s>", "x\r\n y  ", "漢字 🎉 " * 9000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, "words", None)], "doc_id long, text string, a_ids string")
    aligned = align_tokens(docs, *FILES)
    rows = {r.doc_id: r for r in describe_alignments(aligned, link_counts(aligned).toPandas()).collect()}
    expected = {i: whole(t) for i, t in [*enumerate(texts), (None, "words")]}
    counts = Counter((a[-1], b[-1]) for *_, groups in expected.values() for a, b in groups)
    top = Counter()
    for (_, b), n in counts.items():
        top[b] = max(top[b], n)
    assert rows.keys() == expected.keys()
    for i, (a, b, groups) in expected.items():
        links = [(x[-1], y[-1]) for x, y in groups]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert rows[i][1:] == (len(a), len(b), len(groups), len(links), sum(counts[x] == top[x[1]] for x in links),
                               sum(counts[x] for x in links), hashlib.sha256(text.encode()).hexdigest() if text else "")


def test_empty_table(spark):
    aligned = align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES)
    assert describe_alignments(aligned, link_counts(aligned).toPandas()).count() == 0
