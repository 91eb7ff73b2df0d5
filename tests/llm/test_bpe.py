import os

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm.bpe import PATTERN, RankQueue, decode_documents, encode_documents, encoder

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
PLAIN = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=encoder(RANKS).ranks, special_tokens={})


def ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.sampled_from("aeinrst théß'19.\n\t \xa0漢🎉\x1c"), max_size=120))
def test_same_ids_as_tiktoken(text):
    assert ids(encoder(RANKS).encode([text])[0]) == PLAIN.encode_ordinary(text)
    assert encoder(RANKS).decode(PLAIN.encode_ordinary(text)) == text.encode()


@given(st.lists(st.tuples(st.integers(0, 999), st.integers(0, 50)), max_size=60))
def test_queue_pops_in_order(entries):
    queue = RankQueue(999)
    for entry in entries:
        queue.push(*entry)
    assert list(queue) == sorted(entries) and not queue.top
    queue.fill([rank for rank, _ in entries])
    assert list(queue) == sorted((rank, i) for i, (rank, _) in enumerate(entries))


def test_documents_round_trip(spark):
    texts = ["", None, "same", "same", "thatthe" * 20_000, "a  b", "🎉é"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, "x", None)], "doc_id long, text string, ids string")
    rows = decode_documents(encode_documents(docs, RANKS), RANKS).collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == len(texts) + 1
    for i, text in [*enumerate(texts), (None, "x")]:
        assert ids(got[i].ids) == PLAIN.encode_ordinary(text or "") and bytes(got[i].decoded) == (text or "").encode()
    assert encode_documents(docs.limit(0), RANKS).count() == 0
