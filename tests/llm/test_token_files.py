import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strata.llm.separator_scan import count_tokens
from strata.llm.token_files import read_token_files, text_encoder, write_token_files
from strata.llm.words import split_words

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["plain words, and more", "", None, "  lead", "trail  ", "a   b \n\n c\t d", "x" * 3000, "héé über   \xa0 z",
         "<|endoftext|> it's", " ", "\n", "漢字 かな 🎉🎉", "a b " * 2000]


WHOLE = Tokenizer.from_file(TOKENIZER)
WHOLE.encode_special_tokens = True


def whole(text):
    return WHOLE.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab é'1.\n\t \xa0 <|漢 "), max_size=40))
def test_word_by_word_equals_whole_text(text):
    assert "".join(split_words(text)) == text
    assert np.frombuffer(text_encoder(TOKENIZER, "<u2")([text])[0], "<u2").tolist() == whole(text)


def test_round_trip(spark, scratch):
    rows = [(i * 3, t, "clash") for i, t in enumerate(TEXTS)][::-1] + [(None, "no id", "clash")]
    files = write_token_files(spark.createDataFrame(rows, "doc_id long, text string, offsets string"), scratch + "/out", TOKENIZER)
    got = read_token_files(files).orderBy("start").collect()
    at = 0
    for row, (doc_id, text, _) in zip(got, sorted(rows, key=lambda r: -1 if r[0] is None else r[0]), strict=True):
        ids = [*whole(text or ""), 0]
        assert tuple(row) == (doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)


def test_empty_table_gives_no_files(spark, scratch):
    files = write_token_files(spark.createDataFrame([], "doc_id long, text string"), scratch + "/out", TOKENIZER)
    assert files.count() == read_token_files(files).count() == 0


@pytest.mark.parametrize("block", [1, 3, 4, 1000])
def test_scan_stitches_blocks(spark, scratch, block):
    # Made-up files: 9 ends a document.
    files = {"a": [1, 2, 9, 9, 3, 4, 5, 6, 7, 9], "b": [1, 2, 3, 9, 4], "c": [], "d": [9], "e": [1, 1, 1, 1, 1, 1, 1]}
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(f"{scratch}/{name}")
    rows = [(f"{scratch}/{n}", 1) for n in [*files, "a"]] + [(None, 2)]
    got = count_tokens(spark.createDataFrame(rows, "path string, length int"), 9, block_tokens=block).collect()
    seen = sorted((r.path[-1], r.ordinal, r.start, r.n_tokens, r.ended) for r in got)
    assert seen == [("a", 0, 0, 3, True), ("a", 1, 3, 1, True), ("a", 2, 4, 6, True), ("b", 0, 0, 4, True),
                    ("b", 1, 4, 1, False), ("d", 0, 0, 1, True), ("e", 0, 0, 7, False)]
