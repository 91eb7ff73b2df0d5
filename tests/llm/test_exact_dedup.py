import hashlib
import string

import pytest

from strata.llm.exact_dedup import drop_duplicates, duplicate_groups, label_duplicates

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, _length string, group_size string"
LONG = "x" * 5000
ROWS = [(1, "Same Text"), (2, "same text"), (3, "same texT"), (4, "same text "), (5, None), (6, ""), (7, LONG + "a"),
        (8, LONG + "b"), (9, "ÄPFEL"), (10, "äpfel"), (11, "ÄPfel"), (12, LONG + "A"), (None, "same text"), (13, "alone")]


def frame(spark, rows):
    """Made-up rows with two extra columns named like the operator's own."""
    return spark.createDataFrame([(*r, "extra", None) for r in rows], SCHEMA)


def brute_force(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").translate(FOLD), []).append(doc_id)
    out = []
    for doc_id, text in rows:
        key = (text or "").translate(FOLD)
        keep = max((i for i in groups[key] if i is not None), default=None)
        out.append((doc_id, keep, len(groups[key]), doc_id == keep, hashlib.sha256(key.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("prefix", [1, 64])
def test_labels_match_brute_force(spark, prefix):
    got = [tuple(r) for r in label_duplicates(frame(spark, ROWS), prefix_chars=prefix).collect()]
    assert sorted(got, key=str) == sorted(brute_force(ROWS), key=str)


def test_one_row_of_each_text_stays_in_the_input_columns(spark):
    rows = [*ROWS, (3, "same text"), (3, "same text")]
    kept = drop_duplicates(frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "_length", "group_size"]
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 6, 8, 10, 11, 12, 13]


def test_empty_table(spark):
    empty = frame(spark, [])
    assert duplicate_groups(empty).count() == label_duplicates(empty).count() == drop_duplicates(empty).count() == 0
