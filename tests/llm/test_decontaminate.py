import random

import pytest

from strata.llm.decontaminate import PassageIndex, benchmark_leaks, without_leaks


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 8))) for _ in range(n))


def edited(rng, text, edits):
    chars = list(text)
    for _ in range(edits):
        i = rng.randrange(1, len(chars) - 1)
        chars[i:i + 1] = rng.choice([[], ["x"], [chars[i], "y"]])
    return "".join(chars)


def distance(pattern, text):
    """Fewest edits between the pattern and any stretch of the text, by the plain full table."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j - 1] + (p != t), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_finds_what_the_full_table_finds():
    rng = random.Random(2)
    items = [(i, words(rng, rng.randint(6, 40))) for i in range(12)]
    index = PassageIndex(items, 10)
    texts = []
    for _ in range(60):
        i, item = rng.choice(items)
        budget = len(item.encode()) // 10
        texts.append(" ".join([words(rng, rng.choice([0, 30])), edited(rng, item, rng.choice([0, budget // 2, budget, 2 * budget])), words(rng, rng.choice([0, 9]))]))
    for text, leaks in zip(texts, index.search(texts)):
        found = {x["item_id"]: x for x in leaks if x["whole"]}
        for n, (i, item) in enumerate(items):
            edits = distance(item.encode(), text.encode())
            assert (i in found) == (edits <= index.edits[n]), (item, text, edits)
            assert i not in found or found[i]["edits"] == edits


def test_wider_gaps_are_no_edits():
    rng = random.Random(3)
    item = words(rng, 40)
    copy = item.replace(" ", " \n    ")
    found, = PassageIndex([(1, item)], 10).search([f"é, {copy}. More"])
    assert found == [{"item_id": 1, "start": 4, "end": 4 + len(copy.encode()), "edits": 0, "whole": True}]


def test_long_parts_are_found():
    rng = random.Random(6)
    items = [(i, words(rng, n)) for i, n in enumerate((5, 45, 60, 400))]
    index = PassageIndex(items, 10)
    for i, item in items[1:]:
        size = 2 * len(item) // 3
        for first in (0, len(item) // 6, len(item) - size):
            part = item[first:first + size].strip()
            text = f"{words(rng, 30)} {part} {words(rng, 30)}"
            for edits in (0, 5):
                found, = index.search([text.replace(part, edited(rng, part, edits))])
                assert [(x["item_id"], x["whole"]) for x in found] == [(i, False)]
                # The windows at both ends may reach beyond the part, as far as their edits allow.
                assert found[0]["edits"] <= edits + 2 * index.part_edits
                assert found[0]["end"] - found[0]["start"] > len(part.encode()) - 80
    assert index.search([items[3][1][:60], words(rng, 500)]) == [[], []]


def test_documents_with_passages_go(spark):
    rng = random.Random(4)
    item = words(rng, 30)
    rows = [(1, words(rng, 50)), (2, f"so: {item.upper().replace(' ', ', ', 1)}"), (3, None), (4, ""), (5, item), (5, item),
            (6, words(rng, 30_000) + item), (None, item[:60])]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "short"), (None, words(rng, 20))], "item_id long, text string")
    leaks = benchmark_leaks(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in leaks) == [(2, 7), (5, 7), (5, 7), (6, 7)]
    exact = next(r for r in leaks if r.doc_id == 5)
    assert (exact.start, exact.end, exact.edits) == (0, len(item.encode()), 0)
    kept = without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "4", "None"]
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == 0 and without_leaks(docs, benchmark.limit(0)).count() == len(rows)
    assert benchmark_leaks(docs.limit(0), benchmark).count() == 0


def test_short_items_equal_the_full_table():
    rng = random.Random(8)
    items = [(i, "".join(rng.choice("abcdefg") for _ in range(n))) for i, n in enumerate((8, 10, 12, 15, 21, 23, 30, 31, 39))]
    index = PassageIndex([*items, (99, "tiny")], 10)
    assert len(index.short) > 3
    for _ in range(80):
        i, item = rng.choice(items)
        text = "".join(rng.choice("hijkl") for _ in range(20)) + edited(rng, item, rng.randint(0, 4)) + "hijkl"
        found = {x["item_id"]: x["edits"] for x in index.search([text, "tiny"])[0]}
        assert found == {n: d for n, it in items if (d := distance(it.encode(), text.encode())) <= len(it) // 10}, text
    # Only short items, and with the limit lowered also the shortest.
    assert [x["item_id"] for x in PassageIndex([(99, "tiny")], 10, least_bytes=1).search(["so tiny a text"])[0]] == [99]
