import collections
import zlib

from strata.llm.sharding import interleaved_shards

SCHEMA = "doc_id long, text string, source string, size string, shard string"


def test_shards_are_equal_and_match_the_mixture(spark):
    # One made-up source holds two thirds of all rows; one is NULL.
    rows = [(i, None if i % 50 == 0 else f"text {i}é", "big" if i % 3 else ("small" if i % 2 else None), "", "")
            for i in range(1003)]
    got = interleaved_shards(spark.createDataFrame(rows, SCHEMA), shards=7).collect()
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}
    shards = collections.defaultdict(list)
    for r in got:
        shards[r.shard].append(r)
    sizes = [len(s) for s in shards.values()]
    assert len(got) == 1003 and sorted(shards) == list(range(7)) and max(sizes) - min(sizes) <= 1
    source = {r[0]: r[2] for r in rows}
    total = collections.Counter(source.values())
    for members in shards.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
        for name, n in collections.Counter(source[r.doc_id] for r in members).items():
            assert abs(n - total[name] / 7) <= 2


def test_repeated_ids_few_rows_and_no_rows(spark):
    rows = [(1, "a", "s", "", ""), (1, "a", "s", "", ""), (None, None, None, None, None)]
    got = interleaved_shards(spark.createDataFrame(rows, SCHEMA), shards=8).collect()
    assert len({r.shard for r in got}) == 3 and {r.slot for r in got} == {0}
    assert interleaved_shards(spark.createDataFrame([], SCHEMA)).count() == 0
