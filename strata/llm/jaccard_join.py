"""Exact join of documents by the Jaccard similarity of their word shingles, with signature trees.

1. Equal shingle sets become one node.
2. Every set is cut by hash into parts, more than two similar sets can differ
   in, so similar sets agree in whole parts.  Sets that share a part, directly
   or through others, form a candidate class.  Only the most telling parts
   are used, as many as make sure that one of them agrees.
3. Each class is joined with itself by dual traversal of a signature tree.
4. Links make components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.shingles import mix, shingle_sets
from strata.session import materialize

# Shingles of one side of a tree join; larger classes are dealt over several tasks.
TASK_SHINGLES = 4_000_000
# 64-bit words of a set's token bitmap, and children of a tree node.
BITMAP_WORDS, FANOUT = 16, 8
# Shingles in one of so many documents are common; documents counted at a time.
COMMON, COUNTED = 2000, 4096
# Size of the bitmap of documents that need a closer look.
MEMBER_BITS = 1 << 23


def part_counts(size: int, percent: int) -> set[int]:
    """Into how many parts a set is cut, so as to meet every similar set of its size or smaller."""
    def parts_for(smaller: int) -> int:
        wanted, parts = 1.125 * (smaller * (100 - percent) // percent + 1) + 1, 2
        while parts < wanted:
            parts = parts * 3 // 2
        return parts

    parts, most, out = parts_for(-(-size * percent // 100)), parts_for(size), set()
    while parts < most:
        out.add(parts)
        parts = parts * 3 // 2
    return out | {most}


def part_keys(tokens: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """Hashes of a set's parts.

    Similar sets differ in fewer tokens than there are parts, so at least
    ``equal`` parts agree.  The parts with the fewest tokens outside ``common``
    (sorted) say the least; up to ``equal - 1`` of them are left out.  Another
    set may leave out more or fewer, but both keep the best part that agrees.
    """
    if len(tokens) * (100 - percent) < percent:
        return np.empty(0, np.uint64)  # similar sets of this size are equal
    keys, sums = [], np.concatenate([[np.uint64(0)], np.cumsum(mix(tokens))])
    telling = np.ones(len(tokens), bool)
    if len(common):
        telling = common[np.minimum(np.searchsorted(common, tokens), len(common) - 1)] != tokens
    telling = np.concatenate([[0], np.cumsum(telling)])
    for parts in part_counts(len(tokens), percent):
        limits = (np.arange(parts + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(parts)
        at = np.searchsorted(tokens >> np.uint64(32), limits)
        at[-1] = len(tokens)
        own = mix(np.arange(parts, dtype=np.uint64) + np.uint64(parts << 32)) + sums[at[1:]] - sums[at[:-1]]
        worth = telling[at[1:]] - telling[at[:-1]]
        equal = parts - min(len(tokens) * (100 - percent) // percent, int((parts - 1) / 1.125) - 1)
        keys.append(mix(own[worth >= np.partition(worth, equal - 1)[equal - 1]]))
    return np.concatenate(keys)


@dataclass
class Level:
    """Nodes of one level of a signature tree, from leaves up."""

    bits: np.ndarray      # OR of the token bitmaps
    low: np.ndarray       # smallest and largest set below
    high: np.ndarray
    excess: np.ndarray    # most tokens that a set below has beyond its bits
    first: np.ndarray     # range of the candidate classes below
    last: np.ndarray


def build_tree(sets: list[np.ndarray], classes: np.ndarray) -> list[Level]:
    bits = np.zeros((len(sets), BITMAP_WORDS), np.uint64)
    for row, tokens in zip(bits, sets):
        np.bitwise_or.at(row, ((tokens >> np.uint64(6)) % np.uint64(BITMAP_WORDS)).astype(int), np.uint64(1) << (tokens & np.uint64(63)))
    sizes = np.array([len(s) for s in sets])
    levels = [Level(bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(1), classes, classes)]
    while len(levels[-1].low) > 1:
        below = levels[-1]
        at = np.arange(0, len(below.low), FANOUT)
        levels.append(Level(np.bitwise_or.reduceat(below.bits, at), np.minimum.reduceat(below.low, at), np.maximum.reduceat(below.high, at),
                            np.maximum.reduceat(below.excess, at), np.minimum.reduceat(below.first, at), np.maximum.reduceat(below.last, at)))
    return levels


class Groups:
    """Disjoint groups of linked sets."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def find(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return int(i)

    def flat(self) -> np.ndarray:
        while (self.parent != (up := self.parent[self.parent])).any():
            self.parent = up
        return self.parent


def tree_join(sets: list[np.ndarray], classes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of equal class: pairs of positions, without redundant ones.

    Starts with the root paired with itself.  A pair of nodes is dropped when
    their size ranges or classes lie too far apart, when the bits they have in
    common allow too small an overlap, or when all sets below them are already
    linked to each other.  ``sets`` should be ordered by class, neighbours alike.
    """
    levels, groups, links = build_tree(sets, classes), Groups(len(sets)), []

    def verify(a: int, b: int) -> None:
        x, y = groups.find(a), groups.find(b)
        if x == y:
            return
        common = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
        if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
            groups.parent[max(x, y)] = min(x, y)
            links.append((a, b))

    for a in np.flatnonzero(classes[1:] == classes[:-1]):
        verify(a, a + 1)
    stack = [(len(levels) - 1, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        depth, a, b = stack.pop()
        if len(a) > 1 << 16:
            stack += [(depth, a[i:i + (1 << 16)], b[i:i + (1 << 16)]) for i in range(0, len(a), 1 << 16)]
            continue
        level, span = levels[depth], FANOUT ** depth
        roots = groups.flat()
        at = np.arange(0, len(sets), span)
        least, most = np.minimum.reduceat(roots, at), np.maximum.reduceat(roots, at)
        overlap = np.bitwise_count(level.bits[a] & level.bits[b]).sum(1) + np.minimum(level.excess[a], level.excess[b])
        keep = ((level.first[a] <= level.last[b]) & (level.first[b] <= level.last[a])
                & (100 * level.high[a] >= percent * level.low[b]) & (100 * level.high[b] >= percent * level.low[a])
                & ((100 + percent) * overlap >= percent * (level.low[a] + level.low[b]))
                & ~((least[a] == most[a]) & (least[b] == most[b]) & (least[a] == least[b])))
        a, b = a[keep], b[keep]
        if not depth:
            for x, y in zip(a.tolist(), b.tolist()):
                verify(x, y)
        elif len(a):
            i, j = (x.ravel() for x in np.indices((FANOUT, FANOUT)))
            left, right = (a[:, None] * FANOUT + i).ravel(), (b[:, None] * FANOUT + j).ravel()
            real = (left <= right) & (right < len(levels[depth - 1].low))
            stack.append((depth - 1, left[real], right[real]))
    return links


def node_of(tokens: np.ndarray) -> int:
    """Hash of a whole shingle set."""
    return int(mix(mix(tokens).sum(keepdims=True) + np.uint64(len(tokens))).view(np.int64)[0])


def common_shingles(rows: DataFrame, words: int) -> np.ndarray:
    """Sorted hashes of the shingles that occur in at least one in ``COMMON`` documents.

    All documents are counted, in runs of ``COUNTED`` at a time; a run reports the
    shingles that are common in it.  A document of n shingles adds n, so at
    most ``COMMON`` times the mean number of shingles are common in total:
    that bounds the result, whatever the size of the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, docs = [], 0

        def report() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(held), return_counts=True)
            often = n >= max(2, docs / COMMON)
            return pa.record_batch([pa.array(found[often].view(np.int64)), pa.array(n[often])], ["shingle", "n"])

        for batch in batches:
            for part in (batch.slice(at, 128) for at in range(0, batch.num_rows, 128)):
                held += shingle_sets(part[0].to_pylist(), words)
                docs += part.num_rows
                if docs >= COUNTED:
                    yield report()
                    held, docs = [], 0
        if docs:
            yield report()

    often = (rows.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= max(2, rows.count() / COMMON)).select("shingle").toPandas())
    return np.sort(often.shingle.to_numpy(np.int64).view(np.uint64))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
                      task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """Components of documents whose shingle sets have a Jaccard similarity of ``percent`` hundredths or more.

    Returns per row ``doc_id``, ``n_shingles`` (distinct ``words``-word
    shingles, the whole sequence for shorter texts) and ``component_id``, the
    smallest id that links lead to.  No link is missed; sets are told apart by
    64-bit hashes.

    NULL, empty and blank texts have no shingles and are linked with nothing.
    Ids are integers; rows that repeat an id are linked when their texts are.
    A NULL id is nobody's component unless all rows of a component lack one.
    An empty table gives no rows.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # sets of this task whose parts are already out
        for batch in batches:
            for part in (batch.slice(at, 128) for at in range(0, batch.num_rows, 128)):
                sets = shingle_sets(part[1].to_pylist(), words)
                nodes = [node_of(s) for s in sets]
                keys = []
                for node, tokens in zip(nodes, sets):
                    keys.append(None if node in seen or not len(tokens) else part_keys(tokens, percent, common).view(np.int64))
                    seen.add(node)
                yield pa.record_batch([part[0], pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.int64()),
                                       pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "node", "keys"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    common = common_shingles(rows, words)
    signed = materialize(rows.mapInArrow(sign, "doc_id long, n_shingles long, node long, keys array<long>"), "shingle-sets")

    # Links to the smallest node of a part connect all of its nodes.
    parts = signed.where("size(keys) > 0").select("node", F.explode("keys").alias("key"))
    least = F.first("node").over(Window.partitionBy("key").orderBy("node").rowsBetween(Window.unboundedPreceding, 0))
    classes = connected_components(parts.select(F.col("node").alias("a"), least.alias("b")).where("a <> b"))
    members = materialize(classes.join(
        signed.groupBy("node").agg(F.min_by("doc_id", F.struct(F.col("doc_id").isNull(), "doc_id")).alias("doc_id"), F.first("n_shingles").alias("n")), "node"), "classes")
    links = joined_classes(rows, members, words, percent, task_shingles)

    linked = connected_components(links)
    first = (signed.select("node", "doc_id").join(linked, "node", "left")
             .groupBy(F.coalesce("component", "node").alias("group")).agg(F.min("doc_id").alias("component_id")))
    located = signed.select("doc_id", "n_shingles", "node").join(linked, "node", "left").withColumn("group", F.coalesce("component", "node"))
    return located.join(first, "group").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def likely_members(rows: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """The rows whose id may be among ``members``, with their nodes, so that few other texts are moved for the join.

    Ids are looked up by hash in a bitmap of fixed size; a false hit only costs time.
    Each task gives one row for an id and node, however often they repeat.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(MEMBER_BITS))
    taken = np.zeros(MEMBER_BITS, bool)
    taken[members.select(slot.alias("slot")).distinct().toPandas().slot.to_numpy(np.int64)] = True
    packed = np.packbits(taken)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int | None, int]] = set()
        for batch in batches:
            slots = batch["slot"].to_numpy()
            likely = batch.select(["doc_id", "text"]).filter(pa.array((packed[slots >> 3] >> (7 - (slots & 7)) & 1).astype(bool)))
            for part in (likely.slice(at, 128) for at in range(0, likely.num_rows, 128)):
                keys = list(zip(part[0].to_pylist(), map(node_of, shingle_sets(part[1].to_pylist(), words))))
                new = [key not in seen and not seen.add(key) for key in keys]
                yield pa.record_batch([part[0], pa.array([node for _, node in keys], pa.int64()), part[1]],
                                      ["doc_id", "node", "text"]).filter(pa.array(new, pa.bool_()))

    return rows.withColumn("slot", slot).mapInArrow(select, "doc_id long, node long, text string")


def joined_classes(rows: DataFrame, members: DataFrame, words: int, percent: int, task_shingles: int) -> DataFrame:
    """Links ``a``-``b`` between similar nodes of the candidate classes.

    Small classes share tasks.  A class with more shingles than a task should
    hold is dealt into blocks, and each pair of blocks is joined on its own.
    """
    weights = members.groupBy("component").agg(F.sum("n").alias("weight"))
    total = members.agg(F.sum("n")).first()[0] or 0
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 4 * total // task_shingles)
    blocks = F.ceil(F.col("weight") / task_shingles).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = (members.join(weights, "component").withColumn("blocks", blocks).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    task = F.when(F.col("blocks") == 1, F.struct(F.pmod(F.xxhash64("component"), F.lit(tasks)).alias("c"), F.lit(-1).alias("i"), F.lit(-1).alias("j"))
                  ).otherwise(F.struct(F.col("component").alias("c"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    placed = placed.select("doc_id", "node", F.col("component").alias("class"), task.alias("task"))

    def join(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        texts = group.drop_duplicates("node")
        sets = [s for i in range(0, len(texts), 128) for s in shingle_sets(texts.text.iloc[i:i + 128].tolist(), words)]
        order = sorted(range(len(sets)), key=lambda i: (texts["class"].iat[i], int(sets[i][0]), len(sets[i])))
        nodes = texts.node.to_numpy()[order]
        found = tree_join([sets[i] for i in order], texts["class"].to_numpy()[order], percent)
        return pd.DataFrame([(nodes[a], nodes[b]) for a, b in found], columns=["a", "b"])

    rows = likely_members(rows, members, words)
    return (placed.join(rows, (placed.node == rows.node) & placed.doc_id.eqNullSafe(rows.doc_id)).select(placed["*"], "text")
            .groupBy("task").applyInPandas(join, "a long, b long"))


def one_of_each_component(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates, in the same columns: of each component the smallest id stays.

    Rows that repeat the smallest id all stay, and so do rows without an id.
    """
    found = similar_documents(docs, words, percent, id_col, text_col)
    others = found.where("doc_id <> component_id").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(others, id_col, "left_anti").select(*docs.columns)
