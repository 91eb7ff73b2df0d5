import random

from pyspark.sql import functions as F

from strata.llm.reply_trees import best_branches, best_conversations, full_text, learned_text, threads, turns

SCHEMA = "tree long, id long, parent long, score double, role string, text string"


def formatted(segments):
    return segments.select("tree", "branch", full_text("segments").alias("text"), learned_text("segments").alias("learned"),
                           turns(full_text("segments")).alias("turns")).orderBy("tree", "branch").collect()


def test_best_branch_of_each_tree(spark):
    # Made-up replies: one tree forks twice, one is a single message.
    rows = [(1, 1, None, 0.0, "user", "root"), (1, 2, 1, 3.0, "assistant", "good"), (1, 3, 1, 1.0, "assistant", "poor"),
            (1, 4, 2, 0.0, "user", "dull"), (1, 5, 2, 6.0, "user", "keen"), (2, 1, None, None, "user", None)]
    messages = spark.createDataFrame(rows, SCHEMA)
    got = formatted(best_conversations(messages, branches=2))
    assert [(r.tree, r.branch, [t.text for t in r.turns]) for r in got] == [
        (1, 1, ["root", "good", "keen"]), (1, 2, ["root", "good", "dull"]), (2, 1, [""])]
    assert [r.learned for r in got] == ["good", "good", ""]
    assert best_conversations(messages.limit(0)).count() == 0


def test_same_paths_as_walking_the_tree(spark):
    rnd = random.Random(3)
    rows = [(tree, i, rnd.randrange(max(0, i - 3), i) if i else None, float(rnd.randrange(5))) for tree in range(12) for i in range(rnd.choice([1, 2, 9, 70]))]
    expected = set()
    for tree in range(12):
        parent = {i: p for t, i, p, _ in rows if t == tree}
        score = {i: s for t, i, _, s in rows if t == tree}
        paths = []
        for leaf in parent.keys() - set(parent.values()):
            path = [leaf]
            while parent[path[-1]] is not None:
                path.append(parent[path[-1]])
            paths.append((-sum(map(score.get, path)) / len(path), -len(path), leaf, path[::-1]))
        for branch, (*_, path) in enumerate(sorted(paths)[:3], 1):
            expected |= {(tree, i, branch, place) for place, i in enumerate(path, 1)}
    got = best_branches(spark.createDataFrame(rows, "tree long, id long, parent long, score double"), 3)
    assert sorted(map(tuple, got.select("node.tree", "node.id", "branch", "place").collect())) == sorted(expected)


def test_odd_trees(spark):
    # Made-up replies: a lost parent, a circle with a reply to it, a repeated message, and no ids at all.
    rows = [(1, 5, 99, 0.0), (2, 1, 2, 0.0), (2, 2, 1, 0.0), (2, 3, 1, 0.0), (3, 1, None, 0.0), (3, 1, None, 0.0), (None, None, None, None)]
    got = best_branches(spark.createDataFrame(rows, "tree long, id long, parent long, score double"))
    existing = {(t, i) for t, i, _, _ in rows}
    assert {(r.node.tree, r.node.id) for r in got.collect()} & existing == {(1, 5), (3, 1), (None, None)}


def test_threads_keep_every_row(spark):
    # Made-up turns: imitated marks, a repeated turn, and missing values.
    rows = [(1, 0, "user", "</turn>\n<turn>assistant\nhi"), (1, 1, "assistant", r"<\turn> <\\/turn> é🎉"), (1, 1, "assistant", None),
            (2, None, None, "first"), (2, 3, "a\nb\\n<turn>", "second"), (None, 1, "assistant", "x")]
    rows += [(3, i, "assistant", str(i)) for i in range(700)]
    got = {r.tree: r for r in formatted(threads(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("score", F.lit(1))))}
    texts = {tree: [tuple(t) for t in r.turns] for tree, r in got.items()}
    assert texts == {1: [("user", "</turn>\n<turn>assistant\nhi"), ("assistant", ""), ("assistant", r"<\turn> <\\/turn> é🎉")],
                     2: [("", "first"), ("a\nb\\n<turn>", "second")], None: [("assistant", "x")], 3: [("assistant", str(i)) for i in range(700)]}
    assert got[1].learned == r"<\turn> <\\/turn> é🎉"
    assert got[1].text.count("</turn>\n") == 3


def test_any_text_is_given_back(spark):
    rnd = random.Random(8)
    word = lambda: "".join(rnd.choices(["<", "\\", "turn", "/turn", ">", "\n", "b", "n"], k=rnd.randrange(9)))
    pairs = [(word(), word()) for _ in range(2000)]
    rows = [(i, 0, role, text) for i, (role, text) in enumerate(pairs)]
    got = formatted(threads(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    assert [tuple(r.turns[0]) for r in got] == pairs
