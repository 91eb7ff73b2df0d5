"""Conversations out of reply trees: the best branches of each tree, formatted turn by turn with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import materialize

# A turn is its role on a line of its own and its text, between these marks.
TURN_START, TURN_END = "<turn>", "</turn>\n"

# The role whose texts a model learns to write.
LEARNED_ROLE = "assistant"


def escape_marks(text: Column) -> Column:
    """The text with a backslash inside whatever reads like a mark, or like an escaped one."""
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<$1\\$2")


def unescape_marks(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\(/?turn)", "<$1$2")


def _role_line(role: Column) -> Column:
    """A role as one line: backslash and line feed become ``\\b`` and ``\\n``."""
    return escape_marks(F.replace(F.replace(role, F.lit("\\"), F.lit(r"\b")), F.lit("\n"), F.lit(r"\n")))


def _role_of(line: Column) -> Column:
    return F.replace(F.replace(unescape_marks(line), F.lit(r"\n"), F.lit("\n")), F.lit(r"\b"), F.lit("\\"))


def _ancestors(replies: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """How to climb from messages towards their roots, and where each message stands.

    The first result lists tables of ``node`` and ``up``: the n-th links nodes
    to their ancestor 2**n steps up, if there is one.  The second has
    ``node``, ``depth`` (messages from the root on, itself included) and
    ``total`` (the sum of their scores); nodes whose ancestors answer each
    other in a circle are missing.

    Each step joins the nodes that still climb with what is known of the
    ancestor they have reached, so a long thread takes as many steps as its
    length has binary digits, and a short one is soon left alone.
    """
    messages = replies.groupBy("tree", "id").agg(F.min("parent").alias("parent"), F.max("score").alias("score"))
    known = materialize(messages.select(
        F.struct("tree", "id").alias("node"), F.when(F.col("parent").isNotNull(), F.struct("tree", F.col("parent").alias("id"))).alias("up"),
        F.lit(1).cast("long").alias("depth"), F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total")), "replies")
    steps, arrived, left = [], known.where("up is null"), None
    while (count := known.where("up is not null").count()) not in (0, left):
        left, climbing = count, known.where("up is not null")
        steps.append(climbing.select("node", "up"))
        above = arrived.unionByName(climbing).toDF("_node", "_up", "_depth", "_total")
        known = materialize(climbing.join(above, F.col("up") == F.col("_node"), "left").select(
            "node", F.col("_up").alias("up"), (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
            (F.col("total") + F.coalesce("_total", F.lit(0.0))).alias("total")), "replies")
        arrived = arrived.unionByName(known.where("up is null"))
    return steps, arrived


def best_branches(replies: DataFrame, branches: int = 1) -> DataFrame:
    """The paths from root to leaf with the best mean score, ``branches`` per tree at most.

    ``replies`` has one row per message: ``tree``, ``id``, ``parent`` (NULL
    for a root) and ``score``.  Returns one row per message of a chosen path:
    ``node`` (a struct of tree and id), ``branch`` (1 for the best) and
    ``place`` (1 for the root).  Equal scores are told apart by length,
    longest first, and then by the leaf's id.

    Only ids and sums move until the paths are chosen, and no tree is gathered.
    A NULL score counts as 0.  An id that occurs twice is one message with its
    smallest parent and highest score.  A message whose parent is missing
    is a root; messages that answer each other in a circle are on no path.
    """
    steps, leaves = _ancestors(replies)
    if steps:
        leaves = leaves.join(steps[0].select(F.col("up").alias("_answered")), F.col("node") == F.col("_answered"), "left_anti")
    order = Window.partitionBy("node.tree").orderBy((F.col("total") / F.col("depth")).desc(), F.col("depth").desc(), "node")
    path = (leaves.withColumn("branch", F.row_number().over(order)).where(F.col("branch") <= branches)
            .select("node", "branch", F.col("depth").alias("place")))
    for step, table in reversed([*enumerate(steps)]):
        # Every ancestor is a sum of different powers of two away, so it is reached once.
        both = F.array(F.struct("node", "place"), F.struct(F.col("up").alias("node"), (F.col("place") - (1 << step)).alias("place")))
        path = (path.join(table.toDF("_node", "up"), F.col("node") == F.col("_node"), "left").select("branch", F.inline(both))
                .where("node is not null"))
    return path


def format_branches(messages: DataFrame, path: DataFrame) -> DataFrame:
    """One conversation per tree and branch: ``tree``, ``branch`` and ``segments``.

    ``messages`` has ``tree``, ``id``, ``role`` and ``text``.  ``segments``
    are pieces of ``text`` with ``loss``, true for those that a model learns
    to write; together they are the formatted conversation (``full_text``).
    Marks inside a text are escaped, so ``turns`` and ``learned_text`` give the
    texts back unchanged.

    NULL roles and texts count as empty.  Rows with the same id follow each
    other by role and text.
    """
    rows = messages.select(F.struct("tree", "id").alias("_node"), F.coalesce("role", F.lit("")).alias("role"),
                           escape_marks(F.coalesce("text", F.lit(""))).alias("text"))
    turns = (rows.join(path, F.col("node") == F.col("_node")).groupBy(F.col("node.tree").alias("tree"), "branch")
             .agg(F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("turns")))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return turns.select("tree", "branch", F.flatten(F.transform("turns", lambda t: F.array(
        piece(F.concat(F.lit(TURN_START), _role_line(t.role), F.lit("\n")), F.lit(False)),
        piece(t.text, t.role == LEARNED_ROLE),
        piece(F.lit(TURN_END), F.lit(False))))).alias("segments"))


def full_text(segments: Column | str) -> Column:
    """The formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def learned_text(segments: Column | str) -> Column:
    """The original texts under the loss mask, one after the other."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape_marks(s.text)), "")


def turns(text: Column) -> Column:
    """Role and text of each turn, read from a formatted conversation."""
    def parsed(piece: Column) -> Column:
        line = F.substring_index(piece, "\n", 1)
        return F.struct(_role_of(line.substr(F.lit(len(TURN_START) + 1), F.length(line))).alias("role"),
                        unescape_marks(piece.substr(F.length(line) + 2, F.length(piece))).alias("text"))

    pieces = F.split(text, TURN_END)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), parsed)


def best_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best branches of reply trees as conversations; see ``best_branches`` and ``format_branches``.

    ``messages`` has ``tree``, ``id``, ``parent``, ``score``, ``role`` and
    ``text``; an empty table gives no conversations.
    """
    return format_branches(messages, best_branches(messages.select("tree", "id", "parent", "score"), branches))


def threads(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Conversations with numbered turns as reply trees in which every turn answers the one before.

    Each tree has one branch, whatever its score.  A NULL turn comes first,
    and rows that share a turn stay together.
    """
    rows = conversations.select(F.col(id_col).alias("tree"), F.struct(F.col(turn_col).alias("turn")).alias("id"), "role", "text")
    before = Window.partitionBy("tree").orderBy("id")
    links = rows.select("tree", "id").distinct().withColumn("parent", F.lag("id").over(before)).withColumn("score", F.lit(0.0))
    return format_branches(rows, best_branches(links))


def conversation_report(conversations: DataFrame) -> DataFrame:
    """Format conversations with numbered turns, and describe each by what its formatted form gives back.

    ``n_turns`` and ``turns_sha256`` (role and text of each turn, a line feed
    after either), ``loss_chars`` and ``loss_sha256`` of the learned text, and
    ``formatted_chars``.
    """
    formatted = threads(conversations).select("tree", full_text("segments").alias("text"), learned_text("segments").alias("learned"))
    read = formatted.select("*", turns(F.col("text")).alias("turns"))
    return read.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))
