"""Reply trees as training conversations.

Messages name the message they reply to. Self-joins that double their reach
each time find, for every message, its way up to the root, so a thread of a
thousand replies takes ten rounds. Leaves are ranked by the score of their way,
the chosen ways are unfolded by the same steps in reverse, and each is formatted as
one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollwright.session import ensure_checkpoint_dir

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
# What chat templates use as control strings: an opening sign and what follows it. A backslash between the two makes
# them plain text; one more is added where there are some, so that taking one away gives the text back.
_CONTROL = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", "$1$2")


def same_node(a: str, b: str, node: str) -> Column:
    return F.col(f"{a}.tree").eqNullSafe(F.col(f"{b}.tree")) & (F.col(f"{a}.{node}") == F.col(f"{b}.node"))


def best_paths(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """Root-to-leaf paths of reply trees: ``tree``, ``leaf``, ``place`` (from 1), ``node``, ``path_score``, ``branch``.

    ``messages`` has ``tree``, ``node``, ``parent`` and ``score``, one row for each
    message (``distinct_messages`` sees to that). A path's score is the mean of its messages' (null: 0); ``branch`` ranks the
    paths of a tree, best first, ties by leaf. With ``branches`` only that many
    of each tree are returned. A reply to a message that is not there starts a path of its
    own. Messages whose replies form a circle, and those below, are on no path.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    rows = messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("total"))
    known = rows.select("tree", "node")
    step = (rows.alias("a").join(known.alias("b"), same_node("a", "b", "parent"), "left")
            .select("a.tree", "a.node", F.col("b.node").alias("up"), "a.total", F.lit(1).cast("bigint").alias("length")).checkpoint())
    steps, open_before = [step], None
    while (still_open := step.filter("up is not null").count()) and still_open != open_before:
        open_before = still_open
        # Only messages whose way goes on take part, so one long thread costs no round for all the short ones.
        longer = (step.filter("up is not null").alias("a").join(step.alias("b"), same_node("a", "b", "up"))
                  .select("a.tree", "a.node", F.col("b.up").alias("up"), (F.col("a.total") + F.col("b.total")).alias("total"),
                          (F.col("a.length") + F.col("b.length")).alias("length")))
        step = step.filter("up is null").unionByName(longer).checkpoint()
        steps.append(step)
    replied = steps[0].filter("up is not null").select("tree", F.col("up").alias("node")).distinct()
    leaves = (step.filter("up is null").alias("a").join(replied.alias("b"), same_node("a", "b", "node"), "left_anti")
              .withColumn("path_score", F.col("total") / F.col("length")))
    order = Window.partitionBy("tree").orderBy(F.desc("path_score"), "node")
    leaves = leaves.withColumn("branch", F.row_number().over(order))
    if branches is not None:
        leaves = leaves.filter(F.col("branch") <= branches)
    paths = leaves.select("tree", F.col("node").alias("leaf"), F.col("length").alias("place"), "node", "path_score", "branch").checkpoint()
    for power in reversed(range(len(steps) - 1)):
        # Each row stands for a stretch of the path; its upper half gets a row of its own.
        upper = (paths.alias("a").join(steps[power].filter("up is not null").alias("b"), same_node("a", "b", "node"))
                 .select("a.tree", "a.leaf", (F.col("a.place") - 2 ** power).alias("place"), F.col("b.up").alias("node"),
                         "a.path_score", "a.branch"))
        # Both halves read the rows so far, so a plan that is not cut off doubles each time.
        paths = paths.unionByName(upper).checkpoint()
    return paths


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Each message once: of several rows for one node, the first by parent, score, role and text counts."""
    first = F.min(F.struct("parent", "score", "role", "text")).alias("first")
    return messages.groupBy("tree", "node").agg(first).select("tree", "node", "first.*")


def format_conversations(messages: DataFrame, branches: int | None = None, learn_from: str = "assistant") -> DataFrame:
    """One formatted conversation per chosen path of the reply trees in ``messages``; repeated messages count once.

    See ``format_distinct`` for the columns.
    """
    return format_distinct(distinct_messages(messages), branches, learn_from)


def format_distinct(messages: DataFrame, branches: int | None = None, learn_from: str = "assistant") -> DataFrame:
    """One formatted conversation per chosen path; every message is one row.

    ``messages`` has ``tree``, ``node``, ``parent``, ``score``, ``role`` and
    ``text``; null roles and texts are empty. Returns ``tree``, ``leaf``,
    ``path_score``, ``branch``, ``formatted`` and ``loss_spans``: where the texts
    of ``learn_from`` lie in ``formatted``, in code points from 0, end exclusive.
    Control strings inside roles and texts are escaped; ``turns_of`` reads them back.
    """
    paths = best_paths(messages, branches)
    said = (paths.alias("a").join(messages.select("tree", "node", "role", "text").alias("b"), same_node("a", "b", "node"))
            .select("a.*", F.coalesce("b.role", F.lit("")).alias("role"), escape(F.coalesce("b.text", F.lit(""))).alias("said")))
    said = said.withColumn("head", F.concat(F.lit(START), escape(F.col("role")), F.lit(TEXT)))
    size = F.length("head") + F.length("said") + len(END)
    before = Window.partitionBy("tree", "leaf").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stop = F.sum(size).over(before) - len(END)
    turn = F.struct("place", F.concat("head", "said", F.lit(END)).alias("turn"), "role", "stop", F.length("said").alias("size"))
    whole = (said.withColumn("stop", stop).groupBy("tree", "leaf")
             .agg(F.first("path_score").alias("path_score"), F.first("branch").alias("branch"),
                  F.array_sort(F.collect_list(turn)).alias("turns")))
    spans = F.transform(F.filter("turns", lambda t: t["role"] == learn_from),
                        lambda t: F.struct((t["stop"] - t["size"]).alias("start"), t["stop"].alias("stop")))
    return whole.select("tree", "leaf", "path_score", "branch", F.array_join(F.col("turns.turn"), "").alias("formatted"),
                        spans.alias("loss_spans"))


def turns_of(formatted: Column) -> Column:
    """The turns of a formatted conversation as structs of ``role`` and ``text``."""
    pieces = F.split(formatted, r"<\|end\|>", -1)
    parts = lambda piece: F.split(F.substr(piece, F.lit(len(START) + 1)), r"<\|text\|>", 2)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1),
                       lambda p: F.struct(unescape(parts(p)[0]).alias("role"), unescape(parts(p)[1]).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"),
                                                                       (s["stop"] - s["start"]).cast("int")))), "")


def threads(conversations: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id``, ``turn``, ``role``, ``text``) as reply trees: each row answers the one before.

    Rows with one turn number follow each other by role and text; repeated rows are turns of their own.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select(F.col("conv_id").alias("tree"), F.row_number().over(order).alias("node"), "role", "text")
    return rows.withColumns({"parent": F.when(F.col("node") > 1, F.col("node") - 1), "score": F.lit(0.0)}).checkpoint()


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back: turns, and the text under the loss mask."""
    ensure_checkpoint_dir(conversations.sparkSession)
    whole = format_distinct(threads(conversations))
    turns, learnt = turns_of(F.col("formatted")), loss_text(F.col("formatted"), F.col("loss_spans"))
    read = whole.select(F.col("tree").alias("conv_id"), "formatted", turns.alias("turns"), learnt.alias("learnt"))
    every = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(every, 256).alias("turns_sha256"),
                       F.length("learnt").cast("bigint").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"))
