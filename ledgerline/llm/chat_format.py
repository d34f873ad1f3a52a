"""Format reply trees as training conversations.

Messages that answer each other form trees.  Every path from a root to a leaf
is a branch; self-joins find the messages of all branches, doubling the
distance looked back in each round.  Branches are ranked by the scores of their
messages, and each chosen one becomes a conversation with marked turns and a
mask over the assistant's texts.

The template's control strings are escaped where they occur inside roles or
texts, so that a formatted conversation always reads back to the same turns.
"""

from __future__ import annotations

import re
from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources import materialize

TURN, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings with a meaning to tokenizers of this or other templates; none may stand inside a text.
CONTROL = (TURN, BODY, END, "<|system|>", "<|user|>", "<|assistant|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
#: Characters that put most rows of one turn in order; whole texts are only compared where these agree.
_START = 64
#: Beginnings with several texts that are sent to every task; beyond it all rows are shuffled.
BROADCAST_STARTS = 250_000
_ESCAPE = r"\\|" + "|".join(f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in CONTROL)


def escape(text: Column) -> Column:
    """Double backslashes, and put one behind the first character of each control string."""
    return F.regexp_replace(text, _ESCAPE, r"$0\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`: of two backslashes one stays, a single one goes."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def branches(messages: DataFrame, per_tree: int | None = None) -> DataFrame:
    """The messages of each tree's branches: ``tree``, ``leaf``, ``id`` and ``back``, the distance from the leaf.

    ``messages`` has ``tree``, ``id``, ``parent`` and ``score``; rows with the
    same tree and id are copies of one message, and a null tree is one of its
    own.  A message without a parent in its tree is a root, as is one that
    names itself.  With ``per_tree`` only the best branches of each tree are
    returned, by the sum of their scores and then the leaf's id.  Where messages
    answer each other in a circle, a branch that leads there ends before the
    first message that it already has; a circle that nothing else answers has no
    leaf and is left out.

    Each round of self-joins is stored, so that none repeats the ones before it.
    """
    # In a struct, a null tree equals another one in plain joins.
    nodes = messages.select(F.struct("tree").alias("tree"), "id", F.expr("nullif(parent, id)").alias("parent"), "score")
    nodes = nodes.groupBy("tree", "id").agg(F.max("parent").alias("parent"), F.coalesce(F.max("score"), F.lit(0.0)).alias("score"))
    nodes = materialize(nodes, "messages")
    back = nodes.filter("parent IS NOT NULL").select("tree", F.col("id").alias("from"), F.col("parent").alias("to"))
    leaves = nodes.join(back.select("tree", F.col("to").alias("id")), ["tree", "id"], "left_anti")
    paths = materialize(leaves.select("tree", F.col("id").alias("leaf"), "id", F.lit(0).cast("bigint").alias("back")), "leaves")
    largest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 1
    rounds = ceil(log2(largest))
    for step in range(rounds):
        further = paths.withColumnRenamed("id", "from").join(back, ["tree", "from"])
        further = further.select("tree", "leaf", F.col("to").alias("id"), F.col("back") + (1 << step))
        paths = materialize(paths.union(further), "paths")
        if step + 1 < rounds:
            then = back.select("tree", F.col("from").alias("to"), F.col("to").alias("end"))
            back = materialize(back.join(then, ["tree", "to"]).select("tree", "from", F.col("end").alias("to")), "ancestors")
    paths = paths.groupBy("tree", "leaf", "id").agg(F.min("back").alias("back"))
    if per_tree is not None:
        scored = paths.join(nodes.select("tree", "id", "score"), ["tree", "id"])
        ranked = scored.groupBy("tree", "leaf").agg(F.sum("score").alias("score"))
        place = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
        best = ranked.withColumn("place", place).filter(F.col("place") <= per_tree)
        paths = paths.join(best.select("tree", "leaf"), ["tree", "leaf"])
    return paths.select("tree.tree", "leaf", "id", "back")


def format_branches(messages: DataFrame, per_tree: int | None = 1, learn_from: str = "assistant") -> DataFrame:
    """One conversation for each chosen branch: ``tree``, ``leaf``, ``formatted`` and ``loss``.

    ``messages`` has ``role`` and ``text`` besides the columns that
    :func:`branches` takes; both count as empty where null.  Copies of a message
    follow each other.  ``loss`` lists the spans (``start``, ``end``, in code
    points) of the texts of the role ``learn_from``; an empty text has an empty
    span.
    """
    role, text = F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    texts = messages.select(F.struct("tree").alias("tree"), "id", role, text)
    chosen = branches(messages, per_tree).withColumn("tree", F.struct("tree"))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(BODY))
    turns = texts.join(chosen, ["tree", "id"]).select("tree", "leaf", "back", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    turns = turns.withColumn("turn", F.concat("head", "body", F.lit(END)))
    branch = Window.partitionBy("tree", "leaf").orderBy(F.desc("back"), "turn").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.char_length("turn")).over(branch) - len(END)
    span = F.when(F.col("role") == learn_from, F.struct((end - F.char_length("body")).alias("start"), end.alias("end")))
    turns = turns.select("tree", "leaf", (-F.col("back")).alias("place"), "turn", span.alias("span"))
    joined = turns.groupBy("tree", "leaf").agg(F.array_sort(F.collect_list(F.struct("place", "turn"))).alias("turns"), F.array_sort(F.collect_list("span")).alias("loss"))
    return joined.select("tree.tree", "leaf", F.array_join("turns.turn", "").alias("formatted"), "loss")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    parts = F.split(formatted, re.escape(TURN))

    def turn(part: Column) -> Column:
        halves = F.split(part, re.escape(BODY))
        text = F.split(halves[1], re.escape(END))[0]
        return F.struct(unescape(halves[0]).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, one span after the other."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def turns_as_tree(rows: DataFrame, tree: str, turn: str, role: str = "role", text: str = "text") -> DataFrame:
    """Messages of plain conversations, in which every row answers the one before it.

    Rows are ordered by turn; those of one turn by role, then by text.  All are
    kept, repeated ones too, as copies of one message.
    """
    named = rows.select(*[F.col(f"`{c}`").alias(name) for c, name in ((tree, "tree"), (turn, "turn"), (role, "role"), (text, "text"))])
    # The id follows from the row itself, so that texts need not be sorted to number them.
    named = named.withColumn("id", F.xxhash64("turn", "role", F.coalesce("text", F.lit(""))))
    start = F.substring("text", 1, _START)
    named = named.withColumn("start", F.xxhash64("tree", "turn", "role", start))
    shared = named.filter(F.char_length("text") >= _START).groupBy("start").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    shared = materialize(shared.filter("low < high").select("start", F.lit(True).alias("shared")), "shared-starts")
    if shared.count() <= BROADCAST_STARTS:
        shared = F.broadcast(shared)
    named = named.join(shared, "start", "left")
    before = F.lag("id").over(Window.partitionBy("tree").orderBy("turn", "role", start, F.when(F.col("shared"), F.col("text")), "id"))
    return named.select("tree", "id", before.alias("parent"), "role", "text", F.lit(0.0).alias("score"))
