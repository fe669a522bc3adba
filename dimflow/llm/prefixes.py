"""Prefix tree of conversations: which ones begin with the same turns, and what sharing those turns saves.

The tree is built as a burst trie.  Conversations start in one container.  A container with too many
turns for one task bursts: it becomes a node of the tree, and its conversations move on to one container
for each next turn.  What fits a task is sorted there and swept into nodes.  Copies of a conversation
count as one with many members, so a frequent one takes no more room than a rare one.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.common import stored

CONTAINER_TURNS = 20_000
_LENGTH_BITS = 31
_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_chars long, ending string")


def _paths(convs: DataFrame, conv_id: str, turns: str) -> DataFrame:
    """Conversations as numbers, two for each turn: a hash, and a checksum together with the text's length."""
    def numbers(turn):
        role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
        check = F.shiftleft(F.crc32(text.cast("binary")), _LENGTH_BITS) + F.char_length(text)
        return F.array(F.xxhash64(role, text), check)

    path = F.flatten(F.transform(F.coalesce(turns, F.array()), numbers))
    return convs.where(F.col(conv_id).isNotNull()).select(F.col(conv_id).cast("long").alias("conv_id"),
                                                          path.alias("path"))


def _ending():
    """Name of a whole conversation's sequence of turns."""
    return F.concat(F.hex(F.xxhash64("path")), F.lit("-"), F.hex(F.xxhash64(F.lit(1), "path")))


def _sweep(rows: pd.DataFrame) -> pd.DataFrame:
    """Nodes of all containers in ``rows``: sorted paths open a node for each turn that the path before them lacks."""
    length = (1 << _LENGTH_BITS) - 1
    nodes, out, above = [], [], []
    paths = sorted(zip(rows["container"], [p.tolist() for p in rows["path"]], rows["first"], rows["copies"],
                       rows["ending"], rows["top"], rows["above"], rows["heads"]), key=lambda r: r[:2])

    def finish() -> None:
        for node in reversed(nodes):
            first, depth, parent, n, children, leaves, saved, _, chars, _ = node
            node[5], node[6] = leaves or 1, saved + (n - 1) * chars
            if parent is not None:
                up = nodes[parent]
                up[0], up[3], up[4] = min(up[0], first), up[3] + n, up[4] + 1
                up[5], up[6] = up[5] + node[5], up[6] + node[6]
        for first, depth, parent, n, children, leaves, saved, ending, _, heads in nodes:
            over = nodes[parent][0] if parent is not None else above[-1]
            out.append((first, depth, over, n, children, leaves, saved, ending, heads))
        nodes.clear()

    before, line = None, []  # `line` holds the open nodes from the container's top down to the last path's end
    for container, path, first, copies, ending, top, over, heads in paths:
        at = top
        if before is not None and before[0] == container and before[1][:2 * top] == path[:2 * top]:
            while 2 * at < min(len(path), len(before[1])) and path[2 * at:2 * at + 2] == before[1][2 * at:2 * at + 2]:
                at += 1
            del line[at - top + 1:]
        else:
            finish()
            above.append(None if top == 0 else over)
            line = [0]
            nodes.append([first, top, None, 0, 0, 0, 0, None, path[2 * top - 1] & length if top else 0, list(heads)])
        for depth in range(at + 1, len(path) // 2 + 1):
            nodes.append([first, depth, line[-1], 0, 0, 0, 0, None, path[2 * depth - 1] & length, None])
            line.append(len(nodes) - 1)
        end = nodes[line[-1]]
        end[0], end[3], end[7] = min(end[0], first), end[3] + copies, ending
        before = container, path
    finish()
    found = pd.DataFrame(out, columns=["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                       "saved_chars", "ending", "heads"])
    return found.astype({"parent_conv_id": "Int64"})


def conversation_tree(convs: DataFrame, conv_id: str = "conv_id", turns: str = "turns",
                      container_turns: int = CONTAINER_TURNS) -> tuple[DataFrame, DataFrame]:
    """Nodes of the prefix tree of ``convs``, and where each conversation ends.

    ``convs`` has one row per conversation: a whole number ``conv_id`` and ``turns``, an array of structs with
    ``role`` and ``text``.  A missing role or text equals an empty one; missing ``turns`` are none.  Rows
    without an id are left out, and rows that share an id are conversations of their own.  Other columns
    play no part.

    The first result has a row for every sequence of turns that a conversation begins with, from the empty one
    (depth 0) on.  ``conv_id`` is the smallest of the ``n_convs`` conversations that begin so, and
    ``parent_conv_id`` that of the sequence one turn shorter.  ``n_leaves`` counts the sequences from here on that
    no conversation goes beyond, and ``saved_chars`` the characters saved by storing each turn from here on once.
    ``ending`` is null unless a conversation ends here; the second result lists the ``conv_id`` for each
    ``ending``.  Without conversations both are empty.

    A container of more than ``container_turns`` turns bursts.
    """
    rows = stored(_paths(convs, conv_id, turns), "conversation_paths")
    live = rows.groupBy("path").agg(F.count("*").alias("copies"), F.min("conv_id").alias("first")).select(
        "*", _ending().alias("ending"), F.lit(0).alias("top"), F.lit(0).cast("long").alias("container"),
        F.lit(0).cast("long").alias("above"), F.expr("cast(array() as array<long>)").alias("heads"))
    live = stored(live, "conversation_containers")
    fitting, burst = [], []
    while True:
        size = F.sum(1 + F.size("path") / 2 - F.col("top"))
        # At most one row for every `container_turns` turns, so small beside what it is joined to.
        large = stored(live.groupBy("container").agg(size.alias("turns"), F.min("first").alias("least"))
                       .where(F.col("turns") > container_turns).drop("turns"), "large_containers")
        if large.isEmpty():
            fitting.append(live)
            break
        fitting.append(live.join(F.broadcast(large), "container", "left_anti"))
        opened = live.join(F.broadcast(large), "container")
        goes_on = F.size("path") > 2 * F.col("top")
        step = opened.withColumn("next", F.when(goes_on, F.xxhash64(F.slice("path", F.lit(1), 2 * F.col("top") + 2))))
        children = step.where(goes_on).select("container", "next").distinct().groupBy("container").agg(
            F.count("*").alias("n_children"))
        last = F.when(F.col("top") > 0, F.get("path", 2 * F.col("top") - 1).bitwiseAND((1 << _LENGTH_BITS) - 1))
        node = opened.groupBy("container").agg(
            F.min("first").alias("conv_id"), F.min("top").cast("long").alias("depth"),
            F.min(F.when(F.col("top") > 0, F.col("above"))).alias("parent_conv_id"), F.sum("copies").alias("n_convs"),
            F.min(F.when(~goes_on, F.col("ending"))).alias("ending"), F.coalesce(F.min(last), F.lit(0)).alias("chars"),
            F.min("heads").alias("heads"))
        burst.append(node.join(children, "container", "left"))
        live = stored(step.where(goes_on).select(
            "path", "copies", "first", "ending", (F.col("top") + 1).alias("top"), F.col("next").alias("container"),
            F.col("least").alias("above"), F.array_append("heads", F.col("container")).alias("heads")),
            "conversation_containers")
    fits = reduce(DataFrame.unionByName, fitting)
    turns_left = fits.agg(F.sum(1 + F.size("path") / 2)).first()[0] or 0
    tasks = 1 + int(turns_left // container_turns)
    swept = (fits.withColumn("task", F.pmod(F.xxhash64("container"), F.lit(tasks))).groupBy("task")
             .applyInPandas(_sweep, _NODE + ", heads array<long>"))
    ends = rows.select(_ending().alias("ending"), "conv_id")
    if not burst:
        return swept.drop("heads"), ends
    swept = stored(swept, "conversation_nodes")
    heads = stored(reduce(DataFrame.unionByName, burst), "burst_containers")
    own = (F.col("n_convs") - 1) * F.col("chars")
    below = (swept.where("heads IS NOT NULL").select(F.explode("heads").alias("container"), "n_leaves", "saved_chars")
             .unionByName(heads.select(F.explode(F.array_append("heads", F.col("container"))).alias("container"),
                                       F.lit(0).cast("long").alias("n_leaves"), own.alias("saved_chars"))))
    sums = below.groupBy("container").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_chars").alias("saved_chars"))
    top = heads.join(sums, "container").withColumns(
        {"n_children": F.coalesce("n_children", F.lit(0)), "n_leaves": F.greatest("n_leaves", F.lit(1))})
    columns = [c for c in swept.columns if c != "heads"]
    return swept.select(columns).unionByName(top.select(columns)), ends
