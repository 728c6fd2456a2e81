"""The tree of all beginnings that conversations share.

Identical conversations are first collapsed into one sequence with a weight and a list of the conversations that end there.
Only one path for each sequence is then followed. Every beginning of a path is a node, and weights are added up
over the paths through it. A node belongs to the path with the smallest id, which also owns all that
follows, so that each node counts once in the sums over a subtree.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.llm.running_totals import running_totals
from repolens.session import stored

#: Conversation ids that agree but for so many last bits are joined to one text at a time.
CHUNK_BITS = 16


def number_turns(turns: DataFrame, conv_id: str = "conv_id", words: str = r"[^\x20\x09-\x0D]+") -> DataFrame:
    """Each turn as conv_id, ``position`` (from 1), ``content`` (a hash of role and text) and ``words``.

    Turns are in the order of ``turn``, null first, equal ones by content. A null role or text is empty. Turns without
    a conversation are left out.
    """
    role, text = (F.coalesce(F.col(x), F.lit("")) for x in ("role", "text"))
    content = F.unhex(F.md5(F.concat_ws(" ", F.length(role), role, text)))
    rows = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv_id"), "turn", content.alias("content"), F.regexp_count(text, F.lit(words)).cast("long").alias("words")
    )
    order = [F.col("turn").asc_nulls_first(), F.col("content")]
    return running_totals(rows, "conv_id", order, {"position": F.lit(1)}).drop("turn")


def branch_off(turns: DataFrame, origin: Column, shared: Column, most: int) -> DataFrame:
    """Conversations that begin as others do: the first ``shared`` turns (``most`` at most) of each are replaced by as many of
    the conversation ``origin``, or by all if it has fewer. Every conversation also gets a row of ``position`` 0."""
    item = F.struct("position", "content", "words")
    heads = turns.where((F.col("position") <= most) & (F.col("conv_id") == origin)).groupBy(F.col("conv_id").alias("origin"))
    heads = heads.agg(F.array_sort(F.collect_list(item)).alias("head"))
    rows = turns.withColumns({"origin": origin, "shared": shared}).join(heads, "origin", "left")
    nothing = F.array().cast("array<struct<position:long,content:binary,words:long>>")
    head = F.slice(F.coalesce("head", nothing), 1, F.col("shared"))
    start = F.array(F.struct(F.lit(0).cast("long").alias("position"), F.lit(None).cast("binary").alias("content"), F.lit(0).cast("long").alias("words")))
    own = F.struct((F.col("position") - F.col("shared") + F.size(head)).alias("position"), "content", "words")
    first = F.when(F.col("position") == 1, F.concat(start, head)).otherwise(nothing)
    return rows.select("conv_id", F.inline(F.concat(first, F.when(F.col("position") > F.col("shared"), F.array(own)).otherwise(nothing))))


def _beginnings(turns: DataFrame) -> DataFrame:
    """For each turn the hash ``node`` of the conversation up to it, that of the one before (``parent``), and the
    words so far. The hashes are sums over the turns, so a conversation of any length can be added up in parts."""
    hashed = [F.xxhash64(F.lit(salt), "position", "content") for salt in (1, 2)]
    halves = [half for x in hashed for half in (F.shiftrightunsigned(x, 32), x.bitwiseAND(0xFFFFFFFF))]
    parts = {f"h{i}": F.when(F.col("position") > 0, half).otherwise(F.lit(0).cast("long")) for i, half in enumerate(halves)}
    sums = running_totals(turns, "conv_id", [F.col("position")], {**parts, "read": F.col("words")})
    name = lambda depth, hashes: F.unhex(F.md5(F.concat_ws(" ", depth, *hashes)))
    return sums.select(
        "conv_id", F.col("position").alias("depth"), "words", "read", name(F.col("position"), parts).alias("node"),
        F.when(F.col("position") > 0, name(F.col("position") - 1, [F.col(x) - part for x, part in parts.items()])).alias("parent"),
    )


def _digest_ends(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Joins the chunks of each node, which follow each other, with commas and hashes the whole as it passes."""
    node, digest = None, sha256()
    for rows in chunks:
        done = []
        for key, ids in zip(rows["node"], rows["ids"], strict=True):
            if key != node:
                done += [(node, digest.hexdigest())] if node is not None else []
                node, digest = key, sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def beginnings_tree(turns: DataFrame) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``turns`` has a row of ``position`` 0 for each conversation and its turns from 1 on, as ``branch_off`` gives them. Columns:
    ``conv_id`` (the smallest that begins so), ``depth`` in turns, ``parent_conv_id``, ``n_convs`` that begin so, ``n_children``,
    ``n_leaves`` below or 1 for a leaf, ``saved_words`` (what a cache of this subtree saves: the words of each node for every
    conversation but the first) and ``ends_sha256``, a hash of the comma-joined ids of the conversations that end here.
    Without conversations there is no row.
    """
    beginnings = stored(_beginnings(turns))
    whole = beginnings.groupBy("conv_id").agg(F.max(F.struct("depth", "node", "read")).alias("last"))
    chunk = F.shiftright("conv_id", CHUNK_BITS).alias("chunk")
    ends = whole.groupBy(F.col("last.node").alias("node"), chunk).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    ends = ends.repartition("node").sortWithinPartitions("node", "chunk").select("node", "ids").mapInPandas(_digest_ends, "node binary, ends_sha256 string")

    sequences = whole.groupBy("last").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"))
    sequences = sequences.select("conv_id", "weight", F.col("last.node").alias("end"), F.col("last.read").alias("total"))
    paths = stored(beginnings.join(sequences, "conv_id"))
    nodes = stored(paths.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("owner"), F.max("words").alias("words")))
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    leaves = sequences.join(children, F.col("end") == F.col("node"), "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    owned = nodes.groupBy(F.col("owner").alias("conv_id")).agg(F.min("depth").alias("since"), F.sum("words").alias("own_words"))

    onward = F.col("total") - F.col("read") + F.col("words")
    # A path that another one contains, from a smaller id, owns nothing.
    saved = F.col("weight") * onward - F.when(F.col("depth") >= F.col("since"), onward).otherwise(F.coalesce("own_words", F.lit(0)))
    tree = paths.join(owned, "conv_id", "left").join(leaves, "conv_id", "left").groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"), F.sum(saved).alias("saved_words")
    )
    above = nodes.select(F.col("node").alias("parent"), F.col("owner").alias("parent_conv_id"))
    return tree.join(above, "parent", "left").join(children, "node", "left").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_words",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
