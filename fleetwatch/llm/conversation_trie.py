"""A prefix trie of conversations, built as a burst trie.

Conversations that begin with the same turns share the nodes of these turns. Suffixes of
conversations wait in containers, each under a head of turns that all of them begin with.
A container with too many suffixes bursts: its head becomes a node, and its suffixes move
to containers one turn further down. What remains fits into a task, where the sorted
suffixes are swept into nodes. The nodes of burst heads are summed up from their containers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.shared_files import checkpointed

#: Most suffixes in a container.
CONTAINER = 5_000
#: Ids are hashed in pieces of about so many characters.
PIECE = 1 << 20
NO_ENDS = hashlib.sha256(b"").hexdigest()

_PATH = "ids array<binary>, sizes array<int>, first long, n long"
_NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def turn_lists(conversations: DataFrame) -> DataFrame:
    """Each conversation of (conv_id, turn, role, text) as conv_id, ``ids`` and ``sizes`` of its turns in order.

    A turn's id is a hash of its role and text, its size the characters in its text. Turns
    without a number come first, and of equal numbers the smaller id. A null role or text is an
    empty one. Turns without a conv_id belong to no conversation. Repeated rows are separate turns.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    turns = conversations.where("conv_id is not null").select("conv_id", F.struct("turn", content.alias("id"), F.char_length(text).alias("size")).alias("turn"))
    listed = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return listed.select("conv_id", F.col("turns.id").alias("ids"), F.col("turns.size").alias("sizes"))


def continue_from(conversations: DataFrame, origin: Column, shared: Column, most: int) -> DataFrame:
    """``conversations`` (conv_id, ids, sizes) whose first ``shared`` turns, ``most`` at most, are those of conversation ``origin``.

    If the origin has fewer turns, all of them are taken; if there is no such conversation, none.
    """
    wanted = conversations.select("*", origin.alias("__origin"), shared.alias("__shared"))
    origins = conversations.select(F.col("conv_id").alias("__origin"), *[F.slice(c, 1, most).alias(f"__{c}") for c in ("ids", "sizes")])
    begun = lambda c: F.coalesce(F.slice(f"__{c}", F.lit(1), F.col("__shared")), F.slice(c, 1, 0))
    own = lambda c: F.slice(c, F.col("__shared") + 1, F.size(c))
    return wanted.join(origins, "__origin", "left").select("conv_id", *[F.concat(begun(c), own(c)).alias(c) for c in ("ids", "sizes")])


def _member_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of equal conversations, sorted by id, as their ids in pieces of text."""
    run, rows = None, []
    for batch in batches:
        for ids, sizes, conv in zip(*(batch.column(c).to_pylist() for c in ("ids", "sizes", "conv_id"))):
            if run is None or run[0] != ids or len(run[4]) > PIECE:
                if run:
                    rows.append(run)
                run = [ids, sizes, conv, 0, ""]
            run[3] += 1
            run[4] += f"{conv},"
        if sum(len(r[4]) for r in rows) > PIECE or len(rows) > CONTAINER:
            yield _batch(rows, f"{_PATH}, members string")
            rows = []
    yield _batch(rows + ([run] if run else []), f"{_PATH}, members string")


def _member_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct conversation, with the digest of its members' ids."""
    path, digest = None, None
    for batch in batches:
        rows = []
        for ids, sizes, first, n, members in zip(*(c.to_pylist() for c in batch.columns)):
            if path is None or path[0] != ids:
                if path:
                    rows.append([*path, digest.hexdigest()])
                path, digest = [ids, sizes, first, 0], hashlib.sha256()
            if path[3]:
                digest.update(b",")
            digest.update(members[:-1].encode())
            path[3] += n
        yield _batch(rows, f"{_PATH}, ends string")
    if path:
        yield _batch([[*path, digest.hexdigest()]], f"{_PATH}, ends string")


_ARROW = {"long": pa.int64(), "string": pa.string(), "array<binary>": pa.list_(pa.binary()), "array<int>": pa.list_(pa.int32())}


def _batch(rows: list[list], schema: str) -> pa.RecordBatch:
    fields = [f.split(" ") for f in schema.split(", ")]
    columns = list(zip(*rows)) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, _ARROW[t]) for c, (_, t) in zip(columns, fields)], [name for name, _ in fields])


def distinct_conversations(conversations: DataFrame) -> DataFrame:
    """Each distinct list of turns once: ids, sizes, ``first`` (smallest conv_id), ``n`` and ``ends``.

    ``ends`` is the SHA-256 of all its conv_ids in order. Any number of equal conversations is
    first joined to pieces of text in many tasks; a single one then hashes the pieces.
    """
    pieces = (
        conversations.repartitionByRange("ids", "conv_id").sortWithinPartitions("ids", "conv_id")
        .mapInArrow(_member_pieces, f"{_PATH}, members string")
    )
    return pieces.repartition("ids").sortWithinPartitions("ids", "first").mapInArrow(_member_digests, f"{_PATH}, ends string")


def in_containers(paths: DataFrame, most: int = CONTAINER) -> DataFrame:
    """``paths`` with ``head``, the turns that its container stands for, and their number ``depth``.

    A path that ends where a container burst has a ``depth`` one larger than its length.
    """
    settled, waiting, depth = [], paths.withColumn("depth", F.lit(0)), 0
    while True:
        waiting = checkpointed(waiting.withColumn("head", F.slice("ids", 1, depth)))
        crowded = checkpointed(waiting.groupBy("head").count().where(F.col("count") > most).select("head"))
        if crowded.isEmpty():
            return reduce(DataFrame.unionByName, settled, waiting)
        depth += 1
        settled.append(waiting.join(crowded, "head", "left_anti"))
        burst = waiting.join(crowded, "head", "left_semi").withColumn("depth", F.lit(depth))
        settled.append(burst.where(F.size("ids") < depth))
        waiting = burst.where(F.size("ids") >= depth)


def container_nodes(depth: int, paths: list[tuple]) -> list[list]:
    """The nodes of one container, whose sorted ``paths`` (ids, sizes, first, n, ends) begin with the same ``depth`` turns.

    The first node is the container's head. Its parent burst, so it carries that
    node's ids and sizes, ``above`` and ``above_sizes``, instead of a parent_conv_id.
    """
    ids, sizes, first, n, ends = paths[0]
    if len(ids) < depth:  # the conversation that ends at the burst node above
        return [[first, None, None, n, 0, 0, 0, ends, ids, sizes]]
    above = (ids[: depth - 1], sizes[: depth - 1]) if depth else (None, None)
    level, parent, conv, convs, children, leaves, saved, size, digest = ([] for _ in range(9))
    branch: list[int] = []
    before: list[bytes] = []
    for ids, sizes, first, n, ends in paths:
        shared = next((i for i, (a, b) in enumerate(zip(before, ids)) if a != b), min(len(before), len(ids)))
        del branch[max(0, shared - depth + 1) if branch else 0 :]
        for d in range(depth + len(branch), len(ids) + 1):
            level.append(d)
            parent.append(branch[-1] if branch else -1)
            size.append(sizes[d - 1] if d else 0)
            for column, value in ((conv, first), (convs, 0), (children, 0), (leaves, 0), (saved, 0), (digest, NO_ENDS)):
                column.append(value)
            branch.append(len(level) - 1)
        end, before = branch[-1], ids
        conv[end], convs[end], digest[end] = min(conv[end], first), convs[end] + n, ends
    for i in range(len(level) - 1, -1, -1):  # children come after their parents
        leaves[i] = leaves[i] or 1
        saved[i] += (convs[i] - 1) * size[i]
        if (p := parent[i]) >= 0:
            conv[p], convs[p], children[p] = min(conv[p], conv[i]), convs[p] + convs[i], children[p] + 1
            leaves[p], saved[p] = leaves[p] + leaves[i], saved[p] + saved[i]
    above_each = [above, *[(None, None)] * (len(level) - 1)]
    return [[conv[i], level[i], conv[p] if p >= 0 else None, convs[i], children[i], leaves[i], saved[i], digest[i], *above_each[i]] for i, p in enumerate(parent)]


_SWEPT = f"{_NODE}, above array<binary>, above_sizes array<int>"


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    container, paths, nodes = None, [], []
    for batch in batches:
        for depth, head, *path in zip(*(batch.column(c).to_pylist() for c in ("depth", "head", "ids", "sizes", "first", "n", "ends"))):
            if paths and container != (depth, head):
                nodes += container_nodes(container[0], paths)
                paths = []
            container = depth, head
            paths.append(path)
            if len(nodes) > CONTAINER:
                yield _batch(nodes, _SWEPT)
                nodes = []
    if paths:
        nodes += container_nodes(container[0], paths)
    yield _batch(nodes, _SWEPT)


def prefix_trie(conversations: DataFrame, most: int = CONTAINER) -> DataFrame:
    """The nodes of the trie over ``conversations`` (conv_id, ids, sizes), from the root without turns.

    A node's members are the conversations that begin with its turns. Returns conv_id (the
    smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves (nodes below, or
    itself, without children), saved_tokens (sum over all nodes below and itself of the size of
    the last turn, for each member but one) and ends_sha256 (SHA-256 of the ids of members
    without further turns, in order and joined by commas). No conversations make no nodes.
    """
    placed = in_containers(distinct_conversations(conversations), most)
    swept = checkpointed(placed.repartition("head").sortWithinPartitions("ids", "depth").mapInArrow(_sweep, _SWEPT))
    hung = swept.where("above is not null")
    deepest = hung.agg(F.max(F.size("above"))).first()[0]
    burst = []
    for depth in range(-1 if deepest is None else deepest, -1, -1):
        below = reduce(DataFrame.unionByName, [b.drop("ids") for b in burst[-1:]], hung).where(F.size("above") == depth)
        saved = F.sum("saved_tokens") + (F.sum("n_convs") - 1) * F.coalesce(F.get(F.min("above_sizes"), F.lit(depth - 1)), F.lit(0))
        nodes = below.groupBy(F.col("above").alias("ids")).agg(
            F.min("conv_id").alias("conv_id"), F.lit(depth).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
            F.sum("n_convs").alias("n_convs"), F.count("depth").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), saved.alias("saved_tokens"),
            F.coalesce(F.max(F.when(F.col("depth").isNull(), F.col("ends_sha256"))), F.lit(NO_ENDS)).alias("ends_sha256"), F.min("above_sizes").alias("sizes"),
        )
        shorter = lambda c: F.slice(c, 1, depth - 1) if depth else F.lit(None).cast("array<binary>" if c == "ids" else "array<int>")
        burst.append(checkpointed(nodes.select("ids", *[c for c in nodes.columns if c not in ("ids", "sizes")], shorter("ids").alias("above"), shorter("sizes").alias("above_sizes"))))
    columns = [f.split(" ")[0] for f in _NODE.split(", ")]
    if not burst:
        return swept.select(columns)
    heads = reduce(DataFrame.unionByName, burst)
    found = swept.where("depth is not null").unionByName(heads.drop("ids"))
    parents = heads.select(F.col("ids").alias("above"), F.col("conv_id").alias("__parent"))
    named = found.join(parents, "above", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "__parent"))
    return named.select(columns)
