"""The trie of conversations that begin alike."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersync.llm.storage import Scratch

#: Turns in one ternary search tree.
SHARD_TURNS = 100_000

_NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, "
    "sequence binary, key binary, parent_key binary"
)


def _shared_length(a: list[int], b: list[int]) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


class _Shard:
    """A ternary search tree over a run of sorted, distinct turn sequences.

    Every node is one turn after one beginning.  `lower` and `higher` lead to
    other turns after the same beginning, `down` to the turns that follow.
    Node 0 is the root, the beginning without turns.
    """

    def __init__(self) -> None:
        self.code, self.size, self.depth, self.up = [-1], [0], [0], [-1]
        self.lower, self.higher, self.down = [0], [0], [0]

    def _new(self, up: int, code: int, size: int) -> int:
        for column, value in ((self.code, code), (self.size, size), (self.depth, self.depth[up] + 1), (self.up, up),
                              (self.lower, 0), (self.higher, 0), (self.down, 0)):
            column.append(value)
        return len(self.code) - 1

    def path(self, codes: list[int], sizes: list[int]) -> list[int]:
        """The nodes of a sequence from the root on; missing ones are added."""
        code, lower, higher, down = self.code, self.lower, self.higher, self.down
        found, at = [0], 0
        for turn, size in zip(codes, sizes):
            links, link, node = down, at, down[at]
            while node and code[node] != turn:
                links, link = (lower, node) if turn < code[node] else (higher, node)
                node = links[link]
            if not node:
                node = links[link] = self._new(at, turn, size)
            at = node
            found.append(at)
        return found

    def insert_all(self, rows: list[tuple]) -> list[int]:
        """Insert the median, then both halves alike, so that siblings form balanced trees; the rows' last nodes."""
        last = [0] * len(rows)
        spans = [(0, len(rows))]
        while spans:
            a, b = spans.pop()
            if a < b:
                middle = (a + b) // 2
                last[middle] = self.path(rows[middle][0], rows[middle][1])[-1]
                spans += [(a, middle), (middle + 1, b)]
        return last


def _keys(codes: list[int]) -> list[bytes]:
    """A name for each beginning of a sequence, the empty one first; the same in all shards."""
    state = hashlib.blake2b(digest_size=16)
    names = [state.digest()]
    for code in codes:
        state.update(code.to_bytes(8, "little"))
        names.append(state.digest())
    return names


def _nodes(rows: list[tuple], before: int, after: int) -> pa.RecordBatch:
    """The nodes of one shard.

    `rows` are (codes, sizes, conversations, smallest conversation, name of the
    sequence).  `before` and `after` tell how many turns the first and last row
    share with their neighbours outside, -1 without one.  A node counts as made
    by the first row that has it, a leaf by the last, so that sums over shards
    count each once.  Nodes that another shard may have as well get a key.
    """
    tree = _Shard()
    last = tree.insert_all(rows)
    first_path, last_path = (tree.path(r[0], r[1]) for r in (rows[0], rows[-1]))
    count = len(tree.code)
    members, children, leaves, saved = [0] * count, [0] * count, [0] * count, [0] * count
    smallest: list = [None] * count
    sequence: list = [None] * count
    for node, row in zip(last, rows):
        members[node], smallest[node], sequence[node] = row[2], row[3], row[4]
        leaves[node] = int(not tree.down[node])
    if after >= len(rows[-1][0]):
        leaves[last[-1]] = 0  # the next shard goes on from here
    known = set(first_path[: before + 1])  # made by an earlier shard
    for node in range(count - 1, 0, -1):  # what follows a node was added after it
        up, made = tree.up[node], node not in known
        saved[node] += (members[node] - made) * tree.size[node]
        members[up] += members[node]
        leaves[up] += leaves[node]
        saved[up] += saved[node]
        children[up] += made
        if smallest[up] is None or smallest[node] < smallest[up]:
            smallest[up] = smallest[node]
    key: list = [None] * count
    for path, row, shared in ((first_path, rows[0], before), (last_path, rows[-1], after)):
        for node, name in zip(path[: max(shared, 0) + 1], _keys(row[0])):
            key[node] = name
    up = [max(x, 0) for x in tree.up]
    parent, parent_key = [smallest[x] for x in up], [key[x] for x in up]
    parent[0] = parent_key[0] = None
    columns = [smallest, tree.depth, parent, members, children, leaves, saved, sequence, key, parent_key]
    names = [field.split()[0] for field in _NODES.split(", ")]
    types = [pa.int64()] * 7 + [pa.binary()] * 3
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)


def _sequences(scratch: Scratch, turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id, and the codes and sizes of its turns in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.octet_length(text).alias("size"),
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("content"))
    turns = scratch.keep(turns, "turns")
    codes = scratch.keep(
        turns.select("content").distinct().withColumn("code", F.monotonically_increasing_id()), "codes")
    ordered = F.sort_array(F.collect_list(F.struct("turn", "content", "code", "size")))
    found = turns.join(codes, "content").groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id", F.col("turns.code").alias("codes"), F.col("turns.size").cast("array<long>").alias("sizes"))
    if conversations is None:
        return found
    none = F.array().cast("array<long>")
    named = conversations.where("conv_id is not null").select("conv_id").distinct()
    return named.join(found, "conv_id", "full").select(
        "conv_id", F.coalesce("codes", none).alias("codes"), F.coalesce("sizes", none).alias("sizes"))


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS
) -> tuple[DataFrame, DataFrame]:
    """Which beginnings conversations share, and what storing each only once saves.

    `turns` has conv_id, turn, role and text.  A conversation's turns are ordered
    by `turn`, NULL first; ties by a hash of their role and text.  NULL roles and
    texts are empty.  Repeated rows are turns of their own.  Rows without a conv_id are left out.
    `conversations` (conv_id) may name conversations without turns.

    A node is a distinct sequence of first turns; conversations that begin with
    it are its members.  Returns two tables:

    - nodes: conv_id (smallest member), depth (number of turns), parent_conv_id
      (conv_id of the node without the last turn), n_convs (members), n_children,
      n_leaves (childless nodes from here down), saved_bytes (from here down, UTF-8
      bytes of each node's last text times its members but one), and sequence,
      the name of the whole sequence if conversations end here.
    - members: conv_id and the name of its whole sequence.

    An empty table gives no nodes.

    Turns are replaced by codes from a dictionary, equal conversations are
    counted first, and their distinct sequences are sorted over all tasks.  Runs
    of about `shard_turns` turns become one ternary search tree each.  Nodes at
    a run's borders, which others may have too, are added up afterwards.  A
    single conversation must fit in a task's memory.
    """
    scratch = Scratch(turns.sparkSession)
    text = F.concat_ws(",", F.col("codes").cast("array<string>"))
    members = scratch.keep(
        _sequences(scratch, turns, conversations).withColumn("sequence", F.unhex(F.md5(text))), "members")
    distinct = members.groupBy("codes", "sizes", "sequence").agg(
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("smallest"))
    ranged = (distinct.repartitionByRange("codes").sortWithinPartitions("codes")
              .select("codes", "sizes", "n", "smallest", "sequence", F.spark_partition_id().alias("part"))
              .checkpoint())

    # How much a partition shares with its neighbours: two numbers for each partition.
    order = Window.orderBy("part")
    differs = F.zip_with(F.lag("last").over(order), "first", lambda a, b: F.coalesce(a != b, F.lit(True)))
    ends = ranged.groupBy("part").agg(F.min("codes").alias("first"), F.max("codes").alias("last"))
    shared = ends.select("part", F.coalesce(F.array_position(differs, True) - 1, F.lit(-1)).alias("before"))
    befores = {r["part"]: r["before"] for r in shared.collect()}
    parts = sorted(befores)
    afters = {a: befores[b] for a, b in zip(parts, parts[1:])}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, before, part = [], 0, -1, None
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(6)]
            for *row, part in zip(*columns):
                if not rows and not held:
                    before = befores[part]
                if held >= shard_turns:
                    common = _shared_length(rows[-1][0], row[0])
                    yield _nodes(rows, before, common)
                    rows, held, before = [], 0, common
                rows.append(tuple(row))
                held += len(row[0]) + 1
        if rows:
            yield _nodes(rows, before, afters.get(part, -1))

    found = scratch.keep(ranged.mapInArrow(build, _NODES), "nodes")
    added = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    border = scratch.keep(
        found.where("key is not null").groupBy("key").agg(
            F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *added,
            F.max("sequence").alias("sequence"), F.max("parent_key").alias("parent_key")),
        "border")
    parents = border.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    inner = found.where("key is null")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "sequence"]
    below = (inner.where("parent_key is not null").drop("key", "parent_conv_id")
             .unionByName(border.drop("key")).join(parents, "parent_key", "left"))
    nodes = inner.where("parent_key is null").select(columns).unionAll(below.select(columns))
    return nodes, members.select("conv_id", "sequence")
