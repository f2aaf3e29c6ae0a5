"""How conversations share their first turns, as a tree of prefixes.

Every distinct sequence of first turns is a node. Conversations are sorted by their
turns' ids and cut into blocks of bounded size, so a first turn that most of them share
is spread over many tasks. Each block builds an adaptive radix tree over its ids: nodes
hold a path of any number of bytes and a table of next bytes that grows in three steps.
Only depths in bytes at which a turn ends give nodes of the result.

A block knows the last conversation before it and the first after it. Nodes that lie on
those two belong to several blocks: their counts are added up afterwards, in order, and
each block leaves out what an earlier one has counted.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import write_stage
from .conversations import ID_BYTES, with_key

BLOCK_BYTES = 4 << 20

BLOCK = "part int, block int, conv_ids array<long>, keys array<binary>, before binary, after binary, last boolean"
COUNTS = "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long"
FOUND = f"{COUNTS}, ends_sha256 string, parent_conv_id long, node binary, parent binary, ends string, part int, block int"


class Few:
    """Up to 16 next bytes, sorted."""

    def __init__(self):
        self.bytes, self.nodes = bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = self.bytes.find(byte)
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> Few | Some:
        at = self.bytes.find(byte)
        if at >= 0:
            self.nodes[at] = node
            return self
        if len(self.nodes) == 16:
            larger = Some()
            for b, n in zip(self.bytes, self.nodes):
                larger.put(b, n)
            return larger.put(byte, node)
        at = bisect(self.bytes, byte)
        self.bytes.insert(at, byte)
        self.nodes.insert(at, node)
        return self

    def __iter__(self) -> Iterator[Node]:
        return iter(self.nodes)


class Some:
    """Up to 48 nodes behind a table of places for all 256 bytes."""

    def __init__(self):
        self.places, self.nodes = bytearray(256), []

    def get(self, byte: int) -> Node | None:
        place = self.places[byte]
        return self.nodes[place - 1] if place else None

    def put(self, byte: int, node: Node) -> Some | Many:
        if self.places[byte]:
            self.nodes[self.places[byte] - 1] = node
            return self
        if len(self.nodes) == 48:
            larger = Many()
            for b, place in enumerate(self.places):
                if place:
                    larger.put(b, self.nodes[place - 1])
            return larger.put(byte, node)
        self.nodes.append(node)
        self.places[byte] = len(self.nodes)
        return self

    def __iter__(self) -> Iterator[Node]:
        return (self.nodes[place - 1] for place in self.places if place)


class Many:
    """A node for each of the 256 bytes."""

    def __init__(self):
        self.nodes: list[Node | None] = [None] * 256

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> Many:
        self.nodes[byte] = node
        return self

    def __iter__(self) -> Iterator[Node]:
        return (n for n in self.nodes if n is not None)


class Node:
    """Bytes ``start`` to ``end`` of ``key``, what follows them, and the values that end here."""

    __slots__ = ("end", "key", "next", "start", "values")

    def __init__(self, key: bytes, start: int, end: int):
        self.key, self.start, self.end = key, start, end
        self.next, self.values = Few(), []


class RadixTree:
    """Values by byte keys; one key may start another."""

    def __init__(self):
        self.root = Node(b"", 0, 0)

    def add(self, key: bytes, value: int) -> None:
        node = self.root
        while node.end < len(key):
            above, byte = node, key[node.end]
            node = above.next.get(byte)
            if node is None:
                node = Node(key, above.end, len(key))
                above.next = above.next.put(byte, node)
            elif key[node.start:node.end] != node.key[node.start:node.end]:
                # the path parts inside this node
                upper = Node(key, node.start, shared_bytes(key, node.key, node.start, min(node.end, len(key))))
                node.start = upper.end
                upper.next.put(node.key[upper.end], node)
                above.next = above.next.put(byte, upper)
                node = upper
        node.values.append(value)


def shared_bytes(a: bytes, b: bytes, start: int, end: int) -> int:
    """Length of the common start of two keys, which agree before ``start``, up to ``end``."""
    while start < end:
        middle = (start + end + 1) // 2
        if a[start:middle] == b[start:middle]:
            start = middle
        else:
            end = middle - 1
    return start


def shared_turns(a: bytes | None, b: bytes) -> int:
    """Number of first turns that two keys share; -1 without the first key."""
    return -1 if a is None else shared_bytes(a, b, 0, min(len(a), len(b))) // ID_BYTES


def prefix_ids(key: bytes, n: int) -> list[bytes]:
    """A short id for each of the first 0 to n turns of a key."""
    held, out = blake2b(digest_size=16), []
    for at in range(0, (n + 1) * ID_BYTES, ID_BYTES):
        out.append(held.digest())
        held.update(key[at:at + ID_BYTES])
    return out


def joined(values: list[int]) -> str:
    return ",".join(map(str, values))


def block_nodes(conv_ids: list[int], keys: list[bytes], before: bytes | None, after: bytes | None) -> Iterator[tuple]:
    """Nodes of one block of sorted keys: the columns of ``FOUND`` up to ``ends``."""
    tree = RadixTree()
    for conv_id, key in zip(conv_ids, keys):
        tree.add(key, conv_id)
    seen, goes_on = shared_turns(before, keys[0]), shared_turns(after, keys[-1])
    first_ids, last_ids = prefix_ids(keys[0], seen), prefix_ids(keys[-1], goes_on)

    # parents come before their children; the first and the last key lie at the edges
    order = [(tree.root, 0, True, True)]
    for at, (node, _, first, last) in enumerate(order):
        below = list(node.next)
        order.extend((n, at, first and i == 0, last and i == len(below) - 1) for i, n in enumerate(below))

    total = [[0, None, 0, 0, 0] for _ in order]      # conversations, smallest id, new children, leaves, saved
    counted: list[list[tuple]] = [[] for _ in order]
    for at in range(len(order) - 1, -1, -1):
        node, up, first, last = order[at]
        n, least, children, leaves, saved = total[at]
        n += len(node.values)
        least = min([*node.values, *([] if least is None else [least])])
        top = 0 if node is tree.root else node.start // ID_BYTES + 1
        for depth in range(node.end // ID_BYTES, top - 1, -1):
            old, shared = first and depth <= seen, last and depth <= goes_on
            childless = depth * ID_BYTES == node.end and not list(node.next)
            leaves += childless and not shared
            chars = int.from_bytes(node.key[depth * ID_BYTES - 4:depth * ID_BYTES], "big") if depth else 0
            saved += (n - (not old)) * chars
            name = first_ids[depth] if old else last_ids[depth] if shared else None
            counted[at].append((depth, children, leaves, saved, name))
            children = int(not old)
        total[at] = [n, least, children, leaves, saved]
        if at:
            t = total[up]
            t[0] += n
            t[1] = least if t[1] is None else min(t[1], least)
            for i, value in enumerate((children, leaves, saved), 2):
                t[i] += value

    above: list[tuple] = [(None, None)] * len(order)  # smallest id and name of the nearest node above
    for at, (node, up, _, _) in enumerate(order):
        parent = above[up]
        n, least = total[at][:2]
        for depth, children, leaves, saved, name in reversed(counted[at]):
            ends = joined(node.values) if depth * ID_BYTES == node.end else ""
            yield (least, depth, n, children, leaves, saved, None if name else sha256(ends.encode()).hexdigest(),
                   None if parent[1] else parent[0], name, parent[1], ends if name else None)
            parent = (least, name)
        above[at] = parent


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the sorted conversations of a partition into blocks that know their neighbours."""
    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("conv_ids", pa.list_(pa.int64())),
                        ("keys", pa.list_(pa.binary())), ("before", pa.binary()), ("after", pa.binary()),
                        ("last", pa.bool_())])
    part, block, size, before = TaskContext.get().partitionId(), 0, 0, None
    ids: list[int] = []
    keys: list[bytes] = []
    for batch in batches:
        for conv_id, key in zip(batch.column("conv_id").to_pylist(), batch.column("key").to_pylist()):
            if size > BLOCK_BYTES:
                yield pa.record_batch([[part], [block], [ids], [keys], [before], [key], [False]], schema=schema)
                before, ids, keys, size, block = keys[-1], [], [], 0, block + 1
            ids.append(conv_id)
            keys.append(key)
            size += len(key) + 64
    if ids:
        yield pa.record_batch([[part], [block], [ids], [keys], [before], [None], [True]], schema=schema)


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [*[pa.int64()] * 6, pa.string(), pa.int64(), pa.binary(), pa.binary(), pa.string(), pa.int32(), pa.int32()]
    names = [c.split()[0] for c in FOUND.split(", ")]
    for batch in batches:
        for row in range(batch.num_rows):
            r = batch.slice(row, 1).to_pylist()[0]
            rows: list[tuple] = []
            for node in block_nodes(r["conv_ids"], r["keys"], r["before"], r["after"]):
                rows.append((*node, r["part"], r["block"]))
                if len(rows) == 10_000:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                    rows = []
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each node whose rows follow each other in the order of their blocks."""
    schema = pa.schema([("node", pa.binary()), ("parent", pa.binary()), *((c, pa.int64()) for c in (
        "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens")), ("ends_sha256", pa.string())])
    held, ends, several = None, sha256(), False

    def done() -> pa.RecordBatch:
        return pa.record_batch([[v] for v in (*held, ends.hexdigest())], schema=schema)

    for batch in batches:
        for r in batch.to_pylist():
            if held and held[0] != r["node"]:
                yield done()
                held, ends, several = None, sha256(), False
            counts = [r[c] for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
            held = [r["node"], r["parent"], min(r["conv_id"], held[2]) if held else r["conv_id"], r["depth"],
                    *(a + b for a, b in zip(counts, held[4:] if held else [0] * 4))]
            if r["ends"]:
                ends.update(("," + r["ends"] if several else r["ends"]).encode())
                several = True
    if held:
        yield done()


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every node of the prefix tree of (conv_id, turns) rows; see ``conversations.gather``.

    A node is named by ``conv_id``, its smallest member, and ``depth``, its number of turns.
    ``parent_conv_id`` names the node above (null for the root), ``n_convs`` counts members
    and ``n_children`` the nodes right below. Summed over the node and all below it,
    ``n_leaves`` counts nodes without children and ``saved_tokens`` the code points that
    need no second encoding if each node's last text is encoded once. ``ends_sha256`` is
    the hash of the comma-joined ids, in order, of the members that end at the node.

    A conversation without turns (an empty or null array) is a member of the root alone.
    Without conversations there is no node. Each row counts, also if it repeats an id.
    Further columns are left out.
    """
    spark = conversations.sparkSession
    keys = write_stage(spark, with_key(conversations).select("conv_id", "key"))
    blocks = write_stage(spark, keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
                         .mapInArrow(_pack, BLOCK))

    # one row for each partition says what lies at its edges
    edges = blocks.where("block = 0 or last").groupBy("part").agg(
        F.min(F.when(F.col("block") == 0, F.col("keys")[0])).alias("first"),
        F.min(F.when(F.col("last"), F.element_at("keys", -1))).alias("final"))
    near = Window.orderBy("part")
    edges = edges.select("part", F.lag("final").over(near).alias("left"), F.lead("first").over(near).alias("right"))
    found = write_stage(spark, blocks.join(edges, "part").select(
        "part", "block", "conv_ids", "keys",
        F.when(F.col("block") == 0, F.col("left")).otherwise(F.col("before")).alias("before"),
        F.when(F.col("last"), F.col("right")).otherwise(F.col("after")).alias("after")).mapInArrow(_grow, FOUND))

    merged = write_stage(spark, found.where("node is not null").repartition("node")
                         .sortWithinPartitions("node", "part", "block")
                         .mapInArrow(_add_up, f"node binary, parent binary, {COUNTS}, ends_sha256 string"))
    names = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    below = found.where("node is null and parent is not null").drop("parent_conv_id").unionByName(
        merged, allowMissingColumns=True)
    return found.where("node is null and parent is null").select(columns).unionByName(
        below.join(names, "parent", "left").select(columns))
