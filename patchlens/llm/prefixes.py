"""A trie of shared conversation openings, to see what a prefix cache would save.

Conversations are sorted by their turns and cut into shards. Each shard holds
its part of the trie as balanced parentheses: a node opens, its subtree follows,
and it closes. A tree of block minima of the excess (open less closed so far)
finds a node's closing parenthesis, which delimits its subtree; sums over a
subtree are then differences of cumulative arrays.

Only nodes on a shard's first and last path can continue in a neighbouring
shard. These spines are passed on, with what was found below them, as the rows
of a next and much smaller round, until one shard holds all that is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchlens.llm.tables import stored

KEY = 16  # bytes that stand for a turn
BLOCK = 32
SHARD_ROWS = 50_000


class Parentheses:
    """A tree as balanced parentheses, from its nodes' depths in preorder (root first, depth 0)."""

    def __init__(self, depths: np.ndarray):
        self._opens = 2 * np.arange(len(depths)) - depths
        steps = np.full(2 * len(depths), -1)
        steps[self._opens] = 1
        excess = np.cumsum(steps)
        self._blocks = np.concatenate([excess, np.full(-len(excess) % BLOCK, excess[-1])]).reshape(-1, BLOCK)
        self._lows = [self._blocks.min(axis=1)]
        while len(self._lows[-1]) > 1:
            low = self._lows[-1]
            low = np.append(low, low[-1]) if len(low) % 2 else low
            self._lows[-1] = low
            self._lows.append(low.reshape(-1, 2).min(axis=1))
        #: Whether a node has no children: its parentheses are neighbours.
        self.leaf = steps[self._opens + 1] < 0
        #: One past the last node of each node's subtree, in preorder.
        self.stop = np.arange(len(depths)) + (self._closes(self._opens, depths) - self._opens + 1) // 2

    def _within(self, block: np.ndarray, after: np.ndarray, target: np.ndarray) -> np.ndarray:
        """The first place in each block, beyond `after`, whose excess is down at the target; BLOCK if none is."""
        found = np.empty(len(block), np.int64)
        for i in range(0, len(block), 1 << 16):
            part = slice(i, i + (1 << 16))
            low = (self._blocks[block[part]] <= target[part, None]) & (np.arange(BLOCK) > after[part, None])
            found[part] = np.where(low.any(axis=1), low.argmax(axis=1), BLOCK)
        return found

    def _closes(self, opens: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Where the excess first falls back to the target after each opening parenthesis."""
        node = opens // BLOCK
        place = self._within(node, opens % BLOCK, target)
        far = np.flatnonzero(place == BLOCK)
        at, level, climbing = node[far], np.zeros(len(far), int), np.ones(len(far), bool)
        for k, low in enumerate(self._lows):  # up to the first later neighbour that is low enough
            up = np.flatnonzero(climbing)
            if not len(up):
                break
            right = np.minimum(at[up] + 1, len(low) - 1)
            hit = (at[up] % 2 == 0) & (right > at[up]) & (low[right] <= target[far[up]])
            at[up] = np.where(hit, right, at[up] // 2)
            level[up[hit]], climbing[up[hit]] = k, False
        for k in range(len(self._lows) - 1, 0, -1):  # and down to its first low block
            down = np.flatnonzero(level >= k)
            left = 2 * at[down]
            at[down] = np.where(self._lows[k - 1][left] <= target[far[down]], left, left + 1)
        node[far] = at
        place[far] = self._within(at, np.full(len(far), -1), target[far])
        return node * BLOCK + place

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of the values over each node's subtree."""
        total = np.concatenate([[0], np.cumsum(values)])
        return total[self.stop] - total[:-1]


_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string, key binary, parent_key binary")
_ENDS = "ids string, first long"
_SPINE = "path binary, sizes array<long>, found array<struct<depth:long,convs:long,least:long,children:long,leaves:long,saved:long>>"
_TYPES = [pa.int64()] * 7 + [pa.string(), pa.binary(), pa.binary(), pa.string(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(
    pa.struct([(c, pa.int64()) for c in ("depth", "convs", "least", "children", "leaves", "saved")]))]
_NAMES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "key",
          "parent_key", "ids", "first", "path", "sizes", "found"]


class _Shard:
    """The trie of a sorted run of paths, each of them a conversation or a spine with values for its nodes."""

    def __init__(self):
        self._depth, self._size, self._parent, self._key = [0], [0], [0], [b""]
        self._ends: dict[int, list[int]] = {}
        self._found: list[tuple[int, dict]] = []
        self._path, self._on = b"", [0]
        self._edges: list[tuple[bytes, list[int], list[int]]] = []  # the first and the last path, with their nodes

    def add(self, path: bytes, sizes: list[int], conv_id: int | None, found: list[dict] | None) -> None:
        shared, most = 0, min(len(path), len(self._path)) // KEY
        while shared < most and path[shared * KEY:(shared + 1) * KEY] == self._path[shared * KEY:(shared + 1) * KEY]:
            shared += 1
        if len(path) // KEY > shared or len(self._on) > shared + 1 or not self._edges:
            self._on = self._on[:shared + 1]
            for depth in range(shared, len(path) // KEY):
                up = self._on[-1]
                self._on.append(len(self._depth))
                self._depth.append(depth + 1)
                self._size.append(sizes[depth])
                self._parent.append(up)
                self._key.append(hashlib.md5(self._key[up] + path[depth * KEY:(depth + 1) * KEY]).digest())
            self._edges[1:] = [(path, sizes, self._on)]
            self._path = path
        if found is None:
            self._ends.setdefault(self._on[-1], []).append(conv_id)
        else:
            self._found += ((self._on[v["depth"]], v) for v in found)

    def rows(self, alone: bool) -> Iterator[tuple]:
        """All finished nodes; unless the shard is `alone`, also its spines and the ids of conversations that end on them."""
        depth, parent = np.array(self._depth), np.array(self._parent)
        tree = Parentheses(depth)
        spine = np.zeros(len(depth), bool)
        for *_, on in () if alone else self._edges:
            spine[on] = True
        # What conversations and lower rounds bring to each node.
        convs, children, leaves, saved = np.zeros((4, len(depth)), np.int64)
        least = np.full(len(depth), np.iinfo(np.int64).max)
        for i, ids in self._ends.items():
            convs[i], least[i] = len(ids), min(ids)
        for i, v in self._found:
            convs[i] += v["convs"]
            children[i] += v["children"]
            leaves[i] += v["leaves"]
            saved[i] += v["saved"]
            least[i] = min(least[i], v["least"])
        n_convs = tree.sums(convs)
        n_leaves = tree.sums(leaves + (tree.leaf & (children == 0) & ~spine))
        n_saved = tree.sums(saved + np.where(spine, 0, (n_convs - 1) * np.array(self._size)))
        children += np.bincount(parent[1:][~spine[1:]], minlength=len(depth))
        for i in np.flatnonzero(~spine[1:])[::-1].tolist():
            least[parent[i + 1]] = min(least[parent[i + 1]], least[i + 1])
        lower = bool(self._found)
        for i in np.flatnonzero(~spine).tolist():
            up = self._parent[i]
            ends = None if lower else hashlib.sha256(",".join(map(str, self._ends.get(i, ()))).encode()).hexdigest()
            yield (int(least[i]), self._depth[i], int(least[up]) if i and not spine[up] else None, int(n_convs[i]), int(children[i]),
                   int(n_leaves[i]), int(n_saved[i]), ends, self._key[i] if lower else None, self._key[up] if spine[up] else None,
                   *[None] * 5)
        # What lies below a spine node, but not below the next one, is settled and goes along with it.
        top = np.flatnonzero(~spine & spine[parent])
        for values, totals in ((convs, n_convs), (leaves, n_leaves), (saved, n_saved)):
            np.add.at(values, parent[top], totals[top])
        passed: set[int] = set()
        for path, sizes, on in () if alone else self._edges:
            new = [i for i in on if i not in passed]
            passed.update(new)
            yield (*[None] * 12, path, sizes, [
                {"depth": self._depth[i], "convs": int(convs[i]), "least": int(least[i]), "children": int(children[i]),
                 "leaves": int(leaves[i]), "saved": int(saved[i])} for i in new if convs[i]])
            for i in new:
                if i in self._ends:
                    yield (*[None] * 8, self._key[i], None, ",".join(map(str, self._ends[i])), self._ends[i][0], *[None] * 3)


def _batches(rows: Iterator[tuple], types: list[pa.DataType], names: list[str]) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, 5_000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names)


def _joined_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each node's ids, which arrive in pieces and in order; no more than one piece is held."""
    def digests() -> Iterator[tuple[bytes, str]]:
        key, state = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                own, ids = batch["key"][i].as_py(), batch["ids"][i].as_py()
                if own != key:
                    if state:
                        yield key, state.hexdigest()
                    key, state = own, hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
        if state:
            yield key, state.hexdigest()
    yield from _batches(digests(), [pa.binary(), pa.string()], ["key", "joined"])


def prefix_nodes(conversations: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The trie of all distinct openings of conversations, given as `conv_id` and `turns` (`role`, `text`).

    Each distinct sequence of first turns is a node, from the root without turns.
    Returns per node: `conv_id`, the smallest of the conversations that start with
    it; `depth`, its number of turns; `parent_conv_id`; `n_convs` that start with
    it; `n_children`; `n_leaves` below it; `saved_tokens`, the code points that
    need not be processed again if each node's last text is processed once, over
    the whole subtree; and `ends_sha256` of the ascending ids, joined by commas,
    of conversations that end there.

    A null role or text counts as empty, null turns as none. Rows without
    `conv_id` are left out, and repeated rows count as often as they occur. A
    conversation must fit in one row. An empty table gives no rows.
    """
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    key = F.transform(turns, lambda t: F.md5(F.concat(F.char_length(role(t)).cast("string"), F.lit(":"), role(t), text(t))))
    spines = stored(conversations.where("conv_id is not null").select(
        "conv_id", F.unhex(F.array_join(key, "")).alias("path"),
        F.transform(turns, lambda t: F.char_length(text(t)).cast("long")).alias("sizes"),
        F.lit(None).cast(_SPINE.split("found ")[1]).alias("found")), "conversation-paths")
    nodes = None
    while True:
        shards = max(1, -(-spines.count() // shard_rows))

        def build(batches: Iterator[pa.RecordBatch], alone: bool = shards == 1) -> Iterator[pa.RecordBatch]:
            shard, some = _Shard(), False
            for batch in batches:
                for row in zip(*(batch[c].to_pylist() for c in ("path", "sizes", "conv_id", "found"))):
                    shard.add(*row)
                    some = True
            if some:
                yield from _batches(shard.rows(alone), _TYPES, _NAMES)

        built = stored(spines.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
                       .mapInArrow(build, f"{_NODE}, {_ENDS}, {_SPINE}"), "trie-shards")
        nodes = built if nodes is None else nodes.unionByName(built)
        if shards == 1:
            break
        spines = built.where("path is not null").select(F.lit(None).cast("long").alias("conv_id"), "path", "sizes", "found")
    ends = (nodes.where("ids is not null").select("key", "first", "ids").repartition("key").sortWithinPartitions("key", "first")
            .mapInArrow(_joined_ends, "key binary, joined string"))
    nodes = nodes.where("n_convs is not null").select(*_NAMES[:10])
    parents = nodes.where("key is not null").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    return nodes.join(ends, "key", "left").join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", "joined", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
