"""A prefix trie of conversations: which openings they share, and what sharing them saves.

Each node stands for the first turns that some conversations have in common. Every
turn gets a 16-byte id, a checksum of its role and text, so that a conversation
is a byte string and sorts as its ids do, as big-endian numbers. Equal conversations are
counted first and go on as one.

The strings are dealt into ranges of nearly equal size, wherever they fall, so an
opening that a third of all conversations have spreads over many tasks. Each
range becomes an adaptive radix tree. Only depths at which a whole turn ends
give nodes. The few nodes that lie on a border between ranges are summed up
afterwards. To make their parts add up, whatever counts once for a node is
counted by the last range that has it.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import staged, word_count
from tidemark.operators.joins import sized

#: Bytes of a turn's id.
WIDTH = 16

_NODES = pa.schema([("node", pa.string()), ("parent", pa.string()), ("shared", pa.bool_()), ("depth", pa.int64()),
                    ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
                    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64())])


class Branch:
    """A node of an adaptive radix tree.

    ``prefix`` holds the bytes that all keys below have next, ``entry`` the value
    of the key that ends here. Up to 16 children are found by searching
    ``keys`` for their byte. Up to 48 have their place in a table of 256
    numbers, and more lie in 256 places themselves.
    """
    __slots__ = ("prefix", "entry", "keys", "places")

    def __init__(self, prefix: bytes, entry=None):
        self.prefix, self.entry, self.keys, self.places = prefix, entry, bytearray(), []

    def child(self, byte: int) -> Branch | None:
        if len(self.places) == 256:
            return self.places[byte]
        place = self.keys.find(byte) if len(self.keys) <= 16 else self.keys[byte] - 1
        return self.places[place] if place >= 0 else None

    def add(self, byte: int, child: Branch) -> None:
        """Hang a child under a byte that has none yet, in the next larger layout if this one is full."""
        if len(self.places) == 256:
            self.places[byte] = child
            return
        if len(self.places) == 16 and len(self.keys) == 16:
            table = bytearray(256)
            for place, key in enumerate(self.keys):
                table[key] = place + 1
            self.keys = table
        elif len(self.places) == 48:
            self.places = [self.places[k - 1] if k else None for k in self.keys]
            self.keys = bytearray()
            self.places[byte] = child
            return
        self.places.append(child)
        if len(self.keys) == 256:
            self.keys[byte] = len(self.places)
        else:
            self.keys.append(byte)

    def children(self) -> list[tuple[int, Branch]]:
        """(byte, child) of all children."""
        if len(self.places) == 256:
            return [(byte, c) for byte, c in enumerate(self.places) if c]
        if len(self.keys) == 256:
            return [(byte, self.places[k - 1]) for byte, k in enumerate(self.keys) if k]
        return list(zip(self.keys, self.places))

    def insert(self, key: bytes, entry) -> None:
        """Enter a key below this node, which must be the root."""
        node, at = self, 0
        while True:
            if not key.startswith(node.prefix, at):
                same = len(os.path.commonprefix([node.prefix, key[at:at + len(node.prefix)]]))
                lower = Branch(node.prefix[same + 1:], node.entry)
                lower.keys, lower.places = node.keys, node.places
                byte, node.prefix = node.prefix[same], node.prefix[:same]
                node.entry, node.keys, node.places = None, bytearray(), []
                node.add(byte, lower)
            at += len(node.prefix)
            if at == len(key):
                node.entry = entry
                return
            below = node.child(key[at])
            if below is None:
                node.add(key[at], Branch(key[at + 1:], entry))
                return
            node, at = below, at + 1


def _names(path: bytes | None) -> set[str]:
    """The names of a path's nodes, from the root down to its end."""
    if path is None:
        return set()
    name = hashlib.md5()
    found = {name.hexdigest()}
    for at in range(0, len(path), WIDTH):
        name.update(path[at:at + WIDTH])
        found.add(name.hexdigest())
    return found


def turn_nodes(paths: list[tuple], following: bytes | None) -> list[dict]:
    """The nodes of a range of paths, each (path, word counts of its turns, conversations, smallest conv_id).

    ``following`` is the next range's first path. A node that it also has is
    counted as a child, and as a node without children, by that range.
    """
    root = Branch(b"")
    for path, *entry in paths:
        root.insert(path, entry)
    go_on = _names(following)
    on_border = go_on | _names(min(p[0] for p in paths))

    # From the root down: name the nodes at which a turn ends.
    name = hashlib.md5()
    walk = [(root, None, 0, [name.hexdigest()], name)]
    for node, _, end, _, name in walk:
        for byte, child in node.children():
            label, below, names = bytes([byte]) + child.prefix, name.copy(), []
            cut = -end % WIDTH
            below.update(label[:cut])
            if 0 < cut <= len(label):
                names.append(below.hexdigest())
            for cut in range(cut, len(label), WIDTH):
                below.update(label[cut:cut + WIDTH])
                if cut + WIDTH <= len(label):
                    names.append(below.hexdigest())
            walk.append((child, node, end + len(label), names, below))

    # From the leaves up: add up what lies below.
    rows, sums = {}, {}
    for node, above, end, names, _ in reversed(walk):
        convs, conv_id, children, leaves, saved, words, tops = sums.pop(id(node), (0, None, 0, 0, 0, None, []))
        if node.entry:
            words, n, first = node.entry
            convs, conv_id = convs + n, first if conv_id is None else min(conv_id, first)
        for depth, name in zip(range(end // WIDTH, -1, -1), reversed(names)):
            last = name not in go_on
            own = words[depth - 1] if depth else 0
            leaves += last and not children
            saved += (convs - last) * own
            for top in tops:
                rows[top]["parent"] = name
                rows[top]["parent_conv_id"] = None if name in on_border else conv_id
            rows[name] = {"node": name, "parent": None, "shared": name in on_border, "depth": depth, "conv_id": conv_id, "parent_conv_id": None,
                          "n_convs": convs, "n_children": children, "n_leaves": leaves, "saved_tokens": saved}
            children, tops = int(last), [name]
        if above:
            c, i, k, l, s, _, t = sums.get(id(above), (0, None, 0, 0, 0, None, []))
            t.extend(tops)
            sums[id(above)] = (c + convs, conv_id if i is None else min(i, conv_id), k + children, l + leaves, s + saved, words, t)
    return list(rows.values())


def _trees(part: pa.Table) -> pa.Table:
    """The nodes of one range of paths."""
    paths = list(zip(*(part.column(c).to_pylist() for c in ("path", "words", "n", "conv_id"))))
    return pa.Table.from_pylist(turn_nodes(paths, part.column("following")[0].as_py()), _NODES)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, path (the ids of its turns), words (of each turn) and node, the name of its last node.

    ``turns`` has conv_id, turn, role and text; the turns of a conversation are
    ordered by turn, null first, then by role and text. A null role or text is
    an empty one. ``conversations`` may name further ones, by conv_id, that have
    no turns. Only the ids of a conversation's turns come together in a task, not their texts.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    name = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct(F.col("turn"), name.alias("id"), word_count(F.col("text")).cast("int").alias("words"))
    rows = turns.select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    path = F.unhex(F.array_join("turns.id", ""))
    return ordered.select("conv_id", path.alias("path"), F.col("turns.words").alias("words"), F.md5(path).alias("node"))


def prefix_nodes(paths: DataFrame, turns_per_tree: int = 200_000) -> DataFrame:
    """The trie over :func:`conversation_paths` (a staged table): one row per opening of one or more conversations.

    node (its name), depth (turns), conv_id (the smallest that starts so),
    parent_conv_id (that of the opening one turn shorter), n_convs, n_children,
    n_leaves (openings below, itself included, that nobody carries on) and
    saved_tokens: the words of the openings below, itself included, that need
    not be processed again if each is processed once for all its conversations.
    No conversations give no nodes.
    """
    distinct = paths.groupBy("path").agg(F.first("words").alias("words"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"))
    turns = paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    ranges = staged(distinct.repartitionByRange(1 + turns // turns_per_tree, "path").withColumn("part", F.spark_partition_id()), "paths")
    borders = ranges.groupBy("part").agg(F.min("path").alias("start"))
    borders = sized(borders.select("part", F.lead("start").over(Window.orderBy("part")).alias("following")))
    schema = ("node string, parent string, shared boolean, depth long, conv_id long, parent_conv_id long,"
              " n_convs long, n_children long, n_leaves long, saved_tokens long")
    parts = staged(ranges.join(borders, "part").groupBy("part").applyInArrow(_trees, schema), "nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    border = parts.where("shared").groupBy("node", "parent", "shared", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.min("parent_conv_id").alias("parent_conv_id"), *sums)
    border = sized(border.select(*parts.columns))
    above = border.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))
    return (parts.where("NOT shared").unionByName(border).join(above, "parent", "left")
                 .select("node", "depth", "conv_id", F.coalesce("_above", "parent_conv_id").alias("parent_conv_id"),
                         "n_convs", "n_children", "n_leaves", "saved_tokens"))
