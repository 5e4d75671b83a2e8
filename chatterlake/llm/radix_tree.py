"""An adaptive radix tree over byte strings.

See Leis et al., "The Adaptive Radix Tree: ARTful Indexing for Main-Memory Databases", ICDE 2013.
A node branches on one byte and stores its children in the smallest of four layouts that fits them.
Paths without branches are compressed: a node spans all bytes from its parent's depth to its own.
"""

from bisect import bisect_left
from collections.abc import Iterator
from typing import Any

Branches = Iterator[tuple[int, "Node"]]


class Layout256:
    """Node256 layout: a child array indexed directly by key byte."""

    capacity = 256

    def __init__(self) -> None:
        self.children: list[Node | None] = [None] * 256

    def find(self, byte: int) -> "Node | None":
        return self.children[byte]

    def add(self, byte: int, child: "Node") -> "Layout256":
        self.children[byte] = child
        return self

    def branches(self) -> Branches:
        return ((byte, child) for byte, child in enumerate(self.children) if child)


class Layout48:
    """Node48 layout: maps each key byte to one of 48 child slots (1-based; 0 means no child)."""

    capacity, larger = 48, Layout256

    def __init__(self) -> None:
        self.places = bytearray(256)
        self.children: list[Node] = []

    def find(self, byte: int) -> "Node | None":
        return self.children[self.places[byte] - 1] if self.places[byte] else None

    def add(self, byte: int, child: "Node") -> "Layout":
        if len(self.children) == self.capacity:
            return _grow_layout(self).add(byte, child)
        self.children.append(child)
        self.places[byte] = len(self.children)
        return self

    def branches(self) -> Branches:
        return (
            (byte, self.children[slot - 1])
            for byte, slot in enumerate(self.places)
            if slot
        )


class Layout16:
    """Node16 layout: parallel arrays of sorted key bytes and their children."""

    capacity, larger = 16, Layout48

    def __init__(self) -> None:
        self.bytes = bytearray()
        self.children: list[Node] = []

    def find(self, byte: int) -> "Node | None":
        index = self.bytes.find(byte)
        return self.children[index] if index >= 0 else None

    def add(self, byte: int, child: "Node") -> "Layout":
        if len(self.children) == self.capacity:
            return _grow_layout(self).add(byte, child)
        index = bisect_left(self.bytes, byte)
        self.bytes.insert(index, byte)
        self.children.insert(index, child)
        return self

    def branches(self) -> Branches:
        return zip(self.bytes, self.children)


class Layout4(Layout16):
    """Node4 layout: the initial layout of every inner node."""

    capacity, larger = 4, Layout16


Layout = Layout4 | Layout16 | Layout48 | Layout256


def _grow_layout(full_layout: Layout) -> Layout:
    new_layout = full_layout.larger()
    for byte, child in full_layout.branches():
        new_layout.add(byte, child)
    return new_layout


class Node:
    """A node for the prefix ``key[:depth]``. ``value`` is set if a stored key ends here."""

    __slots__ = ("key", "depth", "value", "layout")

    def __init__(
        self, key: bytes, depth: int, value: Any = None, layout: Layout | None = None
    ):
        self.key = key
        self.depth = depth
        self.value = value
        self.layout = layout

    def adopt(self, child: "Node") -> None:
        """Add a child, moving to a larger layout if this one is full."""
        self.layout = (self.layout or Layout4()).add(child.key[self.depth], child)

    def split(self, depth: int) -> None:
        """Split the compressed path at ``depth``, making the remainder this node's only child."""
        remainder = Node(self.key, self.depth, self.value, self.layout)
        self.depth, self.value, self.layout = depth, None, None
        self.adopt(remainder)


class RadixTree:
    """Maps byte-string keys to values. A key may be empty or a prefix of another key."""

    def __init__(self) -> None:
        self.root = Node(b"", 0)

    def insert(self, key: bytes, value: Any) -> None:
        """Insert or overwrite the value for ``key``. The value must not be None."""
        node = self.root
        while node.depth < len(key):
            child = node.layout and node.layout.find(key[node.depth])
            if child is None:
                node.adopt(Node(key, len(key), value))
                return
            n_common = _find_first_mismatch(
                key, child.key, node.depth, min(len(key), child.depth)
            )
            if n_common < child.depth:
                child.split(n_common)
            node = child
        node.value = value

    def walk(self) -> list[tuple[Node, int]]:
        """Return all nodes in key order, each with its parent's list index (-1 for the root)."""
        nodes, stack = [], [(self.root, -1)]
        while stack:
            node, parent_index = stack.pop()
            if node.layout:
                stack.extend(
                    [(child, len(nodes)) for _, child in node.layout.branches()][::-1]
                )
            nodes.append((node, parent_index))
        return nodes


def _find_first_mismatch(left: bytes, right: bytes, start: int, end: int) -> int:
    """Return the first index in ``[start, end)`` where the keys differ, or ``end`` if none."""
    differing_bits = int.from_bytes(left[start:end]) ^ int.from_bytes(right[start:end])
    return end - (differing_bits.bit_length() + 7) // 8
