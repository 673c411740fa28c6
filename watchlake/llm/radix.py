"""An adaptive radix tree: a byte trie with compressed paths, whose nodes grow with their children."""

from __future__ import annotations

#: Children that a node has room for before it takes the next layout.
LAYOUTS = (4, 16, 48, 256)


class Node:
    """The bytes that all keys below share after the parent's branch, the value of the key that ends
    here, and the children by their next byte.

    Up to 16 children lie in a short list beside their sorted bytes, up to 48 in a list that a table
    of all bytes points into, and more in a table of their own.
    """

    __slots__ = ("path", "value", "room", "index", "nodes")

    def __init__(self, path: bytes, value=None):
        self.path, self.value = path, value
        self.room, self.index, self.nodes = LAYOUTS[0], bytearray(), []

    def child(self, byte: int) -> Node | None:
        if self.room <= 16:
            at = self.index.find(byte)
            return self.nodes[at] if at >= 0 else None
        if self.room == 48:
            return self.nodes[self.index[byte] - 1] if self.index[byte] else None
        return self.nodes[byte]

    def children(self) -> list[Node]:
        """All children, by their bytes."""
        if self.room <= 16:
            return self.nodes
        if self.room == 48:
            return [self.nodes[at - 1] for at in self.index if at]
        return [node for node in self.nodes if node is not None]

    def add(self, byte: int, node: Node) -> None:
        if self.room < 256 and len(self.nodes) == self.room:
            self._grow()
        if self.room <= 16:
            at = sum(b < byte for b in self.index)
            self.index.insert(at, byte)
            self.nodes.insert(at, node)
        elif self.room == 48:
            self.nodes.append(node)
            self.index[byte] = len(self.nodes)
        else:
            self.nodes[byte] = node

    def _grow(self) -> None:
        self.room = LAYOUTS[LAYOUTS.index(self.room) + 1]
        if self.room == 48:
            table = bytearray(256)
            for at, byte in enumerate(self.index, 1):
                table[byte] = at
            self.index = table
        elif self.room == 256:
            self.nodes = [self.nodes[at - 1] if at else None for at in self.index]
            self.index = bytearray()


def shared_length(path: bytes, key: bytes, at: int) -> int:
    """How many bytes ``path`` shares with ``key`` from ``at`` on."""
    if key.startswith(path, at):
        return len(path)
    low, high = 0, len(path)
    while high - low > 1:
        half = (low + high) // 2
        low, high = (half, high) if key.startswith(path[:half], at) else (low, half)
    return low


def insert(root: Node, key: bytes, value) -> None:
    """Add a key, which may begin other keys; a key that is there already gets the new value."""
    node, at = root, 0
    while True:
        shared = shared_length(node.path, key, at)
        if shared < len(node.path):
            lower = Node(node.path[shared + 1:], node.value)
            lower.room, lower.index, lower.nodes = node.room, node.index, node.nodes
            edge = node.path[shared]
            node.path, node.value = node.path[:shared], None
            node.room, node.index, node.nodes = LAYOUTS[0], bytearray(), []
            node.add(edge, lower)
        at += shared
        if at == len(key):
            node.value = value
            return
        below = node.child(key[at])
        if below is None:
            node.add(key[at], Node(key[at + 1:], value))
            return
        node, at = below, at + 1
