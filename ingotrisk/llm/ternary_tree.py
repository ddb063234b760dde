"""Ternary search tree built by each task over one shard of conversations.

Each node represents a prefix. It links to the prefixes that are one turn longer (``equal``) and to
its siblings with a lower and a higher last turn (Bentley and Sedgewick, "Fast Algorithms for
Sorting and Searching Strings", 1997). All operations are iterative, so conversation length is not
bounded by the recursion limit.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

ROOT = 0
# The root is never a child or sibling, so its index doubles as the null link.
_NO_NODE = ROOT


class SubtreeTotals(NamedTuple):
    """Aggregates for one node's subtree, or for the subtrees of several siblings combined."""

    first_member: float = float("inf")
    n_members: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0


class TernaryTree:
    """A ternary search tree over distinct turn id sequences, which must be sorted ascending."""

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self.turn = [-1]
        self.parent = [ROOT]
        self.depth = [0]
        self.lower = [_NO_NODE]
        self.equal = [_NO_NODE]
        self.higher = [_NO_NODE]
        self.end_nodes = [ROOT] * len(sequences)
        for index in _balanced_insertion_order(len(sequences)):
            self.end_nodes[index] = self._insert(sequences[index])

    def path_to(self, node: int) -> list[int]:
        """Return the nodes on the path from the root to ``node``."""
        path = [node]
        while path[-1] != ROOT:
            path.append(self.parent[path[-1]])
        return path[::-1]

    def totals(
        self, member_ids: Sequence[Sequence[int]], turn_sizes: Sequence[int]
    ) -> list[SubtreeTotals]:
        """Compute each node's totals from each sequence's sorted member ids and the turn sizes."""
        terminal_stats = {
            node: (ids[0], len(ids)) for node, ids in zip(self.end_nodes, member_ids)
        }
        # ``sibling_totals`` combines a node's totals with those of its lower and higher siblings,
        # for use by their parent. There, ``n_children`` counts the siblings themselves.
        empty = SubtreeTotals()
        node_totals = [empty] * len(self.turn)
        sibling_totals = [empty] * len(self.turn)
        for node in reversed(list(self._top_down())):
            children = sibling_totals[self.equal[node]]
            first_member, n_terminal = terminal_stats.get(node, empty[:2])
            first_member = min(first_member, children.first_member)
            n_members = n_terminal + children.n_members
            saved = children.saved + (
                0 if node == ROOT else (n_members - 1) * turn_sizes[self.turn[node]]
            )
            n_leaves = children.n_leaves or 1
            node_totals[node] = SubtreeTotals(
                first_member, n_members, children.n_children, n_leaves, saved
            )

            lower = sibling_totals[self.lower[node]]
            higher = sibling_totals[self.higher[node]]
            sibling_totals[node] = SubtreeTotals(
                min(first_member, lower.first_member, higher.first_member),
                n_members + lower.n_members + higher.n_members,
                1 + lower.n_children + higher.n_children,
                n_leaves + lower.n_leaves + higher.n_leaves,
                saved + lower.saved + higher.saved,
            )
        return node_totals

    def _insert(self, sequence: Sequence[int]) -> int:
        prefix = ROOT
        for turn in sequence:
            links, prev_node = self.equal, prefix
            while (node := links[prev_node]) != _NO_NODE and self.turn[node] != turn:
                links = self.lower if turn < self.turn[node] else self.higher
                prev_node = node
            if node == _NO_NODE:
                node = links[prev_node] = self._add(turn, prefix)
            prefix = node
        return prefix

    def _add(self, turn: int, parent: int) -> int:
        self.turn.append(turn)
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        for links in (self.lower, self.equal, self.higher):
            links.append(_NO_NODE)
        return len(self.turn) - 1

    def _top_down(self) -> Iterator[int]:
        """Traverse the tree in preorder, yielding each node before the nodes it links to."""
        stack = [ROOT]
        while stack:
            yield (node := stack.pop())
            neighbors = self.lower[node], self.equal[node], self.higher[node]
            stack += [neighbor for neighbor in neighbors if neighbor != _NO_NODE]


def _balanced_insertion_order(count: int) -> Iterator[int]:
    """Yield ``range(count)`` with each midpoint before its halves, to keep the tree balanced."""
    ranges = [(0, count)]
    for start, end in ranges:
        if start < end:
            yield (mid := (start + end) // 2)
            ranges += [(start, mid), (mid + 1, end)]
