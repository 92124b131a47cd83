"""Set similarity join within a task, using a dual-tree traversal of signature trees.

Each token shared by at least two input sets is assigned its own bit. A node stores the bitwise OR of
its sets' bitmaps and their size range, which give an upper bound on the overlap between sets in two
subtrees. The bound is exact for two leaves, so matches need no separate verification step.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(slots=True)
class Node:
    """A signature tree node that summarizes the sets in its subtree.

    ``member`` is the index of a representative set, and ``largest`` is the maximum popcount of any
    set's bitmap. ``is_united`` is true once all the sets are known to be in one connected component.
    """

    bitmap: int
    smallest: int
    largest: int
    member: int
    count: int = 1
    children: tuple["Node", ...] = ()
    is_united: bool = True


def build_leaves(sets: Sequence[np.ndarray]) -> list[Node]:
    """Build one leaf per array of distinct tokens, with ``member`` set to the array's index."""
    _, codes, token_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    bit_positions = (token_counts > 1).cumsum() - 1
    num_bits = np.count_nonzero(token_counts > 1)
    leaves, offset = [], 0
    for member, tokens in enumerate(sets):
        member_codes = codes[offset : offset + len(tokens)]
        bits = np.zeros(num_bits, bool)
        bits[bit_positions[member_codes[token_counts[member_codes] > 1]]] = True
        bitmap = int.from_bytes(np.packbits(bits).tobytes())
        leaves.append(Node(bitmap, len(tokens), bitmap.bit_count(), member))
        offset += len(tokens)
    return leaves


def build_tree(leaves: Sequence[Node]) -> Node:
    """Build a balanced tree, ordering leaves by first shared token and then by their fraction of shared tokens."""
    nodes = sorted(
        leaves,
        key=lambda leaf: (leaf.bitmap.bit_length(), leaf.largest / leaf.smallest),
    )
    while len(nodes) > 1:
        nodes = [
            *map(_merge_nodes, nodes[0::2], nodes[1::2]),
            *nodes[len(nodes) // 2 * 2 :],
        ]
    return nodes[0]


def _merge_nodes(left: Node, right: Node) -> Node:
    size_bounds = min(left.smallest, right.smallest), max(left.largest, right.largest)
    return Node(
        left.bitmap | right.bitmap,
        *size_bounds,
        left.member,
        left.count + right.count,
        (left, right),
        False
    )


class SimilarityTraversal:
    """Links sets whose Jaccard similarity is at least ``percent`` percent, tracking components with union-find.

    If ``copy_counts`` gives the number of copies of each set, ``links`` counts each set's matches with
    copies of the other sets. Otherwise, node pairs already in the same component are skipped, so a
    cluster of near-duplicates takes about one comparison per member.
    """

    def __init__(
        self, sets: int, percent: int, copy_counts: Sequence[int] | None = None
    ) -> None:
        self._percent = percent
        self._copies = copy_counts
        self._above = list(range(sets))
        self.links, self.comparisons = [0] * sets, 0

    def root_of(self, member: int) -> int:
        """Return the union-find root of the component that contains ``member``."""
        parents = self._above
        while parents[member] != member:
            parents[member] = member = parents[parents[member]]
        return member

    def within(self, node: Node) -> None:
        """Link similar sets within one tree."""
        if node.children:
            for child in node.children:
                self.within(child)
            self.between(*node.children)
            self._note_union(node)

    def between(self, left: Node, right: Node) -> None:
        """Link similar sets across two trees."""
        can_compare_roots = left.is_united and right.is_united and self._copies is None
        if (
            can_compare_roots
            and self.root_of(left.member) == self.root_of(right.member)
        ) or not self._may_link(left, right):
            return
        if left.count < right.count:
            left, right = right, left
        if left.children:
            for child in left.children:
                self.between(child, right)
            self._note_union(left)
        else:
            self._link(left.member, right.member)

    def _may_link(self, left: Node, right: Node) -> bool:
        self.comparisons += 1
        max_overlap = min(
            (left.bitmap & right.bitmap).bit_count(), left.largest, right.largest
        )
        union_size = (
            max(left.smallest, max_overlap)
            + max(right.smallest, max_overlap)
            - max_overlap
        )
        return 100 * max_overlap >= self._percent * union_size

    def _link(self, left: int, right: int) -> None:
        self._above[self.root_of(left)] = self.root_of(right)
        if self._copies is not None:
            self.links[left] += self._copies[right]
            self.links[right] += self._copies[left]

    def _note_union(self, node: Node) -> None:
        left, right = node.children
        if not node.is_united and left.is_united and right.is_united:
            node.is_united = self.root_of(left.member) == self.root_of(right.member)
