"""Suffix trees of integer sequences, and how far two places of a sequence agree."""

from __future__ import annotations

from array import array

import numpy as np


def build(symbols: list[int]) -> tuple[array, array, dict[int, int], int]:
    """Ukkonen's suffix tree of `symbols`, whose last one must be 0 and occur only there.

    Returns where each node's edge starts and ends in the sequence, and the children as
    {node * width + first symbol: child} with that width. Node 0 is the root. Leaves end at the
    sequence's end and appear in the order of their suffixes.
    """
    size, width = len(symbols), max(symbols) + 1
    start, stop, link = array("q", [0]), array("q", [0]), array("q", [0])
    children: dict[int, int] = {}
    node = edge = length = waiting = 0

    def grow(a: int, b: int) -> int:
        start.append(a)
        stop.append(b)
        link.append(0)
        return len(start) - 1

    for i, symbol in enumerate(symbols):
        waiting += 1
        last = 0
        while waiting:
            if not length:
                edge = i
            key = node * width + symbols[edge]
            child = children.get(key)
            if child is None:
                children[key] = grow(i, size)
                if last:
                    link[last] = node
                    last = 0
            else:
                begin = start[child]
                span = min(stop[child], i + 1) - begin
                if length >= span:
                    edge += span
                    length -= span
                    node = child
                    continue
                if symbols[begin + length] == symbol:
                    length += 1
                    if last:
                        link[last] = node
                    break
                middle = grow(begin, begin + length)
                children[key] = middle
                children[middle * width + symbol] = grow(i, size)
                start[child] = begin + length
                children[middle * width + symbols[begin + length]] = child
                if last:
                    link[last] = middle
                last = middle
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return start, stop, children, width


class Agreement:
    """Answers how many symbols two suffixes of one sequence have in common at their beginning.

    That is the depth of the leaves' lowest common ancestor. A tour of the tree visits the leaves in
    order, and the ancestor of two leaves is the shallowest node that the tour passes between them.
    """

    def __init__(self, symbols: list[int]):
        size = len(symbols)
        start, stop, children, width = build(symbols)
        keys = np.fromiter(children.keys(), np.int64, len(children))
        nodes = np.fromiter(children.values(), np.int64, len(children))
        children.clear()
        order = np.argsort(keys)
        parents, nodes = keys[order] // width, nodes[order]
        first = np.searchsorted(parents, np.arange(len(start) + 1))
        edges = np.frombuffer(stop, np.int64) - np.frombuffer(start, np.int64)
        leaf = np.diff(first) == 0
        suffix = np.cumsum(leaf) - 1
        suffix, first, nodes, edges = suffix.tolist(), first.tolist(), nodes.tolist(), edges.tolist()
        #: Suffixes in lexicographic order, and the depth passed on the way to each from the one before.
        self.order = np.zeros(size, np.int64)
        self.passed = np.zeros(size, np.int64)
        at, low = 0, 0
        todo = [(0, 0, 0)]  # node, its depth, next child
        while todo:
            node, depth, turn = todo.pop()
            child_at = first[node] + turn
            if turn:
                low = depth
            if child_at + 1 < first[node + 1]:
                todo.append((node, depth, turn + 1))
            child = nodes[child_at]
            if first[child] == first[child + 1]:
                self.order[at], self.passed[at] = suffix[child], low
                at += 1
            else:
                todo.append((child, depth + edges[child], 0))
        self.rank = np.empty(size, np.int64)
        self.rank[self.order] = np.arange(size)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Symbols that the suffixes from `a` and from `b`, always different ones, have in common."""
        low, high = np.sort(np.stack([self.rank[a], self.rank[b]]), axis=0)
        low = low + 1
        level = np.frexp((high - low + 1).astype(float))[1] - 1
        out = np.zeros(len(low), np.int64)
        # least depth over 2**k neighbours, for one k after the other
        least = self.passed
        for k in range(int(level.max(initial=-1)) + 1):
            if k:
                least = np.minimum(least[: -(1 << (k - 1))], least[1 << (k - 1) :])
            mine = np.flatnonzero(level == k)
            out[mine] = np.minimum(least[low[mine]], least[high[mine] - (1 << k) + 1])
        return out
